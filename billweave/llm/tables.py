"""Helpers for document keys and for materializing intermediate tables."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, struct, xxhash64

from billweave import filesystem
from billweave.runtime import (
    materialize,
    scratch_scope,
    session_settings,
    make_unique_name,
)

_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
_MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(32 << 20),
}


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_hash() -> Column:
    """Hash ``text`` to distinguish rows that have the same id but different text."""
    return xxhash64("text").alias("text_hash")


def sanitized_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8("text").alias("text")


def pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and all columns, nested in ``row`` to avoid name clashes."""
    return docs.select(doc_id(), text_hash(), struct("*").alias("row"))


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which each action's shuffle files are deleted as soon as it finishes."""
    return session_settings(spark, _RELEASE_SHUFFLES)


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, cleaning up its shuffle files."""
    with shuffle_cleanup(df.sparkSession):
        return materialize(df, _PARQUET_OPTIONS)


def write_once(
    spark: SparkSession, output_dir: str, compute: Callable[[], DataFrame]
) -> str:
    """Return the path of a committed table under ``output_dir``, computing it only if none exists.

    Each attempt writes to its own subdirectory, so partial output is never read or overwritten. The
    intermediate tables of ``compute`` are cleaned up as soon as its result is written.
    """
    if not filesystem.glob(spark, output_dir, "*/_SUCCESS"):
        with scratch_scope(spark):
            writer = compute().write.options(**_PARQUET_OPTIONS, **_MARK_SUCCESS)
            with shuffle_cleanup(spark):
                writer.parquet(f"{output_dir}/{make_unique_name('attempt')}")
    return min(filesystem.glob(spark, output_dir, "*/_SUCCESS")).removesuffix(
        "/_SUCCESS"
    )


def partition_count(
    spark: SparkSession, total_size: int | None, partition_size: int
) -> int:
    """Return the number of partitions needed for ``total_size``, with at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism, -(-(total_size or 0) // partition_size)
    )
