"""Batch and streaming file readers shared by all sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import BinaryType, StructType

from billweave import filesystem
from billweave.runtime import create_empty_df, session_settings
from billweave.schemas import COUNT, TEXT, TIMESTAMP, table_schema

BINARY_FILE_SCHEMA = (
    StructType()
    .add("path", TEXT)
    .add("modificationTime", TIMESTAMP)
    .add("length", COUNT)
    .add("content", BinaryType())
)
"""The schema of Spark's ``binaryFile`` source, which opens a file only if ``content`` is used."""

_FILE_COLUMNS = table_schema(
    {"file_path": TEXT, "file_size": COUNT, "file_block_start": COUNT}
)

_STREAM_OPTIONS = {
    # Process a backlog in micro-batches of this size, so a failure reprocesses only one batch.
    "maxBytesPerTrigger": str(64 * 1024**3),
    # By default, a late-arriving file with a modification time over a week old is silently skipped.
    "maxFileAge": "36500d",
}


def build_file_stream_reader(
    spark: SparkSession, schema: StructType
) -> DataStreamReader:
    """Build a stream reader that processes every file exactly once, however late it arrives."""
    return spark.readStream.schema(schema).options(**_STREAM_OPTIONS)


def read_text(
    spark: SparkSession, folder: str, schema: StructType, **options: str
) -> DataFrame:
    """Read text files; ``schema`` is ``value`` followed by any partition columns.

    The result also includes file metadata such as ``file_path`` and ``file_size``. A folder with
    no partitions yet produces an empty DataFrame.
    """
    if not filesystem.glob(spark, folder, "*=*"):
        return create_empty_df(spark, StructType([*schema, *_FILE_COLUMNS]))
    # Cap listing parallelism, or Spark would launch one task for each of the many small folders.
    listing_parallelism = str(2 * spark.sparkContext.defaultParallelism)
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism
    }
    with session_settings(spark, settings):
        df = spark.read.format("text").schema(schema).options(**options).load(folder)
    return with_file_columns(df)


def with_file_columns(df: DataFrame) -> DataFrame:
    """Add the ``file_path``, ``file_size`` and ``file_block_start`` metadata to a file scan."""
    return df.select("*", *[f"_metadata.{name}" for name in _FILE_COLUMNS.names])
