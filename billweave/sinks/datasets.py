"""File datasets for downstream users and systems: CSV extracts and Parquet archives.

A dataset is a folder of part files, written in parallel without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from billweave import filesystem
from billweave.operators.frames import stringify_nested
from billweave.runtime import create_empty_df, logger

# RFC 4180 quoting. Values are preserved exactly, with no trimming or newline normalization.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CSV_ROWS_PER_FILE = 1_000_000
"""Multiline CSV is not splittable, so capping the file size bounds the size of each read task."""


def build_overwrite_writer(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Build a writer that overwrites the dataset or, if partitioned, only the partitions written."""
    writer = df.write.mode("overwrite")
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
    return writer


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether an unpartitioned dataset has the ``_SUCCESS`` marker of a completed write."""
    return filesystem.exists(spark, f"{path}/_SUCCESS")


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write UTF-8 CSV with a header row and nested values as JSON, and return a scan of ``path``."""
    flat_df = stringify_nested(df)
    writer = build_overwrite_writer(flat_df, partition_by).option(
        "maxRecordsPerFile", CSV_ROWS_PER_FILE
    )
    writer.options(**CSV_DIALECT).csv(path)
    return read_csv(df.sparkSession, path, flat_df.schema)


def write_csv_if_absent(df: DataFrame, path: str) -> DataFrame:
    """Like :func:`write_csv`, but skip the write if a complete dataset already exists.

    Empty input is not written, because an empty dataset would block a later export with data.
    """
    spark = df.sparkSession
    flat_df = stringify_nested(df)
    if is_complete(spark, path):
        return read_csv(spark, path, flat_df.schema)
    if flat_df.isEmpty():
        logger.warning("there is nothing to export to %s", path)
        return flat_df
    return write_csv(flat_df, path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv`, if any. Empty strings are read as null."""
    if not filesystem.exists(spark, path):
        return create_empty_df(spark, schema)
    reader = spark.read.schema(schema).options(
        **CSV_DIALECT, multiLine="true", mode="FAILFAST"
    )
    return reader.csv(path)


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write Parquet and return a scan of ``path``."""
    spark = df.sparkSession
    build_overwrite_writer(df, partition_by).parquet(path)
    if not filesystem.exists(spark, path):
        return create_empty_df(spark, df.schema)
    return spark.read.schema(df.schema).parquet(path)
