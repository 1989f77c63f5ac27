"""Readers for the billing tables, each stored as a ``<table>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession

from billweave import filesystem
from billweave.schemas import STORED_LINES, TABLES
from billweave.sources.files import build_file_stream_reader


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a billing table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a billing table with its declared schema, regardless of how it is partitioned."""
    schema = TABLES[name]
    return (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, name))
        .selectExpr(*schema.names)
    )


def read_stored_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the invoice lines with ``other_fields``, which is null for files written without it."""
    lines = spark.read.schema(STORED_LINES).parquet(
        table_path(data_dir, "invoice_lines")
    )
    return lines.select(*STORED_LINES.names)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a billing table as a stream of its existing files and any added later.

    An overwritten partition is read again. Each row includes its ``file_path``, which
    :class:`billweave.streaming.file_log.FileLog` uses to retract rows from replaced files.
    """
    path = table_path(data_dir, name)
    if filesystem.is_file(spark, path):
        # A file stream requires a folder or a glob. The braces turn the file name into a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    reader = build_file_stream_reader(spark, TABLES[name]).option(
        "ignoreMissingFiles", "true"
    )
    return reader.parquet(path).select(*TABLES[name].names, "_metadata.file_path")


def read_invoicing(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the invoice listing and the invoice lines."""
    return read_table(spark, data_dir, "invoices"), read_table(
        spark, data_dir, "invoice_lines"
    )


def read_exports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the export manifests and the export lines."""
    manifests = read_table(spark, data_dir, "export_manifests")
    return manifests, read_table(spark, data_dir, "export_lines")


def read_all(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read every billing table that exists in ``data_dir``, keyed by table name."""
    existing_tables = [
        name for name in TABLES if filesystem.exists(spark, table_path(data_dir, name))
    ]
    return {name: read_table(spark, data_dir, name) for name in existing_tables}
