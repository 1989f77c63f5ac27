"""Temporary landing folders and tables built from the billing data for use as job inputs."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from billweave.jobs.month_end import invoice_table
from billweave.operators.invoices import latest_records
from billweave.operators.lines import repartition_by_invoice
from billweave.runtime import scratch_folder, make_unique_name
from billweave.sinks import partitioned
from billweave.sinks.batches import KeyedTable
from billweave.sinks.partitioned import PartitionedTable
from billweave.sources import exports, pages
from billweave.sources.tables import read_table


def prepare_listing_folder(spark: SparkSession, data_dir: str) -> str:
    """Write the listing pages to a temporary landing folder and return its path."""
    folder = scratch_folder(spark, "listing_pages")
    pages.land_listing_pages(read_table(spark, data_dir, "invoice_pages"), folder)
    return folder


def prepare_pages_folder(spark: SparkSession, data_dir: str, table: str) -> str:
    """Write the line or usage pages to a temporary landing folder and return its path."""
    folder = scratch_folder(spark, table)
    pages.land_fetch_pages(read_table(spark, data_dir, table), folder)
    return folder


def prepare_manifests_folder(spark: SparkSession, data_dir: str) -> str:
    """Write the manifests to a temporary landing folder and return its path."""
    folder = scratch_folder(spark, "manifests")
    exports.land_manifests(read_table(spark, data_dir, "export_manifests"), folder)
    return folder


def landed_exports(
    spark: SparkSession, data_dir: str, *, keep_order: bool = False
) -> str:
    """Write the gzipped export files to a temporary landing folder and return its path."""
    folder = scratch_folder(spark, "export_files")
    lines = read_table(spark, data_dir, "export_lines")
    exports.land_export_files(lines, folder, keep_order=keep_order)
    return folder


def read_landed_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export lines to gzipped files and read them back."""
    return exports.read_export_files(spark, landed_exports(spark, data_dir))


class _ScratchTable(PartitionedTable):
    def read_stored(self) -> DataFrame:
        """Read the table by path so the DataFrame stays valid after the table is dropped."""
        return self.spark.read.schema(self.schema).parquet(self.location)


@contextmanager
def scratch_table(
    spark: SparkSession,
    kind: Callable[..., PartitionedTable],
    rows: DataFrame | None = None,
) -> Iterator[PartitionedTable]:
    """Yield a temporary table seeded with ``rows``, and drop it from the catalog on exit."""
    name = make_unique_name(kind.__name__)
    location = scratch_folder(spark, kind.__name__)
    table = _ScratchTable(**vars(kind(spark, name, location)))
    try:
        if rows is not None:
            table.append(rows)
        yield table
    finally:
        if table.hidden:
            spark.sql("DROP VIEW IF EXISTS IDENTIFIER(:name)", args={"name": name})
        spark.sql(
            "DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": table.stored_name}
        )


def temp_usage_table(
    spark: SparkSession, data_dir: str
) -> AbstractContextManager[PartitionedTable]:
    """Return a context manager for a temporary usage table seeded from ``daily_usage``."""
    return scratch_table(
        spark, partitioned.usage_table, read_table(spark, data_dir, "daily_usage")
    )


def temp_lines_table(
    spark: SparkSession, data_dir: str
) -> AbstractContextManager[PartitionedTable]:
    """Return a context manager for a temporary line table seeded from ``invoice_lines``."""
    lines = repartition_by_invoice(read_table(spark, data_dir, "invoice_lines"))
    return scratch_table(
        spark, partitioned.line_table, partitioned.with_invoice_partition(lines)
    )


def create_invoices_table(spark: SparkSession, data_dir: str) -> KeyedTable:
    """Create a temporary invoice table seeded with the latest records from ``invoices``."""
    table = invoice_table(spark, scratch_folder(spark, "invoice_table"))
    table.upsert(latest_records(read_table(spark, data_dir, "invoices")))
    return table
