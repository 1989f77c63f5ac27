"""Jobs that merge newly fetched invoices and lines into the stored tables and close a month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from billweave import periods
from billweave.jobs.ingestion import resolve_page_chains, load_listing
from billweave.jobs.reconciliation import Reconciliation, publish_reconciliation
from billweave.operators import pages as page_ops
from billweave.operators.invoices import latest_records, invoice_totals
from billweave.operators.joins import join_lookup
from billweave.operators.lines import drop_descriptive_fields, flatten_other_fields
from billweave.runtime import materialize, report_findings
from billweave.schemas import INVOICES, STORED_LINES, TOTAL
from billweave.sinks.batches import KeyedTable
from billweave.sinks.datasets import write_csv
from billweave.sinks.partitioned import PartitionedTable, with_invoice_partition


def invoice_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the invoice table, keyed by ``id``."""
    return KeyedTable(spark, folder, INVOICES, ["id"])


def upsert_invoices(table: KeyedTable, listing: DataFrame) -> DataFrame:
    """Upsert the latest listing record for each id into the invoice table.

    The commit is atomic, so an interrupted run leaves either the old table or the new one. Returns
    the merged table with each id's ``outcome``: ``inserted``, ``updated`` or ``unchanged``.
    """
    value_columns = [name for name in INVOICES.names if name not in ("src_pos", "id")]
    incoming = latest_records(listing.filter(col("id").isNotNull()))
    stored = table.read().select("id", struct(*value_columns).alias("stored"))
    outcome = (
        when(col("stored").isNull(), "inserted")
        .when(col("stored") != struct(*value_columns), "updated")
        .otherwise("unchanged")
    )
    table.upsert(incoming.join(stored, "id", "left").filter(outcome != "unchanged"))
    return (
        table.read()
        .join(stored, "id", "left")
        .select("id", *value_columns, outcome.alias("outcome"))
    )


def merge_refetched_invoices(
    table: PartitionedTable, raw_pages: DataFrame
) -> DataFrame:
    """Replace the stored lines of every invoice whose fetches are all complete.

    Undeclared fields are preserved. An invoice with an incomplete fetch is marked ``held`` and its
    stored lines are left unchanged. Only the affected partitions are written, using only the page
    data, so rerunning an interrupted job produces the same table. Returns each fetched invoice's
    ``outcome``: ``replaced``, ``inserted`` or ``held``.
    """
    table.create_if_absent()
    pages = resolve_page_chains(raw_pages)
    fetch_status = materialize(
        _with_outcome(page_ops.invoice_fetch_status(pages), table)
    )
    report_findings(
        fetch_status.filter(~col("complete")).select("invoiceid"),
        "invoices held for missing pages",
    )

    complete_invoices = fetch_status.filter("complete")
    lines = page_ops.parse_invoice_lines(
        page_ops.reachable_pages_for_invoices(raw_pages, pages, complete_invoices)
    )
    table.replace_partitions(with_invoice_partition(lines))

    # A refetched invoice with no lines writes no partition, so clear its old one explicitly.
    empty_invoices = complete_invoices.filter(
        (col("item_count") == 0) & (col("outcome") == "replaced")
    )
    for row in (
        with_invoice_partition(empty_invoices).select("invoice").toLocalIterator()
    ):
        table.clear_partition(row["invoice"])
    return fetch_status.select("invoiceid", "outcome")


def load_and_export_invoices(
    table: PartitionedTable, raw_pages: DataFrame, output: str
) -> DataFrame:
    """Merge the landed invoices, then export them from the table to ``<output>/invoice=<id>``.

    The CSV includes all declared and undeclared fields except the descriptive ones. Returns each
    fetched invoice's outcome.
    """
    outcomes = merge_refetched_invoices(table, raw_pages)
    loaded_partitions = with_invoice_partition(
        outcomes.filter(col("outcome") != "held")
    ).select("invoice")
    stored_lines = join_lookup(
        table.read(), loaded_partitions, "invoice", spread_by="line_id"
    )
    lines = flatten_other_fields(stored_lines.select(*STORED_LINES.names))
    write_csv(
        with_invoice_partition(drop_descriptive_fields(lines)), output, ["invoice"]
    )
    return outcomes


def summarize_merge(table: PartitionedTable, outcomes: DataFrame) -> DataFrame:
    """Return the outcome and post-merge line count and total of each stored or fetched invoice."""
    stored_totals = invoice_totals(table.read()).withColumnRenamed("id", "invoiceid")
    return stored_totals.join(outcomes, "invoiceid", "full").select(
        "invoiceid",
        coalesce("outcome", lit("untouched")).alias("outcome"),
        coalesce("line_count", lit(0)).alias("line_count"),
        col("total").cast(TOTAL),
    )


def close_billing_month(
    month: str,
    listing_pages: DataFrame,
    line_pages: DataFrame,
    invoices: KeyedTable,
    lines: PartitionedTable,
    output: str,
) -> Reconciliation:
    """Update both tables from landed pages, then reconcile ``month`` against the previous month.

    Every stage is idempotent, so an interrupted job can safely be rerun.
    """
    previous_month = periods.month_before(periods.first_day(month))
    upsert_invoices(invoices, load_listing(listing_pages))
    merge_refetched_invoices(lines, line_pages)
    return publish_reconciliation(
        invoices.read(), lines.read(), previous_month, month, output
    )


def _with_outcome(fetch_status: DataFrame, table: PartitionedTable) -> DataFrame:
    partitions = with_invoice_partition(fetch_status).select("invoice")
    stored_lines = join_lookup(table.read(), partitions, "invoice", spread_by="line_id")
    stored_ids = stored_lines.select(
        "invoiceid", lit(True).alias("was_stored")
    ).distinct()
    outcome = when(~col("complete"), "held").when(col("was_stored"), "replaced")
    joined = fetch_status.join(stored_ids, "invoiceid", "left")
    return joined.withColumn("outcome", outcome.otherwise("inserted"))
