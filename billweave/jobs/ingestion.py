"""Jobs that ingest landed response pages into tables."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from billweave.operators import pages as page_ops
from billweave.operators.invoices import period_date
from billweave.operators.joins import with_group_totals
from billweave.operators.sequences import number_rows
from billweave.runtime import logger, report_findings
from billweave.schemas import INVOICE_FIELDS, INVOICES, LINE_FIELDS, LINES
from billweave.sources.pages import read_fetch_pages, read_listing_pages

LISTING_VIEW = "invoice_listing"


def check_pages(pages: DataFrame) -> DataFrame:
    """Report unreadable pages and return the input unchanged. Unreadable pages yield no items."""
    report_unreadable(page_ops.with_page_header(pages))
    return pages


def check_fetch_pages(raw_pages: DataFrame) -> DataFrame:
    """Run :func:`check_pages` on the latest landed version of each line or usage page."""
    return check_pages(page_ops.latest_landings(raw_pages))


def resolve_page_chains(raw_pages: DataFrame) -> DataFrame:
    """Return page headers and pagination status, without bodies, and report unreadable pages."""
    headers = page_ops.latest_headers(raw_pages)
    report_unreadable(headers)
    return page_ops.with_chain_status(headers, page_ops.find_chain_ends(headers))


def report_unreadable(headers: DataFrame) -> None:
    """Report pages whose header marks them as unreadable. These must be refetched."""
    unreadable = headers.filter(~page_ops.is_readable())
    report_findings(
        unreadable.drop("body", "item_count", "is_last"), "unreadable pages"
    )


def load_listing(pages: DataFrame) -> DataFrame:
    """Parse all records from the listing pages, numbered by ``src_pos`` in the order received."""
    records = page_ops.typed_items(
        check_pages(pages), INVOICE_FIELDS, "page_no", "item_pos"
    )
    return number_rows(records, ["page_no", "item_pos"], "src_pos").select(
        *INVOICES.names
    )


def preview_invoices(spark: SparkSession, folder: str, count: int = 5) -> DataFrame:
    """Load the listing into the temp view ``invoice_listing``; return its first ``count`` rows."""
    listing = load_listing(read_listing_pages(spark, folder))
    listing.createOrReplaceTempView(LISTING_VIEW)
    logger.info("loaded %d invoices as %s", listing.count(), LISTING_VIEW)
    return spark.table(LISTING_VIEW).orderBy("src_pos").limit(count)


def scan_invoice_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Load the listing, add ``period_date`` and flag each id's latest record as ``is_current``."""
    listing = load_listing(read_listing_pages(spark, folder))
    last_position = F.max("src_pos").alias("last_pos")
    with_last_pos = with_group_totals(
        listing, ["id"], last_position, spread_by="src_pos"
    )
    is_current = col("id").isNotNull() & (col("src_pos") == col("last_pos"))
    return with_last_pos.select(
        *listing.columns,
        period_date().alias("period_date"),
        is_current.alias("is_current")
    )


def scan_line_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per item in the landed line pages, including incomplete fetches."""
    pages = check_fetch_pages(read_fetch_pages(spark, folder))
    return page_ops.typed_items(pages, LINE_FIELDS, "page_id", "item_pos", "invoiceid")


def lines_with_all_fields(raw_pages: DataFrame) -> DataFrame:
    """Return the lines of fully fetched invoices, for extracts that must preserve every field.

    The declared columns are followed by one string column per undeclared key. Each is named
    after its lowercased key, with non-alphanumeric characters replaced by ``_``.
    """
    pages = resolve_page_chains(raw_pages)
    fetch_status = page_ops.invoice_fetch_status(pages)
    report_findings(
        fetch_status.filter("NOT complete").select("invoiceid"),
        "invoices left out for missing pages",
    )
    reachable_pages = page_ops.reachable_pages_for_invoices(
        raw_pages, pages, fetch_status.filter("complete")
    )

    values_by_name: dict[str, list[Column]] = {}
    for key in page_ops.discover_fields(page_ops.explode_page_items(reachable_pages)):
        name = re.sub(r"\W|^$", "_", key.lower())
        if name not in LINES.names:
            values_by_name.setdefault(name, []).append(col("item")[key].cast("string"))
    undeclared = [
        coalesce(*values).alias(name) for name, values in values_by_name.items()
    ]
    lines = page_ops.typed_items(
        reachable_pages, LINE_FIELDS, page_ops.line_id(), "invoiceid", *undeclared
    )
    return lines.select(*LINES.names, *values_by_name)
