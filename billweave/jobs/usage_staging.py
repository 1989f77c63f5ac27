"""Stage billed usage from paginated responses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, map_filter
from pyspark.sql.types import BooleanType, IntegerType, MapType

from billweave.jobs.ingestion import report_unreadable
from billweave.operators import pages as page_ops
from billweave.operators.lines import stamp_billing_month
from billweave.operators.sequences import latest_by
from billweave.runtime import materialize, report_findings, spread
from billweave.schemas import COUNT, DATE, TEXT, USAGE_FIELDS, table_schema
from billweave.sinks.batches import BatchLog

_PAGE_IDS = {"page_id": COUNT, "fetch_id": COUNT, "page_no": COUNT}
_LINEAGE_FIELDS = {**_PAGE_IDS, "item_pos": IntegerType(), "invoiceid": TEXT}
_RECORD_SCHEMA = table_schema(
    {
        **_LINEAGE_FIELDS,
        **USAGE_FIELDS,
        "other_fields": MapType(TEXT, TEXT),
        "billing_month": DATE,
    }
)
_HEADER_SCHEMA = table_schema(
    {
        **_PAGE_IDS,
        "invoiceid": TEXT,
        "item_count": IntegerType(),
        "is_last": BooleanType(),
    }
)
_PAGE_STATUS_SCHEMA = table_schema({"page_id": COUNT, "complete": BooleanType()})


class UsageStaging:
    """A staging table of billed usage records, stored under ``base_dir``.

    Records are append-only. A late or retried page can change which pages are reachable and whether
    their fetch is complete, so page status is stored in a separate narrow table.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._headers = BatchLog(spark, f"{base_dir}/page_headers", _HEADER_SCHEMA)
        self._records = BatchLog(spark, f"{base_dir}/records", _RECORD_SCHEMA)
        self._followed = BatchLog(
            spark, f"{base_dir}/followed_pages", _PAGE_STATUS_SCHEMA
        )

    def stage(self, landed_pages: DataFrame, billing_month: date) -> DataFrame:
        """Traverse each fetch's pagination chain and append the reachable pages not yet staged.

        ``landed_pages`` contains every page landed so far. Bodies are parsed only for new pages and
        pages made reachable by a late arrival. Undeclared fields are preserved in ``other_fields``.
        Returns the incomplete fetches, with the page at which each chain ends.
        """
        new_pages = landed_pages
        if self._headers.batches():
            new_ids = landed_pages.select("page_id").join(
                self._headers.read(), "page_id", "left_anti"
            )
            new_pages = page_ops.filter_by_page_ids(landed_pages, new_ids)
        self._headers.append(page_ops.with_page_header(spread(new_pages)))
        pages = materialize(
            latest_by(self._headers.read().drop("batch"), page_ops.PAGE, "page_id")
        )
        report_unreadable(pages)
        chain_ends = materialize(page_ops.find_chain_ends(pages))
        incomplete = chain_ends.filter(col("status") != "complete")
        report_findings(incomplete, "incomplete usage fetches")

        reachable = page_ops.with_chain_status(pages, chain_ends).filter("followed")
        staged_ids = self._records.read().select("page_id").distinct()
        pending_headers = reachable.filter(col("item_count") > 0).join(
            staged_ids, "page_id", "left_anti"
        )
        pending_pages = spread(
            page_ops.filter_by_page_ids(landed_pages, pending_headers)
        )
        declared_fields = list(page_ops.BILLED_USAGE_FIELDS)
        other_fields = map_filter(
            "item", lambda key, _: ~key.isin(declared_fields)
        ).alias("other_fields")
        records = page_ops.typed_items(
            pending_pages, page_ops.BILLED_USAGE_FIELDS, *_LINEAGE_FIELDS, other_fields
        )
        self._records.append(stamp_billing_month(records, billing_month))
        self._followed.append(reachable)
        return incomplete

    def read(self) -> DataFrame:
        """Return staged records from reachable pages, with their fetch's ``complete`` flag."""
        return self._records.read().drop("batch").join(self._followed.last(), "page_id")
