"""Streaming ingestion of landed line-item pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType

from billweave.operators import pages as page_ops
from billweave.operators.sequences import latest_by
from billweave.runtime import materialize
from billweave.schemas import COUNT, LINE_FIELDS, TEXT, table_schema
from billweave.sinks.batches import BatchLog, KeyedTable
from billweave.streaming.micro_batches import start_stream

_PAGE_KEY = ["fetch_id", "page_no"]
_LANDING_FIELDS = {"fetch_id": COUNT, "page_no": COUNT, "page_id": COUNT}
_LINES_SCHEMA = table_schema(
    {**_LANDING_FIELDS, "item_pos": IntegerType(), "invoiceid": TEXT, **LINE_FIELDS}
)
_UNREADABLE_PAGES_SCHEMA = table_schema(
    {**_LANDING_FIELDS, "invoiceid": TEXT, "body": TEXT}
)


class LineIngestion:
    """Maintains the lines from the latest readable version of each page.

    Lines are append-only. A narrow table tracks the current version of each page, so a retry
    replaces a page's lines with a single-row upsert, even if it has fewer lines or none.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._lines = BatchLog(spark, f"{folder}/lines", _LINES_SCHEMA)
        self._pages = KeyedTable(
            spark, f"{folder}/pages", table_schema(_LANDING_FIELDS), _PAGE_KEY
        )
        self.unreadable = BatchLog(
            spark, f"{folder}/unreadable", _UNREADABLE_PAGES_SCHEMA
        )

    def start(
        self, pages: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of landed pages."""
        return start_stream(pages, self._ingest, self._folder, trigger_interval)

    def read(self) -> DataFrame:
        """Return the current lines of all pages."""
        current_page_ids = self._pages.read().select("page_id")
        return (
            self._lines.read()
            .drop("batch")
            .join(current_page_ids, "page_id", "left_semi")
        )

    def _ingest(self, pages: DataFrame, batch_id: int) -> None:
        parsed_pages = page_ops.materialize_with_headers(pages)
        self.unreadable.append(parsed_pages.filter(~page_ops.is_readable()), batch_id)

        stored_versions = self._pages.read(before=batch_id).withColumnRenamed(
            "page_id", "held_id"
        )
        readable_versions = parsed_pages.filter(page_ops.is_readable()).select(
            *_LANDING_FIELDS
        )
        newer_versions = materialize(
            latest_by(readable_versions, _PAGE_KEY, "page_id")
            .join(stored_versions, _PAGE_KEY, "left")
            .filter(col("held_id").isNull() | (col("page_id") > col("held_id")))
        )
        pages_to_ingest = page_ops.filter_by_page_ids(parsed_pages, newer_versions)
        lines = page_ops.typed_items(
            pages_to_ingest, LINE_FIELDS, *_LANDING_FIELDS, "item_pos", "invoiceid"
        )
        self._lines.append(lines, batch_id)
        self._pages.upsert(newer_versions, batch_id)
