"""Incremental reconciliation of two billing periods from a stream of invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from billweave.operators import reconcile
from billweave.schemas import CENTS, COUNT, SUBTOTAL, TEXT, table_schema
from billweave.sinks.batches import KeyedTable
from billweave.streaming.file_log import (
    FileLog,
    get_totals_for_keys,
    composite_key,
    with_file_path,
)
from billweave.streaming.micro_batches import start_stream

_CUSTOMER_KEY_FIELDS = {"cx_name": TEXT, "nameless_side": BooleanType()}
_SUM_FIELDS = {"prev_total": SUBTOTAL, "curr_total": SUBTOTAL, "line_count": COUNT}
_TOTALS_SCHEMA = table_schema({**_CUSTOMER_KEY_FIELDS, **_SUM_FIELDS})
_REPORT_SCHEMA = table_schema(
    {
        **_CUSTOMER_KEY_FIELDS,
        "prev_total": CENTS,
        "curr_total": CENTS,
        "diff": CENTS,
        "line_count": COUNT,
    }
)


class LiveReconciliation:
    """Upserts the customers whose totals changed after each batch.

    Exact totals are stored per customer and source file, so a reloaded invoice replaces its
    previous contribution. Only the report is rounded to cents, so no precision is lost between
    batches.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._totals = FileLog(spark, f"{folder}/totals", _TOTALS_SCHEMA)
        self._report = KeyedTable(
            spark, f"{folder}/report", _REPORT_SCHEMA, list(_CUSTOMER_KEY_FIELDS)
        )

    def start(
        self,
        listing: DataFrame,
        lines: DataFrame,
        prev_period: str,
        curr_period: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query on a stream of ``lines`` and a static invoice ``listing``."""
        period_lines = reconcile.period_lines(
            listing, with_file_path(lines), prev_period, curr_period
        )
        projected = period_lines.select(
            "customername", "totalforcustomer", "is_earlier", "file_path"
        )
        return start_stream(projected, self._update, self._folder, trigger_interval)

    def read(self) -> DataFrame:
        """Return the current report, including each row's ``line_count``."""
        return self._report.read().filter(col("line_count") > 0).drop("nameless_side")

    def _update(self, period_lines: DataFrame, batch_id: int) -> None:
        changes = self._totals.update(
            reconcile.pivot_period_totals(period_lines, "file_path"), batch_id
        )
        sum_exprs = [
            F.sum(name).cast(data_type).alias(name)
            for name, data_type in _SUM_FIELDS.items()
        ]
        totals = (
            self._totals.read(batch_id)
            .groupBy(composite_key(*_CUSTOMER_KEY_FIELDS))
            .agg(*sum_exprs)
        )
        affected_keys = changes.select(composite_key(*_CUSTOMER_KEY_FIELDS)).distinct()
        self._report.upsert(
            reconcile.with_difference(get_totals_for_keys(affected_keys, totals)),
            batch_id,
        )
