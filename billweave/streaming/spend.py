"""Daily spend and budget alerts from a stream of usage rows.

Neither job uses a watermark: usage is restated weeks late, and dropped rows would go unbilled.
Neither keeps state in executors, and both handle reloaded months in the source table.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    lag,
    lit,
    min_by,
    pmod,
    unix_date,
    when,
    xxhash64,
    year,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, StructType

from billweave.functions.dates import month_start
from billweave.functions.usage import row_fingerprint
from billweave.operators.frames import union_by_name
from billweave.operators.joins import join_lookup
from billweave.operators.usage import cost_summary, daily_cost
from billweave.runtime import (
    bounded_writes,
    use_small_splits,
    materialize,
    session_settings,
)
from billweave.schemas import COST, COUNT, DATE, DOUBLE, TEXT, table_schema
from billweave.sinks.batches import KeyedTable
from billweave.streaming.file_log import (
    FileLog,
    get_totals_for_keys,
    composite_key,
    with_file_path,
)
from billweave.streaming.micro_batches import start_stream

_SPEND_KEY_FIELDS = {"customerid": TEXT, "usagedate": DATE, "metercategory": TEXT}
_SEEN_SCHEMA = table_schema(
    {"fingerprint": BinaryType(), **_SPEND_KEY_FIELDS, "billingpretaxtotal": DOUBLE}
)
_SEEN_BY_MONTH_SCHEMA = StructType([*_SEEN_SCHEMA]).add("usage_month", DATE)
_SPEND_SCHEMA = table_schema({**_SPEND_KEY_FIELDS, "row_count": COUNT, "cost": COST})
# A deduplication task buffers a whole row group. Small files cap that memory and span fewer days.
_SMALL_FILE_SETTINGS = {"spark.sql.files.maxRecordsPerFile": "100000"}
# Use sort aggregation on rows already sorted by a window, to avoid building a hash table as well.
_SORT_AGGREGATE_SETTINGS = {"spark.sql.execution.replaceHashWithSortAgg": "true"}
# Keys with at most this many rows never need skew handling.
_SMALL_KEY_ROWS = 1_000
_BUCKETS_PER_TASK = 16

_CUSTOMER_MONTH_KEY = ["customerid", "usage_month"]
_DAILY_COST_SCHEMA = table_schema(
    {"customerid": TEXT, "usagedate": DATE, "day_cost": COST}
)
_DAILY_COST_BY_MONTH_SCHEMA = StructType([*_DAILY_COST_SCHEMA]).add("usage_month", DATE)
_ALERTS_SCHEMA = table_schema(
    {
        "customerid": TEXT,
        "usage_month": DATE,
        "budget": COST,
        "crossed_on": DATE,
        "spent": COST,
    }
)


class DailySpend:
    """Maintains deduplicated row counts and cost per customer, day and meter category.

    Detecting arbitrarily late duplicates requires a fingerprint of every row ever seen. That is
    too large for executor state, so the fingerprints are stored in a Parquet table. Each task
    writes its own rows, partitioned by month and sorted by day, so a batch can skip the files and
    Parquet pages that contain none of the affected days.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._seen = FileLog(
            spark, f"{folder}/seen", _SEEN_BY_MONTH_SCHEMA, ["usage_month"]
        )
        self._spend = KeyedTable(
            spark, f"{folder}/spend", _SPEND_SCHEMA, list(_SPEND_KEY_FIELDS)
        )

    def start(
        self, usage: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of usage rows."""
        dated_usage = with_file_path(usage).filter(col("usagedate").isNotNull())
        fingerprinted = dated_usage.withColumn("fingerprint", row_fingerprint())
        projected = fingerprinted.select(*_SEEN_SCHEMA.names, "file_path")
        return start_stream(projected, self._update, self._folder, trigger_interval)

    def read(self) -> DataFrame:
        """Return the current daily spend."""
        return self._spend.read().filter(col("row_count") > 0)

    def _update(self, usage: DataFrame, batch_id: int) -> None:
        with_month = usage.withColumn("usage_month", month_start(col("usagedate")))
        sorted_usage = with_month.sortWithinPartitions("usage_month", "usagedate")
        with session_settings(usage.sparkSession, _SMALL_FILE_SETTINGS):
            changes = self._seen.update(sorted_usage, batch_id)
        affected_days = materialize(changes.select("usagedate").distinct())
        seen = join_lookup(
            self._seen.read(batch_id),
            affected_days,
            "usagedate",
            spread_by="fingerprint",
        )
        # All totals for a day without earlier rows are new, so its incoming keys need no lookup.
        is_new_day = _is_after_seen_days(seen, batch_id)
        is_retracted = col("batch") < batch_id
        affected_rows = changes.select("*", composite_key(*_SPEND_KEY_FIELDS)).filter(
            is_retracted | ~is_new_day
        )

        is_skewed = _may_have_skewed_key(seen)
        updates = []
        for predicate, aggregate in [
            (~is_skewed, _sum_unskewed_keys),
            (is_skewed, _sum_skewed_keys),
        ]:
            keys = affected_rows.filter(predicate).select("_key").distinct()
            updates.append(
                get_totals_for_keys(
                    keys, aggregate(seen.filter(predicate)), also=is_new_day
                )
            )
        with session_settings(seen.sparkSession, _SORT_AGGREGATE_SETTINGS):
            self._spend.upsert(union_by_name(updates), batch_id)


class OverspendAlerts:
    """Alerts when a customer's month-to-date cost exceeds its total for the previous month.

    Late usage changes both its own month's cost and the next month's budget. After each batch, a
    customer's alerts are recomputed from the daily totals, from the first changed month through
    the month after the last. This can raise, update or retract alerts. The totals are partitioned
    by month, so a batch skips the files of older months.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._days = FileLog(
            spark, f"{folder}/days", _DAILY_COST_BY_MONTH_SCHEMA, ["usage_month"]
        )
        self._alerts = KeyedTable(
            spark, f"{folder}/alerts", _ALERTS_SCHEMA, _CUSTOMER_MONTH_KEY
        )

    def start(
        self, usage: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of usage rows."""
        required_columns = [
            "customerid",
            "usagedate",
            "billingpretaxtotal",
            "file_path",
        ]
        projected = with_file_path(usage).select(*required_columns)
        return start_stream(projected, self._update, self._folder, trigger_interval)

    def read(self) -> DataFrame:
        """Return active alerts, with the day the budget was exceeded and the cost ``spent`` through it."""
        return self._alerts.read().filter(col("crossed_on").isNotNull())

    def _update(self, usage: DataFrame, batch_id: int) -> None:
        month = month_start(col("usagedate"))
        costs_by_file = daily_cost(usage, "customerid", "file_path").withColumn(
            "usage_month", month
        )
        month_bounds = [
            F.min(month).alias("first_month"),
            F.max(month).alias("last_month"),
        ]
        # A micro-batch writes through its own session, but the log is read through self._spark.
        with bounded_writes(usage.sparkSession), use_small_splits(self._spark):
            changed_days = self._days.update(costs_by_file, batch_id)
            month_ranges = materialize(
                changed_days.groupBy("customerid").agg(*month_bounds)
            )
        (lookback_start,) = month_ranges.agg(
            add_months(F.min("first_month"), -1)
        ).first()
        daily_totals = (
            self._days.read(batch_id)
            .filter(col("usagedate") >= lit(lookback_start))
            .groupBy("customerid", "usagedate")
            .agg(F.sum("day_cost").alias("day_cost"))
        )
        totals_in_range = _filter_to_month_range(
            daily_totals.withColumn("month_no", _month_index("usagedate")),
            month_ranges,
            -1,
            1,
        )
        with use_small_splits(self._spark), session_settings(
            self._spark, _SORT_AGGREGATE_SETTINGS
        ):
            self._alerts.upsert(
                _filter_to_month_range(
                    _check_budgets(totals_in_range), month_ranges, 0, 1
                ),
                batch_id,
            )


def _is_after_seen_days(seen: DataFrame, batch_id: int) -> Column:
    """Return whether the date in ``_key`` is later than all dates ``seen`` before ``batch_id``."""
    earlier_rows = seen.filter(col("batch") < batch_id)
    (last_day,) = earlier_rows.agg(unix_date(F.max("usagedate"))).first()
    return lit(True) if last_day is None else unix_date("_key.usagedate") > last_day


def _may_have_skewed_key(seen: DataFrame) -> Column:
    """Return whether a row's key hashes to a large bucket with over twice the average row count.

    Rows are counted per bucket rather than per key, so the collect is bounded by the task count.
    """
    num_buckets = _BUCKETS_PER_TASK * int(
        seen.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket = pmod(xxhash64(*_SPEND_KEY_FIELDS), lit(num_buckets))
    bucket_sizes = dict(seen.groupBy(bucket).count().collect())
    skew_threshold = max(_SMALL_KEY_ROWS, 2 * sum(bucket_sizes.values()) / num_buckets)
    skewed_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]
    return bucket.isin(skewed_buckets) if skewed_buckets else lit(False)


def _sum_unskewed_keys(seen: DataFrame) -> DataFrame:
    """Deduplicate and sum by key. Duplicates share a key, so both steps use a single shuffle."""
    rows = seen.select(
        composite_key(*_SPEND_KEY_FIELDS), "fingerprint", "billingpretaxtotal"
    )
    prev_fingerprint = lag("fingerprint").over(
        Window.partitionBy("_key").orderBy("fingerprint")
    )
    flagged_rows = rows.withColumn(
        "is_repeat", prev_fingerprint.eqNullSafe(col("fingerprint"))
    )
    return cost_summary(flagged_rows.filter(~col("is_repeat")), "_key")


def _sum_skewed_keys(seen: DataFrame) -> DataFrame:
    """Deduplicate and sum by key. Shuffling by fingerprint distributes a hot key across tasks."""
    return cost_summary(
        seen.select(*_SEEN_SCHEMA.names).distinct(), composite_key(*_SPEND_KEY_FIELDS)
    )


def _month_index(date_column: str) -> Column:
    return year(date_column) * 12 + F.month(date_column)


def _filter_to_month_range(
    df: DataFrame, month_ranges: DataFrame, start_offset: int, end_offset: int
) -> DataFrame:
    """Keep each customer's rows from ``first_month + start_offset`` to ``last_month + end_offset``.

    The customer is the only join key, so the join shares its shuffle with :func:`_check_budgets`.
    """
    first = _month_index("first_month") + start_offset
    last = _month_index("last_month") + end_offset
    join_condition = (col("customerid") == col("_customer")) & col("month_no").between(
        first, last
    )
    return df.join(
        month_ranges.withColumnRenamed("customerid", "_customer"),
        join_condition,
        "left_semi",
    )


def _check_budgets(daily_totals: DataFrame) -> DataFrame:
    """Return the ``budget`` per customer and month, plus the date and spend when first exceeded."""
    # The windows and the aggregation share one shuffle by customer and one sort by month and day.
    month_to_date = Window.partitionBy("customerid", "month_no").orderBy("usagedate")
    previous_month = (
        Window.partitionBy("customerid").orderBy("month_no").rangeBetween(-1, -1)
    )
    whole_month = month_to_date.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_totals = (
        daily_totals.repartition("customerid")
        .withColumn("spent", F.sum("day_cost").over(month_to_date))
        .withColumn("month_cost", F.sum("day_cost").over(whole_month))
        .withColumn("budget", F.max("month_cost").over(previous_month))
    )
    is_over_budget = (col("budget") > 0) & (col("spent") > col("budget"))
    exceeded_on = when(is_over_budget, col("usagedate"))
    return running_totals.groupBy("customerid", "month_no").agg(
        month_start(F.min("usagedate")).alias("usage_month"),
        F.max("budget").alias("budget"),
        F.min(exceeded_on).alias("crossed_on"),
        min_by("spent", exceeded_on).alias("spent"),
    )
