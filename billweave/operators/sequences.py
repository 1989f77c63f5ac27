"""Operators that depend on row order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lag,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
)

from billweave.runtime import materialize

_ROW_BITS = 33
"""Number of bits ``monotonically_increasing_id`` uses for the row index within a partition."""


def latest_by(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key, using map-side aggregation."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*df.columns)


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add consecutive, 1-based row numbers in ``order_by`` order.

    Rows are sorted in parallel and numbered within each partition. Only the per-partition row
    counts are collected to the driver, to compute each partition's offset.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [1]
    for index in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(index, 0))
    row_index = col("_place").bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.withColumn(
        output_col, get(lit(offsets), partition_id) + row_index
    ).drop("_place")


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add the cumulative sum (``running``) and ``total`` of ``value_col`` for each non-null key.

    A plain window would sort all rows of a skewed key in one task. Instead, a global sort splits
    the key across range partitions, and each is offset by the sum of the preceding ones.
    """
    sorted_df = materialize(
        df.orderBy(*keys, *order_by).withColumn("_part", spark_partition_id())
    )
    partition_keys = [*keys, "_part"]
    key_window = Window.partitionBy(*keys)
    preceding_window = key_window.orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        sorted_df.groupBy(*partition_keys)
        .agg(F.sum(value_col).alias(value_col))
        .select(
            *partition_keys,
            F.sum(value_col).over(preceding_window).alias("_before"),
            F.sum(value_col).over(key_window).alias("total"),
        )
    )
    partition_window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    local_sum = F.sum(value_col).over(
        partition_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    # Cast the operands first: at maximum precision, Spark's addition would lose a digit of scale.
    dtype = df.schema[value_col].dataType
    running = coalesce("_before", lit(0)).cast(dtype) + local_sum.cast(dtype)
    joined = sorted_df.join(offsets.hint("merge"), partition_keys)
    return joined.select(*df.columns, running.cast(dtype).alias("running"), "total")


def value_runs(df: DataFrame, key_col: str, time_col: str, value_col: str) -> DataFrame:
    """Collapse each key's consecutive equal, non-null values into runs (gaps and islands).

    ``df`` must have one row per key and day or month, which bounds the size of each window.
    Each run has a 1-based ``run_no``, ``first_seen``, ``last_seen``, ``previous_value`` and
    ``next_start``, the start time of the next run.
    """
    time_window = Window.partitionBy(key_col).orderBy(time_col)
    lagged = df.select(
        key_col,
        time_col,
        value_col,
        lag(value_col).over(time_window).alias("previous_value"),
        lag(time_col).over(time_window).alias("_before"),
        F.max(time_col).over(Window.partitionBy(key_col)).alias("_final"),
    )
    run_starts = lagged.filter(~col(value_col).eqNullSafe(col("previous_value")))
    last_seen = coalesce(lead("_before").over(time_window), "_final")
    return run_starts.select(
        key_col,
        row_number().over(time_window).alias("run_no"),
        value_col,
        col(time_col).alias("first_seen"),
        last_seen.alias("last_seen"),
        "previous_value",
        lead(time_col).over(time_window).alias("next_start"),
    )
