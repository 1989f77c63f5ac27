"""Audits of usage exports and of changes between consecutive snapshots.

``lines`` holds export lines, with the source file given by ``rootdirectory`` and ``blob_name``.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    inline,
    lag,
    lead,
    lit,
    row_number,
    stack,
    try_divide,
    when,
)

from billweave.functions.dates import utc_date
from billweave.functions.money import exact_cost, sum_or_zero
from billweave.functions.records import parse_object, string_value
from billweave.operators import exports, usage
from billweave.operators.frames import union_by_name
from billweave.runtime import materialize, spread
from billweave.schemas import COST, COUNT

_SERIES_KEYS = ("month_segment", "currency")
"""Exports that share these keys are successive snapshots of the same dataset."""

_SKETCH_ITEMS_PER_SHARE = 32
"""Number of items the sketch tracks per potential heavy hitter. Keeps the estimation error
below a quarter of the share threshold."""


def audit_export_files(manifests: DataFrame, lines: DataFrame) -> DataFrame:
    """Classify each listed or landed file as ``ok``, ``missing`` or ``unlisted``."""
    count_mismatch = col("blobcount") != array_size("file_names")
    manifest_files = exports.listed_files(
        exports.distinct_exports(manifests).withColumn("miscounted", count_mismatch)
    )
    files = (
        union_by_name([manifest_files, exports.count_file_lines(lines)])
        .groupBy("rootdirectory", "blob_name")
        .agg(
            count("export_id").alias("manifest_count"),
            sum_or_zero(col("line_count"), COUNT).alias("line_count"),
            coalesce(bool_or("miscounted"), lit(False)).alias("miscounted"),
        )
    )
    status = (
        when(col("line_count") == 0, "missing")
        .when(col("manifest_count") == 0, "unlisted")
        .otherwise("ok")
    )
    return files.select(*files.columns[:-1], status.alias("status"), "miscounted")


def export_row_count_trend(manifests: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare row counts between consecutive complete exports of the same month and currency.

    Snapshots of an open month are expected only to grow.
    """
    candidates = exports.filter_known_scope(exports.distinct_exports(manifests))
    complete = exports.validate_exports(
        candidates, exports.count_file_lines(lines)
    ).filter(exports.is_usable())
    window = Window.partitionBy(*exports.SCOPE_COLUMNS).orderBy(*exports.RECENCY_ORDER)
    growth = col("row_count") - lag("row_count").over(window)
    trend = (
        when(growth > 0, "grew").when(growth == 0, "stalled").when(growth < 0, "shrank")
    )
    return complete.select(
        "export_id",
        *exports.SCOPE_COLUMNS,
        "createddatetime",
        "row_count",
        growth.alias("growth"),
        trend.otherwise("first").alias("trend"),
    )


def diff_export_snapshots(manifests: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the usage added, removed or restated between consecutive valid exports.

    Lines are parsed once. Each line contributes to the diffs against both the previous and the
    next export, so all diffs are computed in a single aggregation.
    """
    fields = ["SubscriptionId", "ResourceURI", "MeterId", "UsageDate"]
    keys = [field.lower() for field in fields]
    records = materialize(
        _parse_export_lines(lines, fields).select(
            "file_key", "reason", *keys, "billingpretaxtotal"
        )
    )
    valid_exports = _get_valid_exports(manifests, records.withColumn("lines", lit(1)))

    window = Window.partitionBy(*_SERIES_KEYS).orderBy(*exports.RECENCY_ORDER)
    pair_rows = stack(
        lit(2),
        *(col("own_id"), col("previous_id"), lit(False)),
        *(col("next_id"), col("own_id"), lit(True)),
    )
    pair_keys = ["export_id", "prev_export_id"]
    pairs = (
        valid_exports.select(
            "rootdirectory",
            "file_names",
            col("export_id").alias("own_id"),
            lag("export_id").over(window).alias("previous_id"),
            lead("export_id").over(window).alias("next_id"),
        )
        .select(
            "rootdirectory", "file_names", pair_rows.alias(*pair_keys, "is_earlier")
        )
        .dropna(subset=pair_keys)
    )

    is_earlier = col("is_earlier")
    cost = exact_cost(col("billingpretaxtotal"))
    totals = (
        exports.lines_of(
            records, pairs, *pair_keys, "is_earlier", spread_by="billingpretaxtotal"
        )
        .groupBy(*pair_keys, *keys)
        .agg(
            count_if(is_earlier).alias("prev_rows"),
            count_if(~is_earlier).alias("curr_rows"),
            sum_or_zero(when(is_earlier, cost), COST).alias("prev_cost"),
            sum_or_zero(when(~is_earlier, cost), COST).alias("curr_cost"),
        )
    )
    has_changed = expr("prev_rows != curr_rows OR prev_cost != curr_cost")
    change_type = when(col("prev_rows") == 0, "added").when(
        col("curr_rows") == 0, "removed"
    )
    return totals.filter(has_changed).select(
        "export_id",
        *keys,
        "prev_export_id",
        change_type.otherwise("restated").alias("change_type"),
        "prev_rows",
        "curr_rows",
        "prev_cost",
        "curr_cost",
    )


def usage_arrival_curve(manifests: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute completeness per valid export and usage date, relative to the latest export."""
    line_counts = materialize(
        _parse_export_lines(lines)
        .groupBy("file_key", "reason", "usagedate")
        .agg(count("*").alias("lines"))
    )
    window = Window.partitionBy(*_SERIES_KEYS).orderBy(
        *map(desc, exports.RECENCY_ORDER)
    )
    valid_exports = _get_valid_exports(manifests, line_counts)
    daily_counts = (
        exports.listed_files(
            valid_exports.withColumn("is_final", row_number().over(window) == 1)
        )
        .join(line_counts.dropna(subset=["usagedate"]), "file_key")
        .groupBy(*_SERIES_KEYS, "export_id", "createddatetime", "is_final", "usagedate")
        .agg(F.sum("lines").alias("row_count"))
    )
    final_rows = F.max(when(col("is_final"), col("row_count")).otherwise(0))
    final_rows = final_rows.over(Window.partitionBy(*_SERIES_KEYS, "usagedate"))
    return daily_counts.select(
        "export_id",
        "usagedate",
        datediff(utc_date(col("createddatetime")), "usagedate").alias("age_days"),
        "row_count",
        final_rows.alias("final_rows"),
        try_divide("row_count", final_rows).alias("completeness"),
    )


def approx_heavy_subscriptions(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find subscriptions that account for at least ``min_share`` of an export directory's records.

    Uses a fixed-size frequent-items sketch instead of exact counts per subscription. False
    positives are possible, but subscriptions below half of ``min_share`` are never reported.
    """
    record = parse_object(col("line_text"), "struct<SubscriptionId:variant>")
    parsed = spread(lines).select(
        "rootdirectory", explode(array(record["SubscriptionId"])).alias("value")
    )
    records = parsed.select(
        "rootdirectory", string_value(col("value")).alias("subscriptionid")
    )
    top_k = int(2 / min_share)
    max_tracked = int(_SKETCH_ITEMS_PER_SHARE / min_share)
    directory_stats = (
        records.dropna(subset=["subscriptionid"])
        .groupBy("rootdirectory")
        .agg(
            count("*").alias("total_rows"),
            expr(f"approx_top_k(subscriptionid, {top_k}, {max_tracked})").alias("top"),
        )
    )
    return (
        directory_stats.select(
            "*", inline("top").alias("subscriptionid", "estimated_rows")
        )
        .filter(col("estimated_rows") >= 0.75 * min_share * col("total_rows"))
        .select("rootdirectory", "subscriptionid", "total_rows", "estimated_rows")
    )


def _parse_export_lines(lines: DataFrame, text_keys: Iterable[str] = ()) -> DataFrame:
    return usage.parse_lines(exports.with_file_key(spread(lines)), text_keys)


def _get_valid_exports(manifests: DataFrame, line_counts: DataFrame) -> DataFrame:
    """Return the valid exports with non-null series keys.

    ``line_counts`` provides ``lines`` counts by ``file_key`` and ``reason``.
    """
    file_stats = line_counts.groupBy("file_key").agg(
        F.sum("lines").alias("line_count"),
        F.sum(when(col("reason").isNotNull(), col("lines"))).alias("bad_lines"),
    )
    candidates = exports.distinct_exports(manifests).dropna(subset=list(_SERIES_KEYS))
    return materialize(
        exports.validate_exports(candidates, file_stats).filter(exports.is_usable())
    )
