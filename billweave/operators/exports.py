"""List and validate the files of usage exports, and select the latest usable export.

An *export* is a full month-to-date snapshot of one billing month in one currency. Its manifest may
be delivered more than once. A line's source file is identified by ``file_key`` when read from a
landing folder, and by ``rootdirectory`` and ``blob_name`` when read from a table.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    posexplode_outer,
    row_number,
    when,
)

from billweave.functions import locations
from billweave.functions.usage import non_empty
from billweave.operators.frames import union_by_name
from billweave.operators.joins import join_lookup
from billweave.operators.sequences import latest_by
from billweave.runtime import materialize

RECENCY_ORDER = ("createddatetime", "export_id")
"""Sort keys that order exports from oldest to newest, regardless of arrival order."""

SCOPE_COLUMNS = ("billing_month", "currency")
"""Columns that identify the data an export covers."""

FILE_NAME_COLUMNS = ("rootdirectory", "blob_name")

_CANDIDATE_GROWTH = 4


def distinct_exports(manifests: DataFrame) -> DataFrame:
    """Return one row per export, with its ``file_names`` and the scope parsed from its path."""
    directory = col("rootdirectory")
    month = locations.segment(directory, "BillingMonth")
    return manifests.dropDuplicates(["id"]).select(
        col("id").alias("export_id"),
        "createddatetime",
        "rootdirectory",
        "blobcount",
        col("blobs.name").alias("file_names"),
        month.alias("month_segment"),
        locations.segment_month(month).alias("billing_month"),
        locations.segment(directory, "Currency").alias("currency"),
    )


def expand_manifests(manifests: DataFrame) -> DataFrame:
    """Explode manifests into one row per export and listed file, with its download location.

    An export with no files yields a single row with ``blob_pos`` 0.
    """
    directory = col("rootdirectory")
    path = col("container_path")
    files = distinct_exports(manifests).select(
        "export_id",
        locations.account_url(directory).alias("account_url"),
        locations.container_path(directory).alias("container_path"),
        posexplode_outer("file_names").alias("position", "blob_name"),
    )
    file_url = concat_ws("/", "account_url", non_empty(path), "blob_name")
    return files.select(
        "export_id",
        coalesce(col("position") + 1, lit(0)).alias("blob_pos"),
        "blob_name",
        "account_url",
        "container_path",
        when(path.isNotNull() & col("blob_name").isNotNull(), file_url).alias(
            "file_url"
        ),
        locations.segment(path, "PartnerTenantId").alias("tenant_id"),
        locations.segment_month(locations.segment(path, "BillingMonth")).alias(
            "billing_month"
        ),
        locations.segment(path, "Currency").alias("currency"),
    )


def with_file_key(df: DataFrame) -> DataFrame:
    """Add ``file_key``, derived from ``rootdirectory`` and ``blob_name``."""
    return df.withColumn("file_key", locations.file_key(*map(col, FILE_NAME_COLUMNS)))


def listed_files(exports: DataFrame) -> DataFrame:
    """Return one row per export and distinct listed file, with ``blob_name`` and ``file_key``."""
    files = exports.withColumn("blob_name", explode(array_distinct("file_names")))
    return with_file_key(files).drop("file_names")


def lines_of(
    lines: DataFrame, exports: DataFrame, *carried: str, spread_by: str = "line_text"
) -> DataFrame:
    """Return the lines of the files in ``exports``, with ``file_key`` and the ``carried`` columns.

    Other files in a landing folder, and other row groups in a table, are pruned from the scan.
    """
    join_keys = ("file_key",) if "file_key" in lines.columns else FILE_NAME_COLUMNS
    files = listed_files(exports).select(
        *dict.fromkeys([*join_keys, "file_key", *carried])
    )
    return join_lookup(lines, files.distinct(), *join_keys, spread_by=spread_by)


def count_file_lines(lines: DataFrame) -> DataFrame:
    """Compute each file's physical ``line_count``. Nothing is parsed, so ``bad_lines`` is 0."""
    aggregates = [count("*").alias("line_count"), lit(0).alias("bad_lines")]
    if "file_key" in lines.columns:
        return lines.groupBy("file_key").agg(*aggregates)
    return with_file_key(lines.groupBy(*FILE_NAME_COLUMNS).agg(*aggregates))


def validate_files(parsed_lines: DataFrame) -> DataFrame:
    """Count each file's lines (``line_count``) and those that cannot be loaded (``bad_lines``)."""
    by_file = parsed_lines.groupBy("file_key")
    return by_file.agg(
        count("*").alias("line_count"), count("reason").alias("bad_lines")
    )


def validate_exports(exports: DataFrame, file_stats: DataFrame) -> DataFrame:
    """Add each export's ``row_count`` and ``flaw``, using the line counts in ``file_stats``.

    ``flaw`` is ``empty`` (no files listed), ``incomplete`` (a listed file has no lines),
    ``unreadable`` (a line is invalid), or null for a usable export.
    """
    files = (
        listed_files(exports)
        .select("export_id", "file_key")
        .join(file_stats, "file_key", "left")
    )
    totals = files.groupBy("export_id").agg(
        F.sum("line_count").alias("row_count"),
        bool_or(col("line_count").isNull()).alias("_lacks_file"),
        bool_or(col("bad_lines") > 0).alias("_has_bad_line"),
    )
    failure_reason = (
        when(col("_lacks_file").isNull(), "empty")
        .when(col("_lacks_file"), "incomplete")
        .when(col("_has_bad_line"), "unreadable")
    )
    joined = exports.join(totals, "export_id", "left")
    return joined.select(*exports.columns, "row_count", failure_reason.alias("flaw"))


def is_usable() -> Column:
    """Return whether an export passed validation."""
    return col("flaw").isNull()


def filter_known_scope(exports: DataFrame) -> DataFrame:
    """Keep the exports whose directory path contains a currency and a valid month."""
    return exports.dropna(subset=list(SCOPE_COLUMNS))


def latest_usable_exports(validated: DataFrame) -> DataFrame:
    """Return the latest export that passed validation for each month and currency."""
    return latest_by(validated.filter(is_usable()), SCOPE_COLUMNS, *RECENCY_ORDER)


def latest_export(exports: DataFrame) -> DataFrame:
    """Return the latest export, if any."""
    return exports.orderBy(*map(desc, RECENCY_ORDER)).limit(1)


def validate_latest_first(
    exports: DataFrame,
    get_file_stats: Callable[[DataFrame], DataFrame],
    scope: Sequence[str] = SCOPE_COLUMNS,
) -> DataFrame:
    """Validate exports, newest first, until each ``scope`` has a usable one or none remain.

    Hourly snapshots add up to hundreds of times a month's data, and the latest is almost always
    valid. Each pass therefore looks further back only for scopes with no usable export yet,
    skipping the files of other older exports. ``get_file_stats`` returns per-file line counts for
    a batch of exports. The result contains only the exports that were checked.
    """
    newest_first = Window.partitionBy(*scope).orderBy(*map(desc, RECENCY_ORDER))
    ranked = materialize(exports.withColumn("_rank", row_number().over(newest_first)))
    results: list[DataFrame] = []
    pending, max_rank = ranked, 1
    while True:
        candidates = pending.filter(col("_rank") <= max_rank).drop("_rank")
        results.append(
            materialize(validate_exports(candidates, get_file_stats(candidates)))
        )
        validated = union_by_name(results)
        older = ranked.filter(col("_rank") > max_rank)
        pending = older.join(validated.filter(is_usable()), list(scope), "left_anti")
        if pending.isEmpty():
            return validated
        max_rank *= _CANDIDATE_GROWTH
