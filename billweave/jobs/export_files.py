"""Jobs that conform, quarantine and snapshot landed usage export files."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from billweave import periods
from billweave.functions.locations import from_folder_name, to_folder_name
from billweave.operators import exports, usage
from billweave.operators.joins import join_lookup
from billweave.operators.lines import stamp_billing_month
from billweave.runtime import logger, materialize
from billweave.schemas import TEXT, USAGE, table_schema
from billweave.sinks.datasets import write_parquet
from billweave.sources import exports as landed
from billweave.sources.files import read_text

COPY_DATASET = "newest_export"

_FILE_KEYS = ("file_key", *exports.FILE_NAME_COLUMNS)
_COPY_SCHEMA = table_schema({"value": TEXT, "export": TEXT})


class Quarantine(NamedTuple):
    """The quarantined lines and the per-file ``accepted`` and ``rejected`` counts."""

    lines: DataFrame
    files: DataFrame


def conform_usage_records(
    spark: SparkSession, folder: str, month: str, currency: str
) -> DataFrame:
    """Parse all landed files for one ``yyyy-MM`` month and currency into the usage schema.

    Each record includes its source file and ``line_no``. Unlike a regular load, parsing is
    permissive: values that cannot be cast become null, and only lines that are not JSON objects
    are skipped. The number of skipped lines is logged.
    """
    billing_month = periods.first_day(month)
    records = usage.parse_lines(
        landed.read_placed_lines(spark, folder, month, currency)
    )
    parsed = materialize(records.drop("line_text"))
    is_skipped = col("reason").isin(*usage.NON_OBJECT_ERRORS).eqNullSafe(True)
    if skipped_count := parsed.filter(is_skipped).count():
        logger.warning("skipped %d lines that are no JSON object", skipped_count)
    conformed = stamp_billing_month(
        _with_line_locations(parsed.filter(~is_skipped), parsed, folder), billing_month
    )
    return conformed.select(*_FILE_KEYS, "line_no", *USAGE.names)


def quarantine_export_lines(
    spark: SparkSession, folder: str, output: str
) -> Quarantine:
    """Validate all landed lines and write ``<output>/bad_lines`` and ``<output>/file_counts``.

    The files are parsed once. For valid lines, only the file key and position are materialized.
    """
    is_bad = col("reason").isNotNull()
    bad_line_text = when(is_bad, col("line_text")).alias("line_text")
    parsed = usage.parse_lines(landed.read_placed_lines(spark, folder), text_keys=())
    validated = materialize(
        parsed.select("file_key", "place", "reason", "field_name", bad_line_text)
    )

    bad_lines = _with_line_locations(validated.filter(is_bad), validated, folder)
    file_counts = (
        validated.groupBy("file_key")
        .agg(count_if(~is_bad).alias("accepted"), count_if(is_bad).alias("rejected"))
        .join(landed.read_file_index(spark, folder), "file_key", "left")
    )
    bad_line_columns = [*_FILE_KEYS, "line_no", "line_text", "reason", "field_name"]
    return Quarantine(
        write_parquet(bad_lines.select(*bad_line_columns), f"{output}/bad_lines"),
        write_parquet(
            file_counts.select(*_FILE_KEYS, "accepted", "rejected"),
            f"{output}/file_counts",
        ),
    )


def _with_line_locations(
    selected_lines: DataFrame, all_lines: DataFrame, folder: str
) -> DataFrame:
    numbered = landed.with_line_numbers(selected_lines, all_lines)
    file_index = landed.read_file_index(selected_lines.sparkSession, folder)
    return join_lookup(
        numbered, file_index, "file_key", spread_by="line_no", how="left"
    )


def snapshot_latest_export(
    manifests: DataFrame, lines: DataFrame, currency: str, output: str
) -> DataFrame:
    """Write and return an uncompressed snapshot of the latest complete export in ``currency``.

    If no export has fully landed, the previous snapshot is retained.
    """
    candidates = exports.distinct_exports(manifests).filter(col("currency") == currency)
    validated = exports.validate_latest_first(
        candidates,
        lambda batch: exports.count_file_lines(exports.lines_of(lines, batch)),
        ["currency"],
    )
    latest = exports.latest_export(validated.filter(exports.is_usable()))
    if latest.isEmpty():
        logger.warning(
            "no %s export has fully landed; keeping the previous copy", currency
        )
    else:
        copy_export(lines, latest, output)
    return read_export_copy(lines.sparkSession, output)


def copy_export(lines: DataFrame, export: DataFrame, output: str) -> None:
    """Overwrite ``<output>/newest_export`` with the raw lines of a single export."""
    export_lines = exports.lines_of(lines, export, "export_id")
    snapshot = export_lines.select(
        "line_text", to_folder_name(col("export_id")).alias("export")
    )
    writer = snapshot.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("export").text(f"{output}/{COPY_DATASET}", compression="none")


def read_export_copy(spark: SparkSession, output: str) -> DataFrame:
    """Read the snapshot written by :func:`copy_export` as ``export_id`` and ``line_text``."""
    return read_text(
        spark, f"{output}/{COPY_DATASET}", _COPY_SCHEMA, lineSep="\n"
    ).select(
        from_folder_name(col("export")).alias("export_id"),
        col("value").alias("line_text"),
    )
