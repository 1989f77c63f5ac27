"""Plans for usage exports and their files."""

from pyspark.sql import DataFrame, SparkSession

from billweave.analytics import exports as audits
from billweave.jobs import export_files
from billweave.operators import exports
from billweave.plans import workspace
from billweave.plans.defaults import HOME_CURRENCY, OPEN_USAGE_MONTH
from billweave.runtime import scratch_folder
from billweave.sources.exports import read_manifests
from billweave.sources.tables import read_exports, read_table


def expand_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in each landed manifest, with their account, path, month and currency."""
    manifest_dir = workspace.prepare_manifests_folder(spark, data_dir)
    return exports.expand_manifests(read_manifests(spark, manifest_dir))


def conform_usage_records(
    spark: SparkSession,
    data_dir: str,
    month: str = OPEN_USAGE_MONTH,
    currency: str = HOME_CURRENCY,
) -> DataFrame:
    """Conform all parseable records for a month and currency to the usage schema."""
    landing_dir = workspace.landed_exports(spark, data_dir, keep_order=True)
    return export_files.conform_usage_records(spark, landing_dir, month, currency).drop(
        "file_key"
    )


def quarantine_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the landed lines that would fail a load, with the reason for each."""
    landing_dir = workspace.landed_exports(spark, data_dir, keep_order=True)
    output_dir = scratch_folder(spark, "quarantine")
    return export_files.quarantine_export_lines(
        spark, landing_dir, output_dir
    ).lines.drop("file_key")


def snapshot_latest_export(
    spark: SparkSession, data_dir: str, currency: str = HOME_CURRENCY
) -> DataFrame:
    """Copy the latest fully landed export, decompressed but otherwise unchanged."""
    return export_files.snapshot_latest_export(
        read_table(spark, data_dir, "export_manifests"),
        workspace.read_landed_export_lines(spark, data_dir),
        currency,
        scratch_folder(spark, "latest_export"),
    )


def audit_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the files listed in manifests against the files that landed."""
    return audits.audit_export_files(*read_exports(spark, data_dir))


def export_row_count_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track row counts across exports, flagging counts that decreased or did not change."""
    return audits.export_row_count_trend(*read_exports(spark, data_dir))


def diff_export_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find usage that was added, removed or restated between consecutive exports."""
    return audits.diff_export_snapshots(*read_exports(spark, data_dir))


def usage_arrival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of each day's usage in each export."""
    return audits.usage_arrival_curve(*read_exports(spark, data_dir))


def approx_heavy_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscriptions that account for at least 1% of an export directory's records."""
    return audits.approx_heavy_subscriptions(
        read_table(spark, data_dir, "export_lines")
    )
