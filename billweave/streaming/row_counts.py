"""Monitor the row counts of incoming usage exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string
from pyspark.sql.streaming import StreamingQuery

from billweave.functions.dates import utc_clock
from billweave.jobs.export_files import copy_export, read_export_copy
from billweave.operators import exports
from billweave.operators.frames import union_by_name
from billweave.runtime import materialize, report_findings
from billweave.schemas import COUNT, TEXT, TIMESTAMP, table_schema
from billweave.sinks.batches import KeyedTable
from billweave.sources.exports import read_export_files, stream_file_arrivals
from billweave.streaming.micro_batches import start_stream, woken_by
from billweave.streaming.refusals import RefusedExports

HOURLY = "1 hour"

# Log message template. Takes the time of day and the row count.
MESSAGE = "The row_count at %s is %d"

_LOG_SCHEMA = table_schema(
    {"export_id": TEXT, "observed_at": TIMESTAMP, "row_count": COUNT, "message": TEXT}
)


class RowCountMonitor:
    """Logs the row count of each complete export once and keeps a copy of the latest export.

    An export is counted once its manifest and all its files have arrived, in any order. Its
    files are read from ``export_folder``; the log and the copy are stored in ``folder``.
    """

    def __init__(self, spark: SparkSession, export_folder: str, folder: str):
        self._spark = spark
        self._export_folder = export_folder
        self._folder = folder
        self._log = KeyedTable(spark, f"{folder}/log", _LOG_SCHEMA, ["export_id"])
        self.refused = RefusedExports(spark, f"{folder}/refused")

    def start(
        self, manifests: DataFrame, trigger_interval: str | None = HOURLY
    ) -> StreamingQuery:
        """Start the query on a stream of manifests.

        With ``trigger_interval=None``, the query processes the available data and stops.
        """
        file_arrivals = stream_file_arrivals(self._spark, self._export_folder)
        return start_stream(
            woken_by(manifests, file_arrivals),
            self.observe,
            self._folder,
            trigger_interval,
        )

    def observe(self, manifests: DataFrame, batch: int) -> None:
        """Log the row counts for one batch of manifests. Replaying a batch is a no-op."""
        if self._log.changes.has(batch):
            return
        logged_exports = self._log.read(before=batch).select(
            "export_id", col("observed_at").alias("createddatetime")
        )
        pending_manifests = materialize(self.refused.with_retries(manifests, batch))
        new_exports = exports.distinct_exports(pending_manifests).join(
            logged_exports, "export_id", "left_anti"
        )
        lines = read_export_files(self._spark, self._export_folder)
        line_counts = exports.count_file_lines(exports.lines_of(lines, new_exports))
        validated = materialize(exports.validate_exports(new_exports, line_counts))

        rejected_exports = validated.filter(~exports.is_usable())
        report_findings(
            rejected_exports.select("export_id", "flaw"),
            "exports that are empty or lack files",
        )
        self.refused.record(pending_manifests, rejected_exports, batch)

        valid_exports = validated.filter(exports.is_usable())
        # Logged exports have null file names here; any copy was made in an earlier batch.
        to_copy = exports.latest_export(
            union_by_name([valid_exports, logged_exports])
        ).dropna(subset=["file_names"])
        if not to_copy.isEmpty():
            copy_export(lines, to_copy, self._folder)

        # Write the log last, because it marks the batch as committed.
        message = format_string(MESSAGE, utc_clock(col("createddatetime")), "row_count")
        entries = valid_exports.withColumns(
            {"observed_at": col("createddatetime"), "message": message}
        )
        self._log.upsert(entries, batch)

    def read(self) -> DataFrame:
        """Return the log, with one row per export."""
        return self._log.read()

    def read_newest(self) -> DataFrame:
        """Read the decompressed copy of the latest logged export."""
        return read_export_copy(self._spark, self._folder)
