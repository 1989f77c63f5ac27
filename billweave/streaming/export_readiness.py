"""Track export readiness by matching incoming manifests with landed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from billweave.schemas import COUNT, TEXT, table_schema
from billweave.sinks.batches import KeyedTable
from billweave.streaming.micro_batches import start_stream, store_changes

_FILE_KEY = ["rootdirectory", "blob_name"]
_FILE_EVENTS_SCHEMA = table_schema(
    {"export_id": TEXT, "rootdirectory": TEXT, "blob_name": TEXT, "line_count": COUNT}
)
_READINESS_SCHEMA = table_schema(
    {
        "export_id": TEXT,
        "listed_files": COUNT,
        "landed_files": COUNT,
        "line_count": COUNT,
        "status": TEXT,
    }
)


class ExportReadiness:
    """Tracks whether each export is ``empty``, ``waiting`` for files or ``ready``.

    A stream-stream join would have to keep every line in state. Instead, both streams are mapped
    to file events (listed in a manifest, or landed as lines), and the state holds one counter
    per distinct event.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._sightings = KeyedTable(
            spark, f"{folder}/files", _FILE_EVENTS_SCHEMA, ["export_id", *_FILE_KEY]
        )
        self._exports = KeyedTable(
            spark, f"{folder}/exports", _READINESS_SCHEMA, ["export_id"]
        )

    def start(
        self,
        manifests: DataFrame,
        lines: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query on a stream of manifests and a stream of export lines."""
        listed_files = manifests.select(
            col("id").alias("export_id"),
            "rootdirectory",
            explode_outer("blobs.name").alias("blob_name"),
        )
        file_events = (
            listed_files.unionByName(lines.select(*_FILE_KEY), allowMissingColumns=True)
            .groupBy("export_id", *_FILE_KEY)
            .agg(count_if(col("export_id").isNull()).alias("line_count"))
        )
        return start_stream(file_events, self._update, self._folder, trigger_interval)

    def read(self) -> DataFrame:
        """Return the current status of every export."""
        return self._exports.read()

    def _update(self, changes: DataFrame, batch_id: int) -> None:
        changes = store_changes(self._sightings, changes, batch_id)
        file_events = self._sightings.read(before=batch_id + 1)
        is_manifest_entry = col("export_id").isNotNull()
        listed_files = file_events.filter(is_manifest_entry).drop("line_count")
        landed_files = file_events.filter(~is_manifest_entry).drop("export_id")

        exports_with_new_lines = listed_files.join(
            changes, _FILE_KEY, "left_semi"
        ).select("export_id")
        affected_exports = changes.select("export_id").union(exports_with_new_lines)
        counts = (
            listed_files.join(affected_exports, "export_id", "left_semi")
            .join(landed_files, _FILE_KEY, "left")
            .groupBy("export_id")
            .agg(
                count("blob_name").alias("listed_files"),
                count("line_count").alias("landed_files"),
                coalesce(F.sum("line_count"), lit(0)).alias("line_count"),
            )
        )
        status = (
            when(col("listed_files") == 0, "empty")
            .when(col("landed_files") == col("listed_files"), "ready")
            .otherwise("waiting")
        )
        self._exports.upsert(counts.withColumn("status", status), batch_id)
