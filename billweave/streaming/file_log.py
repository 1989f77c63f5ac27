"""Track changes to a table whose partitions can be overwritten as well as appended to."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, replace, struct, url_decode
from pyspark.sql.types import BooleanType, StructType

from billweave import filesystem
from billweave.operators.joins import join_lookup
from billweave.schemas import COUNT, TEXT, table_schema
from billweave.sinks.batches import BatchLog, KeyedTable

_FILE_LOG_SCHEMA = table_schema(
    {"file_path": TEXT, "added_in": COUNT, "is_live": BooleanType()}
)
_PARTITION_SUFFIX_PATTERN = r"(?:/[^/]*=[^/]*)*/[^/]*$"


def with_file_path(stream: DataFrame) -> DataFrame:
    """Add an empty ``file_path`` if the stream has none. Such rows are never retracted."""
    return (
        stream
        if "file_path" in stream.columns
        else stream.withColumn("file_path", lit(""))
    )


def composite_key(*columns: str) -> Column:
    """Combine columns into a null-safe join key for :func:`get_totals_for_keys`."""
    return struct(*columns).alias("_key")


def get_totals_for_keys(
    keys: DataFrame, totals: DataFrame, also: Column | None = None
) -> DataFrame:
    """Return the ``totals`` for the distinct ``keys``, with nulls for a key that has no rows left.

    Both inputs are already grouped by the same :func:`composite_key`, so the join adds no shuffle.
    Totals matching the ``also`` predicate are returned even if their key is not in ``keys``.
    """
    if also is None:
        selected = keys.join(totals, "_key", "left")
    else:
        flagged_keys = keys.withColumn("_is_touched", lit(True))
        selected = flagged_keys.join(totals, "_key", "full").filter(
            col("_is_touched") | also
        )
    return selected.select("_key.*", *totals.drop("_key").columns)


class FileLog:
    """Tracks the rows derived from each source file and retracts them when the file is deleted.

    A reloaded partition arrives as new files, and its old files are detected as missing in the
    same batch. Totals computed from this log therefore match the table without double counting.
    A partition deleted without replacement is detected in the next batch. Returned rows include
    the ``batch`` that added them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        schema_with_path = StructType([*schema]).add("file_path", TEXT)
        self._rows = BatchLog(spark, folder, schema_with_path, partition_by)
        self._files = KeyedTable(
            spark, f"{folder}_files", _FILE_LOG_SCHEMA, ["file_path", "added_in"]
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch of rows with their ``file_path``. Return the added and retracted rows."""
        self._rows.append(batch_df, batch_id)
        new_files = self._rows.read([batch_id]).select(
            "file_path", col("batch").alias("added_in")
        )
        changes = new_files.distinct().withColumn("is_live", lit(True))
        if batch_id:
            changes = changes.union(
                self._missing(batch_id).withColumn("is_live", lit(False))
            )
        return self._rows_of(self._files.upsert(changes, batch_id))

    def read(self, batch_id: int) -> DataFrame:
        """Return the rows of all live files as of ``batch_id``, inclusive."""
        return self._rows_of(self._files.read(before=batch_id + 1).filter("is_live"))

    def _missing(self, batch_id: int) -> DataFrame:
        candidates = self._files.read(before=batch_id).filter(
            col("is_live") & (col("file_path") != "")
        )
        table_uri = regexp_replace("file_path", _PARTITION_SUFFIX_PATTERN, "")
        # Spark reports paths as URIs, where "+" is literal and must not be decoded to a space.
        folders = candidates.select(
            url_decode(replace(table_uri, lit("+"), lit("%2B")))
        ).distinct()
        for (folder,) in folders.collect():
            reader = self._spark.read.format("binaryFile").option(
                "recursiveFileLookup", True
            )
            existing_files = reader.load(filesystem.escape_glob(folder))
            candidates = candidates.join(
                existing_files.select("_metadata.file_path"), "file_path", "left_anti"
            )
        return candidates

    def _rows_of(self, files: DataFrame) -> DataFrame:
        batch_ids = [
            batch_id for (batch_id,) in files.select("added_in").distinct().collect()
        ]
        file_keys = files.select("file_path", col("added_in").alias("batch"))
        rows = self._rows.read(batch_ids)
        matched_rows = join_lookup(
            rows, file_keys, "file_path", "batch", spread_by=rows.columns[0]
        )
        return matched_rows.drop("file_path")
