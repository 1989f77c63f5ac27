"""Track which export each monthly partition of a usage table was loaded from.

Each partition folder holds a provenance file with a hash of its data file names. Deleting,
overwriting or appending to the partition invalidates it, so the next refresh reloads that month.
"""

import hashlib
import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    timestamp_micros,
    unix_micros,
)

from billweave import filesystem
from billweave.sinks.partitioned import PartitionedTable

_PROVENANCE_FILE = "_export.json"
_PROVENANCE_SCHEMA = (
    "billing_month date, currency string, export_id string, created long, files string"
)


def record_loaded_exports(table: PartitionedTable, loaded_exports: DataFrame) -> None:
    """Record each of ``loaded_exports`` as the sole source of its monthly partition."""
    created = unix_micros("createddatetime").alias("created")
    for export in loaded_exports.select(
        "billing_month", "currency", "export_id", created
    ).collect():
        folder = f"{table.folder()}/billing_month={export.billing_month}"
        provenance_json = json.dumps(
            {**export.asDict(), "files": _hash_file_names(table, folder)}, default=str
        )
        filesystem.write_text(
            table.spark, f"{folder}/{_PROVENANCE_FILE}", provenance_json
        )


def read_loaded_exports(table: PartitionedTable) -> DataFrame:
    """Return the source export's month, currency, id and creation time per unchanged partition."""
    paths = filesystem.glob(
        table.spark, table.folder(), f"billing_month=*/{_PROVENANCE_FILE}"
    )
    provenance = {
        "text": [filesystem.read_text(table.spark, path) for path in paths],
        "present": [
            _hash_file_names(table, path.removesuffix(f"/{_PROVENANCE_FILE}"))
            for path in paths
        ],
    }
    created = timestamp_micros("created").alias("createddatetime")
    return (
        table.spark.createDataFrame(
            pa.table(provenance, pa.schema(dict.fromkeys(provenance, pa.string())))
        )
        .select("present", inline(array(from_json("text", _PROVENANCE_SCHEMA))))
        .filter(col("files") == col("present"))
        .select("billing_month", "currency", "export_id", created)
    )


def _hash_file_names(table: PartitionedTable, folder: str) -> str:
    data_files = filesystem.glob(table.spark, folder, "[^._]*")
    names = sorted(path.rpartition("/")[2] for path in data_files)
    return hashlib.sha256("/".join(names).encode()).hexdigest()
