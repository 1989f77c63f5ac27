"""Read large numbers of small files from a file system mounted on every executor.

Spark's file sources list a few large folders in a single process, cache every file's status and
iterate over all files on each scan. Here the listing is a table that tasks build and read in
parallel.
"""

import os
import sys
from collections.abc import Iterator
from itertools import batched
from urllib.parse import quote, unquote_to_bytes

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from billweave.runtime import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_OPEN_COST_BYTES = 4096
_NAMES_PER_BATCH = 10_000


def read_whole_files(
    spark: SparkSession, folder: str, bytes_per_task: int
) -> DataFrame:
    """Return the URL-encoded ``file_path`` and ``content`` of each file currently under ``folder``.

    As in Spark's built-in sources, hidden and empty files are skipped, and a file is opened only if
    its ``content`` is used. The planner's size estimate covers only the listing, so join the
    contents with :func:`billweave.operators.joins.join_lookup`, which never broadcasts them.
    """
    parallelism = spark.sparkContext.defaultParallelism
    top_level_paths = pa.array(
        [_encode_path(entry.path) for entry in _iter_visible_entries(folder)],
        pa.string(),
    )
    entries_df = spark.createDataFrame(pa.table({"file_path": top_level_paths}))
    paths_df = entries_df.repartition(parallelism).mapInArrow(
        _list_files, entries_df.schema
    )
    # One folder may hold most of the files, so repartition before fetching sizes to avoid skew.
    size = arrow_udf(_get_file_sizes, "long")("file_path")
    listing_df = materialize(
        paths_df.repartition(parallelism, "file_path").withColumn("size", size)
    )

    files_df = listing_df.filter(col("size") > 0)
    (cost_bytes,) = files_df.agg(F.sum(col("size") + _OPEN_COST_BYTES)).first()
    repartitioned_df = files_df.repartition(
        max(parallelism, (cost_bytes or 0) // bytes_per_task), "file_path"
    )
    return repartitioned_df.select(
        "file_path",
        arrow_udf(_read_file_contents, "binary")("file_path").alias("content"),
    )


def _encode_path(path: str) -> str:
    return quote(os.fsencode(path), safe="/=")


def _decode_paths(paths: pa.Array) -> Iterator[str]:
    return (os.fsdecode(unquote_to_bytes(path)) for path in paths.to_pylist())


def _iter_visible_entries(folder: str) -> Iterator[os.DirEntry]:
    with os.scandir(folder) as entries:
        for entry in entries:
            is_marker = entry.name.startswith("_") and "=" not in entry.name
            if not (
                is_marker
                or entry.name.startswith(".")
                or entry.name.endswith("._COPYING_")
            ):
                yield entry


def _walk_files(path: str, is_folder: bool) -> Iterator[str]:
    if is_folder:
        for entry in _iter_visible_entries(path):
            yield from _walk_files(entry.path, entry.is_dir())
    else:
        yield _encode_path(path)


def _list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in _decode_paths(batch["file_path"]):
            for file_paths in batched(
                _walk_files(path, os.path.isdir(path)), _NAMES_PER_BATCH
            ):
                yield pa.record_batch({"file_path": list(file_paths)})


def _get_file_sizes(paths: pa.Array) -> pa.Array:
    return pa.array(
        [os.path.getsize(path) for path in _decode_paths(paths)], pa.int64()
    )


def _read_file_contents(paths: pa.Array) -> pa.Array:
    def read_bytes(path: str) -> bytes:
        with open(path, "rb", buffering=0) as file:
            return file.readall()

    return pa.array([read_bytes(path) for path in _decode_paths(paths)], pa.binary())
