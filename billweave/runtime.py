"""Spark session setup, shared scratch storage and runtime reporting."""

import logging
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from weakref import WeakSet

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import lit, shiftright
from pyspark.sql.types import StructType

from billweave import filesystem

logger = logging.getLogger("billweave")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
FINDINGS_SETTING = "spark.billweave.findings.dir"
MAX_LOGGED_FINDINGS = 10

# This setting also acts as the minimum split size; 512 KB holds about 20,000 usage rows.
_SMALL_SPLIT_SETTINGS = {"spark.sql.files.openCostInBytes": "512k"}
# A split decompresses to about 50x its size, and by default a task sorts all of it by partition.
# Concurrent writers avoid that sort; if the writer limit is exceeded, only the rest is sorted.
_BOUNDED_WRITE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}

SESSION_SETTINGS = {
    **_SMALL_SPLIT_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Large enough to reuse generated code across loads and micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Listing a few hundred paths on the driver is faster than a job with one task per path.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.ui.enabled": "false",
}

_scope_folders: ContextVar[list[str]] = ContextVar("scope_folders")
_materialized: WeakSet[DataFrame] = WeakSet()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. The master and resources are left to ``spark-submit``."""
    merged = {"spark.app.name": "billweave", **SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.config(map=merged).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Allow small input splits inside a ``with`` block, without overriding existing settings."""
    defaults = {
        key: value
        for key, value in _SMALL_SPLIT_SETTINGS.items()
        if not spark.conf.get(key, None)
    }
    return session_settings(spark, defaults)


@contextmanager
def bounded_writes(spark: SparkSession) -> Iterator[None]:
    """Bound per-task memory in partitioned writes, regardless of table size."""
    with use_small_splits(spark), session_settings(spark, _BOUNDED_WRITE_SETTINGS):
        yield


def compute_task_count(df: DataFrame, rows_per_task: int) -> int:
    """Return the number of tasks needed for ``df``, at least one per core. Triggers a count."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_task)
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder that is accessible to all executors and survives executor loss.

    On a cluster, it must be configured in ``spark.checkpoint.dir``. Only local sessions fall back
    to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="billweave-"))
    return sc.getCheckpointDir()


def make_unique_name(purpose: str) -> str:
    """Generate a scratch folder or table name that is unique across runs."""
    return f"billweave_{purpose}_{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder under the shared folder and return its path.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise on application exit.
    """
    folder = filesystem.make_folder(
        spark, f"{get_shared_folder(spark)}/{make_unique_name(purpose)}"
    )
    filesystem.remove_on_exit(spark, folder)
    _scope_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Clean up scratch folders created inside a ``with`` block, for long-running applications."""
    folders: list[str] = []
    token = _scope_folders.set(folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in folders:
            filesystem.remove_early(spark, folder)


def materialize(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    This truncates the lineage, and the result survives executor loss. Unlike caching, it gives the
    planner an accurate size and lets later scans prune columns. ``options`` are passed to the
    Parquet writer. An already materialized DataFrame is returned unchanged.
    """
    if df in _materialized:
        return df
    spark = df.sparkSession
    folder = scratch_folder(spark, "step")
    df.write.mode("append").options(**(options or {})).parquet(folder)
    materialized_df = spark.read.schema(df.schema).parquet(folder)
    _materialized.add(materialized_df)
    return materialized_df


def spread(df: DataFrame, *partition_cols: str | Column) -> DataFrame:
    """Repartition a scan across all cores before parsing it or writing it as many files.

    Billing records compress so well that a few splits can take minutes to process. The shuffle
    co-locates rows with equal ``partition_cols``. A scan that already has enough partitions for
    more than half of the cores is returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism, *partition_cols)
    )


def id_block(id_column: str) -> Column:
    """Bucket ids into blocks of 65,536 consecutive values to bound the rows per group."""
    return shiftright(id_column, 16)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def report_findings(
    findings: DataFrame, description: str, level: int = logging.WARNING
) -> None:
    """Log the ``findings``, if there are any.

    Above ``MAX_LOGGED_FINDINGS``, write the full set as JSON Lines and log a sample with the output
    path. The output goes under ``FINDINGS_SETTING``, or the shared folder if that is unset, and is
    never deleted.
    """
    examples = [row.asDict() for row in findings.take(MAX_LOGGED_FINDINGS + 1)]
    if len(examples) > MAX_LOGGED_FINDINGS:
        spark = findings.sparkSession
        parent = spark.conf.get(FINDINGS_SETTING, None) or get_shared_folder(spark)
        folder = f"{parent}/{make_unique_name('findings')}"
        findings.write.json(folder)
        count = spark.read.text(folder).count()
        logger.log(
            level,
            "%d %s, such as %s; all are listed in %s",
            count,
            description,
            examples,
            folder,
        )
    elif examples:
        logger.log(level, "%d %s, such as %s", len(examples), description, examples)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect rows needed to build a plan or table. Raise ``ValueError`` above ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"there are more than {limit} {description}")
    return rows
