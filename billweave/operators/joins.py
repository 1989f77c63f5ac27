"""Join helpers that handle data skew in the join key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from billweave.runtime import materialize

PUSHDOWN_ROWS = 1_000
BROADCAST_BYTES = 32 * 1024 * 1024

_SALTS = 64
"""One salt per bit of a long, so a group's salt bitmask fits a fixed-width aggregation buffer."""


def join_lookup(
    facts: DataFrame, lookup: DataFrame, *keys: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` with few rows per key; ``how`` is ``inner`` or ``left``.

    The join strategy depends on the measured size of the lookup:

    * A small lookup of up to ``PUSHDOWN_ROWS`` rows is collected once and broadcast. For inner
      joins, its keys are pushed down to the fact scan to skip partitions and row groups.
    * A lookup of up to ``BROADCAST_BYTES`` is also broadcast. For inner joins, its key range is
      used as the filter, which also triggers dynamic partition pruning.
    * Anything larger uses a salted join on a hash of the ``spread_by`` column. This is the only
      case that shuffles the facts.

    If the lookup is both large and expensive, call :func:`materialize` on it first so that it is
    computed and written only once.
    """
    head = lookup.limit(PUSHDOWN_ROWS + 1).toArrow()
    if head.num_rows <= PUSHDOWN_ROWS and head.nbytes <= BROADCAST_BYTES:
        if how == "inner":
            for key in keys:
                facts = facts.filter(_is_in(key, head[key].unique().to_pylist()))
        return facts.join(
            broadcast(lookup.sparkSession.createDataFrame(head)), [*keys], how
        )

    lookup = materialize(lookup)
    size_bytes, *key_ranges = lookup.agg(
        F.sum(octet_length(to_json(struct("*")))),
        *[array(F.min(key), F.max(key)) for key in keys],
    ).first()
    if size_bytes <= BROADCAST_BYTES:
        if how == "inner":
            for key, (min_value, max_value) in zip(keys, key_ranges, strict=True):
                lookup = lookup.filter(col(key).between(min_value, max_value))
        return facts.join(broadcast(lookup), [*keys], how)
    return salted_join(facts, lookup, *keys, spread_by=spread_by, how=how)


def salted_join(
    facts: DataFrame, lookup: DataFrame, *keys: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join on skewed keys by salting ``facts`` and replicating ``lookup`` rows for each salt."""
    salted = _with_salt(facts, spread_by)
    if facts.isStreaming:
        # A stream's salts are not known in advance, so set every bit in the mask.
        lookup = lookup.withColumn("_salts", lit(-1).cast("long"))
    else:
        lookup = salted.groupBy(*keys).agg(_salt_bitmask()).join(lookup, [*keys])
    return salted.join(
        _replicate_per_salt(lookup).hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    spread_by: str,
    having: Column | None = None,
) -> DataFrame:
    """Add group-level ``aggregates`` to each row, using null-safe key matching.

    A window function would shuffle each group into a single task. Instead, this uses map-side
    aggregation and joins the totals back to the rows, salted by ``spread_by``. Adaptive query
    execution can split that join further. Rows in groups that fail ``having`` are dropped.
    """
    salted = _with_salt(rows, spread_by)
    totals = salted.groupBy(*keys).agg(*aggregates, _salt_bitmask())
    if having is not None:
        totals = totals.filter(having)
    key_aliases = {name: f"_group_{name}" for name in [*keys, "_salt"]}
    replicated = _replicate_per_salt(totals).withColumnsRenamed(key_aliases)
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    # Force a sort-merge join: both sides grow with the data, even if their compressed file sizes
    # look small to the planner.
    return salted.join(replicated.hint("merge"), conditions).drop(
        "_salt", *key_aliases.values()
    )


def _is_in(key: str, values: list) -> Column:
    if values and all(type(value) is int for value in values):
        # A SQL string needs a single JVM call, whereas isin() makes one per value.
        return expr(f"`{key}` IN ({', '.join(map(str, values))})")
    return col(key).isin(values)


def _with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    # The salt must be deterministic so that a retried task sends each row to the same partition.
    return rows.withColumn("_salt", pmod(xxhash64(spread_by), lit(_SALTS)).cast("int"))


def _salt_bitmask() -> Column:
    return bit_or(expr("shiftleft(1L, _salt)")).alias("_salts")


def _replicate_per_salt(df: DataFrame) -> DataFrame:
    """Replicate each row once per salt in its bitmask, so single-row groups do not fan out."""
    all_salts = explode(sequence(lit(0), lit(_SALTS - 1)))
    replicated = df.withColumn("_salt", all_salts)
    return replicated.filter(bit_get("_salts", "_salt") == 1).drop("_salts")
