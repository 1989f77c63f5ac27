"""Tests comparing the generic operators with brute-force results on skewed input."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count, spark_partition_id, when

from billweave.operators import frames, graphs, joins, sequences
from billweave.runtime import session_settings
from billweave.schemas import USAGE
from tests.builders import collect_sorted_rows

FORCED_SHUFFLE = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Return 6,000 rows where 50% have key 0 and 10% have a null key."""
    row_id = col("id")
    key = when(row_id % 2 == 0, 0).when(row_id % 10 != 1, row_id % 500)
    return spark.range(6_000).withColumn("key", key)


def largest_partition_fraction(df) -> float:
    sizes = Counter(
        partition_id for (partition_id,) in df.select(spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("limits", [{}, {"PUSHDOWN_ROWS": 3}, {"BROADCAST_BYTES": 3}])
def test_join_lookup_matches_plain_join_for_any_size(
    spark, skewed, monkeypatch, limits, how
):
    for name, value in limits.items():
        monkeypatch.setattr(joins, name, value)
    lookup_df = spark.createDataFrame(
        pa.table({"key": [0, 3, 3, 999, None], "label": list("abcde")})
    )
    joined_df = joins.join_lookup(skewed, lookup_df, "key", spread_by="id", how=how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )


def test_join_lookup_salts_hot_key_when_too_large_to_broadcast(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 3)
    with session_settings(spark, FORCED_SHUFFLE):
        joined_df = joins.join_lookup(
            skewed, spark.range(500).toDF("key"), "key", spread_by="id"
        )
        assert largest_partition_fraction(joined_df) < 0.25


def test_group_totals_are_added_to_every_row_without_partition_skew(spark, skewed):
    group_sizes = Counter(key for _, key in skewed.collect())
    with session_settings(spark, FORCED_SHUFFLE):
        totals_df = joins.with_group_totals(
            skewed, ["key"], count("*").alias("n"), spread_by="id"
        )
        assert collect_sorted_rows(totals_df) == [
            (row_id, key, group_sizes[key])
            for row_id, key in collect_sorted_rows(skewed)
        ]
        assert largest_partition_fraction(totals_df) < 0.25


def test_row_numbers_are_consecutive_across_partitions(spark, skewed):
    with session_settings(spark, FORCED_SHUFFLE):
        numbered_df = sequences.number_rows(skewed.dropna(), ["key", "id"], "number")
    row_numbers = [
        number
        for _, _, number in collect_sorted_rows(numbered_df, "key", "id", "number")
    ]
    assert row_numbers == list(range(1, 5_401))


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(1_500, spoke) for spoke in range(1_000, 1_400)],
        *[
            (rng.randrange(2_000, 2_200), rng.randrange(2_000, 2_200))
            for _ in range(120)
        ],
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(group)) for node, group in components.items() if node != min(group)
    )

    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edges, strict=True)), names=["a", "b"])
    )
    assert collect_sorted_rows(graphs.connected_components(edges_df)) == expected


def test_find_roots_handles_chains_orphans_and_cycles(spark):
    parents = {n: n - 1 for n in range(40)} | {
        50: None,
        60: 60,
        70: 71,
        71: 72,
        72: 70,
        73: 70,
    }
    nodes_df = spark.createDataFrame(
        pa.table({"id": list(parents), "up": list(parents.values())})
    )
    rootless_rows = [(n, None, None) for n in (60, 70, 71, 72, 73)]
    expected = [*[(n, 0, n) for n in range(40)], (50, 50, 0), *rootless_rows]
    assert collect_sorted_rows(graphs.find_roots(nodes_df, "id", "up")) == expected


def test_conform_to_schema_reorders_casts_adds_and_drops_columns(spark):
    batch_df = spark.sql("SELECT '2.5' AS Quantity, 7 AS PartnerId, 'x' AS Surplus")
    conformed_df = frames.conform_to_schema(batch_df, USAGE)
    assert conformed_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in USAGE
    ]
    non_null_values = {
        name: value
        for name, value in conformed_df.first().asDict().items()
        if value is not None
    }
    assert non_null_values == {"partnerid": "7", "quantity": 2.5}
