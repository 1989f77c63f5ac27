"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Sort each shingle set by corpus-wide document frequency, rarest first. Similar sets must share
   a shingle in their short prefixes, so sets whose prefix shingles are all unique are pruned.
2. Deduplicate identical sets, keeping one representative.
3. Partition the remaining sets into shards of bounded size, co-locating likely matches. A join on
   prefix shingles finds the shard pairs that have candidates, and the sets each pair needs.
4. Filter and verify the candidates in each shard pair (a *tile*). Each pair of sets belongs to
   exactly one tile, and a tile returns one row per linked set, so a large group of near-duplicates
   is distributed over many tasks and its pairs are never materialized as rows.
5. Merge the per-tile results with connected components.

Counting every link in a near-duplicate group requires a tile for each pair of its shards. When only
the groups are needed, each shard is first compared with its neighbours, and a second pass checks
only candidates that are still in different groups. This gives the same groups, with linear work for
connected duplicates. Shards whose sets share a prefix shingle but are not connected must still be
compared pairwise.
"""

from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    first,
    greatest,
    lag,
    least,
    lit,
    md5,
    octet_length,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from billweave.llm.arrays import offsets_of, value_counts
from billweave.llm.batches import bytes_of
from billweave.llm.blocks import KEY_BITS, to_keys, reduce_across_corpus
from billweave.llm.prefix_filter import PrefixIndex, prefix_lengths
from billweave.llm.tables import pack_rows, partition_count, store
from billweave.llm.words import LOWER_CASE, ngram_hashes, split_words
from billweave.operators.graphs import connected_components
from billweave.operators.joins import join_lookup, with_group_totals
from billweave.runtime import id_block

SHARD_WEIGHT = 1 << 18
SET_WEIGHT = 256
"""Fixed weight added to each set's size, to bound both the shingle and set counts of a shard."""

_NODE = "struct<doc_id: long, text_hash: long>"
_MEETING = ("shingle", "shard", "other")
_PROFILE = "doc_id long, text_hash long, n_shingles long, family long, prefix array<long>, shared binary"


class _ShingleSets(NamedTuple):
    keys: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    *,
    count_links: bool = True,
) -> DataFrame:
    """Find connected components of documents linked by at least ``percent`` Jaccard similarity.

    A document's shingle set is its distinct n-grams of ``shingle_words`` words, with ASCII letters
    lowercased. A shorter text is a single shingle. The result has ``doc_id``, ``n_shingles``,
    ``component_id`` (the minimum id in the component), ``n_links`` (the number of similar
    documents, including exact duplicates), ``is_first`` (true for exactly one document per
    component) and ``text_hash``. Disabling ``count_links`` omits ``n_links`` and makes large
    components much cheaper to compute.

    Documents with null text or no words have an empty set and no links. Rows with the same id and
    text are deduplicated into one output row. Rows with the same id but different text remain
    separate, with ``text_hash`` as the tiebreaker. Rows with a null id have no links and a null
    ``component_id``.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError("shingle_words must be positive, and percent from 1 to 100")
    node = struct("doc_id", "text_hash")
    # A set with a shingle that is unique in the corpus cannot be an exact duplicate.
    has_unique = octet_length("shared") < 8 * col("n_shingles")
    set_id = md5(
        when(has_unique, to_json(node).cast("binary")).otherwise(col("shared"))
    )
    profiles = store(
        reduce_across_corpus(
            docs,
            partial(_shingle_sets, shingle_words=shingle_words),
            np.add,
            partial(_sort_shingles_by_frequency, percent=percent),
            _PROFILE,
        ).withColumns({"node": node, "set_id": set_id})
    )
    groups = store(
        profiles.filter(col("set_id").isNotNull())
        .groupBy("set_id", "family", "n_shingles")
        .agg(F.min("node").alias("node"), count("*").alias("copies"))
    )
    sets = store(
        _with_shards(groups).join(profiles.select("node", "prefix", "shared"), "node")
    )
    if count_links:
        cells = _aggregate_prefix_cells(sets)
        links = _links(
            _assign_to_own_shard(sets).unionByName(
                _replicate_to_partner_shards(
                    sets, _candidate_shard_pairs(cells, percent)
                )
            ),
            percent,
        )
        components = connected_components(links.select("node", "peer"))
        link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        groups = groups.join(link_counts, "node", "left")
    else:
        components = _components_by_neighbours(sets, percent)
        groups = groups.withColumn("n_links", lit(0))
    set_components = store(
        groups.join(components, "node", "left").select(
            "set_id",
            coalesce("component", "node").alias("component"),
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    component = coalesce("component", "node")
    result = join_lookup(
        profiles, set_components, "set_id", spread_by="node", how="left"
    ).select(
        "doc_id",
        "n_shingles",
        component["doc_id"].alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        (component == col("node")).alias("is_first"),
        "text_hash",
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row per component of :func:`jaccard_components`, preserving all columns.

    The row with the minimum id is kept. Among rows with the same id and text, the choice is
    arbitrary.
    """
    canonical = jaccard_components(
        docs, shingle_words, percent, count_links=False
    ).filter("is_first")
    join_key = concat_ws(":", "doc_id", "text_hash").alias("key")
    # Duplicates are dropped map-side, and the join reuses the aggregation's partitioning. Use an
    # inner join because Spark may push a semi-join below the aggregation and shuffle all rows twice.
    deduped = (
        pack_rows(docs)
        .select(join_key, "row")
        .groupBy("key")
        .agg(first("row").alias("row"))
    )
    return deduped.join(canonical.select(join_key).hint("merge"), "key").select("row.*")


def _shingle_sets(block: pa.Table, shingle_words: int) -> _ShingleSets:
    words = split_words(block["text"], LOWER_CASE)
    hashes = words.hashes()
    shingles = to_keys(ngram_hashes(hashes, shingle_words))
    sets = [
        (
            value_counts(shingles[start : stop - shingle_words + 1])[0]
            if stop - start >= shingle_words
            else to_keys(ngram_hashes(hashes[start:stop], max(stop - start, 1)))
        )
        for start, stop in pairwise(words.offsets.tolist())
    ]
    keys = np.concatenate(sets)
    return _ShingleSets(
        keys, np.ones_like(keys), offsets_of(np.array([len(s) for s in sets]))
    )


def _sort_shingles_by_frequency(
    block: pa.Table, sets: _ShingleSets, frequencies: np.ndarray, percent: int
) -> pa.Table:
    """Return each document's set size and, if it can have a match, its sorted shared shingles."""
    # Pack the log-scaled frequency into the bits above the key so that it is the primary sort key.
    sort_keys = (
        np.minimum(4 * np.log2(frequencies), 127).astype(np.int64) << KEY_BITS
        | sets.keys
    )
    sizes = np.diff(sets.offsets)
    prefix_sizes = (
        prefix_lengths(sizes, percent) * block["doc_id"].is_valid().to_numpy()
    )
    profiles = []
    for (start, stop), prefix_size in zip(
        pairwise(sets.offsets), prefix_sizes, strict=True
    ):
        shared = sort_keys[start:stop][frequencies[start:stop] > 1]
        shared_prefix_size = prefix_size - (stop - start - len(shared))
        if shared_prefix_size > 0:
            shared.sort()
            min_hash = (shared % (1 << KEY_BITS)).min()
            profiles.append((min_hash, shared[:shared_prefix_size], shared.tobytes()))
        else:
            profiles.append((None, None, None))
    family, prefix, shared = zip(*profiles, strict=True)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text_hash": block["text_hash"],
            "n_shingles": sizes,
            "family": pa.array(family, pa.int64()),
            "prefix": pa.array(prefix, pa.list_(pa.int64())),
            "shared": pa.array(shared, pa.binary()),
        }
    )


def _with_shards(groups: DataFrame) -> DataFrame:
    """Assign sets to shards by min-hash, salting keys that exceed half a shard's weight.

    Any assignment gives the same links, but this one produces few cross-shard links.
    """
    weight = F.sum(col("n_shingles") + SET_WEIGHT)
    n_shards = partition_count(
        groups.sparkSession, groups.agg(weight).first()[0], SHARD_WEIGHT
    )
    n_salts = ceil(2 * weight / SHARD_WEIGHT).alias("parts")
    salt = pmod(xxhash64("node"), col("parts"))
    return with_group_totals(groups, ["family"], n_salts, spread_by="node").select(
        "node",
        "n_shingles",
        "copies",
        pmod(col("family") + salt, lit(n_shards)).alias("shard"),
    )


def _components_by_neighbours(sets: DataFrame, percent: int) -> DataFrame:
    """Compute connected components, skipping comparisons between already connected sets."""
    adjacent_pairs = store(_adjacent_shard_pairs(_aggregate_prefix_cells(sets)))
    links = _links(
        _assign_to_own_shard(sets).unionByName(
            _replicate_to_partner_shards(sets, _symmetrize_pairs(adjacent_pairs))
        ),
        percent,
    )
    components = connected_components(links.select("node", "peer"))

    # Only shingles that span three or more shards have shard pairs left to compare.
    pending_shingles = adjacent_pairs.groupBy("shingle").count().filter("count > 1")
    labelled = join_lookup(sets, components, "node", spread_by="node", how="left")
    labelled = labelled.withColumn("component", coalesce("component", "node"))
    single_component = when(
        F.min("component") == F.max("component"), F.min("component")
    ).alias("component")
    cells = store(
        _aggregate_prefix_cells(labelled, single_component).join(
            pending_shingles.hint("merge"), "shingle", "left_semi"
        )
    )
    shard_pairs = store(_cross_component_shard_pairs(cells, percent))
    if shard_pairs.isEmpty():
        return components
    cross_links = _links(
        _replicate_to_partner_shards(
            labelled, _symmetrize_pairs(shard_pairs).distinct()
        ),
        percent,
    )
    return (
        components
        if cross_links.isEmpty()
        else _merge_components(components, cross_links.select("node", "peer"))
    )


def _merge_components(components: DataFrame, cross_links: DataFrame) -> DataFrame:
    """Merge components whose minimum nodes are connected by ``cross_links``."""
    label_mapping = connected_components(cross_links)
    relabelled = join_lookup(
        components,
        label_mapping.toDF("component", "target"),
        "component",
        spread_by="node",
        how="left",
    )
    return label_mapping.union(
        relabelled.select("node", coalesce("target", "component"))
    )


def _aggregate_prefix_cells(sets: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute min/max set size and any ``aggregates`` per (prefix ``shingle``, ``shard``) cell."""
    return (
        sets.withColumn("shingle", explode("prefix"))
        .groupBy("shingle", "shard")
        .agg(
            F.min("n_shingles").alias("least"),
            F.max("n_shingles").alias("most"),
            *aggregates,
        )
    )


def _join_candidate_cells(
    cells: DataFrame, other_cells: DataFrame, percent: int
) -> DataFrame:
    """Join cells on shingle to each ``partner`` in another shard that passes the size filter."""
    partners = other_cells.select(
        "shingle", struct(*other_cells.columns[1:]).alias("partner")
    )
    return (
        cells.join(partners.hint("merge"), "shingle")
        .filter(col("shard") != col("partner.shard"))
        .filter(100 * col("most") >= percent * col("partner.least"))
        .filter(100 * col("partner.most") >= percent * col("least"))
        .withColumn("other", col("partner.shard"))
    )


def _candidate_shard_pairs(cells: DataFrame, percent: int) -> DataFrame:
    """Return the (``shard``, ``other``) pairs that may contain similar sets, per ``shingle``."""
    return _join_candidate_cells(cells, cells, percent).select(*_MEETING)


def _cross_component_shard_pairs(cells: DataFrame, percent: int) -> DataFrame:
    """Return the candidate shard pairs, not symmetrized, that could merge two components.

    A cell's ``component`` is null if its sets span several components. One side of each pair is
    outside the shingle's largest component, so that component is never joined with itself.
    """
    largest = (
        cells.filter(col("component").isNotNull())
        .groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(F.max(struct("count", "component"))["component"].alias("component"))
    )
    outside_largest = cells.join(
        largest.hint("merge"), ["shingle", "component"], "left_anti"
    )
    are_connected = (col("component") == col("partner.component")).eqNullSafe(True)
    return (
        _join_candidate_cells(outside_largest, cells, percent)
        .filter(~are_connected)
        .select(*_MEETING)
    )


def _adjacent_shard_pairs(cells: DataFrame) -> DataFrame:
    """Pair each shard with the preceding shard that contains the same shingle."""

    def lag_shard(*partition_cols: Column) -> Column:
        return lag("shard").over(
            Window.partitionBy("shingle", *partition_cols).orderBy("shard")
        )

    # Sort a frequent shingle's shards within id blocks, then chain the first shards of the blocks.
    within_blocks = cells.withColumn("other", lag_shard(id_block("shard")))
    across_blocks = within_blocks.filter(col("other").isNull()).withColumn(
        "other", lag_shard()
    )
    return within_blocks.union(across_blocks).select(*_MEETING).dropna()


def _symmetrize_pairs(shard_pairs: DataFrame) -> DataFrame:
    return shard_pairs.union(shard_pairs.select("shingle", "other", "shard"))


def _assign_to_own_shard(sets: DataFrame) -> DataFrame:
    return sets.withColumn("other", col("shard"))


def _replicate_to_partner_shards(sets: DataFrame, shard_pairs: DataFrame) -> DataFrame:
    """Replicate each set once per ``other`` shard paired with any of its prefix shingles."""
    routes = shard_pairs.groupBy("shard", "other").agg(
        collect_list("shingle").alias("shingles")
    )
    replicas = sets.join(routes.hint("merge"), "shard").filter(
        arrays_overlap("prefix", "shingles")
    )
    return replicas.drop("shingles")


def _links(routed: DataFrame, percent: int) -> DataFrame:
    """Group sets into tiles by unordered (``shard``, ``other``) pair and link the similar ones."""

    def find_links(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, percent)

    tile_keys = {"low": least("shard", "other"), "high": greatest("shard", "other")}
    tiles = routed.withColumns(tile_keys).drop("prefix", "other").groupBy(*tile_keys)
    return store(
        tiles.applyInArrow(find_links, f"node {_NODE}, peer {_NODE}, n_links long")
    )


def _link_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Return each linked set's component root (``peer``) and link count within this tile.

    If the tile has a ``component`` column, sets are identified by that label and are not compared
    once connected.
    """
    tile = tile.take(np.lexsort([tile.flatten()["node.doc_id"], tile["shard"]]))
    shard = tile["shard"].to_numpy()
    copies = tile["copies"].to_numpy()
    data, offsets = bytes_of(tile["shared"])
    index = PrefixIndex(
        data.view(np.int64),
        offsets // 8,
        tile["n_shingles"].to_numpy(),
        shard == tile["low"][0].as_py(),
        percent,
    )
    is_labelled = "component" in tile.column_names
    labels = tile["component" if is_labelled else "node"].combine_chunks()
    roots = _first_occurrence_indices(labels)
    n_links = np.zeros(len(tile), np.int64)
    for probe in np.flatnonzero(shard == tile["high"][0].as_py()):
        matches = index.earlier_partners(probe, roots if is_labelled else None)
        if len(matches):
            n_links[probe] += copies[matches].sum()
            n_links[matches] += copies[probe]
            roots_to_merge = roots[np.append(matches, probe)]
            roots[np.isin(roots, roots_to_merge, kind="table")] = roots_to_merge.min()
    links = pa.table({"node": labels, "peer": labels.take(roots), "n_links": n_links})
    return links.filter(n_links > 0)


def _first_occurrence_indices(nodes: pa.StructArray) -> np.ndarray:
    """Return the index of each node's first occurrence."""
    fields = np.column_stack(nodes.flatten())
    _, first_indices, inverse = np.unique(
        fields, axis=0, return_index=True, return_inverse=True
    )
    return first_indices[inverse.ravel()]
