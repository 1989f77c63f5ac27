"""Substring deduplication: remove exact and near-duplicate passages found in earlier documents.

1. Extract *seeds* from each document: all its word k-mers, short enough to survive allowed edits.
2. Join each seed to the first document in the corpus that contains it. A passage shared by a
   million documents thus produces a million pairs rather than a quadratic number.
3. A *stretch* is a region where previously seen seeds are dense enough for a passage. Pair it with
   each document that has the first occurrence of several of its seeds, then chain and align the
   pair with :mod:`billweave.llm.chaining`.
4. A source with too few first occurrences has a stretch of its own there. So look up the *open*
   (unresolved) seeds, which no passage covers yet, in the stretches of all earlier documents.

For the last step, stretches are split and shuffled into *groups*. A passage shares a six-word
*long seed* with its source, and all occurrences of a long seed are reduced to one *label*, the
grouping key. Any choice of label finds every passage. Proposing the first document to contain the
surrounding words gives the seeds of a phrase the same label, so its text is shuffled only once.
Large groups are split again by their rare seeds, and any that remain large are searched in tiles.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    array_union,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from billweave.llm.arrays import (
    counts,
    is_in,
    mix64,
    offsets_of,
    segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
    value_counts,
)
from billweave.llm.batches import SLICE_BYTES, binary_array, bytes_of, slices
from billweave.llm.blocks import (
    BLOCK_BYTES,
    to_keys,
    reduce_across_blocks,
    reduce_across_corpus,
)
from billweave.llm.chaining import find_shared_passages
from billweave.llm.seeding import (
    SEED_WORDS,
    MatchThresholds,
    dense_seed_mask,
    dense_window_mask,
    long_seed_hashes,
    dense_shared_word_mask,
)
from billweave.llm.tables import doc_id, pack_rows, partition_count, store
from billweave.llm.words import LOWER_CASE, Words, ngram_hashes, split_words
from billweave.operators.joins import join_lookup

MIN_WORDS = 50
MIN_SIMILARITY = 0.8
SEED_PASSES = 2
"""The seeds are nearly twice the size of the corpus, so half are shuffled at a time."""
PAIRS_PER_TASK = 256
OPEN_BYTES_PER_PASS = 4 << 20
"""Bytes of a group's text around open seeds per tile, in addition to one block of its stretches."""
STRETCH_BYTES_PER_BLOCK = 4 << 20
"""Once a stretch has covered an open seed, the rest of its block can skip alignment there."""

# A faint seed has enough previously seen seeds nearby for a source, but too few for a passage.
_FAINT, _SEEN, _OPEN = 1, 2, 3
_LABEL_REACH = 4
# Candidate rows have a ``source_id``. Stretch rows have ``marks`` instead: one byte per word, giving
# the type of seed that starts there. ``labels`` holds one proposed label per marked word.
_EXCERPT = (
    "doc_id long, text_hash long, source_id long, first_char long, excerpt binary, marks binary,"
    " labels binary"
)
_MEMBER = (
    "doc_id long, text_hash long, label long, first_char long, excerpt binary, marks binary,"
    " is_open boolean"
)
_PASSAGE = (
    "doc_id long, text_hash long, start long, end long, n_words long, source_id long,"
    " similarity double"
)


class _Seeds(NamedTuple):
    keys: np.ndarray
    values: np.ndarray
    places: np.ndarray
    words: Words


class _MinLabelReducer:
    """Reduces each key's even labels to their minimum, setting the low bit if the key repeats."""

    @staticmethod
    def reduceat(values: np.ndarray, starts: np.ndarray, /) -> np.ndarray:
        return np.minimum.reduceat(values, starts) | (
            np.diff(starts, append=len(values)) > 1
        )


def find_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Find passages of at least ``min_words`` that also occur in a document with a lower id.

    Returns one row per passage with ``doc_id``, ``text_hash``, ``start`` and ``end`` (zero-based
    character offsets, end exclusive), ``n_words``, ``source_id`` and ``similarity`` (1 minus the
    edits per word). Matching ignores whitespace and ASCII case. Passages from different sources may
    overlap.

    Every exact duplicate of ``min_words`` is covered. A near-duplicate is aligned with the earlier
    documents that share enough of its seeds, until passages cover all of those seeds. Duplicates
    within a document, or between rows with the same id, are not reported. Null and short texts have
    no passages, and rows with a null id are ignored. Rows with the same id and text count once.
    """
    if min_words < 4 * SEED_WORDS or not 0 < min_similarity <= 1:
        raise ValueError(
            f"need min_words from {4 * SEED_WORDS} and a min_similarity up to 1"
        )
    rule = MatchThresholds(min_words, min_similarity)
    texts = docs.select(doc_id(), "text").dropna()
    finalize = partial(_extract_candidate_excerpts, rule=rule)
    excerpts = store(
        reduce_across_corpus(texts, _seeds, np.minimum, finalize, _EXCERPT, SEED_PASSES)
    )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in slices(slices(batches, "source"), "excerpt"):
            yield from _align_pairs(pairs, rule)

    candidates = excerpts.where(col("source_id").isNotNull()).drop("marks", "labels")
    stretches = excerpts.where(col("source_id").isNull()).drop("source_id")
    aligned = store(
        _join_source_texts(candidates, texts).mapInArrow(align, _PASSAGE).distinct()
    )
    tile_matches = _search_tiles(
        _split_into_tiles(_group_by_shared_seeds(stretches, aligned, rule), rule), rule
    )
    return store(_drop_contained_passages(aligned.union(tile_matches)))


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``removed_chars`` and ``passages`` per row.

    A passage is kept in the first document that contains it. Text outside the passages found by
    :func:`find_repeated_passages` is unchanged, and a null text stays null.
    """
    return _with_passages_removed(docs, min_words, min_similarity).select(
        "row.doc_id",
        col("remaining").alias("text"),
        coalesce(length("row.text") - length("remaining"), lit(0))
        .cast("long")
        .alias("removed_chars"),
        coalesce("passages", array()).alias("passages"),
    )


def deduplicate_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Remove duplicate passages, keeping all columns and dropping rows that lose every word."""
    return (
        _with_passages_removed(docs, min_words, min_similarity)
        .where(col("passages").isNull() | col("remaining").rlike(r"\S"))
        .select(col("row").withField("text", col("remaining")).alias("row"))
        .select("row.*")
    )


class _Targets:
    """Word hashes for a batch of excerpts, with each word's character offsets in its document."""

    def __init__(self, excerpts: pa.RecordBatch):
        self._rows = excerpts.select(["doc_id", "text_hash"])
        parts = []
        for batch in slices([excerpts], "excerpt"):
            words = split_words(batch["excerpt"], LOWER_CASE)
            char_offsets = _word_char_offsets(words, batch["first_char"].to_numpy())
            parts.append((words.hashes(), *char_offsets, np.diff(words.offsets)))
        self.hashes, self._starts, self._ends, sizes = map(
            np.concatenate, zip(*parts, strict=True)
        )
        self.offsets = offsets_of(sizes)

    def as_rows(self, matches: list[tuple]) -> pa.RecordBatch:
        """Convert ``(first, stop, source_id, similarity)`` tuples to ``_PASSAGE`` rows.

        ``first`` and ``stop`` are word indices into the whole batch.
        """
        first, stop, source_id, similarity = map(np.array, zip(*matches, strict=True))
        rows = self._rows.take(np.searchsorted(self.offsets, first, "right") - 1)
        return pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "text_hash": rows["text_hash"],
                "start": self._starts[first].astype(np.int64),
                "end": self._ends[stop - 1].astype(np.int64),
                "n_words": stop - first,
                "source_id": source_id,
                "similarity": similarity,
            }
        )


class _UnresolvedTargets(_Targets):
    """A search index over complete groups, sorted by label and document id.

    Each member is a candidate source for later members of its group. A *target* is the part of a
    member around a cluster of open seeds.
    """

    def __init__(self, members: pa.RecordBatch, rule: MatchThresholds):
        super().__init__(members)
        self._rule = rule
        self._ids = members["doc_id"].to_numpy()
        self._labels = members["label"].to_numpy()
        self._marks = bytes_of(members["marks"])[0]
        self._covered = np.zeros(len(self.hashes), bool)
        doc_offsets = run_offsets(self._labels, self._ids)
        self._later = np.repeat(self.offsets[doc_offsets[1:]], np.diff(doc_offsets))

        # An entry packs a seed's position into the low bits of its hash. Truncating the hash can
        # only add candidates, and a key's positions in later documents are contiguous once sorted.
        keys, positions, rows = _hash_seeds_by_group(
            self.hashes, self.offsets, self._labels
        )
        self._place_bits = (1 << len(self.hashes).bit_length()) - 1
        self._keys = np.zeros(len(self.hashes), np.int64)
        self._keys[positions] = keys.view(np.int64) & ~self._place_bits
        entries = np.sort(self._keys[positions] | positions)
        by_key = entries & self._place_bits
        runs = run_offsets(entries & ~self._place_bits)
        prior_counts = np.zeros(len(self.hashes), np.int32)
        prior_counts[by_key] = concat_ranges(0, np.diff(runs))

        is_open = self._marks[positions] == _OPEN
        margin = 2 * rule.min_words
        open_seeds = rows[is_open], positions[is_open]
        clusters = _cluster_offsets(*open_seeds, 2 * margin + SEED_WORDS)
        self._firsts, self._stops = _cluster_bounds(
            self.offsets, margin, *open_seeds, clusters
        )
        seen = (self._marks[positions] >= _SEEN) & (prior_counts[positions] > 0)
        self._index(
            positions[seen][dense_seed_mask(rows[seen], positions[seen], rule)],
            prior_counts,
        )

        # Only earlier documents containing a probe can be sources, so look up only their probes.
        last = self._probes[run_offsets(self._probes & ~self._place_bits)[1:] - 1]
        starts = self.offsets[doc_offsets]
        cutoff = starts[starts.searchsorted(last & self._place_bits, "right") - 1]
        first, stop = (
            entries.searchsorted(last & ~self._place_bits | pos) for pos in (0, cutoff)
        )
        self._asking = np.sort(by_key[concat_ranges(first, stop - first)])

    def search(self) -> Iterator[tuple]:
        """Use each member as a source in turn, yielding matches at seeds that are still open."""
        bounds = self._asking.searchsorted(self.offsets)
        seen_sources = set()
        for row in np.flatnonzero(np.diff(bounds)):
            source = self.hashes[self.offsets[row] : self.offsets[row + 1]]
            if (source_key := (self._labels[row], source.tobytes())) in seen_sources:
                continue
            seen_sources.add(source_key)
            target_ids = self._candidates(
                row, self._asking[bounds[row] : bounds[row + 1]]
            )
            for first, stop, source_span in self._alike_parts(target_ids, source):
                target = self.hashes[first:stop]
                for start, end, similarity in find_shared_passages(
                    target, source_span, *self._rule
                ):
                    self._covered[first + start : first + end] = True
                    yield first + start, first + end, self._ids[row], similarity

    def _index(self, places: np.ndarray, earlier: np.ndarray) -> None:
        """Assign the seeds at ``places`` to targets and index each target's *probe* seeds.

        A source must contain one of the target's open seeds, and one outside its
        ``least_seeds - 1`` most frequent seeds (prefix filtering). The probes are whichever of
        these two sets has fewer prior occurrences, as counted in ``earlier``.
        """
        first = places.searchsorted(self._firsts)
        sizes = places.searchsorted(self._stops - SEED_WORDS, "right") - first
        self._seeds, self._seed_offsets = places[
            concat_ranges(first, sizes)
        ], offsets_of(sizes)
        target_ids = segment_ids(self._seed_offsets)
        freqs = earlier[self._seeds]
        is_open = self._marks[self._seeds] == _OPEN
        is_rare = np.zeros(len(target_ids), bool)
        is_rare[np.lexsort([-freqs, target_ids])] = (
            concat_ranges(1, sizes) >= self._rule.least_seeds
        )
        costs = [
            segment_sums(freqs * mask, self._seed_offsets)
            for mask in (is_rare, is_open)
        ]
        self._by_rarity = costs[0] < costs[1]
        is_probe = np.where(self._by_rarity[target_ids], is_rare, is_open)
        probes = self._keys[self._seeds[is_probe]] | self._seeds[is_probe]
        order = np.argsort(probes)
        self._probes, self._numbers = probes[order], target_ids[is_probe][order]

    def _alike_parts(
        self, target_ids: np.ndarray, source: np.ndarray
    ) -> Iterator[tuple]:
        """Yield target bounds and source slices with high word overlap in both directions."""
        if not len(target_ids):
            return
        sizes = self._stops[target_ids] - self._firsts[target_ids]
        segments = segment_ids(offsets_of(sizes))
        positions = concat_ranges(self._firsts[target_ids], sizes)
        shared = np.flatnonzero(is_in(self.hashes[positions], source))
        shared = shared[dense_shared_word_mask(segments[shared], shared, self._rule)]
        for start, stop in pairwise(run_offsets(segments[shared])):
            target_pos = positions[shared[start:stop]]
            if target_pos[-1] + 1 - target_pos[0] < self._rule.min_words:
                continue
            source_pos = np.flatnonzero(is_in(source, self.hashes[target_pos]))
            source_pos = source_pos[
                dense_shared_word_mask(
                    np.zeros_like(source_pos), source_pos, self._rule
                )
            ]
            if len(source_pos) and self._is_open(target_pos[: 1 - SEED_WORDS]).any():
                yield target_pos[0], target_pos[-1] + 1, source[
                    source_pos[0] : source_pos[-1] + 1
                ]

    def _is_open(self, places: np.ndarray) -> np.ndarray:
        return (self._marks[places] == _OPEN) & ~_is_seed_covered(self._covered, places)

    def _candidates(self, row: int, query_positions: np.ndarray) -> np.ndarray:
        """Return later targets sharing enough seeds with ``row`` for a passage, at least one open."""
        keys, _ = value_counts(self._keys[query_positions])
        bounds = self._later[row], self._place_bits
        first, stop = (self._probes.searchsorted(keys | pos) for pos in bounds)
        hits = concat_ranges(first, stop - first)
        target_ids = self._numbers[hits]
        positions = self._probes[hits] & self._place_bits
        target_ids = target_ids[self._by_rarity[target_ids] | self._is_open(positions)]
        if not len(target_ids):
            return target_ids
        target_ids, _ = value_counts(target_ids)
        first = self._seed_offsets[target_ids]
        stop = self._seed_offsets[target_ids + 1]
        positions = self._seeds[concat_ranges(first, stop - first)]
        offsets = offsets_of(stop - first)
        shared = is_in(
            self._keys[positions], self._keys[self.offsets[row] : self.offsets[row + 1]]
        )
        has_min_seeds = counts(shared, offsets) >= self._rule.least_seeds
        if not has_min_seeds.any():
            return target_ids[has_min_seeds]
        shared &= np.repeat(has_min_seeds, stop - first)
        target_ids = np.repeat(target_ids, stop - first)[shared]
        positions = positions[shared]
        is_candidate = self._is_open(positions)
        if is_candidate.any():
            is_candidate &= dense_seed_mask(target_ids, positions, self._rule)
        return value_counts(target_ids[is_candidate])[0]


def _seeds(block: pa.Table) -> _Seeds:
    words = split_words(block["text"], LOWER_CASE)
    positions, offsets = words.ngram_starts(SEED_WORDS)
    keys = to_keys(ngram_hashes(words.hashes(), SEED_WORDS)[positions])
    return _Seeds(
        keys, block["doc_id"].to_numpy()[segment_ids(offsets)], positions, words
    )


def _extract_candidate_excerpts(
    block: pa.Table, seeds: _Seeds, first_ids: np.ndarray, rule: MatchThresholds
) -> pa.Table:
    """Extract the stretches, and one candidate per cluster of seeds first seen in the same document.

    A source either has the first occurrence of ``rule.several`` of a passage's seeds, or has a
    stretch of the remaining ones.
    """
    words, min_hits = seeds.words, rule.several
    repeated = np.flatnonzero(first_ids < seeds.values)
    pos = seeds.places[repeated]
    source_ids = first_ids[repeated]
    row = np.searchsorted(words.offsets, pos, "right") - 1
    slice_excerpts = partial(
        _slice_excerpts, block, words, _word_char_offsets(words, 0)[0], rule.min_words
    )

    in_stretch = dense_seed_mask(row, pos, rule, spare=min_hits - 1)
    row = row[in_stretch]
    pos = pos[in_stretch]
    source_ids = source_ids[in_stretch]
    is_candidate = dense_seed_mask(row, pos, rule) & (
        np.diff(words.offsets)[row] >= rule.min_words
    )
    marks = np.zeros(len(words.starts), np.uint8)
    marks[pos] = np.where(is_candidate, _SEEN, _FAINT)
    clusters = _cluster_offsets(row, pos, 2 * rule.min_words)

    hits = np.flatnonzero(is_candidate)
    hits = hits[np.lexsort([source_ids[hits], row[hits]])]
    pair_ids = segment_ids(run_offsets(row[hits], source_ids[hits]))
    is_anchor = dense_window_mask(pair_ids, pos[hits], {min_hits: rule.longest_span})
    hits = hits[is_anchor]
    source_clusters = _cluster_offsets(
        pair_ids[is_anchor], pos[hits], 4 * rule.min_words
    )
    candidates = slice_excerpts(
        row[hits], pos[hits], source_clusters, sources=source_ids[hits]
    )

    labels = _candidate_labels(
        seeds.values[repeated][in_stretch], source_ids, (row << 32) + pos, hits
    )
    stretches = slice_excerpts(row, pos, clusters, marks=marks)
    stretches = stretches.append_column("labels", binary_array(labels, clusters))
    return pa.concat_tables([stretches, candidates], promote_options="default")


def _candidate_labels(
    doc_ids: np.ndarray, first_ids: np.ndarray, places: np.ndarray, anchors: np.ndarray
) -> np.ndarray:
    """Propose a label for each seed: a document id, doubled to leave the low bit free.

    Use the first document to contain an anchor at or near the seed, or else the seed's own document.
    """
    labels, anchors = doc_ids.copy(), np.sort(anchors)
    if len(anchors):
        next_idx = places[anchors].searchsorted(places)
        for idx in (next_idx - 1, next_idx):
            neighbors = anchors.take(idx, mode="clip")
            is_near = np.abs(places[neighbors] - places) <= _LABEL_REACH
            np.minimum(labels, first_ids[neighbors], out=labels, where=is_near)
        labels[anchors] = first_ids[anchors]
    return labels << 1


def _cluster_offsets(
    groups: np.ndarray, places: np.ndarray, max_gap: int
) -> np.ndarray:
    return run_offsets(groups, np.cumsum(np.diff(places, prepend=0) > max_gap))


def _cluster_bounds(
    offsets: np.ndarray,
    margin: int,
    row: np.ndarray,
    place: np.ndarray,
    clusters: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each seed cluster's word range, padded by ``margin`` and clipped to its text."""
    heads, tails = clusters[:-1], clusters[1:] - 1
    first = np.maximum(place[heads] - margin, offsets[row[heads]])
    return first, np.minimum(
        place[tails] + SEED_WORDS + margin, offsets[row[heads] + 1]
    )


def _slice_excerpts(
    rows: pa.Table | pa.RecordBatch,
    words: Words,
    first_chars: np.ndarray,
    margin: int,
    row: np.ndarray,
    place: np.ndarray,
    clusters: np.ndarray,
    sources: np.ndarray | None = None,
    marks: np.ndarray | None = None,
) -> pa.Table:
    """Return one excerpt per seed cluster, padded by ``margin`` words on both sides."""
    first, stop = _cluster_bounds(words.offsets, margin, row, place, clusters)
    heads = clusters[:-1]
    row, nulls = row[heads], [None] * len(heads)

    def slice_bytes(
        data: np.ndarray | None, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        spans = zip(starts, ends, strict=True)
        values = (
            nulls
            if data is None
            else [data[start:end].tobytes() for start, end in spans]
        )
        return pa.array(values, pa.binary())

    return pa.table(
        {
            "doc_id": rows["doc_id"].take(row),
            "text_hash": rows["text_hash"].take(row),
            "source_id": pa.array(
                nulls if sources is None else sources[heads], pa.int64()
            ),
            "first_char": first_chars[first].astype(np.int64),
            "excerpt": slice_bytes(
                words.data, words.starts[first], words.ends[stop - 1]
            ),
            "marks": slice_bytes(marks, first, stop),
        }
    )


def _join_source_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Join candidates to their ``source`` text, salting each source by pair count to avoid skew."""
    num_salts = ceil(count("*") / PAIRS_PER_TASK).alias("n")
    salt_counts = store(candidates.groupBy("source_id").agg(num_salts))
    sources = (
        join_lookup(
            texts.toDF("source_id", "source"),
            salt_counts,
            "source_id",
            spread_by="source",
        )
        .distinct()
        .select("source_id", "source", explode(sequence(lit(1), "n")).alias("salt"))
    )
    salted = join_lookup(
        candidates, salt_counts, "source_id", spread_by="doc_id"
    ).withColumn("salt", pmod(xxhash64("doc_id", "first_char"), col("n")) + 1)
    return salted.join(sources.hint("merge"), ["source_id", "salt"]).drop("salt", "n")


def _align_pairs(
    pairs: pa.RecordBatch, rule: MatchThresholds
) -> Iterator[pa.RecordBatch]:
    """Align each excerpt with its source and yield the passages they share."""
    targets, matches = _Targets(pairs), []
    texts = pairs["source"].dictionary_encode()
    sources = _word_hashes(texts.dictionary)
    seeds = ngram_hashes(targets.hashes, SEED_WORDS)
    source_indices = texts.indices.to_numpy()
    source_ids = pairs["source_id"].to_pylist()
    for run_start, run_end in pairwise(run_offsets(source_indices)):
        source = sources[source_indices[run_start]]
        offsets = targets.offsets[run_start : run_end + 1]
        shared = is_in(
            seeds[offsets[0] : offsets[-1]], ngram_hashes(source, SEED_WORDS)
        )
        for row in run_start + np.flatnonzero(
            counts(shared, offsets - offsets[0]) >= rule.least_seeds
        ):
            first, stop = targets.offsets[row : row + 2]
            for start, end, similarity in find_shared_passages(
                targets.hashes[first:stop], source, *rule
            ):
                matches.append(
                    (first + start, first + end, source_ids[row], similarity)
                )
    if matches:
        yield targets.as_rows(matches)


def _group_by_shared_seeds(
    stretches: DataFrame, passages: DataFrame, rule: MatchThresholds
) -> DataFrame:
    """Slice the stretches around their shared long seeds into ``_MEMBER`` rows."""

    def extract_seeds(block: pa.Table) -> _Seeds:
        words = split_words(block["excerpt"], LOWER_CASE)
        positions = np.flatnonzero(bytes_of(block["marks"])[0])
        proposed_labels = bytes_of(block["labels"])[0].view(np.int64)
        if not rule.keeps_long_seed:
            keys = ngram_hashes(words.hashes(), SEED_WORDS)[positions]
            return _Seeds(to_keys(keys), proposed_labels, positions, words)
        # Include a long seed if either of the seeds in its first four words is marked.
        labels = np.zeros(len(words.starts), np.int64)
        included = np.zeros(len(words.starts), bool)
        for pos in (np.maximum(positions - 1, 0), positions):
            labels[pos], included[pos] = proposed_labels, True
        keys, positions = long_seed_hashes(
            words.hashes(), words.offsets, np.flatnonzero(included)
        )
        return _Seeds(to_keys(keys), labels[positions], positions, words)

    def build_members(block: pa.Table, seeds: _Seeds, labels: np.ndarray) -> pa.Table:
        words, shared = seeds.words, labels & 1 == 1
        starts, _ = _word_char_offsets(words, block["first_char"].to_numpy())
        marks = _mark_unresolved_seeds(block, words, starts)
        return _build_member_rows(
            block, words, starts, marks, seeds.places[shared], labels[shared], rule
        )

    join_keys = ["doc_id", "text_hash"]
    spans = passages.groupBy(*join_keys).agg(
        collect_set(array("start", "end")).alias("spans")
    )
    joined = join_lookup(
        stretches, store(spans), *join_keys, spread_by="first_char", how="left"
    )
    return _regroup_by_key(
        joined, _block_count(stretches), extract_seeds, build_members
    )


def _mark_unresolved_seeds(
    stretches: pa.Table, words: Words, starts: np.ndarray
) -> np.ndarray:
    """Return all word marks, with seen seeds marked open if they have a word outside all ``spans``."""
    covered = np.zeros(len(starts), bool)
    rows = zip(pairwise(words.offsets), stretches["spans"].to_pylist(), strict=True)
    for (first, stop), spans in rows:
        for span in spans or []:
            covered[slice(*first + starts[first:stop].searchsorted(span))] = True
    marks = bytes_of(stretches["marks"])[0].copy()
    positions = np.flatnonzero(marks == _SEEN)
    marks[positions[~_is_seed_covered(covered, positions)]] = _OPEN
    return marks


def _split_groups(members: DataFrame, rule: MatchThresholds) -> DataFrame:
    """Split groups by the seeds their members share beyond those common to the whole group.

    A seed's label is the minimum hash of the group's documents that contain it, so frequent seeds
    get low labels. Two members are grouped under the highest label of their shared passage, which
    is never among the lowest ``least_seeds - 1`` in either. A member that shares only a short
    phrase is therefore not paired with any other.
    """

    def extract_seeds(block: pa.Table) -> _Seeds:
        words = split_words(block["excerpt"], LOWER_CASE)
        labels = block["label"].to_numpy()
        keys, positions, rows = _hash_seeds_by_group(
            words.hashes(), words.offsets, labels
        )
        proposed_labels = (
            to_keys(mix64(mix64(labels) + block["doc_id"].to_numpy().view(np.uint64)))
            << 1
        )
        return _Seeds(to_keys(keys), proposed_labels[rows], positions, words)

    def build_members(block: pa.Table, seeds: _Seeds, labels: np.ndarray) -> pa.Table:
        words = seeds.words
        row = segment_ids(seeds.words.offsets)[seeds.places]
        shared = np.flatnonzero(labels & 1)
        shared = shared[dense_seed_mask(row[shared], seeds.places[shared], rule)]
        shared = shared[np.lexsort([labels[shared], row[shared]])]
        row_offsets = run_offsets(row[shared])
        label_cutoffs = labels[shared[row_offsets[:-1] + max(rule.least_seeds, 1) - 1]]
        shared = shared[
            labels[shared] >= np.repeat(label_cutoffs, np.diff(row_offsets))
        ]
        starts, _ = _word_char_offsets(words, block["first_char"].to_numpy())
        marks, _ = bytes_of(block["marks"])
        return _build_member_rows(
            block, words, starts, marks, seeds.places[shared], labels[shared], rule
        )

    return _regroup_by_key(members, _block_count(members), extract_seeds, build_members)


def _hash_seeds_by_group(
    hashes: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each complete seed's hash (mixed with its group label), position and row index."""
    sizes = np.diff(offsets) - SEED_WORDS + 1
    positions = concat_ranges(offsets[:-1], sizes)
    rows = segment_ids(offsets_of(sizes))
    return (
        ngram_hashes(hashes, SEED_WORDS)[positions] ^ mix64(labels)[rows],
        positions,
        rows,
    )


def _regroup_by_key(
    excerpts: DataFrame, block_count: int, extract: Callable, finalize: Callable
) -> DataFrame:
    """Reduce each key's proposed labels to one and materialize the resulting member rows."""
    block = pmod(xxhash64("doc_id", "text_hash", "first_char"), lit(block_count))
    blocks = excerpts.withColumn("block", block)
    return store(
        reduce_across_blocks(
            blocks, block_count, extract, _MinLabelReducer, finalize, _MEMBER
        )
    )


def _build_member_rows(
    rows: pa.Table,
    words: Words,
    starts: np.ndarray,
    marks: np.ndarray,
    place: np.ndarray,
    labels: np.ndarray,
    rule: MatchThresholds,
) -> pa.Table:
    """Build one ``_MEMBER`` row per cluster of same-label seeds, padded to fit a passage."""
    order = np.lexsort([place, labels])
    margin = 2 * rule.min_words
    place, labels = place[order], labels[order]
    row = segment_ids(words.offsets)[place]
    clusters = _cluster_offsets(
        segment_ids(run_offsets(labels, row)), place, 2 * margin
    )
    excerpts = _slice_excerpts(
        rows, words, starts, margin, row, place, clusters, labels, marks
    )
    marks, offsets = bytes_of(excerpts["marks"])
    is_open = pa.array(counts(marks == _OPEN, offsets) > 0)
    return excerpts.rename_columns({"source_id": "label"}).append_column(
        "is_open", is_open
    )


def _block_count(excerpts: DataFrame) -> int:
    total_bytes = excerpts.agg(F.sum(octet_length("excerpt"))).first()[0]
    return partition_count(excerpts.sparkSession, total_bytes, BLOCK_BYTES)


def _large_groups(members: DataFrame) -> DataFrame:
    """Return ``label``, ``passes`` and ``blocks`` for each group that exceeds one tile."""
    size = octet_length("excerpt")
    sizes = members.groupBy("label").agg(
        ceil(F.sum(size * col("is_open").cast("int")) / OPEN_BYTES_PER_PASS).alias(
            "passes"
        ),
        ceil(F.sum(size) / STRETCH_BYTES_PER_BLOCK).alias("blocks"),
    )
    return store(sizes.where("passes > 1 OR blocks > 1"))


def _split_into_tiles(members: DataFrame, rule: MatchThresholds) -> DataFrame:
    """Split large groups into bounded tiles, colocating open members with each possible source."""
    large_groups = _large_groups(members)
    if large_groups.isEmpty():
        return members
    with_sizes = join_lookup(
        members, large_groups, "label", spread_by="doc_id", how="left"
    )
    small_groups = with_sizes.where(col("passes").isNull()).select(*members.columns)
    subgroups = _split_groups(with_sizes.where("passes > 0"), rule)
    with_sizes = join_lookup(
        subgroups, _large_groups(subgroups), "label", spread_by="doc_id", how="left"
    )

    passes = col("passes")
    blocks = col("blocks")
    row_hash = xxhash64("doc_id", "first_char")
    pass_id = pmod(row_hash, passes)
    block_id = pmod(row_hash, blocks)
    source_tiles = sequence(block_id, passes * blocks - 1, blocks)
    target_tiles = sequence(pass_id * blocks, (pass_id + 1) * blocks - 1)
    tiles = when(col("is_open"), array_union(source_tiles, target_tiles)).otherwise(
        source_tiles
    )
    return small_groups.union(
        with_sizes.fillna(1, ["passes", "blocks"])
        .where("passes > 0")
        .withColumn("tile", explode(tiles))
        .withColumn("label", xxhash64("label", "tile"))
        .select(*members.columns)
    )


def _search_tiles(members: DataFrame, rule: MatchThresholds) -> DataFrame:
    """Find passages shared with earlier members at open seeds, without materializing pairs."""

    def search(block: pa.Table) -> pa.Table:
        batches = []
        for groups in _iter_group_batches(block):
            targets = _UnresolvedTargets(groups, rule)
            if matches := list(targets.search()):
                batches.append(targets.as_rows(matches))
        return pa.Table.from_batches(batches, schema)

    schema = to_arrow_schema(StructType.fromDDL(_PASSAGE))
    blocks = members.withColumn(
        "block", pmod(xxhash64("label"), lit(_block_count(members)))
    )
    return blocks.groupBy("block").applyInArrow(search, _PASSAGE)


def _iter_group_batches(members: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield batches of groups, each sorted by id, skipping members that no open seed needs."""
    members = members.sort_by(
        [(key, "ascending") for key in ("label", "doc_id", "excerpt")]
    )
    ids = members["doc_id"].to_numpy()
    is_open = members["is_open"].to_numpy()
    groups = run_offsets(members["label"].to_numpy())
    first = ids[groups[:-1]][segment_ids(groups)]
    last_open = np.maximum.reduceat(np.where(is_open, ids, first), groups[:-1])[
        segment_ids(groups)
    ]
    filtered = members.filter((ids < last_open) | (is_open & (ids > first)))
    for batch in filter(len, filtered.combine_chunks().to_batches()):
        groups = run_offsets(batch["label"].to_numpy())
        byte_offsets = bytes_of(batch["excerpt"])[1][groups[:-1]]
        for start, stop in pairwise(groups[run_offsets(byte_offsets // SLICE_BYTES)]):
            yield batch.slice(start, stop - start)


def _drop_contained_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in another. Break ties by highest similarity, then lowest source id."""
    order = "start", desc("end"), desc("similarity"), "source_id"
    window = Window.partitionBy("doc_id", "text_hash").orderBy(*order)
    max_prev_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_covered = (max_prev_end >= col("end")).eqNullSafe(True)
    return (
        passages.withColumn("is_covered", is_covered)
        .where("NOT is_covered")
        .drop("is_covered")
    )


def _word_hashes(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts, LOWER_CASE)
    return np.split(words.hashes(), words.offsets[1:-1])


def _is_seed_covered(covered: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return a mask of the seeds at ``places`` whose words are all ``covered``."""
    return np.logical_and.reduce(
        [covered[places + offset] for offset in range(SEED_WORDS)]
    )


def _word_char_offsets(words: Words, first_chars: np.ndarray | int) -> list[np.ndarray]:
    """Return each word's start and end character offsets, for texts starting at ``first_chars``."""
    char_offsets = offsets_of((words.data & 0xC0) != 0x80)
    shifts = (first_chars - char_offsets[words.text_offsets[:-1]])[
        segment_ids(words.offsets)
    ]
    return [
        (shifts + char_offsets[pos]).astype(np.int32)
        for pos in (words.starts, words.ends)
    ]


def _with_passages_removed(
    docs: DataFrame, min_words: int, min_similarity: float
) -> DataFrame:
    """Return each ``row`` with its sorted ``passages`` (null if none) and ``remaining`` text."""
    join_keys = ["doc_id", "text_hash"]
    passage = struct("start", "end", "n_words", "source_id", "similarity")
    passages = store(
        find_repeated_passages(docs, min_words, min_similarity)
        .groupBy(*join_keys)
        .agg(array_sort(collect_list(passage)).alias("passages"))
    )
    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it twice.
    remove_udf = arrow_udf(_remove_passages, "string").asNondeterministic()
    affected_text = when(col("passages").isNotNull(), make_valid_utf8("row.text"))
    joined = join_lookup(
        pack_rows(docs), passages, *join_keys, spread_by="text_hash", how="left"
    )
    return joined.withColumn(
        "remaining", coalesce(remove_udf(affected_text, "passages"), "row.text")
    )


def _remove_passages(texts: pa.Array, passages: pa.Array) -> pa.Array:
    def remove_spans(text: str, spans: list[dict]) -> str:
        parts, pos = [], 0
        for span in spans:
            parts.append(text[pos : span["start"]])
            pos = max(pos, span["end"])
        return "".join(parts) + text[pos:]

    rows = zip(texts, passages.to_pylist(), strict=True)
    return pa.array(
        [spans and remove_spans(text.as_py(), spans) for text, spans in rows],
        pa.string(),
    )
