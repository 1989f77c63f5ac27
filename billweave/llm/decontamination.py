"""Detect documents that contain verbatim or paraphrased benchmark items.

Every document passage is compared with the benchmark passages by cosine similarity in a latent
space. The words around each candidate passage are then checked against the item and classified:

``copy``
    The longest common subsequence (LCS) covers at least ``COPY_OVERLAP`` of the item's words.
``paraphrase``
    The LCS covers at least ``PARAPHRASE_OVERLAP``, and the item's answer is also present.
``excerpt``
    At least ``EXCERPT_WORDS`` consecutive words of the item are present.

Items shorter than ``MIN_ITEM_WORDS`` words produce partial matches by chance. They use exact
matching instead, and are reported as a ``copy`` wherever all their words appear consecutively.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat_ws,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from billweave.llm.arrays import is_in
from billweave.llm.batches import slices
from billweave.llm.latent_space import (
    RANK,
    STRIP_WORDS,
    Passages,
    split_passages,
    fit_term_vectors,
    profile_corpus,
)
from billweave.llm.tables import pack_rows, store, text_hash, sanitized_text
from billweave.llm.words import ngram_hashes
from billweave.operators.joins import join_lookup

MIN_COSINE = 0.6
COPY_OVERLAP = 0.7
PARAPHRASE_OVERLAP = 0.5
EXCERPT_WORDS = 13
MIN_ITEM_WORDS = 8
ANSWER_WORDS = 5
QUERY_BYTES_PER_DIMENSION = 512
"""A latent space resolves a few passages per dimension; with far more, only common words remain."""
BLOCKS_PER_PASS = 8
"""Number of blocks whose latent spaces a task holds in memory (16 MB each at the default rank)."""

_COSINES_AT_ONCE = 1 << 18
_LEAK = "text_hash long, item_id long, kind string, overlap double, cosine double"
_UNSPACED = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}ー\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_cosine: float = MIN_COSINE,
    rank: int = RANK,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``leaks`` (sorted by item id) for each input row.

    Each leak has the ``item_id``, ``kind``, ``overlap`` and ``cosine`` of the highest-overlap
    match. ``benchmark`` has an integer ``item_id``, ``text`` and an optional ``answer``, which
    defaults to the item's last ``ANSWER_WORDS`` words. Items shorter than ``MIN_ITEM_WORDS`` words
    must match exactly, ignoring case and punctuation, and get a cosine of 1. In scripts without
    spaces, they also match as substrings. Items with null text or no words never match.

    A large benchmark is split into blocks small enough for ``rank`` dimensions to resolve, each
    with its own latent space. Each corpus scan searches ``BLOCKS_PER_PASS`` blocks. A latent space
    is fitted to its block and to all document passages, and every passage is searched.

    The result depends only on the text, so ids may be null or duplicated. Documents with null text
    or no words are never flagged, and an empty benchmark flags nothing.
    """
    return _with_leaks(docs, benchmark, min_cosine, rank).select(
        "doc_id",
        col("leaks").isNotNull().alias("contaminated"),
        coalesce("leaks", array()).alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_cosine: float = MIN_COSINE,
    rank: int = RANK,
) -> DataFrame:
    """Return the rows not flagged by :func:`find_contamination`, preserving all columns."""
    docs_with_leaks = _with_leaks(docs, benchmark, min_cosine, rank)
    return docs_with_leaks.filter(col("leaks").isNull()).select("row.*")


class Item:
    """A benchmark item, indexed for word-level comparison with documents."""

    def __init__(self, words: np.ndarray, answer: np.ndarray):
        self.words = words
        self.answer = answer if len(answer) else words[-ANSWER_WORDS:]
        self._places = defaultdict(int)
        for position, word in enumerate(words.tolist()):
            self._places[word] |= 1 << position

    def common_subsequence(self, region: Sequence[int]) -> int:
        """Return the LCS length, using a bit-parallel algorithm with one bit per item word."""
        unmatched = full_mask = (1 << len(self.words)) - 1
        for word_mask in filter(None, map(self._places.get, region)):
            matches = unmatched & word_mask
            unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
        return len(self.words) - unmatched.bit_count()

    def judge(self, region: np.ndarray) -> tuple[float, str | None]:
        """Return the fraction of the item in its LCS with ``region``, and the leak kind, if any."""
        lcs_length = self.common_subsequence(region.tolist())
        overlap = lcs_length / len(self.words)
        if overlap >= COPY_OVERLAP:
            return overlap, "copy"
        if overlap >= PARAPHRASE_OVERLAP and _has_common_ngram(
            self.answer, region, len(self.answer)
        ):
            return overlap, "paraphrase"
        if lcs_length >= EXCERPT_WORDS and _has_common_ngram(
            self.words, region, EXCERPT_WORDS
        ):
            return overlap, "excerpt"
        return overlap, None


class ShortItems:
    """An exact-match index of short items, keyed by token count and n-gram hash."""

    def __init__(self, items: pa.Table):
        self._ids = defaultdict(lambda: defaultdict(list))
        tokens, offsets = _tokens(items["text"])
        for item_id, span in zip(
            items["item_id"].to_pylist(), pairwise(offsets), strict=True
        ):
            if length := len(item_tokens := tokens[slice(*span)]):
                self._ids[length][ngram_hashes(item_tokens, length).item()].append(
                    item_id
                )

    def leaks(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield each matching (text, item) pair in the same format as :meth:`QueryBlock.leaks`."""
        if not self._ids:
            return
        tokens, offsets = _tokens(texts)
        for length, ids_by_hash in self._ids.items():
            ngrams = ngram_hashes(tokens, length)
            starts = np.flatnonzero(is_in(ngrams, np.fromiter(ids_by_hash, np.uint64)))
            text_indices = np.searchsorted(offsets, starts, "right") - 1
            in_bounds = starts + length <= offsets[text_indices + 1]
            matches = zip(
                text_indices[in_bounds].tolist(),
                ngrams[starts[in_bounds]].tolist(),
                strict=True,
            )
            for text_idx, ngram in set(matches):
                yield from (
                    (text_idx, item_id, "copy", 1.0, 1.0)
                    for item_id in ids_by_hash[ngram]
                )


class QueryBlock:
    """A block of benchmark items and their passage embeddings."""

    def __init__(self, items: pa.Table, term_vectors: np.ndarray):
        self._ids = items["item_id"].to_pylist()
        self._term_vectors = term_vectors
        self._texts = split_passages(items["text"])
        self._answers = split_passages(items["answer"])
        is_short = np.diff(self._texts.offsets) < MIN_ITEM_WORDS
        self.short_items, in_long_item = (
            items.filter(is_short),
            ~is_short[self._texts.text],
        )
        self._item_of = self._texts.text[in_long_item]
        self._vectors = self._texts.embed(term_vectors)[in_long_item].T.copy()
        self._prepared: dict[int, Item] = {}

    def candidates(
        self, passages: Passages, min_cosine: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (passage index, item index, cosine) for each pair that reaches ``min_cosine``."""
        vectors = passages.embed(self._term_vectors)
        n_queries = max(len(self._item_of), 1)
        batch_size = max(_COSINES_AT_ONCE // n_queries, 64)
        for start in range(0, len(vectors), batch_size):
            cosines = (vectors[start : start + batch_size] @ self._vectors).ravel()
            hits = np.flatnonzero(cosines >= min_cosine)
            columns = (
                start + hits // n_queries,
                self._item_of[hits % n_queries],
                cosines[hits],
            )
            yield from zip(*(column.tolist() for column in columns), strict=True)

    def leaks(self, passages: Passages, min_cosine: float) -> Iterator[tuple]:
        """Yield (text index, item id, kind, overlap, cosine) for each verified candidate."""
        bounds = list(pairwise(passages.offsets.tolist()))
        for passage_idx, item_idx, cosine in self.candidates(passages, min_cosine):
            item = self._item(item_idx)
            text_idx = passages.text.item(passage_idx)
            offset, (text_start, text_end) = (
                passages.first_word.item(passage_idx),
                bounds[text_idx],
            )
            start = max(offset - len(item.words), text_start)
            stop = min(
                offset + 2 * STRIP_WORDS + len(item.words) + len(item.answer), text_end
            )
            overlap, kind = item.judge(passages.words[start:stop])
            if kind:
                yield text_idx, self._ids[item_idx], kind, overlap, cosine

    def _item(self, index: int) -> Item:
        if index not in self._prepared:
            parts = self._texts, self._answers
            words = [
                part.words[part.offsets[index] : part.offsets[index + 1]]
                for part in parts
            ]
            self._prepared[index] = Item(*words)
        return self._prepared[index]


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes and offsets. Scripts without spaces are tokenized by character."""
    spaced = pc.replace_substring_regex(texts, _UNSPACED, r" \0 ")
    passages = split_passages(
        pc.replace_substring_regex(spaced, r"[^\P{P}[:ascii:]]|\x{3000}", " ")
    )
    return passages.words, passages.offsets


def _has_common_ngram(left: np.ndarray, right: np.ndarray, length: int) -> bool:
    ngrams = set(ngram_hashes(left, length).tolist())
    return not ngrams.isdisjoint(ngram_hashes(right, length).tolist())


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, min_cosine: float, rank: int
) -> DataFrame:
    """Return each document as a ``row`` struct with its ``leaks`` (null if there are none)."""
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.select(
        col("item_id").cast("long"),
        sanitized_text(),
        make_valid_utf8(answer.cast("string")).alias("answer"),
    )
    items = store(items.filter(col("text").isNotNull()).distinct())
    total_bytes = items.agg(F.sum(octet_length(concat_ws(" ", "*")))).first()[0] or 0
    block_count = total_bytes // (rank * QUERY_BYTES_PER_DIMENSION) + 1
    block_id_col = pmod(xxhash64("*"), lit(block_count))

    corpus = profile_corpus(docs, rank)
    texts = docs.select(text_hash(), sanitized_text())
    broadcast = docs.sparkSession.sparkContext.broadcast
    leak_dfs = []
    for block_ids in batched(range(block_count), BLOCKS_PER_PASS):
        blocks = [
            broadcast((block.toArrow(), fit_term_vectors(corpus, block, rank)))
            for block in (
                items.filter(block_id_col == block_id) for block_id in block_ids
            )
        ]
        leak_dfs.append(store(_search(texts, blocks, min_cosine)))
        for block in blocks:
            block.destroy()

    cosine = F.round("best.cosine", 3).alias("cosine")
    leak = struct("item_id", "best.kind", "best.overlap", cosine)
    leaks = store(
        reduce(DataFrame.union, leak_dfs)
        .groupBy("text_hash", "item_id")
        .agg(F.max(struct("overlap", "cosine", "kind")).alias("best"))
        .groupBy("text_hash")
        .agg(array_sort(collect_list(leak)).alias("leaks"))
    )
    return join_lookup(
        pack_rows(docs), leaks, "text_hash", spread_by="doc_id", how="left"
    )


def _search(texts: DataFrame, blocks: list[Broadcast], min_cosine: float) -> DataFrame:
    """Search ``texts`` for leaks from ``blocks``, each a broadcast (items, term vectors) pair."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_blocks = [QueryBlock(*block.value) for block in blocks]
        short_items = ShortItems(
            pa.concat_tables(block.short_items for block in query_blocks)
        )
        for batch in slices(batches):
            passages = split_passages(batch["text"])
            leaks = [
                leak
                for block in query_blocks
                for leak in block.leaks(passages, min_cosine)
            ]
            leaks += short_items.leaks(batch["text"])
            if leaks:
                text_idx, item_id, kind, overlap, cosine = map(
                    list, zip(*leaks, strict=True)
                )
                yield pa.record_batch(
                    {
                        "text_hash": batch["text_hash"].take(text_idx),
                        "item_id": pa.array(item_id, pa.int64()),
                        "kind": kind,
                        "overlap": overlap,
                        "cosine": cosine,
                    }
                )

    return texts.mapInArrow(search_partition, _LEAK)
