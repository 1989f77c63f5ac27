"""TF-IDF passage vectors and dimensionality reduction with a distributed randomised SVD.

Texts are split into 16-word chunks called *strips*. A *passage* is a sliding window of two adjacent
strips, so passages overlap by half and any 17 consecutive words fall within one passage. Feature
hashing maps words to a fixed number of terms, which bounds the size of every collect and broadcast.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, length, lit

from billweave.llm.arrays import offsets_of, concat_ranges
from billweave.llm.batches import binary_array, bytes_of, slices
from billweave.llm.tables import (
    partition_count,
    shuffle_cleanup,
    store,
    text_hash,
    sanitized_text,
)
from billweave.llm.words import NO_PUNCTUATION, split_words
from billweave.operators.joins import join_lookup

TERMS = 1 << 15
STRIP_WORDS = 16
RANK = 128

_OVERSAMPLING = 12
_POWER_ITERATIONS = 3
_FIT_CHARS_PER_TASK = 2 << 20
_SKETCH_CHARS_PER_TASK = 256 << 20
_BANDS = 32
_BLANK = 0
"""Zero-weight term ID used to pad short strips and mask duplicate terms within a strip."""


class Passages(NamedTuple):
    """Word hashes with per-text offsets, term IDs per strip, and the location of each passage."""

    words: np.ndarray
    offsets: np.ndarray
    strips: np.ndarray
    text: np.ndarray
    first_word: np.ndarray
    first_strip: np.ndarray

    def times(self, term_vectors: np.ndarray) -> np.ndarray:
        """Return the sum of the term vectors for each passage."""
        totals = np.empty((len(self.strips), term_vectors.shape[1]), np.float32)
        # Process strips in small blocks that fit in the CPU cache.
        for start in range(0, len(totals), 64):
            terms = self.strips[start : start + 64].T
            term_vectors.take(terms, axis=0).sum(axis=0, out=totals[start : start + 64])
        return totals[self.first_strip] + totals[self.first_strip + 1]

    def embed(self, term_vectors: np.ndarray) -> np.ndarray:
        """Return the L2-normalised latent-space embedding of each passage."""
        vectors = self.times(term_vectors)
        vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None] + 1e-12
        return vectors


def split_passages(texts: pa.Array) -> Passages:
    """Split full texts into passages, ignoring case, punctuation and texts with no words."""
    data, text_offsets = bytes_of(pc.utf8_lower(texts))
    words = split_words(
        binary_array(_replace_typographic_chars(data), text_offsets), NO_PUNCTUATION
    )
    word_counts = np.diff(words.offsets)
    strip_counts = np.maximum(-(-word_counts // STRIP_WORDS), 2) * (word_counts > 0)
    strip_offsets = offsets_of(strip_counts)
    hashes = words.hashes()

    strips = np.full((strip_offsets[-1], STRIP_WORDS), _BLANK, np.int32)
    positions = concat_ranges(strip_offsets[:-1] * STRIP_WORDS, word_counts)
    strips.reshape(-1)[positions] = np.maximum(hashes & (TERMS - 1), _BLANK + 1)
    strips.sort(axis=1)
    strips[:, 1:][strips[:, 1:] == strips[:, :-1]] = _BLANK

    passage_counts = np.maximum(strip_counts - 1, 0)
    text_idx = np.repeat(np.arange(len(word_counts)), passage_counts)
    passage_idx = concat_ranges(0, passage_counts)
    first_word = words.offsets[text_idx] + passage_idx * STRIP_WORDS
    return Passages(
        hashes,
        words.offsets,
        strips,
        text_idx,
        first_word,
        strip_offsets[text_idx] + passage_idx,
    )


class CorpusProfile(NamedTuple):
    """Fixed-size corpus summary: per-term IDF and the total length (``size``) of distinct texts.

    ``sketch @ sketch.T`` approximates ``A.T @ A``, where ``A`` is their passage-term matrix.
    """

    idf: np.ndarray
    size: int
    sketch: np.ndarray


def profile_corpus(docs: DataFrame, rank: int = RANK) -> CorpusProfile:
    """Compute the corpus IDF and a passage sketch for fitting latent spaces of the given ``rank``.

    The sketch is a Nyström approximation, built in one pass and reused for every fit. It uses
    half of ``rank`` because the corpus gets half the weight in a fit. Duplicate texts count once.
    """
    frequencies = _strip_frequencies(docs.select(sanitized_text()))
    strip_count = max(frequencies[_BLANK], 1)
    idf = (np.log((strip_count + 1) / (frequencies + 1)) + 1).astype(np.float32)
    idf[_BLANK] = 0

    texts = docs.select(text_hash(), sanitized_text(), "doc_id")
    agg_exprs = count("*").alias("copies"), F.max(length("text")).alias("size")
    text_stats = store(texts.groupBy("text_hash").agg(*agg_exprs))
    total_chars = text_stats.agg(F.sum("size")).first()[0] or 1
    duplicates = text_stats.filter("copies > 1").drop("size")
    weighted = join_lookup(
        texts, duplicates, "text_hash", spread_by="doc_id", how="left"
    ).select("text", (1 / coalesce("copies", lit(1))).alias("weight"))
    # Limit the partition count: each task returns a full term matrix regardless of input size.
    weighted = weighted.coalesce(
        partition_count(docs.sparkSession, total_chars, _SKETCH_CHARS_PER_TASK)
    )

    # Estimate the diagonal of ``A.T @ A`` from the counts, in place of a first power iteration.
    projection = np.random.default_rng(1).standard_normal(
        (TERMS, -(-rank // 2)), np.float32
    )
    projection *= (frequencies / strip_count * idf**2).astype("f4")[:, None]
    basis = _principal_axes(projection)
    product = _gram_product(weighted, np.arange(TERMS), idf, basis)
    eigvals, eigvecs = np.linalg.eigh(_inner_products(basis, product))
    nonzero = eigvals > 1e-6 * eigvals.max(initial=0)
    return CorpusProfile(
        idf,
        total_chars,
        _rotate_in_place(product, eigvecs[:, nonzero] / np.sqrt(eigvals[nonzero])),
    )


def fit_term_vectors(
    corpus: CorpusProfile, queries: DataFrame, rank: int = RANK
) -> np.ndarray:
    """Return each term's IDF-weighted coordinates on the top ``rank`` right singular vectors.

    The SVD is fitted to passages from both ``queries`` and the full corpus. The two are weighted
    equally so that the latent space separates the queries as well as the corpus topics.
    """
    query_chars = queries.agg(F.sum(length("text"))).first()[0] or 1
    texts = queries.select("text", lit(corpus.size / query_chars).alias("weight"))
    texts = texts.repartition(query_chars // _FIT_CHARS_PER_TASK + 1)
    return corpus.idf[:, None] * right_singular_vectors(
        texts, corpus.idf, rank, corpus.sketch
    )


def right_singular_vectors(
    texts: DataFrame, idf: np.ndarray, rank: int, sketch: np.ndarray | None = None
) -> np.ndarray:
    """Compute the top ``rank`` right singular vectors by randomised subspace iteration.

    See Halko et al., "Finding Structure with Randomness", 2011.

    The matrix has one unit-norm row per passage, scaled by the square root of its text's
    ``weight``. It is never materialised: each task multiplies its own rows. Fewer vectors are
    returned if its rank is below ``rank``. Columns of ``sketch`` are treated as additional rows.

    The basis is updated in place, and only the rows for terms in ``texts`` are broadcast.
    """
    terms = np.flatnonzero(_strip_frequencies(texts))
    basis = np.random.default_rng(0).standard_normal(
        (TERMS, rank + _OVERSAMPLING), np.float32
    )
    for _ in range(_POWER_ITERATIONS):
        product = _gram_product(texts, terms, idf[terms], basis[terms])
        if sketch is None:
            basis.fill(0)
        else:
            np.matmul(sketch, sketch.T @ basis, out=basis)
        basis[terms] += product
        basis = _principal_axes(basis)
    return basis[:, :rank]


def _replace_typographic_chars(data: np.ndarray) -> np.ndarray:
    """Replace typographic symbols, quotes, dashes and whitespace with ASCII spaces.

    Covers U+0080 to U+00BF and U+2000 to U+203F.
    """
    data = data.copy()
    c2_starts = np.flatnonzero(data == 0xC2)
    e2_starts = np.flatnonzero(data == 0xE2)
    data[c2_starts[:, None] + np.arange(2)] = 0x20
    data[e2_starts[data[e2_starts + 1] == 0x80, None] + np.arange(3)] = 0x20
    return data


def _strip_frequencies(texts: DataFrame) -> np.ndarray:
    """Count the strips containing each term. The ``_BLANK`` entry holds the total strip count."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = np.zeros(TERMS, np.int64)
        strip_count = 0
        for batch in slices(batches):
            strips = split_passages(batch["text"]).strips
            frequencies += np.bincount(strips.ravel(), minlength=TERMS)
            strip_count += len(strips)
        frequencies[_BLANK] = strip_count
        yield _split_into_bands(frequencies)

    return _sum_bands(
        texts.mapInArrow(count_terms, "band long, cells binary"), (TERMS,), np.int64
    )


def _gram_product(
    texts: DataFrame, term_ids: np.ndarray, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ basis``, where ``A`` is the passage-term matrix over ``term_ids``."""
    broadcast_basis = texts.sparkSession.sparkContext.broadcast(idf[:, None] * basis)

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros(broadcast_basis.value.shape[::-1], np.float32)
        term_to_row = term_ids.searchsorted(np.arange(TERMS)).astype(np.int32)
        for batch in slices(batches):
            passages = split_passages(batch["text"])
            passages = passages._replace(strips=term_to_row[passages.strips])
            strips = passages.strips
            first_strip = passages.first_strip
            terms = np.sort(
                np.hstack([strips[first_strip], strips[first_strip + 1]]), axis=1
            )
            squared_idf = idf[terms] ** 2
            is_repeat = terms[:, 1:] == terms[:, :-1]
            sq_norms = squared_idf.sum(axis=1) + 2 * (
                squared_idf[:, 1:] * is_repeat
            ).sum(axis=1)
            scale = batch["weight"].to_numpy()[passages.text] / sq_norms
            projections = passages.times(broadcast_basis.value) * scale[:, None]
            strip_sums = np.zeros((len(strips), len(product)))
            strip_sums[first_strip] += projections
            strip_sums[first_strip + 1] += projections
            flat_terms = strips.ravel().astype(np.int64)
            for total, column in zip(product, strip_sums.T, strict=True):
                total += np.bincount(
                    flat_terms, np.repeat(column, STRIP_WORDS), len(term_ids)
                )
        yield _split_into_bands((product * idf).T)

    partials = texts.mapInArrow(multiply_partition, "band long, cells binary")
    product = _sum_bands(partials, basis.shape, np.float32)
    broadcast_basis.destroy()
    return product


def _band_offsets(array: np.ndarray) -> np.ndarray:
    return np.arange(_BANDS + 1) * array.size // _BANDS


def _split_into_bands(array: np.ndarray) -> pa.RecordBatch:
    cells = binary_array(array.ravel(), _band_offsets(array))
    return pa.record_batch({"band": np.arange(_BANDS), "cells": cells})


def _sum_bands(partials: DataFrame, shape: tuple[int, ...], dtype: type) -> np.ndarray:
    """Sum the per-task partial arrays, reducing each row band separately, one batch at a time."""

    def sum_band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            cells = bytes_of(batch["cells"])[0].view(dtype)
            total += cells.reshape(len(batch), len(cells) // len(batch)).sum(
                axis=0, dtype=float
            )
        payload = total.astype(dtype).tobytes()
        yield pa.record_batch({"band": batch["band"][:1], "cells": [payload]})

    result = np.zeros(shape, dtype)
    bands = np.split(result.reshape(-1), _band_offsets(result)[1:-1])
    with shuffle_cleanup(partials.sparkSession):
        for band, cells in (
            partials.groupBy("band").applyInArrow(sum_band, partials.schema).collect()
        ):
            bands[band][:] = np.frombuffer(cells, dtype)
    return result


def _principal_axes(matrix: np.ndarray) -> np.ndarray:
    """Return an orthonormal column basis by descending singular value, overwriting ``matrix``."""
    eigvals, eigvecs = np.linalg.eigh(_inner_products(matrix, matrix))
    nonzero = np.flatnonzero(eigvals > 1e-10 * eigvals.max(initial=0))[::-1]
    return _rotate_in_place(matrix, eigvecs[:, nonzero] / np.sqrt(eigvals[nonzero]))


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left.T @ right`` in double precision, one row band at a time."""
    bands = zip(np.split(left, _BANDS), np.split(right, _BANDS), strict=True)
    return sum(
        left_band.T.astype(np.float64) @ right_band for left_band, right_band in bands
    )


def _rotate_in_place(matrix: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Compute ``matrix @ rotation``, overwriting the leading columns of ``matrix``."""
    rotation, width = rotation.astype(np.float32), rotation.shape[1]
    for band in np.split(matrix, _BANDS):
        band[:, :width] = band @ rotation
    return matrix[:, :width]
