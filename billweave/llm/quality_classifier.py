"""Text quality classifier: logistic regression over hashed word unigrams and bigrams.

Training uses FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches",
2013). In each pass, every shard starts from the global state and updates it one example at a time.
The per-shard states are then averaged.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, octet_length, pmod, xxhash64

from billweave.llm.arrays import segment_ids, value_counts
from billweave.llm.batches import slices, text_function
from billweave.llm.tables import shuffle_cleanup, store
from billweave.llm.words import ngram_hashes, split_words
from billweave.operators.joins import join_lookup
from billweave.runtime import scratch_scope

FEATURE_BITS = 18
THRESHOLD = 0.3
SHARD_BYTES = 4 << 20

# Two feature indices are reserved: the bias, and one for any word that repeats the previous word.
# Without the latter, the model would learn a weight for the repeated word, not for repetition.
_BIAS, _ECHO, _FIRST_HASHED = range(3)


class Ftrl(NamedTuple):
    """FTRL-Proximal with learning rate ``alpha / (beta + sqrt(n))`` and L1/L2 regularisation."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the adjusted gradient sums ``z`` and squared gradient sums ``n``."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: float
    ):
        """Update ``z`` and ``n``, the two rows of ``state``, with one example."""
        z, n = state[:, features]
        weights = self.weights(z, n)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_n = n + gradient**2
        z += gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        state[:, features] = z, new_n


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int | None = None,
    passes: int = 3,
    optimizer: Ftrl = Ftrl(),
) -> np.ndarray:
    """Train on ``docs`` and ``labels`` (``doc_id``, ``quality`` 0 or 1) and return feature weights.

    All labelled IDs are used unless capped by ``max_examples``. Sampling is hash-based, so the
    model does not depend on partitioning. Null labels and IDs are ignored. If an ID has several
    labels they are averaged, and if it has several texts the lexicographically first is used.
    All weights are 0 if there are no examples.
    """
    sampled_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .withColumn("draw", xxhash64("doc_id"))
    )
    if max_examples is not None:
        sampled_labels = sampled_labels.orderBy("draw").limit(max_examples)
    state = np.zeros((2, 1 << FEATURE_BITS))
    with scratch_scope(docs.sparkSession), shuffle_cleanup(docs.sparkSession):
        examples = store(
            join_lookup(
                docs.select("doc_id", "text"),
                store(sampled_labels),
                "doc_id",
                spread_by="text",
            )
            .groupBy("draw", "label")
            .agg(F.min("text").alias("text"))
        )
        total_bytes = examples.agg(F.sum(octet_length("text"))).first()[0] or 0
        shard_count = total_bytes // SHARD_BYTES + 1
        shards = examples.withColumn("shard", pmod("draw", lit(shard_count)))
        for _ in range(passes):
            state = state + _sum_shard_updates(shards, state, optimizer) / shard_count
    return optimizer.weights(*state)


def quality_score(text: Column | str, weights: np.ndarray) -> Column:
    """Return the probability of label 1, using only the bias if a text is null or has no words."""

    def score(texts: pa.Array) -> pa.Array:
        features, values, offsets = _extract_features(texts)
        return pa.array(
            _sigmoid(np.bincount(segment_ids(offsets), weights[features] * values))
        )

    return text_function(score, "double")(text)


def score_documents(
    docs: DataFrame, weights: np.ndarray, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) for each row.

    Texts are never truncated. IDs are passed through unchanged, so they may be null or duplicated.
    """
    scored = docs.select("doc_id", quality_score("text", weights).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, weights: np.ndarray, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score at least ``threshold``, preserving all columns."""
    return docs.filter(quality_score("text", weights) >= threshold)


def _sum_shard_updates(
    shards: DataFrame, state: np.ndarray, optimizer: Ftrl
) -> np.ndarray:
    def train_shard(shard: pa.Table) -> pa.Table:
        local_state = state.copy()
        for example in _iter_examples(shard.sort_by("draw")):
            optimizer.learn(local_state, *example)
        local_state -= state
        updated = np.flatnonzero(local_state.any(axis=0))
        return pa.table(
            {
                "feature": updated,
                "z": local_state[0, updated],
                "n": local_state[1, updated],
            }
        )

    deltas = shards.groupBy("shard").applyInArrow(
        train_shard, "feature long, z double, n double"
    )
    feature, z, n = deltas.groupBy("feature").sum("z", "n").toArrow().columns
    total_delta = np.zeros_like(state)
    total_delta[:, feature.to_numpy()] = z.to_numpy(), n.to_numpy()
    return total_delta


def _iter_examples(shard: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    for batch in slices(shard.to_batches()):
        features, values, offsets = _extract_features(batch["text"])
        for (start, stop), label in zip(
            pairwise(offsets), batch["label"].to_pylist(), strict=True
        ):
            yield features[start:stop], values[start:stop], label


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return feature indices, values and row offsets in CSR format, with one row per text.

    Values are the square roots of relative term frequencies, or 1 for the bias.
    """
    words = split_words(texts, isolate_punctuation=True)
    hashes = words.hashes()
    bigram_starts, bigram_offsets = words.ngram_starts(2)

    def to_feature_ids(values: np.ndarray) -> np.ndarray:
        return np.maximum(values >> (64 - FEATURE_BITS), _FIRST_HASHED).view(np.int64)

    is_repeat = hashes[bigram_starts] == hashes[bigram_starts + 1]
    bigrams = np.where(
        is_repeat, _ECHO, to_feature_ids(ngram_hashes(hashes, 2)[bigram_starts])
    )
    unigrams = to_feature_ids(hashes)
    unigrams[bigram_starts[is_repeat] + 1] = _ECHO
    packed_keys = [
        np.arange(len(texts)) << FEATURE_BITS | _BIAS,
        segment_ids(words.offsets) << FEATURE_BITS | unigrams,
        segment_ids(bigram_offsets) << FEATURE_BITS | bigrams,
    ]
    unique_keys, counts = value_counts(np.concatenate(packed_keys))
    text_idx, features = np.divmod(unique_keys, 1 << FEATURE_BITS)
    ngram_totals = np.maximum(np.diff(words.offsets + bigram_offsets), 1)
    values = np.where(features == _BIAS, 1.0, np.sqrt(counts / ngram_totals[text_idx]))
    return features, values, np.searchsorted(text_idx, np.arange(len(texts) + 1))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
