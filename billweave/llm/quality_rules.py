"""Rule-based quality filtering, aggregated by domain.

If most of a domain's documents fail a rule, the whole domain is dropped, including documents that
pass. Each domain's failure rate is first smoothed towards the mean across domains with a fitted
beta prior, so that a few bad documents do not cause a small domain to be dropped.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    nullif,
    size,
    var_pop,
    when,
)

from billweave.llm.addresses import domain_of, host_of
from billweave.llm.arrays import counts, mix64, segment_ids, run_offsets
from billweave.llm.batches import struct_array, text_function
from billweave.llm.tables import store
from billweave.llm.words import Words, hash_spans, ngram_hashes, split_words, translate
from billweave.operators.joins import join_lookup

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
MAX_SYMBOL_PERCENT = 10
MAX_DUPLICATE_LINE_PERCENT = 30
PRIOR_STRENGTHS = (2.0, 1000.0)
"""Lower and upper bounds on the prior's effective sample size, in documents."""

_IS_SYMBOL = bytes(byte in b"#*$%&|<>" for byte in range(256))
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)


class BetaPrior(NamedTuple):
    """A beta distribution parameterized by its mean and strength (alpha + beta)."""

    mean: float
    strength: float


def apply_quality_rules(
    docs: DataFrame, url_col: str = "source", max_failure_rate: float = 0.5
) -> DataFrame:
    """Compute text metrics and apply the quality rules to each document and its domain.

    The domain is extracted from ``url_col``. The result has ``doc_id`` and these columns:

    * ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (count of ``#*$%&|<>``),
      ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
      covered by 5-grams that occur more than once);
    * ``base_failed``: the text is too short or too repetitive to keep, regardless of domain;
    * ``kept``: ``base_failed`` is false and the domain's smoothed failure rate is at most
      ``max_failure_rate``;
    * ``failed_rules``: names of the failed rules, any of which counts against the domain;
    * ``domain`` and ``domain_failure_rate``.

    Null or empty text gets all-zero metrics and fails. A row without a URL has a null domain and
    failure rate, so only ``base_failed`` applies. Duplicate rows are counted separately; ids may be
    null or duplicated.
    """
    metrics_udf = text_function(
        _compute_text_metrics, ", ".join(f"{name} long" for name in _METRIC_COLUMNS)
    )
    domain = nullif(domain_of(host_of(col(url_col))), lit(""))
    rules = _build_rules()
    failed_rules = array_compact(
        array(*[when(rule, name) for name, rule in rules.items()])
    )
    doc_metrics = store(
        docs.select(
            "doc_id", domain.alias("domain"), metrics_udf("text").alias("measures")
        )
        .select("doc_id", "domain", "measures.*")
        .withColumn("base_failed", rules["too_short"] | rules["repeated_words"])
        .withColumn("failed_rules", failed_rules)
    )
    domain_counts = store(
        doc_metrics.filter(col("domain").isNotNull())
        .groupBy("domain")
        .agg(
            count("*").alias("n"), count_if(size("failed_rules") > 0).alias("failures")
        )
    )
    mean, strength = fit_beta_prior(domain_counts)
    smoothed_rate = (col("failures") + mean * strength) / (col("n") + strength)
    domain_rates = domain_counts.select(
        "domain", smoothed_rate.alias("domain_failure_rate")
    )
    domain_passes = coalesce(col("domain_failure_rate") <= max_failure_rate, lit(True))
    return join_lookup(
        doc_metrics, domain_rates, "domain", spread_by="doc_id", how="left"
    ).select(
        "doc_id",
        *_METRIC_COLUMNS[:-1],
        "base_failed",
        (~col("base_failed") & domain_passes).alias("kept"),
        "failed_rules",
        "domain",
        "domain_failure_rate",
    )


def fit_beta_prior(domain_counts: DataFrame) -> BetaPrior:
    """Fit a prior to per-domain ``failures`` out of ``n`` by the beta-binomial method of moments.

    Domains are weighted equally, so the largest does not dominate the prior.
    """
    rate = col("failures") / col("n")
    moments = domain_counts.agg(avg(rate), var_pop(rate), avg(1 / col("n")))
    mean, variance, mean_inverse_n = moments.first()
    min_strength, max_strength = PRIOR_STRENGTHS
    if not variance or mean_inverse_n == 1:
        return BetaPrior(mean or 0.0, max_strength)
    # Overdispersion, the share of variance not explained by sampling, is 1 / (strength + 1).
    overdispersion = (variance / (mean * (1 - mean)) - mean_inverse_n) / (
        1 - mean_inverse_n
    )
    return BetaPrior(
        mean, max(min_strength, 1 / max(overdispersion, 1 / (max_strength + 1)) - 1)
    )


def _build_rules() -> dict[str, Column]:
    def exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
        return 100 * col(count_col) > percent * col(total_col)

    return {
        "too_short": col("n_words") < MIN_WORDS,
        "repeated_words": exceeds_percent(
            "n_repeat_words", MAX_REPEAT_PERCENT, "n_words"
        ),
        "symbols": exceeds_percent("n_symbols", MAX_SYMBOL_PERCENT, "word_chars"),
        "duplicate_lines": exceeds_percent(
            "n_dup_lines", MAX_DUPLICATE_LINE_PERCENT, "n_lines"
        ),
    }


def _compute_text_metrics(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    word_bytes = np.bincount(
        segment_ids(words.offsets), words.ends - words.starts, len(texts)
    )
    continuation_bytes = counts((words.data & 0xC0) == 0x80, words.text_offsets)
    n_lines, n_dup_lines = _count_lines(words)
    return struct_array(
        n_words=np.diff(words.offsets),
        word_chars=word_bytes.astype(np.int64) - continuation_bytes,
        n_symbols=counts(
            translate(words.data, _IS_SYMBOL).view(bool), words.text_offsets
        ),
        n_dup_lines=n_dup_lines,
        n_repeat_words=_count_repeated_words(words),
        n_lines=n_lines,
    )


def _count_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines and how many of them duplicate an earlier line."""
    newlines = np.flatnonzero(words.data == 0x0A)
    boundaries = np.sort(np.concatenate([words.text_offsets, newlines, newlines + 1]))
    has_word = np.diff(np.searchsorted(words.starts, boundaries)) > 0
    starts = boundaries[:-1][has_word]
    ends = boundaries[1:][has_word]
    offsets = np.searchsorted(starts, words.text_offsets)
    order, group_offsets = _group_hashes_by_text(
        hash_spans(words.data, starts, ends), offsets
    )
    is_duplicate = np.ones(len(starts), bool)
    is_duplicate[order[group_offsets[:-1]]] = False
    return np.diff(offsets), counts(is_duplicate, offsets)


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, offsets = words.ngram_starts(REPEAT_WINDOW)
    order, group_offsets = _group_hashes_by_text(
        ngram_hashes(words.hashes(), REPEAT_WINDOW)[starts], offsets
    )
    repeated_starts = starts[
        order[np.repeat(np.diff(group_offsets) > 1, np.diff(group_offsets))]
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return counts(is_repeated, words.offsets)


def _group_hashes_by_text(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices that group equal hashes within each text, and the group offsets."""
    keys = hashes + mix64(segment_ids(offsets))
    order = np.argsort(keys)
    return order, run_offsets(keys[order])
