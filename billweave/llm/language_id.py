"""Identify the language of web pages from their text, declared language and URL.

    P(language | page)  ~  P(text | language) * P(declaration | language) * P(language | URL)

The text model is naive Bayes over byte trigrams. The other two factors are estimated from the input
pages by aggregating the text model's predictions.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count_if,
    element_at,
    exp,
    greatest,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    transform,
    when,
    zip_with,
)

from billweave.llm.addresses import domain_of, host_of, suffix_of
from billweave.llm.arrays import segment_ids
from billweave.llm.batches import (
    bytes_of,
    list_array,
    slices,
    struct_array,
    text_function,
)
from billweave.llm.tables import store
from billweave.llm.words import translate
from billweave.operators.joins import join_lookup, with_group_totals

FEATURE_BITS = 16
MAX_LANGUAGES = 256

# The country-code TLDs in which each language is dominant.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}
COUNTRY_ODDS = 20.0

_LETTERS_ONLY = bytes(
    byte if byte > 0x7F else ord(chr(byte).lower() if chr(byte).isalpha() else " ")
    for byte in range(256)
)
# An unclosed element or comment matches to the end of the input, which keeps matching linear.
_NOT_CONTENT = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)\b.*?(?:</\1\s*+>|\z)"
    r"|<[a-z/!?][^<>]*+>|&#?\w++;"
)
_DECLARATIONS = (
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*+=\s*+["']?([a-z]{2,3})(?![a-z])""",
    r"(?i)<meta\b(?=[^<>]*?content-language)"
    r"""[^<>]*?\scontent\s*+=\s*+["']?([a-z]{2,3})(?![a-z])""",
)


class TextModel(NamedTuple):
    """Log-probabilities of hashed trigrams per language, with languages sorted alphabetically."""

    languages: list[str]
    log_probabilities: np.ndarray


def train_text_model(docs: DataFrame, smoothing: float = 0.01) -> TextModel:
    """Train the text model from trigram counts per ``lang``, ignoring unlabelled documents.

    ``smoothing`` is the probability mass distributed uniformly over all trigrams. Raises
    ``ValueError`` for more than ``MAX_LANGUAGES`` languages, which caps the model at 64 MB.
    """
    labelled = docs.filter(col("lang").isNotNull()).select("lang", "text")
    lang_rows = labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    if len(lang_rows) > MAX_LANGUAGES:
        raise ValueError(f"the documents have more than {MAX_LANGUAGES} languages")
    languages = sorted(row.lang for row in lang_rows)

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for batch in slices(batches):
            for lang in batch["lang"].unique().to_pylist():
                features, _ = _trigrams(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                )
                totals[languages.index(lang)] += np.bincount(
                    features, minlength=1 << FEATURE_BITS
                )
        for lang_idx, counts in totals.items():
            cells = np.flatnonzero(counts)
            yield pa.record_batch(
                {"cell": (lang_idx << FEATURE_BITS) + cells, "n": counts[cells]}
            )

    cells = (
        labelled.mapInArrow(count_trigrams, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    table = np.zeros((len(languages), 1 << FEATURE_BITS), np.float32)
    table.flat[cells[0].to_numpy()] = cells[1].to_numpy()
    table *= (1 - smoothing) / np.maximum(table.sum(axis=1, keepdims=True), 1)
    return TextModel(languages, np.log(table + smoothing / (1 << FEATURE_BITS)))


def identify_languages(
    pages: DataFrame, model: TextModel, prior_strength: float = 5.0
) -> DataFrame:
    """Predict the language of each row of ``pages`` (``page_id``, ``url``, ``html``).

    The result has ``page_id``, ``host``, ``declared_lang``, ``text_lang`` (the text-only
    prediction), ``lang`` and its ``probability``. The URL prior is smoothed hierarchically from
    corpus to suffix, domain and host. Each level weights its parent as ``prior_strength`` pages and
    excludes the page's own vote (leave-one-out).

    Missing evidence is neutral: null HTML, HTML with no words, a URL without a host, or a declared
    language unknown to the model. Ties are broken alphabetically. Duplicate rows count as separate
    pages. If the model has no languages, the last three columns are null.
    """
    evidence = pages.select(
        "page_id",
        host_of(col("url")).alias("host"),
        _declared_language(col("html")).alias("declared_lang"),
        regexp_replace("html", _NOT_CONTENT, " ").alias("text"),
    )
    base_cols = ["page_id", "host", "declared_lang"]
    if not model.languages:
        null_cols = {"text_lang": "string", "lang": "string", "probability": "double"}
        return evidence.select(
            *base_cols, *[lit(None).cast(t).alias(c) for c, t in null_cols.items()]
        )

    evidence = store(
        evidence.withColumn("text", _score_text(model)).select(*base_cols, "text.*")
    )
    labels = array(*map(lit, model.languages))
    declared_pos = nullif(array_position(labels, col("declared_lang")), lit(0)).cast(
        "int"
    )
    totals = evidence.agg(
        _sum_by_language("votes", model.languages).alias("votes"),
        F.sum(element_at("votes", declared_pos)).alias("confirmed"),
        count_if(declared_pos.isNotNull() & col("has_text")).alias("declared"),
    ).first()
    declared_accuracy = ((totals.confirmed or 0) + 0.9 * prior_strength) / (
        totals.declared + prior_strength
    )
    declared_odds = (
        declared_accuracy * max(len(model.languages) - 1, 1) / (1 - declared_accuracy)
    )

    hosts = _aggregate_votes_by_level(evidence, model.languages)
    joined = join_lookup(evidence, hosts, "host", spread_by="page_id", how="left")
    prior = _address_prior(totals.votes, model.languages, prior_strength)
    scores = transform(
        prior,
        lambda prob, i: (
            log(prob * when(declared_pos == i + 1, declared_odds).otherwise(1.0))
            + col("log_likelihoods")[i]
        ),
    )
    scored = joined.withColumn("scores", scores).withColumn("best", array_max("scores"))
    return scored.select(
        *base_cols,
        when(col("has_text"), _argmax_label(labels, col("votes"))).alias("text_lang"),
        _argmax_label(labels, col("scores")).alias("lang"),
        (1 / _array_sum(transform("scores", lambda s: exp(s - col("best"))))).alias(
            "probability"
        ),
    )


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed trigram centred on each letter byte, and the offsets of each text."""
    data, offsets = bytes_of(texts)
    letters = np.insert(translate(data, _LETTERS_ONLY), offsets, 0x20).astype(np.uint32)
    centres = np.flatnonzero(letters[1:-1] != 0x20)
    trigrams = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:])[centres]
    features = (trigrams * np.uint32(0x9E3779B1)) >> (32 - FEATURE_BITS)
    return features, np.searchsorted(centres, offsets + np.arange(len(offsets)))


def _score_text(model: TextModel) -> Column:
    """Compute the per-language log-likelihoods of ``text`` and their softmax (``votes``)."""
    log_probs = model.log_probabilities

    def score_batch(texts: pa.Array) -> pa.Array:
        features, offsets = _trigrams(texts)
        text_idx = segment_ids(offsets)
        sizes = np.diff(offsets)[:, None]
        scores = np.column_stack(
            [np.bincount(text_idx, row[features], len(texts)) for row in log_probs]
        )
        # Trigrams overlap and words repeat, so evidence grows sublinearly with the trigram count.
        scores = scores / np.sqrt(np.maximum(sizes, 1))
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        votes = (sizes > 0) * odds / odds.sum(axis=1, keepdims=True)
        row_offsets = np.arange(len(texts) + 1) * len(log_probs)
        return struct_array(
            has_text=sizes.ravel() > 0,
            log_likelihoods=list_array(scores.ravel(), row_offsets),
            votes=list_array(votes.ravel(), row_offsets),
        )

    schema = "has_text boolean, log_likelihoods array<double>, votes array<double>"
    return text_function(score_batch, schema)("text")


def _declared_language(html: Column) -> Column:
    matches = [
        nullif(regexp_extract(html, pattern, 1), lit("")) for pattern in _DECLARATIONS
    ]
    return lower(coalesce(*matches))


def _aggregate_votes_by_level(
    evidence: DataFrame, languages: Sequence[str]
) -> DataFrame:
    """Return one row per host with vote totals at the host, domain and suffix levels."""
    hosts = (
        evidence.filter(col("host") != "")
        .groupBy("host")
        .agg(_sum_by_language("votes", languages).alias("host_votes"))
        .withColumns(
            {"domain": domain_of(col("host")), "suffix": suffix_of(col("host"))}
        )
    )
    for level in ("domain", "suffix"):
        votes = _sum_by_language("host_votes", languages).alias(f"{level}_votes")
        hosts = with_group_totals(store(hosts), [level], votes, spread_by="host")
    return store(hosts)


def _address_prior(
    votes: Sequence[float], languages: Sequence[str], prior_strength: float
) -> Column:
    def compute_base_weight(language: str, count: float) -> Column:
        matches_country = col("suffix").isin(*COUNTRY_SUFFIXES.get(language, ()))
        return (count + 1) * when(matches_country, COUNTRY_ODDS).otherwise(1.0)

    prior = _normalize_weights(array(*map(compute_base_weight, languages, votes)))
    for level in ("suffix_votes", "domain_votes", "host_votes"):
        other_votes = zip_with(
            coalesce(level, "votes"),
            "votes",
            lambda n, own: greatest(n - own, lit(0.0)),
        )
        prior = _normalize_weights(
            zip_with(other_votes, prior, lambda n, prob: n + prior_strength * prob)
        )
    return prior


def _sum_by_language(column: str, languages: Sequence[str]) -> Column:
    totals = [F.sum(col(column)[i]) for i in range(len(languages))]
    return array(*[coalesce(total, lit(0.0)) for total in totals])


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _normalize_weights(weights: Column) -> Column:
    def normalize(values: Column) -> Column:
        return aggregate(
            values,
            lit(0.0),
            lambda total, weight: total + weight,
            lambda total: transform(values, lambda weight: weight / total),
        )

    # Wrap the weights in a single-element array so they are evaluated once, not on every reference.
    return transform(array(weights), normalize)[0]


def _argmax_label(labels: Column, scores: Column) -> Column:
    return element_at(labels, array_position(scores, array_max(scores)).cast("int"))
