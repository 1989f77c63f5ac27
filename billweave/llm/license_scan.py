"""Licence detection by hashing normalised text, using only built-in Spark functions."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    from_json,
    inline,
    lit,
    lower,
    nvl2,
    posexplode_outer,
    regexp_replace,
    replace,
    sha2,
    split,
    transform,
    trim,
    when,
)

from billweave.llm.license_texts import known_wordings
from billweave.llm.tables import text_hash

MAX_BROADCAST_WORDINGS = 200_000

# Maps spelling variants to their canonical form. Applied after punctuation is removed.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authorisation": "authorization",
    "authorised": "authorized",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "merchantibility": "merchantability",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "per cent": "percent",
    "programme": "program",
    "recognise": "recognize",
    "sub license": "sublicense",
    "sublicence": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}

# A wrapped sentence can also start with "copyright", so require a symbol, a year or "by" after it.
_COPYRIGHT_LINE = (
    r"(?:©|\(c\)\h*+\d{4}|copyright[\h:]*+(?:©|\(c\)|\d{4}|[<\[]|by\b))[^\n]*+"
)
_LIST_MARKER = r"(?:\d{1,2}[.)]|[a-z]\))(?=\h++\p{L})"
_IGNORED = rf"(?md)^[^\p{{L}}\p{{N}}\n]*?(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})"
# Matches runs of anything but letters, digits, "&" and newlines, skipping single spaces.
_SEPARATORS = r"(?! [\p{L}\p{N}&])[^\p{L}\p{N}&\n]++"


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in licence catalogue, with one row per ``license`` and ``text``."""
    entries = json.dumps(
        [{"license": name, "text": text} for name, text in known_wordings()]
    )
    parsed = from_json(lit(entries), "array<struct<license: string, text: string>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


def scan_licenses(docs: DataFrame, license_texts: DataFrame | None = None) -> DataFrame:
    """Match each document's full text and individual lines against a licence catalogue.

    Matching ignores case, punctuation, line wrapping, list markers, copyright lines and spelling
    variants, and is otherwise exact. Returns ``doc_id``, the SHA-256 ``digest`` of the normalised
    text, the ``text_license`` matching the full text, and a sorted ``licenses`` array. The array
    holds the full-text match if there is one, and otherwise the licences matched by single lines.

    ``license_texts`` has ``license`` and ``text`` columns. Duplicate entries resolve to the first
    licence alphabetically. Null texts and texts with no words get a null digest and no licence.
    Rows are deduplicated on ID and text, with a null ID treated like any other value.
    """
    if license_texts is None:
        license_texts = known_licenses(docs.sparkSession)
    catalogue = (
        license_texts.select(
            "license", _join_lines(_canonical_lines(col("text"))).alias("unit")
        )
        .groupBy(_digest(col("unit")).alias("digest"))
        .agg(F.min("license").alias("license"))
    )
    if license_texts.count() <= MAX_BROADCAST_WORDINGS:
        catalogue = broadcast(catalogue)

    full_text_and_lines = concat(array(_join_lines(col("lines"))), "lines")
    is_full_text = col("pos") == 0
    matches = (
        docs.select("doc_id", text_hash(), _canonical_lines(col("text")).alias("lines"))
        .select(
            "doc_id",
            "text_hash",
            posexplode_outer(full_text_and_lines).alias("pos", "unit"),
        )
        .select("doc_id", "text_hash", "pos", _digest(col("unit")).alias("digest"))
        .join(catalogue, "digest", "left")
        .filter(is_full_text | col("license").isNotNull())
    )
    text_license = F.max(when(is_full_text, col("license")))
    matched_licenses = array_sort(collect_set("license"))
    return (
        matches.groupBy("doc_id", "text_hash")
        .agg(
            F.max(when(is_full_text, col("digest"))).alias("digest"),
            text_license.alias("text_license"),
            nvl2(text_license, array(text_license), matched_licenses).alias("licenses"),
        )
        .drop("text_hash")
    )


def _canonical_lines(text: Column) -> Column:
    """Normalise text into non-empty lowercase lines with single spaces between words."""
    cleaned = regexp_replace(lower(coalesce(text, lit(""))), _IGNORED, "")
    lines = split(regexp_replace(cleaned, _SEPARATORS, " "), "\n")
    return array_remove(transform(lines, lambda line: trim(line)), "")


def _join_lines(lines: Column) -> Column:
    return array_join(lines, " ")


def _digest(text: Column) -> Column:
    # Double the spaces so that adjacent words do not share a delimiter and can both be replaced.
    canonical = concat(lit(" "), replace(text, lit(" "), lit("  ")), lit(" "))
    for pair in EQUIVALENT_SPELLINGS.items():
        canonical = replace(
            canonical, *[lit(f" {term.replace(' ', '  ')} ") for term in pair]
        )
    canonical = trim(replace(canonical, lit("  "), lit(" ")))
    has_variant = concat(lit(" "), text).rlike(f" (?:{'|'.join(EQUIVALENT_SPELLINGS)})")
    return sha2(when(has_variant, canonical).when(text != "", text), 256)
