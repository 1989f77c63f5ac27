"""Predefined queries that run the operators on a directory with one ``<table>.parquet`` per table.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Vocabulary files are read from
``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from billweave.llm.byte_bpe import read_ranks, round_trip
from billweave.llm.decontamination import find_contamination
from billweave.llm.jaccard_join import jaccard_components
from billweave.llm.language_id import identify_languages, train_text_model
from billweave.llm.license_scan import scan_licenses
from billweave.llm.quality_classifier import score_documents, train_quality_model
from billweave.llm.quality_rules import apply_quality_rules
from billweave.llm.substring_dedup import remove_repeated_passages
from billweave.llm.token_counts import count_tokens, read_word_pieces
from billweave.llm.token_files import read_token_files, write_token_files
from billweave.runtime import scratch_folder
from billweave.sources.tables import table_path

WORD_PIECE_FILE = "piece_bpe_32k.model"
TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The file only needs to exist on the driver."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def is_test_split() -> Column:
    """Return a predicate for the 20% of ids held out for testing. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> np.ndarray:
    """Train the quality model on the labels in the training split."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return train_quality_model(docs, labels.filter(~is_test_split()))


def detect_page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the language of each page using a text model trained on all documents."""
    model = train_text_model(read_corpus_table(spark, data_dir, "documents"))
    return identify_languages(read_corpus_table(spark, data_dir, "pages"), model)


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, word pieces and unknown words in each document."""
    vocabulary = read_word_pieces(vocabulary_path(WORD_PIECE_FILE, tokenizer_dir))
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), vocabulary)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical digest and detected licenses of each document."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and number of near-duplicates.

    Documents are linked if their three-word shingles have at least 90% Jaccard similarity.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    components = jaccard_components(docs, shingle_words=3, percent=90)
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and test split flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_documents(docs, fit_quality_model(spark, docs, data_dir))
    return scored.select(
        "doc_id", is_test_split().alias("held_out"), "score", "predicted"
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages found in an earlier document; return the texts and the removed spans."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, read them back and return each document's offset, length and checksum."""
    output_dir = scratch_folder(spark, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(docs, vocabulary_path(TOKENIZER_FILE, tokenizer_dir), output_dir)
    tokenized_docs = read_token_files(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it and its domain pass the quality rules."""
    return apply_quality_rules(read_corpus_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items leaked in each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 of its token ids and decoded bytes."""
    ranks = read_ranks(vocabulary_path(RANK_FILE, tokenizer_dir))
    return round_trip(read_corpus_table(spark, data_dir, "documents"), ranks).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
