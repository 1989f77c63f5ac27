"""Write a corpus as a single Huffman-coded stream of token ids, and read it back.

The format is a folder of three Parquet datasets, so it works on any storage Spark can commit to:

``code``
    The code length (``bits``) of each ``id`` in the corpus, which defines the canonical code.
``segments``
    The stream, ordered by file name and row. A segment holds whole documents: their ``doc_ids``
    and ``n_tokens``, the encoded ``payload``, and ``checkpoints``, the bit offsets from which
    blocks of ids can be decoded independently. ``first_token`` is relative to its ``shard``.
``shards``
    The token offset (``shard_start``) of each segment file in the stream. It is written last.
"""

import json
from array import array
from collections.abc import Iterator
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from billweave.llm.arrays import offsets_of
from billweave.llm.batches import binary_array, bytes_of, list_array, slices
from billweave.llm.huffman import MAX_BITS, HuffmanCode, code_lengths
from billweave.llm.piece_cache import PieceCache
from billweave.llm.pretokenizer import Pretokenizer
from billweave.llm.tables import doc_id, partition_count, store, sanitized_text
from billweave.operators.joins import join_lookup

SHARD_TOKENS = 16 << 20

_SEGMENT_SCHEMA = (
    "shard long, first_token long, doc_ids array<long>, n_tokens array<long>,"
    " checkpoints array<long>, payload binary"
)
# Byte-level vocabularies map unprintable bytes to characters starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_CHARACTERS = [
    0x100 + _UNPRINTABLE.index(b) if b in _UNPRINTABLE else b for b in range(256)
]


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int = 0,
    max_bits: int = MAX_BITS,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize rows with a ``tokenizers`` file, append ``end_id``, and write in ``doc_id`` order.

    No special tokens are added, but one that appears literally in a text gets its id, as in the
    library. A null or empty text yields only the end id. Rows are not deduplicated; rows sharing a
    ``doc_id`` are ordered by a hash of their tokens, and null ids sort last. The folder must not
    already contain token files.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    vocab_size = (
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    id_type = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")
    tokens = _tokenize(docs, tokenizer_json, end_id, id_type)
    # The row id is stable once materialized, and lets identical rows be split across shards.
    tokens = store(tokens.withColumn("row", monotonically_increasing_id()))

    counts = _count_ids(tokens, vocab_size, id_type)
    lengths = code_lengths(counts, max_bits)
    used_ids = np.flatnonzero(lengths)
    _write_single_parquet_file(
        spark, f"{folder}/code", id=used_ids, bits=lengths[used_ids].astype(np.int64)
    )

    sort_keys = col("doc_id").asc_nulls_last(), "ids_hash", "row"
    (
        tokens.withColumn("ids_hash", xxhash64("ids"))
        .repartitionByRange(
            partition_count(spark, int(counts.sum()), shard_tokens), *sort_keys
        )
        .sortWithinPartitions(*sort_keys)
        .select(spark_partition_id().cast("long").alias("shard"), "doc_id", "ids")
        .mapInArrow(
            lambda batches: _encode_segments(batches, HuffmanCode(lengths), id_type),
            _SEGMENT_SCHEMA,
        )
        .write.parquet(f"{folder}/segments")
    )

    segments = spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{folder}/segments")
    totals = (
        segments.select("shard", explode("n_tokens").alias("n"))
        .groupBy("shard")
        .sum("n")
    )
    shard_ids, shard_sizes = totals.toArrow().sort_by("shard").columns
    shard_starts = offsets_of(shard_sizes.to_numpy())[:-1]
    _write_single_parquet_file(
        spark, f"{folder}/shards", shard=shard_ids, shard_start=shard_starts
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``ids`` for each written row.

    ``ids`` is binary: little-endian unsigned 32-bit integers, including the end id.
    """
    ids, bits = (
        c.to_numpy() for c in spark.read.parquet(f"{folder}/code").toArrow().columns
    )
    lengths = np.bincount(ids, bits).astype(np.uint8)

    def decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(lengths)
        for segment in (row for batch in batches for row in batch.to_struct_array()):
            offsets = offsets_of(segment["n_tokens"].values.to_numpy())
            checkpoints = segment["checkpoints"].values.to_numpy()
            decoded = code.decode(segment["payload"].as_py(), checkpoints, offsets[-1])
            segment_start = (
                segment["shard_start"].as_py() + segment["first_token"].as_py()
            )
            yield pa.record_batch(
                {
                    "doc_id": segment["doc_ids"].values,
                    "start": segment_start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": binary_array(decoded.astype("<u4", copy=False), offsets),
                }
            )

    segments = spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{folder}/segments")
    shards = spark.read.parquet(f"{folder}/shards")
    joined = join_lookup(segments, shards, "shard", spread_by="first_token")
    return joined.mapInArrow(
        decode_segments, "doc_id long, start long, n_tokens long, ids binary"
    )


class HuggingFaceEncoder:
    """Encode texts to the same token ids as the ``tokenizers`` library.

    A plain byte-level BPE encodes each pre-tokenized piece independently, so results are cached per
    piece. Other tokenizers, and batches containing an added token, fall back to whole texts.
    """

    def __init__(self, tokenizer_json: str, pretokenizer: Pretokenizer):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._pretokenizer = pretokenizer
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            str(token) for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        hf_pretokenizer = self._tokenizer.pre_tokenizer
        settings = json.loads(hf_pretokenizer.__getstate__()) if hf_pretokenizer else {}
        required = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        self._by_piece = (
            self._tokenizer.normalizer is None and required.items() <= settings.items()
        )
        tokenize = self._tokenizer.model.tokenize
        get_id = attrgetter("id")

        def encode_piece(piece: bytes) -> bytes:
            tokens = tokenize(piece.decode("latin-1").translate(_BYTE_CHARACTERS))
            return array("I", map(get_id, tokens)).tobytes()

        self._cache = PieceCache(encode_piece)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the per-text offsets."""
        has_added = (
            pc.any(pc.match_substring(texts, token)).as_py() for token in self._added
        )
        if self._by_piece and not any(has_added):
            pieces, piece_offsets = self._pretokenizer.split(texts)
            ids, id_offsets = self._cache.results(pieces)
            return ids, id_offsets[piece_offsets]
        full_texts = texts.fill_null("").to_pylist()
        encodings = self._tokenizer.encode_batch_fast(
            full_texts, add_special_tokens=False
        )
        id_lists = pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()


def _tokenize(
    docs: DataFrame, tokenizer_json: str, end_id: int, id_type: np.dtype
) -> DataFrame:
    pretokenizer = Pretokenizer()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = HuggingFaceEncoder(tokenizer_json, pretokenizer)
        for batch in slices(batches):
            ids, offsets = encoder.encode(batch["text"])
            terminated_ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
            packed = binary_array(terminated_ids, offsets + np.arange(len(offsets)))
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": packed})

    return docs.select(doc_id(), sanitized_text()).mapInArrow(
        tokenize, "doc_id long, ids binary"
    )


def _count_ids(tokens: DataFrame, vocab_size: int, id_type: np.dtype) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros(vocab_size, np.int64)
        for batch in slices(batches, "ids"):
            histogram += np.bincount(
                bytes_of(batch["ids"])[0].view(id_type), minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(histogram), "n": histogram[histogram > 0]}
        )

    partial_counts = tokens.select("ids").mapInArrow(count_partition, "id long, n long")
    ids, totals = partial_counts.groupBy("id").sum("n").toArrow().columns
    counts = np.zeros(vocab_size, np.int64)
    counts[ids.to_numpy()] = totals.to_numpy()
    return counts


def _encode_segments(
    batches: Iterator[pa.RecordBatch], code: HuffmanCode, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    def wrap_in_list(values: np.ndarray | pa.Array) -> pa.Array:
        return list_array(values, np.array([0, len(values)]))

    first_token = 0
    for batch in slices(batches, "ids"):
        data, offsets = bytes_of(batch["ids"])
        payload, checkpoints = code.encode(data.view(id_type))
        yield pa.record_batch(
            {
                "shard": batch["shard"][:1],
                "first_token": [first_token],
                "doc_ids": wrap_in_list(batch["doc_id"]),
                "n_tokens": wrap_in_list(np.diff(offsets) // id_type.itemsize),
                "checkpoints": wrap_in_list(checkpoints),
                "payload": [payload],
            }
        )
        first_token += len(data) // id_type.itemsize


def _write_single_parquet_file(
    spark: SparkSession, path: str, **columns: np.ndarray | pa.ChunkedArray
) -> None:
    spark.createDataFrame(pa.table(columns)).coalesce(1).write.parquet(path)
