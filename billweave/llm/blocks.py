"""Compute corpus-wide aggregates per n-gram and join them back to each document.

One row per n-gram and document would be many times the size of the corpus, and a common n-gram
would be a hot key. Instead, documents are hash-partitioned into blocks of a few megabytes:

1. Each block pre-aggregates its n-grams by key and sends one packed request row to each key range.
2. Each range reduces the requests from all blocks and responds to those whose values changed.
3. Each block reprocesses its documents with the corpus-wide values.

A key is therefore shuffled once per block, however many documents contain it. With a very large
number of ranges, each row would hold only a few keys, so keys are then routed over several *hops*,
as in a radix sort: each hop resolves one digit of the range ID and reduces again, and responses
follow the reverse path. One hop supports 50 GB of text, and two support 400 TB.

The keys can be larger than the text itself. They can then be exchanged in several *passes*, one
shard of the keys at a time. Only the small responses from each pass are stored, and its shuffle
files are removed before the next pass.
"""

import math
from collections.abc import Callable
from itertools import count, pairwise
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64

from billweave.llm.arrays import offsets_of, segment_ids, run_offsets
from billweave.llm.tables import doc_id, partition_count, store, text_hash
from billweave.operators.frames import union_by_name

BLOCK_BYTES = 3 << 20
BLOCKS_PER_RANGE = 2
MAX_FAN_OUT = 8192
KEY_BITS = 56

_QUESTION = "stop long, sender long, start long, steps binary, values binary"
_ANSWER = "sender long, start long, changes binary"


class Reducer(Protocol):
    """An associative and commutative reduction of integers, such as ``np.minimum``."""

    def reduceat(self, values: np.ndarray, starts: np.ndarray, /) -> np.ndarray:
        """Reduce each segment of ``values`` to a single value."""


def to_keys(hashes: np.ndarray) -> np.ndarray:
    """Truncate hashes to their top ``KEY_BITS`` bits."""
    return (hashes >> (64 - KEY_BITS)).view(np.int64)


def reduce_across_corpus(
    docs: DataFrame,
    extract: Callable[[pa.Table], tuple],
    reduce: Reducer,
    finalize: Callable[[pa.Table, tuple, np.ndarray], pa.Table],
    schema: str,
    passes: int = 1,
) -> DataFrame:
    """Reduce values by key across all documents, then call ``finalize`` on each block.

    A block is a table of distinct ``doc_id``, ``text_hash`` and ``text`` rows. ``extract(block)``
    returns a named tuple with equal-length integer ``keys`` and ``values``.
    ``finalize(block, extracted, reduced)`` also receives each key's corpus-wide value and returns
    rows matching ``schema``. More ``passes`` lower peak disk usage, but each pass reads and
    shuffles the documents again.
    """
    return reduce_across_blocks(
        *_assign_blocks(docs), extract, reduce, finalize, schema, passes
    )


def reduce_across_blocks(
    blocks: DataFrame,
    block_count: int,
    extract: Callable[[pa.Table], tuple],
    reduce: Reducer,
    finalize: Callable[[pa.Table, tuple, np.ndarray], pa.Table],
    schema: str,
    passes: int = 1,
) -> DataFrame:
    """Like :func:`reduce_across_corpus`, for any rows with a ``block`` ID below ``block_count``."""
    route = _Route.to(-(-block_count // BLOCKS_PER_RANGE))

    def get_shard_indices(keys: np.ndarray, shard: int) -> np.ndarray | slice:
        return np.flatnonzero(keys % passes == shard) if passes > 1 else slice(None)

    def exchange_shard(shard: int) -> DataFrame:
        def build_requests(block: pa.Table) -> pa.Table:
            extracted = extract(block)
            block_id = block["block"][0].as_py()
            indices = get_shard_indices(extracted.keys, shard)
            keys, values, _ = _reduce_by_key(
                extracted.keys[indices], extracted.values[indices], reduce
            )
            return _encode_requests(
                block_id, route.next_stops(keys, block_id, 0), keys, values
            )

        requests = blocks.groupBy("block").applyInArrow(build_requests, _QUESTION)
        replies = _answers(requests, reduce, route, 1).withColumn("share", lit(shard))
        return store(replies) if passes > 1 else replies

    def finalize_block(block: pa.Table, replies: pa.Table) -> pa.Table:
        extracted = extract(block)
        reduced = np.empty(len(extracted.keys), np.int64)
        for shard in range(passes):
            indices = get_shard_indices(extracted.keys, shard)
            _, values, inverse = _reduce_by_key(
                extracted.keys[indices], extracted.values[indices], reduce
            )
            shard_replies = replies.filter(pc.equal(replies["share"], shard))
            reduced[indices] = _apply_responses(values, shard_replies)[inverse]
        return finalize(block, extracted, reduced)

    all_replies = union_by_name(map(exchange_shard, range(passes)))
    return (
        blocks.groupBy("block")
        .cogroup(all_replies.groupBy("sender"))
        .applyInArrow(finalize_block, schema)
    )


class _Route(NamedTuple):
    """A multi-hop routing plan in which range IDs have ``hops`` digits in base ``fan_out``."""

    hops: int
    fan_out: int

    @classmethod
    def to(cls, range_count: int) -> "_Route":
        hops = next(hops for hops in count(1) if MAX_FAN_OUT**hops >= range_count)
        return cls(hops, math.ceil(range_count ** (1 / hops)))

    def next_stops(self, keys: np.ndarray, sender: int, hop: int) -> np.ndarray:
        """Return each key's destination: its range's leading digits, then the rest of ``sender``."""
        range_ids = keys // -(-(1 << KEY_BITS) // self.fan_out**self.hops)
        stride = self.fan_out ** (self.hops - hop - 1)
        return range_ids - range_ids % stride + sender % stride


def _answers(
    questions: DataFrame, reduce: Reducer, route: _Route, hop: int
) -> DataFrame:
    """Compute the responses to requests that have completed ``hop`` hops."""

    def forward_requests(requests: pa.Table) -> pa.Table:
        keys, values, _ = _reduce_by_key(*_decode_requests(requests)[:2], reduce)
        sender = requests["stop"][0].as_py()
        return _encode_requests(
            sender, route.next_stops(keys, sender, hop), keys, values
        )

    def build_responses(requests: pa.Table, replies: pa.Table | None) -> pa.Table:
        keys, values, offsets = _decode_requests(requests)
        _, reduced, inverse = _reduce_by_key(keys, values, reduce)
        # Most keys occur in only one block, so most XOR deltas are zero and compress away.
        deltas = np.split(
            _apply_responses(reduced, replies)[inverse] ^ values, offsets[1:-1]
        )
        payloads = pa.array(
            [_pack(delta) if delta.any() else None for delta in deltas], pa.binary()
        )
        return (
            requests.select(["sender", "start"])
            .append_column("changes", payloads)
            .drop_null()
        )

    by_destination = questions.groupBy("stop")
    if hop == route.hops:
        return by_destination.applyInArrow(
            lambda requests: build_responses(requests, None), _ANSWER
        )
    next_hop_replies = _answers(
        by_destination.applyInArrow(forward_requests, _QUESTION), reduce, route, hop + 1
    )
    return by_destination.cogroup(next_hop_replies.groupBy("sender")).applyInArrow(
        build_responses, _ANSWER
    )


def _encode_requests(
    sender: int, destinations: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> pa.Table:
    """Build one row per destination with its delta-encoded sorted keys, values and start offset."""
    runs = run_offsets(destinations)
    slices = [slice(start, stop) for start, stop in pairwise(runs)]
    return pa.table(
        {
            "stop": destinations[runs[:-1]],
            "sender": np.full(len(slices), sender),
            "start": runs[:-1],
            "steps": pa.array(
                [_pack(np.diff(keys[s], prepend=0)) for s in slices], pa.binary()
            ),
            "values": pa.array([_pack(values[s]) for s in slices], pa.binary()),
        }
    )


def _decode_requests(questions: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode request rows into concatenated keys and values, plus per-row offsets."""
    keys = [np.cumsum(_unpack(payload)) for payload in questions["steps"].to_pylist()]
    values = [_unpack(payload) for payload in questions["values"].to_pylist()]
    return (
        np.concatenate(keys),
        np.concatenate(values),
        offsets_of(np.array(list(map(len, keys)))),
    )


def _apply_responses(values: np.ndarray, replies: pa.Table | None) -> np.ndarray:
    for reply in replies.to_pylist() if replies else []:
        deltas = _unpack(reply["changes"])
        values[reply["start"] : reply["start"] + len(deltas)] ^= deltas
    return values


def _assign_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the deduplicated documents with a ``block`` column, and the number of blocks."""
    texts = docs.select(doc_id(), text_hash(), "text")
    total_bytes, max_repeats = (
        texts.groupBy("doc_id", "text_hash")
        .agg(F.max(octet_length("text")).alias("size"), F.count("*").alias("repeats"))
        .agg(F.sum(coalesce("size", lit(0)) + 16), F.max("repeats"))
        .first()
    )
    if max_repeats != 1:
        texts = texts.distinct()
    block_count = partition_count(docs.sparkSession, total_bytes, BLOCK_BYTES)
    block_id = pmod(xxhash64("doc_id", "text_hash"), lit(block_count))
    return texts.withColumn("block", block_id), block_count


def _reduce_by_key(
    keys: np.ndarray, values: np.ndarray, reduce: Reducer
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, their reduced values and the inverse indices of ``keys``."""
    order = np.argsort(keys)
    keys = keys[order]
    runs = run_offsets(keys)
    inverse = np.empty_like(order)
    inverse[order] = segment_ids(runs)
    return keys[runs[:-1]], reduce.reduceat(values[order], runs[:-1]), inverse


def _pack(values: np.ndarray) -> bytes:
    """Compress integers with zstd, grouped by byte plane so unused high bytes compress well."""
    planes = values.astype("<i8", copy=False).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(4, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(payload: bytes) -> np.ndarray:
    planes = pa.decompress(payload[4:], int.from_bytes(payload[:4], "little"), "zstd")
    return np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()
