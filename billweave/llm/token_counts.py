"""Count WordPiece tokens per document in linear time, without materializing the tokens.

Greedy longest-match tokenization backtracks. The automaton of Song et al. ("Fast WordPiece
Tokenization", 2021) does not: where the vocabulary trie has no edge, a failure link leads to the
node for the unmatched suffix, and the number of tokens emitted along that link is precomputed.
"""

import struct
from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from billweave.llm.arrays import segment_sums
from billweave.llm.batches import binary_array, struct_array, text_function
from billweave.llm.piece_cache import PieceCache
from billweave.llm.words import split_words

CONTINUATION_PREFIX = "##"
_WORD_START = "▁"
_START, _CONTINUE, _NO_LINK = 0, 1, -1


def read_word_pieces(path: str) -> list[str]:
    """Load a WordPiece vocabulary, with continuation pieces prefixed by ``##``.

    The file has one piece per line, or is a SentencePiece ``.model``. That format marks word-initial
    pieces instead, and allows any single character to start a word.
    """
    if not path.endswith(".model"):
        return [line for line in Path(path).read_text("utf-8").split("\n") if line]
    model = SentencePieceProcessor(model_file=path)
    pieces = set()
    for piece_id in range(len(model)):
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        piece = model.id_to_piece(piece_id)
        if piece.startswith(_WORD_START):
            pieces.add(piece[1:])
        else:
            pieces.update([CONTINUATION_PREFIX + piece, piece[0]])
    return sorted(pieces - {""})


class WordPieceTrie:
    """A byte trie with two roots: one for word-initial pieces and one for continuation pieces."""

    def __init__(self, vocabulary: Iterable[str]):
        self.edges: dict[int, int] = {}
        children, terminal_nodes = [[], []], set()
        for piece in vocabulary:
            is_continuation = (
                piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
            )
            node = _CONTINUE if is_continuation else _START
            for byte in piece[len(CONTINUATION_PREFIX) * is_continuation :].encode():
                child = self.edges.setdefault(node << 8 | byte, len(children))
                if child == len(children):
                    children[node].append((byte, child))
                    children.append([])
                node = child
            terminal_nodes.add(node)

        self.failure = [_NO_LINK] * len(children)
        self.popped = [0] * len(children)
        queue = deque([_START, _CONTINUE])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent]:
                link = (
                    (_CONTINUE, 1)
                    if node in terminal_nodes
                    else self._link(parent, byte)
                )
                self.failure[node], self.popped[node] = link
                queue.append(node)

    def _link(self, parent: int, byte: int) -> tuple[int, int]:
        node = self.failure[parent]
        popped = self.popped[parent]
        while node != _NO_LINK and (node << 8 | byte) not in self.edges:
            node, popped = self.failure[node], popped + self.popped[node]
        return (
            (_NO_LINK, 0)
            if node == _NO_LINK
            else (self.edges[node << 8 | byte], popped)
        )

    def count(self, word: bytes) -> int:
        """Return the number of pieces in ``word``, or 0 if greedy matching cannot tokenize it."""
        get_child = self.edges.get
        failure = self.failure
        popped = self.popped
        node, piece_count = _START, 0
        for byte in word:
            while (child := get_child(node << 8 | byte)) is None:
                node, piece_count = failure[node], piece_count + popped[node]
                if node == _NO_LINK:
                    return 0
            node = child
        while node != _CONTINUE:
            node, piece_count = failure[node], piece_count + popped[node]
            if node == _NO_LINK:
                return 0
        return piece_count


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row.

    Words are split on whitespace, and each ASCII punctuation mark is a separate word. A word that
    cannot be tokenized counts as one unknown token; there is no maximum word length. Null or empty
    text gives zero counts. Ids are passed through unchanged, so they may be null or duplicated.
    """
    automaton = WordPieceTrie(vocabulary)
    cache = PieceCache(lambda word: struct.pack("I", automaton.count(word)))

    def count_batch(texts: pa.Array) -> pa.Array:
        words = split_words(texts, isolate_punctuation=True)
        byte_offsets = np.append(
            np.column_stack([words.starts, words.ends]), len(words.data)
        )
        words_and_gaps = binary_array(words.data, byte_offsets)
        piece_counts, _ = cache.results(
            words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))
        )
        unknown_counts = segment_sums(piece_counts == 0, words.offsets)
        return struct_array(
            n_words=np.diff(words.offsets),
            n_tokens=segment_sums(piece_counts, words.offsets) + unknown_counts,
            n_unknown=unknown_counts,
        )

    count_udf = text_function(
        count_batch, "n_words long, n_tokens long, n_unknown long"
    )
    return docs.select("doc_id", count_udf("text").alias("counts")).select(
        "doc_id", "counts.*"
    )
