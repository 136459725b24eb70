"""Counting word pieces without building them.

Greedy longest-match splitting takes at each place of a word the longest piece
of the vocabulary.  The pieces form a trie.  Where a match can't go on, the
pieces that it has completed for certain are popped and the match resumes at
the node of what is left, its failure link.  Both are worked out beforehand for
every node and next byte, so a word costs one look-up per byte, and only the
number of popped pieces is kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tessera.llm.frames import in_parts, offsets_of

_WORD_START = "▁"


class PieceCounter:
    """The automaton of a vocabulary of byte strings; every single byte counts as a piece."""

    def __init__(self, pieces: Iterable[bytes]):
        children: list[dict[int, int]] = [{}]
        is_piece = [False]
        for piece in {*pieces, *(bytes([b]) for b in range(256))}:
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    is_piece.append(False)
                node = children[node][byte]
            is_piece[node] = bool(piece)
        self.next = np.zeros((len(children), 256), dtype=np.int32)
        self.popped = np.zeros((len(children), 256), dtype=np.int32)
        #: Pieces left when a word ends at a node.
        self.at_end = np.zeros(len(children), dtype=np.int64)
        link = np.zeros(len(children), dtype=np.int32)
        pops = np.zeros(len(children), dtype=np.int32)
        level = [0]
        while level:
            below = []
            for node in level:
                if node:
                    self.next[node] = self.next[link[node]]
                    self.popped[node] = self.popped[link[node]] + pops[node]
                    self.at_end[node] = pops[node] + self.at_end[link[node]]
                for byte, child in children[node].items():
                    if is_piece[child]:
                        link[child], pops[child] = 0, 1
                    else:
                        link[child], pops[child] = self.next[node, byte], self.popped[node, byte]
                    below.append(child)
                for byte, child in children[node].items():
                    self.next[node, byte], self.popped[node, byte] = child, 0
            level = below

    def count(self, words: list[bytes]) -> np.ndarray:
        """Number of pieces of each word."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        content = np.frombuffer(b"".join(words), dtype=np.uint8)
        starts = offsets_of(lengths)[:-1]
        order = np.argsort(-lengths, kind="stable")
        longer = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        state = np.zeros(len(words), dtype=np.int32)
        total = np.zeros(len(words), dtype=np.int64)
        starts = starts[order]
        for i, n in enumerate(longer.tolist()):
            byte = content[starts[:n] + i]
            total[:n] += self.popped[state[:n], byte]
            state[:n] = self.next[state[:n], byte]
        total += self.at_end[state]
        out = np.empty_like(total)
        out[order] = total
        return out


@lru_cache(maxsize=1)
def load_counter(path: str) -> PieceCounter:
    """The automaton of a sentencepiece vocabulary file."""
    model = SentencePieceProcessor(model_file=path)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    return PieceCounter(model.id_to_piece(i).encode() for i in range(model.get_piece_size()) if not special(i))


def piece_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_words, n_pieces) for every whole text of ``docs`` (doc_id, text).

    Words are what ASCII white space parts; each starts with the vocabulary's
    mark for a word start.  Bytes of characters outside the vocabulary count as
    a piece each.  A null or empty text has no words and no pieces; repeated
    rows are counted again.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(vocabulary)
        for batch in in_parts(batches):
            split = pc.ascii_split_whitespace(pc.fill_null(batch.column("text").cast(pa.large_string()), ""))
            words = split.flatten().dictionary_encode()
            marked = [(_WORD_START + w).encode() if w else b"" for w in words.dictionary.to_pylist()]
            pieces = counter.count(marked)
            known = np.array([bool(w) for w in marked], dtype=np.int64)
            index = words.indices.to_numpy()
            rows = split.offsets.to_numpy()
            rows = rows - rows[0]
            total = lambda per_word: pa.array(np.diff(np.concatenate([[0], np.cumsum(per_word[index])])[rows]).astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), total(known), total(pieces)], names=["doc_id", "n_words", "n_pieces"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, n_pieces long")
