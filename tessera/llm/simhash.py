"""Near-duplicate documents by SimHash fingerprints, found with a Gray-order index.

Cut into blocks, fingerprints that differ in at most ``max_bits`` bits agree
entirely in all but ``max_bits`` of them.  Each fingerprint is dealt to one group
for every choice of so many blocks; the more fingerprints there are, the more
blocks, and so the longer the key of a group.
A group is sorted by Gray rank, which puts similar bit patterns side by side,
and a binary tree is laid over it.  A node holds the bits that all its
fingerprints share.  Two nodes whose shared bits already differ too often are
set aside with all that is below them; two nodes that can't differ too often
are linked as a whole.  Only what lies between is looked at more closely.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import components, join_labels
from tessera.llm.frames import stored, without

_PAIRS_AT_ONCE = 1 << 20
_MOST_GROUPS = 100
_SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    spans = zip(starts[:n].tolist(), ends[min(shingle, len(words)) - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], _SEED) for s, e in spans), dtype=np.uint64, count=n)
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n).view(">u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint as a signed long) for every whole text of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column("text")), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the Gray sequence, in which neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Binary trees over groups of codes in Gray order; ``group`` holds equal values side by side."""

    def __init__(self, codes: np.ndarray, group: np.ndarray):
        self.shared_ones, self.any_ones, self.first_child, self.first_leaf = [codes], [codes], [], [np.arange(len(codes))]
        while True:
            begins = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
            self.roots = begins
            if len(begins) == len(group):
                break
            within = np.arange(len(group)) - np.repeat(begins, np.diff(np.append(begins, len(group))))
            first = np.flatnonzero(within % 2 == 0)
            self.shared_ones.append(np.bitwise_and.reduceat(self.shared_ones[-1], first))
            self.any_ones.append(np.bitwise_or.reduceat(self.any_ones[-1], first))
            self.first_leaf.append(self.first_leaf[-1][first])
            self.first_child.append(np.append(first, len(group)))
            group = group[first]

    def _below(self, level: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of children of the pairs of nodes (a, b) of ``level``, each once."""
        first = self.first_child[level - 1]
        two_a, two_b = first[a + 1] - first[a] == 2, first[b + 1] - first[b] == 2
        same = a == b
        x, y = first[a], first[b]
        left = [x, x[two_b], x[two_a & ~same] + 1, x[two_a & two_b & ~same] + 1, x[two_a & same] + 1]
        right = [y, y[two_b] + 1, y[two_a & ~same], y[two_a & two_b & ~same] + 1, y[two_a & same] + 1]
        return np.concatenate(left), np.concatenate(right)

    def groups_within(self, max_bits: int) -> np.ndarray:
        """For each code the first one it is tied to by steps of at most ``max_bits`` bits within its group."""
        labels = np.arange(len(self.first_leaf[0]))
        todo = [(len(self.first_child), self.roots, self.roots)]
        while todo:
            level, a, b = todo.pop()
            if len(a) > _PAIRS_AT_ONCE:
                half = len(a) // 2
                todo += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
                continue
            ones, some = self.shared_ones[level], self.any_ones[level]
            differ = np.bitwise_count((ones[a] & ~some[b]) | (ones[b] & ~some[a]))
            a, b = a[differ <= max_bits], b[differ <= max_bits]
            at_most = np.bitwise_count((some[a] | some[b]) & ~(ones[a] & ones[b]))
            near = at_most <= max_bits
            leaf = self.first_leaf[level]
            join_labels(labels, leaf[a[near]], leaf[b[near]])
            alone = a[near & (a == b)]
            last = np.append(leaf, len(labels))[alone + 1]
            inner = np.repeat(leaf[alone], last - leaf[alone])
            steps = np.arange(len(inner)) - np.repeat(np.cumsum(last - leaf[alone]) - (last - leaf[alone]), last - leaf[alone])
            join_labels(labels, inner, inner + steps)
            a, b = a[~near], b[~near]
            if level and len(a):
                low = np.minimum.reduceat(labels, leaf)
                high = np.maximum.reduceat(labels, leaf)
                tied = (low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b])
                todo.append((level - 1, *self._below(level, a[~tied], b[~tied])))
        return labels


def key_masks(n: int, max_bits: int, group_size: int) -> list[int]:
    """Bits that make up the keys of the groups of ``n`` fingerprints.

    Any two fingerprints at most ``max_bits`` apart agree in all bits of a mask.
    Groups hold about ``group_size`` at most, unless that takes more than a
    hundred keys for each fingerprint.
    """
    blocks = max_bits + 1
    while n > group_size << (64 * (blocks - max_bits) // blocks) and comb(blocks + 1, max_bits) <= _MOST_GROUPS:
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << end) - (1 << start) for start, end in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]


def _links(max_bits: int, masks: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received = [b for b in batches if b.num_rows]
        if not received:
            return
        table = pa.Table.from_batches(received)
        code = table["code"].to_numpy().view(np.uint64)
        block = table["block"].to_numpy()
        key = code & np.array(masks, dtype=np.uint64)[block]
        order = np.lexsort([_gray_rank(code), key, block])
        code, block, key, doc_id = code[order], block[order], key[order], table["doc_id"].to_numpy()[order]
        group = np.cumsum(np.concatenate([[0], (key[1:] != key[:-1]) | (block[1:] != block[:-1])]))
        labels = GrayIndex(code, group).groups_within(max_bits)
        tied = labels != np.arange(len(labels))
        yield pa.RecordBatch.from_pydict({"a": doc_id[tied], "b": doc_id[labels[tied]]})

    return run


def near_duplicates(docs: DataFrame, shingle: int, max_bits: int, group_size: int = 4096) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document of ``docs`` (doc_id, text).

    Texts are lower-cased (A to Z) and split at ASCII white space; a text of
    fewer than ``shingle`` words is one shingle, and one without words (null,
    empty) has fingerprint 0.  Fingerprints (16 hexadecimal digits) link if they differ in at most
    ``max_bits`` bits; component_id is the smallest doc_id reachable by links,
    the document's own included.  Repeated rows give repeated results.  Equal
    fingerprints are searched for once, however many documents share them.
    ``group_size`` is about how many of them are searched together at most.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    masks = key_masks(distinct.count(), max_bits, group_size)
    signed = np.array(masks, dtype=np.uint64).view(np.int64).tolist()
    keys = [F.struct(F.lit(i).alias("block"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(signed)]
    dealt = (
        distinct.where("first_id is not null")
        .select(F.explode(F.array(*keys)).alias("k"), F.col("fingerprint").alias("code"), F.col("first_id").alias("doc_id"))
        .repartition("k.block", "k.key")
        .select("k.block", "code", "doc_id")
    )
    found = components(dealt.mapInArrow(_links(max_bits, masks), "a long, b long"))
    named = distinct.join(found, F.col("first_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that with the smallest doc_id.

    Rows that repeat a doc_id stay or go together; rows without one stay.
    """
    found = near_duplicates(docs, shingle, max_bits)
    return docs.join(found.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
