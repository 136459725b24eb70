"""Sampling documents that are like a target collection, by word runs.

An untrained pre-tokeniser splits lower-cased texts into words with their
offsets.  Runs of consecutive words are the features; a checksum deals them to
buckets.  A bucket's gain is the logarithm of its share in the target over its
share in all documents, in whole thousandths, so sums do not depend on their
order.  A document's weight is the sum of its features' gains; with Gumbel
noise added, the highest scores are a draw by importance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import PreTokenizedString, Regex, pre_tokenizers

from tessera.llm.frames import in_parts, offsets_of, stored, without
from tessera.operators.positions import number_within

BUCKETS = 10_000
_LONGEST_RUN = 3
#: What parts words: ASCII characters other than digits and lower-case letters.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Bytes split at once; longer texts are cut at a space.
_AT_ONCE = 1 << 20


@lru_cache(maxsize=1)
def _splitter() -> pre_tokenizers.PreTokenizer:
    return pre_tokenizers.Split(Regex(_BETWEEN), "removed")


def _stretches(content: bytes) -> Iterator[bytes]:
    """``content`` in stretches that end at a space, so that no word is cut."""
    start = 0
    while start < len(content):
        end = content.find(b" ", start + _AT_ONCE)
        end = len(content) if end < 0 else end
        yield content[start:end]
        start = end


def _words(text: str | None) -> Iterator[bytes]:
    """The words of a text with A to Z in lower case, cut out by the byte offsets that the pre-tokeniser returns."""
    for stretch in _stretches((text or "").encode().lower()):
        split = PreTokenizedString(stretch.decode())
        _splitter().pre_tokenize(split)
        for _, (start, end), _ in split.get_splits("original", "byte"):
            if start < end:
                yield stretch[start:end]


def _through(tables: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Checksums after the zero bytes that ``tables`` stand for, the effect of each of their four bytes looked up."""
    return tables[0][sums & 255] ^ tables[1][sums >> 8 & 255] ^ tables[2][sums >> 16 & 255] ^ tables[3][sums >> 24]


@lru_cache(maxsize=1)
def _zero_bytes() -> list[np.ndarray]:
    """Tables for 1, 2, 4, ... zero bytes after a string: what they do to its CRC-32 is linear in its bits."""
    one = [[crc32(b"\0", byte << shift) ^ crc32(b"\0") for byte in range(256)] for shift in (0, 8, 16, 24)]
    tables = [np.array(one, dtype=np.uint32)]
    for _ in range(31):
        tables.append(_through(tables[-1], tables[-1]))
    return tables


def followed_by(sums: np.ndarray, next_sums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of each string followed by another, from both checksums and the other's length."""
    sums = sums.copy()
    for bit in range(int(lengths.max(initial=0)).bit_length()):
        some = lengths >> bit & 1 == 1
        sums[some] = _through(_zero_bytes()[bit], sums[some])
    return sums ^ next_sums


def feature_buckets(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each text, the buckets of all runs of one to three words, and where each text's begin."""
    words = [list(_words(text)) for text in texts]
    n_words = np.array([len(w) for w in words], dtype=np.int64)
    sums = np.fromiter((crc32(w) for some in words for w in some), np.uint32, n_words.sum())
    lengths = np.fromiter((len(w) for some in words for w in some), np.int64, len(sums))
    to_come = np.repeat(np.cumsum(n_words), n_words) - np.arange(len(sums))
    runs = np.zeros((len(sums), _LONGEST_RUN), dtype=np.uint32)
    space, one = np.full(len(sums), crc32(b" "), np.uint32), np.ones(len(sums), np.int64)
    so_far = sums
    for n in range(_LONGEST_RUN):
        if n:
            so_far = followed_by(so_far[: len(sums) - n], space[n:], one[n:])
            so_far = followed_by(so_far, sums[n:], lengths[n:])
        runs[: len(so_far), n] = so_far
    real = to_come[:, None] > np.arange(_LONGEST_RUN)
    n_features = sum(np.maximum(n_words - n, 0) for n in range(_LONGEST_RUN))
    return n_words, (runs[real] % BUCKETS).astype(np.uint16), offsets_of(n_features)


def _features(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words and the buckets of its features (packed 16-bit numbers) instead of text."""
    others = [f for f in docs.schema if f.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 1 << 22):
            n_words, buckets, starts = feature_buckets(batch.column("text").to_pylist())
            packed = pa.Array.from_buffers(pa.large_binary(), len(batch), [None, pa.py_buffer(starts * 2), pa.py_buffer(buckets)])
            columns = [*(batch.column(f.name) for f in others), pa.array(n_words), packed.cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=[*(f.name for f in others), "n_words", "_buckets"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others)
    return docs.mapInArrow(run, f"{fields}n_words long, _buckets binary")


def _histogram(features: DataFrame) -> np.ndarray:
    """How many features each bucket has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for packed in batch.column("_buckets"):
                counts += np.bincount(np.frombuffer(packed.as_buffer(), np.uint16), minlength=BUCKETS)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS), "n": counts})

    counted = features.select("_buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for r in counted.collect():
        counts[r["bucket"]] = r["n"]
    return counts


def bucket_gains(every: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain in thousandths from its number of features in all documents and in the target."""
    all_, wanted = int(every.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratios = (((t + 1) * all_) / ((s + 1) * wanted) for s, t in zip(every.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], dtype=np.int64)


def _noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths that follows from the seed and the document alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(even)))


def sample_like(docs: DataFrame, target: DataFrame, percent: int, least_words: int = 20, seed: int = 42) -> DataFrame:
    """``docs`` (doc_id, text) without text, scored by likeness to ``target`` (text), with the rank of those drawn.

    Adds n_words, n_features, weight, score and rank: ``percent`` of the
    documents with at least ``least_words`` words are drawn, those with the
    highest scores, ties to the smaller doc_id; the others' rank is null.  A
    null or empty text has no features and weight 0.  Without a target all
    features lose alike.  Repeated rows are drawn one by one.  Other columns
    are kept, but for those named like one added here.
    """
    docs = without(docs, ["n_words", "n_features", "weight", "score", "rank", "_buckets", "_long"])
    features = stored(_features(docs), "word-runs")
    wanted = _histogram(_features(target.select("text")))
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(_histogram(features), wanted))
    others = [f for f in features.schema if f.name != "_buckets"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each = [np.frombuffer(packed.as_buffer(), np.uint16) for packed in batch.column("_buckets")]
            weights = np.array([gains.value[b].sum() for b in each], dtype=np.int64)
            sizes = np.array([len(b) for b in each], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in others), pa.array(sizes), pa.array(weights)],
                names=[*(f.name for f in others), "n_features", "weight"],
            )

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others)
    scored = features.mapInArrow(weigh, f"{fields}n_features long, weight long")
    scored = stored(scored.withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed)), "scored-documents")
    enough = F.col("n_words") >= least_words
    drawn = scored.where(enough).count() * percent // 100
    placed = number_within(scored.withColumn("_long", enough), ["_long"], [F.desc("score"), "doc_id"], "rank")
    return placed.withColumn("rank", F.when(F.col("_long") & (F.col("rank") <= drawn), F.col("rank"))).drop("_long")
