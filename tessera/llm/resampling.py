"""Selecting documents like a target sample by importance resampling.

Two generative models of hashed n-grams are counted, one over all documents
and one over the target sample.  A document's importance is the ratio of its
probabilities under the two.  Adding Gumbel noise to the logarithm and taking
the k largest draws k documents without replacement in proportion to their
importance.

Besides words and pairs of words, the n-grams hold pairs of word shapes (upper
or lower case, marks around the word, the word before repeated), since a text
gives itself away by its form as much as by its words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.frames import in_parts, stored, without

_BUCKETS = 1 << 15
#: Weight of all documents' model in the target's, in n-grams a bucket: small target samples stay close to it.
_PRIOR = 30
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHAPES = [r"^\p{Lu}[^\p{Ll}]+$", r"[!?]$", r"[#%&$*|<>{}=~^_\\]", r"[.,;:]$", r"[0-9]", r"^[^\p{L}\p{N}]+$"]


def hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of every word, from its bytes."""
    content = np.frombuffer(b"".join(w.encode() + b"\0" for w in words.to_pylist()), dtype=np.uint8).astype(np.uint64)
    ends = np.flatnonzero(content == 0)
    with np.errstate(over="ignore"):
        place = np.arange(len(content), dtype=np.uint64) - np.repeat(np.append(0, ends[:-1] + 1), np.diff(np.append(-1, ends))).astype(np.uint64)
        mixed = (content + np.uint64(1)) * ((place * np.uint64(2) + np.uint64(1)) * _MIX)
        mixed ^= mixed >> np.uint64(29)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed * _MIX)])
        return sums[ends + 1] - sums[np.append(0, ends[:-1] + 1)]


class Words(NamedTuple):
    """Words of some texts: the distinct ones, the place there of each word in turn, and where each text's begin."""

    distinct: pa.Array
    index: np.ndarray
    starts: np.ndarray


def split_words(texts: pa.Array) -> Words:
    split = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    rows = split.offsets.to_numpy().astype(np.int64)
    words = split.flatten().dictionary_encode()
    return Words(words.dictionary, words.indices.to_numpy(), rows - rows[0])


def ngram_buckets(texts: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of the texts, and where each text's begin: three for every word."""
    distinct, index, rows = texts
    if not len(distinct):
        return np.zeros(0, np.int64), rows
    word = hashes(pc.utf8_lower(distinct))[index]
    shape = sum(
        pc.match_substring_regex(distinct, p).to_numpy(zero_copy_only=False).astype(np.uint64) << np.uint64(i)
        for i, p in enumerate(_SHAPES)
    )[index]
    starts = rows[:-1][np.diff(rows) > 0]
    before = np.append(np.uint64(1), word[:-1])
    shape |= (word == before).astype(np.uint64) << np.uint64(len(_SHAPES))
    shape_before = np.append(np.uint64(0), shape[:-1])
    before[starts], shape_before[starts] = 1, 255
    shift = np.uint64(64 - 15)
    with np.errstate(over="ignore"):
        grams = np.stack(
            [
                (word * _MIX) >> shift,
                ((word ^ (before * np.uint64(3))) * _MIX) >> shift,
                ((shape * np.uint64(256) + shape_before + np.uint64(77)) * _MIX) >> shift,
            ],
            axis=1,
        )
    return grams.astype(np.int64).ravel(), rows * 3


def log_ratios(docs: DataFrame, is_target: str) -> np.ndarray:
    """Log of each bucket's probability in the target rows over that in all rows of ``docs`` (text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, target = np.zeros((2, _BUCKETS), dtype=np.int64)
        for batch in in_parts(batches, 1 << 22):
            grams, ends = ngram_buckets(split_words(batch.column("text")))
            every += np.bincount(grams, minlength=_BUCKETS)
            chosen = np.repeat(batch.column("chosen").to_numpy(zero_copy_only=False), np.diff(ends))
            target += np.bincount(grams[chosen], minlength=_BUCKETS)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(_BUCKETS), "every": every, "target": target})

    marked = docs.select("text", F.coalesce(F.expr(is_target), F.lit(False)).alias("chosen"))
    counts = marked.mapInArrow(count, "bucket long, every long, target long").groupBy("bucket").agg(F.sum("every"), F.sum("target"))
    every, target = np.ones((2, _BUCKETS))
    for bucket, n, t in counts.collect():
        every[bucket] += n
        target[bucket] += t
    target += every / every.sum() * _BUCKETS * _PRIOR - 1
    return np.log(target / target.sum()) - np.log(every / every.sum())


def _kth_largest(values: DataFrame, k: int) -> float:
    """The k-th largest of a column ``value``, by counting in ever narrower bins."""
    low, high = values.agg(F.min("value"), F.max("value")).first()
    while low < high:
        width = (high - low) / 1024
        if low + width == low or high - width == high:
            break
        inside = values.where((F.col("value") >= low) & (F.col("value") <= high))
        bins = inside.groupBy(F.least(F.floor((F.col("value") - low) / width), F.lit(1023)).alias("bin"))
        parts = bins.agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).collect()
        for part in sorted(parts, key=lambda r: -r["bin"]):
            if k <= part["n"]:
                low, high = part["low"], part["high"]
                break
            k -= part["n"]
    return low


def resample(
    docs: DataFrame, is_target: str, share: float, seed: int = 42, against: Callable[[Words], np.ndarray] | None = None
) -> DataFrame:
    """A ``share`` of ``docs`` (doc_id, text), drawn by how much more they are like the target than like all documents.

    ``is_target`` is the SQL condition of the target sample's rows.  Adds
    n_grams, log_importance and draw_key (log_importance with noise, which
    follows from doc_id and seed, so reruns agree).  Texts without words have
    log_importance 0.  Without any target rows all documents are equally
    likely.  ``against`` gives each text's log odds of being unlike the target
    for another reason; where they are above 0, log_importance is at most their
    negative.  Other columns are kept, but for those named like one added here.
    """
    docs = without(docs, ["n_grams", "log_importance", "draw_key", "_noise"])
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(docs, is_target))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 1 << 22):
            words = split_words(batch.column("text"))
            grams, ends = ngram_buckets(words)
            total = np.diff(np.concatenate([[0.0], np.cumsum(ratios.value[grams])])[ends])
            if against is not None:
                odds = against(words)
                total = np.where(odds > 0, np.minimum(total, -odds), total)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.diff(ends)), pa.array(total)], names=[*batch.schema.names, "n_grams", "log_importance"]
            )

    def drawn(rows: DataFrame) -> DataFrame:
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        weighed = rows.mapInArrow(weigh, f"{fields}, n_grams long, log_importance double")
        even = (F.xxhash64("doc_id", F.lit(seed)) / F.lit(2.0**64) + 0.5) * (1 - 2e-16) + 1e-16
        return weighed.withColumn("draw_key", F.col("log_importance") - F.log(-F.log(even)))

    keys = stored(drawn(docs.select("doc_id", "text")).select(F.col("draw_key").alias("value")), "draw-keys")
    k = round(keys.count() * share)
    if not k:
        return drawn(docs).limit(0)
    return drawn(docs).where(F.col("draw_key") >= _kth_largest(keys, k))
