"""Removing long passages that occur more than once, by sorting suffixes.

Sorting every suffix of a corpus is not needed to find repeats of a given
length.  In every window of that length one place is chosen by its content (the
shorter string with the smallest hash), so equal windows have it at the same
offset, and only the suffixes from these anchors are compared.

1. Anchors are counted by the hash of their string.  Those that occur once are
   done.  Where all occurrences have the same surroundings, all their windows
   are repeated.
2. The rest send the suffix from the anchor and the bytes before it to be
   merged: every task sorts its own and passes them on front-coded, as runs.
3. The runs of a bucket are merged by a tree of losers, which also gives the
   prefix that neighbours share.  Windows are equal if what follows the anchor
   lies in a stretch of suffixes that share enough, and what precedes it is equal.
4. An anchor in the midst of very many different texts, such as the edge of a
   passage that all pages of a site carry, has too many suffixes for one task.
   Its windows are compared by hash instead: every task settles those that it
   sees twice, and passes each different one on once.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.frames import in_parts, stored, without
from tessera.llm.merging import decoded, front_coded, merged

_STRETCH = 1 << 19
_POSITION_BITS = 20
_TEXT_AT_ONCE = 1 << 21
_TABLE = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.append(np.uint64(1), np.full(n, base, dtype=np.uint64)))


_UP, _DOWN = _powers(_BASE, _STRETCH + 4096), _powers(_INVERSE, _STRETCH + 4096)


def _mixed(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return x ^ (x >> np.uint64(29))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` values in a row, from running minima of blocks in both directions."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max)
    padded[: len(values)] = values
    padded = padded.reshape(blocks, width)
    onwards = np.minimum.accumulate(padded, axis=1).ravel()
    back = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(back[:n], onwards[width - 1 : width - 1 + n])


def anchors(content: bytes, window: int) -> np.ndarray:
    """Anchors of a text's windows: hash of the anchor, hash of its surroundings, its place, its first and last window."""
    gram = window // 2
    found = [np.zeros((0, 5), dtype=np.int64)]
    for begin in range(0, len(content) - window + 1, _STRETCH):
        part = np.frombuffer(content, dtype=np.uint8)[begin : begin + _STRETCH + window - 1]
        with np.errstate(over="ignore"):
            sums = np.concatenate([[np.uint64(0)], np.cumsum(_TABLE[part] * _UP[: len(part)])])
            grams = _mixed((sums[gram:] - sums[:-gram]) * _DOWN[: len(part) - gram + 1])
            ranked = (grams >> np.uint64(_POSITION_BITS) << np.uint64(_POSITION_BITS)) | np.arange(len(grams), dtype=np.uint64)
            place = (_sliding_min(ranked, window - gram + 1) & np.uint64((1 << _POSITION_BITS) - 1)).astype(np.int64)
            first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
            last = np.append(first[1:], len(place)) - 1
            place = place[first]
            around = (sums[last + window] - sums[first]) * _DOWN[first]
            around = _mixed(around + (place - first).astype(np.uint64) * np.uint64(_BASE) + (last - first).astype(np.uint64))
        rows = [grams[place].view(np.int64), around.view(np.int64), place + begin, first + begin, last + begin]
        found.append(np.stack(rows, axis=1))
    return np.concatenate(found)


def window_hashes(content: bytes, window: int) -> np.ndarray:
    """Hash of the window that begins at each byte of a text."""
    found = [np.zeros(0, dtype=np.uint64)]
    for begin in range(0, len(content) - window + 1, _STRETCH):
        part = np.frombuffer(content, dtype=np.uint8)[begin : begin + _STRETCH + window - 1]
        with np.errstate(over="ignore"):
            sums = np.concatenate([[np.uint64(0)], np.cumsum(_TABLE[part] * _UP[: len(part)])])
            found.append(_mixed((sums[window:] - sums[:-window]) * _DOWN[: len(part) - window + 1]))
    return np.concatenate(found)


def _bytes(text) -> bytes:
    return (text.as_py() or "").encode()


def _find_anchors(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, _TEXT_AT_ONCE):
            found = [anchors(_bytes(t), window) for t in batch.column("text")]
            keys = np.repeat(batch.column("_key").to_numpy(), [len(f) for f in found])
            columns = np.concatenate(found).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), *(pa.array(np.ascontiguousarray(c)) for c in columns)],
                names=["_key", "gram", "around", "place", "first", "last"],
            )

    return run


def _make_runs(window: int, buckets: int):
    """Front-coded runs of the suffixes from the anchors in ``wanted``, one for each batch and bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dealt: dict[int, list] = {}
            for key, text, wanted in zip(batch.column("_key").to_pylist(), batch.column("text"), batch.column("wanted").to_pylist()):
                content = _bytes(text)
                for w in wanted:
                    place, first, last = w["place"], w["first"], w["last"]
                    entry = content[place : last + window], content[first:place], (key, place, last)
                    dealt.setdefault(w["gram"] % buckets, []).append(entry)
            for bucket, entries in dealt.items():
                entries.sort(key=lambda e: e[0])
                run_ = (*front_coded([e[0] for e in entries]), [e[1:] for e in entries])
                yield pa.RecordBatch.from_pydict({"bucket": pa.array([bucket], pa.int32()), "run": [pickle.dumps(run_)]})

    return run


def _repeated(window: int, shared: np.ndarray, before: list[bytes], place: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For suffixes in order, how far before its anchor the farthest and the nearest repeated window of each begins; -1 if none."""
    nearest, farthest = place - last, np.fromiter(map(len, before), np.int64, len(before))
    width = int(farthest.max(initial=0))
    left = np.frombuffer(b"".join(b.rjust(width, b"\0") for b in before), dtype=np.uint8).reshape(len(before), width)
    hashes = np.zeros(len(before), dtype=np.uint64)
    far, near = np.full((2, len(before)), -1, dtype=np.int64)
    for i in range(width + 1):
        with np.errstate(over="ignore"):
            if i:
                hashes = hashes * np.uint64(_BASE) + _TABLE[left[:, width - i]]
            own = np.flatnonzero((nearest <= i) & (i <= farthest))
            stretch = np.cumsum(shared < window - i).astype(np.uint64)
            keys = _mixed(hashes[own] + _mixed(stretch[own] * np.uint64(_BASE) + np.uint64(1)))
        order = np.argsort(keys)
        same = np.flatnonzero(keys[order][1:] == keys[order][:-1])
        again = own[order[np.union1d(same, same + 1)]]
        far[again] = i
        near[again] = np.where(near[again] < 0, i, near[again])
    return far, near


def _merge_runs(window: int):
    """Repeated stretches (_key, start, end) of the texts whose suffixes meet in a bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_bucket: dict[int, list] = {}
        for batch in batches:
            for r in batch.to_pylist():
                by_bucket.setdefault(r["bucket"], []).append(r["run"])
        for runs in by_bucket.values():
            entries = list(merged([decoded(*pickle.loads(r)) for r in runs]))
            shared = np.array([e[1] for e in entries], dtype=np.int64)
            key, place, last = np.array([e[2][1] for e in entries], dtype=np.int64).T
            far, near = _repeated(window, shared, [e[2][0] for e in entries], place, last)
            hit = far >= 0
            yield pa.RecordBatch.from_pydict({"_key": key[hit], "start": (place - far)[hit], "end": (place - near)[hit] + window})

    return run


def _compare_windows(window: int):
    """Windows (hash, _key, start) of the anchors in ``wanted``, each different one once for every part of a batch.

    Those that a part holds twice are settled: their stretches come as rows
    (_key, start, end) without a hash, and the window goes on without a text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, _TEXT_AT_ONCE):
            hashes, starts, rows = [], [], []
            for row, (text, wanted) in enumerate(zip(batch.column("text"), batch.column("wanted").to_pylist())):
                of_text = window_hashes(_bytes(text), window)
                edges = np.zeros(len(of_text) + 1, dtype=np.int64)
                np.add.at(edges, [w["first"] for w in wanted], 1)
                np.add.at(edges, [w["last"] + 1 for w in wanted], -1)
                own = np.flatnonzero(np.cumsum(edges[:-1]))
                hashes.append(of_text[own])
                starts.append(own)
                rows.append(np.full(len(own), row))
            if not rows:
                continue
            start, row = np.concatenate(starts), np.concatenate(rows)
            different, one, which, times = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True, return_counts=True)
            key = batch.column("_key").to_numpy()
            settled = np.flatnonzero(times[which] > 1)
            new = np.flatnonzero((np.diff(start[settled], prepend=-2) != 1) | (np.diff(row[settled], prepend=-1) != 0))
            begin, end = settled[new], settled[np.append(new[1:], len(settled)) - 1] if len(new) else settled[:0]
            hash_ = pa.concat_arrays([pa.nulls(len(begin), pa.int64()), pa.array(different.view(np.int64))])
            keys = pa.array(np.append(key[row[begin]], key[row[one]]), mask=np.append(np.zeros(len(begin), bool), times > 1))
            yield pa.RecordBatch.from_arrays(
                [hash_, keys, pa.array(np.append(start[begin], start[one])), pa.array(np.append(start[end], start[one]) + window)],
                names=["hash", "_key", "start", "end"],
            )

    return run


def _spans_by_hash(texts: DataFrame, window: int) -> DataFrame:
    """Repeated stretches (_key, start, end) of ``texts`` among the windows of the anchors in ``wanted``."""
    seen = stored(texts.mapInArrow(_compare_windows(window), "hash long, _key long, start long, end long"), "windows")
    owner = F.when(F.col("_key").isNotNull(), F.struct("_key", "start", "end"))
    again = seen.where("hash is not null").groupBy("hash").agg(F.count("*").alias("n"), F.collect_list(owner).alias("owners")).where("n > 1")
    return seen.where("hash is null").drop("hash").union(again.select(F.explode("owners").alias("o")).select("o.*"))


def _with_counts(found: DataFrame, total: int) -> DataFrame:
    """``found`` with what is known of all anchors with the same string, for strings that occur more than once.

    A string that makes up more than one row in ten thousand is dealt to
    several tasks; there are fewer than ten thousand of these, so their list is broadcast.
    """
    share = total // 10_000 + 1
    grams = found.groupBy("gram").agg(F.count("*").alias("n"), F.min("around").alias("low"), F.max("around").alias("high"))
    grams = stored(grams.where("n > 1").withColumn("parts", F.ceil(F.col("n") / share)), "anchor-strings")
    often = F.broadcast(grams.where("parts > 1").select("gram", "parts"))
    dealt = found.groupBy("_key", "gram", "place", "first", "last").agg((F.count("*") > 1).alias("copied")).join(often, "gram", "left")
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("_key", "place"), F.coalesce("parts", F.lit(1)))).drop("parts")
    return dealt.join(grams.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))), ["gram", "part"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed = [], []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
            content, at, rest, runs = _bytes(text), 0, [], []
            for s in sorted(spans or [], key=lambda s: s["start"]):
                if runs and s["start"] <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], s["end"])
                else:
                    runs.append([s["start"], s["end"]])
            for start, end in runs:
                rest.append(content[at:start])
                at = end
            kept.append(b"".join([*rest, content[at:]]))
            removed.append([{"start": a, "end": b} for a, b in runs])
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        others = batch.drop_columns(["text", "spans"])
        yield pa.RecordBatch.from_arrays(
            [*others.columns, pa.array(kept, pa.binary()), pa.array(removed, spans_type)], names=[*others.schema.names, "kept", "removed"]
        )


def remove_repeats(docs: DataFrame, window: int = 400, most_merged: int = 100_000) -> DataFrame:
    """``docs`` without text, with ``kept``, the bytes that stay, and ``removed``, the stretches cut out (start, end).

    Texts count as UTF-8 bytes (null: empty).  A byte goes if it lies in a
    string of ``window`` bytes that also begins anywhere else, in the same text
    or another; strings are judged on the input, overlaps included.  All
    occurrences go.  Repeated rows are repeats of each other.  Columns other
    than text are kept, but for those named like one added here.  Up to
    ``most_merged`` suffixes that begin alike are merged in one task; where
    there are more, their windows are compared by hash, with the same result.
    """
    docs = without(docs, ["kept", "removed", "spans", "wanted", "_key"]).withColumn("_key", F.xxhash64(F.coalesce("text", F.lit("")), *[F.col(c) for c in ("doc_id",) if c in docs.columns]))
    found = stored(
        docs.select("_key", "text").mapInArrow(_find_anchors(window), "_key long, gram long, around long, place long, first long, last long"),
        "anchors",
    )
    again = _with_counts(found, found.count()).withColumn("alike", F.col("low") == F.col("high"))
    again = stored(again.select("_key", "gram", "place", "first", "last", "copied", "alike", "n"), "repeated-anchors")
    spans = again.where("alike or copied").select("_key", F.col("first").alias("start"), (F.col("last") + window).alias("end"))

    def texts(which: Column) -> DataFrame:
        """Texts with those of their anchors that are still to be compared."""
        wanted = again.where(~F.col("alike") & which).groupBy("_key").agg(F.collect_list(F.struct("gram", "place", "first", "last")).alias("wanted"))
        return docs.select("_key", "text").join(wanted, "_key")

    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = texts(F.col("n") <= most_merged).mapInArrow(_make_runs(window, buckets), "bucket int, run binary")
    spans = spans.union(runs.repartition(buckets, "bucket").mapInArrow(_merge_runs(window), "_key long, start long, end long"))
    if not again.where(~F.col("alike") & (F.col("n") > most_merged)).isEmpty():
        spans = spans.union(_spans_by_hash(texts(F.col("n") > most_merged), window))
    spans = stored(spans, "repeats").groupBy("_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    joined = docs.join(spans, "_key", "left").drop("_key")
    others = [f for f in joined.schema if f.name not in ("text", "spans")]
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others)
    return joined.mapInArrow(_cut, f"{fields}kept binary, removed array<struct<start:bigint,end:bigint>>")
