"""Token ids in seekable compressed files.

A store is a folder of files in ascending document order.  In a file every
document is a zstandard frame of its own: its ids as little-endian unsigned
32-bit integers.  After the frames follow two skippable frames: the document
ids, and the seek table of the zstandard seekable format, which gives each
frame's compressed size, decompressed size and checksum.  A reader takes the
table from the end of the file and then only the frames it wants.  Any
zstandard tool can decompress a file as a whole.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.frames import in_parts
from tessera.llm.tokens import encode_texts

_SKIPPABLE_IDS = 0x184D2A50
_SKIPPABLE_TABLE = 0x184D2A5E
_SEEKABLE = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
#: Bytes of text encoded together; more of them share more words but take more memory.
_TEXT_AT_ONCE = 1 << 22
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def write_frames(out, documents: Iterator[tuple[int, np.ndarray]], level: int = 3) -> tuple[int, int]:
    """Writes (doc_id, ids) pairs to the open file ``out``; returns the number of documents and of ids."""
    compressor = zstandard.ZstdCompressor(level=level)
    doc_ids, entries, total = [], [], 0
    for doc_id, ids in documents:
        content = ids.astype("<u4", copy=False).tobytes()
        frame = compressor.compress(content)
        out.write(frame)
        doc_ids.append(doc_id)
        entries.append((len(frame), len(content), _checksum(content)))
        total += len(ids)
    names = np.array(doc_ids, dtype="<i8").tobytes()
    out.write(struct.pack("<II", _SKIPPABLE_IDS, len(names)) + names)
    table = np.array(entries, dtype=_ENTRY).tobytes()
    out.write(struct.pack("<II", _SKIPPABLE_TABLE, len(table) + 9) + table)
    out.write(struct.pack("<IBI", len(entries), _HAS_CHECKSUMS, _SEEKABLE))
    return len(entries), total


def read_frames(source, wanted: Collection[int] | None = None) -> Iterator[tuple[int, int, np.ndarray]]:
    """(doc_id, ids of the file's documents before it, its ids) from the open file ``source``.

    With ``wanted``, only those documents' frames are read and decompressed.
    A frame that does not match its checksum is an error.
    """
    size = source.seek(0, 2)
    source.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != _SEEKABLE:
        raise ValueError("not a seekable zstandard file")
    source.seek(size - 9 - count * _ENTRY.itemsize)
    table = np.frombuffer(source.read(count * _ENTRY.itemsize), dtype=_ENTRY)
    starts = np.concatenate([[0], np.cumsum(table["packed"], dtype=np.int64)])
    before = np.concatenate([[0], np.cumsum(table["size"] // 4, dtype=np.int64)])
    source.seek(int(starts[-1]) + 8)
    doc_ids = np.frombuffer(source.read(count * 8), dtype="<i8")
    chosen = np.arange(count) if wanted is None else np.flatnonzero(np.isin(doc_ids, np.array(list(wanted), dtype=np.int64)))
    decompressor = zstandard.ZstdDecompressor()
    at = -1
    for i in chosen.tolist():
        if at != starts[i]:
            source.seek(int(starts[i]))
        content = decompressor.decompress(source.read(int(table["packed"][i])))
        at = starts[i + 1]
        if _checksum(content) != table["checksum"][i]:
            raise ValueError(f"the frame of document {doc_ids[i]} is damaged")
        yield int(doc_ids[i]), int(before[i]), np.frombuffer(content, dtype="<u4")


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encodes every whole text of ``docs`` (doc_id, text) and writes the store ``path``, a new folder on shared storage.

    Each document's ids are followed by ``end_id``; a null text counts as
    empty.  Documents are range-partitioned by doc_id, one file per task.  An
    attempt writes under a name of its own, and ``path/files`` lists those of
    the attempts that counted, so lost executors leave no trace in the store.
    Documents with a null doc_id have no place in the order and are an error.
    """
    target, root = fs.FileSystem.from_uri(path)
    target.create_dir(f"{root}/frames", recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def documents() -> Iterator[tuple[int, np.ndarray]]:
            for batch in in_parts(batches, _TEXT_AT_ONCE):
                ids, ends = encode_texts(batch.column("text"), tokenizer)
                for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                    if doc_id is None:
                        raise ValueError("a document without doc_id can't be stored")
                    yield doc_id, np.append(ids[ends[i] : ends[i + 1]], np.uint32(end_id))

        context = TaskContext.get()
        part = context.partitionId()
        name = f"frames/part-{part:06d}-{context.taskAttemptId()}.zst"
        files, base = fs.FileSystem.from_uri(path)
        with files.open_output_stream(f"{base}/{name}", compression=None) as out:
            count, total = write_frames(out, documents())
        yield pa.RecordBatch.from_pydict({"part": [part], "name": [name], "n_docs": [count], "n_tokens": [total]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, "part long, name string, n_docs long, n_tokens long").write.parquet(f"{path}/files")


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the store ``path``: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it in the store;
    ``ids_crc32`` is taken over its little-endian unsigned 32-bit ids.  Files
    are read in parallel, and every frame is checked.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(path)
        for batch in batches:
            for name, first in zip(batch.column("name").to_pylist(), batch.column("first").to_pylist()):
                with files.open_input_file(f"{base}/{name}") as source:
                    rows = [(d, first + before, len(ids), zlib.crc32(ids)) for d, before, ids in read_frames(source)]
                columns = np.array(rows, dtype=np.int64).reshape(-1, 4).T
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in columns], names=["doc_id", "start", "n_tokens", "ids_crc32"]
                )

    files = spark.read.schema("part long, name string, n_docs long, n_tokens long").parquet(f"{path}/files")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("name", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("first"))
    return placed.repartition(max(1, files.count())).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
