"""Harmonic packing of token ids into sequences of fixed capacity.

Class k holds pieces of capacity/k tokens (rounded down), and each of its
sequences takes exactly k of them, so a sequence closes by count alone and
every task packs its own rows. Documents are cut to class sizes: full
sequences first, then the largest class that fits what remains, which shrinks
at least quadratically and leaves few, large pieces. What is left in open
sequences at the end of a task is joined and cut once more; the last rest goes
to sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelens.llm.texts import in_tasks, runs
from changelens.llm.tokens import default_vocabulary, encoder

PIECE = ("start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint")


def class_sizes(capacity: int) -> np.ndarray:
    """For each length up to ``capacity``, the largest size floor(capacity / k) that it can fill."""
    sizes = np.unique(capacity // np.arange(1, capacity + 1))
    return sizes[np.searchsorted(sizes, np.arange(capacity + 1), side="right") - 1]


class HarmonicPacker:
    """Packs documents one after the other; ``rows`` collects finished pieces."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self._next = capacity, first_sequence
        self._size = class_sizes(capacity).tolist()
        self._open: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            length = len(ids) // 4
            self.rows.append((doc, start, length, zlib.crc32(ids), total, self._next, offset))
            offset += length
        self._next += 1

    def add(self, doc, ids: bytes) -> None:
        total = len(ids) // 4
        start = 0
        while start < total:
            size = self._size[min(self.capacity, total - start)]
            group = self._open.setdefault(size, [])
            group.append((doc, start, ids[4 * start : 4 * (start + size)], total))
            if len(group) == self.capacity // size:
                self._close(self._open.pop(size))
            start += size

    def finish(self) -> None:
        """Join the pieces of all open sequences and cut them at full sequences, then at powers of two."""
        rest = [p for size in sorted(self._open, reverse=True) for p in self._open[size]]
        left = sum(len(p[2]) // 4 for p in rest)
        self._open = {}
        while left:
            room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            left -= room
            taken = []
            while room:
                doc, start, ids, total = rest.pop(0)
                length = min(room, len(ids) // 4)
                taken.append((doc, start, ids[: 4 * length], total))
                if 4 * length < len(ids):
                    rest.insert(0, (doc, start + length, ids[4 * length :], total))
                room -= length
            self._close(taken)


def pack(
    docs: DataFrame, capacity: int = 2048, vocabulary: str | None = None, end_id: int = 1,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    Every id of every document, ``end_id`` included, lies in one piece. A null
    or empty text is its end id alone. Null and repeated document ids are
    packed like any other. An empty table gives no pieces. Other columns are
    ignored. A repeated task gives the same sequences again.
    """
    vocabulary = vocabulary or default_vocabulary()
    end = np.array([end_id], "<u4").tobytes()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kinds = [pa.int64()] * 6

    def sequences(batches):
        packer = HarmonicPacker(capacity, TaskContext.get().partitionId() << 40)
        encode_texts = encoder(vocabulary)
        kind = None

        def flush():
            columns = zip(*packer.rows, strict=True)
            packer.rows = []
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [kind, *kinds], strict=True)],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
            )

        for run in runs(batches, "text"):
            kind = run.schema.field("doc_id").type
            for name, ids in zip(run.column("doc_id").to_pylist(), encode_texts(run.column("text").to_pylist()), strict=True):
                packer.add(name, ids + end)
            if packer.rows:
                yield flush()
        packer.finish()
        if packer.rows:
            yield flush()

    return in_tasks(rows, sequences, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {PIECE}")


def packed_documents(spark, folder: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"))
