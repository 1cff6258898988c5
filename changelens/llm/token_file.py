"""Token files: the ids of many documents as one array, with compact document boundaries.

A file set is a folder of Parquet files, one per range of document ids. Each
row is a block: the ids of consecutive documents in the narrowest fixed width,
and their document ids and boundaries in Elias-Fano code, so no document costs
a 64-bit offset. Blocks carry their shard and place, and shards follow each
other in document order.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelens.llm.elias_fano import EliasFano, encode
from changelens.llm.texts import in_tasks, runs
from changelens.llm.tokens import default_vocabulary, encoder
from changelens.session import fresh_folder

BLOCK = "shard int, block int, n_ids bigint, width int, unnamed bigint, doc_ids binary, ends binary, ids binary"
DOCUMENT = "shard int, block int, before bigint, doc_id bigint, n_tokens bigint, ids_crc32 bigint"


def write_tokens(
    docs: DataFrame, folder: str, vocabulary: str | None = None, end_id: int = 2,
    doc_id: str = "doc_id", text: str = "text",
) -> None:
    """Encode whole texts and write them in ascending order of their integer ids.

    ``end_id`` follows every document; a null text has only that. Documents
    without an id come first; repeated ids stay next to each other. An empty
    table writes no blocks. Other columns are ignored.
    """
    vocabulary = vocabulary or default_vocabulary()
    end = np.array([end_id], "<u4").tobytes()
    ordered = (
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )

    def blocks(batches):
        encode_texts, shard = encoder(vocabulary), TaskContext.get().partitionId()
        for place, run in enumerate(runs(batches, "text")):
            ids = [x + end for x in encode_texts(run.column("text").to_pylist())]
            names = run.column("doc_id")
            flat = np.frombuffer(b"".join(ids), "<u4")
            width = 2 if flat.max() < 1 << 16 else 4
            ends = np.cumsum([len(x) // 4 for x in ids])
            row = [shard, place, len(flat), width, names.null_count,
                   encode(names.drop_null().to_numpy()), encode(ends), flat.astype(f"<u{width}").tobytes()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row, (pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), *[pa.binary()] * 3), strict=True)],
                names=["shard", "block", "n_ids", "width", "unnamed", "doc_ids", "ends", "ids"],
            )

    in_tasks(ordered, blocks, BLOCK).write.parquet(folder)


def read_documents(spark, folder: str) -> DataFrame:
    """One row per stored document: ``doc_id, start`` (ids of all documents before it), ``n_tokens, ids_crc32``."""
    stored = spark.read.schema(BLOCK).parquet(folder)
    # One small row per shard and per block; texts and ids stay where they are.
    shards = stored.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    shards = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("shard_start"))
    inner = Window.partitionBy("shard").orderBy("block")
    places = (
        stored.select("shard", "block", "n_ids")
        .select("shard", "block", (F.sum("n_ids").over(inner) - F.col("n_ids")).alias("block_start"))
        .join(shards, "shard").select("shard", "block", (F.col("shard_start") + F.col("block_start")).alias("start"))
    )

    def documents(batches):
        for batch in batches:
            for block in range(batch.num_rows):
                get = lambda name, i=block: batch.column(name)[i].as_py()
                ends = EliasFano(get("ends")).values()
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(get("ids"), f"<u{get('width')}").astype("<u4")
                names = pa.concat_arrays([pa.nulls(get("unnamed"), pa.int64()), pa.array(EliasFano(get("doc_ids")).values() if get("unnamed") < len(ends) else [], pa.int64())])
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                same = lambda name, n=len(ends): pa.array(np.full(n, get(name)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [same("shard"), same("block"), pa.array(starts, pa.int64()), names, pa.array(ends - starts, pa.int64()), pa.array(crcs, pa.int64())],
                    names=["shard", "block", "before", "doc_id", "n_tokens", "ids_crc32"],
                )

    rows = in_tasks(stored, documents, DOCUMENT)
    return rows.join(places, ["shard", "block"]).select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def read_ids(spark, folder: str, doc_id: int) -> DataFrame:
    """``doc_id, ids`` of one stored document, a row for each time its id occurs.

    Its place and offsets are found by select; no other boundaries are decoded.
    """

    def find(batches):
        for batch in batches:
            for block in range(batch.num_rows):
                get = lambda name, i=block: batch.column(name)[i].as_py()
                names, ends = EliasFano(get("doc_ids")), EliasFano(get("ends"))
                at = bisect_left(names, doc_id)
                while at < len(names) and names[at] == doc_id:
                    place = at + get("unnamed")
                    start = ends[place - 1] if place else 0
                    ids = np.frombuffer(get("ids"), f"<u{get('width')}", ends[place] - start, start * get("width"))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([doc_id], pa.int64()), pa.array([ids.astype(np.int32)], pa.list_(pa.int32()))], names=["doc_id", "ids"]
                    )
                    at += 1

    return in_tasks(spark.read.schema(BLOCK).parquet(folder), find, "doc_id bigint, ids array<int>")


def document_tokens(spark, folder: str) -> DataFrame:
    """Write the token files of all documents, read them back, and report where each document lies."""
    target = fresh_folder(spark, "token-files")
    write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), target)
    return read_documents(spark, target)
