"""Shared helpers: texts as byte arrays inside tasks, and written intermediate tables.

Tasks get Arrow batches of bounded size from Spark and work on short runs of
their rows, so that memory follows the run (and the longest single text), not
the number of rows in a batch.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from changelens.session import fresh_folder

RUN_BYTES = 2 << 20
#: Bytes of an Arrow batch, which Spark and the worker both hold whole; one row more may go over.
BATCH_BYTES = 4 * RUN_BYTES
BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Removes a statement's shuffle files when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders of the tables that this process wrote.
_WRITTEN: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared work folder and read it back.

    Later jobs read the table, so a lost executor costs no recomputation of
    what came before it, and the shuffle files behind it can go at once. The
    table stays until the folder is cleared.
    """
    path = fresh_folder(df.sparkSession, name)
    settings = df.sparkSession.conf
    before = settings.get(SHUFFLE_CLEANUP, "false")
    settings.set(SHUFFLE_CLEANUP, "true")
    try:
        # Planned anew, as a frame keeps the setting under which it was made.
        df.select("*").write.parquet(path)
    finally:
        settings.set(SHUFFLE_CLEANUP, before)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _WRITTEN[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Remove a large table that :func:`saved` wrote, once no later step reads it."""
    context = table.sparkSession.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(_WRITTEN.pop(table))
    path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` as a written table with one more column, and that column's name.

    It tells all rows apart, also where ids repeat or are missing.
    """
    name = "_row"
    while name in map(str.lower, docs.columns):
        name += "_"
    return saved(docs.withColumn(name, F.monotonically_increasing_id()), "numbered-rows"), name


def in_tasks(df: DataFrame, work: Callable, schema: str | T.StructType) -> DataFrame:
    """``df.mapInArrow`` for functions of this library.

    Workers of a session started from a source folder find the library there;
    where it is installed, the extra search path changes nothing. Batches are
    cut at ``BATCH_BYTES``, unless the session says where.
    """
    if not df.sparkSession.conf.get(BATCH_CONF, None):
        df.sparkSession.conf.set(BATCH_CONF, str(BATCH_BYTES))
    environment = df.sparkSession.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if _ROOT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, _ROOT]))
    return df.mapInArrow(work, schema)


def runs(batches: Iterator[pa.RecordBatch], column: str, size: int = RUN_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``size`` bytes of text; no text is ever cut."""
    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column(column)
        ends = np.cumsum(pc.fill_null(pc.binary_length(text), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts one after the other, and where each begins (one more entry than texts)."""
    column = pa.concat_arrays([pc.fill_null(column, "")])
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def byte_set(pattern: Callable[[int], bool]) -> np.ndarray:
    return np.array([pattern(b) for b in range(256)])


#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE = byte_set(lambda b: b == 32 or 9 <= b <= 13)
#: A-Z become a-z, every other byte stays.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def word_spans(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the index of each text's first word (one more entry than texts)."""
    gap = gaps[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    opens, closes = edge[:-1].copy(), edge[1:].copy()
    opens[1:] |= gap[:-1]
    closes[:-1] |= gap[1:]
    starts, ends = np.flatnonzero(opens & ~gap), np.flatnonzero(closes & ~gap) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over their whole range."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * _MIX) | np.uint64(1)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0xD1342543DE82EF95
    out = []
    for factor in (base, pow(base, -1, 1 << 64)):
        powers = np.full(size + 1, factor, np.uint64)
        powers[0] = 1
        out.append(np.cumprod(powers, dtype=np.uint64))
    return out[0], out[1]


class SpanHasher:
    """64-bit hashes of any byte spans of one array, from one prefix sum over it."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(21, int(len(data)).bit_length())
        powers, self._inverse = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=self._sums[1:], dtype=np.uint64)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts] + (ends - starts).astype(np.uint64))


def per_text_sum(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each text; ``first`` as from :func:`word_spans`."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]


def annotate(
    docs: DataFrame,
    fields: str,
    function: Callable[[Iterator[pa.Array]], Iterator[list]],
    text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Add a struct column ``found`` with ``fields``, computed from whole texts in the tasks that read them.

    ``function`` gets an iterator of text arrays (short runs of rows) and
    yields for each a list of columns. The kept columns travel in a struct
    ``row``, so no column name of ``docs`` can clash.
    """
    keep = docs.columns if keep is None else keep
    inner = T._parse_datatype_string(fields) if isinstance(fields, str) else fields
    carried = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(text).cast("string").alias("text"))
    schema = T.StructType([carried.schema["row"], T.StructField("found", inner)])
    arrow = to_arrow_schema(schema)

    def work(batches):
        held = []

        def texts():
            for run in runs(batches, "text"):
                held.append(run.column("row"))
                yield run.column("text")

        kind = arrow.field("found").type
        for columns in function(texts()):
            arrays = [c if isinstance(c, pa.Array) else pa.array(c, kind.field(i).type) for i, c in enumerate(columns)]
            found = pa.StructArray.from_arrays(arrays, fields=[kind.field(i) for i in range(kind.num_fields)])
            yield pa.RecordBatch.from_arrays([held.pop(), found], names=["row", "found"])

    return in_tasks(carried, work, schema)
