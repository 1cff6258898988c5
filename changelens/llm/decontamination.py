"""Finds benchmark passages in training documents with suffix arrays.

Each shard, a run of documents in a task, sorts its word suffixes. Every
suffix of every benchmark item is then binary-searched in that array, which
gives all places where its next words occur; adjoining places make the longest
verbatim matches. Suffixes that open with a word no item holds cannot match
and are left out of the array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelens.llm.texts import LOWER, SpanHasher, annotate, byte_set, byte_view, word_spans

#: Every byte but digits, a-z and those of characters beyond ASCII.
NOT_WORDS = byte_set(lambda b: not (48 <= b <= 57 or 97 <= b <= 122 or b >= 128))
#: Items are searched in blocks of about so many bytes, each in a pass over the shards.
BLOCK_BYTES = 4 << 20
MATCH = "struct<item_id: string, doc_word: bigint, item_word: bigint, words: bigint>"


def hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in lower case, and each text's first word."""
    data, offsets = byte_view(column)
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, NOT_WORDS)
    return SpanHasher(data)(starts, ends), first


class TestSuffixes:
    """Windows at every suffix of a block of items, ready to be searched for."""

    def __init__(self, names: list, texts: list, window: int):
        words, first = hashed_words(pa.array(texts, pa.string()))
        self.window, self.names = window, names
        self.vocabulary, ids = np.unique(words, return_inverse=True)
        lengths = np.diff(first)
        self.short = sorted({int(n) for n in lengths if 0 < n < window})
        ids = (ids + 1).astype(np.int64)
        owner, place, keys = [], [], []
        for item, (start, n) in enumerate(zip(first[:-1].tolist(), lengths.tolist(), strict=True)):
            size = min(window, n)
            if size:
                rows = np.lib.stride_tricks.sliding_window_view(ids[start : start + n], size)
                keys.append(packed(rows, window))
                owner.append(np.full(len(rows), item))
                place.append(np.arange(len(rows)))
        self.owner = np.concatenate(owner) if owner else np.zeros(0, int)
        self.place = np.concatenate(place) if place else np.zeros(0, int)
        self.length = np.minimum(lengths, window)[self.owner]
        keys = np.concatenate(keys) if keys else np.zeros(0, f"S{4 * window}")
        self.openings = np.unique(ids[first[:-1][(lengths > 0) & (lengths < window)]])
        # Items may share passages: each distinct window is searched once.
        self.keys, self.slot = np.unique(keys, return_inverse=True)
        self.order = np.argsort(self.slot, kind="stable")
        self.bounds = np.searchsorted(self.slot[self.order], np.arange(len(self.keys) + 1))
        self.sizes = self.length[self.order[self.bounds[:-1]]] if len(self.keys) else self.length

    def known(self, words: np.ndarray) -> np.ndarray:
        """Number of each word among the items' words from 1 on; 0 for words that no item holds."""
        if not len(self.vocabulary):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == words, at + 1, 0)


def packed(rows: np.ndarray, window: int) -> np.ndarray:
    """Rows of word numbers as byte strings that sort like the rows; shorter rows end in zeros."""
    wide = np.zeros((len(rows), window), ">u4")
    wide[:, : rows.shape[1]] = rows
    return wide.view(f"S{4 * window}").ravel()


def occurrences(ids: np.ndarray, first: np.ndarray, tests: TestSuffixes) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (word of the shard, distinct test window) at which the window occurs."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    breaks = np.union1d(np.flatnonzero(ids == 0), first[1:])
    at = np.flatnonzero(ids)
    if not len(at) or not len(tests.keys):
        return none
    room = breaks[np.searchsorted(breaks, at, side="right")] - at
    able = room >= tests.window
    if tests.short:
        able |= (room >= tests.short[0]) & np.isin(ids[at], tests.openings)
    at, room = at[able], np.minimum(room[able], tests.window)
    steps = np.arange(tests.window)
    rows = np.where(steps < room[:, None], ids[np.minimum(at[:, None] + steps, len(ids) - 1)], 0)
    keys = packed(rows, tests.window)
    suffixes = np.argsort(keys, kind="stable")  # the shard's suffix array
    ordered = keys[suffixes]
    low = np.searchsorted(ordered, tests.keys, side="left")
    high = np.searchsorted(ordered, tests.keys, side="right")
    for size in tests.short:  # a short item also opens suffixes that go on
        own = np.flatnonzero(tests.sizes == size)
        if len(own):
            last = np.ascontiguousarray(tests.keys[own]).view(">u4").reshape(len(own), -1).copy()
            last[:, size:] = 0xFFFFFFFF
            high[own] = np.searchsorted(ordered, last.view(f"S{4 * tests.window}").ravel(), side="right")
    counts = high - low
    which = np.repeat(np.arange(len(counts)), counts)
    return at[suffixes[spread(low, counts)]], which


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` for ``counts[i]`` steps, one after the other."""
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(starts - before, counts)


def search_shard(column: pa.Array, tests: TestSuffixes) -> list:
    """Columns ``n_words, matches`` of each document."""
    words, first = hashed_words(column)
    where, window = occurrences(tests.known(words), first, tests)
    # Every item that holds the window, then runs on one diagonal become one match.
    copies = np.diff(tests.bounds)[window]
    test = tests.order[spread(tests.bounds[window], copies)]
    where = np.repeat(where, copies)
    doc = np.searchsorted(first, where, side="right") - 1
    item, place = tests.owner[test], tests.place[test]
    order = np.lexsort((where, where - place, item, doc))
    where, doc, item, place, size = (x[order] for x in (where, doc, item, place, tests.length[test]))
    opens = np.ones(len(where), bool)
    opens[1:] = (np.diff(where) != 1) | (np.diff(place) != 1) | (np.diff(item) != 0) | (np.diff(doc) != 0)
    begin = np.flatnonzero(opens)
    end = np.append(begin[1:], len(where))[: len(begin)] - 1
    found = pa.StructArray.from_arrays(
        [pa.array([tests.names[i] for i in item[begin].tolist()], pa.string()), pa.array(where[begin] - first[doc[begin]], pa.int64()),
         pa.array(place[begin], pa.int64()), pa.array(end - begin + size[begin], pa.int64())],
        names=["item_id", "doc_word", "item_word", "words"],
    )
    bounds = pa.array(np.searchsorted(doc[begin], np.arange(len(first))), pa.int32())
    return [np.diff(first), pa.ListArray.from_arrays(bounds, found)]


def test_blocks(benchmark: DataFrame, window: int, item_id: str, text: str) -> Iterator[TestSuffixes]:
    """The benchmark in blocks of bounded size; one empty block if it has no rows."""
    names, texts, size, blocks = [], [], 0, 0
    for name, item in benchmark.select(F.col(item_id).cast("string"), F.coalesce(F.col(text), F.lit(""))).toLocalIterator():
        names.append(name)
        texts.append(item)
        size += len(item)
        if size >= BLOCK_BYTES:
            yield TestSuffixes(names, texts, window)
            names, texts, size, blocks = [], [], 0, blocks + 1
    if names or not blocks:
        yield TestSuffixes(names, texts, window)


def find_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text", keep: list[str] | None = None,
    item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Verbatim benchmark passages in each document: ``row, n_words, n_hit, matches``.

    ``row`` has the kept columns (all by default). Words are runs of digits,
    letters A-Z in either case and characters beyond ASCII. A match has at
    least ``window`` words, or all words of a shorter item, and is as long as
    it goes on in both texts; ``n_hit`` counts the document's words inside any
    match. Null texts have no words, and items without words match nothing.
    Repeated rows on either side each count. An empty table on either side
    gives no matches.
    """
    keep = docs.columns if keep is None else keep
    frame = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(text).alias("text"), F.array().cast(f"array<{MATCH}>").alias("matches")
    )
    for tests in test_blocks(benchmark, window, item_id, item_text):

        def search(columns: Iterator[pa.Array], tests=tests):
            for column in columns:
                yield search_shard(column, tests)

        found = annotate(frame, f"struct<n_words: bigint, matches: array<{MATCH}>>", search)
        frame = found.select(
            "row.row", "row.text", F.concat("row.matches", "found.matches").alias("matches"), "found.n_words"
        )
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    by_place = F.array_sort(F.transform("matches", lambda m: F.struct(m["doc_word"].alias("start"), (m["doc_word"] + m["words"]).alias("end"))))
    hit = F.aggregate(by_place, start, lambda seen, m: F.struct(
        (seen["n"] + F.greatest(F.lit(0), m["end"] - F.greatest(seen["end"], m["start"]))).alias("n"),
        F.greatest(seen["end"], m["end"]).alias("end"),
    ))
    return frame.select("row", "n_words", hit["n"].alias("n_hit"), "matches")


def without_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without those that hold a benchmark passage, all columns as they are."""
    return find_passages(docs, benchmark, window).where(F.size("matches") == 0).select("row.*")


def contaminated_documents(spark, folder: str) -> DataFrame:
    """Words of every document inside benchmark passages of ten words, and the items they come from."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return find_passages(docs, benchmark, keep=["doc_id"]).select(
        "row.doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
