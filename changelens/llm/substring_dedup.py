"""Removes passages that already occurred, with an FM-index for each shard of repeated text.

Every window of words has an anchor, the smallest hash among its short word
groups, so equal windows have equal anchors wherever they occur. Anchors that
occur once are ruled out first. The text around the others goes to the shard of
its anchor, where it is indexed and streamed past the index: backward search
tells for each window whether and where its words occur first. Work and moved
text thus grow with the corpus, not with documents times shards. An anchor with
more text than a shard holds is dealt out by whole windows instead, so no shard
grows with the number of places that share a phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelens.llm.fm_index import FMIndex
from changelens.llm.texts import WHITE, SpanHasher, annotate, byte_view, in_tasks, mixed, runs, saved, word_spans

#: Words of an anchor.
GROUP = 4
#: Words that one symbol of the index covers; the window must be a multiple.
SYMBOL = 5
#: Bytes of text indexed at a time, and the most that one anchor may bring.
SHARD_BYTES = 3 << 20


def grams(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each place on."""
    total = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        total = mixed(total * np.uint64(3) + words[k : k + len(total)])
    return total


def anchored_runs(words: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: ``text, begin, end, anchor``, in words of all texts together."""
    empty = np.zeros(0, np.int64)
    if len(words) < window:
        return empty, empty, empty, empty.astype(np.uint64)
    groups = grams(words, GROUP)
    least, reach = groups, 1
    span = window - GROUP + 1
    while 2 * reach <= span:  # the minimum over twice as many places each time
        least = np.minimum(least[: len(least) - reach], least[reach:])
        reach *= 2
    if reach < span:
        least = np.minimum(least[: len(least) - (span - reach)], least[span - reach :])
    text = np.repeat(np.arange(len(first) - 1), np.maximum(np.diff(first) - window + 1, 0))
    counts = np.maximum(np.diff(first) - window + 1, 0)
    place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first[:-1], counts)
    anchor = least[place]
    opens = np.ones(len(place), bool)
    # If the group that a window leaves behind was its anchor, the next window has another one with equal words.
    opens[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (groups[place[:-1]] == anchor[1:])
    at = np.flatnonzero(opens)
    return text[at], place[at], place[np.append(at[1:], len(place))[: len(at)] - 1] + 1, anchor[at]


def hashed(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, word starts and ends, first words and word hashes of texts."""
    data, offsets = byte_view(column)
    starts, ends, first = word_spans(data, offsets, WHITE)
    return data, starts, ends, first, SpanHasher(data)(starts, ends)


def repeated_windows(column: pa.Array, window: int) -> np.ndarray:
    """A class for each window of the strings, equal for equal words; -1 for windows that occur once."""
    *_, first, words = hashed(column)
    lengths = np.diff(first)
    string = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(words)) - first[string]
    symbols = grams(words, SYMBOL)
    able = np.flatnonzero(place[: len(symbols)] + SYMBOL <= lengths[string[: len(symbols)]])
    names = np.unique(symbols[able], return_inverse=True)[1] + 1
    # Symbols that follow each other without overlap stand side by side; a zero ends each such row.
    row = string[able] * SYMBOL + place[able] % SYMBOL
    order = np.argsort(row, kind="stable")
    spot = np.arange(len(order)) + row[order]
    text = np.zeros(len(able) + SYMBOL * len(lengths) + 1, np.int64)
    text[spot] = names[order]
    where = np.full(len(words), -1)
    where[able[order]] = spot
    index = FMIndex(text, 1 << (window // SYMBOL - 1).bit_length())

    asked = np.flatnonzero(place + window <= lengths[string])
    found = np.full(len(asked), -1)
    left = np.arange(len(asked))
    last = text[where[asked + window - SYMBOL]]
    low, high = index.begin[last], index.begin[last + 1]
    for back in range(window - 2 * SYMBOL, -1, -SYMBOL):
        more = high - low > 1  # what occurs once cannot repeat with more words in front
        left, low, high = left[more], low[more], high[more]
        low, high = index.extend(text[where[asked[left] + back]], low, high)
    found[left[high - low > 1]] = low[high - low > 1]
    return found


def listed(anchor: np.ndarray, text: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """Which anchors are in the list of their text."""
    owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets)).astype(np.uint64)
    return np.isin(mixed(anchor ^ mixed(text.astype(np.uint64))), mixed(lists.flatten().to_numpy().view(np.uint64) ^ mixed(owner)))


SPANS = ["doc_id", "start", "end"]


def copied_later(same: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which strings equal one that starts earlier; ``same`` is a string's hash. Rows of one place are no copies."""
    order = np.lexsort((start, doc, same))
    opens = np.ones(len(order), bool)
    opens[1:] = same[order[1:]] != same[order[:-1]]
    source = order[np.flatnonzero(opens)][np.cumsum(opens) - 1] if len(order) else order
    later = np.zeros(len(order), bool)
    later[order] = (doc[source] != doc[order]) | (start[source] != start[order])
    return later


def part_copies(strings: pa.RecordBatch, seen: np.ndarray) -> tuple[pa.RecordBatch, pa.RecordBatch, np.ndarray]:
    """Strings not ``seen`` yet, the spans of those that were, and what has been seen now.

    Strings come in order of document and place, so the first of equal ones is
    the earliest and all words of the others go. Rows of a repeated document
    stand side by side and count once.
    """
    data, offsets = byte_view(strings.column("text"))
    same = SpanHasher(data)(offsets[:-1], offsets[1:])
    doc, start = strings.column("doc_id").to_numpy(), strings.column("start").to_numpy()
    again = np.zeros(len(same), bool)
    again[1:] = (np.diff(doc) == 0) & (np.diff(start) == 0) & (same[1:] == same[:-1])
    fresh = np.zeros(len(same), bool)
    fresh[np.unique(same, return_index=True)[1]] = True
    fresh &= ~np.isin(same, seen)
    copies = np.flatnonzero(~fresh & ~again)
    *_, first, _ = hashed(strings.column("text"))
    spans = doc[copies], start[copies], start[copies] + np.diff(first)[copies]
    return strings.take(pa.array(np.flatnonzero(fresh))), pa.RecordBatch.from_arrays([pa.array(x) for x in spans], names=SPANS), np.append(seen, same[fresh])


def later_copies(held: list[pa.RecordBatch], window: int) -> pa.RecordBatch:
    """Spans of the windows of one shard that start earlier in another of its strings."""
    strings = pa.Table.from_batches(held).combine_chunks()
    text = pa.concat_arrays(strings.column("text").chunks)
    found = later_windows(text, strings.column("doc_id").to_numpy(), strings.column("start").to_numpy(), window)
    return pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=SPANS)


def later_windows(text: pa.Array, doc: np.ndarray, start: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and end of the windows whose words start earlier in another string, joined where they touch."""
    *_, first, _ = hashed(text)
    counts = np.diff(first) - window + 1
    kind = repeated_windows(text, window)
    before = np.cumsum(counts) - counts
    start = np.repeat(start - before, counts) + np.arange(len(kind))
    doc = np.repeat(doc, counts)
    again = np.flatnonzero(kind >= 0)
    order = again[np.lexsort((start[again], doc[again], kind[again]))]
    opens = np.ones(len(order), bool)
    opens[1:] = np.diff(kind[order]) != 0
    source = order[np.flatnonzero(opens)][np.cumsum(opens) - 1] if len(order) else order
    later = np.sort(order[(doc[source] != doc[order]) | (start[source] != start[order])])
    opens = np.ones(len(later), bool)
    opens[1:] = (np.diff(later) != 1) | (np.diff(doc[later]) != 0) | (np.diff(start[later]) != 1)
    at = np.flatnonzero(opens)
    ends = np.append(at[1:], len(later))[: len(at)] - 1
    return doc[later[at]], start[later[at]], start[later[ends]] + window


def repeated_passages(docs: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """Documents with the anchors they share, and the spans ``doc_id, start, end`` of words that occurred earlier."""

    def anchors(columns: Iterator[pa.Array]):
        for column in columns:
            _, starts, ends, first, words = hashed(column)
            text, begin, end, anchor = anchored_runs(words, first, window)
            bounds = pa.array(np.searchsorted(text, np.arange(len(first))), pa.int32())
            # The next power of two is close enough, and takes next to no room in the table.
            size = np.frexp((ends[end + window - 2] - starts[begin]).astype(float))[1].astype(np.int8)
            yield [pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (anchor.view(np.int64), size)]

    found = annotate(docs, "struct<anchors: array<bigint>, sizes: array<tinyint>>", anchors, keep=["doc_id"])
    keys = found.select("row.doc_id", F.inline(F.arrays_zip("found.anchors", "found.sizes")).alias("anchor", "size"))
    keys = saved(keys, "anchors")
    repeated = keys.groupBy("anchor").agg(F.count("*").alias("count"), F.sum(F.expr("shiftleft(1L, size)")).alias("bytes"))
    repeated = saved(repeated.where("count > 1").select("anchor", (F.col("bytes") > SHARD_BYTES).alias("crowded")), "repeated-anchors")
    shared = keys.join(repeated, "anchor").groupBy("doc_id").agg(
        F.collect_set("anchor").alias("anchors"), F.collect_set(F.when(F.col("crowded"), F.col("anchor"))).alias("crowded")
    )
    marked = saved(docs.join(shared, "doc_id", "left"), "marked-documents")

    def strings(batches: Iterator[pa.RecordBatch]):
        for run in runs(batches, "text"):
            data, starts, ends, first, words = hashed(run.column("text"))
            text, begin, end, anchor = anchored_runs(words, first, window)
            keep = listed(anchor, text, run.column("anchors"))
            text, begin, end, anchor = text[keep], begin[keep], end[keep], anchor[keep]
            doc = run.column("doc_id").take(pa.array(text)).to_numpy()
            later = copied_later(SpanHasher(data)(starts[begin], ends[end + window - 2]), doc, begin - first[text])
            # Each window of a crowded anchor goes on alone, to the shard of all its words.
            alone = listed(anchor, text, run.column("crowded")) & ~later
            counts = np.where(alone, end - begin, 1)
            row = np.repeat(np.arange(len(counts)), counts)
            begin = begin[row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            text, doc, anchor, later, alone = text[row], doc[row], anchor[row], later[row], alone[row]
            end, start = np.where(alone, begin + 1, end[row]), begin - first[text]
            if alone.any():
                anchor[alone] = grams(words, window)[begin[alone]]
                later[alone] = copied_later(anchor[alone], doc[alone], start[alone])
            left, right = starts[begin], ends[end + window - 2]
            # A later copy is settled here: only its span travels on, to any task.
            anchor = np.where(later, mixed(anchor ^ doc.astype(np.uint64)), anchor)
            raw = data.tobytes()
            texts = [None if c else raw[a:b].decode() for a, b, c in zip(left.tolist(), right.tolist(), later.tolist(), strict=True)]
            for i in np.flatnonzero(alone & ~later).tolist():
                texts[i] = b" ".join(raw[left[i] : right[i]].split()).decode()  # so that equal windows are equal strings
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(doc), pa.array(start), pa.array(start + end - begin + window - 1),
                 pa.array(texts, pa.string())],
                names=["anchor", *SPANS, "text"],
            )

    around = in_tasks(
        marked.where("anchors is not null"), strings, "anchor bigint, doc_id bigint, start bigint, end bigint, text string"
    )

    def index(batches: Iterator[pa.RecordBatch]):
        held, size, seen, last = [], 0, np.zeros(0, np.uint64), None
        for run in runs(batches, "text", SHARD_BYTES // 4):
            settled = run.column("text").is_null()
            yield run.filter(settled).select(SPANS)
            run = run.filter(pc.invert(settled))
            while run.num_rows:
                anchor = run.column("anchor").to_numpy()
                # Once a shard is full, only the anchor that is under way goes on.
                more = len(anchor) if size < SHARD_BYTES else int(np.searchsorted(anchor, last, side="right"))
                if more:
                    fresh, copies, seen = part_copies(run.slice(0, more), seen)
                    yield copies
                    held.append(fresh)
                    size, last = size + fresh.column("text").nbytes, anchor[more - 1]
                run = run.slice(more)
                if run.num_rows:
                    yield later_copies(held, window)
                    held, size, seen = [], 0, np.zeros(0, np.uint64)
        if held:
            yield later_copies(held, window)

    shards = around.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
    return marked, in_tasks(shards, index, "doc_id bigint, start bigint, end bigint")


def drop_repeated_passages(docs: DataFrame, window: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, text, n_words, n_removed``: each document's words that no earlier passage covers, joined by spaces.

    A word goes if it lies in ``window`` words (a multiple of five) that also
    start earlier: in a document of smaller id, or further up in the same one.
    Null texts have no words. Rows that repeat an id are one document. Rows
    without an id stay whole and count as no source. An empty table gives an
    empty result; other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    marked, spans = repeated_passages(rows, window)
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    # Only documents that share an anchor can lose words; the others need no join.
    none = F.lit(None).cast(spans.schema["spans"].dataType)
    alone = marked.where("anchors is null").select("doc_id", "text", none.alias("spans"))
    joined = marked.where("anchors is not null").select("doc_id", "text").join(spans, "doc_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]):
        for run in runs(batches, "text"):
            kept, total, gone = [], [], []
            for words, spans in zip(run.column("text").to_pylist(), run.column("spans").to_pylist(), strict=True):
                words = (words or "").encode().split()
                drop = np.zeros(len(words), bool)
                for span in spans or ():
                    drop[span["start"] : span["end"]] = True
                total.append(len(words))
                gone.append(int(drop.sum()))
                kept.append(b" ".join([words[i] for i in np.flatnonzero(~drop).tolist()] if gone[-1] else words).decode())
            yield pa.RecordBatch.from_arrays(
                [run.column("doc_id"), pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(gone, pa.int64())],
                names=["doc_id", "text", "n_words", "n_removed"],
            )

    return in_tasks(alone.union(joined), cut, "doc_id bigint, text string, n_words bigint, n_removed bigint")


def documents_without_repeats(spark, folder: str) -> DataFrame:
    """Words removed from every document because 20 or more in a row occurred earlier, and the SHA-256 of the rest."""
    kept = drop_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
