"""Language identification with interpolated Kneser-Ney character models.

Each language gets a model of letter sequences, counted over all labelled
texts. The models share sorted arrays of sequence hashes, with one column of
log-probabilities for each language, so one search finds a letter's
probability in all of them. Tasks compute the arrays and map them from files,
so neither their number of sequences nor that of languages is bounded by memory. A text gets the language whose model needs the
fewest nats per letter; it is rejected if it needs more than nearly all
calibration texts of that language did.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelens.llm.texts import annotate, in_tasks, mixed, runs, saved

ORDER = 4
DISCOUNT = 0.75
#: One labelled text in so many calibrates the rejection and is not counted.
CALIBRATION = 20
#: Fewest calibration texts for a language to reject anything, and the share that it accepts.
LEAST_CALIBRATION, ACCEPTED = 50, 0.995
#: How fast confidence grows with the lead over other languages, in nats per letter.
SHARPNESS = 10.0
UNKNOWN = "und"
_BITS = np.uint64(21)  # of a code point
_TOP = np.uint64(1 << 63)
#: Turns the hash of a context into the key of its back-off weights.
_CONTEXT = np.uint64(0x9FB21C651E98DF25)
#: Files of the models, which executors may fetch until the session ends.
_FOLDERS: list[tempfile.TemporaryDirectory] = []


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is no letter."""
    table = np.full(0x110000, 32, np.uint32)
    for c in range(0x110000):
        if (s := chr(c)).isalpha():
            table[c] = ord(low) if len(low := s.lower()) == 1 else c
    return table


def letter_runs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all texts with single spaces between words and around each text, and where each text begins."""
    data = letters()[np.frombuffer(" ".join(["", *(t or "" for t in texts), ""]).encode("utf-32-le", "surrogatepass"), np.uint32)]
    begins = np.cumsum([0, *(len(t or "") + 1 for t in texts)])
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    # A text begins with the space before it, even if the text before ended in one.
    keep[begins[:-1]] = True
    place = np.cumsum(keep) - keep
    return data[keep], np.append(place[begins[:-1]], keep.sum())


def sequences(data: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``order`` letters that end at each place, packed in two integers; spaces before the first."""
    padded = np.concatenate([np.full(order - 1, 32, np.uint64), data.astype(np.uint64)])
    part = lambda k: padded[k : k + len(data)]
    high, low = np.zeros(len(data), np.uint64), np.zeros(len(data), np.uint64)
    for k in range(order):
        if k < order - 2:
            high = (high << _BITS) | part(k)
        else:
            low = (low << _BITS) | part(k)
    return high, low


def hashed(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return mixed(mixed(high + np.uint64(0x9E3779B97F4A7C15)) ^ low)


@lru_cache(maxsize=64)
def mapped(name: str, kind: str) -> np.ndarray:
    """An array in a file that came with the task; all workers of a machine share its memory."""
    return np.asarray(np.memmap(SparkFiles.get(name), kind, "r"))


@dataclass
class HashTable:
    """Rows of values by 64-bit key: files with the sorted keys, the values, and where leading bits of a key begin."""

    name: str
    size: int
    width: int

    @property
    def shift(self) -> np.uint64:
        return np.uint64(64 - max(4, self.size.bit_length()))

    def get(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values of each key, zeros if it is missing, and whether it is there."""
        keys, begin = mapped(f"{self.name}.keys", "<u8"), mapped(f"{self.name}.begin", "<i8")
        at = begin[(wanted >> self.shift).astype(np.int64)]
        left = np.flatnonzero(keys[at] < wanted)
        while len(left):
            at[left] += 1
            left = left[keys[at[left]] < wanted[left]]
        there = (keys[at] == wanted) & (at < self.size)
        rows = mapped(f"{self.name}.values", "<f4").reshape(-1, self.width)[np.where(there, at, 0)]
        rows[~there] = 0
        return rows, there


def hash_table(rows: DataFrame, width: int) -> HashTable:
    """Table of ``key, row``, sorted by tasks and passed on to all later tasks as files, one block at a time."""

    def pack(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            if batch.num_rows:
                keys = batch.column("key").to_numpy()
                packed = (keys.view(np.uint64) ^ _TOP).tobytes(), batch.column("row").flatten().to_numpy().tobytes()
                yield pa.RecordBatch.from_pylist([{"least": int(keys[0]), "n": len(keys), "keys": packed[0], "rows": packed[1]}])

    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")
    blocks = saved(in_tasks(ordered, pack, "least bigint, n bigint, keys binary, rows binary"), "sequence-blocks")
    index = blocks.select("least", "n").toPandas().sort_values("least")
    places = dict(zip(index["least"].tolist(), (index["n"].cumsum() - index["n"]).tolist(), strict=True))
    table = HashTable(f"sequences-{uuid.uuid4().hex}", int(index["n"].sum()), width)
    _FOLDERS.append(tempfile.TemporaryDirectory(prefix="changelens-"))
    path = os.path.join(_FOLDERS[-1].name, table.name)
    with open(f"{path}.keys", "wb") as keys, open(f"{path}.values", "wb") as values:
        for block in blocks.toLocalIterator():
            keys.seek(8 * places[block.least])
            keys.write(block["keys"])
            values.seek(4 * width * places[block.least])
            values.write(block["rows"])
        keys.seek(8 * table.size)
        keys.write(b"\xff" * 8)  # ends every search
    with open(f"{path}.begin", "wb") as begin:
        keys, count = np.memmap(f"{path}.keys", "<u8", "r"), 1 << (64 - int(table.shift))
        for i in range(0, count, 1 << 20):
            edges = np.arange(i, min(count, i + (1 << 20)), dtype=np.uint64) << table.shift
            begin.write(np.searchsorted(keys, edges).astype("<i8").tobytes())
    for part in ("keys", "values", "begin"):
        rows.sparkSession.sparkContext.addFile(f"{path}.{part}")
    return table


@dataclass
class LanguageModels:
    """Log-probabilities of known sequences of each length, and back-off weights of their contexts."""

    names: list[str]
    floor: float = 0.0
    levels: list[HashTable] = field(default_factory=list)
    limits: dict[str, float] = field(default_factory=dict)

    def log_probabilities(self, high: np.ndarray, low: np.ndarray, order: int) -> np.ndarray:
        """One column for each language; a sequence that none has seen backs off to a shorter one."""
        if order == 0:
            return np.full((len(low), len(self.names)), self.floor, np.float32)
        out, there = self.levels[order - 1].get(hashed(high, low))
        gone = np.flatnonzero(~there)
        if len(gone):
            h, s = high[gone], low[gone]
            weights, _ = self.levels[order - 1].get(hashed(*shifted(h, s)) ^ _CONTEXT)
            out[gone] = weights + self.log_probabilities(*shorter(h, s, order), order - 1)
        return out


def shifted(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sequences without their last letter."""
    mask = np.uint64((1 << 21) - 1)
    return high >> _BITS, ((high & mask) << _BITS) | (low >> _BITS)


def shorter(high: np.ndarray, low: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequences without their first letter."""
    cut = lambda x, n: x & np.uint64((1 << (21 * max(0, n))) - 1)
    return cut(high, order - 3), cut(low, min(2, order - 1))


def smoothed(models: LanguageModels, lang: np.ndarray, high: np.ndarray, low: np.ndarray, n: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and rows of all sequences of ``k`` letters in some contexts, and of these contexts, from their counts."""
    context = hashed(*shifted(high, low))
    contexts, at = np.unique(context, return_inverse=True)
    total = np.zeros((len(contexts), len(models.names)))
    kinds = np.zeros_like(total)
    np.add.at(total, (at, lang), n)
    np.add.at(kinds, (at, lang), 1)
    # A context that a language has never seen leaves everything to the shorter one.
    weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
    keys, first, slot = np.unique(hashed(high, low), return_index=True, return_inverse=True)
    counts = np.zeros((len(keys), len(models.names)))
    np.add.at(counts, (slot, lang), n)
    lower = np.exp(models.log_probabilities(*shorter(high[first], low[first], k), k - 1).astype(float))
    own = at[first]
    p = np.maximum(counts - DISCOUNT, 0) / np.maximum(total[own], 1) + weight[own] * lower
    return np.concatenate([keys, contexts ^ _CONTEXT]), np.log(np.concatenate([p, weight])).astype(np.float32)


def whole_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in parts that never divide the sequences of one context."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        a, b = (held.column(c).to_numpy() for c in ("context_high", "context_low"))
        edges = np.flatnonzero((np.diff(a) != 0) | (np.diff(b) != 0))
        if len(edges):
            yield held.slice(0, edges[-1] + 1)
            held = held.slice(edges[-1] + 1)
    if held is not None and held.num_rows:
        yield held


def fit(counts: DataFrame, order: int = ORDER) -> LanguageModels:
    """Interpolated Kneser-Ney models from counts of the longest sequences of each language, ``lang, high, low, n``.

    Shorter sequences count by how many different letters come before them.
    """
    models = LanguageModels(sorted(r.lang for r in counts.select("lang").distinct().collect()))
    if not models.names:
        return models
    levels = [counts]
    for k in range(order, 1, -1):
        cut = [F.col(c).bitwiseAND(F.lit((1 << 21 * max(0, letters)) - 1)).alias(c) for c, letters in (("high", k - 3), ("low", min(2, k - 1)))]
        levels.append(saved(levels[-1].groupBy("lang", *cut).agg(F.count("*").alias("n")), "sequence-counts"))
    models.floor = -float(np.log(levels[-1].select("low").distinct().count() + 1))
    for k, level in enumerate(reversed(levels), 1):

        def work(batches: Iterator[pa.RecordBatch], k: int = k):
            for rows in whole_contexts(batches):
                lang = np.searchsorted(models.names, rows.column("lang").to_numpy().astype(str))
                high, low = (rows.column(c).to_numpy().astype(np.uint64) for c in ("high", "low"))
                keys, values = smoothed(models, lang, high, low, rows.column("n").to_numpy().astype(float), k)
                bounds = pa.array(np.arange(len(keys) + 1) * len(models.names), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array((keys ^ _TOP).view(np.int64)), pa.ListArray.from_arrays(bounds, pa.array(values.ravel()))], names=["key", "row"]
                )

        context = [
            F.shiftright("high", 21).alias("context_high"),
            F.shiftleft(F.col("high").bitwiseAND(F.lit((1 << 21) - 1)), 21).bitwiseOR(F.shiftright("low", 21)).alias("context_low"),
        ]
        near = level.select("*", *context).repartition("context_high", "context_low").sortWithinPartitions("context_high", "context_low")
        models.levels.append(hash_table(in_tasks(near, work, "key bigint, row array<float>"), len(models.names)))
    return models


def entropies(texts: list[str | None], models: LanguageModels) -> tuple[np.ndarray, np.ndarray]:
    """Nats per letter of each text under each language, and the number of letters and spaces scored."""
    data, begins = letter_runs(texts)
    high, low = sequences(data, ORDER)
    scores = models.log_probabilities(high, low, ORDER)
    has_letters = np.add.reduceat(np.append(data != 32, False), begins[:-1]) > 0
    sums = -np.add.reduceat(scores, begins[:-1], axis=0, dtype=np.float64)
    size = np.diff(begins)
    return sums / size[:, None], np.where(has_letters, size, 0)


def count_sequences(labelled: DataFrame) -> DataFrame:
    """How often each language has each longest sequence: ``lang, high, low, n``."""

    def count(batches: Iterator[pa.RecordBatch]):
        for run in runs(batches, "text", 8 << 20):
            langs = np.array(run.column("lang").to_pylist(), object)
            texts = np.array(run.column("text").to_pylist(), object)
            for lang in set(langs):
                high, low = sequences(letter_runs(list(texts[langs == lang]))[0], ORDER)
                _, first, n = np.unique(hashed(high, low), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(n), pa.string()), *(pa.array(x.astype(np.int64)) for x in (high[first], low[first], n))],
                    names=["lang", "high", "low", "n"],
                )

    counted = in_tasks(labelled.select("lang", "text"), count, "lang string, high bigint, low bigint, n bigint")
    return counted.groupBy("lang", "high", "low").agg(F.sum("n").alias("n"))


def train(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModels:
    """Models of all languages in ``lang``, from whole texts; rows without either are left out."""
    rows = labelled.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    calibrates = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION)) == 0
    models = fit(saved(count_sequences(rows.where(~calibrates)), "sequence-counts"))
    if not models.names:
        return models
    found = predict(rows.where(calibrates), models, keep=["lang"]).where("row.lang = language")
    limits = found.groupBy("language").agg(F.percentile_approx("entropy", ACCEPTED).alias("limit"), F.count("*").alias("n"))
    models.limits = {r["language"]: r["limit"] for r in limits.where(F.col("n") >= LEAST_CALIBRATION).collect()}
    return models


def predict(docs: DataFrame, models: LanguageModels, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row, language, confidence, entropy, rejected`` for each document, from its text alone.

    ``row`` has the kept columns (all by default). Without a letter, without a
    text, or without any model, the language is ``und`` with confidence 0.
    Ties go to the language first in the alphabet. An empty table gives an
    empty result.
    """

    def work(columns: Iterator[pa.Array]):
        for column in columns:
            texts = column.to_pylist()
            if not models.names:
                yield [[UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts)), np.ones(len(texts), bool)]
                continue
            nats, size = entropies(texts, models)
            best = nats.argmin(axis=1)
            least = nats[np.arange(len(best)), best]
            lead = np.exp(-SHARPNESS * (size / (size + 20.0))[:, None] * (nats - least[:, None]))
            limit = np.array([models.limits.get(n, np.inf) for n in models.names])[best]
            named = size > 0
            yield [
                np.where(named, np.array(models.names, object)[best], UNKNOWN), np.where(named, 1 / lead.sum(axis=1), 0.0),
                least, ~named | (least > limit),
            ]

    found = annotate(docs, "struct<language: string, confidence: double, entropy: double, rejected: boolean>", work, text, keep)
    return found.select("row", "found.*")


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_languages(spark, folder: str) -> DataFrame:
    """Language of every document, learned from the labels of those not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    models = train(docs.where(~held_out(F.col("doc_id"))))
    return predict(docs, models, keep=["doc_id"]).select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), F.col("language").alias("lang_pred"),
        F.col("confidence").alias("score"), "rejected",
    )
