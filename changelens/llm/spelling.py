"""Groups the spelling variants of a corpus under their most frequent forms.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Every such pair is looked for once, from its longer word (or from
the one with the greater letter): all its deletions and smaller replacements
are hashed and probed against Bloom filters of the whole vocabulary, one shard
of blocks for each word length. Only the few probes that pass are shuffled, to
an exact join with the vocabulary that removes the false ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelens.llm.texts import in_tasks, mixed, runs, saved

WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: Letters that a word may hold after A-Z became lower case.
ALPHABET = np.array([*range(0x61, 0x7B), *range(0xC0, 0x100)], np.uint64)
#: Longer words share the last filter shard.
LENGTHS = 48
#: Words to a block of 512 bits, and how many bits each of them sets there.
PER_BLOCK, PROBES = 32, 6
#: Blocks filled by one task, and blocks broadcast at once; a larger vocabulary is probed in several passes.
REGION, PASS = 1 << 12, 1 << 20
#: Edits hashed at a time.
RUN = 1 << 20
_BASE = 0xD1342543DE82EF95


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n``: occurrences of each maximal run of letters, A-Z in lower case, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]):
        for run in runs(batches, "text", 16 << 20):
            found = Counter()
            for t in run.column("text").drop_null().to_pylist():
                found.update(WORD.findall(t.encode().lower().decode()))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    counted = in_tasks(docs.select(F.col(text).cast("string").alias("text")), count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all words one after the other, the word of each, and what each adds to its word's polynomial."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64)
    size = np.fromiter(map(len, words), np.int64, len(words))
    owner = np.repeat(np.arange(len(words)), size)
    powers = np.full(int(size.max(initial=0)) + 1, _BASE, np.uint64)
    powers[0] = 1
    place = np.arange(len(letters)) - (np.cumsum(size) - size)[owner]
    return letters, owner, np.cumprod(powers, dtype=np.uint64)[place]


def word_hashes(words: list[str]) -> np.ndarray:
    """64-bit hashes of words; those of their edits follow from them without spelling the edits out."""
    letters, owner, powers = _letters(words)
    return mixed(np.add.reduceat(letters * powers, np.searchsorted(owner, np.arange(len(words)))))


def edits(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Word number, length and hash of every different deletion and every replacement by a smaller letter."""
    letters, owner, powers = _letters(words)
    first = np.searchsorted(owner, np.arange(len(words) + 1))
    before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * powers, dtype=np.uint64)])
    size, total = np.diff(first)[owner], (before[first[1:]] - before[first[:-1]])[owner]
    # The letters behind a deleted one move up a place, which divides their share by the base.
    behind = before[first[1:]][owner] - before[1:]
    same = np.append((letters[1:] == letters[:-1]) & (owner[1:] == owner[:-1]), False)  # as if the next letter went
    inverse = np.uint64(pow(_BASE, -1, 1 << 64))
    yield owner[~same], size[~same] - 1, mixed(total - behind - letters * powers + behind * inverse)[~same]
    for start in range(0, len(letters), RUN // len(ALPHABET)):
        part = slice(start, start + RUN // len(ALPHABET))
        at, new = np.nonzero(ALPHABET < letters[part, None])
        at += start
        yield owner[at], size[at], mixed(total[at] + (ALPHABET[new] - letters[at]) * powers[at])


def bit_of(hashes: np.ndarray, i: int) -> np.ndarray:
    """The ``i``-th bit that each hash sets in its block."""
    return ((hashes * np.uint64(_BASE) >> np.uint64(9 * i + 1)) & np.uint64(511)).astype(np.int64)


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of near words once: ``word, n, near, near_n``, from a written table ``word, n, size, shard, hash``."""
    spark = words.sparkSession
    sizes = {r.shard: -(-r["count"] // PER_BLOCK) for r in words.groupBy("shard").count().collect()}  # LENGTHS rows at most
    blocks = np.array([sizes.get(i, 0) for i in range(LENGTHS + 1)])
    first = np.cumsum(blocks) - blocks
    shards = spark.createDataFrame([(i, int(first[i]), n) for i, n in sizes.items()], "shard int, first bigint, blocks bigint")
    block, region_size = F.col("first") + F.shiftrightunsigned("hash", 32) % F.col("blocks"), REGION

    def fill(rows: pa.Table) -> pa.Table:
        """The bits that all words of one region set in its blocks."""
        region = rows.column("region")[0].as_py()
        block = rows.column("block").to_numpy() - region * region_size
        filled = np.zeros(64 * region_size, np.uint8)
        for i in range(PROBES):
            bit = bit_of(rows.column("hash").to_numpy().view(np.uint64), i)
            np.bitwise_or.at(filled, 64 * block + (bit >> 3), (1 << (bit & 7)).astype(np.uint8))
        return pa.table({"region": pa.array([region], pa.int64()), "bits": pa.array([filled.tobytes()], pa.binary())})

    regions = (
        words.join(F.broadcast(shards), "shard").select("hash", block.alias("block"), F.floor(block / REGION).alias("region"))
        .groupBy("region").applyInArrow(fill, "region bigint, bits binary")
    )
    regions = saved(regions, "word-filters")
    found = []
    for start in range(0, max(1, int(blocks.sum())), PASS):
        held = np.zeros(64 * (-(-min(PASS, int(blocks.sum()) - start) // REGION) * REGION), np.uint8)
        for r in regions.where(F.col("region").between(start // REGION, (start + PASS) // REGION - 1)).toLocalIterator():
            at = 64 * (r.region * REGION - start)
            held[at : at + 64 * REGION] = np.frombuffer(r.bits, np.uint8)
        filters = spark.sparkContext.broadcast(held)

        def probe(batches: Iterator[pa.RecordBatch], start: int = start, filters=filters):
            held = filters.value
            for batch in batches:
                if not batch.num_rows:
                    continue
                for owner, size, hashes in edits(batch.column("word").to_pylist()):
                    shard = np.minimum(size, LENGTHS)
                    block = first[shard] + ((hashes >> np.uint64(32)).astype(np.int64) % np.maximum(blocks[shard], 1)) - start
                    left = np.flatnonzero((blocks[shard] > 0) & (block >= 0) & (64 * block < len(held)))
                    owner, hashes, block = owner[left], hashes[left], block[left]
                    for i in range(PROBES):  # most edits go with the first bits
                        bit = bit_of(hashes, i)
                        left = np.flatnonzero(held[64 * block + (bit >> 3)] >> (bit & 7) & 1)
                        owner, hashes, block = owner[left], hashes[left], block[left]
                    rows = batch.select(["word", "n"]).take(pa.array(owner))
                    yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(hashes.view(np.int64))], names=["word", "n", "hash"])

        found.append(saved(in_tasks(words.select("word", "n"), probe, "word string, n bigint, hash bigint"), "probed-edits"))
        filters.unpersist()
    vocabulary = words.select("hash", F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = reduce(DataFrame.union, found).join(vocabulary, "hash")
    return pairs.where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n")


def variant_groups(docs: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2, text: str = "text") -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word that is long and frequent enough.

    A word's form is the most frequent of its near words (ties: the first in
    code-point order) if that occurs at least ``ratio`` times as often, else
    null. Its root is the last word on the way from form to form, itself if it
    has none. ``n_near`` counts all near words. Words of any length are
    compared whole. Null texts have no words; an empty table gives an empty
    result; repeated rows count each; other columns are ignored.
    """
    counted = count_words(docs, text).where((F.length("word") >= min_length) & (F.col("n") >= min_count))

    def add_hashes(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("hash", pa.array(word_hashes(batch.column("word").to_pylist()).view(np.int64)))

    size = F.length("word")
    rows = counted.select("word", "n", size.alias("size"), F.least(size, F.lit(LENGTHS)).alias("shard"))
    words = saved(in_tasks(rows, add_hashes, "word string, n bigint, size int, shard int, hash bigint"), "vocabulary")
    pairs = saved(near_words(words), "near-words")
    both = pairs.union(pairs.select("near", "near_n", "word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("turned"), "near"))
    near = both.groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    formed = F.col("best.turned") <= -ratio * F.col("n")
    near = saved(near.select("word", "n_near", F.when(formed, F.col("best.near")).alias("form"), F.when(formed, -F.col("best.turned")).alias("form_n")), "word-forms")
    roots = last_forms(near.where("form is not null").select("word", F.col("form").alias("root")))
    return (
        words.select("word", "n").join(near, "word", "left").join(roots, "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
    )


def last_forms(roots: DataFrame) -> DataFrame:
    """Follow ``word, root`` to the end; each round doubles the steps taken, and counts at least double with each step."""
    while True:
        roots = saved(roots, "word-roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
