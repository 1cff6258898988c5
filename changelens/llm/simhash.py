"""Near-duplicate documents by SimHash and the generalised pigeonhole principle.

Fingerprint bits that vary together form one partition. If two fingerprints
differ in at most d bits and the partitions' thresholds add up to d + 1 less
the number of partitions, one partition differs by no more than its own
threshold. Dynamic programming chooses the thresholds, unequal where that
costs fewer candidates; then every partition is probed within its threshold
and candidates are verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelens.llm.components import connected_components
from changelens.llm.texts import annotate, numbered, saved

BITS = 64
#: Fingerprints looked at to choose partitions and thresholds; any choice finds the same links.
SAMPLE = 2_000
#: From so many fingerprints on, those in one bucket are linked through midpoints, not in pairs.
DENSE = 48


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    digests = b"".join(map(partial(xxhash.xxh64_digest, seed=42), map(b" ".join, parts)))
    n = len(digests) // 8
    ones = np.zeros(BITS, np.int64)
    rows = np.frombuffer(digests, np.uint8).reshape(n, 8)
    for start in range(0, n, 1 << 16):
        ones += np.unpackbits(rows[start : start + (1 << 16)], axis=1).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int, doc_id: str, text: str) -> DataFrame:
    def work(texts: Iterator[pa.Array]):
        for column in texts:
            yield [[fingerprint(t, shingle) for t in column.to_pylist()]]

    return annotate(docs, "struct<fp: bigint>", work, text, [doc_id]).select(F.col(f"row.`{doc_id}`").alias("doc_id"), "found.fp")


def partitions(sample: np.ndarray, count: int) -> list[list[int]]:
    """Groups of about equal size of the bits that vary together in the sample."""
    bits = np.unpackbits(sample.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).astype(float)
    bits -= bits.mean(axis=0)
    norm = np.sqrt((bits**2).sum(axis=0))
    together = np.abs(bits.T @ bits) / np.maximum(np.outer(norm, norm), 1e-9)
    free, groups = list(range(BITS)), []
    for k in range(count, 0, -1):
        size = len(free) // k
        group = [free.pop(int(np.argmax(together[np.ix_(free, free)].sum(axis=1))))]
        while len(group) < size:
            group.append(free.pop(int(np.argmax(together[np.ix_(free, group)].sum(axis=1)))))
        groups.append(group)
    return groups


def mask_of(group: list[int]) -> int:
    """The bits of a group, the most significant being bit 0."""
    return sum(1 << (BITS - 1 - b) for b in group)


def thresholds(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """Cheapest thresholds from -1 up that add up to ``distance + 1 - len(costs)``.

    ``costs[i][e]`` is the cost of probing partition i within e bits; a
    threshold of -1 leaves a partition out and costs nothing.
    """
    best = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (total, chosen) in best.items():
            for e in range(-1, distance + 1):
                key = used + e + 1
                price = total + (cost[e] if e >= 0 else 0.0)
                if key <= distance + 1 and (key not in step or price < step[key][0]):
                    step[key] = (price, [*chosen, e])
        best = step
    return best[distance + 1]


def plan_probes(sample: np.ndarray, total: int, distance: int) -> list[tuple[int, int]]:
    """Mask and threshold of each partition to probe, at the least estimated number of probes and candidates."""
    apart = sample[:, None] ^ sample[None, :] if len(sample) > 1 else np.zeros((0, 0), np.uint64)
    pairs = total * total / 2
    plans = []
    for count in range(2, distance + 3):
        masks = [mask_of(g) for g in partitions(sample, count)]
        costs = []
        for mask in masks:
            near = np.bitwise_count(apart & np.uint64(mask))
            width = mask.bit_count()
            row = []
            for e in range(distance + 1):
                probes = sum(comb(width, k) for k in range(e + 1))
                seen = max(0, int((near <= e).sum()) - len(sample)) / max(1, near.size - len(sample))
                row.append(total * probes + pairs * max(seen, probes / 2**width))
            costs.append(row)
        price, chosen = thresholds(costs, distance)
        plans.append((price, [(m, e) for m, e in zip(masks, chosen, strict=True) if e >= 0]))
    return min(plans)[1]


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def flips(bits: int, most: int) -> list[int]:
    """Every value with at most ``most`` of the given bits set, as signed integers."""
    places = [b for b in range(BITS) if bits >> b & 1]
    return [signed(sum(1 << b for b in chosen)) for k in range(most + 1) for chosen in combinations(places, k)]


def changed(distinct: DataFrame, values: list[int]) -> DataFrame:
    """``fp, flip``: each fingerprint with each value to flip in it."""
    return distinct.select("fp", F.explode(F.array(*map(F.lit, values))).alias("flip"))


def near_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints ``fp`` within ``distance`` bits of each other.

    Buckets of up to ``DENSE`` fingerprints give every such pair. Those in
    larger ones are linked by :func:`midpoint_links`, whose work grows with
    the number of fingerprints and not with its square.
    """
    sample = distinct.orderBy(F.xxhash64("fp")).limit(SAMPLE).toPandas()["fp"].to_numpy(np.int64).view(np.uint64)
    probes = plan_probes(sample, distinct.count(), distance)

    def bucket(rows: DataFrame, value, place: int) -> DataFrame:
        return rows.select("fp", F.lit(place).alias("part"), value.bitwiseAND(F.lit(signed(probes[place][0]))).alias("key"))

    index = union([bucket(distinct, F.col("fp"), i) for i in range(len(probes))])
    dense = saved(index.groupBy("part", "key").count().where(F.col("count") > DENSE).drop("count"), "dense-buckets")
    small = index.join(dense, ["part", "key"], "left_anti").withColumnRenamed("fp", "b")
    probe = union([
        bucket(changed(distinct, flips(mask, e)), F.col("fp").bitwiseXOR(F.col("flip")), i)
        for i, (mask, e) in enumerate(probes)
    ]).withColumnRenamed("fp", "a")
    found = probe.join(small, ["part", "key"]).where(
        (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    )
    crowded = index.join(dense, ["part", "key"], "left_semi").select("fp").distinct()
    return found.select("a", "b").union(midpoint_links(crowded, distance))


def midpoint_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links that connect fingerprints within ``distance`` bits, without comparing pairs.

    Two are that close exactly if some value lies within half the distance of
    one (rounded down) and within the other half of the other. Around one value
    lie few fingerprints; all are linked to the smallest in the inner half.
    """
    inner = distance // 2
    around = changed(distinct, flips((1 << BITS) - 1, distance - inner))
    groups = around.groupBy(F.col("fp").bitwiseXOR(F.col("flip")).alias("middle")).agg(
        F.min(F.when(F.bit_count("flip") <= inner, F.col("fp"))).alias("a"), F.collect_list("fp").alias("members")
    )
    return groups.where(F.size("members") > 1).select("a", F.explode("members").alias("b")).where("a != b").distinct()


def union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, frames)


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, distance: int = 2, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """``doc_id, fp, component_id``: each document's fingerprint and the smallest id it is linked to.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked; a component holds all that links connect. Texts of fewer words than
    a shingle are one shingle; texts without words, and null, have fingerprint
    zero. Repeated ids get a row each; a component without any id has none. An
    empty table gives an empty result; other columns are ignored.
    """
    prints = saved(fingerprints(docs, shingle, doc_id, text), "fingerprints")
    distinct = saved(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(near_links(distinct.select("fp"), distance))
    members = saved(
        distinct.join(roots, F.col("fp") == F.col("node"), "left")
        .select("fp", "first_id", F.coalesce("root", "fp").alias("root")), "fingerprint-components",
    )
    components = saved(members.groupBy("root").agg(F.min("first_id").alias("component_id")), "components")
    labels = saved(members.join(components, "root").select("fp", "component_id"), "fingerprint-labels")
    return prints.join(labels, "fp").select("doc_id", "fp", "component_id")


def without_near_copies(
    docs: DataFrame, shingle: int = 3, distance: int = 2, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """``docs`` with exactly one row of each component, that of smallest id, all columns as they are.

    A missing id counts as the largest; of rows that repeat the smallest, any one stays.
    """
    rows, row = numbered(docs)
    place = F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"), F.col(row).alias("row"))
    groups = near_duplicate_groups(rows.select(place.alias("place"), F.col(text).alias("text")), shingle, distance, "place", "text")
    kept = groups.where(F.col("doc_id.row") == F.col("component_id.row")).select(F.col("doc_id.row").alias(row))
    return rows.join(kept, row, "left_semi").select(docs.columns)


def document_fingerprints(spark, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document: 3-word shingles, 2 bits."""
    groups = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
