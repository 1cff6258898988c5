"""Joins documents whose sets of word shingles have a high Jaccard similarity.

Each shingle flips one bit of a document's parity sketch, so two sketches
differ in no more bits than the sets differ in shingles. Documents of similar
size share a band, in which sketches have the same length and one largest
difference. By the pigeonhole principle, two similar documents then have a part
of their sketches in which at most one bit differs, and three of that part's
four words are equal. These words are the keys of the join.

Documents that keys connect are verified together, without forming all pairs of
a group. Each set is reduced to its differences from the group's common
shingles. Two sets that differ little from it must both be similar to the one
that differs least; any other similar pair must share differences, and meets
at the rarest of those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelens.llm.components import connected_components
from changelens.llm.texts import LOWER, WHITE, SpanHasher, annotate, byte_view, discard, mixed, saved, word_spans

#: Each size band ends at so many times its smallest size.
BAND = 1.5
#: 64-bit words in each part of a sketch. One of them may differ and is left out of each key.
WORDS = 4
#: Ids of candidate texts are broadcast up to so many bytes; beyond, the texts are shuffled to them.
BROADCAST_BYTES = 64 << 20
_SALTS = mixed(np.arange(1, 65, dtype=np.uint64))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(column: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """Sorted 64-bit hashes of each text's different shingles; a text of fewer words is one shingle."""
    data, offsets = byte_view(column)
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, WHITE)
    words = SpanHasher(data)(starts, ends)
    whole = np.zeros(max(0, len(words) - shingle + 1), np.uint64)
    for i in range(shingle):
        whole = mixed(whole * _STEP + words[i : i + len(whole)])
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= shingle or a == b:
            yield np.unique(whole[a : max(a, b - shingle + 1)])
        else:
            one = _SALTS[b - a : b - a + 1]
            for word in words[a:b]:
                one = mixed(one * _STEP + word)
            yield one


def set_id(hashes: np.ndarray) -> list[int]:
    """128 bits that stand for a set."""
    return [int(mixed(hashes ^ s).sum(dtype=np.uint64).view(np.int64)) for s in _SALTS[:2]]


def band_starts(size: int) -> list[int]:
    """Smallest size of each band up to the one after ``size``."""
    starts = [1]
    while starts[-1] <= size:
        starts.append(max(starts[-1] + 1, int(starts[-1] * BAND)))
    return starts


def sketch(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Parity sketch of a sorted set: one row of words for each part, one flipped bit for each hash."""
    slot = ((hashes >> np.uint64(32)) * np.uint64(parts * WORDS)) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(slot, prepend=np.uint64(parts * WORDS)))
    out = np.zeros(parts * WORDS, np.uint64)
    out[slot[starts].astype(np.int64)] = np.bitwise_xor.reduceat(np.uint64(1) << (hashes & np.uint64(63)), starts)
    return out.reshape(parts, WORDS)


def join_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set, in its own size band and in those of larger sets that may be similar.

    Two sets of at least ``percent`` similarity share a key in the band of the
    larger one. Bands in which only equal sets are similar have no keys.
    """
    size, keys = len(hashes), []
    if size:
        largest = 100 * size // percent
        starts = band_starts(largest)
        for band, (start, end) in enumerate(zip(starts[:-1], starts[1:], strict=True)):
            # Similar sets x and y differ in (100 - percent) / (100 + percent) of |x| + |y| shingles at most.
            most = 2 * (end - 1) * (100 - percent) // (100 + percent)
            if end <= size or start > largest or not most:
                continue
            parts = most // 2 + 1
            words = mixed(sketch(hashes, parts) ^ _SALTS[:WORDS])
            place = (np.arange(parts * WORDS, dtype=np.uint64) + np.uint64(band << 40)).reshape(parts, WORDS)
            keys.append(mixed(words.sum(axis=1, dtype=np.uint64)[:, None] - words + place * _STEP).ravel())
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def lists_of(arrays: list[np.ndarray]) -> pa.Array:
    flat = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, arrays)]), pa.int32()), pa.array(flat.view(np.int64)))


def candidate_groups(sets: DataFrame) -> DataFrame:
    """``node, root`` of every set that keys connect with others, from ``node, keys``."""
    keys = sets.select("node", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1")
    shared = saved(shared.select("key", "first"), "shared-keys")
    return connected_components(keys.join(shared, "key").where("node != first").select(F.col("node").alias("a"), F.col("first").alias("b")))


def similar_links(members: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that connect all similar sets of each group, from ``root, node, hashes``.

    With d differences from the group's common shingles, a set of size n has
    the slack ``(100 + percent) * d - (100 - percent) * n``. Two sets are
    similar exactly if the sum of their slacks is no more than ``unit`` for
    each difference that they share.
    """
    unit = 2 * (100 + percent)
    counts = members.groupBy("root").agg(F.count("*").alias("members"))
    shingles = members.select("root", F.explode("hashes").alias("hash")).groupBy("root", "hash").agg(F.count("*").alias("n"))
    # What one set alone holds counts once, which needs no table.
    shingles = saved(shingles.where("n > 1").join(counts, "root"), "group-shingles")
    common = saved(shingles.where("2 * n > members").groupBy("root").agg(F.collect_list("hash").alias("common")), "common-shingles")
    common_ones = F.coalesce("common", F.array().cast("array<bigint>"))
    apart = members.join(common, "root", "left").select(
        "root", "node", F.size("hashes").cast("long").alias("size"),
        F.concat(F.array_except("hashes", common_ones), F.array_except(common_ones, "hashes")).alias("differences"),
    )
    slack = (100 + percent) * F.size("differences") - (100 - percent) * F.col("size")
    apart = saved(apart.withColumn("slack", slack), "set-differences")

    least = apart.groupBy("root").agg(F.min(F.struct("slack", "node")).alias("least"))
    near = F.col("slack") + F.col("least.slack") <= 0
    open_ones = apart.join(least, "root").where(~near).groupBy("root").agg(F.min("slack").alias("open_slack"))
    bounds = saved(least.join(open_ones, "root", "left"), "group-bounds")
    apart_bounded = apart.join(bounds, "root")
    settled = apart_bounded.where(near & (F.col("node") != F.col("least.node"))).select(F.col("node").alias("a"), F.col("least.node").alias("b"))

    # The rest meets at shared differences, of which only the rarest that any partner needs are looked at.
    rarity = F.coalesce(F.least(F.col("n"), F.col("members") - F.col("n")), F.lit(1))
    ranked = (
        apart_bounded.where("open_slack is not null").select("root", "node", F.explode("differences").alias("hash"))
        .join(shingles, ["root", "hash"], "left").groupBy("root", "node").agg(F.array_sort(F.collect_list(F.struct(rarity.alias("n"), "hash"))).alias("ranked"))
    )
    placed = (
        ranked.join(apart_bounded.select("node", "slack", "open_slack", near.alias("near"), F.col("least.slack").alias("least_slack")), "node")
        .select("root", "node", "slack", "open_slack", "least_slack", "near", F.size("ranked").alias("d"), F.posexplode("ranked").alias("place", "one"))
        .select("root", "node", "slack", "open_slack", "least_slack", "near", F.col("one.hash").alias("hash"), (unit * (F.col("d") - F.col("place")) - F.col("slack")).alias("room"))
        .where(F.col("room") >= F.when(F.col("near"), F.col("open_slack")).otherwise(F.col("least_slack")))
    )
    placed = saved(placed, "rare-differences")
    side = lambda name, rows: rows.select("root", "hash", *(F.col(c).alias(f"{name}_{c}") for c in ("node", "slack", "room")))
    pairs = (
        side("a", placed.where("not near")).join(side("b", placed.where("room >= open_slack")), ["root", "hash"])
        .where("a_node != b_node and a_slack <= b_room and b_slack <= a_room")
        .select(F.least("a_node", "b_node").alias("a"), F.greatest("a_node", "b_node").alias("b")).distinct()
    )
    pairs = saved(pairs, "candidate-pairs")
    of = lambda name: apart.select(F.col("node").alias(name), F.struct("slack", "differences").alias(f"{name}_set"))
    shared = F.size(F.array_intersect("a_set.differences", "b_set.differences"))
    verified = pairs.join(of("a"), "a").join(of("b"), "b").where(F.col("a_set.slack") + F.col("b_set.slack") <= unit * shared)
    return settled.union(verified.select("a", "b"))


def similar_groups(
    docs: DataFrame, shingle: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the size of each document's set and the smallest id it is linked to.

    Documents are linked if their sets of ``shingle``-word sequences, A-Z in
    lower case, have a Jaccard similarity of ``percent`` or more. A text of
    fewer words is one sequence; one without words, or null, has an empty set
    and is linked with nothing. Repeated ids get a row each; a component
    without any id has none. An empty table gives an empty result; other
    columns are ignored.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))

    def sign(columns: Iterator[pa.Array]):
        for column in columns:
            sets = list(shingle_sets(column, shingle))
            ids = np.array([set_id(s) for s in sets]).reshape(-1, 2)
            yield [[len(s) for s in sets], ids[:, 0], ids[:, 1], lists_of([join_keys(s, percent) for s in sets])]

    prints = annotate(texts, "struct<n_shingles: bigint, id1: bigint, id2: bigint, keys: array<bigint>>", sign, keep=["doc_id"])
    # Keys take the most room, so they go as soon as the groups are known.
    signed = saved(prints.select("row.doc_id", "found.*"), "set-keys")
    prints = saved(signed.drop("keys"), "set-sizes")
    keyed = signed.where("n_shingles > 0").groupBy("id1", "id2").agg(F.min("doc_id").alias("first_id"), F.any_value("keys").alias("keys"))
    keyed = saved(keyed.select("*", F.monotonically_increasing_id().alias("node")), "distinct-set-keys")
    discard(signed)
    sets = saved(keyed.drop("keys"), "distinct-sets")
    groups = saved(sets.join(candidate_groups(keyed), "node"), "candidate-sets")
    discard(keyed)

    def hashed(columns: Iterator[pa.Array]):
        for column in columns:
            found = list(shingle_sets(column, shingle))
            ids = np.array([set_id(s) for s in found]).reshape(-1, 2)
            yield [ids[:, 0], ids[:, 1], lists_of(found)]

    # One text for each set; an id that several texts share brings more, which the set's own id sorts out.
    ids = groups.select("first_id").distinct()
    size = ids.agg(F.sum(16 + F.coalesce(F.octet_length(F.col("first_id").cast("string")), F.lit(0)))).first()[0] or 0
    ids = F.broadcast(ids) if size <= BROADCAST_BYTES else ids
    wanted = texts.join(ids, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
    members = annotate(wanted, "struct<id1: bigint, id2: bigint, hashes: array<bigint>>", hashed, keep=[])
    # Grouped by the columns of the join, so that the sets stay where it has put them.
    members = members.select("found.*").join(groups, ["id1", "id2"]).groupBy("id1", "id2", "root", "node").agg(F.any_value("hashes").alias("hashes"))
    links = similar_links(saved(members.drop("id1", "id2"), "candidate-shingles"), percent)
    linked = saved(sets.join(connected_components(links), "node"), "linked-sets")
    components = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = saved(linked.join(components, "root").select("id1", "id2", "component_id"), "set-components")
    # Sets without links: the smallest id of the documents that hold them.
    alone = sets.join(linked, ["id1", "id2"], "left_anti").select("id1", "id2", F.col("first_id").alias("component_id"))
    labels = saved(linked.union(alone).withColumn("named", F.lit(True)), "set-labels")
    return prints.select("doc_id", "n_shingles", "id1", "id2").join(labels, ["id1", "id2"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("named"), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def similar_documents(spark, folder: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their 3-word sequences."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"), shingle=3, percent=90)
