"""State, lookup and aggregation operators against brute-force answers on small rows."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from changelens.operators import aggregates as A
from changelens.operators.lookups import lookup, lookup_array, lookup_as_of, validity_intervals
from changelens.operators import state
from changelens.operators.state import apply_changes, current_changes
from changelens.session import SCAN_TASKS_CONF, SHUFFLE_TASKS_CONF
from changelens.sources.changelog import decode, read_table

ENV = '{{"payload":{{"op":"{op}","source":{{"ts_ms":1,"schema":"s","table":"t","lsn":{o}}},"after":{after}}}}}'


def _rec(o, key, op, after="null"):
    value = None if op is None else ENV.format(op=op, o=o, after=after)
    return ("rpt.s.t", 0, o, dt.datetime(2026, 1, 1), key, value)


def test_latest_change_per_key_with_deletes_replays_and_dirt(spark):
    recs = [
        _rec(1, "k1", "c"), _rec(2, "k1", "u"), _rec(3, "k1", "d"), _rec(4, "k1", None),   # deleted
        _rec(5, "k1", "c"),                                                                   # re-created
        _rec(1, "k2", "c"), _rec(1, "k2", "c"),                                               # redelivered
        _rec(9, "k2", "x"),                                                                   # unknown op, ignored
        ("rpt.s.t", 0, 10, dt.datetime(2026, 1, 1), "k2", "123.56778d"),                      # not JSON, ignored
        _rec(3, "k3", "u"), _rec(7, "k3", None),                                              # tombstone wins
    ]
    df = spark.createDataFrame(recs, "topic string, partition int, offset long, timestamp timestamp, key string, value string")
    got = {r.key: (r.offset, r.op, r.deleted) for r in current_changes(decode(df)).collect()}
    assert got == {"k1": (5, "c", False), "k2": (1, "c", False), "k3": (7, None, True)}
    reasons = {r.offset: r.reason for r in decode(df).where("NOT valid").collect()}
    assert reasons == {9: "op missing or unknown", 10: "not JSON"}


def test_nothing_may_follow_an_envelope(spark):
    good = _rec(1, "k", "c")[5]
    values = [good, f" {good}\n", good + " x", good + good, f"{good},{good}", good + "}", good + "]", "[1]", "{}", "null"]
    df = spark.createDataFrame(
        [("rpt.s.t", 0, i, dt.datetime(2026, 1, 1), "k", v) for i, v in enumerate(values)],
        "topic string, partition int, offset long, timestamp timestamp, key string, value string",
    )
    reasons = [r.reason for r in decode(df).orderBy("offset").collect()]
    assert reasons == [None] * 2 + ["not JSON"] * 5 + ["payload null, missing or not an object"] * 3


def test_apply_changes_keeps_unchanged_and_replaces_whole_rows(spark):
    state = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y"), ("c", 3, "z")], "id string, n int, s string")
    changes = spark.createDataFrame(
        [("a", None, "x2", 10, False), ("b", 5, "y", 11, True), ("b", 6, "y6", 9, False), ("d", 4, None, 12, False)],
        "id string, n int, s string, offset long, deleted boolean",
    )
    got = sorted(tuple(r) for r in apply_changes(state, changes, ["id"]).collect())
    assert got == [("a", None, "x2"), ("c", 3, "z"), ("d", 4, None)]


def test_lookup_never_multiplies_rows(spark):
    facts = spark.createDataFrame([("1", "eng"), ("1", None), ("2", "fra"), (None, "eng")], "cid string, lang string")
    dim = spark.createDataFrame([("1", "eng", "B"), ("1", "fra", "A"), ("1", "eng", "C")], "id string, lang_code string, name string")
    got = lookup(facts, dim, [("cid", "id")], {"name": "name"}).collect()
    assert len(got) == 4 and {r.name for r in got if r.cid == "1"} == {"A"}
    got = lookup(facts, dim, [("cid", "id"), (F.coalesce("lang", F.lit("eng")), "lang_code")], {"name": "name"}).collect()
    assert sorted((r.cid, r.lang or "", r.name or "") for r in got if r.cid) == [("1", "", "B"), ("1", "eng", "B"), ("2", "fra", "")]


def test_lookup_array_keeps_order_duplicates_and_misses(spark):
    facts = spark.createDataFrame([("r1", ["X", "Y", "X", "Q"]), ("r2", []), ("r3", None)], "k string, codes array<string>")
    dim = spark.createDataFrame([("X", "x"), ("Y", "y")], "code string, name string")
    got = {r.k: r.names for r in lookup_array(facts, dim, ["k"], "codes", "code", ("name", "names")).collect()}
    assert got == {"r1": ["x", "y", "x", None], "r2": [], "r3": None}


def test_lookup_array_reads_its_rows_once_and_keeps_their_columns(spark, tmp_path):
    spark.createDataFrame([("r1", ["X", "Y"], None, 1), ("r2", None, "n", 2)], "k string, codes array<string>, note string, `a.b` int").write.parquet(str(tmp_path / "rows"))
    dim = spark.createDataFrame([("X", "x")], "code string, name string")
    out = lookup_array(spark.read.parquet(str(tmp_path / "rows")), dim, ["k"], "codes", "code", ("name", "names"))
    assert sorted(map(tuple, out.collect())) == [("r1", ["X", "Y"], None, 1, ["x", None]), ("r2", None, "n", 2, None)]
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 1


def test_lookup_as_of(spark):
    t = lambda h: dt.datetime(2026, 1, 1, h)
    changes = spark.createDataFrame(
        [("c1", t(1), 1, "old", False), ("c1", t(5), 2, "new", False), ("c1", t(5), 3, "newer", False), ("c1", t(8), 4, None, True)],
        "centre string, t timestamp, offset long, name string, gone boolean",
    )
    facts = spark.createDataFrame([("c1", t(0)), ("c1", t(1)), ("c1", t(6)), ("c1", t(9)), ("c2", t(6))], "cid string, at timestamp")
    iv = validity_intervals(changes, "centre", "t", "offset", "name", "gone")
    got = sorted((r.at.hour, r.cid, r.name or "") for r in lookup_as_of(facts, iv, "cid", "at", "name").collect())
    assert got == [(0, "c1", ""), (1, "c1", "old"), (6, "c1", "newer"), (6, "c2", ""), (9, "c1", "")]


def test_terms_with_other_ties_nulls_and_a_real_value_named_other(spark):
    vals = ["b"] * 3 + ["a"] * 3 + ["Other"] * 2 + ["c"] + [None] * 5
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = sorted((tuple(r) for r in A.terms_with_other(df, "v", 2).collect()), key=repr)
    assert got == sorted([("a", False, 3), ("b", False, 3), (None, True, 3)], key=repr)
    assert sorted(tuple(r) for r in A.terms_with_other(df, "v", 5).collect()) == [
        ("Other", False, 2), ("a", False, 3), ("b", False, 3), ("c", False, 1)]


def test_nested_top_terms_matches_brute_force(spark):
    import itertools
    import random

    rnd = random.Random(7)
    rows = [tuple(rnd.choice(["x", "y", "z", None]) for _ in range(3)) for _ in range(300)]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    got = sorted(tuple(r) for r in A.nested_top_terms(df, ["a", "b", "c"], 2).collect())

    def top(counter, n):
        return [k for k, _ in sorted(counter.items(), key=lambda kv: (-kv[1], kv[0]))[:n]]

    kept = [()]
    for depth in range(1, 4):
        nxt = []
        for parent in kept:
            c = Counter(r[depth - 1] for r in rows if r[: depth - 1] == parent and all(r[:depth]))
            nxt += [parent + (v,) for v in top(c, 2)]
        kept = nxt
    full = Counter(r for r in rows if all(r))
    assert got == sorted(p + (full[p],) for p in kept)


def test_dense_histogram_and_running_total(spark):
    days = [dt.datetime(2026, 3, d, 12) for d in (1, 1, 4)] + [None]
    df = spark.createDataFrame([(d,) for d in days], "t timestamp")
    got = sorted(tuple(r) for r in A.cumulative_sum(A.dense_date_histogram(df, "t"), "day").collect())
    assert [(g[0].day, g[1], g[2]) for g in got] == [(1, 2, 2), (2, 0, 2), (3, 0, 2), (4, 1, 3)]
    weeks = A.dense_date_histogram(df, "t", "week", "week_start").collect()
    # 2026-03-01 is a Sunday: it belongs to the week starting Monday 2026-02-23.
    assert sorted(r.week_start for r in weeks) == [dt.date(2026, 2, 23), dt.date(2026, 3, 2)]


def test_auto_width():
    assert A.auto_width(0, 3600, 100) == 60
    assert A.auto_width(0, 100 * 86400, 100) == 604800


def test_array_terms_counts_rows_once_per_distinct_value(spark):
    rows = [(["a", "a", "b"],), (["c"],), (["a", None],), ([],), (None,), (["d", "c"],), (["e"],)]
    df = spark.createDataFrame(rows, "v array<string>")
    got = sorted((tuple(r) for r in A.array_terms(df, "v", 2).collect()), key=repr)
    # a: 2 rows, c: 2 rows; the rows holding only b, d or e without a or c: ["e"] only.
    assert got == sorted([("a", False, 2), ("c", False, 2), (None, True, 1)], key=repr)


def test_bulk_lines_and_conform_schema(spark):
    from changelens.operators.state import conform_schema
    from changelens.sources.sinks import bulk_lines
    from pyspark.sql import types as T

    actions = spark.createDataFrame(
        [("index", "rpt.t", "k-1", '{"a":1}'), ("delete", "rpt.t", "k-2", None)],
        "action string, index_name string, doc_id string, source_json string",
    )
    lines = sorted(r.value for r in bulk_lines(actions).collect())
    assert lines == ['{"delete":{"_index":"rpt.t","_id":"k-2"}}', '{"index":{"_index":"rpt.t","_id":"k-1"}}\n{"a":1}']
    df = spark.createDataFrame([("1", "x", "extra")], "n string, s string, e string")
    target = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("s", T.StringType()),
                           T.StructField("new", T.LongType())])
    out = conform_schema(df, target, pinned=["n"])
    assert out.columns == ["n", "s", "new", "e"] and out.first() == (1, "x", None, "extra")


def test_more_stored_rows_mean_more_tasks_not_larger_ones(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(state, "STORED_ROWS_PER_TASK", 50)
    rows = spark.range(2000).selectExpr("id % 1000 AS key", "id AS copy", "id AS offset", "'row ' || id AS text")
    rows.write.parquet(str(tmp_path / "rows"))
    sizes = ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize"]
    for size in sizes:
        spark.conf.set(size, "1k")
    try:
        latest = state.latest_stored_rows(spark.read.parquet(str(tmp_path / "rows")), ["key"], "copy")
        found = latest.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for conf in [*sizes, SHUFFLE_TASKS_CONF]:
            spark.conf.unset(conf)
    assert sorted(r.text for r in found) == sorted(f"row {i}" for i in range(1000, 2000))
    assert max(Counter(r.task for r in found).values()) < 100


def test_rows_of_one_copy_are_not_compared(spark):
    rows = [("a", 1, 5, "x"), ("b", 1, 3, None), ("b c", 1, 9, "x"), (None, 1, 4, "no key"), ("d", 1, None, "no offset")]
    stored = spark.createDataFrame(rows, "key string, copy int, offset int, text string")
    latest = state.latest_stored_rows(stored, ["key"], "copy")
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
    assert sorted(latest.collect()) == sorted(state.latest_stored_rows(stored, ["key"], "copy", rows=len(rows)).collect())
    assert latest.count() == 3 and state.latest_stored_rows(stored.limit(0), ["key"], "copy").count() == 0
    again = stored.union(spark.createDataFrame([("a", 2, 4, "late"), ("b", 2, 7, "new")], stored.schema))
    assert sorted(r.text for r in state.latest_stored_rows(again, ["key"], "copy").collect()) == ["new", "x", "x"]


def test_stored_logs_are_read_in_several_tasks_per_core(spark, tmp_path):
    cores, opening = spark.sparkContext.defaultParallelism, "spark.sql.files.openCostInBytes"
    spark.range(cores * 400).repartition(cores * 4).write.parquet(str(tmp_path / "log.parquet"))
    before = spark.conf.get(SCAN_TASKS_CONF, None)
    spark.conf.set(opening, "0")
    try:
        spark.conf.unset(SCAN_TASKS_CONF)
        assert read_table(spark, str(tmp_path), "log").rdd.getNumPartitions() > 2 * cores
        spark.conf.set(SCAN_TASKS_CONF, "1")
        assert read_table(spark, str(tmp_path), "log").rdd.getNumPartitions() == 1
    finally:
        spark.conf.unset(opening)
        spark.conf.unset(SCAN_TASKS_CONF)
        if before:
            spark.conf.set(SCAN_TASKS_CONF, before)
