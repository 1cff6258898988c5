"""Profile supersession against a sequential model, for many small logs."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changelens.operators.supersession import canonical_json, fingerprint_events, profile_fingerprint, surviving_rows


def sequential(rows):
    """Walk rows in order; each update removes the oldest earlier survivor holding its old profile."""
    alive = []
    for rid, _, old, new in sorted(rows, key=lambda r: r[1]):
        if new is None:
            alive.append((rid, None))
            continue
        if old is not None:
            for i, (_, n) in enumerate(alive):
                if n == old:
                    del alive[i]
                    break
        alive.append((rid, new))
    return sorted(r for r, _ in alive)


profiles = st.sampled_from(["A", "B", "C", None])
logs = st.lists(st.tuples(profiles, profiles), min_size=0, max_size=25)


def _run(spark, log, slices):
    rows = [(f"r{i}", i * 7, old, new) for i, (old, new) in enumerate(log)]
    df = spark.createDataFrame(rows, "id string, pos long, old string, new string")
    got = surviving_rows(df, ["id"], ["pos"], "old", "new", slices=slices)
    return sorted(r.id for r in got.collect()), sequential(rows)


@settings(max_examples=25, deadline=None)
@given(logs, st.sampled_from([1, 3, 64]))
def test_matches_sequential_model(spark, log, slices):
    got, want = _run(spark, log, slices)
    assert got == want


def test_named_cases(spark):
    cases = [
        [(None, "A"), (None, "A"), ("A", "B")],          # two equal profiles, one update
        [("A", "B"), (None, "A")],                       # removal before the insert: nothing
        [(None, "A"), ("A", "A")],                       # old equal to new: never itself
        [(None, "A"), ("A", "B"), ("B", "A")],           # A -> B -> A
        [(None, None), ("A", None), (None, "A")],        # null new profiles
    ]
    for log in cases:
        got, want = _run(spark, log, 2)
        assert got == want, log


def test_canonical_json_ignores_order_and_null_members(spark):
    a = json.dumps({"b": 1, "a": {"x": None, "y": [None, 2]}, "n": None})
    b = json.dumps({"a": {"y": [None, 2]}, "b": 1})
    c = json.dumps({"a": {"y": [2, None]}, "b": 1})
    d = json.dumps({"a": {"y": [None, 2]}, "b": "1"})
    df = spark.createDataFrame([(a,), (b,), (c,), (d,), (a + "}",)], "t string")
    fps = [r[0] for r in df.select(profile_fingerprint(F.col("t"))).collect()]
    assert fps[0] == fps[1] == fps[4]
    assert len({fps[0], fps[2], fps[3]}) == 3
    text = df.select(canonical_json(F.col("t"))).first()[0]
    assert text == '{"a":{"y":[null,2]},"b":1}'


def test_events_read_their_rows_once(spark):
    rows = spark.createDataFrame([(1, "a", "b"), (2, None, "a"), (3, "b", None)], "id int, old string, new string")
    events = fingerprint_events(rows, ["id"], ["id"], "old", "new")
    assert "Union" not in events._jdf.queryExecution().executedPlan().toString()
    assert sorted((r._fp, r._sub, r._d) for r in events.collect()) == [("a", 0, -1), ("a", 1, 1), ("b", 1, 1)]
