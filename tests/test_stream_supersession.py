"""Supersession change by change against the batch result, with updated, deleted and late rows; profiles are made up."""

import datetime as dt
import json
import random

from changelens.plans import profiles
from changelens.schemas import RECORD_SCHEMA
from changelens.session import fresh_folder
from changelens.streaming import supersession

TOPIC = "rpt.idrepo.anonymous_profile"


def record(offset, row_id, op, old=None, new=None):
    if op is None:
        value = None
    else:
        pair = {"date": "2026-03-01", "oldProfile": old and {"gender": old}, "newProfile": new and {"gender": new}}
        after = None if op == "d" else {"id": row_id, "profile": json.dumps(pair)}
        value = json.dumps({"payload": {"after": after, "op": op, "source": {"ts_ms": offset, "lsn": 10 * offset, "schema": "idrepo", "table": "anonymous_profile"}}})
    return (TOPIC, 0, offset, dt.datetime(2026, 3, 1), json.dumps({"payload": {"id": row_id}}), value)


def made_up_log(rng, size):
    """Few profiles and few ids, so that most changes touch rows of earlier batches."""
    out = []
    for offset in range(size):
        row, kinds = f"r{rng.randrange(size // 2)}", ["A", "B", "C", "D", None]
        op = rng.choices(["c", "u", "d", None], [6, 2, 1, 1])[0]
        out.append(record(offset, row, op, rng.choice(kinds), rng.choice(kinds)))
    return out


def test_every_version_equals_the_batch_result(spark):
    rng = random.Random(21)
    log = made_up_log(rng, 60)
    moved = log.pop(20)
    batches = [log[:15], log[15:16], [], [*log[16:40], moved], log[40:] + log[:5]]  # one late record, five delivered again
    output, seen = fresh_folder(spark, "supersession-test"), []
    for version, batch in enumerate(batches):
        records = spark.createDataFrame(batch, RECORD_SCHEMA)
        if version == 3:
            supersession.apply_profile_changes(records, output, version, parts=4)  # interrupted, then done again
        supersession.apply_profile_changes(records, output, version, parts=4)
        seen += batch
        want = profiles.surviving_identity_rows(profiles.identity_rows(spark.createDataFrame(seen, RECORD_SCHEMA)))
        got = supersession.surviving_profiles(spark, output)
        assert sorted(r.id for r in got.collect()) == sorted(r.id for r in want.collect()), version


def test_a_change_reads_only_the_parts_it_touches(spark):
    rows = [record(i, f"r{i}", "c", None, f"P{i}") for i in range(300)]
    output = fresh_folder(spark, "supersession-test")
    supersession.apply_profile_changes(spark.createDataFrame(rows, RECORD_SCHEMA), output, 0, parts=32)
    more = spark.createDataFrame([record(400, "new", "c", "P7", "Q")], RECORD_SCHEMA)
    supersession.apply_profile_changes(more, output, 1, parts=32)
    for table in (supersession.profile_rows(spark, output), supersession.profile_events(spark, output)):
        assert sum(v == 1 for v in table.written(1).values()) <= 2
        assert len(table.written(1)) > 25
    assert {r.id for r in supersession.surviving_profiles(spark, output).collect()} == {f"r{i}" for i in range(300) if i != 7} | {"new"}
