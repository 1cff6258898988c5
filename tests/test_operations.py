"""Operational jobs and period reports against plain Python over the same log."""

import datetime as dt
import json
import math
import os
from collections import defaultdict

import pytest
from plain_log import current, log
from pyspark.sql import functions as F

from changelens.plans import operations, periods, profiles, records, reports
from changelens.schemas import RECORD_SCHEMA

EPOCH = dt.datetime(1970, 1, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _time(micros):
    return None if micros is None else EPOCH + dt.timedelta(milliseconds=int(micros / 1000))


def test_packet_reconciliation(spark, folder):
    changes = log(spark, folder, "change_records")
    sides = defaultdict(lambda: ([], []))
    for i, table in enumerate(["regprc.registration_list", "regprc.registration"]):
        for _, row in current(changes, table):
            if row.get("reg_id") is not None:
                sides[row["reg_id"]][i].append(row)
    seen = {(p.get("after") or {}).get("reg_id") for t, _, _, _, p in changes if p and t == "rpt.regprc.registration"}
    want = []
    for reg_id, (synced, received) in sides.items():
        process = [{r["process"] for r in side if r.get("process") is not None} for side in (synced, received)]
        outcome = (
            ("removed" if reg_id in seen else "missing") if not received
            else "unannounced" if not synced else "process_differs" if process[0] != process[1] else "matched"
        )
        first = [min((_time(r["cr_dtimes"]) for r in side if r.get("cr_dtimes") is not None), default=None) for side in (synced, received)]
        want.append((reg_id, len(synced), len(received), *first, outcome))
    got = [tuple(r) for r in operations.packet_reconciliation(spark, folder).collect()]
    assert sorted(got, key=lambda r: r[0]) == sorted(want, key=lambda r: r[0])


def test_partner_service_levels(spark, folder):
    groups = defaultdict(list)
    for _, r in current(log(spark, folder, "change_records"), "ida.auth_transaction"):
        if r.get("requested_entity_type") != "INTERNAL" and r.get("request_dtimes") is not None:
            groups[_time(r["request_dtimes"]).date().replace(day=1), r.get("requested_entity_id")].append(r)
    want = []
    for (month, partner), rows in groups.items():
        took = sorted(int(r["response_dtimes"] / 1000) - int(r["request_dtimes"] / 1000) for r in rows if r.get("response_dtimes") is not None)
        rank = lambda percent: took[math.ceil(len(took) * percent / 100) - 1] if took else None
        want.append((
            month, partner, len(rows), sum(r.get("status_code") == "Y" for r in rows), sum(r.get("status_code") == "N" for r in rows),
            len({r["ref_id"] for r in rows if r.get("ref_id") is not None}), rank(50), rank(95),
        ))
    got = [tuple(r) for r in operations.partner_service_levels(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_erase_deleted_rows(spark, folder, tmp_path):
    last = {}
    for topic, key, offset, _, payload in log(spark, folder, *operations.LOG_TABLES):
        last[topic, key] = max(last.get((topic, key), (-1, None)), (offset, payload is None or payload["op"] == "d"))
    want = set()
    for name in operations.LOG_TABLES:
        for r in spark.read.parquet(f"{folder}/{name}.parquet").select("topic", "partition", "offset", "key").collect():
            offset, deleted = last.get((r.topic, r.key), (None, False))
            if not deleted or r.offset == offset:
                want.add((r.topic, r.partition, r.offset))
    once, twice = str(tmp_path / "once"), str(tmp_path / "twice")
    got = [tuple(r) for r in operations.erase_deleted_rows(spark, folder, once).collect()]
    assert len(got) == len(want) and set(got) == want
    assert {tuple(r) for r in operations.erase_deleted_rows(spark, once, twice).collect()} == want
    state = lambda where: sorted(map(tuple, records.latest_change_per_key(spark, where).collect()), key=repr)
    assert state(once) == state(folder)


def test_one_period_gives_the_plain_reports(spark, small_dir):
    """Over rows that all fall into one period, each report equals its own job."""
    partners = reports.I.ingest_auth_transaction(spark, small_dir)
    rows = periods.entries(partners.where(reports.partner_requests(partners)), F.lit("2026-01-01"), {"report_top_partners": "requested_entity_name"})
    identities = profiles.surviving_identity_rows(profiles.identity_rows(spark.read.parquet(f"{small_dir}/profile_changes.parquet")))
    identities = identities.withColumn("timestamp_gen", F.lit("2026-01-31 23:59:59.999").cast("timestamp"))
    rows = rows.unionByName(periods.identity_entries(identities, reports.I.ingest_doc_type(spark, small_dir)))
    got = defaultdict(set)
    for r in periods.ranked_by_period(rows).collect():
        assert r.period_start == dt.date(2026, 1, 1)
        got[r.report].add((r.value, r.is_other, r["count"]))
    jobs = [reports.report_top_partners, profiles.report_profile_types, profiles.report_profile_gender,
            profiles.report_profile_documents, profiles.report_profile_channels]
    assert got == {j.__name__: {tuple(r)[:3] for r in j(spark, small_dir).collect()} for j in jobs}


def test_all_steps_of_the_ranking_share_one_pass_over_the_rows(spark):
    at = F.timestamp_seconds(F.col("id") * 86_400)
    rows = spark.range(100).select(F.lit("report_top_partners").alias("report"), at.alias("at"), F.array((F.col("id") % 9).cast("string")).alias("values"))
    ranked = periods.ranked_by_period(rows)
    assert sum(r["count"] for r in ranked.collect()) == 100
    plan = ranked._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Range (") == 1


def test_periods_are_ranked_apart_and_ranges_include_their_ends(spark):
    t = lambda month, day, hour=0: dt.datetime(2026, month, day, hour)
    rows = [("report_enrolment_status", at, [v]) for at, v in [
        (t(1, 5), "early"), (t(1, 10), "a"), (t(1, 31, 23), "b"), (t(1, 31, 23), "c"), (t(1, 31), "c"),
        (t(2, 1), "b"), (t(2, 1), None), (None, "b"), (t(2, 2, 1), "late"),
    ]]
    df = spark.createDataFrame(rows, "report string, at timestamp, values array<string>")
    got = {tuple(r) for r in periods.ranked_by_period(df, t(1, 10), t(2, 2)).drop("report").collect()}
    assert got == {
        (dt.date(2026, 1, 1), "c", False, 2), (dt.date(2026, 1, 1), "a", False, 1), (dt.date(2026, 1, 1), None, True, 1),
        (dt.date(2026, 2, 1), "b", False, 1),
    }


def test_profile_functions_at_paths(spark):
    device = {"serialNo": "S1", "dateTime": "2021"}
    captures = [  # made up for this test
        {"type": "Iris", "subType": "Left", "qualityScore": 80, "attempts": "1", "digitalId": json.dumps(device), "force": True},
        {"type": "Iris", "qualityScore": 90, "attempts": "2"},
        {"type": "Face", "qualityScore": 70, "attempts": "3", "digitalId": "???"},
        {"type": None, "qualityScore": 1, "attempts": "1"},
    ]
    person = {"yearOfBirth": "2000", "processName": "nEW", "channel": ["PHONE"], "location": ["Z", "1"],
              "assisted": ["o1", "o2", "o3"], "biometricInfo": captures, "unknown": {"a": [1, None, "x"]}}
    texts = [json.dumps({"date": "2026-01-01", "processName": "nEW", "oldProfile": None, "newProfile": person}),
             json.dumps({"newProfile": {}}) + "}", "no profile", None, json.dumps({"newProfile": {"site": person}})]
    rows = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "id string, profile string")

    def run(*args):
        present = lambda v: {k: present(x) for k, x in v.items() if x is not None} if isinstance(v, dict) else v
        out = profiles.with_functions_applied(rows, *args).collect()
        return {r.id: r.profile_json and present(json.loads(r.profile_json)) for r in out}

    got = run()
    changed = person | {
        "ageGroup": "18-60", "processName": "New", "channel": "only phone", "location": {"hierarchy1": "Z", "hierarchy2": "1"},
        "biometricInfo": {
            "Iris": {"type": "Iris", "qualityScore": 85, "attempts": 1.5, "digitalId": {"serialNo": "S1"}, "force": True},
            "Face": {"type": "Face", "qualityScore": 70, "attempts": 3, "digitalId": "???"},
        },
    }
    assert got["0"] == {"date": "2026-01-01", "processName": "nEW", "newProfile": changed}
    assert got["1"] == {"newProfile": {"channel": "None"}} and got["2"] is None and got["3"] is None
    got = run(["newProfile.site", ""], ["officers", "process"])
    assert got["4"]["newProfile"]["site"]["registrationOfficers"] == {"Operator": "o1", "Supervisor": "o2"}
    assert got["4"]["newProfile"]["site"]["location"] == ["Z", "1"] and got["0"]["processName"] == "New"


def test_erasure_does_not_sort_the_log(spark):
    log = spark.createDataFrame([("rpt.a.b", 0, 1, None, "k", None)], RECORD_SCHEMA)
    plan = operations.without_deleted_rows(log)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
