"""Jobs on the course of changes against plain Python over the same log."""

import datetime as dt
import json
import math
import os
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from changelens.operators.timeline import values_at_ranks, with_neighbour
from changelens.plans import history, profiles, records, reports
from plain_log import current as _current
from plain_log import log as _log

EPOCH = dt.datetime(1970, 1, 1)


def _millis(t):
    return (t - EPOCH) // dt.timedelta(milliseconds=1)


def _day(micros):
    return (EPOCH + dt.timedelta(microseconds=micros)).date()


def _present(text):
    return {k: v for k, v in json.loads(text).items() if v is not None} if text else None


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_row_history(spark, folder):
    rows = defaultdict(list)
    for topic, key, offset, _, p in _log(spark, folder, "change_records", "master_changes"):
        if p:
            rows[topic, key].append((p["source"]["ts_ms"], p["source"]["lsn"], offset, p["op"], p["after"]))
    want = []
    for (topic, key), changes in rows.items():
        changes.sort(key=lambda c: c[:3])
        for this, following in zip(changes, changes[1:] + [(None,)]):
            if this[3] != "d" and this[0] != following[0]:
                want.append((topic, key, this[0], following[0], {k: v for k, v in this[4].items() if v is not None}))
    got = [
        (r.topic, r.key, _millis(r.valid_from), r.valid_to and _millis(r.valid_to), _present(r.row_json))
        for r in history.row_history(spark, folder).collect()
    ]
    assert sorted(got, key=lambda r: r[:3]) == sorted(want, key=lambda r: r[:3])


def test_capture_delay(spark, folder):
    delays = defaultdict(list)
    for topic, _, _, at, p in _log(spark, folder, "change_records", "master_changes", "profile_changes"):
        if p:
            committed = p["source"]["ts_ms"]
            delays[topic, _day(committed * 1000)].append(_millis(at) - committed)
    want = {}
    for group, d in delays.items():
        d.sort()
        want[group] = (len(d), d[math.ceil(len(d) / 2) - 1], d[math.ceil(len(d) * 95 / 100) - 1], d[-1])
    assert {(r[0], r[1]): tuple(r[2:]) for r in history.capture_delay(spark, folder).collect()} == want


def test_registration_stage_times(spark, folder):
    log = _log(spark, folder, "change_records")
    steps = defaultdict(set)
    for topic, _, _, _, p in log:
        if topic == "rpt.regprc.registration" and p and p["after"]:
            a = p["after"]
            if a.get("latest_trn_dtimes") is not None and a.get("latest_trn_type_code") is not None:
                steps[a["id"]].add((a["latest_trn_dtimes"], a["latest_trn_type_code"]))
    current = {row["id"] for _, row in _current(log, "regprc.registration")}
    took, waiting = defaultdict(list), Counter()
    for key, found in steps.items():
        visits = []
        for at, stage in sorted(found):
            if not visits or visits[-1][1] != stage:
                visits.append((at, stage))
        for (at, stage), (left, _) in zip(visits, visits[1:]):
            took[stage].append((left - at) / 1e6)
        took[visits[-1][1]]  # a stage with waiting rows only has a row, too
        waiting[visits[-1][1]] += key in current
    got = {r.stage: r for r in history.registration_stage_times(spark, folder).collect()}
    assert set(got) == set(took)
    for stage, d in took.items():
        r = got[stage]
        assert (r.finished, r.waiting) == (len(d), waiting[stage])
        want = (statistics.mean(d), statistics.median(d), max(d)) if d else (None,) * 3
        assert (r.mean_seconds, r.median_seconds, r.max_seconds) == (pytest.approx(want) if d else want)


def test_application_journey(spark, folder):
    log = _log(spark, folder, "change_records")
    docs, booked = defaultdict(list), defaultdict(list)
    for _, d in _current(log, "prereg.applicant_document", "prereg.applicant_document_consumed"):
        docs[d["prereg_id"]].append(d)
    for table, a in _current(log, "prereg.reg_appointment", "prereg.reg_appointment_consumed"):
        booking = a["booking_dtimes"]
        booked[a["prereg_id"]].append((booking is not None, booking or 0, a["id"], table.endswith("consumed"), a))
    want = []
    for table, app in _current(log, "prereg.applicant_demographic", "prereg.applicant_demographic_consumed"):
        held = docs.get(app["prereg_id"], [])
        a = max(booked[app["prereg_id"]], key=lambda b: b[:4])[4] if app["prereg_id"] in booked else {}
        want.append((
            table.split(".")[1], app["prereg_id"], app["status_code"], app["cr_dtimes"] // 1000, len({d["id"] for d in held}),
            sorted({d["doc_typ_code"] for d in held} - {None}), a.get("regcntr_id"),
            a and a["appointment_date"] is not None and EPOCH.date() + dt.timedelta(a["appointment_date"]) or None,
            a and a["booking_dtimes"] and a["booking_dtimes"] // 1000 or None,
        ))
    got = [
        (*r[:3], _millis(r.applied_at), *r[4:8], r.booked_at and _millis(r.booked_at))
        for r in history.application_journey(spark, folder).collect()
    ]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_center_slot_utilisation(spark, folder):
    log = _log(spark, folder, "change_records")
    booked, free = Counter(), Counter()
    for _, a in _current(log, "prereg.reg_appointment", "prereg.reg_appointment_consumed"):
        if a["regcntr_id"] is not None and a["appointment_date"] is not None:
            booked[a["regcntr_id"], a["appointment_date"]] += 1
    for _, s in _current(log, "prereg.reg_available_slot"):
        free[s["regcntr_id"], s["availability_date"]] += s["available_kiosks"] or 0
    want = {
        (c, EPOCH.date() + dt.timedelta(d)): (b := booked[c, d], f := free[c, d], b / (b + f) if b + f else None)
        for c, d in {*booked, *free}
    }
    got = history.center_slot_utilisation(spark, folder).collect()
    assert {(r.regcntr_id, r.day): (r.booked, r.free, r.utilisation) for r in got} == want
    assert len(got) == len(want) and any(r.regcntr_name for r in got)


def test_report_view_activity(spark, folder):
    log = _log(spark, folder, "change_records", "profile_changes")
    alive = {r.id for r in profiles.identity_profile_supersession(spark, folder).collect()}
    consumed = [f"{v}_consumed" for v in reports.CONSUMED_VIEWS]
    start, end = dt.datetime(2026, 3, 1, 12), dt.datetime(2026, 4, 30)
    want, ranged = Counter(), Counter()
    for table, row in _current(log, *reports.VIEWS, *reports.CONSUMED_VIEWS, *consumed, "idrepo.anonymous_profile"):
        view = table.removesuffix("_consumed")
        if view == "idrepo.anonymous_profile" and row["id"] not in alive:
            continue
        at = row.get("upd_dtimes") if row.get("upd_dtimes") is not None else row.get("cr_dtimes")
        if view == "ida.auth_transaction":
            at = row["cr_dtimes"]
        if view == "prereg.reg_appointment":
            at = row["appointment_date"] and row["appointment_date"] * 86_400_000_000
        if at is not None:
            want[view, _day(at)] += 1
            ranged[view, _day(at)] += start <= EPOCH + dt.timedelta(milliseconds=at // 1000) <= end
    assert {(r[0], r[1]): r[2] for r in reports.report_view_activity(spark, folder).collect()} == want
    got = reports.report_view_activity(spark, folder, start, "2026-04-30 00:00:00").collect()
    assert {(r[0], r[1]): r[2] for r in got} == +ranged


def test_report_profile_updates(spark, folder):
    pairs, want = 0, Counter()
    for _, row in _current(_log(spark, folder, "profile_changes"), "idrepo.anonymous_profile"):
        if row["profile"] is None:
            continue
        pair = json.JSONDecoder().raw_decode(row["profile"])[0]
        old, new = pair["oldProfile"], pair["newProfile"]
        if old and new:
            pairs += 1
            for attribute, member in (("gender", "gender"), ("preferred_language", "preferredLanguage")):
                want[attribute, old.get(member), new.get(member)] += old.get(member) != new.get(member)
            zones = [(p.get("location") or [None])[0] for p in (old, new)]
            want["hierarchy1", *zones] += zones[0] != zones[1]
    got = profiles.report_profile_updates(spark, folder).collect()
    plain = [r for r in got if r.attribute in ("gender", "preferred_language", "hierarchy1")]
    assert {(r[0], r[1], r[2]): r[3] for r in plain} == +want
    assert all(r.share == r["count"] / pairs and r.old_value != r.new_value for r in got)


def test_broken_rules(spark):
    """Made-up rows, each breaking the rules named beside it."""
    single, pair, audit = "rpt.regprc.anonymous_profile", "rpt.idrepo.anonymous_profile", "rpt.audit.app_audit_log"
    times = {"cr_dtimes": 1}
    cases = [
        (single, {"profile": None}, ["event_time"]),
        (audit, {"log_dtimes": None, "action_dtimes": None, "cr_dtimes": 5}, ["event_time"]),
        (audit, {"action_dtimes": 5, "profile": "text"}, []),
        (single, {**times, "profile": '{"yearOfBirth": 1990}}'}, []),
        (single, {**times, "profile": '{"yearOfBirth": 1990}}}'}, ["profile"]),
        (single, {**times, "profile": "[1]"}, ["profile"]),
        (single, {**times, "profile": ""}, ["profile"]),
        (single, {**times, "profile": '{"yearOfBirth": "unknown", "processName": ""}'}, ["birth_year", "process_name"]),
        (single, {**times, "profile": '{"yearOfBirth": "-12", "biometricInfo": [{"type": "Iris"}, {"type": null}]}'}, ["capture_type"]),
        (pair, {**times, "profile": '{"processName": "", "oldProfile": null, "newProfile": {"biometricInfo": [{}]}}'}, ["capture_type"]),
        (pair, {**times, "profile": '{"oldProfile": {"yearOfBirth": ""}, "newProfile": {"yearOfBirth": "x"}}'}, ["birth_year"]),
    ]
    log = [
        (topic, 0, i, EPOCH, "k", json.dumps({"payload": {"op": "c", "source": {"ts_ms": 1}, "after": row}}))
        for i, (topic, row, _) in enumerate(cases)
    ]
    schema = "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"
    got = records.broken_rules(spark.createDataFrame(log + log, schema)).collect()
    assert sorted((r.offset, r.rule) for r in got) == [(i, rule) for i, c in enumerate(cases) for rule in c[2]]


def test_ordered_groups_do_not_depend_on_slices(spark):
    rows = [(k, v * v * 300_007 % 5_000_011) for k in ("a", "b") for v in range(200)]
    df = spark.createDataFrame(rows, "k string, v bigint")
    found = with_neighbour(df.distinct(), ["k"], ["v"], F.shiftright("v", 16), "v", "after").collect()
    for k in ("a", "b"):
        ordered = sorted({v for key, v in rows if key == k})
        assert {r.v: r.after for r in found if r.k == k} == dict(zip(ordered, ordered[1:] + [None]))
    (a, b) = values_at_ranks(df, ["k"], "v", {"third": lambda n: F.lit(3), "last": lambda n: n}).orderBy("k").collect()
    every = sorted(v for key, v in rows if key == "a")
    assert tuple(a)[1:] == tuple(b)[1:] == (200, every[2], every[-1])
