"""Column functions against hand-built rows, including odd ones."""

import base64
import json

from pyspark.sql import functions as F

from changelens.functions import profiles as P
from changelens.functions.labels import center_code, format_bytes, label_codes, truncate_label
from changelens.functions.text import exclude, has_token, phrase_match, token_match
from changelens.functions.times import (
    format_epoch_days,
    format_epoch_micros,
    format_epoch_millis,
    format_time_of_day,
    micros_to_timestamp,
)


def test_epoch_conversions(spark):
    df = spark.createDataFrame([(86401234, 86401234567, 18877, 33300000000)], "ms long, us long, d int, t long")
    r = df.select(
        format_epoch_millis("ms").alias("a"),
        format_epoch_micros("us").alias("b"),
        format_epoch_days("d").alias("c"),
        format_time_of_day("t").alias("e"),
    ).first()
    assert r == ("1970-01-02T00:00:01.234Z", "1970-01-02T00:00:01.234Z", "2021-09-07", "09:15:00")


def test_micros_truncate_toward_zero_and_null(spark):
    df = spark.createDataFrame([(-1500,), (None,), (1999,)], "us long")
    got = [r[0] for r in df.select(format_epoch_micros("us")).collect()]
    assert got == ["1969-12-31T23:59:59.999Z", None, "1970-01-01T00:00:00.001Z"]
    ts = [r[0] for r in df.select(micros_to_timestamp("us")).collect()]
    assert ts[1] is None and ts[0].microsecond == 999000


def test_phrase_and_token_matching(spark):
    codes = ["KYC-AUTH", "kyc-auth", "EKYC-AUTH", "OTP-REQUEST", None, "DEMO-AUTH", "PRINT_POSTAL_SERVICE"]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    r = df.select(
        phrase_match("c", "*KYC-AUTH*").alias("kyc"),
        exclude(phrase_match("c", "KYC-AUTH")).alias("not_kyc"),
        phrase_match("c", "KYC").alias("kyc_token"),
        token_match("c", "AUTH").alias("auth_token"),
        has_token("c", "print_service").alias("print"),
    ).collect()
    assert [x.kyc for x in r] == [True, True, False, False, None, False, False]
    assert [x.not_kyc for x in r] == [False, False, True, True, True, True, True]
    assert [x.kyc_token for x in r][:3] == [True, True, False]
    assert [x.auth_token for x in r] == [True, True, True, False, None, True, False]
    assert r[-1].print is False


def test_labels(spark):
    df = spark.createDataFrame([("Y",), ("N",), ("X",), (None,)], "c string")
    got = [r[0] for r in df.select(label_codes("c", {"Y": "Success", "N": "Failure"})).collect()]
    assert got == ["Success", "Failure", "X", None]
    got = [r[0] for r in df.select(label_codes("c", {"Y": "Success"}, "Others")).collect()]
    assert got == ["Success", "Others", "Others", None]
    df = spark.createDataFrame([("FINGERPRINT-AUTH",), ("OTP-AUTH",), ("12345678",)], "c string")
    assert [r[0] for r in df.select(truncate_label("c")).collect()] == ["FINGERPR...", "OTP-AUTH", "12345678"]
    df = spark.createDataFrame([("10002200020000120260521133233",)], "c string")
    assert df.select(center_code("c")).first()[0] == "10002"
    df = spark.createDataFrame([(512.0,), (1536.0,), (5 * 1024.0**2,), (None,)], "b double")
    assert [r[0] for r in df.select(format_bytes("b")).collect()] == ["512.00 B", "1.50 KB", "5.00 MB", None]


def _device(serial):
    return json.dumps({"serialNo": serial, "make": "M", "model": "X", "type": "Finger", "dateTime": "2021"})


def test_biometric_summary_golden(spark):
    caps = [{"type": "FINGER", "subType": f"s{i}", "qualityScore": 81 + i, "attempts": "1", "digitalId": _device("1234567890")}
            for i in range(10)]
    caps += [{"type": "IRIS", "qualityScore": 80, "attempts": "1", "digitalId": _device("I1")}] * 2
    b64 = base64.urlsafe_b64encode(_device("FACE9").encode()).decode().rstrip("=")
    caps += [{"type": "FACE", "qualityScore": 80, "attempts": "3", "digitalId": b64}]
    # Odd captures: a string score, a numeric attempts value, a null type.
    caps += [{"type": "Iris", "qualityScore": "90", "attempts": "1", "digitalId": "not a device"},
             {"type": "Iris", "qualityScore": 70, "attempts": 2, "digitalId": None},
             {"type": None, "qualityScore": 10, "attempts": "1"}]
    profile = json.dumps({"biometricInfo": caps})
    df = spark.createDataFrame([(profile,)], "t string").select(P.parse_json_field(F.col("t"), P.PROFILE_TYPE).alias("p"))
    rows = df.select(F.explode(P.biometric_summary(F.col("p.biometricInfo"))).alias("s")).select("s.*").collect()
    by = {r.type: r for r in rows}
    assert [r.type for r in rows] == ["FINGER", "IRIS", "FACE", "Iris"]
    assert by["FINGER"].quality == 85.5 and by["FINGER"].attempts == 1.0 and by["FINGER"].captures == 10
    assert by["FINGER"].serial_no == "1234567890"
    assert (by["IRIS"].quality, by["IRIS"].attempts) == (80.0, 1.0)
    assert (by["FACE"].quality, by["FACE"].attempts, by["FACE"].serial_no) == (80.0, 3.0, "FACE9")
    assert (by["Iris"].quality, by["Iris"].attempts, by["Iris"].captures, by["Iris"].serial_no) == (0.0, 0.0, 2, None)


def test_profile_attributes(spark):
    rows = [
        ('{"yearOfBirth":1960,"date":"2021-09-22"}', "NEW", ["PHONE", None], ["a", "b"], ["10060", "10060"], "34.6", "-34.6"),
        ('{"yearOfBirth":"2016","date":"2021-09-22"}', "lost uin", [], None, [], "3,5", "1"),
        ('{"yearOfBirth":"unknown","date":"2021-09-22"}', None, None, ["z"], None, "", "1"),
        ('{"yearOfBirth":2022,"date":"2021-09-22"}', "UPDATE", ["email", "Phone"], [], ["1"], "1", None),
        ('{"yearOfBirth":2003,"date":"2021-09-22"}', "x", ["email"], [], None, "1", "2"),
    ]
    df = spark.createDataFrame(rows, "j string, pn string, ch array<string>, loc array<string>, asst array<string>, lat string, lon string")
    j = F.col("j")
    r = df.select(
        P.age_group(F.get_json_object(j, "$.yearOfBirth"), F.get_json_object(j, "$.date")).alias("age"),
        P.sentence_case(F.col("pn")).alias("pn"),
        P.channel_group(F.col("ch")).alias("ch"),
        P.hierarchy_level(F.col("loc"), 1).alias("h1"),
        P.officer_roles(F.col("asst")).alias("off"),
        P.geo_point(F.col("lat"), F.col("lon")).alias("geo"),
    ).collect()
    assert [x.age for x in r] == ["60 and above", "5-18", None, "60 and above", "18-60"]
    assert [x.pn for x in r] == ["New", "Lost uin", None, "Update", "X"]
    assert [x.ch for x in r] == ["only phone", "None", "None", "Both phone and email", "only email"]
    assert [x.h1 for x in r] == ["a", None, "z", None, None]
    assert r[0].off == ("10060", "10060") and r[1].off is None and r[3].off == ("1", None)
    assert [x.geo for x in r] == ["34.6,-34.6", None, None, None, "1,2"]


def test_age_band_edges(spark):
    df = spark.createDataFrame([(2021 - a,) for a in (0, 4, 5, 17, 18, 59, 60, -1)], "y int")
    got = [r[0] for r in df.select(P.age_group(F.col("y").cast("string"), F.lit("2021-01-01"))).collect()]
    assert got == ["0-5", "0-5", "5-18", "5-18", "18-60", "18-60", "60 and above", "60 and above"]


def test_nothing_but_one_surplus_brace_may_follow_a_profile(spark):
    from pyspark.sql import types as T

    texts = ['{"a":1}', '{"a":1}}', '{"a":1}} ', '{"a":1}}}', '{"a":1} x', '{"a":1}{"a":2}', '{"a":1},{"a":2}', "x", "", None, '"a"']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] and r[0].a for r in df.select(P.parse_json_field(F.col("t"), T._parse_datatype_string("a int"))).collect()]
    assert got == [1, 1, 1] + [None] * 8


def test_a_typed_prefix_finds_rare_options(spark):
    from changelens.operators.aggregates import control_options

    df = spark.createDataFrame([("north",)] * 3 + [("south",)] * 2 + [("sea",), ("Sea",), (None,)], "zone string")
    assert [tuple(r) for r in control_options(df, "zone", 1).collect()] == [("north", 3)]
    assert sorted(tuple(r) for r in control_options(df, "zone", 2, "s").collect()) == [("sea", 1), ("south", 2)]
