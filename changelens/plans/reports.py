"""Report datasets over current-state tables.

Every report reads current state, so an updated row moves to the bucket of
its latest event time.  Each report exists twice:

* a function of DataFrames (``auth_counts(auth)``) holding the logic, and
* a job ``report_<name>(spark, folder, ...)`` that builds the needed
  current-state tables from the change logs in ``folder`` and runs it.

Result frames are small (a handful of rows, or one row per day); their row
order is not significant.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.functions.labels import center_code, format_bytes, label_codes, truncate_label
from changelens.functions.text import exclude, has_token, keyword_in, phrase_match
from changelens.functions.times import in_range, utc_instant
from changelens.operators import aggregates as A
from changelens.plans import ingest as I
from changelens.plans import profiles as PP
from changelens.sources.changelog import read_table

# Display labels of authentication status codes.
AUTH_STATUS_LABELS = {"Y": "Success", "N": "Failure"}

# Display labels of pre-registration application statuses; other codes show as "Others".
PREREG_STATUS_LABELS = {
    "Application_Incomplete": "Incomplete applications",
    "Pending_Appointment": "Pending appointments",
    "Booked": "Booked appointments",
    "Prefetched": "Walk-in applications without appointments",
    "Cancelled": "Cancelled appointments",
    "Expired": "Expired",
    "Consumed": "Consumed applications",
}

# Display labels of one-time-password statuses; other codes show as "Others".
OTP_STATUS_LABELS = {"used": "Used OTPs", "active": "Unused OTPs"}

# Processing stages counted by the stage report, as tokens of latest_trn_type_code.
REGISTRATION_STAGES = (
    "upload_packet",
    "validate_packet",
    "packet_reprocess",
    "osi_validate",
    "demographic_verification",
    "biographic_verification",
    "print_service",
    "print_postal_service",
)

# Application statuses of the "complete versus incomplete" report.
COMPLETE_STATUSES = ("Expired", "Booked", "Cancelled", "Pending_Appointment", "Prefetched")
INCOMPLETE_STATUSES = ("Application_Incomplete",)

# Application statuses meaning "no appointment".
NO_APPOINTMENT_STATUSES = ("Application_Incomplete", "Prefetched", "Pending_Appointment")

# Drill-down levels of the in-progress registrations report.
IN_PROGRESS_LEVELS = ("latest_trn_type_code", "status_code", "reg_id", "upd_dtimes", "process", "center_code")


# Views offered to reports, besides identity profiles; those of the second group have a table of consumed rows.
VIEWS = (
    "regprc.registration",
    "regprc.registration_list",
    "regprc.anonymous_profile",
    "ida.auth_transaction",
    "prereg.otp_transaction",
)
CONSUMED_VIEWS = ("prereg.applicant_demographic", "prereg.applicant_document", "prereg.reg_appointment")


# ------------------------------------------------------------------ shared filters


def partner_requests(auth: DataFrame) -> Column:
    """Requests not made by the platform itself (null entity type kept)."""
    return exclude(F.col("requested_entity_type") == F.lit("INTERNAL"))


def auth_requests(auth: DataFrame) -> Column:
    """Authentication proper: neither identity-data (KYC) nor password-request traffic."""
    code = F.col("auth_type_code")
    return exclude(phrase_match(code, "KYC-AUTH")) & exclude(phrase_match(code, "OTP-REQUEST"))


def issued_identities(reg: DataFrame) -> Column:
    """Registrations processed for a new identity."""
    return keyword_in("status_code", "PROCESSED") & F.coalesce(has_token("process", "new"), F.lit(False))


# ------------------------------------------------------------------ authentication


def auth_counts(auth: DataFrame) -> DataFrame:
    shared = auth.where(partner_requests(auth))
    is_auth = auth_requests(auth)
    code = F.col("auth_type_code")
    bio = phrase_match(code, "FACE-AUTH") | phrase_match(code, "IRIS-AUTH") | phrase_match(code, "FINGERPRINT-AUTH")
    return A.count_metrics(
        shared,
        {
            "auth": is_auth,
            "demo_auth": is_auth & phrase_match(code, "DEMO-AUTH"),
            "otp_auth": is_auth & phrase_match(code, "OTP-AUTH"),
            "biometric_auth": is_auth & bio,
            "kyc_auth": phrase_match(code, "KYC-AUTH"),
        },
    )


def auth_status(auth: DataFrame, n: int = 5) -> DataFrame:
    rows = auth.where(partner_requests(auth) & auth_requests(auth))
    top = A.top_terms(rows, "status_code", n)
    return top.select(
        F.col("value").alias("status_code"),
        label_codes("value", AUTH_STATUS_LABELS).alias("label"),
        "count",
        F.col("rank").cast("int").alias("rank"),
    )


def auth_trend(auth: DataFrame) -> DataFrame:
    code = F.col("auth_type_code")
    rows = auth.where(
        partner_requests(auth) & exclude(phrase_match(code, "KYC")) & exclude(phrase_match(code, "OTP-REQUEST"))
    )
    return A.date_histogram(rows, "request_dtimes", "day", "day")


def kyc_trend(auth: DataFrame, start: Column | None = None, end: Column | None = None) -> DataFrame:
    cond = partner_requests(auth) & F.coalesce(phrase_match("auth_type_code", "KYC-AUTH"), F.lit(False))
    if start is not None:
        cond = cond & (F.col("request_dtimes") >= start)
    if end is not None:
        cond = cond & (F.col("request_dtimes") <= end)
    return A.date_histogram(auth.where(cond), "request_dtimes", "day", "day")


def recent_kyc_trend(auth: DataFrame, now: dt.datetime | None = None, days: int = 90) -> DataFrame:
    """KYC requests per day in ``[start of (now - days) UTC day, now]``.

    Without ``now`` the report is taken as of the latest request time present.
    A ``now`` without a time zone is UTC.
    """
    if now is None:
        latest = auth.agg(F.max("request_dtimes")).first()[0]
        if latest is None:
            return kyc_trend(auth.where(F.lit(False)))
        now_col = F.lit(latest)
    else:
        now_col = utc_instant(now)
    start = F.date_trunc("day", now_col - F.make_interval(days=F.lit(days)))
    return kyc_trend(auth, start, now_col)


def top_partners(auth: DataFrame, n: int = 5) -> DataFrame:
    return A.terms_with_other(auth.where(partner_requests(auth)), "requested_entity_name", n)


def auth_type_labels(auth: DataFrame, width: int = 8) -> DataFrame:
    return (
        A.grouped_counts(auth, "auth_type_code")
        .select(
            F.col("value").alias("auth_type_code"),
            truncate_label("value", width).alias("label"),
            "count",
        )
    )


def auth_cumulative(auth: DataFrame) -> DataFrame:
    return A.cumulative_sum(A.dense_date_histogram(auth, I.EVENT_TIME, "day", "day"), "day")


# ------------------------------------------------------------------ pre-registration


def prereg_total(apps: DataFrame) -> DataFrame:
    return A.count_metrics(apps, {"count": None})


def prereg_weekly(apps: DataFrame) -> DataFrame:
    return A.date_histogram(apps, I.EVENT_TIME, "week", "week_start")


def prereg_cumulative(apps: DataFrame) -> DataFrame:
    return A.cumulative_sum(A.dense_date_histogram(apps, I.EVENT_TIME, "day", "day"), "day")


def prereg_status_trend(apps: DataFrame, n: int = 5) -> DataFrame:
    top = A.top_terms_per_period(apps, I.EVENT_TIME, "week", "status_code", n, "week_start")
    return top.select(
        "week_start",
        F.col("value").alias("status_code"),
        label_codes("value", PREREG_STATUS_LABELS, "Others").alias("label"),
        "count",
        F.col("rank").cast("int").alias("rank"),
    )


def application_status(apps: DataFrame) -> DataFrame:
    code = F.col("status_code")
    buckets = A.filter_buckets(
        apps, [("Complete", code.isin(*COMPLETE_STATUSES)), ("Incomplete", code.isin(*INCOMPLETE_STATUSES))]
    )
    return A.share_of_total(buckets)


def appointment_status(apps: DataFrame) -> DataFrame:
    code = F.col("status_code")
    buckets = A.filter_buckets(
        apps,
        [
            ("Booked", code == "Booked"),
            ("Expired", code == "Expired"),
            ("Cancelled", code == "Cancelled"),
            ("None", code.isin(*NO_APPOINTMENT_STATUSES)),
        ],
    )
    return A.share_of_total(buckets)


def prereg_status(apps: DataFrame, n: int = 10) -> DataFrame:
    terms = A.terms_with_other(apps, "status_code", n)
    labelled = terms.select(
        "value",
        F.when(F.col("is_other"), F.lit(None))
        .otherwise(label_codes("value", PREREG_STATUS_LABELS, "Others"))
        .alias("label"),
        "is_other",
        "count",
    )
    return A.share_of_total(labelled)


def document_types(docs: DataFrame, n: int = 10) -> DataFrame:
    return A.terms_with_other(docs, "doc_type_name", n)


def otp_logins(otp: DataFrame, n: int = 3) -> DataFrame:
    series = A.top_terms_trend(otp, "status_code", n, F.to_date("cr_dtimes"), with_other=True, name="day")
    return series.select(
        "day",
        F.col("value").alias("status_code"),
        "is_other",
        F.when(F.col("is_other"), F.lit("Other"))
        .otherwise(label_codes("value", OTP_STATUS_LABELS, "Others"))
        .alias("label"),
        "count",
    )


def top_centers(appts: DataFrame, n: int = 10) -> DataFrame:
    return A.terms_with_other(appts, "regcntr_name", n)


def center_bookings(appts: DataFrame, n: int = 10) -> DataFrame:
    series = A.top_terms_trend(appts, "regcntr_name", n, "appointment_date", with_other=False, name="day")
    return series.select(F.col("value").alias("regcntr_name"), "day", "count")


def prereg_auto_histogram(apps: DataFrame, max_buckets: int = 100) -> DataFrame:
    return A.auto_date_histogram(apps, I.EVENT_TIME, max_buckets)


def appointment_date_histogram(appts: DataFrame, width: int = 7) -> DataFrame:
    return A.numeric_histogram(appts, F.unix_date("appointment_date"), width, "bucket_start")


# ------------------------------------------------------------------ registration processing


def synced_total(lst: DataFrame) -> DataFrame:
    return A.count_metrics(lst, {"count": None})


def synced_weekly(lst: DataFrame) -> DataFrame:
    return A.dense_date_histogram(lst, I.EVENT_TIME, "week", "week_start")


def approved_process(lst: DataFrame, n: int = 5) -> DataFrame:
    rows = lst.where(keyword_in("client_status_code", "APPROVED"))
    return A.share_of_total(A.terms_with_other(rows, "process", n))


def client_status(lst: DataFrame, n: int = 5, with_other: bool = True) -> DataFrame:
    terms = A.share_of_total(A.terms_with_other(lst, "client_status_code", n))
    return terms if with_other else terms.where(~F.col("is_other"))


def stage_counts(reg: DataFrame) -> DataFrame:
    toks = F.regexp_extract_all(F.lower(F.col("latest_trn_type_code")), F.lit(r"[\p{L}\p{N}_]+"), 0)
    named: dict[str, Column | None] = {"total": None}
    for stage in REGISTRATION_STAGES:
        named[stage] = F.array_contains(toks, F.lit(stage))
    return A.count_metrics(reg, named)


def in_progress(reg: DataFrame, n: int = 5) -> DataFrame:
    rows = reg.select(*IN_PROGRESS_LEVELS[:-1], center_code("reg_id").alias("center_code"))
    return A.nested_top_terms(rows, list(IN_PROGRESS_LEVELS), n)


def enrolment_status(reg: DataFrame, n: int = 2) -> DataFrame:
    terms = A.terms_with_other(reg, "status_code", n)
    return terms.select(
        "value",
        F.when(F.col("is_other"), F.lit("Others")).otherwise(F.col("value")).alias("label"),
        "is_other",
        "count",
    )


def registration_types(reg: DataFrame, n: int = 5, key: str = "process") -> DataFrame:
    return A.terms_with_other(reg, key, n)


def packet_size(lst: DataFrame) -> DataFrame:
    mean = A.average_metric(lst, "packet_size", "mean_bytes")
    return mean.select("mean_bytes", format_bytes("mean_bytes").alias("display"))


def registration_daily(reg: DataFrame) -> DataFrame:
    return A.dense_date_histogram(reg, I.EVENT_TIME, "day", "day")


def issuance_cumulative(reg: DataFrame) -> DataFrame:
    rows = reg.where(issued_identities(reg))
    return A.cumulative_sum(A.dense_date_histogram(rows, I.EVENT_TIME, "day", "day"), "day")


def headline_counts(apps: DataFrame, reg: DataFrame, auth: DataFrame) -> DataFrame:
    """Three counts over three tables in one row (a union of one-row counts, then one pivot)."""
    pre = apps.agg(F.count(F.lit(1)).alias("n")).select(F.lit("pre_registrations").alias("m"), "n")
    ids = reg.agg(F.count_if(F.coalesce(issued_identities(reg), F.lit(False))).alias("n")).select(
        F.lit("ids_issued").alias("m"), "n"
    )
    req = auth.agg(
        F.count_if(partner_requests(auth) & F.coalesce(has_token("auth_type_code", "auth"), F.lit(False))).alias("n")
    ).select(F.lit("auth_requests").alias("m"), "n")
    both = pre.unionByName(ids).unionByName(req)
    return both.agg(
        *[F.max(F.when(F.col("m") == name, F.col("n"))).alias(name) for name in ("pre_registrations", "ids_issued", "auth_requests")]
    )


def view_activity(records: DataFrame, identities: DataFrame, start=None, end=None) -> DataFrame:
    """Rows per view and day of the view's own time, within ``[start, end]``.

    Authentication counts by creation, appointments by their date, all others
    by their last change. The views share one pass over the log: only their
    times are parsed. ``identities`` holds the surviving identity profiles.
    """
    targets = [*VIEWS, *CONSUMED_VIEWS, *(f"{v}_consumed" for v in CONSUMED_VIEWS)]
    rows = I.current_rows(
        records, "prereg.reg_appointment", targets, columns=["upd_dtimes", "cr_dtimes", "appointment_date"]
    )
    view = F.regexp_replace("target", "_consumed$", "")
    at = (
        F.when(view == "ida.auth_transaction", F.col("cr_dtimes"))
        .when(view == "prereg.reg_appointment", F.col("appointment_date").cast("timestamp"))
        .otherwise(F.coalesce("upd_dtimes", "cr_dtimes"))
    )
    times = rows.select(view.alias("view"), at.alias("at")).unionByName(
        identities.select(F.lit("idrepo.anonymous_profile").alias("view"), F.col(I.EVENT_TIME).alias("at"))
    )
    return times.where(in_range("at", start, end)).groupBy("view", F.to_date("at").alias("day")).agg(
        F.count(F.lit(1)).alias("count")
    )


# ------------------------------------------------------------------ jobs


def report_view_activity(spark: SparkSession, folder: str, start: dt.datetime | str | None = None,
                         end: dt.datetime | str | None = None) -> DataFrame:
    """Daily rows of every view within a time range, to spot stale or missing data."""
    I.use_utc(spark)
    profiles = read_table(spark, folder, "profile_changes")
    identities = PP.surviving_identity_rows(PP.identity_rows(profiles))
    return view_activity(read_table(spark, folder, "change_records").unionByName(profiles), identities, start, end)


def report_auth_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Headline authentication counts: all, demographic, OTP, biometric and KYC requests."""
    return auth_counts(I.ingest_auth_transaction(spark, folder, ["requested_entity_type", "auth_type_code"]))


def report_auth_status(spark: SparkSession, folder: str) -> DataFrame:
    """Five most frequent status codes of authentication requests, labelled."""
    return auth_status(I.ingest_auth_transaction(spark, folder, ["requested_entity_type", "auth_type_code", "status_code"]))


def report_auth_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily authentication requests without KYC and password-request traffic."""
    return auth_trend(I.ingest_auth_transaction(spark, folder, ["requested_entity_type", "auth_type_code", "request_dtimes"]))


def report_kyc_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily KYC requests from partners."""
    return kyc_trend(I.ingest_auth_transaction(spark, folder, ["requested_entity_type", "auth_type_code", "request_dtimes"]))


def report_recent_kyc_trend(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    """Daily KYC requests over the last ninety whole days before ``now``."""
    return recent_kyc_trend(I.ingest_auth_transaction(spark, folder, ["requested_entity_type", "auth_type_code", "request_dtimes"]), now)


def report_top_partners(spark: SparkSession, folder: str) -> DataFrame:
    """Five partners sending most requests, and everyone else."""
    return top_partners(I.ingest_auth_transaction(spark, folder, ["requested_entity_type", "requested_entity_name"]))


def report_auth_type_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Authentication type codes in use with their shortened display labels."""
    return auth_type_labels(I.ingest_auth_transaction(spark, folder, ["auth_type_code"]))


def report_auth_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    """Running total of authentication transactions per day of last change."""
    return auth_cumulative(I.ingest_auth_transaction(spark, folder, [I.EVENT_TIME]))


def report_prereg_total(spark: SparkSession, folder: str) -> DataFrame:
    """Pre-registration applications, live and consumed counted together."""
    return prereg_total(I.ingest_applicant_demographic(spark, folder, []))


def report_prereg_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Applications per week of last change."""
    return prereg_weekly(I.ingest_applicant_demographic(spark, folder, [I.EVENT_TIME]))


def report_prereg_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    """Running total of applications per day, gaps filled with zero."""
    return prereg_cumulative(I.ingest_applicant_demographic(spark, folder, [I.EVENT_TIME]))


def report_prereg_status_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Five most frequent application statuses per week, labelled."""
    return prereg_status_trend(I.ingest_applicant_demographic(spark, folder, [I.EVENT_TIME, "status_code"]))


def report_application_status(spark: SparkSession, folder: str) -> DataFrame:
    """Complete versus incomplete applications with shares."""
    return application_status(I.ingest_applicant_demographic(spark, folder, ["status_code"]))


def report_appointment_status(spark: SparkSession, folder: str) -> DataFrame:
    """Applications by appointment outcome with shares."""
    return appointment_status(I.ingest_applicant_demographic(spark, folder, ["status_code"]))


def report_prereg_status(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most frequent application statuses and the rest, labelled, with shares."""
    return prereg_status(I.ingest_applicant_demographic(spark, folder, ["status_code"]))


def report_document_types(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most uploaded document types and the rest."""
    return document_types(I.ingest_applicant_document(spark, folder, []))


def report_otp_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Daily OTP transactions of the three commonest statuses and the rest, zero-filled."""
    return otp_logins(I.ingest_otp_transaction(spark, folder, ["status_code", "cr_dtimes"]))


def report_top_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Ten centres with most appointments and the rest."""
    return top_centers(I.ingest_appointment(spark, folder, []))


def report_center_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Daily appointments of the ten busiest centres, zero-filled."""
    return center_bookings(I.ingest_appointment(spark, folder, ["appointment_date"]))


def report_prereg_auto_histogram(spark: SparkSession, folder: str, max_buckets: int = 100) -> DataFrame:
    """Applications over time, bucket width chosen from the time span."""
    return prereg_auto_histogram(I.ingest_applicant_demographic(spark, folder, [I.EVENT_TIME]), max_buckets)


def report_appointment_date_histogram(spark: SparkSession, folder: str, width: int = 7) -> DataFrame:
    """Appointments in equal-width buckets of appointment date (epoch days)."""
    return appointment_date_histogram(I.ingest_appointment(spark, folder, ["appointment_date"]), width)


def report_synced_total(spark: SparkSession, folder: str) -> DataFrame:
    """Packets synced by registration clients."""
    return synced_total(I.ingest_registration_list(spark, folder, []))


def report_synced_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Synced packets per week, inner gaps zero-filled."""
    return synced_weekly(I.ingest_registration_list(spark, folder, [I.EVENT_TIME]))


def report_approved_process(spark: SparkSession, folder: str) -> DataFrame:
    """Approved synced packets by registration process, top five and the rest."""
    return approved_process(I.ingest_registration_list(spark, folder, ["client_status_code", "process"]))


def report_client_status(spark: SparkSession, folder: str, with_other: bool = True) -> DataFrame:
    """Synced packets by client status, top five and the rest."""
    return client_status(I.ingest_registration_list(spark, folder, ["client_status_code"]), with_other=with_other)


def report_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations in total and by latest processing stage."""
    return stage_counts(I.ingest_registration(spark, folder, ["latest_trn_type_code"]))


def report_in_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Drill-down of registrations, top five per level."""
    return in_progress(I.ingest_registration(spark, folder, [*IN_PROGRESS_LEVELS[:-1]]))


def report_enrolment_status(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations by status: the two commonest and Others."""
    return enrolment_status(I.ingest_registration(spark, folder, ["status_code"]))


def report_registration_types(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations by process, top five and the rest."""
    return registration_types(I.ingest_registration(spark, folder, ["process"]))


def report_packet_size(spark: SparkSession, folder: str) -> DataFrame:
    """Average synced packet size, raw and as human-readable bytes."""
    return packet_size(I.ingest_registration_list(spark, folder, ["packet_size"]))


def report_registration_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations per day of last change, zero-filled."""
    return registration_daily(I.ingest_registration(spark, folder, [I.EVENT_TIME]))


def report_issuance_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    """Running total of identities issued per day."""
    return issuance_cumulative(I.ingest_registration(spark, folder, [I.EVENT_TIME, "status_code", "process"]))


def report_headline_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pre-registrations, identities issued and partner authentication requests."""
    return headline_counts(
        I.ingest_applicant_demographic(spark, folder, []),
        I.ingest_registration(spark, folder, ["status_code", "process"]),
        I.ingest_auth_transaction(spark, folder, ["requested_entity_type", "auth_type_code"]),
    )
