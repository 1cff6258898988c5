"""Ranked reports for any time range, worked out anew for each month, week or day.

Each source table is read once, however many reports it serves: a row brings
its time and, for every report, the values under which it counts. All reports
and periods are then ranked together.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.functions import profiles as P
from changelens.functions.text import keyword_in
from changelens.functions.times import in_range
from changelens.operators import aggregates as A
from changelens.operators.lookups import lookup_array
from changelens.plans import ingest as I
from changelens.plans import profiles as PP
from changelens.plans import reports as R
from changelens.sources.changelog import read_table

# How many values each report ranks before the rest is summed up.
TOP = {
    "report_top_partners": 5,
    "report_document_types": 10,
    "report_top_centers": 10,
    "report_prereg_status": 10,
    "report_approved_process": 5,
    "report_client_status": 5,
    "report_enrolment_status": 2,
    "report_registration_types": 5,
    "report_profile_types": 14,
    "report_profile_gender": 5,
    "report_profile_documents": 5,
    "report_profile_channels": 5,
}


def entries(rows: DataFrame, at: str | Column, values: dict[str, str | Column]) -> DataFrame:
    """``report, at, values`` for each row and report; a single value counts as a list of one."""
    column = lambda c: F.col(c) if isinstance(c, str) else c
    kinds = rows.select(*[column(v).alias(name) for name, v in values.items()]).schema
    listed = [
        F.struct(F.lit(name).alias("report"), (column(v) if kinds[name].dataType.typeName() == "array" else F.array(column(v))).alias("values"))
        for name, v in values.items()
    ]
    return rows.select(column(at).cast("timestamp").alias("at"), F.explode(F.array(*listed)).alias("e")).select("e.report", "at", "e.values")


def identity_entries(rows: DataFrame, doc_types: DataFrame) -> DataFrame:
    """Entries of surviving identity profiles, documents by their names."""
    new = F.col("pair.newProfile")
    slim = rows.select(
        "_key", "lang_code", I.EVENT_TIME,
        F.col("pair.processName").alias("process"),
        new["gender"].alias("gender"),
        F.when(new.isNotNull(), P.channel_group(new["channel"])).alias("channels"),
        F.coalesce(new["documents"], F.col("pair.oldProfile.documents")).alias("documents"),
    )
    named = lookup_array(
        slim, doc_types, ["_key"], "documents", "code", ("name", "names"),
        extra_on=[("lang_code", "lang_code", I.PREFERRED_LANGUAGE)],
    )
    return entries(named, I.EVENT_TIME, {
        "report_profile_types": "process", "report_profile_gender": "gender",
        "report_profile_documents": "names", "report_profile_channels": "channels",
    })


def ranked_by_period(
    rows: DataFrame, start: dt.datetime | str | None = None, end: dt.datetime | str | None = None, period: str = "month",
) -> DataFrame:
    """Top values and the rest for each report and period, from ``report, at, values``.

    Only rows within ``[start, end]`` count. A period is named by its first
    day, also where the range starts later. Rows without a time count nowhere.
    """
    inside = rows.where(in_range("at", start, end)).select("report", A.period_of("at", period).alias("period_start"), "values")
    # Joins on the period leave out nulls. Left out here too, all steps share one pass over the rows.
    inside = inside.where(F.col("period_start").isNotNull())
    size = F.create_map(*[F.lit(x) for pair in TOP.items() for x in pair])[F.col("report")]
    ranked = A.terms_per_group(inside, ["period_start", "report"], "values", size)
    return ranked.select("period_start", "report", A.VALUE, A.IS_OTHER, A.COUNT)


def reports_by_period(
    spark: SparkSession, folder: str, start: dt.datetime | str | None = None, end: dt.datetime | str | None = None,
    period: str = "month",
) -> DataFrame:
    """The ranked reports as a monthly, weekly or daily pack, for a time range if given."""
    I.use_utc(spark)
    auth = I.ingest_auth_transaction(spark, folder, ["requested_entity_type", "requested_entity_name", "cr_dtimes"])
    synced = I.ingest_registration_list(spark, folder, [I.EVENT_TIME, "client_status_code", "process"])
    identities = PP.surviving_identity_rows(PP.identity_rows(read_table(spark, folder, "profile_changes")))
    parts = [
        entries(auth.where(R.partner_requests(auth)), "cr_dtimes", {"report_top_partners": "requested_entity_name"}),
        entries(I.ingest_applicant_document(spark, folder, [I.EVENT_TIME]), I.EVENT_TIME, {"report_document_types": "doc_type_name"}),
        entries(I.ingest_appointment(spark, folder, ["appointment_date"]), "appointment_date", {"report_top_centers": "regcntr_name"}),
        entries(I.ingest_applicant_demographic(spark, folder, [I.EVENT_TIME, "status_code"]), I.EVENT_TIME, {"report_prereg_status": "status_code"}),
        entries(synced, I.EVENT_TIME, {
            "report_approved_process": F.when(keyword_in("client_status_code", "APPROVED"), F.col("process")),
            "report_client_status": "client_status_code",
        }),
        entries(I.ingest_registration(spark, folder, [I.EVENT_TIME, "status_code", "process"]), I.EVENT_TIME, {
            "report_enrolment_status": "status_code", "report_registration_types": "process",
        }),
        identity_entries(identities, I.ingest_doc_type(spark, folder)),
    ]
    return ranked_by_period(reduce(DataFrame.unionByName, parts), start, end, period)
