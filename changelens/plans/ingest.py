"""Table pipelines: change log -> typed current-state table.

Each pipeline filters the change log to its topics (pushed into the parquet
scan), decodes the envelopes once against the table's declared row type,
keeps the deciding record per key and drops deleted keys.  Output columns:
the row's own columns (typed), then

* ``target``        - ``schema.table`` the row belongs to (live or ``_consumed``);
* ``source_ts_ms``, ``source_table``, ``source_lsn`` - commit metadata;
* ``timestamp_gen`` - event time: first of ``upd_dtimes``, ``cr_dtimes``
  (``log_dtimes``, ``action_dtimes`` for the audit log);
* ``_key``, ``_partition``, ``_offset`` - where the deciding record sits.

The only shuffle in a plain pipeline is the per-key aggregation.  Enriched
pipelines add lookups on small dimension tables (see ``operators.lookups``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.functions.times import select_timestamp
from changelens.operators.lookups import lookup, lookup_with_defaults
from changelens.operators.state import current_changes, typed_columns
from changelens.schemas import TABLES
from changelens.session import use_utc
from changelens.sources.changelog import DEFAULT_PREFIX, decode, read_table, topic_of

EVENT_TIME = "timestamp_gen"
# Language of lookups when a row names none, and of display names.
PREFERRED_LANGUAGE = "eng"
DEFAULT_TIME_ORDER = ("upd_dtimes", "cr_dtimes")


def current_rows(
    records: DataFrame,
    table: str,
    targets: Sequence[str] | None = None,
    prefix: str = DEFAULT_PREFIX,
    time_order: Sequence[str] = DEFAULT_TIME_ORDER,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Typed current rows of ``table`` (and of the other ``targets`` sharing its row type).

    With ``columns`` only those are parsed, sent through the shuffle and
    returned, besides ``target``; ``timestamp_gen`` brings the times it needs.
    """
    spec = TABLES[table]
    if columns is not None:
        wanted = {*columns, *(time_order if EVENT_TIME in columns else ())}
        spec = replace(spec, columns=tuple(c for c in spec.columns if c[0] in wanted))
    names = list(targets) if targets else [table]
    topics = {topic_of(n, prefix): n for n in names}
    recs = records.where(F.col("topic").isin(list(topics)))
    decoded = decode(recs, spec)
    target = F.regexp_replace(F.col("topic"), f"^{prefix}\\.", "") if prefix else F.col("topic")
    if columns is not None:
        live = current_changes(decoded, carry=["after"] if spec.columns else []).where(~F.col("deleted"))
        rows = live.select(*typed_columns(spec), target.alias("target"))
        return rows.withColumn(EVENT_TIME, select_timestamp(rows, list(time_order))) if EVENT_TIME in columns else rows
    latest = current_changes(
        decoded,
        carry=["partition", "offset", "is_tombstone", "op", "source_ts_ms", "source_table", "source_lsn", "after"],
    )
    live = latest.where(~F.col("deleted"))
    rows = live.select(
        *typed_columns(spec),
        target.alias("target"),
        "source_ts_ms",
        "source_table",
        "source_lsn",
        F.col("key").alias("_key"),
        F.col("partition").alias("_partition"),
        F.col("offset").alias("_offset"),
    )
    return rows.withColumn(EVENT_TIME, select_timestamp(rows, list(time_order)))


def _records(spark: SparkSession, folder: str, name: str = "change_records") -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, name)


# ---------------------------------------------------------------- dimensions


def pipeline_doc_type(master: DataFrame) -> DataFrame:
    """Document-type dimension ``(code, lang_code) -> name``."""
    return current_rows(master, "master.doc_type")


def pipeline_registration_center(master: DataFrame) -> DataFrame:
    """Registration-centre dimension, one row per ``(id, lang_code)``; opening hours as ``HH:mm:ss``."""
    return current_rows(master, "master.registration_center")


def ingest_doc_type(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline_doc_type(_records(spark, folder, "master_changes"))


def ingest_registration_center(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline_registration_center(_records(spark, folder, "master_changes"))


# ---------------------------------------------------------------- facts


def pipeline_audit_log(changes: DataFrame) -> DataFrame:
    """Audit log; event time prefers ``log_dtimes`` over ``action_dtimes``."""
    return current_rows(changes, "audit.app_audit_log", time_order=("log_dtimes", "action_dtimes"))


def pipeline_applicant_demographic(changes: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Pre-registration applications, live and consumed targets together."""
    return current_rows(
        changes,
        "prereg.applicant_demographic",
        ["prereg.applicant_demographic", "prereg.applicant_demographic_consumed"],
        columns=columns,
    )


def pipeline_applicant_document(changes: DataFrame, doc_types: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Uploaded documents (live and consumed) with ``doc_type_name`` looked up.

    Lookup key ``(doc_typ_code, lang_code)``; a null language defaults to
    ``eng``; a miss gives null.
    """
    docs = current_rows(
        changes,
        "prereg.applicant_document",
        ["prereg.applicant_document", "prereg.applicant_document_consumed"],
        columns=columns if columns is None else [*columns, "doc_typ_code", "lang_code"],
    )
    return lookup_with_defaults(
        docs,
        doc_types,
        on=[("doc_typ_code", "code", None), ("lang_code", "lang_code", PREFERRED_LANGUAGE)],
        outputs={"name": "doc_type_name"},
    )


def centre_name_lookup(df: DataFrame, centers: DataFrame) -> DataFrame:
    """``regcntr_name`` by centre id alone.

    Centres have one row per language, so one name is chosen per centre: the
    ``eng`` row's, else the smallest name of another language.  The row count
    never changes.
    """
    return lookup(
        df,
        centers,
        on=[("regcntr_id", "id")],
        outputs={"name": "regcntr_name"},
        prefer=F.coalesce(F.col("lang_code") != F.lit(PREFERRED_LANGUAGE), F.lit(True)),
    )


def pipeline_appointment(changes: DataFrame, centers: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Appointments (live and consumed) with ``regcntr_name`` looked up by centre id."""
    appts = current_rows(
        changes,
        "prereg.reg_appointment",
        ["prereg.reg_appointment", "prereg.reg_appointment_consumed"],
        columns=columns if columns is None else [*columns, "regcntr_id"],
    )
    return centre_name_lookup(appts, centers)


def pipeline_available_slot(changes: DataFrame, centers: DataFrame) -> DataFrame:
    """Available booking slots with ``regcntr_name`` looked up as for appointments."""
    slots = current_rows(changes, "prereg.reg_available_slot")
    return centre_name_lookup(slots, centers)


def pipeline_otp_transaction(changes: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    return current_rows(changes, "prereg.otp_transaction", columns=columns)


def pipeline_auth_transaction(changes: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    return current_rows(changes, "ida.auth_transaction", columns=columns)


def pipeline_registration(changes: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    return current_rows(changes, "regprc.registration", columns=columns)


def pipeline_registration_list(changes: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    return current_rows(changes, "regprc.registration_list", columns=columns)


def pipeline_channel_info(profiles: DataFrame) -> DataFrame:
    return current_rows(profiles, "idrepo.channel_info")


# ---------------------------------------------------------------- jobs over a folder of tables


def ingest_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Current audit-log rows."""
    return pipeline_audit_log(_records(spark, folder))


def ingest_applicant_demographic(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Current pre-registration applications (live and consumed)."""
    return pipeline_applicant_demographic(_records(spark, folder), columns)


def ingest_applicant_document(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Current documents with their type names."""
    return pipeline_applicant_document(_records(spark, folder), ingest_doc_type(spark, folder), columns)


def ingest_appointment(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Current appointments with their centre names."""
    return pipeline_appointment(_records(spark, folder), ingest_registration_center(spark, folder), columns)


def ingest_available_slot(spark: SparkSession, folder: str) -> DataFrame:
    """Current booking slots with their centre names."""
    return pipeline_available_slot(_records(spark, folder), ingest_registration_center(spark, folder))


def ingest_otp_transaction(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    return pipeline_otp_transaction(_records(spark, folder), columns)


def ingest_auth_transaction(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    return pipeline_auth_transaction(_records(spark, folder), columns)


def ingest_registration(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    return pipeline_registration(_records(spark, folder), columns)


def ingest_registration_list(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    return pipeline_registration_list(_records(spark, folder), columns)


def ingest_channel_info(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline_channel_info(_records(spark, folder, "profile_changes"))
