"""Record-level jobs: decoding, quarantine, deciding records, snapshots, search actions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelens.functions.times import micros_to_timestamp
from changelens.operators.lookups import lookup_as_of, validity_intervals
from changelens.operators.state import apply_changes, current_changes, typed_columns
from changelens.plans import ingest as I
from changelens.schemas import TABLES
from changelens.session import fresh_folder, use_utc
from changelens.sources.changelog import (
    DEFAULT_PREFIX,
    decode,
    extract_key,
    key_payload_json,
    read_table,
    topic_of,
)
from changelens.sources.sinks import write_bulk_actions, write_table

RECORD_TABLES = ("change_records", "master_changes", "profile_changes")


def decoded_records(records: DataFrame) -> DataFrame:
    """One row per distinct valid record: operation, qualified table, commit time, log position."""
    dec = decode(records).where("valid")
    return dec.dropDuplicates(["topic", "partition", "offset"]).select(
        "topic",
        "partition",
        "offset",
        "op",
        "qualified_table",
        "source_ts_ms",
        "source_lsn",
        "is_tombstone",
        key_payload_json("key").alias("key_json"),
    )


def invalid_records(records: DataFrame) -> DataFrame:
    """Records that are neither tombstones nor valid envelopes, once each, with a reason."""
    dec = decode(records, keep_value=True).where(~F.col("valid"))
    return dec.dropDuplicates(["topic", "partition", "offset"]).select(
        "topic", "partition", "offset", "value", "reason"
    )


def _row_text(*members: str) -> T.StructType:
    return T.StructType([T.StructField(m, T.StringType()) for m in members])


def profile_faults(profile: Column, path: str) -> dict[str, Column]:
    """Broken rules of one profile inside a parsed document; a missing profile breaks none."""
    year = F.try_variant_get(profile, f"{path}.yearOfBirth", "variant")
    digits = F.try_variant_get(year, "$", "string").rlike(r"\A[+-]?[0-9]+\z")
    captures = F.try_variant_get(profile, f"{path}.biometricInfo", "array<variant>")
    return {
        "birth_year": (F.schema_of_variant(year) == "STRING") & ~digits,
        "process_name": F.try_variant_get(profile, f"{path}.processName", "string") == "",
        "capture_type": F.exists(captures, lambda c: F.try_variant_get(c, "$.type", "string").isNull()),
    }


def broken_rules(records: DataFrame) -> DataFrame:
    """Records whose row lacks what ingestion relies on, one row per broken rule.

    ``event_time``: no time to file the row under. ``profile``: text that is no
    JSON object, even without one surplus closing brace. ``birth_year``,
    ``process_name`` and ``capture_type`` look into enrolment profiles and into
    both profiles of an identity pair.
    """
    row = _row_text("upd_dtimes", "cr_dtimes", "log_dtimes", "action_dtimes", "profile")
    rows = decode(records, row_type=row).where(F.col("valid") & F.col("after").isNotNull())
    topic = F.col("topic")
    times = F.when(topic.endswith("app_audit_log"), F.coalesce("after.log_dtimes", "after.action_dtimes")).otherwise(
        F.coalesce("after.upd_dtimes", "after.cr_dtimes")
    )
    single, old, new = (profile_faults(F.col("_doc"), p) for p in ("$[0]", "$[0].oldProfile", "$[0].newProfile"))
    false = F.lit(False)
    faults = {"event_time": F.col("_timeless"), "profile": F.col("_unreadable")} | {
        rule: F.when(topic.endswith("idrepo.anonymous_profile"), F.coalesce(old[rule], false) | F.coalesce(new[rule], false))
        .otherwise(single[rule])
        for rule in single
    }
    has_profile = topic.endswith("anonymous_profile") & F.col("after.profile").isNotNull()
    # Inside brackets the parser reads the text to its end.
    wrapped = [F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))) for text in (
        F.col("after.profile"), F.regexp_replace("after.profile", r"\}\s*\z", ""))]
    # Parsed once, behind a one-element generator as in :func:`decode`.
    parsed = rows.select(
        "topic", "partition", "offset",
        times.isNull().alias("_timeless"),
        has_profile.alias("_has_profile"),
        F.explode(F.array(F.when(has_profile, F.coalesce(*wrapped)))).alias("_parsed"),
    )
    is_object = F.schema_of_variant(F.try_variant_get("_parsed", "$[0]", "variant")).startswith("OBJECT")
    is_object = F.coalesce(is_object & F.try_variant_get("_parsed", "$[1]", "variant").isNull(), false)
    checked = parsed.select(
        "topic", "partition", "offset", "_timeless",
        (F.col("_has_profile") & ~is_object).alias("_unreadable"),
        F.when(is_object, F.col("_parsed")).alias("_doc"),
    )
    broken = F.array_compact(F.array(*[F.when(fault, F.lit(rule)) for rule, fault in faults.items()]))
    return checked.select("topic", "partition", "offset", F.explode(broken).alias("rule")).distinct()


def deciding_records(records: DataFrame) -> DataFrame:
    """Per ``(topic, key)``: the valid record with the greatest offset and whether it deletes."""
    latest = current_changes(decode(records), carry=["offset", "is_tombstone", "op"])
    return latest.select("topic", "key", "offset", "op", "deleted")


def registration_state(snapshot: DataFrame, records: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Registration rows: the table snapshot with the change log applied on top.

    A key's greatest-offset valid change decides: a tombstone or delete
    removes the row, anything else replaces the whole row (nulls included).
    Keys without changes keep their snapshot row.
    """
    spec = TABLES["regprc.registration"]
    cols = snapshot.columns
    recs = records.where(F.col("topic") == topic_of(spec.name, prefix))
    latest = current_changes(decode(recs, spec), carry=["offset", "is_tombstone", "op", "after"])
    typed = latest.select(
        F.coalesce(F.col("after.id"), extract_key("key", "id")).alias("_id"),
        "offset",
        "deleted",
        *typed_columns(spec),
    )
    changes = typed.select(
        *[F.col("_id").alias("id") if c == "id" else F.col(c).cast(snapshot.schema[c].dataType) for c in cols],
        "offset",
        "deleted",
    )
    return apply_changes(snapshot, changes, ["id"], "offset").select(*cols)


def snapshot_changes(rows: DataFrame, table: str = "regprc.registration", key: str = "id",
                     prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Existing table rows as initial change events (op ``r``).

    ``after_json`` holds every column: text as text, booleans and integers as
    such, timestamps as epoch microseconds, nulls as null.
    """
    fields = []
    for f in rows.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_micros(c.cast("timestamp"))
        elif isinstance(f.dataType, T.DateType):
            c = F.unix_date(c)
        fields.append(c.alias(f.name))
    return rows.select(
        F.lit(topic_of(table, prefix)).alias("topic"),
        F.col(key).cast("string").alias("key_id"),
        F.lit("r").alias("op"),
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("after_json"),
    )


def slot_actions(records: DataFrame, index_prefix: str = DEFAULT_PREFIX, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Index or delete action per booking-slot key, from the key's deciding record.

    ``doc_id`` joins the key columns as ``name-value`` pairs with ``_``, each
    value as sent in the key (epoch days, microseconds). The row keeps all its
    members, also those of columns added later.
    """
    spec = TABLES["prereg.reg_available_slot"]
    recs = records.where(F.col("topic") == topic_of(spec.name, prefix))
    rows = decode(recs, row_type=T.VariantType()).withColumn("row_json", F.to_json("after"))
    latest = current_changes(rows, carry=["offset", "is_tombstone", "op", "row_json"])
    doc_id = F.concat_ws(
        "_", *[F.concat(F.lit(f"{k}-"), extract_key("key", k)) for k in spec.key]
    )
    return latest.select(
        F.when(F.col("deleted"), F.lit("delete")).otherwise(F.lit("index")).alias("action"),
        F.lit(f"{index_prefix}.{spec.name}").alias("index_name"),
        doc_id.alias("doc_id"),
        F.when(~F.col("deleted"), F.col("row_json")).alias("source_json"),
    )


# Event-time candidates of the audit log, in priority order.
AUDIT_TIME_FIELDS = ("log_dtimes", "action_dtimes")


def audit_event_times(records: DataFrame, fields=AUDIT_TIME_FIELDS, fallback: str = "none",
                      prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Event time of each current audit row from the first candidate member present.

    The row is read as a map, so a member present with a null value is told
    apart from a missing one.
    """
    spec = TABLES["audit.app_audit_log"]
    recs = records.where(F.col("topic") == topic_of(spec.name, prefix))
    dec = decode(recs, row_type=T.MapType(T.StringType(), T.StringType()))
    latest = current_changes(dec, carry=["offset", "is_tombstone", "op", "after"])
    live = latest.where(~F.col("deleted"))
    m = F.col("after")
    value = F.lit(None).cast("string")
    used = F.lit(fallback)
    for f in reversed(fields):
        present = F.coalesce(F.array_contains(F.map_keys(m), F.lit(f)), F.lit(False))
        value = F.when(present, F.element_at(m, F.lit(f))).otherwise(value)
        used = F.when(present, F.lit(f)).otherwise(used)
    return live.select(
        F.element_at(m, F.lit("log_id")).alias("log_id"),
        micros_to_timestamp(value.cast("bigint")).alias("event_time"),
        used.alias("used_field"),
    )


def centre_name_history(master: DataFrame, language: str = "eng", prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Validity intervals of each centre's name in one language.

    Every valid create, update, read or delete of a ``(id, language)`` centre
    row takes effect at its commit time; a delete makes the centre absent.
    Tombstones carry no commit time and follow their delete event, so they add
    nothing.
    """
    spec = TABLES["master.registration_center"]
    recs = master.where(F.col("topic") == topic_of(spec.name, prefix))
    dec = decode(recs, spec).where(F.col("valid") & ~F.col("is_tombstone"))
    changes = dec.where(extract_key("key", "lang_code") == F.lit(language)).select(
        extract_key("key", "id").alias("centre"),
        F.col("source_ts_ms").alias("t"),
        F.col("offset"),
        F.col("after.name").alias("name"),
        (F.col("op") == "d").alias("gone"),
    )
    # A redelivered record repeats its offset; keep one copy.
    changes = changes.dropDuplicates(["centre", "offset"])
    return validity_intervals(changes, "centre", "t", "offset", "name", "gone")


def appointments_with_centre_as_of(appts: DataFrame, history: DataFrame) -> DataFrame:
    named = lookup_as_of(appts, history, "regcntr_id", "source_ts_ms", "regcntr_name_as_of")
    return named.select(
        F.col("source_table"), F.col("id"), F.col("regcntr_id"), F.col("regcntr_name_as_of")
    )


# ------------------------------------------------------------------ jobs


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, name)


def _all_records(spark: SparkSession, folder: str) -> DataFrame:
    first, *rest = [_read(spark, folder, name) for name in RECORD_TABLES]
    for other in rest:
        first = first.unionByName(other)
    return first


def decode_change_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct valid change record decoded: op, table, commit time, log position."""
    return decoded_records(_read(spark, folder, "change_records"))


def validate_change_records(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Quarantine invalid records of all three record tables into their own table."""
    target = output or fresh_folder(spark, "quarantine")
    write_table(invalid_records(_all_records(spark, folder)), target)
    return spark.read.parquet(target)


def validate_source_rows(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Quarantine change records whose row breaks a rule that ingestion relies on, naming each rule."""
    target = output or fresh_folder(spark, "broken_rules")
    write_table(broken_rules(_all_records(spark, folder)), target)
    return spark.read.parquet(target)


def latest_change_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The record deciding each source row key's state, and whether it is deleted."""
    return deciding_records(_read(spark, folder, "change_records"))


def bootstrap_registration_state(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Registration state from the table snapshot plus the change log, written as a new version."""
    state = registration_state(_read(spark, folder, "registration_rows"), _read(spark, folder, "change_records"))
    target = output or fresh_folder(spark, "registration_state")
    write_table(state, target)
    return spark.read.parquet(target)


def snapshot_registration_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The registration snapshot as initial change events."""
    return snapshot_changes(_read(spark, folder, "registration_rows"))


def bulk_index_actions(spark: SparkSession, folder: str, output: str | None = None,
                       index_prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Search-store actions for booking slots, also written as newline-delimited text."""
    actions = slot_actions(_read(spark, folder, "change_records"), index_prefix)
    target = output or fresh_folder(spark, "bulk_actions")
    write_bulk_actions(actions, target)
    return actions


def audit_first_present_time(spark: SparkSession, folder: str) -> DataFrame:
    """Event time of each current audit row from the first present time member."""
    return audit_event_times(_read(spark, folder, "change_records"))


def appointments_center_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Appointment centre names as the centre dimension stood at each change's commit."""
    appts = I.pipeline_appointment(_read(spark, folder, "change_records"), I.ingest_registration_center(spark, folder))
    return appointments_with_centre_as_of(appts, centre_name_history(_read(spark, folder, "master_changes")))
