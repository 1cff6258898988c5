"""Jobs on the course of changes: versions of rows, delays, stage times, journeys, capacity."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelens.operators.state import current_changes, typed_columns
from changelens.operators.timeline import values_at_ranks, with_neighbour
from changelens.plans import ingest as I
from changelens.schemas import TABLES
from changelens.session import use_utc
from changelens.sources.changelog import decode, include_tables, read_table
from changelens.sources.sinks import worked_out_once

POSITION = ("topic", "partition", "offset")


# ------------------------------------------------------------------ versions of source rows


def row_versions(records: DataFrame) -> DataFrame:
    """Validity periods ``[valid_from, valid_to)`` of every source row, by commit time.

    A change starts a version and ends the one before it; a delete only ends
    one. Versions without duration are left out. This also removes redelivered
    records: a copy sorts next to its original, which then ends as it starts.
    """
    dec = decode(records, row_type=T.VariantType())
    changes = dec.where(F.col("valid") & F.col("source_ts_ms").isNotNull()).select(
        "topic",
        "key",
        F.col("source_ts_ms").alias("valid_from"),
        F.col("source_lsn").alias("_lsn"),
        F.col("offset").alias("_offset"),
        F.col("op").alias("_op"),
        F.to_json("after").alias("row_json"),
    )
    ended = with_neighbour(
        changes, ["topic", "key"], ["valid_from", "_lsn", "_offset"],
        F.date_trunc("hour", "valid_from"), "valid_from", "valid_to",
    )
    lasting = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))
    return ended.where((F.col("_op") != "d") & lasting).select("topic", "key", "valid_from", "valid_to", "row_json")


# ------------------------------------------------------------------ delays of the capture


def capture_delays(records: DataFrame) -> DataFrame:
    """Milliseconds from commit to bus per topic and commit day: median, 95th percentile, maximum."""
    dec = decode(records).where(F.col("valid") & F.col("source_ts_ms").isNotNull())
    delays = dec.dropDuplicates(POSITION).select(
        "topic",
        F.to_date("source_ts_ms").alias("day"),
        (F.unix_millis("timestamp") - F.unix_millis("source_ts_ms")).alias("delay"),
    )
    found = values_at_ranks(
        delays,
        ["topic", "day"],
        "delay",
        {
            "median_ms": lambda n: F.ceil(n * 50 / 100),
            "p95_ms": lambda n: F.ceil(n * 95 / 100),
            "max_ms": lambda n: n,
        },
    )
    return found.withColumnRenamed("rows", "changes")


# ------------------------------------------------------------------ registration stages


def registration_steps(records: DataFrame) -> DataFrame:
    """Decoded changes of registrations with what tells their stage."""
    table = _with_columns("regprc.registration", "id", "latest_trn_dtimes", "latest_trn_type_code")
    dec = decode(include_tables(records, [table.name]), table).where("valid")
    return dec.select("topic", "key", "offset", "is_tombstone", "op", "valid", "after")


def stage_visits(records: DataFrame) -> DataFrame:
    """Each stay of a registration in one stage: ``id, stage, at, left_at`` (null while it lasts)."""
    dec = registration_steps(records)
    steps = dec.select(
        F.col("after.id").alias("id"),
        F.timestamp_micros("after.latest_trn_dtimes").alias("at"),
        F.col("after.latest_trn_type_code").alias("stage"),
    ).dropna().distinct()
    day = F.to_date("at")
    steps = with_neighbour(steps, ["id"], ["at", "stage"], day, "stage", "_from", following=False)
    entries = steps.where(~F.col("stage").eqNullSafe(F.col("_from"))).drop("_from")
    return with_neighbour(entries, ["id"], ["at", "stage"], day, "at", "left_at")


def stage_times(records: DataFrame) -> DataFrame:
    """Per stage: finished and waiting visits, and how long the finished ones took.

    The changes are decoded into the shared work folder, as several steps read them.
    """
    records = worked_out_once(registration_steps(records), "registration-steps")
    visits = stage_visits(records).withColumn("_took", F.unix_micros("left_at") - F.unix_micros("at"))
    current = I.pipeline_registration(records, ["id"]).select("id", F.lit(True).alias("_current")).distinct()
    counts = visits.join(current, "id", "left").groupBy("stage").agg(
        F.count("left_at").alias("finished"),
        F.count_if(F.col("left_at").isNull() & F.col("_current")).alias("waiting"),
        (F.sum("_took") / F.count("_took") / 1e6).alias("mean_seconds"),
        (F.max("_took") / 1e6).alias("max_seconds"),
    )
    middle = values_at_ranks(
        visits, ["stage"], "_took", {"_low": lambda n: F.ceil(n / 2), "_high": lambda n: F.floor(n / 2) + 1}
    ).select("stage", ((F.col("_low") + F.col("_high")) / 2e6).alias("median_seconds"))
    return counts.join(middle, "stage", "left").select(
        "stage", "finished", "waiting", "mean_seconds", "median_seconds", "max_seconds"
    )


# ------------------------------------------------------------------ applications and centres


def _with_columns(table: str, *columns: str):
    spec = TABLES[table]
    return replace(spec, columns=tuple(c for c in spec.columns if c[0] in columns))


def deciding_appointments(changes: DataFrame) -> DataFrame:
    """The appointment booked last for each application, live or consumed.

    Booking times compare in microseconds, before they are cut to milliseconds.
    """
    table = _with_columns(
        "prereg.reg_appointment", "id", "regcntr_id", "prereg_id", "booking_dtimes", "appointment_date"
    )
    records = include_tables(changes, [table.name, f"{table.name}_consumed"])
    live = current_changes(decode(records, table), carry=["after"]).where(~F.col("deleted"))
    booked = live.select(
        *typed_columns(table),
        F.struct("after.booking_dtimes", "after.id", F.col("topic").endswith("_consumed").alias("consumed")).alias("_order"),
    )
    chosen = F.struct("regcntr_id", "appointment_date", F.col("booking_dtimes").alias("booked_at"))
    return booked.groupBy("prereg_id").agg(F.max_by(chosen, "_order").alias("_a")).select("prereg_id", "_a.*")


def journeys(changes: DataFrame) -> DataFrame:
    """Applications with the number and types of their documents and their latest appointment."""
    apps = I.pipeline_applicant_demographic(changes, ["prereg_id", "status_code", "cr_dtimes"])
    docs = I.current_rows(
        changes,
        "prereg.applicant_document",
        ["prereg.applicant_document", "prereg.applicant_document_consumed"],
        columns=["id", "prereg_id", "doc_typ_code"],
    )
    held = docs.groupBy("prereg_id").agg(
        F.count_distinct("id").alias("documents"), F.array_sort(F.collect_set("doc_typ_code")).alias("document_types")
    )
    joined = apps.join(held, "prereg_id", "left").join(deciding_appointments(changes), "prereg_id", "left")
    return joined.select(
        F.substring_index("target", ".", -1).alias("source_table"),
        "prereg_id",
        "status_code",
        F.col("cr_dtimes").alias("applied_at"),
        F.coalesce("documents", F.lit(0)).alias("documents"),
        F.coalesce("document_types", F.array().cast("array<string>")).alias("document_types"),
        "regcntr_id",
        "appointment_date",
        "booked_at",
    )


def slot_utilisation(changes: DataFrame, centers: DataFrame) -> DataFrame:
    """Booked appointments against kiosks still free, per centre and day with either."""
    booked = I.current_rows(
        changes,
        "prereg.reg_appointment",
        ["prereg.reg_appointment", "prereg.reg_appointment_consumed"],
        columns=["regcntr_id", "appointment_date"],
    ).select("regcntr_id", F.col("appointment_date").alias("day"), F.lit(1).alias("booked"), F.lit(0).alias("free"))
    slots = I.current_rows(
        changes, "prereg.reg_available_slot", columns=["regcntr_id", "availability_date", "available_kiosks"]
    ).select(
        "regcntr_id",
        F.col("availability_date").alias("day"),
        F.lit(0).alias("booked"),
        F.coalesce("available_kiosks", F.lit(0)).alias("free"),
    )
    days = (
        booked.unionByName(slots)
        .dropna(subset=["regcntr_id", "day"])
        .groupBy("regcntr_id", "day")
        .agg(F.sum("booked").alias("booked"), F.sum("free").alias("free"))
    )
    share = F.try_divide(F.col("booked").cast("double"), F.col("booked") + F.col("free"))
    return I.centre_name_lookup(days, centers).select(
        "regcntr_id", "day", "regcntr_name", "booked", "free", share.alias("utilisation")
    )


# ------------------------------------------------------------------ jobs


def _read(spark: SparkSession, folder: str, *names: str) -> DataFrame:
    use_utc(spark)
    first, *rest = [read_table(spark, folder, name) for name in names]
    for other in rest:
        first = first.unionByName(other)
    return first


def row_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every source row with its validity period, for reports as of a past date."""
    return row_versions(_read(spark, folder, "change_records", "master_changes"))


def capture_delay(spark: SparkSession, folder: str) -> DataFrame:
    """How late changes reach the bus after their commit, per source table and day."""
    return capture_delays(_read(spark, folder, "change_records", "master_changes", "profile_changes"))


def registration_stage_times(spark: SparkSession, folder: str) -> DataFrame:
    """How long registrations stay in each processing stage, and how many are there now."""
    return stage_times(_read(spark, folder, "change_records"))


def application_journey(spark: SparkSession, folder: str) -> DataFrame:
    """One row per pre-registration application with its documents and appointment."""
    return journeys(_read(spark, folder, "change_records"))


def center_slot_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """Booked appointments against free slots per registration centre and day."""
    return slot_utilisation(_read(spark, folder, "change_records"), I.ingest_registration_center(spark, folder))
