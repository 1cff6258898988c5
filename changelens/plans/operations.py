"""Jobs for running the registration platform: packets, partners and erasure."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.operators.state import current_changes
from changelens.operators.timeline import values_at_ranks
from changelens.plans import ingest as I
from changelens.plans.reports import partner_requests
from changelens.schemas import TABLES
from changelens.session import fresh_folder, use_utc
from changelens.sources.changelog import DEFAULT_PREFIX, decode, read_table, topic_of

LOG_TABLES = ("change_records", "master_changes", "profile_changes")


# ------------------------------------------------------------------ packets


def packet_outcomes(changes: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Packets that clients synced against registrations received, one row per ``reg_id``.

    ``outcome`` is the first that applies: ``removed`` (the log once held such
    a registration, none is left), ``missing`` (none was ever received),
    ``unannounced`` (never synced), ``process_differs``, else ``matched``.
    """
    columns = ["reg_id", "cr_dtimes", "process"]
    synced = I.pipeline_registration_list(changes, columns).select(F.lit("synced").alias("side"), *columns)
    received = I.pipeline_registration(changes, columns).select(F.lit("received").alias("side"), *columns)
    spec = TABLES["regprc.registration"]
    log = decode(changes.where(F.col("topic") == topic_of(spec.name, prefix)), spec)
    seen = log.where("valid").select(F.lit("seen").alias("side"), F.col("after.reg_id").alias("reg_id")).distinct()
    rows = synced.unionByName(received).unionByName(seen, allowMissingColumns=True).where(F.col("reg_id").isNotNull())

    of = lambda side, c: F.when(F.col("side") == side, F.col(c))
    sides = ("synced", "received")
    packets = rows.groupBy("reg_id").agg(
        *[F.count_if(F.col("side") == s).alias(s) for s in sides],
        *[F.min(of(s, "cr_dtimes")).alias(f"{s}_at") for s in sides],
        *[F.array_sort(F.collect_set(of(s, "process"))).alias(f"{s}_processes") for s in sides],
        F.max(F.col("side") == "seen").alias("seen"),
    )
    outcome = (
        F.when((F.col("received") == 0) & F.col("seen"), "removed")
        .when(F.col("received") == 0, "missing")
        .when(F.col("synced") == 0, "unannounced")
        .when(F.col("synced_processes") != F.col("received_processes"), "process_differs")
        .otherwise("matched")
    )
    # A registration that was only ever removed is on neither side.
    return packets.where("synced + received > 0").select(
        "reg_id", *sides, "synced_at", "received_at", outcome.alias("outcome")
    )


# ------------------------------------------------------------------ partners


def service_levels(auth: DataFrame) -> DataFrame:
    """Requests, outcomes, people and response times per partner and month of request.

    Times are exact order statistics in milliseconds; requests without a
    response have none. Requests that name no partner are a group of their own.
    """
    millis = lambda c: F.unix_millis(F.col(c))
    month = F.to_date(F.date_trunc("month", "request_dtimes"))
    keys = ["month", "named", "partner"]
    rows = auth.where(partner_requests(auth) & F.col("request_dtimes").isNotNull()).select(
        month.alias("month"),
        F.col("requested_entity_id").isNotNull().alias("named"),
        F.coalesce("requested_entity_id", F.lit("")).alias("partner"),
        "status_code", "ref_id",
        (millis("response_dtimes") - millis("request_dtimes")).alias("ms"),
    )
    counts = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status_code") == "Y").alias("succeeded"),
        F.count_if(F.col("status_code") == "N").alias("failed"),
    )
    # People are made distinct before they are counted, so that a large partner is spread over tasks.
    people = rows.where(F.col("ref_id").isNotNull()).select(*keys, "ref_id").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("people"))
    share = lambda percent: lambda n: F.ceil(n * percent / 100)
    times = values_at_ranks(rows, keys, "ms", {"median_ms": share(50), "p95_ms": share(95)})
    return counts.join(people, keys, "left").join(times, keys, "left").select(
        "month", F.when(F.col("named"), F.col("partner")).alias("partner_id"), "requests", "succeeded", "failed",
        F.coalesce("people", F.lit(0)).alias("people"), "median_ms", "p95_ms",
    )


# ------------------------------------------------------------------ erasure


def without_deleted_rows(records: DataFrame) -> DataFrame:
    """The log without what it still holds of source rows deleted since.

    Of a deleted row only the record that decides its deletion stays, so the
    row's state remains known and a second run erases nothing more.
    """
    decided = current_changes(decode(records), carry=["partition", "offset", "is_tombstone", "op"]).where("deleted")
    gone = decided.select(
        F.col("topic").alias("_topic"), F.col("key").alias("_key"),
        F.struct("partition", "offset").alias("_last"),
    )
    same_row = (F.col("topic") == F.col("_topic")) & F.col("key").eqNullSafe(F.col("_key"))
    # Hashing the few small rows of deletions spares a sort of the log with all its texts.
    kept = records.join(gone.hint("shuffle_hash"), same_row, "left").where(
        F.col("_last").isNull() | (F.struct("partition", "offset") == F.col("_last"))
    )
    return kept.select(*records.columns)


# ------------------------------------------------------------------ jobs


def packet_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Lost, unannounced and mismatched packets."""
    use_utc(spark)
    return packet_outcomes(read_table(spark, folder, "change_records"))


def partner_service_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly requests, outcomes, people served and response times per partner."""
    columns = ["requested_entity_type", "requested_entity_id", "request_dtimes", "response_dtimes", "status_code", "ref_id"]
    return service_levels(I.ingest_auth_transaction(spark, folder, columns))


def erase_deleted_rows(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the change logs without the earlier contents of deleted rows; returns the positions that remain.

    ``output`` receives one table per log, named as in ``folder``, which stays
    as it is. It must not hold such tables yet.
    """
    use_utc(spark)
    output = output or fresh_folder(spark, "erased-logs")
    for name in LOG_TABLES:
        without_deleted_rows(read_table(spark, folder, name)).write.parquet(f"{output}/{name}.parquet")
    written = [read_table(spark, output, name).select("topic", "partition", "offset") for name in LOG_TABLES]
    return reduce(DataFrame.unionByName, written).distinct()
