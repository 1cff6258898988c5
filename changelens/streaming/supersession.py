"""Profile supersession kept up to date change by change.

Two stored tables carry what a micro-batch needs of the past: the current row
of every key, and the removals and inserts of every profile fingerprint. A
change touches the fingerprints that its row has and had; only those are worked
out anew, and only the parts of the tables that hold them or a row whose fate
changed are read and written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.functions import profiles as P
from changelens.operators.state import current_changes
from changelens.operators.supersession import fingerprint_events, profile_fingerprint, superseded_rows
from changelens.schemas import TABLES
from changelens.sources.changelog import decode, topic_of
from changelens.sources.parts import PartedTable
from changelens.sources.sinks import write_table

TABLE = "idrepo.anonymous_profile"
ORDER = ["source_lsn", "_partition", "_offset"]
CHANGE = ("_key string, id string, profile string, source_lsn bigint, _partition int, _offset bigint, "
          "deleted boolean, old_fp string, new_fp string")
EVENT = "_fp string, _key string, source_lsn bigint, _partition int, _offset bigint, _sub int, _d int, removed boolean"


def profile_rows(spark: SparkSession, output: str, parts: int = 64) -> PartedTable:
    """Current row of every key, with whether it is ``deleted`` or ``superseded``."""
    return PartedTable(spark, f"{output}/rows", f"{CHANGE}, superseded boolean", parts)


def profile_events(spark: SparkSession, output: str, parts: int = 64) -> PartedTable:
    """Removals and inserts of every fingerprint, with whether an insert is ``removed`` again."""
    return PartedTable(spark, f"{output}/events", EVENT, parts)


def latest_profile_changes(records: DataFrame) -> DataFrame:
    """Last change per key, deletes included, with both fingerprints of its row."""
    rows = decode(records.where(F.col("topic") == topic_of(TABLE)), TABLES[TABLE])
    latest = current_changes(rows, carry=["partition", "offset", "is_tombstone", "op", "source_lsn", "after"])
    row = latest.select(
        F.col("key").alias("_key"), "after.id", "after.profile", "source_lsn", F.col("partition").alias("_partition"),
        F.col("offset").alias("_offset"), "deleted",
        F.explode(F.array(P.parse_json_field(F.col("after.profile"), P.PAIR_TYPE))).alias("pair"),
    )
    known = F.col("pair").isNotNull() & ~F.col("deleted")
    side = lambda name: F.when(known, profile_fingerprint(F.get_json_object("profile", f"$.{name}")))
    return row.select("*", side("oldProfile").alias("old_fp"), side("newProfile").alias("new_fp")).drop("pair")


def apply_profile_changes(records: DataFrame, output: str, version: int, parts: int = 64) -> None:
    """Bring both tables from the version before to ``version``; doing it again gives the same."""
    spark = records.sparkSession
    rows, events = profile_rows(spark, output, parts), profile_events(spark, output, parts)
    staged = f"{output}/changes/version={version}"
    changes = latest_profile_changes(records)
    write_table(changes, f"{staged}/latest")
    changes = spark.read.schema(CHANGE).parquet(f"{staged}/latest")

    # An older record that arrives late changes nothing.
    past = rows.read(rows.latest(version), rows.touched(changes, "_key")).select(
        "_key", F.col("_offset").alias("past_offset"), F.col("old_fp").alias("past_old"), F.col("new_fp").alias("past_new")
    )
    turned = changes.join(past, "_key", "left").where("past_offset is null or _offset > past_offset")
    write_table(turned, f"{staged}/turned")
    turned = spark.read.schema(f"{CHANGE}, past_offset bigint, past_old string, past_new string").parquet(f"{staged}/turned")

    prints = turned.select(F.explode(F.array("old_fp", "new_fp", "past_old", "past_new")).alias("_fp")).where("_fp is not null").distinct()
    event_parts = events.touched(prints, "_fp")
    before = events.read(events.latest(version), event_parts)
    new = fingerprint_events(turned.where("not deleted"), ["_key"], ORDER, "old_fp", "new_fp").withColumn("removed", F.lit(False))
    held = before.join(turned.select("_key"), "_key", "left_anti").unionByName(new)
    removed = superseded_rows(held.join(prints, "_fp", "left_semi").drop("removed"), ["_key"], ORDER)
    marked = (
        held.join(prints.withColumn("touched", F.lit(True)), "_fp", "left")
        .join(removed.select("_key", "_fp", F.lit(1).alias("_d"), F.lit(True).alias("gone")), ["_key", "_fp", "_d"], "left")
        .withColumn("removed", F.when(F.col("touched"), F.coalesce("gone", F.lit(False))).otherwise(F.col("removed")))
    )
    events.write(version, marked.select(before.columns), event_parts, "_fp")

    fate = lambda table: table.where("_d = 1").select("_key", "removed")
    fates = fate(events.read(version, event_parts))
    changed = fates.exceptAll(fate(before)).select("_key").union(turned.select("_key"))
    row_parts = rows.touched(changed, "_key")
    kept = rows.read(rows.latest(version), row_parts).join(turned.select("_key"), "_key", "left_anti")
    current = kept.unionByName(turned.select(*kept.columns[:-1], F.lit(False).alias("superseded"))).join(fates, "_key", "left")
    rows.write(version, current.withColumn("superseded", F.coalesce("removed", "superseded")).select(kept.columns), row_parts, "_key")


def surviving_profiles(spark: SparkSession, output: str) -> DataFrame:
    """Rows that no update has superseded, as of the last complete version."""
    alive = profile_rows(spark, output).read().where("not deleted and not superseded")
    return alive.select("id", "_key", "profile", *ORDER)
