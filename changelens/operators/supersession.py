"""Profile supersession: an update removes one earlier row holding its old profile.

Profiles are anonymous, so content is the only link between versions and
different people can hold equal profiles.  Walking rows in log order, a row
with a new profile first removes the oldest earlier surviving row whose new
profile equals its old profile (if any), then survives itself.  Rows without
a new profile neither remove nor get removed.

Removal is oldest-first per fingerprint, so the removed rows of a
fingerprint are exactly its first ``e`` inserts, where ``e`` is the number of
removals that found a match.  With every row emitting ``-1`` for its old
fingerprint and then ``+1`` for its new one, the running sum ``s`` per
fingerprint gives ``unmatched = max(0, -min(s))`` and
``e = removals - unmatched``.

Both the running sum and its minimum are prefix scans, which are
associative.  A fingerprint shared by a large share of all rows would put
one whole scan in one task, so the log order is cut into ``slices`` ranges:
each (fingerprint, slice) is scanned locally, the small per-slice summaries
are combined per fingerprint, and every insert gets its global rank from its
slice offset.  No task ever holds more than one slice of one fingerprint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelens.session import fresh_folder
from changelens.sources.sinks import write_table

# Object members whose value is JSON null, in the compact text form written by to_json.
# A string ends in one place only, so the possessive quantifiers never go back into it.
_NULL_MEMBER_AFTER_COMMA = r',"(?:[^"\\]++|\\.)*+":null(?=[,}])'
_NULL_MEMBER_FIRST = r'\{"(?:[^"\\]++|\\.)*+":null(,|(?=\}))'


def canonical_json(text: Column) -> Column:
    """Canonical text of a JSON value: members sorted, null members removed.

    The variant round trip sorts object members at every level; null members
    are then cut from the compact text (a member always starts right after
    ``{`` or ``,`` outside strings, where quotes are escaped).  Repeated until
    no null member is left, as removing one can expose another.
    """
    t = F.to_json(F.try_parse_json(text))
    for _ in range(2):
        t = F.regexp_replace(t, _NULL_MEMBER_AFTER_COMMA, "")
        t = F.regexp_replace(t, _NULL_MEMBER_FIRST, "{")
    return t


def profile_fingerprint(text: Column) -> Column:
    """Content identity of a profile given as JSON text: SHA-256 of its canonical form."""
    return F.sha2(canonical_json(text), 256)


def fingerprint_events(rows: DataFrame, row_id: Sequence[str], order: Sequence[str], old_fp: str, new_fp: str) -> DataFrame:
    """What each row does to its fingerprints: ``_d`` is -1 for a removal and 1 for an insert, which comes second.

    Rows without a new profile do nothing.
    """
    # Behind a one-element generator, so that each fingerprint is worked out once.
    both = F.struct(F.col(old_fp).alias("old"), F.col(new_fp).alias("new"))
    held = rows.select(*row_id, *order, F.explode(F.array(both)).alias("_both")).where("_both.new is not null")
    event = lambda fp, sub, d: F.struct(F.col(f"_both.{fp}").alias("_fp"), F.lit(sub).alias("_sub"), F.lit(d).alias("_d"))
    events = held.select(*row_id, *order, F.explode(F.array(event("old", 0, -1), event("new", 1, 1))).alias("_event"))
    return events.select(*row_id, *order, "_event.*").where("_fp is not null")


def superseded_rows(events: DataFrame, row_id: Sequence[str], order: Sequence[str], slices: int = 1024) -> DataFrame:
    """``row_id`` and ``_fp`` of every insert that a removal takes back.

    Each fingerprint is worked on by itself, so events of some fingerprints
    suffice to know their rows. ``order`` sorts rows in log order; its first
    column must be numeric and is cut into ``slices`` equal ranges.
    """
    o = [F.col(c) for c in order]
    lo, hi = events.agg(F.min(order[0]), F.max(order[0])).first()
    lo, hi = int(lo or 0), int(hi or 0)
    width = max(1, (hi - lo) // slices + 1)
    events = events.withColumn("_slice", F.floor((F.col(order[0]) - F.lit(lo)) / F.lit(width)).cast("int"))

    # Local scans inside one (fingerprint, slice).
    local = Window.partitionBy("_fp", "_slice").orderBy(*o, "_sub").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    scanned = events.select(
        "*",
        F.sum("_d").over(local).alias("_s_local"),
        F.sum(F.when(F.col("_d") == 1, 1).otherwise(0)).over(local).alias("_ins_local"),
    )
    # One summary row per (fingerprint, slice): at most `slices` rows per fingerprint.
    summary = scanned.groupBy("_fp", "_slice").agg(
        F.sum("_d").alias("_sum"),
        F.min("_s_local").alias("_min"),
        F.count_if(F.col("_d") == 1).alias("_ins"),
        F.count_if(F.col("_d") == -1).alias("_rem"),
    )
    before = Window.partitionBy("_fp").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("_fp")
    prefixed = summary.select(
        "_fp",
        "_slice",
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_s_before"),
        F.coalesce(F.sum("_ins").over(before), F.lit(0)).alias("_ins_before"),
        "_min",
        "_rem",
    )
    per_fp = prefixed.select(
        "_fp",
        "_slice",
        "_ins_before",
        F.sum("_rem").over(whole).alias("_removals"),
        F.min(F.col("_s_before") + F.col("_min")).over(whole).alias("_min_s"),
    ).select(
        "_fp",
        "_slice",
        "_ins_before",
        (F.col("_removals") - F.greatest(F.lit(0), -F.col("_min_s"))).alias("_effective"),
    )
    return (
        scanned.where(F.col("_d") == 1)
        .join(per_fp, ["_fp", "_slice"])
        .where(F.col("_ins_before") + F.col("_ins_local") <= F.col("_effective"))
        .select(*row_id, "_fp")
    )


def surviving_rows(
    rows: DataFrame,
    row_id: Sequence[str],
    order: Sequence[str],
    old_fp: str,
    new_fp: str,
    slices: int = 1024,
) -> DataFrame:
    """Rows of ``rows`` that survive supersession (same columns); see :func:`superseded_rows`.

    The events are written to the shared work folder, as several steps read them.
    """
    spark = rows.sparkSession
    path = fresh_folder(spark, "fingerprint-events")
    write_table(fingerprint_events(rows, row_id, order, old_fp, new_fp), path)
    removed = superseded_rows(spark.read.parquet(path), row_id, order, slices)
    return rows.join(removed, list(row_id), "left_anti")
