"""Dimension lookups: left outer equi-joins that return at most one match.

Every lookup first reduces the dimension to one row per lookup key (the
smallest output values win, so several matching rows - a centre with a row
per language looked up by id alone - never multiply facts), then left-joins
it.  The dimension is the build side; the planner broadcasts it when its
size estimate is under ``spark.sql.autoBroadcastJoinThreshold`` and adaptive
execution re-checks the real size at run time, falling back to a sort-merge
join for a large dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def _reduce(
    dim: DataFrame, keys: Sequence[str], outputs: dict[str, str], prefer: Column | None = None
) -> DataFrame:
    """One row per key; the row with the smallest ``(prefer, outputs...)`` tuple wins."""
    fields = [F.col(c).alias(o) for c, o in outputs.items()]
    if prefer is not None:
        fields = [prefer.alias("_pref")] + fields
    packed = F.struct(*fields)
    present = None
    for k in keys:
        present = F.col(k).isNotNull() if present is None else present & F.col(k).isNotNull()
    return (
        dim.where(present)
        .groupBy(*[F.col(k).alias(f"_lk{i}") for i, k in enumerate(keys)])
        .agg(F.min(packed).alias("_lv"))
        .select(*[f"_lk{i}" for i in range(len(keys))], *[F.col(f"_lv.{o}") for o in outputs.values()])
    )


def lookup(
    df: DataFrame,
    dim: DataFrame,
    on: Sequence[tuple[str | Column, str]],
    outputs: dict[str, str],
    on_miss: str | None = None,
    prefer: Column | None = None,
) -> DataFrame:
    """Add dimension attributes by a single, compound or nested key.

    ``on`` pairs a fact column (or expression) with a dimension column; keys
    are compared exactly and ANDed.  ``outputs`` maps dimension columns to new
    column names.  A miss gives null, or the text ``on_miss``.  Among several
    dimension rows of one key, the smallest ``prefer`` value wins, then the
    smallest outputs.
    """
    reduced = _reduce(dim, [d for _, d in on], outputs, prefer)
    cond = None
    for i, (f, _) in enumerate(on):
        fc = F.col(f) if isinstance(f, str) else f
        c = fc == F.col(f"_lk{i}")
        cond = c if cond is None else cond & c
    joined = df.join(reduced, cond, "left").drop(*[f"_lk{i}" for i in range(len(on))])
    if on_miss is not None:
        joined = joined.withColumns({o: F.coalesce(F.col(o), F.lit(on_miss)) for o in outputs.values()})
    return joined


def lookup_with_defaults(
    df: DataFrame,
    dim: DataFrame,
    on: Sequence[tuple[str | Column, str, str | None]],
    outputs: dict[str, str],
    on_miss: str | None = None,
) -> DataFrame:
    """Lookup where a null key part takes its default; with no default the lookup is skipped."""
    pairs = []
    for f, d, default in on:
        fc = F.col(f) if isinstance(f, str) else f
        pairs.append((F.coalesce(fc, F.lit(default)) if default is not None else fc, d))
    return lookup(df, dim, pairs, outputs, on_miss)


def lookup_array(
    df: DataFrame,
    dim: DataFrame,
    row_key: Sequence[str],
    array_col: str | Column,
    dim_key: str,
    output: tuple[str, str],
    extra_on: Sequence[tuple[str | Column, str, str | None]] = (),
) -> DataFrame:
    """Element-wise lookup of an array of codes.

    Order and duplicates are kept; a missing element gives null; an empty
    array gives an empty array and a null array gives null.  ``extra_on``
    adds scalar key parts (with defaults) shared by every element, such as the
    row's language.  Rows are identified by ``row_key`` (unique per row).

    The first element of an array carries the row's other columns, so they
    travel once and need no second pass over ``df``.
    """
    arr = F.col(array_col) if isinstance(array_col, str) else array_col
    dim_col, out_name = output
    scalars = []
    for i, (f, _, default) in enumerate(extra_on):
        fc = F.col(f) if isinstance(f, str) else f
        scalars.append((F.coalesce(fc, F.lit(default)) if default is not None else fc).alias(f"_ls{i}"))
    carried = [c for c in df.columns if c not in row_key and c != out_name]
    elems = df.select("*", *scalars, arr.alias("_codes")).select("*", F.posexplode_outer("_codes").alias("_pos", "_code"))
    first = F.coalesce(F.col("_pos"), F.lit(0)) == 0
    elems = elems.select(
        *row_key, *[F.when(first, F.col(f"`{c}`")).alias(c) for c in carried], *[f"_ls{i}" for i in range(len(scalars))],
        F.when(first, F.col("_codes").isNotNull()).alias("_listed"), "_pos", "_code",
    )
    on = [("_code", dim_key)] + [(f"_ls{i}", d) for i, (_, d, _) in enumerate(extra_on)]
    named = lookup(elems, dim, on, {dim_col: "_name"})
    pairs = F.collect_list(F.when(F.col("_pos").isNotNull(), F.struct("_pos", "_name")))
    rows = named.groupBy(*row_key).agg(
        *[F.any_value(F.col(f"`{c}`"), F.lit(True)).alias(c) for c in carried],
        F.any_value("_listed", F.lit(True)).alias("_listed"),
        F.array_sort(pairs).alias("_pairs"),
    )
    names = F.when(F.col("_listed"), F.transform("_pairs", lambda x: x["_name"]))
    return rows.select(*[f"`{c}`" for c in df.columns if c != out_name], names.alias(out_name))


def lookup_overlay(
    df: DataFrame,
    dim: DataFrame,
    row_key: Sequence[str],
    candidates: Sequence[str | Column],
    dim_key: str,
    output: tuple[str, str],
    extra_on: Sequence[tuple[str | Column, str, str | None]] = (),
) -> DataFrame:
    """Several array lookups writing one column: the first non-null candidate array is looked up."""
    cols = [F.col(c) if isinstance(c, str) else c for c in candidates]
    with_arr = df.withColumn("_overlay", F.coalesce(*cols))
    return lookup_array(with_arr, dim, row_key, "_overlay", dim_key, output, extra_on).drop("_overlay")


def validity_intervals(
    changes: DataFrame, key: str, time: str, order: str, value: str, deleted: str
) -> DataFrame:
    """Dimension history as ``[valid_from, valid_to)`` intervals per key.

    ``changes`` holds one row per dimension change: key, effective time,
    tie-break order (greater wins), the new value and a deleted flag.  A
    deleted state has a null value.  Changes at the same instant leave empty
    intervals for all but the last.
    """
    w = Window.partitionBy(key).orderBy(F.col(time), F.col(order))
    return changes.select(
        F.col(key).alias("_ik"),
        F.col(time).alias("valid_from"),
        F.lead(F.col(time)).over(w).alias("valid_to"),
        F.when(F.col(deleted), F.lit(None)).otherwise(F.col(value)).alias("_iv"),
    )


def lookup_as_of(
    df: DataFrame,
    intervals: DataFrame,
    on: str,
    time: str,
    output: str,
) -> DataFrame:
    """Value of the dimension in effect at each fact's time (last change at or before it).

    Intervals are disjoint per key, so each fact matches at most one and the
    row count never changes.  The join is an equi-join on the key with a range
    condition: the fact side is never regrouped by key, so a hot key does not
    concentrate facts in one task when the (small) interval table is broadcast.
    """
    cond = (
        (F.col(on) == F.col("_ik"))
        & (F.col(time) >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col(time) < F.col("valid_to")))
    )
    return (
        df.join(intervals, cond, "left")
        .withColumnRenamed("_iv", output)
        .drop("_ik", "valid_from", "valid_to")
    )
