"""Current state from a change log: latest record per key, deletes, merges.

The record that decides a key's state is the valid record with the greatest
offset (a key always lives in one bus partition, so its offsets are ordered).
That is computed as an aggregation (``max_by``) rather than a ranking window:
the partial aggregate runs before the shuffle, so a key that holds a large
share of all records is reduced to one row per map task instead of landing
whole in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelens.functions.times import format_time_of_day, micros_to_timestamp
from changelens.schemas import SourceTable
from changelens.session import begin_shuffles_with

# Stored rows that one task compares and passes on, about.
STORED_ROWS_PER_TASK = 50_000


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: str | Column = "offset",
    carry: Sequence[str | Column] | None = None,
) -> DataFrame:
    """One row per key: the carried columns of the row with the greatest ``order``.

    ``carry`` defaults to every non-key column.  Rows that tie on ``order``
    must be copies of each other (redelivered records), so any of them may win.
    """
    order_col = F.col(order) if isinstance(order, str) else order
    if carry is None:
        carry = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) if isinstance(c, str) else c for c in carry])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(packed, order_col).alias("_latest"))
        .select(*keys, "_latest.*")
    )


def latest_stored_rows(df: DataFrame, keys: Sequence[str], copy: str, order: str = "offset", rows: int | None = None) -> DataFrame:
    """:func:`latest_per_key` for stored rows that are wide: whole rows, which are never sorted.

    ``copy`` and ``order`` are numbers, and ``copy`` tells the rows of one key
    apart. Only these and the keys are aggregated; the rows then pass by the
    few numbers that decide. Many rows are dealt to more tasks, not to larger ones.
    Rows that lack a key or a number are left out.

    A first scan counts the rows. If all have the same ``copy``, each is the
    only one of its key and nothing is compared. A caller that knows how many
    ``rows`` there are, of many copies, saves this scan.
    """
    if rows is None:
        rows, first, last = df.agg(F.count("*"), F.min(copy), F.max(copy)).first()
        if first == last:
            return df.dropna(subset=[*keys, copy, order])
    begin_shuffles_with(df.sparkSession, rows // STORED_ROWS_PER_TASK + 1)
    last = df.groupBy(*keys).agg(F.max_by(copy, order).alias(copy))
    return df.join(last.hint("shuffle_hash"), [*keys, copy], "left_semi")


def deleted_flag() -> Column:
    """A tombstone or a delete event removes the key's row."""
    return F.col("is_tombstone") | F.coalesce(F.col("op") == "d", F.lit(False))


def current_changes(decoded: DataFrame, carry: Sequence[str] | None = None) -> DataFrame:
    """Latest valid record per ``(topic, key)``, with ``deleted`` flagged.

    Keys are compared as the raw key text within a topic.  Invalid records
    are ignored; late records win by offset even when their commit is older.
    """
    valid = decoded.where(F.col("valid"))
    cols = list(carry) if carry is not None else [c for c in valid.columns if c not in ("topic", "key")]
    for need in ("offset", "is_tombstone", "op"):
        if need not in cols:
            cols.append(need)
    latest = latest_per_key(valid, ["topic", "key"], "offset", cols)
    return latest.withColumn("deleted", deleted_flag())


def apply_changes(
    state: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    order: str = "offset",
) -> DataFrame:
    """Merge changes into existing state rows; deletes remove keys.

    ``state`` holds the row columns and ``key``; ``changes`` holds the same
    columns plus ``order`` and a boolean ``deleted``.  State rows rank below
    every change, so a key with changes takes its latest change (whole row,
    nulls included) and a key without changes keeps its state row.
    """
    row_cols = [c for c in state.columns]
    base = state.select(
        *row_cols,
        F.lit(None).cast(changes.schema[order].dataType).alias(order),
        F.lit(False).alias("deleted"),
        F.lit(0).alias("_rank"),
    )
    upd = changes.select(*row_cols, order, "deleted", F.lit(1).alias("_rank"))
    both = base.unionByName(upd)
    latest = latest_per_key(
        both,
        list(key),
        F.struct(F.col("_rank"), F.col(order)),
        [c for c in row_cols if c not in key] + ["deleted"],
    )
    return latest.where(~F.col("deleted")).drop("deleted")


def typed_columns(table: SourceTable, struct_col: str = "after") -> list[Column]:
    """Row columns from the envelope struct, with epoch integers made typed.

    Microsecond timestamps become timestamps truncated to milliseconds, epoch
    days become dates, microseconds since midnight become ``HH:mm:ss`` text.
    """
    out = []
    for name, kind in table.columns:
        c = F.col(f"{struct_col}.{name}")
        if kind == "ts":
            c = micros_to_timestamp(c)
        elif kind == "date":
            c = F.date_from_unix_date(c)
        elif kind == "time":
            c = format_time_of_day(c)
        out.append(c.alias(name))
    return out


def conform_schema(df: DataFrame, target: T.StructType, pinned: Sequence[str] = ()) -> DataFrame:
    """Accept new fields while pinned fields keep their declared types.

    Columns of ``target`` missing from ``df`` are added as nulls; pinned
    columns are cast with ``try_cast`` (unparsable values become null);
    extra columns of ``df`` are kept after the declared ones.
    """
    have = set(df.columns)
    cols = []
    for f in target.fields:
        if f.name not in have:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif f.name in pinned:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    declared = {f.name for f in target.fields}
    cols += [F.col(c) for c in df.columns if c not in declared]
    return df.select(*cols)
