"""Report aggregations: counts, top-n with remainder, histograms, running totals.

Conventions shared by every bucket aggregation:

* null keys form no bucket and are not part of the remainder;
* ranks break ties on the ascending key;
* the remainder row is flagged by ``is_other`` (its ``value`` is null), so it
  can never collide with a real value, and is computed from raw rows;
* weeks start on Monday (UTC).

Scale notes.  Grouped counts are hash aggregations with a map-side partial
aggregate, so a hot key costs one row per map task in the shuffle.  Top-n
uses ``orderBy().limit()`` (``TakeOrderedAndProject``: a per-partition top-n
and a merge of n rows per partition), never a window over all groups; the
kept keys (at most n rows by construction) are broadcast back.  Windows
without a partition key only run on outputs bounded by n or by the number of
days in the reported range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelens.functions.times import week_start

VALUE = "value"
IS_OTHER = "is_other"
COUNT = "count"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ------------------------------------------------------------------ metrics


def count_metrics(df: DataFrame, named: dict[str, Column | None]) -> DataFrame:
    """One row of document counts in a single pass; a ``None`` predicate counts all rows."""
    return df.agg(
        *[
            (F.count(F.lit(1)) if p is None else F.count_if(F.coalesce(p, F.lit(False)))).alias(name)
            for name, p in named.items()
        ]
    )


def average_metric(df: DataFrame, col: str | Column, name: str = "mean") -> DataFrame:
    """Mean of the non-null values (null when there are none)."""
    return df.agg(F.avg(_c(col)).cast("double").alias(name))


def median_by(df: DataFrame, key: str | Column, col: str | Column, name: str = "median") -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count)."""
    return df.where(_c(key).isNotNull()).groupBy(_c(key).alias(VALUE)).agg(F.median(_c(col)).alias(name))


# ------------------------------------------------------------------ top-n


def grouped_counts(df: DataFrame, key: str | Column) -> DataFrame:
    """``value, count`` over non-null keys."""
    return df.where(_c(key).isNotNull()).groupBy(_c(key).alias(VALUE)).agg(F.count(F.lit(1)).alias(COUNT))


def top_of(counts: DataFrame, n: int, metric: str = COUNT, key: str = VALUE) -> DataFrame:
    """The n rows with the largest metric, ties by ascending key (at most n rows)."""
    return counts.orderBy(F.desc(metric), F.asc(key)).limit(n)


def terms_with_other(df: DataFrame, key: str | Column, n: int, with_other: bool = True) -> DataFrame:
    """Top n groups by row count plus one remainder row.

    Columns ``value, is_other, count``.  The remainder counts rows whose
    (non-null) key is outside the top n and is absent when zero.
    """
    counts = grouped_counts(df, key)
    top = top_of(counts, n)
    kept = top.select(VALUE, F.lit(False).alias(IS_OTHER), COUNT)
    if not with_other:
        return kept
    rest = (
        counts.join(F.broadcast(top.select(VALUE)), VALUE, "left_anti")
        .agg(F.sum(COUNT).alias(COUNT))
        .where(F.col(COUNT) > 0)
        .select(F.lit(None).cast(counts.schema[VALUE].dataType).alias(VALUE), F.lit(True).alias(IS_OTHER), COUNT)
    )
    return kept.unionByName(rest)


def top_terms(df: DataFrame, key: str | Column, n: int) -> DataFrame:
    """The n most frequent values with ``rank`` 1..n, no remainder."""
    top = top_of(grouped_counts(df, key), n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc(COUNT), F.asc(VALUE))))


def share_of_total(df: DataFrame, count: str = COUNT, name: str = "share") -> DataFrame:
    """Each row's count over the sum of all rows' counts; null when that sum is 0.

    Meant for report outputs (a handful of rows), so one unpartitioned window is fine.
    """
    total = F.sum(F.col(count)).over(Window.partitionBy())
    return df.withColumn(name, F.try_divide(F.col(count).cast("double"), total))


def array_terms(df: DataFrame, array_col: str | Column, n: int) -> DataFrame:
    """Terms of a multi-valued field; a row counts once per distinct value.

    Remainder: rows that have values but none in the top n.  The top n
    values (at most n, by construction) are read back and tested inside each
    row, so the remainder is one more pass without regrouping rows.
    """
    vals = F.filter(F.array_distinct(_c(array_col)), lambda v: v.isNotNull())
    rows = df.select(vals.alias("_vals"))
    counts = rows.select(F.explode("_vals").alias(VALUE)).groupBy(VALUE).agg(F.count(F.lit(1)).alias(COUNT))
    top = top_of(counts, n)
    kept = top.select(VALUE, F.lit(False).alias(IS_OTHER), COUNT)
    chosen = [r[VALUE] for r in top.select(VALUE).collect()]
    in_top = F.exists("_vals", lambda v: v.isin(chosen)) if chosen else F.lit(False)
    rest = (
        rows.agg(F.count_if((F.size("_vals") > 0) & ~in_top).alias(COUNT))
        .where(F.col(COUNT) > 0)
        .select(F.lit(None).cast("string").alias(VALUE), F.lit(True).alias(IS_OTHER), COUNT)
    )
    return kept.unionByName(rest)


def terms_per_group(df: DataFrame, groups: Sequence[str], values: str | Column, n: int | Column) -> DataFrame:
    """A separate :func:`array_terms` for every group: ``groups, value, is_other, count``.

    ``n`` may depend on the group. Rows with equal values are counted before
    anything is ranked, so later steps follow the number of distinct values.
    """
    distinct = F.array_sort(F.filter(F.array_distinct(_c(values)), lambda v: v.isNotNull()))
    sets = df.select(*groups, distinct.alias("_vals")).where(F.size("_vals") > 0)
    sets = sets.groupBy(*groups, "_vals").agg(F.count(F.lit(1)).alias(COUNT))
    counts = sets.select(*groups, F.explode("_vals").alias(VALUE), COUNT).groupBy(*groups, VALUE).agg(F.sum(COUNT).alias(COUNT))
    top = top_n_per_group(counts, groups, [F.desc(COUNT), F.asc(VALUE)], n, VALUE)
    listed = top.groupBy(*groups).agg(F.collect_list(VALUE).alias("_top"))
    rest = (
        sets.join(listed, list(groups)).where(~F.arrays_overlap("_vals", "_top"))
        .groupBy(*groups).agg(F.sum(COUNT).alias(COUNT))
        .select(*groups, F.lit(None).cast(counts.schema[VALUE].dataType).alias(VALUE), F.lit(True).alias(IS_OTHER), COUNT)
    )
    return top.select(*groups, VALUE, F.lit(False).alias(IS_OTHER), COUNT).unionByName(rest)


def filter_buckets(df: DataFrame, labelled: Sequence[tuple[str, Column]], name: str = "bucket") -> DataFrame:
    """One row per labelled predicate, always present (count may be 0); buckets may overlap."""
    one = count_metrics(df, {f"_b{i}": p for i, (_, p) in enumerate(labelled)})
    stack = ", ".join(f"'{label}', _b{i}" for i, (label, _) in enumerate(labelled))
    return one.select(F.expr(f"stack({len(labelled)}, {stack}) as ({name}, {COUNT})"))


# ------------------------------------------------------------------ histograms


def period_of(ts: str | Column, unit: str) -> Column:
    """Bucket start (a date) of an instant for ``day``, ``week`` or ``month`` buckets."""
    if unit == "day":
        return F.to_date(_c(ts))
    if unit == "week":
        return week_start(_c(ts))
    if unit == "month":
        return F.to_date(F.date_trunc("month", _c(ts)))
    raise ValueError(f"unsupported interval {unit!r}")


def date_histogram(df: DataFrame, ts: str | Column, unit: str = "day", name: str = "day") -> DataFrame:
    """Rows per day or week, non-empty buckets only; null times are not counted."""
    return (
        df.where(_c(ts).isNotNull())
        .groupBy(period_of(ts, unit).alias(name))
        .agg(F.count(F.lit(1)).alias(COUNT))
    )


def _step(unit: str) -> Column:
    return F.expr("INTERVAL 1 DAY") if unit == "day" else F.expr("INTERVAL 7 DAYS")


def fill_periods(counts: DataFrame, name: str, unit: str = "day") -> DataFrame:
    """Zero-fill every period between the first and last present one."""
    bounds = counts.agg(F.min(name).alias("_lo"), F.max(name).alias("_hi")).where(F.col("_lo").isNotNull())
    periods = bounds.select(F.explode(F.sequence("_lo", "_hi", _step(unit))).alias(name))
    return periods.join(counts, name, "left").select(name, F.coalesce(F.col(COUNT), F.lit(0)).cast("bigint").alias(COUNT))


def dense_date_histogram(df: DataFrame, ts: str | Column, unit: str = "day", name: str = "day") -> DataFrame:
    """Rows per day or week from the first to the last bucket, empty ones with 0."""
    return fill_periods(date_histogram(df, ts, unit, name), name, unit)


def cumulative_sum(hist: DataFrame, order: str, value: str = COUNT, name: str = "cumulative") -> DataFrame:
    """Running total over ordered buckets (a histogram: one row per period)."""
    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hist.withColumn(name, F.sum(F.col(value)).over(w))


# Candidate bucket widths of an automatic date histogram, in seconds:
# 1, 5, 10, 30 minutes; 1, 3, 12 hours; 1, 7, 30, 365 days.
AUTO_WIDTHS = (60, 300, 600, 1800, 3600, 10800, 43200, 86400, 604800, 2592000, 31536000)


def auto_width(lo_seconds: int, hi_seconds: int, max_buckets: int) -> int:
    """First candidate width whose aligned buckets cover ``[lo, hi]`` in at most ``max_buckets``."""
    for w in AUTO_WIDTHS:
        if hi_seconds // w - lo_seconds // w + 1 <= max_buckets:
            return w
    return AUTO_WIDTHS[-1]


def auto_date_histogram(df: DataFrame, ts: str | Column, max_buckets: int = 100) -> DataFrame:
    """Date histogram whose bucket width follows the data's time span.

    The span is two scalars (min and max), read on the driver to pick the
    width; the bucketing itself is one grouped count.
    """
    secs = F.unix_seconds(_c(ts))
    lo, hi = df.agg(F.min(secs), F.max(secs)).first()
    spark = df.sparkSession
    if lo is None:
        return spark.createDataFrame([], "bucket_start timestamp, width_seconds bigint, count bigint")
    w = auto_width(lo, hi, max_buckets)
    bucket = F.timestamp_seconds(F.floor(secs / F.lit(w)) * F.lit(w))
    return (
        df.where(_c(ts).isNotNull())
        .groupBy(bucket.alias("bucket_start"))
        .agg(F.count(F.lit(1)).alias(COUNT))
        .select("bucket_start", F.lit(w).cast("bigint").alias("width_seconds"), COUNT)
    )


def numeric_histogram(df: DataFrame, col: str | Column, width: float, name: str = "bucket_start") -> DataFrame:
    """Equal-width buckets ``floor(value / width) * width``; nulls not counted."""
    c = _c(col)
    b = F.floor(c / F.lit(width)) * F.lit(width)
    if float(width).is_integer():
        b = b.cast("bigint")
    return df.where(c.isNotNull()).groupBy(b.alias(name)).agg(F.count(F.lit(1)).alias(COUNT))


# ------------------------------------------------------------------ top-n over time and levels


def top_terms_per_period(
    df: DataFrame, ts: str | Column, unit: str, key: str | Column, n: int, period: str = "week_start"
) -> DataFrame:
    """Date first: a separate top n inside each period, ``rank`` 1..n."""
    counts = (
        df.where(_c(key).isNotNull() & _c(ts).isNotNull())
        .groupBy(period_of(ts, unit).alias(period), _c(key).alias(VALUE))
        .agg(F.count(F.lit(1)).alias(COUNT))
    )
    top = top_n_per_group(counts, [period], [F.desc(COUNT), F.asc(VALUE)], n, VALUE)
    w = Window.partitionBy(period).orderBy(F.desc(COUNT), F.asc(VALUE))
    return top.withColumn("rank", F.row_number().over(w))


def top_terms_trend(
    df: DataFrame,
    key: str | Column,
    n: int,
    day: str | Column,
    with_other: bool = True,
    name: str = "day",
) -> DataFrame:
    """Terms first: the overall top n, then a zero-filled daily series for each.

    ``day`` is a date column.  Series run from the first to the last day
    among counted rows (rows with a key).  Columns ``value, is_other, day,
    count``; the remainder series (``is_other``) exists when any row falls
    outside the top n.
    """
    base = df.where(_c(key).isNotNull()).select(_c(key).alias(VALUE), _c(day).alias(name))
    counts = base.groupBy(VALUE).agg(F.count(F.lit(1)).alias(COUNT))
    top = top_of(counts, n).select(VALUE, F.lit(True).alias("_top"))
    tagged = base.join(F.broadcast(top), VALUE, "left")
    is_top = F.coalesce(F.col("_top"), F.lit(False))
    if not with_other:
        tagged = tagged.where(is_top)
    series = tagged.select(
        F.when(is_top, F.col(VALUE)).alias(VALUE), (~is_top).alias(IS_OTHER), F.col(name)
    )
    per_day = (
        series.where(F.col(name).isNotNull())
        .groupBy(VALUE, IS_OTHER, name)
        .agg(F.count(F.lit(1)).alias(COUNT))
    )
    # One row per series (at most n + 1), with the overall day range attached.
    everything = Window.partitionBy()
    spans = (
        series.groupBy(VALUE, IS_OTHER)
        .agg(F.min(name).alias("_lo"), F.max(name).alias("_hi"))
        .select(
            VALUE,
            IS_OTHER,
            F.min("_lo").over(everything).alias("_lo"),
            F.max("_hi").over(everything).alias("_hi"),
        )
        .where(F.col("_lo").isNotNull())
    )
    grid = spans.select(VALUE, IS_OTHER, F.explode(F.sequence("_lo", "_hi", _step("day"))).alias(name))
    # The remainder series has a null value, so its join key must be null-safe.
    cond = (
        grid[VALUE].eqNullSafe(per_day[VALUE])
        & (grid[IS_OTHER] == per_day[IS_OTHER])
        & (grid[name] == per_day[name])
    )
    return grid.join(per_day, cond, "left").select(
        grid[VALUE], grid[IS_OTHER], grid[name], F.coalesce(per_day[COUNT], F.lit(0)).cast("bigint").alias(COUNT)
    )


def top_n_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int | Column, salt_on: str, buckets: int = 64
) -> DataFrame:
    """Keep the first n rows of each group under ``order``, salted against hot groups.

    A ranking window puts a whole group in one task.  Here each group is first
    split into ``buckets`` slices by a hash of ``salt_on``; the top n of every
    slice is kept (the group's true top n is among them), and only those
    ``n * buckets`` candidates per group are ranked together.
    """
    salt = F.pmod(F.xxhash64(F.col(salt_on)), F.lit(buckets))
    local = Window.partitionBy(*groups, "_salt").orderBy(*order)
    candidates = (
        df.withColumn("_salt", salt)
        .withColumn("_r", F.row_number().over(local))
        .where(F.col("_r") <= n)
        .drop("_r", "_salt")
    )
    final = (Window.partitionBy(*groups) if groups else Window.partitionBy()).orderBy(*order)
    return candidates.withColumn("_r", F.row_number().over(final)).where(F.col("_r") <= n).drop("_r")


def nested_top_terms(df: DataFrame, levels: Sequence[str], n: int) -> DataFrame:
    """Drill-down table: top n values within each kept parent path, level by level.

    A value's count includes rows whose deeper levels are null; a row with a
    null level stops there.  One output row per kept full path with the count
    of rows having exactly that path.

    The rows are aggregated once by all levels (null levels included); every
    level is then ranked on that aggregate, joined to at most ``n ** k`` kept
    parent paths.
    """
    agg = df.groupBy(*levels).agg(F.count(F.lit(1)).alias(COUNT))
    kept = None
    for depth in range(1, len(levels) + 1):
        cols = list(levels[:depth])
        here = agg
        for c in cols:
            here = here.where(F.col(c).isNotNull())
        if kept is not None:
            here = here.join(F.broadcast(kept), cols[:-1], "left_semi")
        level = here.groupBy(*cols).agg(F.sum(COUNT).alias(COUNT))
        if depth == 1:
            kept = level.orderBy(F.desc(COUNT), F.asc(cols[0])).limit(n)
        else:
            kept = top_n_per_group(level, cols[:-1], [F.desc(COUNT), F.asc(cols[-1])], n, cols[-1])
        if depth < len(levels):
            kept = kept.select(*cols)
    return kept


def control_options(df: DataFrame, col: str | Column, n: int = 10, prefix: str = "") -> DataFrame:
    """Values offered by a list control: of those starting with ``prefix``, the n with most rows."""
    value = F.col(col) if isinstance(col, str) else col
    return top_of(grouped_counts(df.where(value.startswith(prefix)) if prefix else df, col), n)
