"""Neighbours and exact ranks in ordered groups of any size.

A window over a whole group puts the group in one task, which a key holding
a tenth of all rows does not survive. Here an ordered group is cut into
slices, each slice is worked on alone, and one small row per slice carries
what the next slices need.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Values that share all but their last bits are ranked together: at most 2**20 distinct ones.
RANK_SLICE_BITS = 20


def with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_of: Column,
    value: str,
    name: str,
    following: bool = True,
) -> DataFrame:
    """Add ``value`` of the next (or the previous) row of the same key as ``name``; null at the end.

    ``slice_of`` must not decrease along ``order``, such as the hour of a
    leading time column. Keys and slices must not be null.
    """
    sliced = df.withColumn("_slice", slice_of)
    step, edge = (F.lead, F.min_by) if following else (F.lag, F.max_by)
    inside = Window.partitionBy(*keys, "_slice").orderBy(*order)
    between = Window.partitionBy(*keys).orderBy("_slice")
    edges = (
        sliced.groupBy(*keys, "_slice")
        .agg(edge(F.struct(value), F.struct(*order)).alias("_edge"))
        .select(*keys, "_slice", step("_edge").over(between).alias("_outside"))
    )
    found = sliced.withColumn("_inside", step(F.struct(value)).over(inside)).join(edges, [*keys, "_slice"])
    return found.select(*df.columns, F.coalesce("_inside", "_outside")[value].alias(name))


def values_at_ranks(
    df: DataFrame, keys: Sequence[str], value: str, ranks: dict[str, Callable[[Column], Column]]
) -> DataFrame:
    """Exact order statistics of a whole-number column per group.

    ``ranks`` maps an output column to the 1-based rank it takes, given the
    number of rows in the group. Equal values are counted before they move,
    so the work follows the number of distinct values. Also returns ``rows``.
    """
    cells = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, F.col(value).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_slice", F.shiftright("_v", RANK_SLICE_BITS))
    )
    whole = Window.partitionBy(*keys)
    slices = cells.groupBy(*keys, "_slice").agg(F.sum("_n").alias("_rows")).select(
        *keys,
        "_slice",
        (F.sum("_rows").over(whole.orderBy("_slice")) - F.col("_rows")).alias("_before"),
        F.sum("_rows").over(whole).alias("rows"),
    )
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy(*keys, "_slice").orderBy("_v"))
    ranked = cells.join(slices, [*keys, "_slice"]).withColumn("_upto", upto)
    return ranked.groupBy(*keys).agg(
        F.max("rows").alias("rows"),
        *[F.min(F.when(F.col("_upto") >= rank(F.col("rows")), F.col("_v"))).alias(name) for name, rank in ranks.items()],
    )
