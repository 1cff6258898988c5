"""Sinks: table writes and search-store bulk actions.

Writes always go to a path the caller names; a rerun on the same input
overwrites that path with the same content, so retried jobs are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelens.session import fresh_folder


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a parquet table (overwriting this path only)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def worked_out_once(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written to the shared work folder, for several steps to read."""
    path = fresh_folder(df.sparkSession, name)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bulk_lines(actions: DataFrame) -> DataFrame:
    """Bulk-API text: an action line, and for index actions a source line, per document."""
    meta = F.to_json(
        F.struct(F.struct(F.col("index_name").alias("_index"), F.col("doc_id").alias("_id")).alias("m"))
    )
    meta = F.regexp_replace(meta, '^\\{"m":', F.concat(F.lit('{"'), F.col("action"), F.lit('":')))
    line = F.when(F.col("action") == "delete", meta).otherwise(F.concat_ws("\n", meta, F.col("source_json")))
    return actions.select(line.alias("value"))


def write_bulk_actions(actions: DataFrame, path: str) -> None:
    """Write actions as newline-delimited text files, written by the executors."""
    bulk_lines(actions).write.mode("overwrite").text(path)


def bulk_actions(current: DataFrame, index_name: str, id_col: str, source_cols: list[str] | None = None,
                 deleted_col: str = "deleted") -> DataFrame:
    """Index or delete actions with ``_index``, ``_id`` and ``_source`` from a latest-per-key table."""
    src = F.to_json(F.struct(*(source_cols or [c for c in current.columns if c != deleted_col])),
                    {"ignoreNullFields": "false"})
    return current.select(
        F.when(F.col(deleted_col), F.lit("delete")).otherwise(F.lit("index")).alias("action"),
        F.lit(index_name).alias("index_name"),
        F.col(id_col).cast("string").alias("doc_id"),
        F.when(F.col(deleted_col), F.lit(None)).otherwise(src).alias("source_json"),
    )
