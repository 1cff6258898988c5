"""Removes lines that several documents share, except where they first appear."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelens.llm.exact_dedup import WHITE_SPACE
from changelens.llm.texts import saved


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, all other characters as they are."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def drop_shared_lines(
    docs: DataFrame, min_documents: int = 2, min_length: int = 10, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped`` with the text's remaining lines.

    Lines are compared without white space at their ends and without regard to
    the case of A-Z. Those of ``min_length`` characters or more that at least
    ``min_documents`` documents hold stay only in the document with the
    smallest id. A null or empty text is one empty line. Rows that repeat an
    id count as one document; those without an id keep all their lines and
    count for no line. An empty table gives an empty result; other columns are
    ignored.
    """
    # The array is made before the joins, so that no later expression splits a text again.
    split = docs.select(
        F.col(doc_id).alias("doc_id"), F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1).alias("lines")
    )
    keys = (
        split.where("doc_id is not null").select("doc_id", F.posexplode("lines").alias("place", "line"))
        .select("doc_id", "place", lower_ascii(F.btrim("line", F.lit(WHITE_SPACE))).alias("key"))
        .where(F.length("key") >= min_length)
        .select("doc_id", "place", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )
    keys = saved(keys, "line-keys")
    shared = (
        keys.select("h1", "h2", "doc_id").distinct()
        .groupBy("h1", "h2").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
        .where(F.col("n") >= min_documents).drop("n")
    )
    # Written before the join, so that Spark can split a line that very many documents hold.
    shared = saved(shared, "shared-lines")
    dropped = (
        keys.join(shared, ["h1", "h2"]).where("doc_id != first_id")
        .groupBy("doc_id").agg(F.array_sort(F.collect_set("place")).alias("dropped"))
    )
    # Whole stretches of lines between two dropped ones are copied at once.
    none = F.array().cast("array<int>")
    rows = split.join(dropped, "doc_id", "left").select(
        "doc_id", "lines", F.coalesce("dropped", none).alias("dropped"),
        F.concat(F.array(F.lit(-1)), F.coalesce("dropped", none), F.array(F.size("lines"))).alias("cuts"),
    )
    stretches = F.transform(
        F.sequence(F.lit(1), F.size("cuts") - 1),
        lambda i: F.slice("lines", F.get("cuts", i - 1) + 2, F.get("cuts", i) - F.get("cuts", i - 1) - 1),
    )
    return rows.select(
        "doc_id", F.array_join(F.flatten(stretches), "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"), F.size("dropped").cast("long").alias("n_dropped"),
    )


def documents_without_shared_lines(spark, folder: str) -> DataFrame:
    """Lines dropped from every document, and the SHA-256 of what stays."""
    kept = drop_shared_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
