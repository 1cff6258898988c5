"""Exact deduplication of texts by content-defined chunk recipes.

A text without its white space is cut where its own characters say so, so
equal texts give equal chunks. Each distinct chunk moves once, to verify that
its identifier stands for it alone. From then on a document is the ordered
list of its chunk identifiers, its recipe, and only recipes are compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelens.llm.texts import numbered, saved

WHITE_SPACE = " \t\n\x0b\f\r"
#: 1,024 characters at least, then up to the next two characters of the class; 8,192 at most.
CHUNK = r"(?s).{1022,8190}?[eu5EU%]{2}|.{1,8192}"

#: Identifiers to try, shortest first. One is taken if no two chunks share it.
IDENTIFIERS: tuple[Callable[[Column], Column], ...] = (
    lambda chunk: F.struct(F.xxhash64(chunk), F.xxhash64(F.lit(1), chunk)),
    lambda chunk: F.struct(F.sha2(chunk, 256), F.length(chunk)),
)


def without_white_space(text: Column) -> Column:
    for c in WHITE_SPACE:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def _verified(chunks: DataFrame, identifier: Callable[[Column], Column]) -> bool:
    """True if every identifier stands for one chunk text only."""
    distinct = chunks.select(identifier(F.col("chunk")).alias("id"), "chunk").distinct()
    return distinct.groupBy("id").count().where("count > 1").isEmpty()


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of equal texts: ``doc_id, keep_id, group_size, kept, text_sha256``, one row per document.

    Texts are equal if identical without white space; null counts as empty.
    The row with most characters stays, and of those the one with the smallest
    id, where a missing id counts as the largest. Rows that repeat an id share
    its fate. An empty table gives an empty result; other columns are ignored.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    cut = texts.select("doc_id", F.length("text").alias("n_chars"), without_white_space(F.col("text")).alias("plain"))
    cut = cut.withColumn("chunks", F.regexp_extract_all("plain", F.lit(CHUNK), 0))
    chunks = cut.select(F.explode("chunks").alias("chunk"))
    identifier = next((i for i in IDENTIFIERS if _verified(chunks, i)), None)
    if identifier is None:
        raise RuntimeError("two different chunks share a SHA-256 digest")
    recipes = saved(
        cut.select("doc_id", "n_chars", F.transform("chunks", identifier).alias("recipe"), F.sha2("plain", 256).alias("text_sha256")),
        "recipes",
    )
    best = F.max(F.struct("n_chars", F.bitwise_not("doc_id").alias("turned")))
    # Written before the join, so that Spark can split a recipe shared by very many documents.
    groups = saved(recipes.groupBy("recipe").agg(best.alias("best"), F.count("*").alias("group_size")), "recipe-groups")
    keep = F.bitwise_not("best.turned")
    return recipes.join(groups, "recipe").select(
        "doc_id", keep.alias("keep_id"), "group_size", F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256"
    )


def without_exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with exactly one row of each group of equal texts, all columns as they are.

    The same copy stays as in :func:`duplicate_groups`; of rows that repeat its
    id and length, any one.
    """
    rows, row = numbered(docs)
    groups = duplicate_groups(rows, row, text).select(F.col("doc_id").alias("row"), "keep_id")
    size = F.coalesce(F.length(text), F.lit(0))
    place = F.struct((-size).alias("size"), F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"), F.col(row).alias("row"))
    kept = rows.select(F.col(row).alias("row"), place.alias("place")).join(groups, "row").groupBy("keep_id").agg(F.min("place").alias("first"))
    return rows.join(kept.select(F.col("first.row").alias(row)), row, "left_semi").select(docs.columns)


def exact_duplicates(spark, folder: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
