"""Secret scan over an incremental ledger of text blobs.

Every version of every text is addressed by the SHA-256 of its content. The
ledger, a table in shared storage, remembers which blob was scanned with which
rule version and what was found. A run scans only pairs the ledger lacks, once
per blob however many paths hold it, and joins the findings back to all paths.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from changelens.llm.texts import in_tasks, runs, saved
from changelens.session import fresh_folder


@dataclass(frozen=True)
class Rule:
    """One kind of secret.

    ``needs`` are lower-case literals one of which every match contains (none:
    always search); ``least`` is the fewest characters of ``group``.
    """

    kind: str
    version: int
    pattern: bytes
    group: int
    least: int
    needs: tuple[bytes, ...] = ()


RULES = (
    Rule(
        "assign", 1,
        rb"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2, 12, (b"passw", b"secret", b"token", b"api"),
    ),
    Rule("access", 1, rb"AKIA[A-Z0-9]+", 0, 18, (b"akia",)),
    Rule("hex", 1, rb"[0-9a-f]{16,}", 0, 16),
)

FINDING = "array<struct<start: bigint, `end`: bigint>>"
PAIR = f"blob string, kind string, version int, spans {FINDING}"


def find_secrets(text: str | None, rules: Sequence[Rule]) -> list[list[dict]]:
    """Spans per rule in code points, end exclusive: leftmost non-overlapping matches that are long enough."""
    data = (text or "").encode()
    low = data.lower()
    plain = len(data) == len(text or "")
    out = []
    for rule in rules:
        spans = []
        if not rule.needs or any(n in low for n in rule.needs):
            for m in re.finditer(rule.pattern, data):
                if m.end(rule.group) - m.start(rule.group) >= rule.least:
                    start = m.start() if plain else len(data[: m.start()].decode())
                    spans.append({"start": start, "end": start + m.end() - m.start()})
        out.append(spans)
    return out


def scan_with_ledger(
    versions: DataFrame, ledger: str | None = None, rules: Sequence[Rule] = RULES,
    path: str = "path", text: str = "text",
) -> DataFrame:
    """Findings of every path: ``path, blob, findings``, a map from kind to its spans.

    ``versions`` has one row per path and historical version. ``ledger`` is a
    folder in shared storage; the first run creates it and each later run
    appends what it scanned. Without one, a new ledger serves this run alone.

    A null text counts as empty. Null or repeated paths get a row for each of
    theirs. An empty table gives an empty result. Other columns are ignored.
    """
    spark = versions.sparkSession
    ledger = ledger or fresh_folder(spark, "secret-ledger")
    rows = versions.select(F.col(path).alias("path"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("blob", F.sha2("text", 256))
    known = ledger_table(spark, ledger)
    wanted = spark.createDataFrame([(r.kind, r.version) for r in rules], "kind string, version int")
    # A blob is done when the ledger holds it for every rule asked for.
    done = (
        known.join(F.broadcast(wanted), ["kind", "version"], "left_semi")
        .groupBy("blob").agg(F.collect_set("kind").alias("kinds"))
    )
    blobs = rows.select("blob", "text").dropDuplicates(["blob"])
    open_blobs = (
        blobs.join(done, "blob", "left")
        .withColumn("kinds", F.coalesce("kinds", F.array().cast("array<string>")))
        .where(F.size("kinds") < len(rules))
    )
    pair_type = T._parse_datatype_string(PAIR)
    arrow = to_arrow_schema(pair_type)

    def scan(batches):
        for run in runs(batches, "text"):
            pairs = []
            for blob, body, kinds in zip(*(run.column(c).to_pylist() for c in ("blob", "text", "kinds")), strict=True):
                missing = [r for r in rules if r.kind not in kinds]
                for rule, spans in zip(missing, find_secrets(body, missing), strict=True):
                    pairs.append({"blob": blob, "kind": rule.kind, "version": rule.version, "spans": spans})
            yield pa.RecordBatch.from_pylist(pairs, schema=arrow)

    in_tasks(open_blobs, scan, pair_type).write.mode("append").parquet(ledger)

    hits = (
        ledger_table(spark, ledger).where(F.size("spans") > 0)
        .join(F.broadcast(wanted), ["kind", "version"], "left_semi")
        .dropDuplicates(["blob", "kind"])  # two runs at once may both have scanned a blob
        .groupBy("blob").agg(F.collect_list(F.struct("kind", "spans")).alias("found"))
    )
    # Written first, so that a blob held by very many paths is split by the join.
    hits = saved(hits, "secret-findings")
    return (
        rows.select("path", "blob").join(hits, "blob", "left")
        .select("path", "blob", F.map_from_entries(F.coalesce("found", F.array().cast(hits.schema["found"].dataType))).alias("findings"))
    )


def ledger_table(spark, ledger: str) -> DataFrame:
    """The ledger as it stands; empty if nothing was written there yet."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(ledger)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.read.schema(PAIR).parquet(ledger)
    return spark.createDataFrame([], PAIR)


def _ordered(found: DataFrame, kind: str, place: int):
    """Spans of one kind as structs that sort by start, then by the kind's place in the list of rules."""
    return F.transform(
        F.coalesce(found["findings"][kind], F.array().cast(FINDING)),
        lambda s: F.struct(s["start"].alias("start"), F.lit(place).alias("place"), s["end"].alias("end"), F.lit(kind).alias("kind")),
    )


def document_secrets(spark, folder: str) -> DataFrame:
    """Secrets in every document: counts per kind, all spans as ``kind:start:end``, and their SHA-256."""
    found = scan_with_ledger(spark.read.parquet(f"{folder}/documents.parquet"), path="doc_id")
    spans = F.flatten(F.array(*[_ordered(found, rule.kind, place) for place, rule in enumerate(RULES)]))
    listed = F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    counts = [
        F.when(F.col("findings")[r.kind].isNull(), 0).otherwise(F.size(F.col("findings")[r.kind])).cast("long").alias(f"n_{r.kind}")
        for r in RULES
    ]
    return found.select(F.col("path").alias("doc_id"), *counts, F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))
