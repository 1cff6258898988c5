"""Reading change logs and decoding change envelopes.

A change-record table has one row per message-bus record:
``topic, partition, offset, timestamp, key, value``.  ``value`` is the JSON
envelope ``{schema, payload: {before, after, source, op, ts_ms}}``, or null
for a tombstone (delete marker).  ``(topic, partition, offset)`` names a
record; a redelivered record repeats it with identical content.

Decoding parses each envelope exactly once with ``from_json`` against a
declared type, so malformed text costs one parse and valid text yields typed
columns that later steps can prune.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelens.schemas import TABLES, SourceTable, envelope_type
from changelens.session import split_scans_finely

DEFAULT_PREFIX = "rpt"
VALID_OPS = ("c", "u", "d", "r")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One parquet table ``<folder>/<name>.parquet``."""
    split_scans_finely(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


#: Read a topic from its beginning, and fail rather than skip records that the bus no longer has.
BUS_OPTIONS = {"startingOffsets": "earliest", "failOnDataLoss": "true"}


def bus_records(messages: DataFrame) -> DataFrame:
    """Messages of a bus, key and value as bytes, as change records."""
    text = lambda c: F.col(c).cast("string").alias(c)
    return messages.select("topic", "partition", "offset", "timestamp", text("key"), text("value"))


def stream_changelog(spark: SparkSession, options: dict[str, str], fmt: str = "kafka") -> DataFrame:
    """The change log as it arrives on a message bus, for any stream of this library.

    ``options`` are those of the connector, such as ``subscribePattern`` and
    ``kafka.bootstrap.servers``; they override ``BUS_OPTIONS``. The range of
    offsets that a micro-batch takes is kept with the stream's progress.
    """
    return bus_records(spark.readStream.format(fmt).options(**{**BUS_OPTIONS, **options}).load())


def read_changelog(spark: SparkSession, options: dict[str, str], fmt: str = "kafka") -> DataFrame:
    """What a message bus holds now; ``options`` as for :func:`stream_changelog`."""
    return bus_records(spark.read.format(fmt).options(**{**BUS_OPTIONS, **options}).load())


def topic_of(table: str, prefix: str = DEFAULT_PREFIX) -> str:
    """Topic that carries the changes of ``schema.table``."""
    return f"{prefix}.{table}" if prefix else table


def include_tables(records: DataFrame, tables: Iterable[str], prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Keep the changes of the listed ``schema.table`` names only (pushed to the scan)."""
    return records.where(F.col("topic").isin([topic_of(t, prefix) for t in tables]))


def route_topics(records: DataFrame, prefix: str = DEFAULT_PREFIX, target_prefix: str = "") -> Column:
    """Target name of each record: its topic without the bus prefix, optionally re-prefixed."""
    bare = F.regexp_replace(F.col("topic"), f"^{prefix}\\.", "") if prefix else F.col("topic")
    return F.concat(F.lit(target_prefix), bare) if target_prefix else bare


def decode(
    records: DataFrame,
    table: SourceTable | None = None,
    row_type: T.DataType | None = None,
    keep_value: bool = False,
) -> DataFrame:
    """Parse envelopes and classify every record.

    Adds ``is_tombstone``, ``valid``, ``reason`` (null when valid), ``op``,
    ``source_ts_ms`` (timestamp), ``source_lsn``, ``source_schema``,
    ``source_table``, ``qualified_table`` and, when a row type is given,
    ``before`` and ``after`` structs (``row_type`` overrides the row type,
    e.g. a map to see which members are present).  ``value`` is dropped
    unless ``keep_value``, so the raw text (which embeds a schema per message)
    never travels through a shuffle.

    A record is valid when it is a tombstone, or JSON whose ``payload`` is an
    object with ``op`` in c/u/d/r and an object ``source``.

    Records that are decoded already are returned as they are, so several
    steps can share one stored parse.
    """
    if "valid" in records.columns:
        return records
    envelope = envelope_type(row_type if row_type is not None else (table.json_type() if table else None))
    # Inside brackets the parser reads the text to its end, so nothing may follow the envelope.
    documents = F.from_json(F.concat(F.lit("["), F.col("value"), F.lit("]")), T.ArrayType(envelope))
    # The parse sits behind a one-element generator: the optimizer may not
    # push later filters on decoded fields below it, which would copy the
    # parse into every conjunct and run it several times per record.
    parsed = records.select(*records.columns, F.explode(F.array(documents)).alias("_documents"))
    # Trimming goes through the whole text, so it is left to the few that end in white space.
    closed = F.col("value").endswith("}") | F.rtrim("value", F.lit(" \t\r\n")).endswith("}")
    whole = (F.size("_documents") == 1) & closed
    p = F.when(whole, F.get("_documents", 0)["payload"])
    tomb = F.col("value").isNull()
    is_json = F.get_json_object("value", "$").isNotNull() & (whole | ~F.ltrim("value", F.lit(" \t\r\n")).startswith("{"))
    op = p.getField("op")
    source = p.getField("source")
    reason = (
        F.when(tomb, F.lit(None))
        .when(p.isNull() & ~F.coalesce(is_json, F.lit(False)), F.lit("not JSON"))
        .when(p.isNull(), F.lit("payload null, missing or not an object"))
        .when(op.isNull() | ~op.isin(*VALID_OPS), F.lit("op missing or unknown"))
        .when(source.isNull(), F.lit("source missing"))
    )
    cols = [
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp"),
        F.col("key"),
        tomb.alias("is_tombstone"),
        reason.alias("reason"),
        op.alias("op"),
        F.timestamp_millis(source.getField("ts_ms")).alias("source_ts_ms"),
        source.getField("lsn").alias("source_lsn"),
        source.getField("schema").alias("source_schema"),
        source.getField("table").alias("source_table"),
        F.when(tomb, F.regexp_replace(F.col("topic"), r"^[^.]*\.", "")).otherwise(F.concat_ws(".", source.getField("schema"), source.getField("table"))).alias(
            "qualified_table"
        ),
    ]
    if table is not None or row_type is not None:
        cols += [p.getField("before").alias("before"), p.getField("after").alias("after")]
    if keep_value:
        cols.append(F.col("value"))
    out = parsed.select(*cols)
    return out.withColumn("valid", F.col("reason").isNull())


def key_payload_json(key: Column | str = "key") -> Column:
    """``payload`` member of a JSON key, re-serialised compactly in key order."""
    return F.get_json_object(F.col(key) if isinstance(key, str) else key, "$.payload")


def extract_key(key: Column | str, field: str) -> Column:
    """Reduce a JSON key to one primitive member of its payload (a document id)."""
    return F.get_json_object(F.col(key) if isinstance(key, str) else key, f"$.payload.{field}")


def composite_id(pairs: list[tuple[str, Column]]) -> Column:
    """``k1-v1_k2-v2`` document id from a compound key."""
    return F.concat_ws("_", *[F.concat(F.lit(f"{name}-"), value.cast("string")) for name, value in pairs])


def is_deleted() -> Column:
    """A tombstone or a delete event ends a key's row."""
    return F.col("is_tombstone") | (F.coalesce(F.col("op"), F.lit("")) == "d")


def unwrap_changes(decoded: DataFrame) -> DataFrame:
    """Envelope to row: ``after.*`` for creates/updates/reads, tombstones kept, delete events dropped."""
    keep = decoded.where(F.col("valid") & (F.col("is_tombstone") | (F.col("op") != "d")))
    return keep.select("topic", "partition", "offset", "key", "is_tombstone", "after.*")


def add_source_fields(decoded: DataFrame, prefix: str = "source_") -> DataFrame:
    """Envelope metadata as row columns (``source_ts_ms``, ``source_table``, ``source_lsn``)."""
    renames = {"source_ts_ms": "ts_ms", "source_table": "table", "source_lsn": "lsn"}
    out = decoded
    for have, short in renames.items():
        if prefix + short != have:
            out = out.withColumnRenamed(have, prefix + short)
    return out


def unwrap_with_op(decoded: DataFrame) -> DataFrame:
    """``after`` plus commit time, qualified ``schema.table`` and operation code."""
    return decoded.where("valid AND NOT is_tombstone").select(
        "after.*",
        F.col("source_ts_ms").alias("ts_ms"),
        F.col("qualified_table").alias("table"),
        F.col("op"),
    )


def table_spec(name: str) -> SourceTable:
    return TABLES[name]


def extract_field(decoded: DataFrame, field: str) -> DataFrame:
    """Replace the row by one member of a struct column (``payload`` then ``after``, say).

    A null or missing member gives a null row; applied to ``after``, a
    delete event (no ``after``) becomes a tombstone.
    """
    from changelens.functions.times import has_path

    value = F.col(field) if has_path(decoded, field) else F.lit(None)
    return decoded.withColumn("_row", value).withColumn("is_tombstone", F.col("_row").isNull())


def nested_field(df: DataFrame, path: str) -> Column:
    """Dotted-path read; a step missing from the schema gives a null literal."""
    from changelens.functions.times import has_path

    return F.col(path) if has_path(df, path) else F.lit(None)


def apply_chain(df: DataFrame, steps) -> DataFrame:
    """Run ``DataFrame -> DataFrame`` steps in order (each may work on key or value columns)."""
    for step in steps:
        df = df.transform(step)
    return df
