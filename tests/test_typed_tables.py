"""Typed tables against one pass over the whole log in plain Python."""

import collections
import datetime as dt
import json
import os

from changelens.schemas import RECORD_SCHEMA
from changelens.sources.changelog import BUS_OPTIONS, bus_records, stream_changelog

NAMES = ("change_records", "master_changes", "profile_changes")
KINDS = {"MicroTimestamp": "timestamp", "Date": "date", "MicroTime": "string"}
PLAIN = {"string": "string", "boolean": "boolean", "int32": "int", "int64": "bigint", "double": "double"}


def profiled(records):
    """``(topic, column): (type, filled, distinct)`` from ``topic, key, offset, value``."""
    last, columns = {}, {}
    for topic, key, offset, value in records:
        payload = None
        if value is not None:
            try:
                envelope = json.loads(value)
                payload = envelope["payload"]
                assert payload["op"] in "cudr" and isinstance(payload["source"], dict)
            except (ValueError, TypeError, KeyError, AssertionError):
                continue
            for block in (envelope.get("schema") or {}).get("fields", []):
                for f in block.get("fields", []) if block["field"] == "after" else []:
                    columns[topic, f["field"]] = KINDS.get((f.get("name") or "").rsplit(".", 1)[-1], PLAIN.get(f["type"]))
        if offset >= last.get((topic, key), (-1,))[0]:
            last[topic, key] = (offset, None if payload is None or payload["op"] == "d" else payload["after"])
    values = collections.defaultdict(list)
    for (topic, _), (_, row) in last.items():
        for name, v in (row or {}).items():
            if v is not None:
                values[topic, name].append(v)
    return {k: (kind, len(values[k]), len(set(values[k]))) for k, kind in columns.items()}


def made_up(offset, key, op, after, fields):
    value = {"schema": {"fields": [{"field": "after", "fields": [{"field": n, "type": t} for n, t in fields.items()]}]},
             "payload": {"op": op, "source": {"lsn": offset}, "after": after}}
    return ("rpt.s.t", 0, offset, dt.datetime(2026, 3, 1), key, json.dumps(value))


def test_bus_messages_become_records(spark):
    """No bus is needed: another built-in source shows which options reach the connector."""
    message = ("t", 0, 5, dt.datetime(2026, 3, 1), bytearray(b'{"k":1}'), None, 7)
    sent = spark.createDataFrame([message], "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary, headers int")
    assert bus_records(sent).collect() == [("t", 0, 5, dt.datetime(2026, 3, 1), '{"k":1}', None)]
    seen = {}

    class Reader:
        def format(self, fmt):
            seen["format"] = fmt
            return self

        def options(self, **options):
            seen.update(options)
            return self

        def load(self):
            return sent

    class Session:
        readStream = Reader()

    assert stream_changelog(Session(), {"subscribe": "t", "startingOffsets": "latest"}).columns == RECORD_SCHEMA.names
    assert seen == {**BUS_OPTIONS, "format": "kafka", "subscribe": "t", "startingOffsets": "latest"}
