"""Change logs read by plain Python, to check jobs against."""

import json
import os


def log(spark, folder, *names):
    """Valid records once each: topic, key, offset, bus time, payload (None for a tombstone)."""
    seen = {}
    for name in names:
        for r in spark.read.parquet(os.path.join(folder, f"{name}.parquet")).collect():
            payload = None
            if r.value is not None:
                try:
                    payload = json.loads(r.value)["payload"]
                    assert payload["op"] in tuple("cudr") and isinstance(payload["source"], dict)
                except (ValueError, KeyError, TypeError, AssertionError):
                    continue
            seen[r.topic, r.partition, r.offset] = (r.topic, r.key, r.offset, r.timestamp, payload)
    return list(seen.values())


def current(records, *tables):
    """``(table, row)`` of every key whose last record is no delete."""
    last = {}
    for topic, key, offset, _, payload in records:
        if topic.removeprefix("rpt.") in tables and offset >= last.get((topic, key), (-1,))[0]:
            last[topic, key] = (offset, payload)
    return [(t.removeprefix("rpt."), p["after"]) for (t, _), (_, p) in last.items() if p and p["op"] != "d"]
