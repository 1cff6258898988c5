"""Epoch conversions and event-time selection.

Change messages carry times as integers: epoch milliseconds (commit time),
epoch microseconds (``MicroTimestamp`` columns), epoch days (``Date``) and
microseconds since midnight (``MicroTime``).  Stored tables keep typed
timestamps truncated toward zero to milliseconds; text is produced on export.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default text form of an instant: ISO-8601 in UTC with milliseconds.
DEFAULT_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
DEFAULT_DATE_FORMAT = "yyyy-MM-dd"
TIME_OF_DAY_FORMAT = "HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_to_timestamp(c: Column | str) -> Column:
    """Epoch microseconds to a timestamp truncated toward zero to milliseconds.

    ``%`` keeps the sign of the dividend, so ``c - c % 1000`` truncates toward
    zero for negative values too (``timestamp_micros`` alone would keep the
    sub-millisecond part).
    """
    c = _col(c)
    return F.timestamp_micros(c - c % F.lit(1000))


def millis_to_timestamp(c: Column | str) -> Column:
    return F.timestamp_millis(_col(c))


def format_epoch_millis(c: Column | str, fmt: str = DEFAULT_INSTANT_FORMAT) -> Column:
    """Epoch milliseconds to UTC text; null stays null."""
    return F.date_format(F.timestamp_millis(_col(c)), fmt)


def format_epoch_micros(c: Column | str, fmt: str = DEFAULT_INSTANT_FORMAT) -> Column:
    """Epoch microseconds to UTC text, truncated toward zero to milliseconds."""
    return F.date_format(micros_to_timestamp(c), fmt)


def format_epoch_days(c: Column | str, fmt: str = DEFAULT_DATE_FORMAT) -> Column:
    """Epoch days to date text."""
    return F.date_format(F.date_from_unix_date(_col(c)), fmt)


def format_time_of_day(c: Column | str) -> Column:
    """Microseconds since midnight to ``HH:mm:ss``."""
    return format_epoch_micros(c, TIME_OF_DAY_FORMAT)


def utc_instant(value: dt.datetime | str) -> Column:
    """A given instant as a timestamp; without a time zone it is UTC (text: the session's zone, which is UTC)."""
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def in_range(ts: Column | str, start: dt.datetime | str | None = None, end: dt.datetime | str | None = None) -> Column:
    """Whether a time lies in a range, both ends included; a side left out is open. Null times are outside."""
    inside = _col(ts).isNotNull()
    if start is not None:
        inside = inside & (_col(ts) >= utc_instant(start))
    if end is not None:
        inside = inside & (_col(ts) <= utc_instant(end))
    return inside


def select_timestamp(df: DataFrame, order: list[str], skip_empty: bool = True) -> Column:
    """First usable value among the candidate paths, in priority order.

    Paths missing from the schema are skipped.  With ``skip_empty`` an empty
    string is passed over unless it is the last present candidate (the
    typed-record behaviour); without it the first non-null value wins.
    Returns a null literal when no candidate exists; callers that need a value
    flag such rows (see ``sources.changelog.validate``).
    """
    present = [p for p in order if has_path(df, p)]
    if not present:
        return F.lit(None)
    cols = []
    for i, p in enumerate(present):
        c = F.col(p)
        last = i == len(present) - 1
        if skip_empty and not last and _is_string(df, p):
            c = F.nullif(c, F.lit(""))
        cols.append(c)
    return F.coalesce(*cols) if len(cols) > 1 else cols[0]


def first_present(df: DataFrame, json_col: str, fields: list[str], fallback: str = "none"):
    """First member of a JSON object that exists, even when its value is null.

    Returns ``(value, used_field)`` columns: the raw member text of the chosen
    field and its name, or null and ``fallback`` when none exists.
    """
    keys = F.json_object_keys(F.col(json_col))
    value = F.lit(None).cast("string")
    used = F.lit(fallback)
    for f in reversed(fields):
        present = F.coalesce(F.array_contains(keys, F.lit(f)), F.lit(False))
        value = F.when(present, F.get_json_object(F.col(json_col), f"$.{f}")).otherwise(value)
        used = F.when(present, F.lit(f)).otherwise(used)
    return value, used


def has_path(df: DataFrame, path: str) -> bool:
    """Whether a dotted path resolves in the DataFrame's schema."""
    dtype = df.schema
    for part in path.split("."):
        names = {f.name: f.dataType for f in getattr(dtype, "fields", [])}
        if part not in names:
            return False
        dtype = names[part]
    return True


def _is_string(df: DataFrame, path: str) -> bool:
    dtype = df.schema
    for part in path.split("."):
        dtype = {f.name: f.dataType for f in dtype.fields}[part]
    return dtype.typeName() == "string"


def week_start(ts: Column | str) -> Column:
    """Monday (UTC) of the week holding the instant."""
    return F.to_date(F.date_trunc("week", _col(ts)))


def day_of(ts: Column | str) -> Column:
    """UTC date of an instant (the session zone is UTC)."""
    return F.to_date(_col(ts))
