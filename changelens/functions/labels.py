"""Display columns of reports: scripted fields, label maps, truncation, units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def center_code(c: str | Column) -> Column:
    """First five characters of a registration id: the registering centre."""
    return F.substring(_c(c), 1, 5)


def label_codes(c: str | Column, mapping: dict[str, str], unknown: str | None = None) -> Column:
    """Code to display label; unknown codes take ``unknown`` or stay as they are."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    fallback = F.lit(unknown) if unknown is not None else _c(c)
    return F.when(_c(c).isNull(), F.lit(None)).otherwise(F.coalesce(F.try_element_at(m, _c(c)), fallback))


def truncate_label(c: str | Column, n: int = 8, ellipsis: str = "...") -> Column:
    """Text longer than n characters becomes its first n characters and an ellipsis."""
    return F.when(F.length(_c(c)) > n, F.concat(F.substring(_c(c), 1, n), F.lit(ellipsis))).otherwise(_c(c))


# Binary units of a byte measure, smallest first.
BYTE_UNITS = ("B", "KB", "MB", "GB", "TB")


def format_bytes(c: str | Column, decimals: int = 2) -> Column:
    """A byte count in base-1024 units with fixed decimals, such as ``1.50 KB``."""
    v = _c(c).cast("double")
    out = None
    for i, unit in enumerate(BYTE_UNITS):
        scaled = F.concat(F.format_number(v / F.lit(1024.0**i), decimals), F.lit(" " + unit))
        # Wrapping grows outward, so the largest unit is tested first.
        out = scaled if out is None else F.when(F.abs(v) >= F.lit(1024.0**i), scaled).otherwise(out)
    return F.when(v.isNull(), F.lit(None)).otherwise(out)


def format_number(c: str | Column, decimals: int = 0) -> Column:
    """A plain number with thousands separators and fixed decimals."""
    return F.format_number(_c(c).cast("double"), decimals)


def format_measure(c: str | Column, kind: str = "number", decimals: int | None = None) -> Column:
    """Report column as bytes (2 decimals by default) or as a number (0 decimals)."""
    if kind == "bytes":
        return format_bytes(c, 2 if decimals is None else decimals)
    return format_number(c, 0 if decimals is None else decimals)
