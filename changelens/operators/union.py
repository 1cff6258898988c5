"""Reading several current-state tables as one (a name pattern over tables)."""

from __future__ import annotations

import fnmatch

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_pattern(tables: dict[str, DataFrame], pattern: str, name_col: str = "source_index") -> DataFrame:
    """All tables whose name matches ``pattern`` (``*`` wildcards), stacked without de-duplication.

    Columns missing from a table are null; ``name_col`` records where each
    row came from.  A pattern without a wildcard names exactly one table.
    """
    chosen = [n for n in sorted(tables) if fnmatch.fnmatchcase(n, pattern)]
    if not chosen:
        raise ValueError(f"no table matches {pattern!r}")
    out = None
    for n in chosen:
        df = tables[n].withColumn(name_col, F.lit(n))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out
