"""Long/wide reshaping with explicit value lists and strict duplicate rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def single_value(value: Column, what: str) -> Column:
    """Aggregate: the one distinct non-NULL value of a cell, failing the job
    when two different values meet in it (a pivot never silently picks one)."""
    lo, hi = F.min(value), F.max(value)
    return F.when(lo != hi, F.raise_error(F.lit(f"conflicting values in one {what} cell"))
                  ).otherwise(lo)


def pivot_strict(df: DataFrame, ids: Sequence[str], key: str, keys: Sequence[object],
                 value: str, prefix: str = "") -> DataFrame:
    """Long to wide with a column ``<prefix><k>`` per listed key value.

    One grouped aggregation with a conditional cell per key, so the shuffle is
    keyed by ``ids`` and partially aggregated on the map side.  Absent cells
    are NULL; conflicting values fail the job.
    """
    cells = [single_value(F.when(F.col(key) == F.lit(k), F.col(value)), f"{prefix}{k}")
             .alias(f"{prefix}{k}") for k in keys]
    return df.groupBy(*ids).agg(*cells)


def unpivot_long(df: DataFrame, ids: Sequence[str], columns: dict[str, str],
                 name: str, value: str) -> DataFrame:
    """Wide to long keeping NULL values: ``columns`` maps a source column to
    the label written into ``name``."""
    renamed = df.select(*ids, *[F.col(c).alias(label) for c, label in columns.items()])
    return renamed.unpivot(list(ids), list(columns.values()), name, value)


def split_to_columns(df: DataFrame, column: str, names: Sequence[str | None],
                     separator: str) -> DataFrame:
    """Split ``column`` on a regex into named columns; short input pads with
    NULL, extra pieces are dropped and a ``None`` name skips its piece."""
    parts = F.split(F.col(column), separator)
    return df.select("*", *[F.get(parts, i).alias(n) for i, n in enumerate(names) if n])
