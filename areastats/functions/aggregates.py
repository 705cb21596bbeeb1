"""Aggregate expressions with the null rules of the indicators.

Spark's ``sum`` skips NULLs; the indicators need a sum that is NULL as soon
as any contributing cell is NULL.  All expressions here are decomposable
(sums, counts, max), so Spark computes them partially on the map side before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from areastats.functions.values import col


def _when(cond: Column | None, value: Column) -> Column:
    return value if cond is None else F.when(cond, value)


def count_where(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def strict_sum(value: str | Column, cond: Column | None = None,
               expected: int | None = None) -> Column:
    """Sum of ``value`` over the rows selected by ``cond``.

    NULL when any selected row has a NULL value, and, when ``expected`` is
    given, also when fewer than ``expected`` rows were selected (an absent
    cell counts as missing).  NULL when no row is selected.
    """
    value = col(value)
    selected = F.count(_when(cond, F.lit(1)))
    present = F.count(_when(cond, value))
    ok = selected == present
    if expected is not None:
        ok = ok & (present == F.lit(expected))
    return F.when(ok & (present > 0), F.sum(_when(cond, value)))


def skip_null_sum(value: str | Column, cond: Column | None = None) -> Column:
    """Sum ignoring NULLs; 0 when every selected value is NULL."""
    return F.coalesce(F.sum(_when(cond, col(value))), F.lit(0.0))


def pick(value: str | Column, cond: Column) -> Column:
    """The value of the single row selected by ``cond`` (NULL if none)."""
    return F.max(F.when(cond, col(value)))


def has_rows(cond: Column) -> Column:
    """True when at least one row satisfies ``cond``."""
    return count_where(cond) > 0
