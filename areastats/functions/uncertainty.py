"""Margins of error of derived survey estimates.

Formulas follow the US Census Bureau's guidance for American Community Survey
data (*Understanding and Using ACS Data*, chapter 8).  MOEs are at the 90%
level, so a standard error is MOE / 1.645.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from areastats.functions.values import col

Z90 = 1.645


def moe_of_sum(estimate: str | Column, moe: str | Column,
               cond: Column | None = None) -> Column:
    """Aggregate: MOE of a sum of cells.

    sqrt(sum of squared MOEs), except that cells whose estimate is 0 add only
    the largest of their MOEs, once.  NULL when any selected MOE is NULL or no
    row is selected.
    """
    est, moe = col(estimate), col(moe)
    sel = F.lit(True) if cond is None else cond
    zero = F.coalesce(est == 0, F.lit(False))
    squares = F.sum(F.when(sel & ~zero, moe * moe))
    zero_max = F.max(F.when(sel & zero, moe))
    n_sel = F.count(F.when(sel, F.lit(1)))
    n_moe = F.count(F.when(sel, moe))
    total = F.coalesce(squares, F.lit(0.0)) + F.coalesce(zero_max * zero_max, F.lit(0.0))
    return F.when((n_sel == n_moe) & (n_sel > 0), F.sqrt(total))


def sum_parts(estimate: str | Column, moe: str | Column, cond: Column, name: str) -> list[Column]:
    """Aggregates of the cells selected by ``cond``, from which sums over any
    larger group follow without the cells: ``<name>`` (their sum), the squares
    of the MOEs and the largest MOE of a zero estimate.  Null values are skipped."""
    est, moe = col(estimate), col(moe)
    return [F.sum(F.when(cond, est)).alias(name),
            F.coalesce(F.sum(F.when(cond & (est != 0), moe * moe)), F.lit(0.0)).alias(f"{name}_squares"),
            F.max(F.when(cond & (est == 0), moe)).alias(f"{name}_zero")]


def merge_sum_parts(name: str, cond: Column | None = None) -> list[Column]:
    """Aggregate: the same three columns for a group of groups."""
    pick = (lambda c: F.col(c)) if cond is None else (lambda c: F.when(cond, F.col(c)))
    return [F.sum(pick(name)).alias(name), F.sum(pick(f"{name}_squares")).alias(f"{name}_squares"),
            F.max(pick(f"{name}_zero")).alias(f"{name}_zero")]


def moe_of_parts(name: str) -> Column:
    """MOE of a sum from its parts: cells with estimate 0 add only the largest
    of their MOEs, once.  Null without cells."""
    zero = F.coalesce(F.col(f"{name}_zero"), F.lit(0.0))
    return F.when(F.col(name).isNotNull(), F.sqrt(F.col(f"{name}_squares") + zero * zero))


def moe_of_proportion(numerator: str | Column, denominator: str | Column,
                      moe_numerator: str | Column, moe_denominator: str | Column) -> Column:
    """MOE of p = numerator / denominator when the numerator is a subset.

    sqrt(moe_num^2 - p^2 * moe_den^2) / den; when the radicand is negative the
    terms are added instead (the ratio formula).  NULL when the denominator is
    0 or any input is NULL.
    """
    num, den = col(numerator), col(denominator)
    mn, md = col(moe_numerator), col(moe_denominator)
    p = F.try_divide(num, den)
    radicand = mn * mn - p * p * md * md
    radicand = F.when(radicand < 0, mn * mn + p * p * md * md).otherwise(radicand)
    return F.try_divide(F.sqrt(radicand), den)


def moe_of_difference(moe_a: str | Column, moe_b: str | Column) -> Column:
    """MOE of a - b (or a + b): sqrt(moe_a^2 + moe_b^2)."""
    a, b = col(moe_a), col(moe_b)
    return F.sqrt(a * a + b * b)


def standard_error(moe: str | Column) -> Column:
    return col(moe) / F.lit(Z90)


def z_of_difference(a: str | Column, b: str | Column,
                    moe_a: str | Column, moe_b: str | Column) -> Column:
    """z statistic of b - a from the two 90% MOEs; NULL on a zero denominator."""
    se_a, se_b = standard_error(moe_a), standard_error(moe_b)
    return F.try_divide(col(b) - col(a), F.sqrt(se_a * se_a + se_b * se_b))


def is_significant(z: str | Column) -> Column:
    """|z| > 1.645 (90% level); NULL when z is NULL."""
    return F.abs(col(z)) > F.lit(Z90)
