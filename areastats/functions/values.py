"""Null rules, safe arithmetic, rounding and code formatting."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Published annotation codes (-666666666, -555555555, -222222222, ...) are all
# below this value; such an estimate or MOE means "not available".
ANNOTATION_FLOOR = -100000000.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_value(c: str | Column) -> Column:
    """The value, or NULL when it is an annotation code."""
    c = col(c)
    return F.when(c >= F.lit(ANNOTATION_FLOOR), c)


def is_annotated(c: str | Column) -> Column:
    """True when the value is an annotation code (never NULL)."""
    return F.coalesce(col(c) < F.lit(ANNOTATION_FLOOR), F.lit(False))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator; NULL when either is NULL or the denominator is 0."""
    return F.try_divide(col(numerator), col(denominator))


def percent(numerator: str | Column, denominator: str | Column) -> Column:
    """100 * numerator / denominator with the null rules of :func:`ratio`."""
    return ratio(numerator, denominator) * F.lit(100.0)


def round_half_even(c: str | Column, digits: int = 1) -> Column:
    """Round to ``digits`` decimals with ties to even (81.25 -> 81.2).

    ``rint`` on the scaled value rounds the binary double exactly as it is, so
    a value that prints as a tie but is stored just above it rounds up.
    """
    scale = F.lit(10.0 ** digits)
    return F.rint(col(c) * scale) / scale


def pad_code(c: str | Column, width: int) -> Column:
    """Numeric or text code as text, left-padded with zeros to ``width``."""
    return F.lpad(col(c).cast("string"), width, "0")


def to_number(c: str | Column) -> Column:
    """Text to double (exponent form allowed); NULL when malformed."""
    return col(c).try_cast("double")


def not_in(c: str | Column, values: Iterable[object]) -> Column:
    """Negated membership that keeps NULLs (a NULL is "not in" any list)."""
    return ~F.coalesce(col(c).isin(list(values)), F.lit(False))


def safe_log10(c: str | Column) -> Column:
    """Base-10 logarithm; NULL for NULL, zero or negative input."""
    c = col(c)
    return F.when(c > 0, F.log10(c))
