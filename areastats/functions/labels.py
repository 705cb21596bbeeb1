"""Parsing of variable labels and table concepts.

A label is a ``!!``-separated path such as ``Estimate!!Total:!!Male:!!5 to 9
years``; totals, subtotals and leaves of a table are rows of the same table
told apart by the depth of their path.  Concepts name the table and, for race
iterations, the population group in parentheses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from areastats.functions.values import col

PATH_SEPARATOR = "!!"


def label_path(label: str | Column, drop_colons: bool = True) -> Column:
    """Label split into its segments, optionally after deleting every ':'."""
    text = col(label)
    if drop_colons:
        text = F.regexp_replace(text, ":", "")
    return F.split(text, PATH_SEPARATOR)


def path_segment(path: str | Column, index: int) -> Column:
    """0-based segment of a path; NULL past the end (never an error)."""
    return F.get(col(path), index)


def group_in_concept(concept: str | Column) -> Column:
    """Text of the last parenthesis of a concept that does not name dollars.

    ``... (IN 2019 INFLATION-ADJUSTED DOLLARS) (ASIAN ALONE HOUSEHOLDER)``
    gives ``ASIAN ALONE HOUSEHOLDER``; NULL when there is none.
    """
    groups = F.regexp_extract_all(col(concept), F.lit(r"\(([^()]*)\)"), 1)
    kept = F.filter(groups, lambda g: ~g.contains("DOLLARS"))
    return F.when(F.size(kept) > 0, F.element_at(kept, -1))


def householder_race(concept: str | Column, default: str = "Overall") -> Column:
    """Race of the householder as shown in income tables.

    The text after the second '(' of the concept, with each space-separated
    word capitalised, then ')', 'Householder' and 'Alone' removed and outer
    spaces trimmed.  ``default`` when the concept has no second parenthesis.
    """
    c = col(concept)
    after_second = F.regexp_extract(c, r"^[^(]*\([^(]*\((.*)$", 1)
    has_second = c.rlike(r"^[^(]*\([^(]*\(")
    text = F.initcap(after_second)
    for fragment in (r"\)", "Householder", "Alone"):
        text = F.regexp_replace(text, fragment, "")
    return F.when(has_second, F.trim(text)).otherwise(F.lit(default))


def age_bounds(age_label: str | Column) -> tuple[Column, Column]:
    """Numeric (start, end) of an age label such as '5 to 9 years'.

    'Under A years' gives (0, A); 'A to B years' and 'A and B years' give
    (A, B); 'A years' gives (A, A); 'A years and over' gives (A, 500).
    """
    s = col(age_label)

    def num(pattern: str, group: int = 1) -> Column:
        return F.regexp_extract(s, pattern, group).try_cast("int")

    under = r"^Under (\d+) years$"
    between = r"^(\d+) (?:to|and) (\d+) years$"
    single = r"^(\d+) years$"
    over = r"^(\d+) years and over$"
    start = (F.when(s.rlike(under), F.lit(0))
             .when(s.rlike(between), num(between))
             .when(s.rlike(single), num(single))
             .when(s.rlike(over), num(over)))
    end = (F.when(s.rlike(under), num(under))
           .when(s.rlike(between), num(between, 2))
           .when(s.rlike(single), num(single))
           .when(s.rlike(over), F.lit(500)))
    return start, end
