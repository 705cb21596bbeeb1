"""Normalisation of free-text sheet and CSV headers to column names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from areastats.functions.values import col

# Characters replaced by '_' one for one; runs are not collapsed.
_SEPARATORS = re.compile(r"[ :\-]")


def normalize_header(name: str, drop: tuple[str, ...] = ()) -> str:
    """Lower-case; each space, colon or hyphen becomes '_'; ``drop`` strings
    (for example '.' or '_percent') are then deleted."""
    clean = _SEPARATORS.sub("_", name.lower())
    for fragment in drop:
        clean = clean.replace(fragment, "")
    return clean


def normalize_header_col(name: str | Column) -> Column:
    """Column version of :func:`normalize_header` without deletions."""
    return F.regexp_replace(F.lower(col(name)), r"[ :\-]", "_")


def normalized_names(names: list[str], drop: tuple[str, ...] = ()) -> list[str]:
    """Normalised names, rejecting two headers that normalise alike."""
    clean = [normalize_header(n, drop) for n in names]
    seen: dict[str, str] = {}
    for raw, new in zip(names, clean):
        if new in seen:
            raise ValueError(f"headers {seen[new]!r} and {raw!r} both normalise to {new!r}")
        seen[new] = raw
    return clean
