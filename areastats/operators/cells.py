"""Current cells: the latest fetch of every published estimate.

The landed fetches hold repeated rows and re-fetches of the same cell.  The
current value of a cell ``(survey, year, geoid, variable)`` is the row with
the latest ``fetched_at``; annotation codes become NULL.

Scale notes: callers pass the survey, years, levels, tables or variables they
need, and those predicates are applied before the deduplication, so they are
pushed into the Parquet scan and the single shuffle of this step only moves
the rows a query uses.  The deduplication is a hash aggregate on the full
cell key, which spreads even a geography or table holding a large share of
all rows over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastats.functions.labels import label_path
from areastats.functions.values import clean_value

CELL_COLUMNS = ("survey", "year", "geo_level", "geoid", "name", "table_id",
                "variable", "estimate", "moe", "fetched_at")
# Order of rows inside landed files: a scan for one table's variables reads
# few row groups.
LANDED_ORDER = ("survey", "year", "geo_level", "table_id", "variable", "geoid")
# Estimates that a task sorts or aggregates at once (some 100 MB).
TASK_ROWS = 250_000


def select_fetches(raw: DataFrame, *, survey: str | Sequence[str] | None = None,
                   years: Iterable[int] | tuple[int, int] | None = None,
                   geo_levels: Sequence[str] | None = None,
                   table_ids: Sequence[str] | None = None,
                   variables: Sequence[str] | None = None,
                   variable_pattern: str | None = None,
                   year_range: tuple[int, int] | None = None) -> DataFrame:
    """Filter raw fetches on the scan's partition-like columns."""
    df = raw
    if survey is not None:
        surveys = [survey] if isinstance(survey, str) else list(survey)
        df = df.where(F.col("survey").isin(surveys))
    if year_range is not None:
        df = df.where(F.col("year").between(year_range[0], year_range[1]))
    if years is not None:
        df = df.where(F.col("year").isin(list(years)))
    if geo_levels is not None:
        df = df.where(F.col("geo_level").isin(list(geo_levels)))
    if table_ids is not None:
        df = df.where(F.col("table_id").isin(list(table_ids)))
    if variables is not None:
        df = df.where(F.col("variable").isin(list(variables)))
    if variable_pattern is not None:
        df = df.where(F.col("variable").rlike(variable_pattern))
    return df


def dealt_by_range(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` range-partitioned on ``columns``, about TASK_ROWS in each
    part; few rows are dealt to every core.

    The number of parts follows the number of rows, so what a task sorts or
    aggregates fits its memory however large the table is."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartitionByRange(max(cores, rows.count() // TASK_ROWS + 1), *columns)


def latest_fetch(fetches: DataFrame) -> DataFrame:
    """One row per cell key holding its latest fetch, codes read as NULL.

    Rows equal in key and ``fetched_at`` are copies, so ties cannot disagree.
    ``geo_level`` follows from ``geoid`` and ``table_id`` from ``variable``,
    so they ride along as grouping columns.  Unused outputs (for example
    ``name``) are pruned by the optimizer, which keeps the aggregate a hash
    aggregate with map-side partial aggregation.  When ``name`` is kept the
    text buffer makes it a sort aggregate; the keys are listed in landed
    order so that sort also serves the landed table's layout.
    """
    return (fetches
            .groupBy("survey", "year", "geo_level", "table_id", "variable", "geoid")
            .agg(F.max_by("name", "fetched_at").alias("name"),
                 F.max_by(clean_value("estimate"), "fetched_at").alias("estimate"),
                 F.max_by(clean_value("moe"), "fetched_at").alias("moe"),
                 F.max("fetched_at").alias("fetched_at"))
            .select(*CELL_COLUMNS))


def all_current_cells(raw: DataFrame) -> DataFrame:
    """Latest fetch of every cell of the whole table.

    Few cells are fetched twice, so aggregating a scan's rows before the shuffle
    would hold nearly all of them in memory and save nothing."""
    return latest_fetch(dealt_by_range(raw, *LANDED_ORDER))


def current_cells(raw: DataFrame, **filters) -> DataFrame:
    """Latest fetch of every cell selected by ``filters`` (see select_fetches)."""
    return latest_fetch(select_fetches(raw, **filters))


def parse_dictionary(dictionary: DataFrame) -> DataFrame:
    """Dictionary with ``variable``, ``table_id``, colon-free ``path`` and ``depth``."""
    path = label_path("label")
    return dictionary.select(
        "survey", "year", F.col("name").alias("variable"),
        F.substring_index("name", "_", 1).alias("table_id"),
        "label", path.alias("path"), F.size(path).alias("depth"), "concept")


def labelled_current_cells(raw: DataFrame, dictionary: DataFrame, *,
                           survey: str, year: int | None = None,
                           label_year: int | None = None,
                           cell_filter=None, derive: dict | None = None,
                           **filters) -> DataFrame:
    """Current cells joined to their labels.

    ``label_year`` labels every year with one year's dictionary (by variable
    code); by default each cell is labelled by its own year.  ``cell_filter``
    is a predicate on the parsed dictionary (path, depth, concept, ...): the
    dictionary is filtered first and then used twice, as a semi-join before
    the deduplication shuffle (so unneeded cells are never shuffled) and as
    the label join after it.  The dictionary holds one row per variable of a
    survey and year; it is joined without a hint, so Spark broadcasts it when
    its size statistic is under the broadcast threshold and shuffles
    otherwise.

    ``derive`` maps new column names to expressions over the parsed
    dictionary (path, depth, label, concept, ...).  They are computed once
    per variable on the dictionary rather than once per cell, and may be
    used in ``cell_filter``.
    """
    years = None if year is None else [year]
    labels = parse_dictionary(dictionary).where(F.col("survey") == survey)
    if label_year is not None:
        labels = labels.where(F.col("year") == label_year).drop("year", "survey")
        keys = ["variable"]
    else:
        if year is not None:
            labels = labels.where(F.col("year") == year)
        labels = labels.drop("survey")
        keys = ["year", "variable"]
    if derive:
        labels = labels.withColumns(derive)
    if cell_filter is not None:
        labels = labels.where(cell_filter)
    labels = labels.drop("table_id")
    fetches = select_fetches(raw, survey=survey, years=years, **filters)
    if cell_filter is not None:
        fetches = fetches.join(labels.select(*keys), keys, "left_semi")
    cells = latest_fetch(fetches)
    how = "inner" if cell_filter is not None else "left"
    return cells.join(labels, keys, how)
