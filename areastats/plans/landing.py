"""Landing fetched estimates: the current-cell table, merging new fetches,
fetch quality, change detection, cell reliability and table scans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.functions.aggregates import count_where
from areastats.functions.labels import label_path
from areastats.functions.uncertainty import standard_error
from areastats.functions.values import clean_value, is_annotated
from areastats.operators.cells import CELL_COLUMNS, all_current_cells, current_cells
from areastats.operators.merge import land_fetches, merge_batch, read_watermark, save_watermark, write_landed
from areastats.schemas import ESTIMATES
from areastats.session import new_work_folder
from areastats.sources import tables


def land_estimates(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """One current cell per survey, year, geography and variable, written to
    ``output`` (default: a new folder under the shared folder) partitioned by
    survey, year and level, and returned as written.

    Writing to an existing ``output`` replaces only the partitions present in
    this input, so rerunning on the same fetches is idempotent.
    """
    landed = land_fetches(tables.estimates(spark, root))
    output = output or new_work_folder(spark, "landed-estimates")
    write_landed(landed, output)
    return spark.read.schema(ESTIMATES).parquet(output).select(*CELL_COLUMNS)


def merge_estimate_fetches(spark: SparkSession, root: str, output: str | None = None,
                           since: dt.datetime | None = None) -> DataFrame:
    """Merge the fetches into a landed table, the earlier half of their time
    first and then the later one, and return the final table.

    The merge changes nothing when it is repeated, so no fetch is ever skipped
    for having been seen.  ``since`` limits the scan to fetches from that time
    on, for callers who know that older ones have been merged.  ``output``
    defaults to a new folder under the session's shared folder.
    """
    raw = tables.estimates(spark, root)
    if since is not None:
        raw = raw.where(F.col("fetched_at") >= F.lit(since))
    target = output or new_work_folder(spark, "landed-estimates")
    first, last = raw.agg(F.unix_micros(F.min("fetched_at")), F.unix_micros(F.max("fetched_at"))).first()
    if first == last:
        merge_batch(spark, raw, target)
    else:
        later = F.col("fetched_at") >= F.timestamp_micros(F.lit(first + (last - first + 1) // 2))
        merge_batch(spark, raw.where(~later | F.col("fetched_at").isNull()), target)
        merge_batch(spark, raw.where(later), target)
    return spark.read.schema(ESTIMATES).parquet(target).select(*CELL_COLUMNS)


def quality_report(raw: DataFrame) -> DataFrame:
    """Raw rows, repeats, revisions and suppressed cells per survey, year and table.

    Fetches are clustered once on (survey, year, table_id, geoid, variable);
    both per-fetch and per-cell aggregations reuse that partitioning, and the
    final per-table counts are partially aggregated before their shuffle.
    """
    cell = ["survey", "year", "table_id", "geoid", "variable"]
    per_fetch = (raw.repartition(*cell)
                 .groupBy(*cell, "fetched_at")
                 .agg(F.count("*").alias("copies"),
                      F.max("estimate").alias("estimate"), F.max("moe").alias("moe")))
    per_cell = per_fetch.groupBy(*cell).agg(
        F.sum("copies").alias("raw_rows"), F.count("*").alias("fetches"),
        F.max_by("estimate", "fetched_at").alias("estimate"),
        F.max_by("moe", "fetched_at").alias("moe"))
    est, moe = F.col("estimate"), F.col("moe")
    return per_cell.groupBy("survey", "year", "table_id").agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.count("*").alias("keys"),
        (F.sum("raw_rows") - F.sum("fetches")).alias("repeated_rows"),
        count_where(F.col("fetches") > 1).alias("revised_keys"),
        count_where(clean_value(est).isNull()).alias("null_estimates"),
        count_where(is_annotated(est)).alias("coded_estimates"),
        count_where(clean_value(moe).isNull()).alias("null_moes"))


def estimate_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Fetch quality counts per survey, year and table."""
    return quality_report(tables.estimates(spark, root))


DEFAULT_CUTOFF = dt.datetime(2021, 3, 1, tzinfo=dt.timezone.utc)


def changed_since(raw: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Geographies and tables with a fetch strictly after ``cutoff``."""
    return (raw.where(F.col("fetched_at") > F.lit(cutoff))
            .groupBy("survey", "year", "geoid", "table_id")
            .agg(F.countDistinct("variable").alias("changed_keys"),
                 F.max("fetched_at").alias("last_fetch")))


def refresh_changed_geographies(spark: SparkSession, root: str,
                                cutoff: dt.datetime = DEFAULT_CUTOFF,
                                state: str | None = None) -> DataFrame:
    """Geographies and tables fetched after ``cutoff``, whose indicators must
    be recomputed.

    With ``state`` (a folder), the cutoff of the last confirmed refresh is used
    when it is later than ``cutoff``.  Call :func:`confirm_refresh` once the
    indicators are recomputed; a run that stops before that is repeated.
    """
    if state is not None:
        saved = read_watermark(spark, state)
        if saved is not None and saved > cutoff:
            cutoff = saved
        return changed_since(tables.estimates(spark, root), cutoff).checkpoint()
    return changed_since(tables.estimates(spark, root), cutoff)


def confirm_refresh(spark: SparkSession, changed: DataFrame, state: str) -> None:
    """Note that everything in ``changed`` is recomputed, so the next refresh
    resumes after its latest fetch."""
    save_watermark(spark, state, changed)


def estimate_reliability(spark: SparkSession, root: str) -> DataFrame:
    """Standard error and coefficient of variation of every current cell."""
    cells = all_current_cells(tables.estimates(spark, root))
    se = standard_error("moe")
    cv = F.try_divide(se, F.abs(F.col("estimate"))) * F.lit(100.0)
    return cells.select("survey", "year", "geoid", "variable", "estimate", "moe",
                        se.alias("se"), cv.alias("cv"))


def approx_distinct_variables(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Raw rows and approximate distinct variables per survey, year and level.

    HyperLogLog++ sketches are merged across tasks (relative standard
    deviation ``rsd``), so the count never needs the distinct values in one place.
    """
    return (tables.estimates(spark, root).groupBy("survey", "year", "geo_level")
            .agg(F.count("*").alias("n_rows"),
                 F.approx_count_distinct("variable", rsd).alias("n_variables")))


def table_cells(spark: SparkSession, root: str, table_id: str = "B19083",
                survey: str = "acs5", years: tuple[int, int] = (2010, 2019),
                geo_level: str = "county") -> DataFrame:
    """Current cells of one table for one survey, year range and level."""
    cells = current_cells(tables.estimates(spark, root), survey=survey, year_range=years,
                          geo_levels=[geo_level], table_ids=[table_id])
    return cells.select("geoid", "name", "variable", "year", "estimate", "moe")


def labelled_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Every current cell with its own year's label, path and depth."""
    cells = all_current_cells(tables.estimates(spark, root))
    labels = tables.dictionary(spark, root).select(
        "survey", "year", F.col("name").alias("variable"), "label")
    path = label_path("label")
    return (cells.join(labels, ["survey", "year", "variable"], "left")
            .select("survey", "year", "geoid", "variable", "estimate", "moe", "label",
                    path.alias("path"), F.size(path).alias("depth")))
