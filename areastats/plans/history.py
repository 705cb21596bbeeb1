"""The full history of published estimates: which value held from when until when.

A history is a folder of runs.  Each run writes anew only the surveys and years
that its fetches touch, and its manifest, written last, says in which run each
survey and year is found.  Readers follow the newest manifest, so a run that
stops half way changes nothing for them.  One run at a time may write.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areastats.operators.cells import dealt_by_range
from areastats.plans.landing import DEFAULT_CUTOFF
from areastats.session import new_work_folder
from areastats.sources import tables
from areastats.sources.sinks import MANIFEST, latest_run, new_run_id, run_folder

KEY = ("survey", "year", "geoid", "variable")
# ``seen`` holds the times of a version's fetches, which a late fetch may divide.
HISTORY = ("survey string, year int, geoid string, variable string, version int, estimate double, moe double, "
           "valid_from timestamp, valid_to timestamp, seen array<timestamp>")
SAVED = "survey string, year int, saved_in string, run_id string"


def versions_of(fetches: DataFrame) -> DataFrame:
    """Rows of HISTORY from ``fetches``: one per unbroken run of equal values.

    Ranges of the key keep each cell's fetches together, so everything after
    that one shuffle is local, and the result is written in key order."""
    cell = Window.partitionBy(*KEY)
    in_time = cell.orderBy("fetched_at")
    value = F.struct("estimate", "moe")
    changed = ~value.eqNullSafe(F.lag(value).over(in_time))
    runs = (dealt_by_range(fetches.select(*KEY, "estimate", "moe", "fetched_at"), *KEY)
            .withColumn("changed", changed.cast("int"))
            .withColumn("version", F.sum("changed").over(in_time.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
            .groupBy(*KEY, "version")
            .agg(F.first("estimate").alias("estimate"), F.first("moe").alias("moe"),
                 F.sort_array(F.collect_set("fetched_at")).alias("seen")))
    start = F.get("seen", 0)
    return runs.select(*KEY, "version", "estimate", "moe", start.alias("valid_from"),
                       F.lead(start).over(cell.orderBy("version")).alias("valid_to"), "seen")


def saved_slices(spark: SparkSession, folder: str) -> dict[tuple[str, int], str]:
    """The run that holds each survey and year."""
    run = latest_run(spark, folder)
    if run is None:
        return {}
    manifest = spark.read.schema(SAVED).parquet(f"{run_folder(folder, run)}/{MANIFEST}")
    return {(row.survey, row.year): row.saved_in for row in manifest.collect()}


def read_slices(spark: SparkSession, folder: str, saved: dict[tuple[str, int], str]) -> DataFrame:
    by_run = defaultdict(list)
    for (survey, year), run in saved.items():
        by_run[run].append((F.col("survey") == survey) & (F.col("year") == year))
    found = spark.createDataFrame([], HISTORY)
    for run, slices in by_run.items():
        wanted = slices[0]
        for other in slices[1:]:
            wanted = wanted | other
        found = found.unionByName(spark.read.schema(HISTORY).parquet(f"{run_folder(folder, run)}/versions").where(wanted))
    return found


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version saved under ``folder``; no rows where nothing is saved."""
    return read_slices(spark, folder, saved_slices(spark, folder))


def take_in(spark: SparkSession, fetches: DataFrame, folder: str) -> None:
    """Add ``fetches`` to the history under ``folder``.

    They may come in any order and more than once: the result is the same as
    from all fetches at once."""
    touched = [tuple(r) for r in fetches.select("survey", "year").distinct().collect()]
    if not touched:
        return
    saved = saved_slices(spark, folder)
    before = (read_slices(spark, folder, {s: saved[s] for s in touched if s in saved})
              .select(*KEY, "estimate", "moe", F.explode("seen").alias("fetched_at")))
    run = new_run_id("history")
    (versions_of(fetches.select(*before.columns).unionByName(before))
     .write.partitionBy("survey", "year").parquet(f"{run_folder(folder, run)}/versions"))
    rows = [(*s, where, run) for s, where in {**saved, **dict.fromkeys(touched, run)}.items()]
    (spark.createDataFrame(rows, SAVED).withColumn("committed_at", F.current_timestamp())
     .coalesce(1).write.parquet(f"{run_folder(folder, run)}/{MANIFEST}"))


def as_of(history: DataFrame, when: dt.datetime) -> DataFrame:
    """The estimates as they stood at ``when``: one row per cell published by then."""
    at = F.lit(when)
    return (history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
            .select(*KEY, "estimate", "moe", "valid_from"))


def estimate_versions(spark: SparkSession, root: str, output: str | None = None,
                      batches: Sequence[dt.datetime] = (DEFAULT_CUTOFF,)) -> DataFrame:
    """Every version of every estimate, annotation codes as published.

    The fetches are taken into the history at ``output`` (default: a new folder
    under the shared folder) in batches that begin at the given times."""
    folder = output or new_work_folder(spark, "estimate-history")
    fetches = tables.estimates(spark, root)
    starts = [None, *sorted(batches), None]
    for start, end in zip(starts, starts[1:]):
        batch = fetches if start is None else fetches.where(F.col("fetched_at") >= F.lit(start))
        take_in(spark, batch if end is None else batch.where(F.col("fetched_at") < F.lit(end)), folder)
    return read_history(spark, folder).select(*KEY, "version", "estimate", "moe", "valid_from", "valid_to",
                                              F.size("seen").cast("long").alias("fetches"))
