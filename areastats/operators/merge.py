"""Upserting fetches into the landed current-cell table.

The landed table is Parquet partitioned by ``(survey, year, geo_level)``.  A
batch of new fetches is merged by recomputing only the partitions it touches:
their current rows and the batch's rows are reduced to the latest fetch per
key and written back with dynamic partition overwrite.  Latest-fetch-wins is
idempotent, so replaying a batch changes nothing and a restarted run may
safely re-apply the batch that was in flight.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats import schemas

from areastats.operators.cells import CELL_COLUMNS, LANDED_ORDER, all_current_cells
from areastats.session import new_work_folder, remove_work_folder

LANDED_PARTITIONS = ("survey", "year", "geo_level")
JOURNAL = "staged string"
_setting = threading.Lock()


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def write_landed(cells: DataFrame, path: str) -> None:
    """Write current cells in landed order (see :func:`land_fetches`), replacing
    only the partitions present in ``cells``."""
    (cells.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*LANDED_PARTITIONS).parquet(path))


def land_fetches(fetches: DataFrame) -> DataFrame:
    """Latest fetch per key, already in landed layout, with a single shuffle.

    The fetches are range-partitioned on the landed order; that partitioning
    also clusters every cell key, so the latest-fetch aggregation runs
    without a second exchange and only a local sort follows.
    """
    return all_current_cells(fetches).sortWithinPartitions(*LANDED_ORDER)


def _journal(target: str) -> str:
    return f"{target.rstrip('/')}-journal"


def _note(spark: SparkSession, target: str, staged: str | None) -> None:
    """Remember the staged copy that is being written to ``target``, if any."""
    (spark.createDataFrame([(staged,)], JOURNAL).coalesce(1)
     .write.mode("overwrite").parquet(_journal(target)))


@contextmanager
def one_file_a_task(spark: SparkSession) -> Iterator[None]:
    """Within this block, tasks of the session read one file each.

    Spark packs small files into a task until their compressed size and a cost
    for each reach a limit; here one file's cost reaches it.  The setting is the
    session's, so one block runs at a time."""
    cost, limit = "spark.sql.files.openCostInBytes", "spark.sql.files.maxPartitionBytes"
    with _setting:
        before = spark.conf.get(cost)
        spark.conf.set(cost, spark.conf.get(limit))
        try:
            yield
        finally:
            spark.conf.set(cost, before)


def _write_staged(spark: SparkSession, staged: str, target: str) -> None:
    """Write a staged copy to ``target``.  Each of its files holds a range of the
    landed order, so sorting within tasks is enough and no row moves again.  A
    file has as many rows as a task can sort in memory; several would spill."""
    with one_file_a_task(spark):
        cells = spark.read.schema(schemas.ESTIMATES).parquet(staged).select(*CELL_COLUMNS)
        write_landed(cells.sortWithinPartitions(*LANDED_ORDER), target)


def finish_open_merge(spark: SparkSession, target: str) -> None:
    """Write the staged copy of a merge that stopped half way once more.

    It holds every row of the partitions that the merge replaces, so nothing
    is lost whether these were still there, gone or written already."""
    journal = read_if_exists(spark, _journal(target), JOURNAL)
    for row in [] if journal is None else journal.where("staged IS NOT NULL").collect():
        _write_staged(spark, row.staged, target)
        _note(spark, target, None)


def merge_batch(spark: SparkSession, fetches: DataFrame, target: str) -> None:
    """Merge one batch of raw fetches into the landed table at ``target``.

    Only the partitions the batch touches are read: their landed rows and the
    batch's fetches are reduced to the latest fetch per key in one
    aggregation, staged as Parquet under the shared folder and written back
    with dynamic partition overwrite.  The staged copy is noted before the
    overwrite begins, so the next merge can finish one that was stopped, and
    is removed when it is no longer needed.
    """
    finish_open_merge(spark, target)
    staging = new_work_folder(spark, "merge-staging")
    existing = read_if_exists(spark, target, schemas.ESTIMATES)
    if existing is None:
        land_fetches(fetches).write.parquet(staging)
    else:
        touched = [tuple(r) for r in fetches.select(*LANDED_PARTITIONS).distinct().collect()]
        if not touched:
            return
        in_touched = F.lit(False)
        for survey, year, level in touched:
            in_touched = in_touched | ((F.col("survey") == survey) & (F.col("year") == year)
                                       & (F.col("geo_level") == level))
        current = existing.where(in_touched).select(*CELL_COLUMNS)
        land_fetches(current.unionByName(fetches.select(*CELL_COLUMNS))).write.parquet(staging)
    _note(spark, target, staging)
    _write_staged(spark, staging, target)
    _note(spark, target, None)
    remove_work_folder(spark, staging)


def read_watermark(spark: SparkSession, folder: str) -> dt.datetime | None:
    """Latest saved watermark as an aware UTC datetime (None if none saved)."""
    marks = read_if_exists(spark, folder)
    if marks is None:
        return None
    micros = marks.agg(F.max(F.unix_micros("watermark"))).first()[0]
    if micros is None:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def save_watermark(spark: SparkSession, folder: str, changed: DataFrame) -> None:
    """Append the latest fetch time of ``changed`` to the watermark folder."""
    (changed.agg(F.max("last_fetch").alias("watermark"))
     .where(F.col("watermark").isNotNull())
     .coalesce(1).write.mode("append").parquet(folder))
