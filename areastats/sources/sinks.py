"""Publishing results: Parquet datasets, headered CSV exports and run
manifests.

A publication root holds one folder per run, ``<root>/runs/<run_id>/``.  A
run becomes visible only when its manifest (``_manifest``) has been written,
and readers take the newest committed run, so a rerun replaces the previous
output atomically from a reader's point of view without deleting anything.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.operators.cells import dealt_by_range
from areastats.operators.merge import read_if_exists
from areastats.session import new_work_folder, remove_work_folder

MANIFEST = "_manifest"
# Tasks move their files into place themselves, instead of one process moving
# all of them at the end.  Readers wait for a run's manifest, so they never see half.
MOVED_BY_TASKS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def new_run_id(label: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def run_folder(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/runs/{run_id}"


def _clustered(df: DataFrame, partition_by: str | None, spread_by: Sequence[str]) -> DataFrame:
    """Rows range-partitioned on the partition column and then on
    ``spread_by``: each task writes one or two partition folders, and a
    partition value holding a large share of the rows is split over several
    tasks at a ``spread_by`` boundary instead of landing in one task.  Opening
    files takes longer than filling them, so few rows in many folders are
    written by every core, too."""
    if not partition_by:
        return df
    return dealt_by_range(df, partition_by, *spread_by)


def write_dataset(df: DataFrame, path: str, partition_by: str | None = None,
                  spread_by: Sequence[str] = ()) -> None:
    """Parquet, one folder per value of ``partition_by`` (see ``_clustered``)."""
    writer = _clustered(df, partition_by, spread_by).write.mode("overwrite").options(**MOVED_BY_TASKS)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, partition_by: str | None = None,
              spread_by: Sequence[str] = ()) -> None:
    """Headered CSV with NULL written as ``NA``; codes are text so leading
    zeros survive; fields with commas or quotes are quoted."""
    writer = (_clustered(df, partition_by, spread_by).write.mode("overwrite").options(**MOVED_BY_TASKS)
              .option("header", True).option("nullValue", "NA").option("emptyValue", "")
              .option("escape", '"'))
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)


def write_bundle(tables: dict[str, DataFrame], folder: str) -> str:
    """Save several named tables together; they replace those saved before.

    The tables go to a new version folder, and a manifest written last makes
    all of them current at once.  A save that stops half way changes nothing
    for readers, and those who still read the version before are not disturbed;
    expire old versions with the storage's own rules.  Returns the version."""
    version = new_run_id("bundle")
    for name, df in tables.items():
        df.write.parquet(f"{run_folder(folder, version)}/{name}")
    spark = next(iter(tables.values())).sparkSession
    (spark.createDataFrame([(name, version) for name in tables], "table string, run_id string")
     .withColumn("committed_at", F.current_timestamp())
     .coalesce(1).write.parquet(f"{run_folder(folder, version)}/{MANIFEST}"))
    return version


def read_bundle(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the bundle saved last under ``folder``, by its name."""
    return read_published(spark, folder, name)


def publish(spark: SparkSession, indicators: dict[str, DataFrame], root: str,
            partition_column: str, label: str) -> DataFrame:
    """Write every indicator as Parquet and CSV under a new run folder and
    commit the run with its manifest.

    Each DataFrame must carry ``partition_column``.  Rows are spread within
    a partition value by the geography code (``geoid`` or ``fips``) when the
    indicator has one, so a county or state with many rows is written by
    several tasks.  Every indicator is computed once, into a few large files
    from which both formats and the manifest's counts are made: thousands of
    small files are written, but never listed or read again.  The manifest is
    returned as read back from storage.
    """
    run_id = new_run_id(label)
    folder = run_folder(root, run_id)
    counts = []
    computed = new_work_folder(spark, "indicators")
    for name, df in indicators.items():
        spread = [c for c in ("geoid", "fips") if c in df.columns][:1]
        df.write.parquet(f"{computed}/{name}")
        rows = spark.read.schema(df.schema).parquet(f"{computed}/{name}")
        write_dataset(rows, f"{folder}/{name}", partition_column, spread)
        write_csv(rows, f"{folder}/csv/{name}", partition_column, spread)
        counts.append(rows.groupBy(partition_column).agg(F.count("*").alias("rows"))
                      .select(F.lit(name).alias("indicator"), partition_column, "rows"))
    manifest = counts[0]
    for c in counts[1:]:
        manifest = manifest.unionByName(c)
    (manifest.withColumn("run_id", F.lit(run_id))
     .withColumn("committed_at", F.current_timestamp())
     .coalesce(1).write.mode("overwrite").parquet(f"{folder}/{MANIFEST}"))
    remove_work_folder(spark, computed)
    return spark.read.parquet(f"{folder}/{MANIFEST}").select("indicator", partition_column, "rows")


def latest_run(spark: SparkSession, root: str) -> str | None:
    """Run id of the newest committed run under a publication root."""
    manifests = read_if_exists(spark, f"{root.rstrip('/')}/runs/*/{MANIFEST}", "run_id string, committed_at timestamp")
    if manifests is None:
        return None
    return manifests.agg(F.max(F.struct("committed_at", "run_id"))["run_id"]).first()[0]


def read_published(spark: SparkSession, root: str, indicator: str) -> DataFrame:
    """An indicator of the newest committed run."""
    run_id = latest_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"no committed run under {root}")
    return spark.read.parquet(f"{run_folder(root, run_id)}/{indicator}")
