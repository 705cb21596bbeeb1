"""Checks on landed fetches before they are used: rows that break the rules of
their tables, and what was asked for but has not landed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.functions.values import ANNOTATION_FLOOR
from areastats.operators.cells import latest_fetch, select_fetches
from areastats.plans.income import GINI, INCOME_TABLES
from areastats.session import new_work_folder
from areastats.sources import tables

PERCENT_PREFIXES = ("S1401_C02", "S1501_C02")
ACCEPTED = "accepted"
# Pairs of table and year.
INCOME_REQUESTS = tuple((table, year) for table in INCOME_TABLES for year in (2010, 2012, 2014, 2016, 2018))


def impossible(value: str) -> Column:
    """True for a value that is no number, infinite, or negative without being
    an annotation code; never null."""
    v = F.col(value)
    found = F.isnan(v) | (F.abs(v) == float("inf")) | ((v < 0) & (v >= ANNOTATION_FLOOR))
    return F.coalesce(found, F.lit(False))


def above(limit: float) -> Column:
    return F.coalesce(F.col("estimate") > limit, F.lit(False))


def screened(fetches: DataFrame, dictionary: DataFrame, areas: DataFrame) -> DataFrame:
    """Distinct ``fetches`` with the ``reason`` to set each aside, or 'accepted'.

    The first rule that a row breaks is its reason.  Fetches are dealt out by
    geography once; finding repeats and looking up areas both use that.  The
    dictionary is joined without a hint: it holds one row per variable of a
    survey and year and is broadcast while it is small."""
    known = dictionary.select("survey", "year", F.col("name").alias("variable")).distinct().withColumn("in_dictionary", F.lit(True))
    levels = areas.select("geoid", F.col("geo_level").alias("area_level"))
    percents = F.lit(False)
    for prefix in PERCENT_PREFIXES:
        percents |= F.col("variable").startswith(prefix)
    reason = (F.when(F.col("in_dictionary").isNull(), "unknown_variable")
              .when(F.col("area_level").isNull(), "unknown_area")
              .when(F.col("geo_level") != F.col("area_level"), "wrong_level")
              .when(impossible("estimate") | ((F.col("variable") == GINI) & above(1)) | (percents & above(100)), "bad_estimate")
              .when(impossible("moe"), "bad_moe").otherwise(ACCEPTED))
    return (fetches.repartition("geoid").distinct().join(levels, "geoid", "left")
            .join(known, ["survey", "year", "variable"], "left")
            .select(*fetches.columns, reason.alias("reason")))


def screen_fetches(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Distinct rows and geographies per survey, year and reason.

    The rows are written under ``output`` (default: a new folder under the
    shared folder) in one go; :func:`accepted_fetches` and
    :func:`quarantined_fetches` read them."""
    output = output or new_work_folder(spark, "screened-fetches")
    rows = screened(tables.estimates(spark, root), tables.dictionary(spark, root), tables.geo_areas(spark, root))
    (rows.withColumn("part", F.when(F.col("reason") == ACCEPTED, ACCEPTED).otherwise("quarantine"))
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("part").parquet(output))
    written = spark.read.schema(rows.schema).parquet(output)
    return (written.groupBy("survey", "year", "reason", "geoid").agg(F.count("*").alias("n"))
            .groupBy("survey", "year", "reason").agg(F.sum("n").alias("rows"), F.count("*").alias("areas")))


def _part(spark: SparkSession, output: str, keep: Column) -> DataFrame:
    return spark.read.parquet(output).where(keep).drop("part")


def accepted_fetches(spark: SparkSession, output: str) -> DataFrame:
    """The rows that passed :func:`screen_fetches`, with the columns of fetches."""
    return _part(spark, output, F.col("part") == ACCEPTED).drop("reason")


def quarantined_fetches(spark: SparkSession, output: str) -> DataFrame:
    """The rows that :func:`screen_fetches` set aside, with the reason."""
    return _part(spark, output, F.col("part") != ACCEPTED)


def request_coverage(spark: SparkSession, root: str, requests: Iterable[tuple[str, int]] = INCOME_REQUESTS,
                     survey: str = "acs5", geo_level: str = "county", output: str | None = None) -> DataFrame:
    """What has landed of each requested table and year, and what is missing.

    Writes the current cells of the requested pairs to ``<output>/cells`` and
    every table, year and geography without a cell to ``<output>/to_fetch``.
    ``output`` defaults to a new folder under the shared folder.  Only the pairs
    asked for count: lists of tables and years narrow the scan, and a join with
    the pairs themselves decides."""
    output = output or new_work_folder(spark, "requests")
    pairs = sorted(set(requests))
    asked = spark.createDataFrame(pairs, "table_id string, year int")
    areas = tables.geo_areas(spark, root).where(F.col("geo_level") == geo_level).select("geoid")
    fetches = select_fetches(tables.estimates(spark, root), survey=survey, table_ids=sorted({t for t, _ in pairs}),
                             years=sorted({y for _, y in pairs}))
    fetches = fetches.join(F.broadcast(asked), ["table_id", "year"], "left_semi").join(areas, "geoid", "left_semi")
    latest_fetch(fetches).write.mode("overwrite").parquet(f"{output}/cells")

    cells = spark.read.parquet(f"{output}/cells")
    landed = cells.groupBy("table_id", "year", "geoid").agg(
        F.count("*").alias("cells"), F.count_if(F.col("estimate").isNull()).alias("null_cells"))
    every = areas.withColumn("pair", F.explode(F.array(*[
        F.struct(F.lit(t).alias("table_id"), F.lit(y).alias("year")) for t, y in pairs]))).select("geoid", "pair.*")
    wanted = every.join(landed, ["table_id", "year", "geoid"], "left")
    (wanted.where("cells IS NULL").select("table_id", "year", "geoid")
     .write.mode("overwrite").parquet(f"{output}/to_fetch"))
    counts = wanted.groupBy("table_id", "year").agg(
        F.count("*").alias("areas"), F.count("cells").alias("landed"), F.sum("cells").alias("cells"),
        F.sum("null_cells").alias("null_cells"))
    return (asked.join(counts, ["table_id", "year"], "left").na.fill(0)
            .select("table_id", "year", "areas", "landed", (F.col("areas") - F.col("landed")).alias("missing"),
                    "cells", "null_cells"))
