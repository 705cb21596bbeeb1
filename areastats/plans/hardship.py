"""Household hardship: households in poverty, below the cost-of-living
(ALICE) threshold and above it, per county and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.functions.aggregates import has_rows, pick
from areastats.functions.headers import normalize_header
from areastats.functions.values import pad_code, percent
from areastats.operators.reshape import pivot_strict, unpivot_long
from areastats.session import new_work_folder
from areastats.sources import tables

HARDSHIP_LEVELS = ("poverty_household", "alice_household", "above_alice_household")
HARDSHIP_COLUMNS = ("geoid", "year", "state", "county", "household", *HARDSHIP_LEVELS,
                    "threshold_under_65", "threshold_65_plus")


def clean_hardship(raw: DataFrame) -> DataFrame:
    """One row per county and year: repeated rows collapsed, county code padded
    to five digits, thresholds as doubles.  Headers are normalised first."""
    df = raw.toDF(*[normalize_header(c) for c in raw.columns])
    return df.distinct().select(
        pad_code("geo_id2", 5).alias("geoid"), "year", "state", "county", "household",
        *HARDSHIP_LEVELS,
        F.col("alice_threshold_hh_under_65").cast("double").alias("threshold_under_65"),
        F.col("alice_threshold_hh_65_and_over").cast("double").alias("threshold_65_plus"))


def land_hardship(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Cleaned hardship table written as Parquet to ``output`` (default: a new
    folder under the shared folder) and returned as written."""
    df = clean_hardship(tables.alice_households(spark, root))
    output = output or new_work_folder(spark, "hardship")
    df.write.mode("overwrite").parquet(output)
    return spark.read.schema(df.schema).parquet(output)


def household_hardship(spark: SparkSession, root: str) -> DataFrame:
    """Three rows per county-year: the class count and its percent of households."""
    clean = clean_hardship(tables.alice_households(spark, root))
    long = unpivot_long(clean, ["geoid", "year", "household"],
                        {c: c for c in HARDSHIP_LEVELS}, "level", "number")
    return long.select("geoid", "year", "household", "level", "number",
                       percent(F.col("number").cast("double"),
                               F.col("household").cast("double")).alias("pct"))


def hardship_change(spark: SparkSession, root: str, year_a: int = 2010,
                    year_b: int = 2018) -> DataFrame:
    """Change in the percent of households below the threshold (poverty plus
    ALICE) between two years per county."""
    clean = clean_hardship(tables.alice_households(spark, root))
    below = percent((F.col("poverty_household") + F.col("alice_household")).cast("double"),
                    F.col("household").cast("double"))
    is_a, is_b = F.col("year") == year_a, F.col("year") == year_b
    pair = (clean.select("geoid", "year", below.alias("below"))
            .groupBy("geoid")
            .agg(pick("below", is_a).alias("below_a"), pick("below", is_b).alias("below_b"),
                 has_rows(is_a).alias("has_a"), has_rows(is_b).alias("has_b"))
            .where("has_a AND has_b"))
    return pair.select("geoid", "below_a", "below_b",
                       (F.col("below_b") - F.col("below_a")).alias("change"))


def hardship_trend(spark: SparkSession, root: str, years=None) -> DataFrame:
    """Percent of households in each hardship class per county, one column
    per year (``y<year>``), NULL where a year is absent.  ``years`` defaults
    to every year in the table."""
    long = household_hardship(spark, root)
    if years is None:
        years = [r.year for r in long.select("year").distinct().orderBy("year").collect()]
    return pivot_strict(long, ["geoid", "level"], "year", list(years), "pct", prefix="y")
