"""Life expectancy: the tract life table and the county/state/national
health tables, cleaned and keyed by geography code."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.functions.headers import normalize_header
from areastats.functions.values import pad_code, to_number
from areastats.operators.geography import county_of, level_of_fips
from areastats.operators.reshape import unpivot_long
from areastats.schemas import LIFE_GROUPS
from areastats.session import new_work_folder
from areastats.sources import tables

TRACT_LIFE_COLUMNS = ("geoid", "state_fips", "county_fips", "tract_fips", "fips",
                      "life_expectancy", "se")


def clean_tract_life(raw: DataFrame, counties: Sequence[str] | None = None) -> DataFrame:
    """One row per tract with text codes restored to their full width.

    Header names are normalised first (lower case, separators to '_'), so a
    sheet read with its original headers maps onto the same columns.
    """
    df = raw.toDF(*[normalize_header(c) for c in raw.columns])
    state = pad_code("state2kx", 2)
    county = pad_code("cnty2kx", 3)
    out = df.select(
        pad_code("tract_id", 11).alias("geoid"),
        state.alias("state_fips"), county.alias("county_fips"),
        pad_code("tract2kx", 6).alias("tract_fips"),
        F.concat(state, county).alias("fips"),
        F.col("e0").alias("life_expectancy"), F.col("se_e0").alias("se"))
    if counties is not None:
        out = out.where(F.col("fips").isin(list(counties)))
    return out


def tract_life_expectancy(spark: SparkSession, root: str,
                          counties: Sequence[str] | None = None,
                          output: str | None = None) -> DataFrame:
    """Cleaned tract life table, optionally scoped to a list of county codes,
    written as Parquet to ``output`` (default: a new folder under the shared
    folder) and returned as written."""
    df = clean_tract_life(tables.tract_life_raw(spark, root), counties)
    output = output or new_work_folder(spark, "tract-life")
    df.write.mode("overwrite").parquet(output)
    return spark.read.schema(df.schema).parquet(output)


def _group_columns(prefix: str, groups: dict[str, str]) -> dict[str, str]:
    return {f"{prefix}{source}": label for source, label in groups.items()}


def area_life_long(county_health: DataFrame, national_health: DataFrame) -> DataFrame:
    """County and state rows of the county health sheet plus the national row,
    as one row per (fips, demographic), NULL values kept.

    Confidence-interval, numerator and denominator columns are dropped; the
    national ``asian_pacific_islander`` group is reported as ``asian``.
    """
    demographic = {"life_expectancy": "total",
                   **_group_columns("life_expectancy_", {g: g for g in LIFE_GROUPS})}
    counties = county_health.select(
        "fips", "state", F.coalesce("county", F.lit("total")).alias("county"),
        *[F.col(c) for c in demographic])
    national_groups = {"aian": "aian", "asian_pacific_islander": "asian", "black": "black",
                       "hispanic": "hispanic", "white": "white"}
    nation = national_health.where(F.col("name") == "United States").select(
        F.col("fips5").alias("fips"), F.lit("United States").alias("state"),
        F.lit("total").alias("county"),
        to_number("life_expectancy_raw_value").alias("life_expectancy"),
        *[to_number(f"life_expectancy_{src}").alias(f"life_expectancy_{dst}")
          for src, dst in national_groups.items()])
    wide = counties.unionByName(nation)
    long = unpivot_long(wide, ["fips", "state", "county"], demographic, "demographic", "number")
    return long.select("fips", level_of_fips("fips").alias("geo_level"), "state", "county",
                       "demographic", F.col("number").cast("double").alias("number"))


def life_expectancy_by_race(spark: SparkSession, root: str) -> DataFrame:
    """Life expectancy overall and by race group for counties, states and the
    nation, in long form (six rows per geography)."""
    return area_life_long(tables.county_health_raw(spark, root),
                          tables.national_health_raw(spark, root))


def tract_life_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per county: tracts, tracts with a life expectancy value, and the share."""
    tracts = tables.geo_areas(spark, root).where(F.col("geo_level") == "tract").select("geoid")
    covered = (clean_tract_life(tables.tract_life_raw(spark, root))
               .where(F.col("life_expectancy").isNotNull())
               .select("geoid", F.lit(1).alias("covered")))
    return (tracts.join(covered, "geoid", "left")
            .groupBy(county_of("geoid").alias("county_geoid"))
            .agg(F.count("*").alias("n_tracts"), F.count("covered").alias("n_covered"))
            .select("county_geoid", "n_tracts", "n_covered",
                    (F.col("n_covered") / F.col("n_tracts")).alias("share")))


def tract_vs_county_life_expectancy(spark: SparkSession, root: str) -> DataFrame:
    """Each tract's life expectancy beside its county's value."""
    tracts = clean_tract_life(tables.tract_life_raw(spark, root)).select(
        "geoid", county_of("geoid").alias("county_geoid"), "life_expectancy")
    counties = tables.county_health_raw(spark, root).select(
        F.col("fips").alias("county_geoid"), F.col("life_expectancy").alias("county_life"))
    return (tracts.join(counties, "county_geoid", "left")
            .select("geoid", "county_geoid", "life_expectancy", "county_life",
                    (F.col("life_expectancy") - F.col("county_life")).alias("difference")))
