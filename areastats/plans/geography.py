"""Geography-level jobs: the parent hierarchy, benchmark stacks and
roll-ups of tract or county counts with margins of error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.functions.aggregates import count_where, pick, strict_sum
from areastats.functions.uncertainty import moe_of_sum
from areastats.operators.cells import current_cells
from areastats.operators.geography import REGIONAL_LEVELS, county_of, five_digit_fips, state_of
from areastats.sources import tables

BENCHMARK_VARIABLES = ("S2001_C01_002", "S1501_C02_013", "S1501_C02_014", "S1501_C02_015")


def hierarchy(areas: DataFrame) -> DataFrame:
    """Parent county and state codes and names of every tract and county.

    The name lookups only read county and state rows, which stay small as
    tracts grow; Spark broadcasts them when their size allows.
    """
    names = areas.select("geoid", "name")
    counties = names.where(F.length("geoid") == 5).toDF("county_geoid", "county_name")
    states = names.where(F.length("geoid") == 2).toDF("state_geoid", "state_name")
    child = areas.where(F.col("geo_level").isin("tract", "county")).select(
        "geoid", "geo_level",
        F.concat("state_code", "county_code").alias("county_geoid"),
        F.col("state_code").alias("state_geoid"))
    width = F.when(F.col("geo_level") == "tract", 11).otherwise(5)
    prefix_ok = F.coalesce(F.col("geoid").startswith(F.col("county_geoid"))
                           & (F.length("geoid") == width), F.lit(False))
    return (child.join(counties, "county_geoid", "left").join(states, "state_geoid", "left")
            .select("geoid", "geo_level", "county_geoid", "state_geoid", "county_name",
                    "state_name", prefix_ok.alias("prefix_ok")))


def geography_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Every tract and county with its parent codes and names."""
    return hierarchy(tables.geo_areas(spark, root))


def benchmark_stack(spark: SparkSession, root: str,
                    variables=BENCHMARK_VARIABLES, survey: str = "acs5",
                    year: int = 2019, pad: bool = True) -> DataFrame:
    """County rows stacked with state and national rows of ``variables``;
    with ``pad`` a state is keyed ``SS000`` and the nation ``00000``."""
    cells = current_cells(tables.estimates(spark, root), survey=survey, years=[year],
                          geo_levels=list(REGIONAL_LEVELS), variables=list(variables))
    fips = five_digit_fips("geo_level", "geoid") if pad else F.col("geoid")
    return cells.select(fips.alias("fips"), "geo_level", "name", "variable", "estimate", "moe")


def sum_with_moe(cells: DataFrame, keys: list[str], count_name: str) -> DataFrame:
    """Strict sum of estimates and MOE of the sum per group; both are partial
    aggregates, so a group holding many cells is reduced before the shuffle."""
    return cells.groupBy(*keys).agg(
        F.count("*").alias(count_name),
        strict_sum("estimate").alias("estimate"),
        moe_of_sum("estimate", "moe").alias("moe"))


def county_from_tracts(spark: SparkSession, root: str,
                       table_ids=("B25070", "B19051", "B15002"), survey: str = "acs5",
                       year: int = 2019) -> DataFrame:
    """Tract counts summed to their county beside the county's published cell.

    A county's own cell has the same five-digit prefix as its tracts, so one
    conditional aggregation keyed by (county, variable) yields both the tract
    sum and the published value: one scan, no join, and every measure is
    partially aggregated before the shuffle.
    """
    cells = current_cells(tables.estimates(spark, root), survey=survey, years=[year],
                          geo_levels=["tract", "county"], table_ids=list(table_ids))
    tract, county = F.col("geo_level") == "tract", F.col("geo_level") == "county"
    sums = (cells.groupBy(county_of("geoid").alias("county_geoid"), "variable")
            .agg(count_where(tract).alias("n_tracts"),
                 strict_sum("estimate", tract).alias("tract_sum"),
                 moe_of_sum("estimate", "moe", tract).alias("tract_moe"),
                 pick("estimate", county).alias("published"),
                 pick("moe", county).alias("published_moe"))
            .where(F.col("n_tracts") > 0))
    return sums.select("county_geoid", "variable", "n_tracts", "tract_sum", "tract_moe",
                       "published", "published_moe",
                       (F.col("tract_sum") - F.col("published")).alias("difference"))


def state_rollup_of_counties(spark: SparkSession, root: str,
                             variables=("B01001_001", "B25070_001", "B19051_001"),
                             survey: str = "acs5", year: int = 2019) -> DataFrame:
    """County counts of ``variables`` summed to each state with the MOE of the sum."""
    cells = current_cells(tables.estimates(spark, root), survey=survey, years=[year],
                          geo_levels=["county"], variables=list(variables))
    sums = sum_with_moe(cells.withColumn("state_code", state_of("geoid")),
                        ["state_code", "variable"], "n_counties")
    names = tables.geo_areas(spark, root).where(F.length("geoid") == 2).select(
        F.col("geoid").alias("state_code"), F.col("name").alias("state_name"))
    return (sums.join(names, "state_code", "left")
            .select("state_code", "state_name", "variable", "n_counties", "estimate", "moe"))
