"""Publishing every indicator for all geographies in one run.

The run first stages its inputs: the current cells of the needed tables are
computed once, written range-partitioned and sorted by table, and the small
side tables are copied next to them.  Every indicator then reads that
snapshot, so the large fetch table is scanned and deduplicated once per run
instead of once per indicator, and a lost executor never forces a recompute
from the raw fetches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.operators.geography import county_of, state_bucket
from areastats.operators.merge import land_fetches, write_landed
from areastats.plans import (demographics, development, education, hardship, health,
                             housing, income)
from areastats.session import shared_folder, new_work_folder
from areastats.sources import tables
from areastats.sources.sinks import publish

LOCALITY_INDICATORS = {
    "demographic_trend": demographics.demographic_trend,
    "age_sex_pyramid": demographics.age_sex_pyramid,
    "education_by_race_sex": education.education_by_race_sex,
    "nativity_share": demographics.nativity_share,
    "citizenship_share": demographics.citizenship_share,
    "foreign_born_origin": demographics.foreign_born_origin,
    "tract_life_expectancy": health.tract_life_expectancy,
    "tract_enrollment": education.tract_enrollment,
    "tract_development_index": development.tract_development_index,
    "tract_bachelors_share": education.tract_bachelors_share,
    "tract_rent_burden": housing.tract_rent_burden,
    "household_hardship": hardship.household_hardship,
    "income_vs_threshold": income.income_vs_threshold,
    "tract_median_income": income.tract_median_income,
}
LOCALITY_TABLES = ("DP05", "B01001", "C15002A", "C15002B", "C15002C", "C15002D", "C15002E",
                   "C15002F", "C15002G", "C15002H", "C15002I", "B05012", "B05001", "B05006",
                   "S1401", "S2001", "S1501", "B15002", "B25070", "B19051", "S1901",
                   "B19013", "B19013A", "B19013B", "B19013C", "B19013D", "B19013E",
                   "B19013F", "B19013G", "B19013H", "B19013I")

REGIONAL_INDICATORS = {
    "life_expectancy_by_race": health.life_expectancy_by_race,
    "regional_enrollment": education.regional_enrollment,
    "regional_development_index": development.regional_development_index,
    "gini_with_benchmarks": income.gini_with_benchmarks,
    "county_rent_burden": housing.county_rent_burden,
}
REGIONAL_TABLES = ("S1401", "S2001", "S1501", "B19083", "B25070", "B19051")
SIDE_TABLES = ("acs_dictionary", "geo_areas", "tract_life_raw", "county_health_raw",
               "national_health_raw", "alice_households")


def stage_inputs(spark: SparkSession, root: str, folder: str, table_ids) -> str:
    """Snapshot of the inputs in ``folder``: current cells of ``table_ids``
    plus copies of the side tables.  Returns ``folder``, a valid input root."""
    fetches = tables.estimates(spark, root).where(F.col("table_id").isin(list(table_ids)))
    write_landed(land_fetches(fetches), tables.table_path(folder, "acs_estimates"))
    for name in SIDE_TABLES:
        tables.read_table(spark, root, name).write.mode("overwrite").parquet(
            tables.table_path(folder, name))
    return folder


def _code_column(df: DataFrame) -> F.Column:
    return F.col("geoid") if "geoid" in df.columns else F.col("fips")


def publish_locality_indicators(spark: SparkSession, root: str,
                                output: str | None = None) -> DataFrame:
    """Write every county and tract indicator for all geographies, one dataset
    per indicator partitioned by county, plus CSV exports; returns the manifest
    (indicator, county_geoid, rows)."""
    shared_folder(spark)
    output = output or f"{shared_folder(spark)}/published/locality"
    staged = stage_inputs(spark, root, new_work_folder(spark, "inputs"), LOCALITY_TABLES)
    outputs = {}
    for name, job in LOCALITY_INDICATORS.items():
        df = job(spark, staged)
        outputs[name] = df.withColumn("county_geoid", county_of(_code_column(df)))
    return publish(spark, outputs, output, "county_geoid", "locality")


def publish_regional_indicators(spark: SparkSession, root: str,
                                output: str | None = None) -> DataFrame:
    """Write the county, state and national indicators, partitioned by state
    ('us' for the nation); returns the manifest (indicator, state_code, rows)."""
    output = output or f"{shared_folder(spark)}/published/regional"
    staged = stage_inputs(spark, root, new_work_folder(spark, "inputs"), REGIONAL_TABLES)
    outputs = {}
    for name, job in REGIONAL_INDICATORS.items():
        df = job(spark, staged)
        outputs[name] = df.withColumn("state_code", state_bucket(_code_column(df)))
    return publish(spark, outputs, output, "state_code", "regional")
