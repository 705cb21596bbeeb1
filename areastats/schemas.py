"""Declared schemas of the input tables.

Inputs are always read with these schemas, never with inference, so codes keep
their leading zeros and a changed file fails at read time instead of silently
producing different types.
"""

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, I, L, TS = StringType(), DoubleType(), IntegerType(), LongType(), TimestampType()

# Published survey estimates, one row per fetch of a cell.
ESTIMATES = _struct(
    ("survey", S), ("year", I), ("geo_level", S), ("geoid", S), ("name", S),
    ("table_id", S), ("variable", S), ("estimate", D), ("moe", D),
    ("fetched_at", TS))

# Variable labels, one row per survey, year and variable code.
DICTIONARY = _struct(("survey", S), ("year", I), ("name", S), ("label", S),
                     ("concept", S))

GEO_AREAS = _struct(("geoid", S), ("geo_level", S), ("state_code", S),
                    ("county_code", S), ("name", S))

# First sheet of the tract life table workbook; codes were stored as numbers.
TRACT_LIFE_RAW = _struct(
    ("tract_id", L), ("state2kx", L), ("cnty2kx", L), ("tract2kx", L),
    ("e0", D), ("se_e0", D), ("abridged_life_table_flag", I))

LIFE_GROUPS = ("aian", "asian", "black", "hispanic", "white")

# Life expectancy sheet of the county health workbook.
COUNTY_HEALTH_RAW = _struct(
    ("fips", S), ("state", S), ("county", S), ("deaths", L),
    ("life_expectancy", D), ("ci95_low", D), ("ci95_high", D),
    *[(f"life_expectancy_{g}{suffix}", D) for g in LIFE_GROUPS
      for suffix in ("", "_ci95_low", "_ci95_high")])

NATIONAL_GROUPS = ("aian", "asian_pacific_islander", "black", "hispanic", "white")

# National health CSV: every column is text as read from the file.
NATIONAL_HEALTH_RAW = _struct(
    ("fips5", S), ("state_fips", S), ("county_fips", S), ("name", S),
    ("release_year", S), ("life_expectancy_raw_value", S),
    ("life_expectancy_numerator", S), ("life_expectancy_denominator", S),
    ("life_expectancy_ci_low", S), ("life_expectancy_ci_high", S),
    *[(f"life_expectancy_{g}{suffix}", S) for g in NATIONAL_GROUPS
      for suffix in ("", "_ci_low", "_ci_high")])

# Second sheet of the household hardship workbook.
ALICE_HOUSEHOLDS = _struct(
    ("geo_id2", L), ("year", I), ("state", S), ("county", S),
    ("household", L), ("poverty_household", L), ("alice_household", L),
    ("above_alice_household", L), ("alice_threshold_hh_under_65", L),
    ("alice_threshold_hh_65_and_over", L))

PRICE_INDEX = _struct(("year", L), ("index_value", D))

TABLES = {
    "acs_estimates": ESTIMATES,
    "acs_dictionary": DICTIONARY,
    "geo_areas": GEO_AREAS,
    "tract_life_raw": TRACT_LIFE_RAW,
    "county_health_raw": COUNTY_HEALTH_RAW,
    "national_health_raw": NATIONAL_HEALTH_RAW,
    "alice_households": ALICE_HOUSEHOLDS,
    "price_index": PRICE_INDEX,
}

# Key of one published cell.
CELL_KEY = ("survey", "year", "geoid", "variable")
