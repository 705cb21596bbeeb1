"""Declared-schema scans of the input tables.

Each table lives at ``<root>/<name>.parquet`` (a file or a folder of part
files).  Filters and column selections applied to the returned DataFrames are
pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areastats import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def estimates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "acs_estimates")


def dictionary(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "acs_dictionary")


def geo_areas(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "geo_areas")


def tract_life_raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tract_life_raw")


def county_health_raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "county_health_raw")


def national_health_raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "national_health_raw")


def alice_households(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "alice_households")


def price_index(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_index")
