"""Variable dictionary: parsed label paths, race iterations, label changes
between years and variable search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areastats.functions.labels import group_in_concept
from areastats.operators.cells import parse_dictionary
from areastats.session import new_work_folder
from areastats.sources import tables


def parsed_dictionary(dictionary: DataFrame) -> DataFrame:
    """One row per survey, year and variable with path, depth, table and race group."""
    return parse_dictionary(dictionary).select(
        "survey", "year", "variable", "table_id", "label", "path", "depth", "concept",
        group_in_concept("concept").alias("race_group"))


def land_dictionary(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Parsed dictionary written as Parquet partitioned by survey and year to
    ``output`` (default: a new folder under the shared folder), so a job reads
    and broadcasts just the slice it joins; returned as written."""
    df = parsed_dictionary(tables.dictionary(spark, root))
    output = output or new_work_folder(spark, "dictionary")
    df.write.mode("overwrite").partitionBy("survey", "year").parquet(output)
    return spark.read.schema(df.schema).parquet(output).select(*df.columns)


def race_iterations(spark: SparkSession, root: str) -> DataFrame:
    """Race or ethnic group of every race-iterated table (suffix A-I)."""
    d = parse_dictionary(tables.dictionary(spark, root))
    race = F.regexp_replace(group_in_concept("concept"), " HOUSEHOLDER$", "")
    return (d.where(F.col("table_id").rlike(r"^.{6}[A-I]$"))
            .groupBy("survey", "year", "table_id")
            .agg(F.min(race).alias("race"))
            .select("survey", "year", "table_id",
                    F.substring("table_id", 7, 1).alias("iteration"), "race"))


def label_changes(dictionary: DataFrame) -> DataFrame:
    """Variables whose label differs from the previous year's."""
    order = Window.partitionBy("survey", "name").orderBy("year")
    d = dictionary.select(
        "survey", "name", "year", "label",
        F.lag("year").over(order).alias("previous_year"),
        F.lag("label").over(order).alias("previous_label"))
    stripped = F.regexp_replace("label", ":", "") == F.regexp_replace("previous_label", ":", "")
    return (d.where((F.col("previous_year") == F.col("year") - 1)
                    & (F.col("label") != F.col("previous_label")))
            .select("survey", F.col("name").alias("variable"), "year", "previous_label",
                    "label", stripped.alias("colon_only")))


def dictionary_label_changes(spark: SparkSession, root: str) -> DataFrame:
    """Label changes between consecutive years, to audit layout changes."""
    return label_changes(tables.dictionary(spark, root))


def find_variables(spark: SparkSession, root: str, term: str = "median",
                   survey: str = "acs5", year: int = 2019) -> DataFrame:
    """Variables whose label or concept contains ``term``, ignoring case."""
    needle = F.lower(F.lit(term))
    d = tables.dictionary(spark, root).where(
        (F.col("survey") == survey) & (F.col("year") == year))
    hit = F.contains(F.lower("label"), needle) | F.contains(F.lower("concept"), needle)
    return d.where(hit).select(F.col("name").alias("variable"), "label", "concept")
