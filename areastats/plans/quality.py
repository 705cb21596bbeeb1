"""Consistency checks: leaf cells against published totals, and raw header
normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areastats.functions.aggregates import count_where, pick, strict_sum
from areastats.functions.headers import normalize_header_col
from areastats.operators.cells import latest_fetch, parse_dictionary, select_fetches
from areastats.sources import tables

TOTALS_TABLES = ("B01001", "B15002", "B25070", "B05012", "B05001",
                 *[f"C15002{s}" for s in "ABCDEFGHI"])
RAW_SHEETS = ("tract_life_raw", "county_health_raw", "national_health_raw", "alice_households")


def leaf_flags(parsed: DataFrame) -> DataFrame:
    """Marks each variable whose path is not a prefix of another path of the
    same table and year.

    Every path emits its proper prefixes (at most depth - 1 of them), and a
    path is internal when it appears among them; no pairs of paths are formed.
    """
    key = ["survey", "year", "table_id"]
    joined = F.array_join("path", "!!")
    prefixes = (parsed.where(F.col("depth") > 1)
                .select(*key, F.explode(F.sequence(F.lit(1), F.col("depth") - 1)).alias("n"),
                        "path")
                .select(*key, F.array_join(F.slice("path", F.lit(1), F.col("n")), "!!")
                        .alias("prefix"))
                .distinct())
    return (parsed.select(*key, "variable", "depth", joined.alias("prefix"))
            .join(prefixes.withColumn("internal", F.lit(True)), [*key, "prefix"], "left")
            .select("survey", "year", "variable", "depth",
                    F.col("internal").isNull().alias("is_leaf")))


def totals_check(raw: DataFrame, dictionary: DataFrame, table_ids=TOTALS_TABLES,
                 survey: str = "acs5") -> DataFrame:
    flags = leaf_flags(parse_dictionary(dictionary).where(
        (F.col("survey") == survey) & F.col("table_id").isin(list(table_ids))))
    fetches = select_fetches(raw, survey=survey, table_ids=list(table_ids))
    cells = latest_fetch(fetches).join(flags, ["survey", "year", "variable"])
    leaf = F.col("is_leaf")
    checked = cells.groupBy("survey", "year", "geoid", "table_id").agg(
        pick("estimate", F.col("depth") == 2).alias("total"),
        strict_sum("estimate", leaf).alias("leaf_sum"),
        count_where(leaf).alias("n_leaves"))
    gap = F.col("leaf_sum") - F.col("total")
    return checked.select("survey", "year", "geoid", "table_id", "total", "leaf_sum",
                          "n_leaves", gap.alias("gap"), (gap == 0).alias("ok"))


def table_totals_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each table's leaf cells add up to its published total."""
    return totals_check(tables.estimates(spark, root), tables.dictionary(spark, root))


def normalized_headers(spark: SparkSession, root: str, sheets=RAW_SHEETS) -> DataFrame:
    """Every raw sheet header with its normalised name and a collision flag.

    Headers come from each file's own schema, not from the declared ones.
    """
    rows = [(name, i + 1, column) for name in sheets
            for i, column in enumerate(spark.read.parquet(tables.table_path(root, name)).columns)]
    headers = spark.createDataFrame(rows, "table string, position int, raw_name string")
    clean = headers.withColumn("clean_name", normalize_header_col("raw_name"))
    same = Window.partitionBy("table", "clean_name")
    return clean.select("table", "position", "raw_name", "clean_name",
                        (F.count("*").over(same) > 1).alias("collides"))
