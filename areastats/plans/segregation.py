"""Residential segregation between race groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.functions.aggregates import pick
from areastats.functions.values import ratio
from areastats.operators.cells import current_cells
from areastats.operators.geography import county_of
from areastats.plans.dictionary import race_iterations
from areastats.sources import tables

ADULTS = "C15002"
GROUPS, REFERENCE = "BCDEFGI", "H"


def dissimilarity(tracts: DataFrame) -> DataFrame:
    """Dissimilarity of each group and the reference over a county's tracts.

    ``tracts`` has ``county_geoid`` and one column of counts per letter.  Totals
    of a county come first; then each tract adds the difference between its
    shares of them.  Both are sums that tasks form before the shuffle, so a
    county with very many tracts is no burden."""
    both = {g: F.col(g).isNotNull() & F.col(REFERENCE).isNotNull() for g in GROUPS}
    totals = tracts.groupBy("county_geoid").agg(*[
        column for g, used in both.items() for column in (
            F.count_if(used).alias(f"n_{g}"), F.coalesce(F.sum(F.when(used, F.col(g))), F.lit(0.0)).alias(f"total_{g}"),
            F.coalesce(F.sum(F.when(used, F.col(REFERENCE))), F.lit(0.0)).alias(f"reference_{g}"))])
    apart = [F.sum(F.when(used, F.abs(ratio(g, f"total_{g}") - ratio(REFERENCE, f"reference_{g}")))).alias(g)
             for g, used in both.items()]
    carried = [F.first(f"{name}_{g}").alias(f"{name}_{g}") for g in GROUPS for name in ("n", "total", "reference")]
    rows = F.explode(F.array(*[
        F.struct(F.lit(g).alias("iteration"), F.col(f"n_{g}").alias("n_tracts"), F.col(f"total_{g}").alias("group_total"),
                 F.col(f"reference_{g}").alias("h_total"), (F.col(g) / 2).alias("dissimilarity")) for g in GROUPS]))
    return (tracts.join(totals, "county_geoid").groupBy("county_geoid").agg(*apart, *carried)
            .select("county_geoid", rows.alias("row")).select("county_geoid", "row.*"))


def residential_segregation(spark: SparkSession, root: str) -> DataFrame:
    """How unevenly each race group and White non-Hispanic adults are spread
    over the tracts of each county: 0 for alike, 1 for wholly apart."""
    variables = {f"{ADULTS}{letter}_001": letter for letter in GROUPS + REFERENCE}
    cells = current_cells(tables.estimates(spark, root), survey="acs5", years=[2019], geo_levels=["tract"],
                          table_ids=[v[:-4] for v in variables], variables=list(variables))
    tracts = (cells.groupBy("geoid")
              .agg(*[pick("estimate", F.col("variable") == v).alias(letter) for v, letter in variables.items()])
              .withColumn("county_geoid", county_of("geoid")))
    races = (race_iterations(spark, root).where("survey = 'acs5' AND year = 2019")
             .where(F.col("table_id").startswith(ADULTS)).select("iteration", "race"))
    return (dissimilarity(tracts).join(races, "iteration", "left")
            .select("county_geoid", "iteration", "race", "n_tracts", "group_total", "h_total", "dissimilarity"))
