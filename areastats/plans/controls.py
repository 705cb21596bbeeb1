"""Tract populations by sex and age, adjusted to their county's published figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areastats.functions.aggregates import pick
from areastats.functions.values import ratio
from areastats.operators.cells import latest_fetch, select_fetches
from areastats.operators.geography import county_of
from areastats.plans.demographics import sex_age_labels
from areastats.session import new_work_folder
from areastats.sources import tables

TOTAL = "B01001_001"
ALLOWED_ERROR = 5e-4
MOST_ROUNDS = 500


def tracts_and_targets(cells: DataFrame, leaves: DataFrame) -> DataFrame:
    """One row per tract with a total, in a county with leaves: its ``target``,
    and beside the county's leaves (``variables``, ``published``) in the same
    order its own ``estimates`` and what the adjustment starts from (``start``)."""
    value = F.when(F.col("estimate") >= 0, F.col("estimate"))
    leaf = F.col("is_leaf") & value.isNotNull()
    areas = (cells.join(leaves.select("variable", F.lit(True).alias("is_leaf")), "variable", "left")
             .groupBy("geo_level", "geoid")
             .agg(pick(value, F.col("variable") == TOTAL).alias("total"),
                  F.sort_array(F.collect_list(F.when(leaf, F.struct("variable", "estimate")))).alias("leaves")))
    counties = (areas.where("geo_level = 'county' AND size(leaves) > 0")
                .select(F.col("geoid").alias("county"), F.col("leaves.variable").alias("variables"),
                        F.col("leaves.estimate").alias("published"))
                .withColumn("people", F.aggregate("published", F.lit(0.0), lambda s, x: s + x)))
    tracts = (areas.where("geo_level = 'tract' AND total IS NOT NULL")
              .select("geoid", county_of("geoid").alias("county"), "total", F.map_from_entries("leaves").alias("own")))
    county_total = F.sum("total").over(Window.partitionBy("county"))
    estimates = F.transform("variables", lambda v: F.try_element_at("own", v))

    def start(estimate: Column, published: Column) -> Column:
        first = F.coalesce(estimate, ratio(F.col("total") * published, "people"))
        return F.when(first > 0, first).otherwise(0.5)

    return (tracts.withColumn("county_total", county_total).join(counties, "county")
            .withColumn("estimates", estimates)
            .select("geoid", "county", "variables", "published", "estimates",
                    ratio(F.col("total") * F.col("people"), "county_total").alias("target"),
                    F.zip_with("estimates", "published", start).alias("start")))


def adjusted_by(factors: str) -> Column:
    """A tract's leaves times their factors, made to add up to its target."""
    scaled = F.zip_with("start", factors, lambda x, f: x * f)
    total = F.aggregate(scaled, F.lit(0.0), lambda s, x: s + x)
    to_target = F.when(total > 0, F.col("target") / total).otherwise(F.col("target"))
    return F.transform(scaled, lambda x: x * to_target)


def leaf_factors(tracts: DataFrame, folder: str, allowed: float = ALLOWED_ERROR) -> DataFrame:
    """``county, factors``: what makes the leaves of a county's tracts add up to
    the published ones while each tract keeps its target.

    Every round sums the leaves of all tracts, first within each task, and
    corrects the factors by what is missing; only these few sums per county
    are written.  Positive starts and equal totals make the rounds converge."""
    spark = tracts.sparkSession
    (tracts.where("target IS NOT NULL").groupBy("county").agg(F.any_value("published").alias("published"))
     .withColumn("factors", F.transform("published", lambda x: F.lit(1.0))).write.parquet(f"{folder}/0"))
    for number in range(MOST_ROUNDS):
        factors = spark.read.parquet(f"{folder}/{number}")
        sums = (tracts.drop("published").join(factors, "county").select("county", F.posexplode(adjusted_by("factors")))
                .groupBy("county", "pos").agg(F.sum("col").alias("people"))
                .groupBy("county").agg(F.sort_array(F.collect_list(F.struct("pos", "people"))).alias("sums")))
        missing = F.zip_with("published", "sums.people", lambda t, s: F.when(s > 0, t / s).otherwise(F.when(t > 0, 1.0).otherwise(0.0)))
        off = F.zip_with("published", "missing", lambda t, m: F.when(t > 0, F.abs(1 / m - 1)).otherwise(0.0))
        (factors.join(sums, "county").withColumn("missing", missing)
         .select("county", "published", F.zip_with("factors", "missing", lambda f, m: f * m).alias("factors"),
                 F.array_max(off).alias("error")).write.parquet(f"{folder}/{number + 1}"))
        error = spark.read.parquet(f"{folder}/{number + 1}").agg(F.max("error")).first()[0]
        # factors of 0 for leaves without people are set in the first round
        if number and (error is None or error <= allowed):
            return factors.select("county", "factors")
    raise RuntimeError(f"leaves are still {error:.2%} off after {MOST_ROUNDS} rounds")


def controlled_tract_counts(spark: SparkSession, root: str) -> DataFrame:
    """Population of each tract by sex and age as published and ``adjusted``, so
    that tracts add up to their county in every cell.  Null where all tracts of
    a county are without people."""
    folder = new_work_folder(spark, "controls")
    fetches = select_fetches(tables.estimates(spark, root), survey="acs5", years=[2019],
                             geo_levels=["county", "tract"], table_ids=["B01001"])
    leaves = sex_age_labels(tables.dictionary(spark, root)).where("survey = 'acs5' AND year = 2019")
    tracts_and_targets(latest_fetch(fetches), leaves).write.parquet(f"{folder}/tracts")
    tracts = spark.read.parquet(f"{folder}/tracts")
    rows = F.explode(F.arrays_zip("variables", "estimates", F.coalesce("adjusted", F.array()).alias("adjusted")))
    return (tracts.join(leaf_factors(tracts, f"{folder}/factors"), "county", "left")
            .withColumn("adjusted", adjusted_by("factors")).select("geoid", rows.alias("row"))
            .select("geoid", F.col("row.variables").alias("variable"), F.col("row.estimates").alias("estimate"), "row.adjusted"))
