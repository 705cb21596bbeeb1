"""Neighbourhood types: tracts grouped by education, earnings and enrollment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.functions.values import safe_log10
from areastats.plans.development import tract_development_index
from areastats.plans.income import BOTTOM_CODE, TOP_CODE
from areastats.session import new_work_folder

FEATURES = ("earnings", "hs_grad", "bac_deg", "school_enroll")
# Grouping ends once at most this share of the tracts would still change their type.
SETTLED = 0.001
MOST_ROUNDS = 300

Centre = tuple[float, ...]


def tract_features(index: DataFrame) -> DataFrame:
    """``geoid`` and FEATURES of the development index: percents and the
    logarithm of earnings, whose open-ended codes are no amounts."""
    earned = F.when(~F.col("pers_earn").isin(BOTTOM_CODE, TOP_CODE), F.col("pers_earn"))
    return index.select("geoid", safe_log10(earned).alias("earnings"), *FEATURES[1:])


def standardised(rows: DataFrame) -> DataFrame:
    """FEATURES minus their mean, divided by their standard deviation."""
    row = rows.agg(*[f(c).alias(f"{c}_{f.__name__}") for c in FEATURES for f in (F.mean, F.stddev_pop)]).first()
    return rows.select("geoid", *[
        ((F.col(c) - row[f"{c}_mean"]) / row[f"{c}_stddev_pop"] if row[f"{c}_stddev_pop"] else F.lit(0.0)).alias(c)
        for c in FEATURES])


def squared_distance(centre: Centre) -> Column:
    total = F.lit(0.0)
    for name, value in zip(FEATURES, centre):
        total += (F.col(name) - value) * (F.col(name) - value)
    return total


def nearest(centres: list[Centre]) -> Column:
    """``far`` (squared) and ``number`` of the nearest centre; the first of several."""
    ways = [F.struct(squared_distance(c).alias("far"), F.lit(i).alias("number")) for i, c in enumerate(centres)]
    return F.array_min(F.array(*ways))


def spread_centres(rows: DataFrame, k: int) -> list[Centre]:
    """Up to ``k`` different tracts, each the farthest from those before it,
    from the one nearest to the mean on.  Equal distances go to the greater
    features, so the same rows always give the same start."""
    point = F.struct(*FEATURES)
    middle = (0.0,) * len(FEATURES)
    first = rows.agg(F.max(F.struct(-squared_distance(middle), point))).first()[0]
    centres = [tuple(first[1])] if first else []
    while centres and len(centres) < k:
        far, farthest = rows.agg(F.max(F.struct(nearest(centres)["far"], point))).first()[0]
        if far == 0:
            break
        centres.append(tuple(farthest))
    return centres


def next_centres(rows: DataFrame, centres: list[Centre], before: list[Centre] | None) -> tuple[list[Centre], int, int, bool]:
    """Means of the types around ``centres``, the number of tracts, of those
    that were in another type ``before``, and whether a type has no tract.
    One row per type reaches the driver."""
    moved = F.lit(True) if before is None else F.col("type.number") != nearest(before)["number"]
    found = (rows.withColumn("type", nearest(centres)).groupBy("type.number")
             .agg(F.count("*").alias("n"), F.count_if(moved).alias("moved"),
                  F.array(*[F.mean(c) for c in FEATURES]).alias("mean"),
                  F.max(F.struct(F.col("type.far"), F.array(*FEATURES))).alias("farthest")).collect())
    means = {r.number: tuple(r["mean"]) for r in found}
    # a type without tracts starts again from the tracts that fit their own type least
    outside = sorted((tuple(r.farthest) for r in found), reverse=True)
    empty = [i for i in range(len(centres)) if i not in means]
    means.update((i, tuple(point)) for i, (_, point) in zip(empty, outside))
    return ([means.get(i, centre) for i, centre in enumerate(centres)],
            sum(r.n for r in found), sum(r.moved for r in found), bool(empty))


def group_tracts(rows: DataFrame, k: int) -> DataFrame:
    """``geoid, tract_type, distance`` of tracts with all FEATURES.

    Only ``k`` centres travel to the tasks, and only sums per type come back,
    in each of the rounds.  Types are numbered by their mean earnings."""
    before, centres = None, spread_centres(rows, k)
    if not centres:
        return rows.select("geoid", F.lit(None).cast("int").alias("tract_type"), F.lit(None).cast("double").alias("distance"))
    for _ in range(MOST_ROUNDS):
        following, n, moved, empty = next_centres(rows, centres, before)
        if not empty and moved <= SETTLED * n:
            break
        before, centres = centres, following
    else:
        following = next_centres(rows, centres, before)[0]
    order = sorted(range(len(centres)), key=lambda i: following[i])
    number = nearest(centres)["number"]
    return rows.select(
        "geoid", F.element_at(F.array(*[F.lit(order.index(i) + 1) for i in range(len(order))]), number + 1).alias("tract_type"),
        F.sqrt(F.element_at(F.array(*[squared_distance(c) for c in following]), number + 1)).alias("distance"))


def tract_typology(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Every tract's neighbourhood type and its distance from the type's mean.

    Types go from 1, with the lowest earnings, to ``k``; there are fewer when
    fewer tracts differ.  Tracts that lack a feature have no type."""
    folder = new_work_folder(spark, "typology")
    tract_features(tract_development_index(spark, root)).write.parquet(f"{folder}/features")
    features = spark.read.parquet(f"{folder}/features")
    standardised(features.dropna()).write.parquet(f"{folder}/standardised")
    types = group_tracts(spark.read.parquet(f"{folder}/standardised"), k)
    return features.select("geoid").join(types, "geoid", "left")
