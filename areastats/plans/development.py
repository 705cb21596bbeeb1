"""Development index (health, education and income sub-scores) for tracts,
counties, states and the nation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areastats.functions.aggregates import pick
from areastats.functions.scoring import Goalposts, development_scores
from areastats.functions.values import clean_value
from areastats.operators.cells import current_cells, select_fetches
from areastats.operators.geography import REGIONAL_LEVELS, five_digit_fips
from areastats.plans.education import (ENROLL_TABLE, ENROLL_VARIABLES,
                                       enrollment_aggregates, enrollment_rate_columns)
from areastats.plans.health import area_life_long, clean_tract_life
from areastats.plans.landing import DEFAULT_CUTOFF
from areastats.sources import tables

# Index inputs: output column -> published variable.
INDEX_INPUTS = {
    "pers_earn": "S2001_C01_002",   # median earnings
    "hs_grad": "S1501_C02_014",     # percent high school graduate or higher
    "bac_deg": "S1501_C02_015",     # percent bachelor's degree or higher
    "grad_deg": "S1501_C02_013",    # percent graduate or professional degree
}
INDEX_TABLES = ("S2001", "S1501", ENROLL_TABLE)
INDEX_COLUMNS = ("bac_deg", "grad_deg", "hs_grad", "pers_earn", "life_exp", "school_enroll",
                 "ahdi_health", "ahdi_ed_attainment", "ahdi_ed_enroll", "ahdi_ed",
                 "ahdi_income", "ahdi")


def index_aggregates() -> list[Column]:
    return [*[pick("estimate", F.col("variable") == v).alias(c) for c, v in INDEX_INPUTS.items()],
            *enrollment_aggregates()]


def index_inputs(cells: DataFrame, keys: list[str]) -> DataFrame:
    """One aggregation per geography: the four published inputs and the
    rounded enrollment rate."""
    agg = cells.groupBy(*keys).agg(*index_aggregates())
    return agg.select(*keys, *INDEX_INPUTS, enrollment_rate_columns()[0])


def score(inputs: DataFrame, keys: list[str], goalposts: Goalposts = Goalposts()) -> DataFrame:
    scores = development_scores("life_exp", "hs_grad", "bac_deg", "grad_deg",
                                "school_enroll", "pers_earn", goalposts)
    return inputs.select(*keys, *[c for c in INDEX_COLUMNS if c not in scores],
                         *[v.alias(k) for k, v in scores.items()])


def _index_cells(spark: SparkSession, root: str, levels) -> DataFrame:
    return current_cells(tables.estimates(spark, root), survey="acs5", years=[2019],
                         geo_levels=list(levels), table_ids=list(INDEX_TABLES),
                         variables=[*INDEX_INPUTS.values(), *ENROLL_VARIABLES])


def life_by_fips(spark: SparkSession, root: str, levels) -> DataFrame:
    """Life expectancy keyed by fips: tracts by their 11-digit code, counties,
    states and the nation by five-digit codes (with the health table's county
    name); the two code widths never collide."""
    parts = []
    if "tract" in levels:
        parts.append(clean_tract_life(tables.tract_life_raw(spark, root)).select(
            F.col("geoid").alias("fips"), F.lit(None).cast("string").alias("county"),
            F.col("life_expectancy").alias("life_exp")))
    if any(level in REGIONAL_LEVELS for level in levels):
        parts.append(area_life_long(tables.county_health_raw(spark, root),
                                    tables.national_health_raw(spark, root))
                     .where(F.col("demographic") == "total")
                     .select("fips", "county", F.col("number").alias("life_exp")))
    life = parts[0]
    for part in parts[1:]:
        life = life.unionByName(part)
    return life


def index_for_levels(spark: SparkSession, root: str, levels,
                     goalposts: Goalposts = Goalposts()) -> DataFrame:
    """Index rows keyed by fips (a tract's own code; ``SS000`` / ``00000``
    for states and the nation): one scan, one aggregation, one join."""
    cells = _index_cells(spark, root, levels).withColumn(
        "fips", five_digit_fips("geo_level", "geoid"))
    inputs = index_inputs(cells, ["fips", "geo_level"])
    joined = inputs.join(life_by_fips(spark, root, levels), "fips", "left")
    return score(joined, ["fips", "geo_level", "county"], goalposts)


def tract_development_index(spark: SparkSession, root: str) -> DataFrame:
    """Index and sub-scores per tract; a tract without a life table row has a
    NULL health score and index but keeps its education and income scores."""
    return index_for_levels(spark, root, ["tract"]).select(
        F.col("fips").alias("geoid"), *INDEX_COLUMNS)


def regional_development_index(spark: SparkSession, root: str) -> DataFrame:
    """Index and sub-scores for counties, states (``SS000``) and the nation
    (``00000``), with the county name of the health table."""
    return index_for_levels(spark, root, REGIONAL_LEVELS).select(
        "fips", "geo_level", "county", *INDEX_COLUMNS)


def development_index_all_levels(spark: SparkSession, root: str) -> DataFrame:
    """Tracts, counties, states and the nation in one result keyed by fips."""
    return index_for_levels(spark, root, ["tract", *REGIONAL_LEVELS]).select(
        "fips", "geo_level", *INDEX_COLUMNS)


def cells_before_and_after(fetches: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Current cells twice, from one aggregation: as they stood at ``cutoff``
    (``version`` 'before', only cells fetched by then) and as they are now."""
    early = F.when(F.col("fetched_at") <= F.lit(cutoff), F.col("fetched_at"))
    value = clean_value("estimate")
    both = fetches.groupBy("geoid", "variable").agg(
        F.count(early).alias("early"), F.max_by(value, early).alias("before"), F.max_by(value, "fetched_at").alias("after"))
    versions = F.array(F.when(F.col("early") > 0, F.struct(F.lit("before").alias("version"), F.col("before").alias("estimate"))),
                       F.struct(F.lit("after").alias("version"), F.col("after").alias("estimate")))
    return both.select("geoid", "variable", F.explode(F.array_compact(versions)).alias("cell")).select(
        "geoid", "variable", "cell.*", F.lit(None).cast("double").alias("moe"))


def index_revision_impact(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Tracts whose development index changed through estimates fetched after
    ``cutoff``, with the index before and after: revised, added or withdrawn."""
    fetches = select_fetches(tables.estimates(spark, root), survey="acs5", years=[2019], geo_levels=["tract"],
                             table_ids=list(INDEX_TABLES), variables=[*INDEX_INPUTS.values(), *ENROLL_VARIABLES])
    inputs = index_inputs(cells_before_and_after(fetches, cutoff), ["geoid", "version"])
    life = life_by_fips(spark, root, ["tract"]).select(F.col("fips").alias("geoid"), "life_exp")
    index = score(inputs.join(life, "geoid", "left"), ["geoid", "version"])
    both = index.groupBy("geoid").agg(*[pick("ahdi", F.col("version") == v).alias(f"ahdi_{v}") for v in ("before", "after")])
    before, after = F.col("ahdi_before"), F.col("ahdi_after")
    kind = (F.when(before.isNull() & after.isNotNull(), "added").when(before.isNotNull() & after.isNull(), "withdrawn")
            .when(F.abs(after - before) > 1e-9, "revised"))
    return (both.select("geoid", kind.alias("kind"), "ahdi_before", "ahdi_after", (after - before).alias("change"))
            .where("kind IS NOT NULL"))


def county_index_rank(spark: SparkSession, root: str) -> DataFrame:
    """Counties ranked by development index within their state (1 = highest;
    ties by fips), beside the state's own index.  Counties without an index
    are not ranked."""
    index = index_for_levels(spark, root, ["county", "state"]).select(
        "fips", "geo_level", "county", "ahdi")
    state = Window.partitionBy("state_code")
    is_state = F.col("geo_level") == "state"
    ranked = F.col("ahdi").isNotNull() & ~is_state
    # counties with an index come first, so their row numbers are their ranks
    order = state.orderBy(F.desc(ranked), F.desc("ahdi"), F.asc("fips"))
    return (index.withColumn("state_code", F.substring("fips", 1, 2))
            .withColumn("state_ahdi", F.max(F.when(is_state, F.col("ahdi"))).over(state))
            .withColumn("rank", F.row_number().over(order)).where(ranked)
            .select("state_code", "fips", "county", "ahdi", "rank", "state_ahdi",
                    (F.col("ahdi") > F.col("state_ahdi")).alias("above_state")))


def tract_index_vs_county(spark: SparkSession, root: str) -> DataFrame:
    """Each tract's development index beside its county's index and the gap.

    Both levels are computed in one scan; a county's index reaches its tracts
    through a window, whose groups hold one row per tract of a county.
    """
    index = index_for_levels(spark, root, ["tract", "county"]).select(
        F.col("fips").alias("geoid"), "geo_level", F.substring("fips", 1, 5).alias("county_geoid"), "ahdi")
    of_county = F.max(F.when(F.col("geo_level") == "county", F.col("ahdi")))
    return (index.withColumn("county_ahdi", of_county.over(Window.partitionBy("county_geoid")))
            .where(F.col("geo_level") == "tract")
            .select("geoid", "county_geoid", "ahdi", "county_ahdi",
                    (F.col("ahdi") - F.col("county_ahdi")).alias("gap")))
