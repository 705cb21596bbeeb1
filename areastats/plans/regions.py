"""Profiles of regions made up of counties, and scores of single counties."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areastats.functions.aggregates import pick
from areastats.functions.uncertainty import merge_sum_parts, moe_of_parts, moe_of_proportion, sum_parts
from areastats.functions.values import percent, ratio
from areastats.operators.cells import current_cells, latest_fetch, parse_dictionary, select_fetches
from areastats.operators.geography import NATION_FIPS, REGIONAL_LEVELS, five_digit_fips, state_of
from areastats.plans.development import (INDEX_INPUTS, INDEX_TABLES, index_aggregates, life_by_fips, score)
from areastats.plans.education import (BACHELORS_OR_HIGHER, ENROLL_TABLE, ENROLLED, POPULATION,
                                       enrollment_rate_columns)
from areastats.plans.housing import HOUSEHOLDS, RENT_TABLE, rent_aggregates, rent_bins
from areastats.plans.income import GINI
from areastats.sources import tables

INDICATORS = ("bachelors", "enrolled", "foreign_born", "renting")
PROFILE_TABLES = ("B15002", ENROLL_TABLE, "B05012", RENT_TABLE, "B19051")


def indicator_cells(dictionary: DataFrame) -> DataFrame:
    """``variable, indicator, part`` of the cells that make up each indicator's
    numerator and denominator, and ``expected``, their number."""
    labels = parse_dictionary(dictionary).where("survey = 'acs5' AND year = 2019")
    place = F.struct("table_id", "depth")
    role = (F.when((place == F.struct(F.lit("B15002"), F.lit(4))) & F.get("path", 3).isin(*BACHELORS_OR_HIGHER), "bachelors numerator")
            .when(place == F.struct(F.lit("B15002"), F.lit(2)), "bachelors denominator")
            .when((place == F.struct(F.lit("B05012"), F.lit(3))) & (F.get("path", 2) == "Foreign-Born"), "foreign_born numerator")
            .when(place == F.struct(F.lit("B05012"), F.lit(2)), "foreign_born denominator")
            .when(place == F.struct(F.lit(RENT_TABLE), F.lit(2)), "renting numerator"))
    fixed = [*((v, "enrolled numerator") for v in ENROLLED), *((v, "enrolled denominator") for v in POPULATION),
             (HOUSEHOLDS, "renting denominator")]
    roles = (labels.select("variable", role.alias("role")).where("role IS NOT NULL")
             .unionByName(dictionary.sparkSession.createDataFrame(fixed, "variable string, role string")))
    words = F.split("role", " ")
    roles = roles.select("variable", words[0].alias("indicator"), words[1].alias("part"))
    return roles.join(roles.groupBy("indicator").agg(F.count("*").alias("expected")), "indicator")


def region_members(spark: SparkSession, root: str, regions: Iterable[tuple[str, str]] | None) -> DataFrame:
    """``region, geoid`` of each county in each region; by default each state
    is the region of its counties.  A pair given twice counts once."""
    if regions is not None:
        return spark.createDataFrame(sorted(set(regions)), "region string, geoid string")
    return (tables.geo_areas(spark, root).where(F.col("geo_level") == "county")
            .select(state_of("geoid").alias("region"), "geoid"))


def region_profile(spark: SparkSession, root: str, regions: Iterable[tuple[str, str]] | None = None) -> DataFrame:
    """Percents with margins of error for each region and indicator, over the
    counties that have all of its cells, and how many were used and left out.

    ``regions`` are pairs of a region and a county code; a county may be in
    several.  By default each state is the region of its counties.  Each county
    is summed up once, whatever the number of its regions."""
    roles = indicator_cells(tables.dictionary(spark, root))
    fetches = select_fetches(tables.estimates(spark, root), survey="acs5", years=[2019], geo_levels=["county"],
                             table_ids=list(PROFILE_TABLES))
    known = F.col("estimate").isNotNull() & F.col("moe").isNotNull()
    parts = ("numerator", "denominator")
    counties = (latest_fetch(fetches.join(roles, "variable", "left_semi")).join(roles, "variable")
                .groupBy("geoid", "indicator")
                .agg((F.count_if(known) == F.max("expected")).alias("complete"),
                     *[c for part in parts for c in sum_parts("estimate", "moe", F.col("part") == part, part)])
                .where("complete"))
    members = region_members(spark, root, regions)
    every = members.withColumn("indicator", F.explode(F.array(*map(F.lit, INDICATORS))))
    sums = (every.join(counties, ["geoid", "indicator"], "left").groupBy("region", "indicator")
            .agg(F.count("complete").alias("n_counties"), F.count_if(F.col("complete").isNull()).alias("n_left_out"),
                 *[c for part in parts for c in merge_sum_parts(part)])
            .withColumns({f"{part}_moe": moe_of_parts(part) for part in parts}))
    share_moe = moe_of_proportion("numerator", "denominator", "numerator_moe", "denominator_moe") * 100
    return sums.select("region", "indicator", "n_counties", "n_left_out", "numerator", "numerator_moe", "denominator",
                       "denominator_moe", percent(*parts).alias("pct"), share_moe.alias("pct_moe"))


BRACKETS = tuple(f"S1901_C01_{i:03}" for i in range(2, 12))
SHARES = {"p20": 0.2, "p50": 0.5, "p80": 0.8}


def region_income_spread(spark: SparkSession, root: str, regions: Iterable[tuple[str, str]] | None = None) -> DataFrame:
    """Household income below which 20, 50 and 80 percent of each region's
    households lie, with incomes taken as evenly spread within a bracket.

    ``regions`` as in :func:`region_profile`.  Counties that lack the total or a
    bracket are left out and counted.  Values in the open top bracket are null."""
    cells = current_cells(tables.estimates(spark, root), survey="acs5", years=[2019], geo_levels=["county"],
                          table_ids=["S1901"], variables=["S1901_C01_001", *BRACKETS])
    total = pick("estimate", F.col("variable") == "S1901_C01_001")
    counties = (cells.where("estimate >= 0").groupBy("geoid")
                .agg(F.count("*").alias("n"), *[(total * pick("estimate", F.col("variable") == v) / 100).alias(v) for v in BRACKETS])
                .where(F.col("n") == len(BRACKETS) + 1))
    sums = (region_members(spark, root, regions).join(counties, "geoid", "left").groupBy("region")
            .agg(F.count("n").alias("n_counties"), F.count_if(F.col("n").isNull()).alias("n_left_out"),
                 *[F.coalesce(F.sum(v), F.lit(0.0)).alias(v) for v in BRACKETS]))
    # "Less than $10,000" starts at 0, "$10,000 to $14,999" at 10000
    label = F.element_at("path", -1)
    amount = F.regexp_replace(F.regexp_extract(label, r"\$([0-9,]+)", 1), ",", "").try_cast("double")
    bounds = (parse_dictionary(tables.dictionary(spark, root)).where("survey = 'acs5' AND year = 2019")
              .where(F.col("variable").isin(*BRACKETS))
              .select("variable", F.when(label.startswith("Less than"), 0.0).otherwise(amount).alias("start")))
    rows = F.explode(F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).alias("n")) for v in BRACKETS]))
    region = Window.partitionBy("region")
    upwards = region.orderBy("start")
    brackets = (sums.select("region", "n_counties", "n_left_out", rows.alias("row"))
                .select("region", "n_counties", "n_left_out", "row.*").join(bounds, "variable")
                .withColumns({"end": F.lead("start").over(upwards), "households": F.sum("n").over(region),
                              "upto": F.sum("n").over(upwards.rowsBetween(Window.unboundedPreceding, 0))}))

    def income_at(share: float) -> Column:
        missing = F.col("upto") - share * F.col("households")
        here = (F.col("n") > 0) & (missing >= 0) & (missing < F.col("n"))
        return F.max(F.when(here, F.col("end") - (F.col("end") - F.col("start")) * missing / F.col("n")))

    return (brackets.groupBy("region")
            .agg(F.max("n_counties").alias("n_counties"), F.max("n_left_out").alias("n_left_out"),
                 F.max("households").alias("households"), *[income_at(share).alias(name) for name, share in SHARES.items()])
            .withColumn("ratio", ratio("p80", "p20")))


SCORES = ("life_exp", "pers_earn", "bac_deg", "school_enroll", "gini", "severely_burdened", "ahdi")


def county_scorecard(spark: SparkSession, root: str, survey: str = "acs5", year: int = 2019,
                     counties: Sequence[str] | None = None) -> DataFrame:
    """Seven headline indicators of every county beside its state and the nation.

    ``counties`` limits the run: only their codes and those of their states and
    the nation are read.  One scan and one aggregation give all indicators of
    every geography; state and national values are their own, never averages."""
    fetches = tables.estimates(spark, root)
    if counties is not None:
        wanted = sorted({*counties, *(c[:2] for c in counties), "1"})
        fetches = fetches.where(F.col("geoid").isin(wanted))
    present = (select_fetches(fetches, survey=survey, years=[year], geo_levels=["county"])
               .select(F.col("geoid").alias("fips")).distinct())
    rent = (parse_dictionary(tables.dictionary(spark, root)).where((F.col("survey") == survey) & (F.col("year") == year))
            .where(F.col("table_id") == RENT_TABLE).select("variable", "depth", *[c.alias(n) for n, c in rent_bins().items()]))
    cells = current_cells(fetches, survey=survey, years=[year], geo_levels=list(REGIONAL_LEVELS),
                          table_ids=[*INDEX_TABLES, RENT_TABLE, "B19083"])
    found = (cells.join(rent, "variable", "left").withColumn("fips", five_digit_fips("geo_level", "geoid"))
             .groupBy("fips", "geo_level")
             .agg(*index_aggregates(), *rent_aggregates(), pick("estimate", F.col("variable") == GINI).alias("gini"))
             .withColumn("severely_burdened", ratio("severe_n", F.col("total_renting") - F.col("not_computed")))
             .select("fips", "geo_level", "gini", "severely_burdened", *INDEX_INPUTS, enrollment_rate_columns()[0]))
    scored = score(found.join(life_by_fips(spark, root, REGIONAL_LEVELS), "fips", "left"),
                   ["fips", "geo_level", "gini", "severely_burdened"])
    values = F.array(*SCORES)
    states = scored.where("geo_level = 'state'").select(state_of("fips").alias("state"), values.alias("of_state"))
    nation = scored.where("geo_level = 'us'").select(F.col("fips").alias("nation"), values.alias("of_nation"))
    rows = (present.join(scored.where("geo_level = 'county'").select("fips", values.alias("own")), "fips", "left")
            .withColumns({"state": state_of("fips"), "nation": F.lit(NATION_FIPS)})
            .join(states, "state", "left").join(nation, "nation", "left"))
    cards = F.explode(F.array(*[
        F.struct(F.lit(name).alias("indicator"), F.get("own", i).alias("value"), F.get("of_state", i).alias("state_value"),
                 F.get("of_nation", i).alias("us_value")) for i, name in enumerate(SCORES)]))
    return (rows.select(F.col("fips").alias("geoid"), cards.alias("card")).select("geoid", "card.*")
            .withColumns({"state_gap": F.col("value") - F.col("state_value"), "us_gap": F.col("value") - F.col("us_value")}))
