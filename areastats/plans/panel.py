"""County tables for analysis: one row per county and year, race groups beside
the whole county, and population projected from its cohorts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areastats.functions.aggregates import pick, strict_sum
from areastats.functions.values import percent, ratio
from areastats.operators.cells import latest_fetch, parse_dictionary, select_fetches
from areastats.plans.demographics import sex_age_labels
from areastats.plans.education import (BACHELORS_OR_HIGHER, DEGREES, ENROLL_VARIABLES, enrollment_aggregates,
                                       enrollment_rate_columns)
from areastats.plans.housing import HOUSEHOLDS, RENT_TABLE, rent_aggregates, rent_bins
from areastats.plans.income import GINI, in_dollars_of, uncoded
from areastats.schemas import LIFE_GROUPS
from areastats.sources import tables

POPULATION_TOTAL, MEDIAN_INCOME = "B01001_001", "B19013_001"


def bachelors_percent() -> Column:
    """Aggregate: percent of adults with a bachelor's degree or higher, from
    labelled cells; null unless all eight leaves (four degrees, two sexes) are there."""
    in_table = F.col("table_id") == "B15002"
    leaf = in_table & (F.col("depth") == 4) & F.get("path", 3).isin(*BACHELORS_OR_HIGHER)
    return percent(strict_sum("estimate", leaf, expected=2 * len(BACHELORS_OR_HIGHER)),
                   pick("estimate", in_table & (F.col("depth") == 2)))


def county_panel(spark: SparkSession, root: str, survey: str = "acs5", years: Iterable[int] = range(2010, 2020),
                 counties: Sequence[str] | None = None, base_year: int = 2019) -> DataFrame:
    """Headline indicators of every county and year, money in dollars of ``base_year``.

    ``survey``, ``years`` and ``counties`` limit what is read; they don't change
    the rows that remain.  A county and year with any cell has a row, with nulls
    for what its cells don't give."""
    years = list(years)
    fetches = select_fetches(tables.estimates(spark, root), survey=survey, years=years, geo_levels=["county"])
    if counties is not None:
        fetches = fetches.where(F.col("geoid").isin(list(counties)))
    labels = (parse_dictionary(tables.dictionary(spark, root))
              .where((F.col("survey") == survey) & F.col("year").isin(years))
              .where(F.col("table_id").isin("B15002", "B05012", RENT_TABLE))
              .select("year", "variable", "depth", "path", *[c.alias(n) for n, c in rent_bins().items()]))
    used = (F.col("table_id").isin("B15002", "B05012", RENT_TABLE)
            | F.col("variable").isin(*ENROLL_VARIABLES, POPULATION_TOTAL, HOUSEHOLDS, GINI, MEDIAN_INCOME))
    origin = F.col("table_id") == "B05012"
    values = (latest_fetch(fetches.where(used)).join(labels, ["year", "variable"], "left").groupBy("geoid", "year")
              .agg(*enrollment_aggregates(), *rent_aggregates(), bachelors_percent().alias("perc_bac"),
                   percent(pick("estimate", origin & (F.get("path", 2) == "Foreign-Born")),
                           pick("estimate", origin & (F.col("depth") == 2))).alias("foreign_born"),
                   *[pick("estimate", F.col("variable") == v).alias(name) for name, v in
                     (("population", POPULATION_TOTAL), ("gini", GINI), ("income", MEDIAN_INCOME))]))
    return (fetches.select("geoid", "year").distinct().join(values, ["geoid", "year"], "left")
            .join(in_dollars_of(base_year, tables.price_index(spark, root)), "year", "left")
            .select("geoid", "year", "population", enrollment_rate_columns()[0], "perc_bac",
                    ratio("severe_n", F.col("total_renting") - F.col("not_computed")).alias("severely_burdened"),
                    ratio("total_renting", "total_households").alias("renting"), "foreign_born", "gini",
                    (uncoded(F.col("income")) * F.col("to_base")).alias("median_income")))


# Table iteration of each race group of the health tables.
ITERATIONS = dict(zip(LIFE_GROUPS, "CDBIH"))


def race_equity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Life expectancy, median household income and percent with a bachelor's
    degree or higher of five race groups beside the county's overall value.

    One aggregation gives a county's survey values; every county has all
    fifteen rows, with nulls for what is not published."""
    wanted = [f"{t}{x}" for t in ("B19013", "C15002") for x in ITERATIONS.values()]
    labels = (parse_dictionary(tables.dictionary(spark, root)).where("survey = 'acs5' AND year = 2019")
              .select("variable", "depth", "path"))
    fetches = select_fetches(tables.estimates(spark, root), survey="acs5", years=[2019], geo_levels=["county"],
                             table_ids=["B19013", "B15002", *wanted])

    def bachelors(letter: str) -> Column:
        table = F.col("table_id") == f"C15002{letter}"
        leaf = table & (F.col("depth") == 4) & (F.get("path", 3) == DEGREES[-1])
        return percent(strict_sum("estimate", leaf, expected=2), pick("estimate", table & (F.col("depth") == 2)))

    def income(letter: str) -> Column:
        return uncoded(pick("estimate", F.col("variable") == f"B19013{letter}_001"))

    survey = (latest_fetch(fetches).join(labels, "variable", "left").groupBy("geoid")
              .agg(income("").alias("median_income"), bachelors_percent().alias("bachelors"),
                   *[income(x).alias(f"median_income_{race}") for race, x in ITERATIONS.items()],
                   *[bachelors(x).alias(f"bachelors_{race}") for race, x in ITERATIONS.items()]))
    life = tables.county_health_raw(spark, root).select(
        F.col("fips").alias("geoid"), "life_expectancy", *[f"life_expectancy_{race}" for race in ITERATIONS])
    rows = F.explode(F.array(*[
        F.struct(F.lit(race).alias("race"), F.lit(measure).alias("measure"),
                 F.col(f"{measure}_{race}").alias("value"), F.col(measure).alias("overall"))
        for race in ITERATIONS for measure in ("life_expectancy", "median_income", "bachelors")]))
    return (tables.geo_areas(spark, root).where("geo_level = 'county'").select("geoid")
            .join(life, "geoid", "left").join(survey, "geoid", "left")
            .select("geoid", rows.alias("row")).select("geoid", "row.*")
            .withColumn("gap", F.col("value") - F.col("overall")))


STEP, OLDEST = 5, 85
MOTHERS = (15, 40)  # first and last five-year age group that births are related to


def population_projection(spark: SparkSession, root: str, base_year: int = 2019) -> DataFrame:
    """Population of each county by sex and five-year age group, and as projected
    for five years after ``base_year``.

    Each group grows or shrinks like the one that was as old five years before;
    the youngest follow the number of women of 15 to 44."""
    years = [base_year, base_year - STEP]
    fetches = select_fetches(tables.estimates(spark, root), survey="acs5", years=years, geo_levels=["county"],
                             table_ids=["B01001"])
    labels = (sex_age_labels(tables.dictionary(spark, root)).where((F.col("survey") == "acs5") & F.col("year").isin(years))
              .select("year", "variable", "sex", (F.col("start") - F.col("start") % STEP).alias("age")))
    group = ["year", "sex", "age"]
    labels = labels.join(labels.groupBy(*group).agg(F.count("*").alias("expected")), group)

    def people(year: int) -> Column:
        cell = F.col("year") == year
        complete = F.count(F.when(cell, F.col("estimate"))) == F.max(F.when(cell, F.col("expected")))
        return F.when(complete, F.sum(F.when(cell, F.col("estimate"))))

    found = (latest_fetch(fetches).join(labels, ["year", "variable"]).groupBy("geoid", "sex", "age")
             .agg(people(base_year).alias("population"), people(base_year - STEP).alias("earlier")))
    every = (fetches.where(F.col("year") == base_year).select("geoid").distinct()
             .withColumn("sex", F.explode(F.array(F.lit("Male"), F.lit("Female"))))
             .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(OLDEST), F.lit(STEP)))))
    younger = Window.partitionBy("geoid", "sex").orderBy("age")
    now, before = F.col("population"), F.col("earlier")
    now_younger, before_younger = F.lag(now).over(younger), F.lag(before).over(younger)
    grown = (F.when(F.col("age") == OLDEST, ratio((now_younger + now) * now, before_younger + before))
             .otherwise(ratio(now_younger * now, before_younger)))
    women = (F.col("sex") == "Female") & F.col("age").between(*MOTHERS)
    county = Window.partitionBy("geoid")

    def all_women(value: str) -> Column:
        known = F.count(F.when(women, F.col(value))).over(county)
        groups = (MOTHERS[1] - MOTHERS[0]) // STEP + 1
        return F.when(known == groups, F.sum(F.when(women, F.col(value))).over(county))

    return (every.join(found, ["geoid", "sex", "age"], "left").withColumn("grown", grown)
            .withColumns({"mothers": all_women("population"), "later_mothers": all_women("grown")})
            .withColumn("projected", F.when(F.col("age") == 0, ratio(now * F.col("later_mothers"), "mothers"))
                        .otherwise(F.col("grown")))
            .select("geoid", "sex", "age", "population", "projected", (F.col("projected") - now).alias("change")))
