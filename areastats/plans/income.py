"""Income and inequality: median household income (overall and by race of
householder), the Gini index, top/bottom coding and survey comparisons.

Medians and Gini values are published statistics; they are reported,
compared or ranked, but never summed or averaged across geographies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areastats.functions.aggregates import count_where, has_rows, pick
from areastats.functions.labels import householder_race, path_segment
from areastats.functions.uncertainty import (is_significant, moe_of_difference,
                                             z_of_difference)
from areastats.functions.values import percent, ratio
from areastats.operators.cells import current_cells, labelled_current_cells
from areastats.operators.geography import REGIONAL_LEVELS, state_of
from areastats.operators.reshape import pivot_strict
from areastats.plans.hardship import clean_hardship
from areastats.sources import tables

INCOME_TABLES = ("B19013", *[f"B19013{s}" for s in "ABCDEFGHI"])
INCOME_VARIABLES = tuple(f"{t}_001" for t in INCOME_TABLES)
GINI = "B19083_001"
TRACT_MEDIAN_INCOME = "S1901_C01_012"
BOTTOM_CODE, TOP_CODE = 2499.0, 250001.0
CODED_MEDIANS = ("S2001_C01_002", "S2001_C01_012", TRACT_MEDIAN_INCOME)


def uncoded(amount: Column) -> Column:
    """The amount, or null where it is a code for an open-ended median."""
    return F.when(~amount.isin(BOTTOM_CODE, TOP_CODE), amount)


def income_distribution(spark: SparkSession, root: str, geo_levels=("county",),
                        survey: str = "acs5",
                        years: tuple[int, int] | None = None) -> DataFrame:
    """Households per income bracket per geography and year, by default every
    year in the table.

    The income table (S1901) publishes each bracket as a percent of all
    households, with a margin in percentage points, beside the household
    total.  The job keeps the published percent and margin and derives the
    household count of the bracket (percent of the total) and the margin of
    that product, from the margins of percent and total.
    Brackets are labelled by each year's own dictionary; the total is spread
    with a window over one geography and year (at most eleven cells).
    """
    households = ((path_segment("path", 1) == "Households")
                  & (path_segment("path", 2) == "Total") & F.col("depth").isin(3, 4))
    cells = labelled_current_cells(
        tables.estimates(spark, root), tables.dictionary(spark, root), survey=survey,
        geo_levels=list(geo_levels), table_ids=["S1901"], year_range=years,
        cell_filter=households)
    geo_year = Window.partitionBy("year", "geoid")
    total = F.max(F.when(F.col("depth") == 3, F.col("estimate"))).over(geo_year)
    total_moe = F.max(F.when(F.col("depth") == 3, F.col("moe"))).over(geo_year)
    share, share_moe = F.col("estimate") / F.lit(100.0), F.col("moe") / F.lit(100.0)
    return (cells.withColumns({"households_total": total, "total_moe": total_moe})
            .where(F.col("depth") == 4)
            .select("geoid", "year", "variable",
                    F.element_at("path", -1).alias("bracket"),
                    F.col("estimate").alias("pct"), F.col("moe").alias("pct_moe"),
                    "households_total",
                    (share * F.col("households_total")).alias("households"),
                    F.sqrt(F.pow(F.col("households_total") * share_moe, 2)
                           + F.pow(share * F.col("total_moe"), 2)).alias("households_moe")))


def county_income_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Households per income bracket per county and year."""
    return income_distribution(spark, root, ["county"])


def tract_income_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Households per income bracket per tract and year, to show
    the income mix inside each county."""
    return income_distribution(spark, root, ["tract"])


def income_by_race(raw: DataFrame, dictionary: DataFrame, years, label_year: int = 2019) -> DataFrame:
    """County median household income per year and householder race; every
    year is labelled with ``label_year``'s concept of its table."""
    cells = labelled_current_cells(
        raw, dictionary, survey="acs5", label_year=label_year, geo_levels=["county"],
        table_ids=list(INCOME_TABLES), year_range=(min(years), max(years)),
        derive={"race": householder_race("concept")},
        cell_filter=F.col("variable").isin(list(INCOME_VARIABLES)))
    cells = cells.where(F.col("year").isin(list(years)))
    return cells.select("geoid", "year", "race", "estimate", "moe")


def income_vs_threshold(spark: SparkSession, root: str,
                        years=(2010, 2012, 2014, 2016, 2018)) -> DataFrame:
    """Median household income overall and by race beside the under-65
    cost-of-living threshold of the same county and year."""
    income = income_by_race(tables.estimates(spark, root), tables.dictionary(spark, root), years)
    threshold = clean_hardship(tables.alice_households(spark, root)).select(
        "geoid", "year", F.col("threshold_under_65").alias("alice_threshold"))
    return (income.join(threshold, ["geoid", "year"], "left")
            .select("geoid", "year", "race",
                    F.col("estimate").alias("median_household_income"), "alice_threshold"))


def in_dollars_of(year: int, prices: DataFrame) -> DataFrame:
    """``year, to_base``: what turns dollars of each year into those of ``year``."""
    base = prices.where(F.col("year") == year).select(F.col("year").alias("base_year"), F.col("index_value").alias("base_value"))
    return prices.withColumn("base_year", F.lit(year)).join(base, "base_year", "left").select(
        F.col("year").cast("int").alias("year"), ratio("base_value", "index_value").alias("to_base"))


def cost_of_living_gap(spark: SparkSession, root: str, base_year: int = 2019) -> DataFrame:
    """How far median household income by race lies from the cost-of-living
    threshold in each year with one, in dollars of ``base_year``, and how the
    gap changed since the year before in the series.  Codes for open-ended
    medians are no amounts."""
    threshold = clean_hardship(tables.alice_households(spark, root)).select(
        "geoid", "year", F.col("threshold_under_65").alias("threshold"))
    years = [r.year for r in threshold.select("year").distinct().collect()] or [base_year]
    income = income_by_race(tables.estimates(spark, root), tables.dictionary(spark, root), years)
    amount = uncoded(F.col("estimate"))
    before = F.lag("gap").over(Window.partitionBy("geoid", "race").orderBy("year"))
    return (income.join(threshold, ["geoid", "year"])
            .join(in_dollars_of(base_year, tables.price_index(spark, root)), "year", "left")
            .select("geoid", "year", "race", (amount * F.col("to_base")).alias("income"),
                    (F.col("threshold") * F.col("to_base")).alias("threshold"))
            .withColumn("gap", F.col("income") - F.col("threshold"))
            .withColumn("gap_change", F.col("gap") - before))


def income_by_race_trend(spark: SparkSession, root: str) -> DataFrame:
    """County median household income by householder race, 2010-2019."""
    return income_by_race(tables.estimates(spark, root), tables.dictionary(spark, root),
                          range(2010, 2020))


def tract_median_income(spark: SparkSession, root: str) -> DataFrame:
    """Published median household income with MOE per tract (coded values kept)."""
    cells = current_cells(tables.estimates(spark, root), survey="acs5", years=[2019],
                          geo_levels=["tract"], table_ids=["S1901"],
                          variables=[TRACT_MEDIAN_INCOME])
    return cells.select("geoid", "name", "variable", "estimate", "moe")


def _gini_cells(spark: SparkSession, root: str, levels) -> DataFrame:
    return current_cells(tables.estimates(spark, root), survey="acs5",
                         year_range=(2010, 2019), geo_levels=list(levels),
                         table_ids=["B19083"], variables=[GINI])


def gini_trend(spark: SparkSession, root: str) -> DataFrame:
    """Published county Gini index, 2010-2019."""
    return _gini_cells(spark, root, ["county"]).select(
        "geoid", "name", "variable", "estimate", "moe", "year")


def gini_with_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    """County Gini series beside the state and national series (codes as published)."""
    return _gini_cells(spark, root, REGIONAL_LEVELS).select(
        "geoid", "geo_level", "name", "variable", "estimate", "moe", "year")


def gini_year_matrix(spark: SparkSession, root: str) -> DataFrame:
    """County Gini index with one column per year 2010-2019."""
    return pivot_strict(_gini_cells(spark, root, ["county"]), ["geoid"], "year",
                        list(range(2010, 2020)), "estimate", prefix="g")


def gini_change_significance(spark: SparkSession, root: str, year_a: int = 2010,
                             year_b: int = 2019) -> DataFrame:
    """Whether each county's Gini index changed significantly between two years."""
    cells = _gini_cells(spark, root, ["county"]).where(F.col("year").isin(year_a, year_b))
    is_a, is_b = F.col("year") == year_a, F.col("year") == year_b
    pair = (cells.groupBy("geoid")
            .agg(pick("estimate", is_a).alias("gini_a"), pick("estimate", is_b).alias("gini_b"),
                 pick("moe", is_a).alias("moe_a"), pick("moe", is_b).alias("moe_b"),
                 has_rows(is_a).alias("has_a"), has_rows(is_b).alias("has_b"))
            .where("has_a AND has_b"))
    z = z_of_difference("gini_a", "gini_b", "moe_a", "moe_b")
    return pair.select("geoid", "gini_a", "gini_b",
                       (F.col("gini_b") - F.col("gini_a")).alias("change"),
                       z.alias("z"), is_significant(z).alias("significant"))


def median_income_change(spark: SparkSession, root: str, year_a: int = 2010,
                         year_b: int = 2019, price_ratio: float = 1.0) -> DataFrame:
    """Change in each county's median household income between two five-year
    estimates, with the margin of error of the change and its significance.

    ``price_ratio`` converts ``year_a`` dollars to ``year_b`` dollars (a price
    index of ``year_b`` over ``year_a``); the earlier median and its margin are
    both scaled by it, and the default 1.0 compares nominal dollars.  The two
    five-year periods should not overlap (``year_b - year_a >= 5``): the test
    treats the estimates as independent.  Codes for open-ended medians are not
    amounts: they leave the change unknown.
    """
    cells = current_cells(tables.estimates(spark, root), survey="acs5",
                          years=[year_a, year_b], geo_levels=["county"],
                          table_ids=["B19013"], variables=["B19013_001"])
    is_a, is_b = F.col("year") == year_a, F.col("year") == year_b
    ratio = F.lit(float(price_ratio))
    pair = (cells.groupBy("geoid")
            .agg((pick(uncoded(F.col("estimate")), is_a) * ratio).alias("income_a"),
                 pick(uncoded(F.col("estimate")), is_b).alias("income_b"),
                 (pick("moe", is_a) * ratio).alias("moe_a"), pick("moe", is_b).alias("moe_b"),
                 has_rows(is_a).alias("has_a"), has_rows(is_b).alias("has_b"))
            .where("has_a AND has_b"))
    change = F.col("income_b") - F.col("income_a")
    z = z_of_difference("income_a", "income_b", "moe_a", "moe_b")
    return pair.select("geoid", "income_a", "income_b", change.alias("change"),
                       moe_of_difference("moe_a", "moe_b").alias("change_moe"),
                       percent(change, "income_a").alias("pct_change"),
                       z.alias("z"), is_significant(z).alias("significant"))


def survey_product_comparison(spark: SparkSession, root: str) -> DataFrame:
    """One-year against five-year median household income where a county has both."""
    cells = current_cells(tables.estimates(spark, root), survey=["acs1", "acs5"],
                          geo_levels=["county"], table_ids=["B19013"],
                          variables=["B19013_001"])
    one, five = F.col("survey") == "acs1", F.col("survey") == "acs5"
    pair = (cells.groupBy("geoid", "year")
            .agg(pick("estimate", one).alias("acs1"), pick("moe", one).alias("acs1_moe"),
                 pick("estimate", five).alias("acs5"), pick("moe", five).alias("acs5_moe"),
                 has_rows(one).alias("has_1"), has_rows(five).alias("has_5"))
            .where("has_1 AND has_5"))
    z = z_of_difference("acs5", "acs1", "acs5_moe", "acs1_moe")
    return pair.select("geoid", "year", "acs1", "acs1_moe", "acs5", "acs5_moe",
                       (F.col("acs1") - F.col("acs5")).alias("difference"),
                       z.alias("z"), is_significant(z).alias("significant"))


def coded_median_report(spark: SparkSession, root: str) -> DataFrame:
    """Top- and bottom-coded medians per survey, year, level and variable."""
    cells = current_cells(tables.estimates(spark, root),
                          table_ids=["S2001", "S1901", *INCOME_TABLES],
                          variable_pattern=r"^(S2001_C01_002|S2001_C01_012|S1901_C01_012"
                                           r"|B19013[A-I]?_001)$")
    est = F.col("estimate")
    return (cells.groupBy("survey", "year", "geo_level", "variable")
            .agg(F.count("*").alias("cells"),
                 count_where(est == BOTTOM_CODE).alias("bottom_coded"),
                 count_where(est == TOP_CODE).alias("top_coded"),
                 count_where(est.isNull()).alias("null_cells")))


def approx_tract_income_quantiles(spark: SparkSession, root: str,
                                  accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of tract median household income per state.

    ``percentile_approx`` keeps a bounded sketch per state (relative rank
    error 1/accuracy) that merges across tasks, so a large state is never
    collected into one place.
    """
    cells = current_cells(tables.estimates(spark, root), survey="acs5", years=[2019],
                          geo_levels=["tract"], table_ids=["S1901"],
                          variables=[TRACT_MEDIAN_INCOME])
    q = F.percentile_approx("estimate", [0.25, 0.5, 0.75], accuracy)
    return (cells.where(F.col("estimate").isNotNull())
            .groupBy(state_of("geoid").alias("state_code"))
            .agg(F.count("*").alias("n_tracts"), q.alias("q"))
            .select("state_code", "n_tracts", F.col("q")[0].alias("q25"),
                    F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")))
