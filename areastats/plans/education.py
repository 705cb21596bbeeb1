"""School enrollment and educational attainment indicators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areastats.functions.aggregates import has_rows, pick, skip_null_sum, strict_sum
from areastats.functions.labels import group_in_concept, path_segment
from areastats.functions.uncertainty import (moe_of_difference, moe_of_parts, moe_of_proportion, moe_of_sum,
                                             sum_parts)
from areastats.functions.values import percent, round_half_even
from areastats.operators.cells import current_cells, labelled_current_cells
from areastats.operators.geography import REGIONAL_LEVELS, five_digit_fips
from areastats.operators.reshape import unpivot_long
from areastats.sources import tables

ENROLL_TABLE = "S1401"
# (age group, population variable, enrolled variable) for ages 3 to 24.
ENROLL_AGE_GROUPS = (
    ("3 to 4", "S1401_C01_013", "S1401_C01_014"),
    ("5 to 9", "S1401_C01_015", "S1401_C01_016"),
    ("10 to 14", "S1401_C01_017", "S1401_C01_018"),
    ("15 to 17", "S1401_C01_019", "S1401_C01_020"),
    ("18 and 19", "S1401_C01_021", "S1401_C01_022"),
    ("20 to 24", "S1401_C01_023", "S1401_C01_024"),
)
ENROLLED = tuple(e for _, _, e in ENROLL_AGE_GROUPS)
POPULATION = tuple(p for _, p, _ in ENROLL_AGE_GROUPS)
ENROLL_VARIABLES = POPULATION + ENROLLED


def enrollment_aggregates() -> list[Column]:
    """Aggregates of one geography's S1401 cells: enrolled and population
    sums (NULL if any cell is NULL or absent) and their MOEs."""
    var = F.col("variable")
    is_num, is_den = var.isin(list(ENROLLED)), var.isin(list(POPULATION))
    return [
        strict_sum("estimate", is_num, expected=len(ENROLLED)).alias("enroll_num"),
        strict_sum("estimate", is_den, expected=len(POPULATION)).alias("enroll_den"),
        moe_of_sum("estimate", "moe", is_num).alias("enroll_num_moe"),
        moe_of_sum("estimate", "moe", is_den).alias("enroll_den_moe"),
    ]


def enrollment_rate_columns() -> list[Column]:
    """Rate rounded to one decimal (ties to even) and its MOE, in percent."""
    num, den = F.col("enroll_num"), F.col("enroll_den")
    rate = round_half_even(percent(num, den), 1)
    moe = moe_of_proportion(num, den, "enroll_num_moe", "enroll_den_moe") * F.lit(100.0)
    return [rate.alias("school_enroll"), moe.alias("school_enroll_moe")]


def enrollment_rates(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """School enrollment of ages 3 to 24 per group of ``keys``."""
    agg = cells.groupBy(*keys).agg(*enrollment_aggregates())
    return agg.select(*keys, *enrollment_rate_columns())


def _enroll_cells(spark: SparkSession, root: str, levels: Sequence[str],
                  years: Sequence[int] | None = (2019,)) -> DataFrame:
    return current_cells(tables.estimates(spark, root), survey="acs5", years=years,
                         geo_levels=list(levels), table_ids=[ENROLL_TABLE],
                         variables=list(ENROLL_VARIABLES))


def tract_enrollment(spark: SparkSession, root: str) -> DataFrame:
    """Percent of people aged 3 to 24 enrolled in school per tract, with MOE."""
    return enrollment_rates(_enroll_cells(spark, root, ["tract"]), ["geoid"])


def regional_enrollment(spark: SparkSession, root: str) -> DataFrame:
    """Enrollment for counties, states (``SS000``) and the nation (``00000``)."""
    cells = _enroll_cells(spark, root, REGIONAL_LEVELS).withColumn(
        "fips", five_digit_fips("geo_level", "geoid"))
    return enrollment_rates(cells, ["fips", "geo_level"])


def enrollment_trend(spark: SparkSession, root: str) -> DataFrame:
    """County enrollment for every year 2010-2019 separately."""
    cells = _enroll_cells(spark, root, ["county"], years=None).where(
        F.col("year").between(2010, 2019))
    return enrollment_rates(cells, ["geoid", "year"])


def enrollment_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded enrollment rate and MOE for each of six age groups per tract."""
    cells = _enroll_cells(spark, root, ["tract"])
    group = F.lit(None).cast("string")
    role = F.lit(None).cast("string")
    for name, pop, enr in ENROLL_AGE_GROUPS:
        group = F.when(F.col("variable").isin(pop, enr), F.lit(name)).otherwise(group)
        role = (F.when(F.col("variable") == pop, F.lit("population"))
                .when(F.col("variable") == enr, F.lit("enrolled")).otherwise(role))
    tagged = cells.select("geoid", group.alias("age_group"), role.alias("role"),
                          "estimate", "moe")
    is_pop, is_enr = F.col("role") == "population", F.col("role") == "enrolled"
    agg = tagged.groupBy("geoid", "age_group").agg(
        pick("estimate", is_pop).alias("population"), pick("moe", is_pop).alias("population_moe"),
        pick("estimate", is_enr).alias("enrolled"), pick("moe", is_enr).alias("enrolled_moe"))
    rate = percent("enrolled", "population")
    rate_moe = moe_of_proportion("enrolled", "population", "enrolled_moe",
                                 "population_moe") * F.lit(100.0)
    return agg.select("geoid", "age_group", "population", "enrolled",
                      rate.alias("rate"), rate_moe.alias("rate_moe"))


# --- attainment --------------------------------------------------------------

BACHELORS_OR_HIGHER = ("Bachelor's degree", "Master's degree",
                       "Professional school degree", "Doctorate degree")


def bachelors_counts(cells: DataFrame, with_moe: bool = False) -> DataFrame:
    """Per geography of labelled B15002 cells: root total, bachelor's-or-higher
    leaves and all other leaves (sex subtotals ignored)."""
    depth = F.col("depth")
    level = path_segment("path", 3)
    is_root = depth == 2
    is_leaf = depth == 4
    is_bac = is_leaf & level.isin(list(BACHELORS_OR_HIGHER))
    is_less = is_leaf & ~level.isin(list(BACHELORS_OR_HIGHER))
    aggs = [strict_sum("estimate", is_bac).alias("bac"),
            strict_sum("estimate", is_less).alias("less"),
            pick("estimate", is_root).alias("tot")]
    if with_moe:
        aggs += [moe_of_sum("estimate", "moe", is_bac).alias("bac_moe"),
                 pick("moe", is_root).alias("tot_moe")]
    return cells.groupBy("geoid").agg(*aggs)


def _bachelors_cells(spark: SparkSession, root: str) -> DataFrame:
    return labelled_current_cells(
        tables.estimates(spark, root), tables.dictionary(spark, root),
        survey="acs5", year=2019, geo_levels=["tract"], table_ids=["B15002"],
        cell_filter=F.col("depth").isin(2, 4) & F.col("variable").startswith("B15002_"))


def tract_bachelors_share(spark: SparkSession, root: str) -> DataFrame:
    """Adults with a bachelor's degree or higher, those without, and the percent."""
    counts = bachelors_counts(_bachelors_cells(spark, root))
    return counts.select("geoid", "bac", "less", "tot",
                         percent("bac", "tot").alias("perc_bac"))


def bachelors_share_with_moe(spark: SparkSession, root: str) -> DataFrame:
    """Bachelor's-or-higher share per tract with MOEs of counts and share."""
    counts = bachelors_counts(_bachelors_cells(spark, root), with_moe=True)
    share_moe = moe_of_proportion("bac", "tot", "bac_moe", "tot_moe") * F.lit(100.0)
    return counts.select("geoid", "bac", "bac_moe", "tot", "tot_moe",
                         percent("bac", "tot").alias("perc_bac"),
                         share_moe.alias("perc_bac_moe"))


RACE_EDUCATION_TABLES = tuple(f"C15002{s}" for s in "ABCDEFGHI")
ALL = "All"
DEGREES = ("Less than high school diploma", "High school graduate",
           "Some college or associate's degree", "Bachelor's degree or higher")


def education_labels() -> dict[str, Column]:
    """Race, sex and degree of a C15002A-I variable, derived on the dictionary."""
    degree = F.regexp_replace(path_segment("path", 3),
                              r"^High school graduate \(includes equivalency\)$",
                              "High school graduate")
    return {"race": group_in_concept("concept"), "sex": path_segment("path", 2),
            "degree": degree}


def education_shares(cells: DataFrame) -> DataFrame:
    """Attainment percents by race and sex with 'All' margins.

    Cells are labelled C15002A-I cells carrying the columns of
    :func:`education_labels`.  One grouping-sets aggregation gives each race
    and sex, and their margins, the sums of the four degrees beside the
    denominator (the sex subtotals, or the roots for both sexes), so every
    group has four rows however many of its cells are there.

    A missing value counts as 0 but for one race over both sexes, where it
    leaves the percent unknown; so does a missing denominator or a degree
    without any cell.
    """
    depth = F.col("depth")
    leaf, race_known = depth == 4, F.grouping("race") == 0
    sex_margin = F.grouping("sex") == 1
    sums = {}
    for degree in DEGREES:
        cell = leaf & (F.col("degree") == degree)
        skipping = F.when(has_rows(cell), skip_null_sum("estimate", cell))
        sums[degree] = F.when(race_known & sex_margin, strict_sum("estimate", cell)).otherwise(skipping)
    total = F.when(sex_margin, strict_sum("estimate", depth == 2)).otherwise(strict_sum("estimate", depth == 3))
    groups = (cells.groupingSets([["geoid", "race", "sex"], ["geoid", "race"], ["geoid", "sex"], ["geoid"]],
                                 "geoid", "race", "sex")
              .agg(F.when(race_known, F.col("race")).otherwise(ALL).alias("race_name"),
                   F.when(sex_margin, ALL).otherwise(F.col("sex")).alias("sex_name"),
                   has_rows(leaf).alias("has_leaves"), total.alias("total"),
                   *[value.alias(degree) for degree, value in sums.items()])
              .where("has_leaves")
              .select("geoid", F.col("race_name").alias("race"), F.col("sex_name").alias("sex"), "total", *DEGREES))
    return (unpivot_long(groups, ["geoid", "race", "sex", "total"], {d: d for d in DEGREES}, "degree", "n")
            .select("geoid", "race", "sex", "degree", percent("n", "total").alias("percent")))


def _race_education_cells(spark: SparkSession, root: str) -> DataFrame:
    return labelled_current_cells(
        tables.estimates(spark, root), tables.dictionary(spark, root),
        survey="acs5", year=2019, geo_levels=["county"],
        table_ids=list(RACE_EDUCATION_TABLES), derive=education_labels(),
        cell_filter=F.col("depth").between(2, 4)
        & F.col("table_id").isin(list(RACE_EDUCATION_TABLES)))


def education_by_race_sex(spark: SparkSession, root: str) -> DataFrame:
    """Percent of adults at four attainment levels by race and sex, per county.

    The 'All' race margin sums the nine race iterations as published; these
    groups overlap (Hispanic and non-Hispanic White are both iterations), so
    that margin counts some people twice.
    """
    return education_shares(_race_education_cells(spark, root))


GAP_ITERATIONS = "ABCDEFG"


def attainment_gaps(cells: DataFrame) -> DataFrame:
    """Bachelor's-or-higher percent of each race group beside that of all
    adults, from labelled C15002A-I cells of :func:`education_labels`.

    All adults are the sum of tables A to G, which do not overlap.  Each table
    is summed up once; a geography's few tables are then added in a window, so
    its total is the same beside every group."""
    leaf = (F.col("depth") == 4) & (F.col("degree") == DEGREES[-1])
    root = F.col("depth") == 2

    def all_have(value: str) -> Column:
        known = F.col(value).isNotNull()
        return (F.count_if(leaf & known) == 2) & (F.count_if(root & known) == 1)

    groups = cells.groupBy("geoid", "table_id", "race").agg(
        *sum_parts("estimate", "moe", leaf, "graduates"), *sum_parts("estimate", "moe", root, "adults"),
        all_have("estimate").alias("complete"), all_have("moe").alias("moe_complete"))
    apart = F.substring("table_id", -1, 1).isin(*GAP_ITERATIONS)
    place = Window.partitionBy("geoid")
    everyone = {}
    for name in ("graduates", "adults"):
        part = lambda suffix, how: how(F.when(apart, F.col(name + suffix))).over(place)
        everyone |= {f"all_{name}": part("", F.sum), f"all_{name}_squares": part("_squares", F.sum),
                     f"all_{name}_zero": part("_zero", F.max)}
    everyone |= {f"all_{flag}": F.count_if(apart & F.col(flag)).over(place) == len(GAP_ITERATIONS)
                 for flag in ("complete", "moe_complete")}
    rows = groups.withColumns(everyone)

    def share_of(prefix: str) -> list[Column]:
        sums = [f"{prefix}graduates", f"{prefix}adults"]
        complete = F.col(f"{prefix}complete")
        return [F.when(complete, percent(*sums)),
                F.when(complete & F.col(f"{prefix}moe_complete"),
                       moe_of_proportion(*sums, *map(moe_of_parts, sums)) * 100)]

    (share, share_moe), (everyones, everyones_moe) = share_of(""), share_of("all_")
    gap = F.col("share") - F.col("all_share")
    return (rows.select("geoid", "race", share.alias("share"), share_moe.alias("share_moe"),
                        everyones.alias("all_share"), everyones_moe.alias("all_moe"))
            .withColumn("gap", gap).withColumn("gap_moe", moe_of_difference("share_moe", "all_moe"))
            .withColumn("significant", F.abs("gap") > F.col("gap_moe")))


def attainment_gap_by_race(spark: SparkSession, root: str) -> DataFrame:
    """How far each race group's bachelor's-or-higher percent lies from that of
    all adults per county, with margins of error and significance."""
    return attainment_gaps(_race_education_cells(spark, root))


__all__ = ["tract_enrollment", "regional_enrollment", "enrollment_trend",
           "enrollment_by_age_group", "tract_bachelors_share", "bachelors_share_with_moe",
           "education_by_race_sex", "attainment_gap_by_race", "enrollment_rates"]
