"""Population indicators: demographic profile trend, age pyramid, nativity,
citizenship, place of birth and population change."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areastats.functions.aggregates import has_rows, pick, strict_sum
from areastats.functions.labels import age_bounds, path_segment
from areastats.functions.uncertainty import moe_of_difference, moe_of_proportion
from areastats.functions.values import not_in, percent
from areastats.operators.cells import (current_cells, labelled_current_cells,
                                       latest_fetch, select_fetches)
from areastats.operators.reshape import pivot_strict
from areastats.session import new_work_folder
from areastats.sources import tables
from areastats.sources.sinks import read_bundle, write_bundle

TREND_YEARS = tuple(range(2010, 2020))

# Profile levels that overlap the age bands and are left out of the trend.
OVERLAPPING_AGES = ("Under 18 years", "16 years and over", "18 years and over",
                    "21 years and over", "62 years and over", "65 years and over")
# Profile codes dropped in every year: they name different cells before and
# after the 2017 layout change.
DROPPED_PROFILE_CODES = ("DP05_0023P", "DP05_0024P", "DP05_0026P", "DP05_0027P")
PERCENT_STATS = ("Percent", "Percent Estimate")


def harmonized_level(category: Column, group: Column, level: Column,
                     restriction: Column, etc: Column) -> Column:
    """Category level shared by both profile layouts; the first matching rule
    wins and NULL means the row is not part of the trend."""
    tp = F.lit("Total population")
    sex_age = category == "SEX AND AGE"
    race = category == "RACE"
    hisp = category == "HISPANIC OR LATINO AND RACE"
    return (
        F.when(sex_age & (group == tp) & level.isNotNull(), level)
        .when(sex_age, group)
        .when(race & (group == tp) & (level == "One race") & restriction.isNotNull()
              & etc.isNull(), restriction)
        .when(race & (group == "One race") & level.isNotNull() & restriction.isNull(), level)
        .when(race & (group == tp) & (level == "Two or more races") & restriction.isNull(), level)
        .when(race & (group == "Two or more races") & level.isNull(), group)
        .when(hisp & (group == tp) & level.isNotNull() & restriction.isNull(), level)
        .when(hisp & group.isNotNull() & level.isNull(), group))


def profile_levels(dictionary: DataFrame, survey: str = "acs5") -> DataFrame:
    """Map every percent variable of the demographic profile (DP05) of every
    year to a harmonised (category, final_level)."""
    parts = F.split("label", "!!")
    seg = [F.get(parts, i) for i in range(6)]
    mapped = (dictionary
              .where((F.col("survey") == survey) & F.col("name").startswith("DP05_"))
              .select("year", F.col("name").alias("variable"),
                      seg[0].alias("stat"), seg[1].alias("category"),
                      harmonized_level(*seg[1:6]).alias("final_level")))
    return (mapped
            .where(F.col("stat").isin(list(PERCENT_STATS)) & F.col("final_level").isNotNull())
            .where(not_in("final_level", OVERLAPPING_AGES)
                   & not_in("variable", DROPPED_PROFILE_CODES))
            .select("year", "variable", "category", "final_level"))


def dp05_harmonized_levels(spark: SparkSession, root: str) -> DataFrame:
    """Harmonised category and level of every profile variable and year."""
    return profile_levels(tables.dictionary(spark, root))


def profile_trend(raw: DataFrame, dictionary: DataFrame, survey: str = "acs5",
                  years=TREND_YEARS, geo_levels=("county",)) -> DataFrame:
    """Profile percents per geography, one column per year.

    The small variable mapping filters the fetches before the deduplication
    shuffle and labels the current cells after it; the pivot is one grouped
    aggregation that fails on two different values in one cell.
    """
    levels = profile_levels(dictionary, survey)
    fetches = (select_fetches(raw, survey=survey, year_range=(min(years), max(years)),
                              geo_levels=list(geo_levels), table_ids=["DP05"])
               .join(levels.select("year", "variable"), ["year", "variable"], "left_semi"))
    cells = (latest_fetch(fetches).where(F.col("estimate").isNotNull())
             .join(levels, ["year", "variable"]))
    return pivot_strict(cells, ["geoid", "category", "final_level"], "year", list(years),
                        "estimate", prefix="y")


def demographic_trend(spark: SparkSession, root: str, survey: str = "acs5") -> DataFrame:
    """Sex, age, race and ethnicity percents per county for 2010-2019.

    The three 'Total population' rows of the profile hold counts, not
    percents; they are kept as published.
    """
    return profile_trend(tables.estimates(spark, root), tables.dictionary(spark, root), survey)


# --- age pyramid ---------------------------------------------------------------

# Thirteen bands: (name, lowest start, highest end); an open side is None.
# 'Under 5 years' ends at 5, so the first band holds intervals ending by 5.
AGE_BANDS = (
    ("Under 5 years", None, 5), ("5 to 9 years", 5, 9), ("10 to 14 years", 10, 14),
    ("15 to 19 years", 15, 19), ("20 to 24 years", 20, 24), ("25 to 34 years", 25, 34),
    ("35 to 44 years", 35, 44), ("45 to 54 years", 45, 54), ("55 to 59 years", 55, 59),
    ("60 to 64 years", 60, 64), ("65 to 74 years", 65, 74), ("75 to 84 years", 75, 84),
    ("85 years and over", 85, None),
)
SEXES = ("Male", "Female")


def age_band(start: Column, end: Column) -> Column:
    """Band containing the interval [start, end]; NULL when it straddles two.

    The bands are a literal array searched with one lambda, so ``start`` and
    ``end`` appear once each in the expression; a chain of thirteen CASE
    branches would repeat their label parsing in every branch, and once a
    filter on the band is pushed into the dictionary scan the generated code
    outgrows the JVM method limit.
    """
    bands = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(lo).cast("int").alias("lo"),
                               F.lit(hi).cast("int").alias("hi"))
                      for name, lo, hi in AGE_BANDS])
    hits = F.filter(bands, lambda b: (b["lo"].isNull() | (start >= b["lo"]))
                    & (b["hi"].isNull() | (end <= b["hi"])))
    return F.get(hits, 0)["name"]


def sex_age_labels(dictionary: DataFrame) -> DataFrame:
    """Sex, age label and numeric bounds of every B01001 variable with both."""
    path = F.split(F.regexp_replace("label", ":", ""), "!!")
    sex, age = F.get(path, 2), F.element_at(path, -1)
    start, end = age_bounds(age)
    return (dictionary.where(F.col("name").startswith("B01001_"))
            .where(sex.isin(list(SEXES)) & (F.size(path) == 4))
            .select("survey", "year", F.col("name").alias("variable"), sex.alias("sex"),
                    age.alias("age_label"), start.alias("start"), end.alias("end")))


def age_interval_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Numeric age bounds of the sex-by-age labels, all surveys and years."""
    return sex_age_labels(tables.dictionary(spark, root))


def age_sex_pyramid(spark: SparkSession, root: str) -> DataFrame:
    """Population by sex in thirteen age bands for every geography."""
    start, end = age_bounds(path_segment("path", 3))
    cells = labelled_current_cells(
        tables.estimates(spark, root), tables.dictionary(spark, root),
        survey="acs5", year=2019, table_ids=["B01001"],
        derive={"sex": path_segment("path", 2), "age_group": age_band(start, end)},
        cell_filter=(F.col("depth") == 4) & F.col("sex").isin(list(SEXES))
        & F.col("age_group").isNotNull())
    return (cells.groupBy("geoid", "sex", "age_group")
            .agg(strict_sum("estimate").alias("estimate")))


def age_pyramid_shares(spark: SparkSession, root: str) -> DataFrame:
    """Population by sex and age band as a percent of the published total
    population (B01001 root cell) of each geography."""
    start, end = age_bounds(path_segment("path", 3))
    cells = labelled_current_cells(
        tables.estimates(spark, root), tables.dictionary(spark, root),
        survey="acs5", year=2019, table_ids=["B01001"],
        derive={"sex": path_segment("path", 2), "age_group": age_band(start, end)},
        cell_filter=(F.col("depth") == 2)
        | ((F.col("depth") == 4) & F.col("sex").isin(list(SEXES))
           & F.col("age_group").isNotNull()))
    is_root = F.col("depth") == 2
    # The root cell forms its own group (no sex, no band); a window over the
    # geography's groups (at most 27) puts its value beside every band.
    bands = (cells.groupBy("geoid", "sex", "age_group")
             .agg(strict_sum("estimate", ~is_root).alias("estimate"),
                  pick("estimate", is_root).alias("total")))
    per_geo = Window.partitionBy("geoid")
    return (bands.withColumn("total", F.max("total").over(per_geo))
            .where(F.col("sex").isNotNull())
            .select("geoid", "sex", "age_group", "estimate",
                    percent("estimate", "total").alias("pct")))


# --- shares of a published total -------------------------------------------------

def _is_root(path: str = "path") -> Column:
    return F.coalesce(F.array_join(F.col(path), "!!") == "Estimate!!Total", F.lit(False))


def with_root_share(cells: DataFrame) -> DataFrame:
    """Adds ``pct``: each non-root cell as a percent of its geography's
    published root cell (never a sum of parts).

    The root is spread with a window over (survey, year, table, geography).
    Cells are current cells, so a window holds at most one row per variable
    of one table: its size is bounded by the table's width whatever the data
    volume, and the plan scans and deduplicates the fetches once.
    """
    table_geo = Window.partitionBy("survey", "year", "table_id", "geoid")
    root = F.max(F.when(_is_root(), F.col("estimate"))).over(table_geo)
    return (cells.withColumn("root_estimate", root).where(~_is_root())
            .withColumn("pct", percent("estimate", "root_estimate")))


def _table_cells_2019(spark, root, table_id, cell_filter, levels=None, derive=None):
    return labelled_current_cells(
        tables.estimates(spark, root), tables.dictionary(spark, root),
        survey="acs5", year=2019, table_ids=[table_id], geo_levels=levels, derive=derive,
        cell_filter=cell_filter & F.col("variable").startswith(f"{table_id}_"))


def with_root_share_moe(cells: DataFrame) -> DataFrame:
    """``with_root_share`` plus ``pct_moe``: the margin of error of each share
    of the published root (the subset-proportion formula, in percent).  The
    root's margin is spread with the same bounded window as its estimate."""
    table_geo = Window.partitionBy("survey", "year", "table_id", "geoid")
    root_moe = F.max(F.when(_is_root(), F.col("moe"))).over(table_geo)
    shares = with_root_share(cells.withColumn("root_moe", root_moe))
    pct_moe = moe_of_proportion("estimate", "root_estimate", "moe", "root_moe") * F.lit(100.0)
    return shares.withColumn("pct_moe", pct_moe)


def nativity_share_with_moe(spark: SparkSession, root: str) -> DataFrame:
    """Native and foreign-born shares per geography with the margin of error
    of each share (the subset-proportion formula)."""
    cells = _table_cells_2019(spark, root, "B05012", F.col("depth") <= 3)
    return (with_root_share_moe(cells).where(F.col("depth") == 3)
            .select("geoid", path_segment("path", 2).alias("nativity"), "estimate", "moe",
                    "pct", "pct_moe"))


def citizenship_share_with_moe(spark: SparkSession, root: str) -> DataFrame:
    """Population per citizenship status per geography as a percent of the
    published total, with the margins of error of the count and the share."""
    cells = _table_cells_2019(spark, root, "B05001", F.col("depth") <= 3)
    return (with_root_share_moe(cells).where(F.col("depth") == 3)
            .select("geoid", F.element_at("path", -1).alias("citizenship"), "estimate", "moe",
                    "pct", "pct_moe"))


def nativity_share(spark: SparkSession, root: str) -> DataFrame:
    """Percent of the population native or foreign born per geography."""
    cells = _table_cells_2019(spark, root, "B05012", F.col("depth") <= 3)
    return (with_root_share(cells).where(F.col("depth") == 3)
            .select("geoid", path_segment("path", 2).alias("nativity"), "pct"))


def citizenship_share(spark: SparkSession, root: str) -> DataFrame:
    """Percent of the population in each citizenship status per geography."""
    cells = _table_cells_2019(spark, root, "B05001", F.col("depth") <= 3)
    return (with_root_share(cells).where(F.col("depth") == 3)
            .select("geoid", F.element_at("path", -1).alias("citizenship"), "pct"))


def share_of_published_total(spark: SparkSession, root: str, table_id: str = "B05006",
                             survey: str = "acs5", year: int = 2019) -> DataFrame:
    """Every cell of a count table as a percent of its published table total."""
    cells = labelled_current_cells(
        tables.estimates(spark, root), tables.dictionary(spark, root),
        survey=survey, year=year, table_ids=[table_id])
    return with_root_share(cells).select("geoid", "variable", "label", "estimate", "pct")


def foreign_born_origin(spark: SparkSession, root: str) -> DataFrame:
    """Foreign-born population per continent of birth for every geography."""
    cells = _table_cells_2019(spark, root, "B05006", F.col("depth") == 3)
    return cells.select("geoid", path_segment("path", 2).alias("continent"), "estimate")


def origins_bundle(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Save nativity, citizenship and continent of birth of all geographies as
    one bundle of three tables under ``output`` (default: a new folder under the
    shared folder), and return them as read back, in long form."""
    output = output or new_work_folder(spark, "origins")
    bundle = {"nativity": (nativity_share, "pct"), "citizenship": (citizenship_share, "pct"),
              "origin": (foreign_born_origin, "estimate")}
    write_bundle({name: job(spark, root) for name, (job, _) in bundle.items()}, output)
    parts = []
    for name, (_, value) in bundle.items():
        df = read_bundle(spark, output, name)
        category = next(c for c in df.columns if c not in ("geoid", value))
        parts.append(df.select(F.lit(name).alias("table"), "geoid", F.col(category).alias("category"), F.col(value).alias("value")))
    return reduce(DataFrame.unionByName, parts)


def foreign_born_top_origins(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """The most common countries of birth of the foreign born per county.

    ``row_number`` with a rank filter is planned with a partial per-task
    top-k before the shuffle, so no county's full list is ever moved.
    """
    cells = _table_cells_2019(spark, root, "B05006", F.col("depth") == 5, ["county"],
                              derive={"country": F.element_at("path", -1),
                                      "continent": path_segment("path", 2)})
    countries = cells.where(F.col("estimate").isNotNull()).select(
        "geoid", "variable", "country", "continent", "estimate")
    order = Window.partitionBy("geoid").orderBy(F.desc("estimate"), F.asc("country"),
                                                F.asc("variable"))
    return (countries.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top)
            .select("geoid", "rank", "country", "continent", "estimate"))


def population_change(spark: SparkSession, root: str, year_a: int = 2015,
                      year_b: int = 2019) -> DataFrame:
    """County population change between two years with its MOE and significance."""
    cells = current_cells(tables.estimates(spark, root), survey="acs5",
                          years=[year_a, year_b], geo_levels=["county"],
                          table_ids=["B01001"], variables=["B01001_001"])
    is_a, is_b = F.col("year") == year_a, F.col("year") == year_b
    pair = (cells.groupBy("geoid")
            .agg(pick("estimate", is_a).alias("pop_a"), pick("estimate", is_b).alias("pop_b"),
                 pick("moe", is_a).alias("moe_a"), pick("moe", is_b).alias("moe_b"),
                 has_rows(is_a).alias("has_a"), has_rows(is_b).alias("has_b"))
            .where("has_a AND has_b"))
    change = F.col("pop_b") - F.col("pop_a")
    change_moe = moe_of_difference("moe_a", "moe_b")
    return pair.select("geoid", "pop_a", "pop_b", change.alias("change"),
                       change_moe.alias("change_moe"),
                       percent(change, "pop_a").alias("pct_change"),
                       (F.abs(change) > change_moe).alias("significant"))
