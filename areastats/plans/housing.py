"""Rent burden: shares of renter households by gross rent as a percent of
income, and the renter share of all households."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.functions.aggregates import has_rows, pick, strict_sum
from areastats.functions.uncertainty import moe_of_difference, moe_of_proportion, moe_of_sum
from areastats.functions.values import ratio
from areastats.operators.cells import labelled_current_cells
from areastats.sources import tables

RENT_TABLE = "B25070"
HOUSEHOLDS = "B19051_001"
BURDEN_FROM, SEVERE_FROM = 30.0, 50.0
BURDEN_COLUMNS = ("denom", "burdened", "severely_burdened", "not_burdened",
                  "total_renting", "total_households", "renting")


def rent_bin_floor(bin_label: Column) -> Column:
    """Lower bound, in percent, of a rent-burden bin label:
    'Less than 10.0 percent' -> 0, '30.0 to 34.9 percent' -> 30,
    '50.0 percent or more' -> 50; NULL for other labels."""
    return (F.when(bin_label.rlike(r"^Less than [0-9.]+ percent$"), F.lit(0.0))
            .when(bin_label.rlike(r"^[0-9.]+ (to [0-9.]+ percent|percent or more)$"),
                  F.regexp_extract(bin_label, r"^([0-9.]+)", 1).try_cast("double")))


def rent_bins() -> dict[str, Column]:
    """Bin label and lower bound, derived once per variable on the dictionary."""
    last = F.element_at("path", -1)
    return {"bin_label": last, "bin_floor": rent_bin_floor(last)}


def rent_aggregates() -> list[Column]:
    """Aggregates of one geography's cells, as :func:`rent_burden` needs them."""
    in_rent = F.col("table_id") == RENT_TABLE
    last = F.col("bin_label")
    floor = F.col("bin_floor")
    is_root = in_rent & (F.col("depth") == 2)
    return [
        pick("estimate", is_root).alias("total_renting"),
        pick("estimate", in_rent & (last == "Not computed")).alias("not_computed"),
        strict_sum("estimate", in_rent & (floor < BURDEN_FROM)).alias("not_burdened_n"),
        strict_sum("estimate", in_rent & (floor >= BURDEN_FROM) & (floor < SEVERE_FROM)
                   ).alias("burdened_n"),
        strict_sum("estimate", in_rent & (floor >= SEVERE_FROM)).alias("severe_n"),
        pick("estimate", F.col("variable") == HOUSEHOLDS).alias("total_households"),
        has_rows(in_rent).alias("has_rent")]


def rent_burden(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Burden classes per geography from labelled B25070 cells (with
    ``bin_label`` and ``bin_floor`` from :func:`rent_bins`) and the
    B19051_001 household count; all shares are fractions from 0 to 1."""
    agg = cells.groupBy(*keys).agg(*rent_aggregates())
    denom = F.col("total_renting") - F.col("not_computed")
    return (agg.where("has_rent").withColumn("denom", denom)
            .select(*keys, "denom",
                    ratio("burdened_n", "denom").alias("burdened"),
                    ratio("severe_n", "denom").alias("severely_burdened"),
                    ratio("not_burdened_n", "denom").alias("not_burdened"),
                    "total_renting", "total_households",
                    ratio("total_renting", "total_households").alias("renting")))


def _rent_cells(spark: SparkSession, root: str, level: str) -> DataFrame:
    return labelled_current_cells(
        tables.estimates(spark, root), tables.dictionary(spark, root),
        survey="acs5", year=2019, geo_levels=[level], table_ids=[RENT_TABLE, "B19051"],
        derive=rent_bins(),
        cell_filter=F.col("variable").startswith(f"{RENT_TABLE}_")
        | (F.col("variable") == HOUSEHOLDS))


def tract_rent_burden(spark: SparkSession, root: str) -> DataFrame:
    """Rent-burden shares and renter share per tract."""
    return (rent_burden(_rent_cells(spark, root, "tract"), ["geoid"])
            .withColumn("county_type", F.lit("Census Tracts")))


def county_rent_burden(spark: SparkSession, root: str) -> DataFrame:
    """Rent-burden shares and renter share per county."""
    return rent_burden(_rent_cells(spark, root, "county"), ["geoid"])


def rent_burden_with_moe(spark: SparkSession, root: str, level: str = "tract") -> DataFrame:
    """Rent-burden shares per geography with the margin of error of each
    share: class sums use the MOE of a sum, the denominator (total minus not
    computed) the MOE of a difference, and shares the proportion formula."""
    cells = _rent_cells(spark, root, level)
    in_rent = F.col("table_id") == RENT_TABLE
    floor = F.col("bin_floor")
    classes = {
        "not_burdened": in_rent & (floor < BURDEN_FROM),
        "burdened": in_rent & (floor >= BURDEN_FROM) & (floor < SEVERE_FROM),
        "severely_burdened": in_rent & (floor >= SEVERE_FROM),
    }
    is_root = in_rent & (F.col("depth") == 2)
    not_computed = in_rent & (F.col("bin_label") == "Not computed")
    aggs = [pick("estimate", is_root).alias("total"), pick("moe", is_root).alias("total_moe"),
            pick("estimate", not_computed).alias("nc"), pick("moe", not_computed).alias("nc_moe"),
            has_rows(in_rent).alias("has_rent")]
    for name, cond in classes.items():
        aggs += [strict_sum("estimate", cond).alias(f"{name}_n"),
                 moe_of_sum("estimate", "moe", cond).alias(f"{name}_n_moe")]
    agg = (cells.groupBy("geoid").agg(*aggs).where("has_rent")
           .withColumn("denom", F.col("total") - F.col("nc"))
           .withColumn("denom_moe", moe_of_difference("total_moe", "nc_moe")))
    shares = []
    for name in classes:
        shares += [ratio(f"{name}_n", "denom").alias(name),
                   moe_of_proportion(f"{name}_n", "denom", f"{name}_n_moe", "denom_moe")
                   .alias(f"{name}_moe")]
    return agg.select("geoid", "denom", "denom_moe", *shares)
