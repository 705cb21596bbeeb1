"""Known answers and edge cases of the column helpers."""

import math

import pytest
from pyspark.sql import functions as F

from areastats.functions.aggregates import skip_null_sum, strict_sum
from areastats.functions.labels import age_bounds, group_in_concept, householder_race, label_path
from areastats.functions.scoring import development_scores
from areastats.functions.uncertainty import moe_of_proportion, moe_of_sum
from areastats.functions.values import clean_value, not_in, percent, ratio, round_half_even
from areastats.operators.reshape import pivot_strict, split_to_columns, unpivot_long
from areastats.plans.housing import rent_bin_floor


def one(spark, expr, schema="x double", rows=((1.0,),)):
    return spark.createDataFrame(list(rows), schema).select(expr.alias("v")).first()["v"]


INDEX_CASES = [
    # life_exp, hs_grad, bac_deg, grad_deg, school_enroll, pers_earn -> expectations
    ((83.0042709, 92.1, 55.1, 26.7, 84.2, 40124.0),
     {"ahdi_income": 5.8589183132, "ahdi": 6.9184865865}),
    ((78.6, 99.5, 91.2, 35.8, 95.7, 12500.0),
     {"ahdi_ed": 11.2444444444, "ahdi_income": -2.2265855488, "ahdi": 4.7559529652}),
    ((None, 87.5, 62.1, 40.6, 96.8, 3752.0),
     {"ahdi_ed": 9.7358730159, "ahdi_health": None, "ahdi": None}),
]


@pytest.mark.parametrize("inputs,expected", INDEX_CASES)
def test_index_known_answers(spark, inputs, expected):
    df = spark.createDataFrame([inputs], "life double, hs double, bac double, grad double, "
                                         "enroll double, earn double")
    scores = development_scores("life", "hs", "bac", "grad", "enroll", "earn")
    row = df.select(*[v.alias(k) for k, v in scores.items()]).first()
    for name, value in expected.items():
        if value is None:
            assert row[name] is None
        else:
            assert math.isclose(row[name], value, abs_tol=1e-9), (name, row[name], value)


def test_index_is_not_clamped(spark):
    df = spark.createDataFrame([(95.0, 2499.0)], "life double, earn double")
    s = development_scores("life", F.lit(50.0), F.lit(50.0), F.lit(50.0), F.lit(50.0), "earn")
    row = df.select(s["ahdi_health"].alias("h"), s["ahdi_income"].alias("i")).first()
    assert row.h > 10 and row.i < 0


def test_shares_known_answers(spark):
    assert math.isclose(one(spark, percent(F.lit(1864.0), F.lit(3920.0))), 47.5510204082, abs_tol=1e-9)
    assert math.isclose(one(spark, ratio(F.lit(374.0), F.lit(2097.0))), 0.1783500238, abs_tol=1e-9)
    assert math.isclose(one(spark, percent(F.lit(3899.0), F.lit(37671.0))), 10.3501367099, abs_tol=1e-9)


def test_division_by_zero_is_null(spark):
    assert one(spark, ratio(F.lit(1.0), F.lit(0.0))) is None
    assert one(spark, percent(F.lit(0.0), F.lit(0.0))) is None


def test_round_ties_to_even(spark):
    assert one(spark, round_half_even(percent(F.lit(13.0), F.lit(16.0)))) == 81.2
    assert one(spark, round_half_even(F.lit(0.25))) == 0.2
    assert one(spark, round_half_even(F.lit(0.35000001))) == 0.4


def test_moe_of_sum_counts_zero_cells_once(spark):
    df = spark.createDataFrame([(10.0, 3.0), (20.0, 4.0), (0.0, 12.0), (0.0, 12.0)], "e double, m double")
    assert math.isclose(df.select(moe_of_sum("e", "m")).first()[0], 13.0)


def test_moe_of_sum_null_when_any_moe_null(spark):
    df = spark.createDataFrame([(10.0, 3.0), (20.0, None)], "e double, m double")
    assert df.select(moe_of_sum("e", "m")).first()[0] is None


def test_moe_of_proportion(spark):
    assert math.isclose(one(spark, moe_of_proportion(F.lit(50.0), F.lit(100.0), F.lit(13.0), F.lit(10.0))), 0.12)
    # negative radicand: the terms are added instead
    assert math.isclose(one(spark, moe_of_proportion(F.lit(50.0), F.lit(100.0), F.lit(3.0), F.lit(8.0))), 0.05)
    assert one(spark, moe_of_proportion(F.lit(0.0), F.lit(0.0), F.lit(3.0), F.lit(8.0))) is None


def test_strict_sum_and_skip_sum(spark):
    df = spark.createDataFrame([(1.0,), (None,), (2.0,)], "x double")
    row = df.select(strict_sum("x").alias("s"), skip_null_sum("x").alias("k")).first()
    assert row.s is None and row.k == 3.0
    nulls = spark.createDataFrame([(None,)], "x double")
    assert nulls.select(skip_null_sum("x")).first()[0] == 0.0
    assert df.select(strict_sum("x", F.col("x") > 1)).first()[0] == 2.0


def test_strict_sum_expected_count_treats_absent_as_missing(spark):
    df = spark.createDataFrame([(1.0,), (2.0,)], "x double")
    assert df.select(strict_sum("x", expected=3)).first()[0] is None
    assert df.select(strict_sum("x", expected=2)).first()[0] == 3.0


def test_annotation_codes_are_null(spark):
    df = spark.createDataFrame([(-666666666.0,), (-222222222.0,), (-5.0,), (None,)], "x double")
    assert [r[0] for r in df.select(clean_value("x")).collect()] == [None, None, -5.0, None]


def test_negated_membership_keeps_nulls(spark):
    df = spark.createDataFrame([("a",), (None,), ("b",)], "x string")
    assert df.where(not_in("x", ["a"])).count() == 2


def test_short_split_pads_with_null(spark):
    df = spark.createDataFrame([("a!!b",)], "s string")
    row = split_to_columns(df, "s", ["one", None, "three"], "!!").first()
    assert row.one == "a" and row.three is None


def test_pivot_rejects_conflicting_values(spark):
    df = spark.createDataFrame([("g", 2019, 1.0), ("g", 2019, 2.0)], "k string, y int, v double")
    with pytest.raises(Exception, match="conflicting"):
        pivot_strict(df, ["k"], "y", [2019], "v", "y").collect()
    same = spark.createDataFrame([("g", 2019, 1.0), ("g", 2019, 1.0)], "k string, y int, v double")
    assert pivot_strict(same, ["k"], "y", [2019, 2018], "v", "y").first().asDict() == \
        {"k": "g", "y2019": 1.0, "y2018": None}


def test_unpivot_keeps_nulls_and_round_trips(spark):
    wide = spark.createDataFrame([("g", 1.0, None)], "k string, a double, b double")
    long = unpivot_long(wide, ["k"], {"a": "a", "b": "b"}, "name", "v")
    assert long.count() == 2
    back = pivot_strict(long, ["k"], "name", ["a", "b"], "v")
    assert back.first().asDict() == {"k": "g", "a": 1.0, "b": None}


def test_label_path_and_groups(spark):
    df = spark.createDataFrame(
        [("Estimate!!Total:!!Male:!!5 to 9 years",
          "MEDIAN HOUSEHOLD INCOME (IN 2019 INFLATION-ADJUSTED DOLLARS) (WHITE ALONE, NOT HISPANIC OR LATINO HOUSEHOLDER)")],
        "label string, concept string")
    row = df.select(label_path("label").alias("p"), group_in_concept("concept").alias("g"),
                    householder_race("concept").alias("r")).first()
    assert row.p == ["Estimate", "Total", "Male", "5 to 9 years"]
    assert row.g == "WHITE ALONE, NOT HISPANIC OR LATINO HOUSEHOLDER"
    assert row.r == "White , Not Hispanic Or Latino"
    overall = spark.createDataFrame([("MEDIAN HOUSEHOLD INCOME (IN 2019 DOLLARS)",)], "concept string")
    assert overall.select(householder_race("concept")).first()[0] == "Overall"
    assert overall.select(group_in_concept("concept")).first()[0] is None


@pytest.mark.parametrize("label,bounds", [
    ("Under 5 years", (0, 5)), ("5 to 9 years", (5, 9)), ("18 and 19 years", (18, 19)),
    ("20 years", (20, 20)), ("85 years and over", (85, 500)), ("Total", (None, None))])
def test_age_bounds(spark, label, bounds):
    df = spark.createDataFrame([(label,)], "a string")
    start, end = age_bounds("a")
    assert tuple(df.select(start, end).first()) == bounds


@pytest.mark.parametrize("label,floor", [
    ("Less than 10.0 percent", 0.0), ("30.0 to 34.9 percent", 30.0),
    ("50.0 percent or more", 50.0), ("Not computed", None)])
def test_rent_bin_floor(spark, label, floor):
    df = spark.createDataFrame([(label,)], "a string")
    assert df.select(rent_bin_floor(F.col("a"))).first()[0] == floor
