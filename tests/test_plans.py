"""Plan checks: predicates reach the Parquet scan, no Python evaluation in
the indicator jobs, no single-partition exchanges, partial top-k, and the
same rows whether geographies are computed together or one at a time."""

import tempfile

import pytest
from pyspark.sql import functions as F

from areastats.plans import demographics, education, income
from areastats.sources import tables
from tests.conftest import TABLE_NAMES
from tests.jobs import job, reference_sql


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_no_python_and_no_single_partition(spark, root_tiny, name):
    if name in ("stream_estimate_landing", "merge_estimate_fetches"):
        pytest.skip("writes before returning")
    text = plan_text(job(name)(spark, root_tiny))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "SinglePartition"):
        assert bad not in text, (name, bad)


def test_filters_are_pushed_to_the_scan(spark, root_tiny, capsys):
    education.tract_enrollment(spark, root_tiny).explain("formatted")
    text = capsys.readouterr().out
    assert "EqualTo(table_id,S1401)" in text and "EqualTo(geo_level,tract)" in text
    # only the columns the job needs are read
    assert "ReadSchema: struct<survey:string,year:int,geo_level:string,geoid:string," \
           "table_id:string,variable:string,estimate:double,moe:double,fetched_at:timestamp>" in text


def test_top_origins_limit_before_shuffle(spark, root_tiny):
    text = plan_text(demographics.foreign_born_top_origins(spark, root_tiny))
    assert "WindowGroupLimit" in text


def _one_county_root(spark, root, county, folder):
    """Copy of the input tables whose estimates hold one county's tracts only."""
    for name in TABLE_NAMES:
        df = tables.read_table(spark, root, name)
        if name == "acs_estimates":
            df = df.where(F.col("geoid").startswith(county))
        df.write.mode("overwrite").parquet(tables.table_path(folder, name))
    return folder


@pytest.mark.parametrize("name", ["tract_development_index", "tract_rent_burden",
                                  "age_sex_pyramid", "education_by_race_sex"])
def test_geographies_together_equal_each_alone(spark, root_small, name):
    together = {tuple(r) for r in job(name)(spark, root_small).collect()}
    counties = [r.geoid for r in tables.geo_areas(spark, root_small)
                .where("geo_level = 'county'").select("geoid").collect()]
    alone = set()
    for county in counties:
        root = _one_county_root(spark, root_small, county, tempfile.mkdtemp(prefix="one-"))
        alone |= {tuple(r) for r in job(name)(spark, root).collect()}
    assert alone == together


def test_income_gaps_keep_geography_keys(spark, root_small):
    df = income.income_vs_threshold(spark, root_small)
    assert df.groupBy("geoid", "year", "race").count().where("count > 1").count() == 0


def test_price_ratio_scales_the_earlier_median(spark, root_small):
    nominal = {r.geoid: r for r in income.median_income_change(spark, root_small).collect()}
    real = {r.geoid: r for r in
            income.median_income_change(spark, root_small, price_ratio=1.25).collect()}
    assert nominal and set(real) == set(nominal)
    for geoid, r in real.items():
        n = nominal[geoid]
        assert r.income_b == n.income_b
        if n.income_a is not None:
            assert r.income_a == pytest.approx(n.income_a * 1.25)
