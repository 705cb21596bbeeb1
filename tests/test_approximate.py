"""Approximate queries against brute-force exact answers."""

import math

from pyspark.sql import functions as F

from areastats.operators.cells import current_cells
from areastats.plans import income, landing
from areastats.sources import tables


def test_quantiles_within_one_percent_of_rank(spark, root_small):
    approx = {r.state_code: r for r in income.approx_tract_income_quantiles(spark, root_small).collect()}
    cells = current_cells(tables.estimates(spark, root_small), survey="acs5", years=[2019],
                          geo_levels=["tract"], variables=["S1901_C01_012"])
    values = {}
    for r in cells.where(F.col("estimate").isNotNull()).collect():
        values.setdefault(r.geoid[:2], []).append(r.estimate)
    assert set(values) == set(approx)
    for state, vals in values.items():
        vals.sort()
        n = len(vals)
        row = approx[state]
        assert row.n_tracts == n
        for q, got in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            lo = sum(v < got for v in vals)
            hi = sum(v <= got for v in vals)
            target = q * n
            # some rank of the returned value lies within 1% of n of the exact rank
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (state, q)


def test_distinct_variables_within_five_percent(spark, root_small):
    got = {(r.survey, r.year, r.geo_level): r for r in
           landing.approx_distinct_variables(spark, root_small).collect()}
    exact = (tables.estimates(spark, root_small).groupBy("survey", "year", "geo_level")
             .agg(F.count("*").alias("n"), F.countDistinct("variable").alias("d")).collect())
    assert len(exact) == len(got)
    for r in exact:
        g = got[(r.survey, r.year, r.geo_level)]
        assert g.n_rows == r.n
        assert math.fabs(g.n_variables - r.d) <= 0.05 * r.d
