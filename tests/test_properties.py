"""Property tests: random (made-up) fetches and measures against brute force."""

import datetime as dt
import math
import tempfile

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from areastats import schemas
from areastats.functions.uncertainty import moe_of_sum
from areastats.operators.cells import CELL_COLUMNS, latest_fetch
from areastats.operators.merge import merge_batch
from areastats.operators.reshape import pivot_strict, unpivot_long
from areastats.plans.demographics import AGE_BANDS, age_band

T0 = dt.datetime(2021, 1, 1)
CODES = (-666666666.0, -222222222.0, -555555555.0)

values = st.one_of(st.none(), st.sampled_from(CODES),
                   st.floats(min_value=-1e6, max_value=1e6, allow_nan=False).map(lambda x: round(x, 3)))
cell = st.tuples(st.sampled_from(["acs1", "acs5"]), st.sampled_from([2018, 2019]),
                 st.sampled_from(["01001", "01003", "02"]), st.sampled_from(["B01001_001", "B01001_002"]))


@st.composite
def fetch_sets(draw):
    """Fetches where rows equal in key and time are copies (as the tables promise)."""
    keys = draw(st.lists(cell, min_size=1, max_size=6, unique=True))
    rows = []
    for key in keys:
        times = draw(st.lists(st.integers(0, 400), min_size=1, max_size=4, unique=True))
        for t in times:
            est, moe = draw(values), draw(values)
            copies = draw(st.integers(1, 2))
            survey, year, geoid, variable = key
            level = "state" if len(geoid) == 2 else "county"
            row = (survey, year, level, geoid, f"Area {geoid}", variable.split("_")[0], variable,
                   est, moe, T0 + dt.timedelta(hours=t))
            rows.extend([row] * copies)
    return draw(st.permutations(rows))


def brute_latest(rows):
    best = {}
    for r in rows:
        key = (r[0], r[1], r[3], r[6])
        if key not in best or r[9] > best[key][9]:
            best[key] = r
    clean = lambda v: None if v is None or v < -100000000 else v
    return sorted((*r[:7], clean(r[7]), clean(r[8]), r[9]) for r in best.values())


def rows_of(df):
    return sorted(tuple(r) for r in df.select(*CELL_COLUMNS).collect())


@settings(max_examples=20, deadline=None)
@given(fetch_sets())
def test_latest_fetch_matches_brute_force(spark, rows):
    df = spark.createDataFrame(list(rows), schemas.ESTIMATES)
    assert rows_of(latest_fetch(df)) == brute_latest(rows)


@settings(max_examples=8, deadline=None)
@given(fetch_sets(), st.integers(0, 400))
def test_merge_split_anywhere_equals_latest(spark, rows, cut):
    df = spark.createDataFrame(list(rows), schemas.ESTIMATES)
    target = tempfile.mkdtemp(prefix="prop-merge-") + "/t"
    cutoff = T0 + dt.timedelta(hours=cut)
    # later batch first, then the earlier one: order must not matter
    for part in (df.where(F.col("fetched_at") >= cutoff), df.where(F.col("fetched_at") < cutoff)):
        merge_batch(spark, part, target)
    assert rows_of(spark.read.schema(schemas.ESTIMATES).parquet(target)) == brute_latest(rows)


pairs = st.lists(st.tuples(st.sampled_from([0.0, 0.0, 5.0, 12.5, 100.0]),
                           st.one_of(st.none(), st.floats(0, 500).map(lambda x: round(x, 2)))),
                 min_size=1, max_size=8)


@settings(max_examples=25, deadline=None)
@given(pairs)
def test_moe_of_sum_formula(spark, cells):
    df = spark.createDataFrame(cells, "e double, m double")
    got = df.select(moe_of_sum("e", "m")).first()[0]
    if any(m is None for _, m in cells):
        assert got is None
        return
    nonzero = sum(m * m for e, m in cells if e != 0)
    zeros = [m for e, m in cells if e == 0]
    want = math.sqrt(nonzero + (max(zeros) ** 2 if zeros else 0.0))
    assert math.isclose(got, want, rel_tol=1e-12, abs_tol=1e-12)


wide_rows = st.lists(st.tuples(st.text("abc", min_size=1, max_size=3),
                               st.one_of(st.none(), st.floats(-10, 10)),
                               st.one_of(st.none(), st.floats(-10, 10))),
                     min_size=1, max_size=6, unique_by=lambda r: r[0])


@settings(max_examples=15, deadline=None)
@given(wide_rows)
def test_unpivot_then_pivot_is_identity(spark, rows):
    wide = spark.createDataFrame(rows, "k string, a double, b double")
    long = unpivot_long(wide, ["k"], {"a": "a", "b": "b"}, "name", "v")
    back = pivot_strict(long, ["k"], "name", ["a", "b"], "v").select("k", "a", "b")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def band_of(start, end):
    """The age band rule written out plainly: the first band whose bounds hold
    the interval; None when no band does or a bound is missing."""
    for name, lo, hi in AGE_BANDS:
        if lo is not None and (start is None or start < lo):
            continue
        if hi is not None and (end is None or end > hi):
            continue
        return name
    return None


bounds = st.one_of(st.none(), st.integers(min_value=0, max_value=120), st.just(500))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(bounds, bounds), min_size=1, max_size=40))
def test_age_band_matches_first_band_rule(spark, intervals):
    df = spark.createDataFrame(intervals, "start int, end int")
    got = [(r.start, r.end, r.band) for r in
           df.select("start", "end", age_band(F.col("start"), F.col("end")).alias("band")).collect()]
    assert sorted(got, key=repr) == sorted(((s, e, band_of(s, e)) for s, e in intervals), key=repr)
