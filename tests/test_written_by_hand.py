"""Whole jobs on a few rows written by hand, with the results worked out on
paper or by brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from areastats.plans import demographics, development, education, housing, income, regions, screening, segregation, typology
from areastats.sources import sinks
from tests.handmade import FIRST, area, fetch, label, write_tables

LATER = FIRST + dt.timedelta(days=90)
ADULT_LABELS = {
    "001": "Estimate!!Total:", "002": "Estimate!!Total:!!Male:",
    "003": "Estimate!!Total:!!Male:!!Less than high school diploma",
    "004": "Estimate!!Total:!!Male:!!High school graduate (includes equivalency)",
    "006": "Estimate!!Total:!!Male:!!Bachelor's degree or higher", "007": "Estimate!!Total:!!Female:",
    "011": "Estimate!!Total:!!Female:!!Bachelor's degree or higher"}


def adults(letters):
    return [label(f"C15002{x}_{n}", path, f"SEX BY EDUCATIONAL ATTAINMENT (GROUP {x})")
            for x in letters for n, path in ADULT_LABELS.items()]


def by_key(df, n=1):
    rows = [tuple(r) for r in df.collect()]
    found = {r[:n] if n > 1 else r[0]: r[n:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_education_has_four_degrees_and_its_margins_treat_missing_values_as_stated(spark, tmp_path):
    cells = {"001": 100, "002": 60, "003": None, "006": 30, "007": 40, "011": 10}
    root = write_tables(spark, tmp_path, acs_dictionary=adults("AB"), acs_estimates=[
        *(fetch("01001", f"C15002A_{n}", value) for n, value in cells.items()), fetch("01001", "C15002B_001", 100),
        fetch("01001", "C15002B_006", 20)])
    found = {k[1:]: v[0] for k, v in by_key(education.education_by_race_sex(spark, root), 4).items()}
    low, school, some, high = education.DEGREES
    one = {k[1:]: v for k, v in found.items() if k[0] == "GROUP A"}
    assert one == {("Male", low): 0, ("Male", school): None, ("Male", some): None, ("Male", high): 50,
                   ("Female", low): None, ("Female", school): None, ("Female", some): None, ("Female", high): 25,
                   ("All", low): None, ("All", school): None, ("All", some): None, ("All", high): 40}
    assert found["All", "All", low] == 0 and found["All", "All", high] == 30
    assert found["GROUP B", "Male", high] is None and found["GROUP B", "All", high] == 20
    assert len(found) == 4 * (3 + 2 + 3)


def index_cells(geoid, earnings=40_000, when=FIRST, enrolled=80):
    values = {"S2001_C01_002": earnings, "S1501_C02_014": 90, "S1501_C02_015": 40, "S1501_C02_013": 20,
              **dict.fromkeys(education.POPULATION, 100), **dict.fromkeys(education.ENROLLED, enrolled)}
    return [fetch(geoid, v, value, when=when) for v, value in values.items()]


def life(geoid, years):
    return (int(geoid), int(geoid[:2]), int(geoid[2:5]), int(geoid[5:]), years, 1.0, 1)


def test_only_changed_indexes_are_reported(spark, tmp_path):
    same, revised, added, withdrawn = ("0100100010" + str(i) for i in range(4))
    root = write_tables(spark, tmp_path, tract_life_raw=[life(t, 78.0) for t in (same, revised, added, withdrawn)], acs_estimates=[
        *index_cells(same), *index_cells(same, when=LATER), *index_cells(revised), fetch(revised, "S2001_C01_002", 50_000, when=LATER),
        *index_cells(added, when=LATER), *index_cells(withdrawn), fetch(withdrawn, "S1501_C02_014", -666666666, when=LATER)])
    found = by_key(development.index_revision_impact(spark, root))
    assert {k: v[0] for k, v in found.items()} == {revised: "revised", added: "added", withdrawn: "withdrawn"}
    _, before, after, change = found[revised]
    gain = math.log10(50_000 / 40_000) / math.log10(72914 / 17234.09) * 10 / 3
    assert change == pytest.approx(after - before) == pytest.approx(gain)
    assert found[added][1] is None and found[added][3] is None and found[withdrawn][2] is None
    assert development.index_revision_impact(spark, root, LATER).count() == 0


def test_screening_gives_each_row_its_first_fault_and_keeps_all_rows(spark, tmp_path):
    known = ["B01001_001", "B19083_001", "S1401_C02_001"]
    good = [fetch("01001", "B01001_001", 5), fetch("01001", "B01001_001", None, None), fetch("01001", "B01001_001", -666666666, -222222222)]
    faulty = {"unknown_variable": [fetch("09999", "B99999_001", -1)], "unknown_area": [fetch("09999", "B01001_001", 5)],
              "wrong_level": [(*fetch("01001", "B01001_001", 5)[:2], "tract", *fetch("01001", "B01001_001", 5)[3:])],
              "bad_estimate": [fetch("01001", "B01001_001", v) for v in (-1, float("nan"), float("-inf"))]
              + [fetch("01001", "B19083_001", 1.5), fetch("01001", "S1401_C02_001", 100.5)],
              "bad_moe": [fetch("01001", "B01001_001", 5, -3)]}
    rows = [*good, *itertools.chain(*faulty.values())]
    root = write_tables(spark, tmp_path / "in", acs_dictionary=[label(v, "x") for v in known], geo_areas=[area("01001")],
                        acs_estimates=[*rows, good[0], rows[-1]])
    output = str(tmp_path / "out")
    found = {k[2]: v for k, v in by_key(screening.screen_fetches(spark, root, output), 3).items()}
    assert found == {"accepted": (3, 1), **{reason: (len(r), 1) for reason, r in faulty.items()}}
    assert screening.accepted_fetches(spark, output).count() == 3
    aside = screening.quarantined_fetches(spark, output)
    assert aside.count() == len(rows) - 3 and aside.columns[-1] == "reason"


def test_only_requested_pairs_count(spark, tmp_path):
    root = write_tables(spark, tmp_path / "in", geo_areas=[area(g) for g in ("01001", "01003", "01")], acs_estimates=[
        fetch("01001", "B1_001", 5, year=2010), fetch("01001", "B1_001", -666666666, year=2010, when=LATER),
        fetch("01003", "B1_002", 5, year=2010), fetch("01001", "B1_001", 5, year=2012), fetch("01", "B1_001", 5, year=2010),
        fetch("09009", "B1_001", 5, year=2010), fetch("01001", "B1A_001", 5, year=2010), fetch("01001", "B1_001", 5, year=2010, survey="acs1")])
    asked = [("B1", 2010), ("B2", 2012), ("B1", 2010)]
    output = str(tmp_path / "out")
    found = by_key(screening.request_coverage(spark, root, asked, output=output), 2)
    assert found == {("B1", 2010): (2, 2, 0, 2, 1), ("B2", 2012): (2, 0, 2, 0, 0)}
    left = spark.read.parquet(f"{output}/to_fetch").collect()
    assert sorted(map(tuple, left)) == [("B2", 2012, "01001"), ("B2", 2012, "01003")]
    assert by_key(screening.request_coverage(spark, root, [("B1", 2010)], geo_level="tract"), 2) == {("B1", 2010): (0, 0, 0, 0, 0)}


def test_segregation_lies_between_apart_and_alike(spark, tmp_path):
    counts = {"01001000100": {"B": 10, "D": 5, "H": 0, "C": None}, "01001000200": {"B": 0, "D": 5, "H": 30, "C": 4},
              "01001000300": {"B": 7, "D": 9}, "01003000100": {"B": 3, "H": 6}}
    root = write_tables(spark, tmp_path, acs_dictionary=adults("B"), acs_estimates=[
        fetch(tract, f"C15002{letter}_001", n) for tract, groups in counts.items() for letter, n in groups.items()])
    found = by_key(segregation.residential_segregation(spark, root), 2)
    assert len(found) == 14
    assert found["01001", "B"] == ("GROUP B", 2, 10, 30, 1) and found["01001", "D"] == (None, 2, 10, 30, 0.5)
    assert found["01001", "C"] == (None, 1, 4, 30, 0) and found["01001", "E"] == (None, 0, 0, 0, None)
    assert found["01003", "B"][3:] == (6, 0)


def test_types_are_where_their_tracts_are(spark, tmp_path):
    pick, rows, tracts = random.Random(1), [], {}
    for i in range(90):
        tract = f"010010{i:05}"
        earnings, enrolled = (20_000, 60) if i % 3 == 0 else (40_000, 90) if i % 3 == 1 else (70_000, 80)
        tracts[tract] = earnings
        rows += index_cells(tract, earnings + pick.randrange(2000), enrolled=enrolled + pick.randrange(4))
    coded = "01001099999"
    root = write_tables(spark, tmp_path, acs_estimates=[*rows, *index_cells(coded, 250001)])
    found = by_key(typology.tract_typology(spark, root, k=3))
    assert found.pop(coded) == (None, None)
    assert {t: found[t][0] for t in tracts} == {t: {20_000: 1, 40_000: 2, 70_000: 3}[e] for t, e in tracts.items()}
    assert set(by_key(typology.tract_typology(spark, root, k=3)).items()) == {*found.items(), (coded, (None, None))}


@pytest.mark.parametrize("k", [1, 4, 7])
def test_each_tract_is_nearest_to_the_mean_of_its_type(spark, root_small, k):
    found = by_key(typology.tract_typology(spark, root_small, k))
    index = development.tract_development_index(spark, root_small)
    rows = [r for r in typology.tract_features(index).dropna().collect()]
    points = np.array([r[1:] for r in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    kind = np.array([found[r.geoid][0] for r in rows])
    assert sorted(set(kind)) == list(range(1, k + 1)) and len(found) == index.count()
    means = np.array([points[kind == t].mean(axis=0) for t in range(1, k + 1)])
    far = np.linalg.norm(points[:, None] - means, axis=2)
    assert (far.argmin(axis=1) + 1 != kind).mean() <= 0.01 and (np.diff(means[:, 0]) >= 0).all()
    assert np.allclose(far[np.arange(len(kind)), kind - 1], [found[r.geoid][1] for r in rows], rtol=0.01)


def test_fewer_types_when_fewer_tracts_differ(spark, tmp_path):
    cells = [c for i in range(6) for c in index_cells(f"0100100010{i}", 30_000 + 10_000 * (i % 2))]
    found = by_key(typology.tract_typology(spark, write_tables(spark, tmp_path, acs_estimates=cells), 5))
    assert {v for v in found.values()} == {(1, 0), (2, 0)}
    assert typology.tract_typology(spark, write_tables(spark, tmp_path / "none")).count() == 0


def test_a_bundle_is_replaced_as_a_whole_or_not_at_all(spark, tmp_path):
    folder = str(tmp_path / "bundle")
    frame = lambda value: spark.createDataFrame([(value,)], "x int")
    sinks.write_bundle({"a": frame(1), "b": frame(2)}, folder)
    sinks.write_bundle({"a": frame(3), "b": frame(4)}, folder)
    assert [sinks.read_bundle(spark, folder, t).first()[0] for t in "ab"] == [3, 4]
    broken = frame(6).selectExpr("raise_error('stopped') AS x")
    with pytest.raises(Exception, match="stopped"):
        sinks.write_bundle({"a": frame(5), "b": broken}, folder)
    assert [sinks.read_bundle(spark, folder, t).first()[0] for t in "ab"] == [3, 4]
    with pytest.raises(FileNotFoundError):
        sinks.read_bundle(spark, str(tmp_path / "nothing"), "a")


def test_origins_are_read_back_as_each_job_gives_them(spark, root_odd, tmp_path):
    parts = {"nativity": demographics.nativity_share, "citizenship": demographics.citizenship_share, "origin": demographics.foreign_born_origin}
    want = sorted((name, *r) for name, job in parts.items() for r in job(spark, root_odd).collect())
    for _ in range(2):
        assert sorted(map(tuple, demographics.origins_bundle(spark, root_odd, str(tmp_path / "o")).collect()), key=str) == sorted(want, key=str)


def test_regions_share_counties_and_leave_out_incomplete_ones(spark, tmp_path):
    labels = [label("B05012_001", "Estimate!!Total"), label("B05012_003", "Estimate!!Total:!!Foreign-Born")]
    root = write_tables(spark, tmp_path, acs_dictionary=labels, geo_areas=[area(g) for g in ("01001", "01003", "02001")], acs_estimates=[
        fetch("01001", "B05012_001", 100, 3), fetch("01001", "B05012_003", 0, 5), fetch("01003", "B05012_001", 300, 4),
        fetch("01003", "B05012_003", 0, 2), fetch("02001", "B05012_001", 50, 1), fetch("02001", "B05012_003", 10, None)])
    pairs = [("north", "01001"), ("all", "01001"), ("all", "01003"), ("all", "02001"), ("all", "01001")]
    found = by_key(regions.region_profile(spark, root, pairs), 2)
    assert found["all", "foreign_born"] == (2, 1, 0, 5, 400, 5, 0, 5 / 400 * 100)
    assert found["north", "foreign_born"] == (1, 0, 0, 5, 100, 3, 0, 5)
    assert found["north", "enrolled"] == (0, 1, *[None] * 6) and len(found) == 8
    assert by_key(regions.region_profile(spark, root), 2)["01", "foreign_born"] == found["all", "foreign_born"][:1] + (0,) + found["all", "foreign_born"][2:]


def test_gaps_compare_groups_with_tables_that_do_not_overlap(spark, tmp_path):
    cells = [fetch("01001", f"C15002{x}_{n}", v, m) for i, x in enumerate("ABCDEFGHI")
             for n, v, m in (("001", 100, 4), ("006", 10 + i, 3), ("011", 0, 2))]
    root = write_tables(spark, tmp_path, acs_dictionary=adults("ABCDEFGHI"), acs_estimates=[
        *cells, *(c for c in [fetch("01003", *c[6:9]) for c in cells] if c[6] != "C15002C_006"),
        fetch("01001", "C15002I_011", 0, None, when=LATER)])
    found = by_key(education.attainment_gap_by_race(spark, root), 2)
    everyone = sum(range(10, 17)) / 700
    all_moe = math.sqrt(7 * 9 + 4 - everyone ** 2 * 7 * 16) / 700 * 100
    for i, x in enumerate("ABCDEFGH"):
        share = (10 + i) / 100
        moe = math.sqrt(9 + 4 - share ** 2 * 16)
        gap = 100 * (share - everyone)
        want = (100 * share, moe, 100 * everyone, all_moe, gap, math.hypot(moe, all_moe))
        assert found["01001", f"GROUP {x}"][:6] == pytest.approx(want)
        assert found["01001", f"GROUP {x}"][6] == (abs(gap) > math.hypot(moe, all_moe))
    assert found["01001", "GROUP I"][0] == 18 and found["01001", "GROUP I"][1] is None and found["01001", "GROUP I"][6] is None
    assert found["01003", "GROUP A"][2:] == (None,) * 5 and found["01003", "GROUP C"][0] is None


def test_scorecards_equal_the_jobs_they_sum_up(spark, root_small):
    rows = by_key(regions.county_scorecard(spark, root_small), 2)
    index = {r.fips: r for r in development.regional_development_index(spark, root_small).collect()}
    gini = {r.geoid: r.estimate for r in income.gini_with_benchmarks(spark, root_small).where("year = 2019").collect()}
    assert len(rows) == 7 * len({c for c, _ in rows})
    burden = {r.geoid: r.severely_burdened for r in housing.county_rent_burden(spark, root_small).collect()}
    assert {c: v[0] for (c, name), v in rows.items() if name == "severely_burdened"} == burden
    for (county, name), (value, state, us, state_gap, us_gap) in rows.items():
        want = ([gini.get(g) for g in (county, county[:2], "1")] if name == "gini" else None if name == "severely_burdened"
                else [getattr(index.get(g), name, None) for g in (county, county[:2] + "000", "00000")])
        assert want is None or [value, state, us] == pytest.approx(want)
        assert state_gap == (None if value is None or state is None else value - state)
    one = min(c for c, _ in rows)
    few = regions.county_scorecard(spark, root_small, counties=[one])
    assert by_key(few, 2) == {k: v for k, v in rows.items() if k[0] == one}
    assert "In(geoid" in few._jdf.queryExecution().toString()


def test_the_sign_of_a_gap_does_not_depend_on_the_base_year(spark, tmp_path):
    hardship = [(1001, y, "S", "C", 10, 1, 2, 7, threshold, None) for y, threshold in ((2010, 40_000), (2012, 50_000), (2014, 1), (2016, 1))]
    root = write_tables(spark, tmp_path, alice_households=[*hardship, hardship[0]],
                        acs_dictionary=[label("B19013_001", "x", "MEDIAN HOUSEHOLD INCOME (IN 2019 DOLLARS)")],
                        price_index=[(2010, 80.0), (2012, 100.0), (2014, 110.0), (2019, 120.0)], acs_estimates=[
                            fetch("01001", "B19013_001", v, year=y) for y, v in ((2010, 44_000), (2012, 45_000), (2014, 250001), (2016, 5), (2018, 7))])
    found = {k[1]: v for k, v in by_key(income.cost_of_living_gap(spark, root), 3).items()}
    assert found[2010] == pytest.approx((66_000, 60_000, 6_000, None)) and found[2012] == pytest.approx((54_000, 60_000, -6_000, -12_000))
    assert found[2014][0] is None and found[2014][2:] == (None, None) and found[2016] == (None,) * 4 and len(found) == 4
    other = {k[1]: v for k, v in by_key(income.cost_of_living_gap(spark, root, 2010), 3).items()}
    assert other[2010][2] == 4_000 and other[2012][2] == pytest.approx(-4_000)
    assert all(v == (None,) * 4 for v in by_key(income.cost_of_living_gap(spark, root, 1990), 3).values())
