"""History, county panels, projections and completed tract tables on a few rows
written by hand, with the results worked out on paper or by brute force."""

from __future__ import annotations

import datetime as dt
import random
import zlib

import numpy as np
import pytest

from areastats.plans import completion, controls, education, history, panel, regions
from tests.conftest import data_root
from tests.handmade import FIRST, area, fetch, label, write_tables

HIGH = "Bachelor's degree or higher"


def at(day):
    return FIRST + dt.timedelta(days=day)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def expected_versions(fetches):
    """``(geoid, variable) -> [(estimate, moe, from, to, fetches)]`` by a plain loop."""
    out = {}
    for key in {(f[3], f[6]) for f in fetches}:
        found = []
        for when, estimate, moe in sorted({(f[9], f[7], f[8]) for f in fetches if (f[3], f[6]) == key}, key=lambda r: r[0]):
            if found and found[-1][:2] == [estimate, moe]:
                found[-1][4] += 1
            else:
                if found:
                    found[-1][3] = when
                found.append([estimate, moe, when, None, 1])
        out[key] = found
    return out


def test_versions_are_the_same_in_any_order_of_fetches(spark, tmp_path):
    rng = random.Random(4)
    fetches = [fetch(place, "B19083_001", rng.choice([None, 1, 2, -666666666]), rng.choice([None, 1]), when=at(day))
               for place in ("01001", "01003") for day in rng.sample(range(40), 12)]
    fetches += [fetch("01001", "B19083_001", 5, year=2018, when=at(3))] + fetches[:5]
    root = write_tables(spark, tmp_path / "in", acs_estimates=fetches)
    wanted = expected_versions([f for f in fetches if f[1] == 2019])
    table = spark.read.parquet(f"{root}/acs_estimates.parquet")

    def check(df):
        found = {}
        for r in df.where("year = 2019").orderBy("version").collect():
            versions = found.setdefault((r.geoid, r.variable), [])
            assert r.version == len(versions) + 1
            versions.append([r.estimate, r.moe, r.valid_from, r.valid_to, r.fetches if "fetches" in r else len(r.seen)])
        assert found == wanted

    check(history.estimate_versions(spark, root, batches=[at(10), at(25)]))
    folder = str(tmp_path / "history")
    for part in (2, 0, 1, 0):
        history.take_in(spark, table.where(f"dayofyear(fetched_at) % 3 = {part}"), folder)
    saved = history.read_history(spark, folder)
    check(saved)
    assert saved.where("year = 2018").count() == 1

    when = at(20)
    stood = {r.geoid: (r.estimate, r.moe) for r in history.as_of(saved, when).where("year = 2019").collect()}
    assert stood == {place: tuple(v[:2]) for (place, _), versions in wanted.items() for v in versions
                     if v[2] <= when and (v[3] is None or v[3] > when)}


def test_history_of_nothing_is_empty(spark, tmp_path):
    root = write_tables(spark, tmp_path)
    assert history.estimate_versions(spark, root).count() == 0


def panel_tables(spark, folder, year=2018):
    leaves = {f"B15002_{n}": f"Estimate!!Total!!{sex}!!{degree}" for n, (sex, degree) in enumerate(
        ((s, d) for s in ("Male", "Female") for d in education.BACHELORS_OR_HIGHER), 100)}
    rent = {"B25070_001": "Estimate!!Total", "B25070_010": "Estimate!!Total!!50.0 percent or more",
            "B25070_011": "Estimate!!Total!!Not computed"}
    paths = {**leaves, **rent, "B15002_001": "Estimate!!Total", "B05012_001": "Estimate!!Total", "B05012_003": "Estimate!!Total!!Foreign-Born"}
    values = {**dict.fromkeys(leaves, 5), "B15002_001": 200, "B25070_001": 50, "B25070_010": 12, "B25070_011": 2,
              "B05012_001": 300, "B05012_003": 30, "B01001_001": 300, "B19051_001": 100, "B19083_001": 0.4, "B19013_001": 50_000,
              **dict.fromkeys(education.POPULATION, 10), **dict.fromkeys(education.ENROLLED, 8)}
    return write_tables(
        spark, folder, acs_dictionary=[label(v, p, year=year) for v, p in paths.items()], price_index=[(2018, 100.0), (2019, 110.0)],
        acs_estimates=[*(fetch("01001", v, x, year=year) for v, x in values.items()),
                       *(fetch("01003", v, x, year=year) for v, x in values.items() if v not in ("B15002_100", "B25070_011", "B19013_001")),
                       fetch("01003", "B19013_001", 250_001, year=year), fetch("01005", "DP05_0001", 4, year=year),
                       fetch("01001", "B19013_001", 60_000, year=2009), fetch("01001", "B19013_001", 60_000, year=2012)])


def test_panel_has_a_row_for_every_county_and_year_with_cells(spark, tmp_path):
    root = panel_tables(spark, tmp_path)
    found = {r[:2]: r[2:] for r in rows_of(panel.county_panel(spark, root))}
    assert found["01001", 2018] == pytest.approx((300, 80, 20, 0.25, 0.5, 10, 0.4, 55_000))
    assert found["01003", 2018] == (300, 80, None, None, 0.5, 10, 0.4, None)
    assert set(found["01005", 2018]) == set(found["01001", 2012]) == {None}
    assert len(found) == 4


def test_panel_of_some_counties_and_years_is_part_of_the_whole(spark, root_small):
    whole = panel.county_panel(spark, root_small)
    place = whole.agg({"geoid": "min"}).first()[0]
    part = panel.county_panel(spark, root_small, counties=[place], years=[2012, 2019])
    assert rows_of(part) == rows_of(whole.where(f"geoid = '{place}' AND year IN (2012, 2019)"))


def test_equity_profile_lists_every_group(spark, tmp_path):
    paths = {"C15002D_001": "Estimate!!Total:", "C15002D_006": f"Estimate!!Total:!!Male:!!{HIGH}",
             "C15002D_011": f"Estimate!!Total:!!Female:!!{HIGH}"}
    root = write_tables(
        spark, tmp_path, geo_areas=[area("01001"), area("01003"), area("01")], acs_dictionary=[label(v, p) for v, p in paths.items()],
        acs_estimates=[fetch("01001", "C15002D_001", 50), fetch("01001", "C15002D_006", 10), fetch("01001", "C15002D_011", 15),
                       fetch("01001", "B19013_001", 60_000), fetch("01001", "B19013H_001", 70_000), fetch("01001", "B19013B_001", 2499)])
    found = {r[:3]: r[3:] for r in rows_of(panel.race_equity_profile(spark, root))}
    assert len(found) == 30
    assert found["01001", "asian", "bachelors"] == (50, None, None)
    assert found["01001", "hispanic", "median_income"][0] is None
    known = {k: v for k, v in found.items() if v[2] is not None}
    assert known in ({("01001", "white", "median_income"): (70_000, 60_000, 10_000)},)


def age_label(age):
    return "Under 5 years" if age == 0 else "85 years and over" if age == 85 else f"{age} to {age + 4} years"


def test_projection_follows_cohorts(spark, tmp_path):
    ages = range(0, 90, 5)
    names = {(s, a): f"B01001_{100 * i + a:03}" for i, s in enumerate(("Male", "Female"), 1) for a in ages}
    labels = [label(v, f"Estimate!!Total!!{s}!!{age_label(a)}", year=y) for (s, a), v in names.items() for y in (2014, 2019)]
    rng = random.Random(1)
    now, before = ({k: rng.randint(50, 99) for k in names} for _ in range(2))
    before["Male", 30] = None
    cells = [fetch("01001", v, x[k], year=y) for k, v in names.items() for y, x in ((2019, now), (2014, before))]
    steady = [fetch("01003", v, now[k], year=y) for k, v in names.items() for y in (2019, 2014)]
    root = write_tables(spark, tmp_path, acs_dictionary=labels, acs_estimates=[*cells, *steady, fetch("01005", "B01001_001", 9)])
    found = {r[:3]: r[3:] for r in rows_of(panel.population_projection(spark, root))}
    assert len(found) == 3 * 36
    assert all(v == (None, None, None) for k, v in found.items() if k[0] == "01005")
    grown = {a: now["Female", a - 5] * now["Female", a] / before["Female", a - 5] for a in ages[1:-1]}
    assert found["01001", "Female", 40][1] == pytest.approx(grown[40])
    assert found["01001", "Male", 35][1] is None and found["01001", "Male", 30][1] is not None
    old = sum(now["Male", a] for a in (80, 85)) * now["Male", 85] / sum(before["Male", a] for a in (80, 85))
    assert found["01001", "Male", 85][1] == pytest.approx(old)
    mothers = range(15, 45, 5)
    births = sum(grown[a] for a in mothers) / sum(now["Female", a] for a in mothers)
    assert found["01001", "Male", 0][1] == pytest.approx(now["Male", 0] * births)
    young = {k: v[2] for k, v in found.items() if k[0] == "01003" and k[2] < 85}
    # equal numbers in both years leave each group as it is
    assert all(change == pytest.approx(0, abs=1e-9) for change in young.values())


def test_income_of_regions_lies_within_brackets(spark, tmp_path):
    edges = [0, 10, 15, 25, 35, 50, 75, 100, 150, 200]
    texts = ["Less than $10,000", *(f"${a},000 to ${b - 1},999" for a, b in zip(edges[1:], edges[2:])), "$200,000 or more"]
    labels = [label(v, f"Estimate!!Households:!!Total:!!{t}") for v, t in zip(regions.BRACKETS, texts)]

    def county(place, total, shares):
        return [fetch(place, "S1901_C01_001", total), *(fetch(place, v, s) for v, s in zip(regions.BRACKETS, shares))]

    root = write_tables(spark, tmp_path, acs_dictionary=labels, geo_areas=[area(c) for c in ("01001", "01003", "01005", "02001")], acs_estimates=[
        *county("01001", 100, [20, 0, 0, 0, 0, 40, 0, 0, 0, 40]), *county("01003", 300, [20, 0, 0, 0, 0, 80, 0, 0, 0, 0]),
        *county("01005", 100, [10, None, 0, 0, 0, 0, 0, 0, 0, 90])])
    found = {r[0]: r[1:] for r in rows_of(regions.region_income_spread(spark, root))}
    assert found["01"] == pytest.approx((2, 1, 400, 10_000, 50_000 + 25_000 * 120 / 280, 50_000 + 25_000 * 240 / 280,
                                         (50_000 + 25_000 * 240 / 280) / 10_000))
    assert found["02"] == (0, 1, 0, None, None, None, None)
    both = regions.region_income_spread(spark, root, [("a", "01001"), ("a", "01001"), ("b", "01001")])
    assert [r[1:4] for r in rows_of(both)] == [(1, 0, 100), (1, 0, 100)]
    assert all(r.p80 is None for r in both.collect())


def test_estimated_life_equals_a_fit_of_all_rows(spark, root_small):
    tracts = completion.tracts_with_features(spark, root_small).toPandas()
    full = tracts.dropna(subset=[*completion.FEATURES, "life_exp"])
    x, y = full[list(completion.FEATURES)].to_numpy(), full.life_exp.to_numpy()

    def fitted(x, y):
        mean, scale = x.mean(axis=0), x.std(axis=0)
        scale[scale < 1e-9] = np.inf
        z = (x - mean) / scale
        slopes = np.linalg.solve(z.T @ z + np.eye(z.shape[1]), z.T @ (y - y.mean()))
        return lambda other: y.mean() + (other - mean) / scale @ slopes

    guess = fitted(x, y)
    found = completion.complete_tract_index(spark, root_small).toPandas().set_index("geoid")
    assert found.estimated.any()
    for row in tracts.itertuples():
        features = np.array([getattr(row, c) for c in completion.FEATURES], float)
        if row.life_exp == row.life_exp:
            assert found.life_exp[row.geoid] == row.life_exp and not found.estimated[row.geoid]
            assert found.ahdi[row.geoid] == row.ahdi or row.ahdi != row.ahdi
        elif np.isnan(features).any():
            assert np.isnan(found.life_exp[row.geoid]) and not found.estimated[row.geoid]
        else:
            assert found.estimated[row.geoid] and found.life_exp[row.geoid] == pytest.approx(guess(features))

    fold = np.array([zlib.crc32(g.encode()) % completion.FOLDS for g in full.geoid])
    errors = np.concatenate([fitted(x[fold != k], y[fold != k])(x[fold == k]) - y[fold == k] for k in range(completion.FOLDS)])
    _, sums = completion.moments(completion.tracts_with_features(spark, root_small))
    assert completion.held_out_error(sums) == pytest.approx(np.sqrt((errors ** 2).mean()))


def test_controlled_counts_meet_both_totals(spark, tmp_path):
    leaves = {f"B01001_{n:03}": f"Estimate!!Total:!!{sex}:!!{age_label(a)}"
              for n, (sex, a) in enumerate(((s, a) for s in ("Male", "Female") for a in (0, 5, 85)), 3)}
    published = dict(zip(leaves, (100, 50, 0, 80, None, 70)))
    rng = random.Random(2)
    cells = [fetch("01001", v, x) for v, x in published.items()]
    totals = {"01001000100": 120, "01001000200": 200, "01001000300": 0}
    for tract, total in totals.items():
        cells += [fetch(tract, "B01001_001", total), *(fetch(tract, v, rng.choice([0, 5, 40, None])) for v in list(leaves)[1:])]
    cells += [fetch("01001000400", "B01001_003", 7), fetch("01003", "B01001_003", 7), fetch("01003000100", "B01001_001", 0)]
    root = write_tables(spark, tmp_path, acs_dictionary=[label(v, p) for v, p in leaves.items()], acs_estimates=cells)
    found = controls.controlled_tract_counts(spark, root).toPandas()
    assert found[found.geoid == "01003000100"].adjusted.isna().all() and len(found) == 3 * 5 + 1
    found = found[found.geoid != "01003000100"]
    for variable, people in found.groupby("variable").adjusted.sum().items():
        assert people == pytest.approx(published[variable], rel=1e-3)
    for tract, people in found.groupby("geoid").adjusted.sum().items():
        assert people == pytest.approx(totals[tract] * 300 / 320, rel=1e-3)


@pytest.mark.parametrize("job", [panel.county_panel, panel.race_equity_profile, panel.population_projection,
                                 completion.complete_tract_index, controls.controlled_tract_counts, regions.region_income_spread])
def test_empty_and_odd_tables(spark, tmp_path, job):
    assert job(spark, write_tables(spark, tmp_path)).count() == 0
    found = job(spark, data_root("odd"))
    keys = [c for c in ("geoid", "region", "year", "variable", "race", "measure", "sex", "age") if c in found.columns]
    assert found.count() == found.select(*keys).distinct().count()
