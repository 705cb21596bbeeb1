"""Query name -> job function, for every job that has reference SQL."""

from __future__ import annotations

from importlib import resources

from areastats.plans import (demographics, development, dictionary, education, geography,
                             hardship, health, housing, income, landing, quality, regions,
                             screening, segregation, typology)
from areastats.streaming import landing as stream_landing

MODULES = (demographics, development, dictionary, education, geography, hardship, health,
           housing, income, landing, quality, regions, screening, segregation, typology,
           stream_landing)
SQL_PACKAGES = ("areastats.plans", "areastats.streaming")


def reference_sql() -> dict[str, str]:
    out = {}
    for package in SQL_PACKAGES:
        for item in resources.files(package).iterdir():
            if item.name.endswith(".sql"):
                out[item.name[:-4]] = item.read_text()
    return out


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


KEY_COLUMNS = ("geoid", "fips", "survey", "year", "variable", "category", "final_level",
               "sex", "age_group", "race", "degree", "nativity", "citizenship", "continent",
               "level", "demographic", "state_code", "county_geoid", "table_id", "rank",
               "table", "position", "geo_level", "reason", "iteration")
