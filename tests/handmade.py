"""Small input tables written by hand, for tests of whole jobs."""

from __future__ import annotations

import datetime as dt

from areastats import schemas

FIRST = dt.datetime(2021, 1, 1, 12)
LEVELS = {1: "us", 2: "state", 5: "county", 11: "tract"}


def fetch(geoid, variable, estimate, moe=1.0, year=2019, survey="acs5", when=FIRST):
    return (survey, year, LEVELS[len(geoid)], geoid, f"Area {geoid}", variable.rsplit("_C0")[0].split("_")[0],
            variable, None if estimate is None else float(estimate), None if moe is None else float(moe), when)


def label(variable, path, concept="", year=2019, survey="acs5"):
    return (survey, year, variable, path, concept)


def area(geoid, name="Area"):
    return (geoid, LEVELS[len(geoid)], geoid[:2] if len(geoid) > 1 else None, geoid[2:5] or None, name)


def write_tables(spark, folder, **rows) -> str:
    """Write ``rows`` as input tables under ``folder``; tables not named are empty."""
    for name, schema in schemas.TABLES.items():
        found = [tuple(r[c] for c in schema.names) if isinstance(r, dict) else r for r in rows.get(name, [])]
        spark.createDataFrame(found, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)
