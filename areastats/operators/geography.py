"""Geography codes: levels, parents and benchmark re-keying.

Codes are text: nation ``1``, state 2 digits, county 5, tract 11.  A tract
code starts with its county code and a county code with its state code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from areastats.functions.values import col

REGIONAL_LEVELS = ("county", "state", "us")
NATION_FIPS = "00000"


def county_of(geoid: str | Column) -> Column:
    """County code of a county or tract code (its first five characters)."""
    return F.substring(col(geoid), 1, 5)


def state_of(geoid: str | Column) -> Column:
    return F.substring(col(geoid), 1, 2)


def five_digit_fips(geo_level: str | Column, geoid: str | Column) -> Column:
    """Counties unchanged, a state as ``SS000`` and the nation as ``00000``."""
    level, gid = col(geo_level), col(geoid)
    return (F.when(level == "state", F.concat(gid, F.lit("000")))
            .when(level == "us", F.lit(NATION_FIPS))
            .otherwise(gid))


def level_of_fips(fips: str | Column) -> Column:
    """'us' for 00000, 'state' for SS000, else 'county'."""
    f = col(fips)
    return (F.when(f == NATION_FIPS, F.lit("us"))
            .when(f.endswith("000"), F.lit("state"))
            .otherwise(F.lit("county")))


def state_bucket(code: str | Column) -> Column:
    """State part of any code; nation rows ('1' or '00000') map to 'us'."""
    c = col(code)
    return F.when(c.isin("1", NATION_FIPS), F.lit("us")).otherwise(state_of(c))
