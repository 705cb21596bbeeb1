"""Every job with reference SQL returns the same rows as DuckDB running that
SQL over the same tables, on the regular and on the irregular test tables."""

import pytest

from tests.conftest import assert_same_rows, data_root, duck_for
from tests.jobs import KEY_COLUMNS, job, reference_sql

SQL = reference_sql()
SCALES = ("sf0.01", "odd")


@pytest.fixture(scope="module")
def ducks():
    return {scale: duck_for(data_root(scale)) for scale in SCALES}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, ducks, name, scale):
    result = ducks[scale].execute(SQL[name])
    columns = [d[0] for d in result.description]
    rows = result.fetchall()
    key = [c for c in columns if c in KEY_COLUMNS]
    df = job(name)(spark, data_root(scale))
    assert_same_rows(df, rows, columns, key)
