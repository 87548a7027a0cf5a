"""Each job with reference SQL returns the same rows as that SQL in DuckDB."""

import pytest

from marketlake.plans import companies, quality
from tests.compare import duck, rows_equal
from tests.conftest import data_dir

JOBS = {}


CONNECTIONS = {}


def con_for(folder):
    if folder not in CONNECTIONS:
        CONNECTIONS[folder] = duck(data_dir(folder))
    return CONNECTIONS[folder]


# sf0.01 is the regular scale; odd holds nulls, repeated lines and repeated keys.
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, name, folder):
    fn, sql = JOBS[name]
    con = con_for(folder)
    df = fn(spark, data_dir(folder))
    got = df.collect()
    cur = con.execute(sql)
    want = cur.fetchall()
    cols = [d[0] for d in cur.description]
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    ok, why = rows_equal(got, want)
    assert ok, why
