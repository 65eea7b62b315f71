"""Every job that has a DuckDB statement returns the same rows at scale 0.01."""

import pytest

from starmart import jobs
from starmart.oracles import ORACLE_SQL
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same_rows(df, sf001, ORACLE_SQL[name], rel_tol=1e-6)
