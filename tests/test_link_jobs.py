"""Link jobs against their DuckDB reference SQL."""

import pytest

from snaplinks.plans import links as jobs
from snaplinks.plans.links_sql import SQL_BY_JOB
from tests.compare import assert_same, duck


@pytest.mark.parametrize("name", sorted(SQL_BY_JOB))
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_job_matches_sql(spark, request, scale, name):
    root = request.getfixturevalue(scale)
    df = getattr(jobs, name)(spark, root)
    cols, rows = duck(root, SQL_BY_JOB[name])
    assert_same(df, cols, rows, f"{name}@{scale}")
