"""Fact-store jobs against their DuckDB reference SQL, on sf0.01 and the odd tables."""

import pytest

from snaplinks.plans import facts as jobs
from snaplinks.plans.facts_sql import SQL_BY_JOB
from tests.compare import assert_same, duck


@pytest.mark.parametrize("name", sorted(SQL_BY_JOB))
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_job_matches_sql(spark, request, scale, name):
    root = request.getfixturevalue(scale)
    df = getattr(jobs, name)(spark, root)
    cols, rows = duck(root, SQL_BY_JOB[name])
    assert_same(df, cols, rows, f"{name}@{scale}")


@pytest.mark.parametrize("name", ["late_facts", "shifted_block_rules", "fact_value_history", "link_changes"])
def test_job_matches_sql_at_larger_scale(spark, name):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    df = getattr(jobs, name)(spark, root)
    cols, rows = duck(root, SQL_BY_JOB[name])
    assert_same(df, cols, rows, f"{name}@sf0.1")
