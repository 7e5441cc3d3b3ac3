"""Each query with reference SQL returns the same rows as DuckDB runs it."""

import pytest

from pagepulse.plans import jobs
from pagepulse.sql import reference_sql

from .compare import duck_rows, same_bag, spark_rows
from .conftest import folder

ORDERED = {"user_created_pages", "key_lookup", "pageid", "top_users"}

CASES = sorted(reference_sql().items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, name, sql, scale):
    where = folder(scale)
    got = spark_rows(getattr(jobs, f"run_{name}")(spark, where))
    want = duck_rows(where, sql)
    if name in ORDERED:
        assert got == want
    else:
        assert len(got) == len(want)
        assert same_bag(got, want)
