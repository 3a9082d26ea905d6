"""Every batch job with SQL stating its result equals that result as a multiset."""

from __future__ import annotations

import pytest

from fieldpulse.plans import batch
from fieldpulse.plans.batch_sql import BY_QUERY
from tests.compare import duckdb_rows, mismatches, spark_rows

NOW = "2025-06-01 00:00:00"


def _job(name):
    job = getattr(batch, name)
    if "now" in job.__code__.co_varnames:
        return lambda spark, d: job(spark, d, now=NOW)
    return job


@pytest.mark.parametrize("name", sorted(BY_QUERY))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, folder, sf001, odd):
    data_dir = {"sf0.01": sf001, "odd": odd}[folder]
    df = _job(name)(spark, data_dir)
    columns, expected = duckdb_rows(data_dir, BY_QUERY[name])
    assert df.columns == columns
    problems = mismatches(spark_rows(df), expected)
    assert not problems, "\n".join(problems)
