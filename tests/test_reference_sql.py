"""Every job that has a reference SQL file returns exactly what the SQL returns."""

from __future__ import annotations

import pytest

from orderpulse.plans import jobs
from orderpulse.plans.sql import reference_sql
from tests.conftest import data_dir
from tests.reference import duckdb_rows, normalised_rows, spark_rows

CASES = sorted(reference_sql().items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[name for name, _ in CASES])
def test_job_matches_reference_sql(spark, name, sql, scale):
    folder = data_dir(scale)
    result = getattr(jobs, name)(spark, folder)
    expected = normalised_rows(duckdb_rows(sql, folder))
    got = spark_rows(result)
    assert len(got) == len(expected), f"{name}: {len(got)} rows, expected {len(expected)}"
    mismatches = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not mismatches, f"{name}: first differences {mismatches[:3]}"
