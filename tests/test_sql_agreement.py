"""Every job with a reference SQL returns exactly the SQL's rows.

The SQL files state what each job computes, independently of Spark; they
run on DuckDB over the same tables.
"""

from __future__ import annotations

import os

import pytest

from incentives.plans import intake_jobs, live_jobs, report_jobs, topic_jobs
from incentives.plans.reference import reference_sql
from tests.conftest import diff, duck, spark_rows, sql_rows, tables_dir

MODULES = (topic_jobs, report_jobs, intake_jobs, live_jobs)
SQL = reference_sql()


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, name, scale):
    if not os.path.isdir(tables_dir(scale)):
        pytest.skip(f"no {scale} tables")
    got = spark_rows(job(name)(spark, tables_dir(scale)))
    want = sql_rows(duck(scale), SQL[name])
    assert sum(want.values()) > 0 or name in {"tie_audit"}
    assert got == want, diff(got, want)
