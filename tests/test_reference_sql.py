"""Every job that has a DuckDB reference statement returns the same rows as that statement."""

from __future__ import annotations

import os

import duckdb
import pytest

from auditlake.plans import jobs
from auditlake.plans.reference_sql import reference_queries
from tests.compare import diff, duck_rows, spark_rows
from tests.conftest import data_root

TABLES = ("access_log", "user_profiles", "analyst_labels", "model_replies", "adhoc_requests")
QUERIES = reference_queries()


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, spark):
    """A data folder, its tables in DuckDB, and its audit, whose table of users is written once for all reports."""
    folder = os.path.join(data_root(), request.param)
    return folder, _duck(folder), jobs.chain(spark, folder)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_reference(spark, dataset, name, monkeypatch):
    folder, con, chain = dataset
    monkeypatch.setattr(jobs, "chain", lambda *_: chain)
    job = getattr(jobs, name)
    problems = diff(spark_rows(job(spark, folder)), duck_rows(con, QUERIES[name]))
    assert not problems, problems
