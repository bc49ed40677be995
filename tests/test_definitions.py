"""Check that every job with an exact result matches its SQL definition."""

from __future__ import annotations

import pytest

from tests.support import assert_same_table, connect_duckdb, run_ahead, sample_data_dir
from tillhouse.definitions import has_sql, load_job_sql
from tillhouse.jobs import JOBS

JOBS_WITH_SQL = [name for name, job in JOBS.items() if has_sql(job)]


@pytest.fixture(scope="module")
def folders(awkward_dir):
    return {"sample": sample_data_dir("sf0.01"), "awkward": awkward_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    with run_ahead(
        request, lambda name, data: JOBS[name](spark, folders[data]).toArrow()
    ) as futures:
        yield futures


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_definition(request, results, folders, name, data):
    with connect_duckdb(folders[data]) as connection:
        expected = connection.sql(load_job_sql(JOBS[name])).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_table(results[request.node.name].result(), expected)
