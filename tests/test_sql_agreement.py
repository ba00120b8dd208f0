"""Check that every job with a SQL equivalent returns the same rows and column types as DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from crossfoot.catalog import JOBS
from tests.support import assert_rows_equal, run_duckdb_query


def get_job_sql(job_name: str) -> str | None:
    return getattr(
        import_module(f"{JOBS[job_name].__module__}_sql"), job_name.upper(), None
    )


JOBS_WITH_SQL = [name for name in JOBS if get_job_sql(name)]
JOBS_WITHOUT_SQL = [name for name in JOBS if not get_job_sql(name)]
ALL_CLEAR_ROW_COUNTS = {"alert_digest": 2, "net_alert_from_share": 1}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the jobs for the selected tests concurrently, since a single job leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(job_name: str, data_dir: str):
        return JOBS[job_name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                run_job, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_job_matches_reference_sql(request, results, tables, name):
    actual = results[name, tables].result()
    expected = run_duckdb_query(request.getfixturevalue(tables), get_job_sql(name))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_job_without_sql_has_no_findings_for_empty_tables(results, tables, name):
    rows = results[name, tables].result().to_pylist()
    assert [row.get("status") for row in rows] == ["clear"] * ALL_CLEAR_ROW_COUNTS.get(
        name, 0
    )
