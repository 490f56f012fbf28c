"""Every job with a reference SQL statement must match that statement's results."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from chainloom import catalog, sqlfiles
from tests.comparing import assert_same_table, run_sql

JOBS = catalog.discover_jobs()
JOBS_WITH_SQL = sorted(JOBS.keys() & sqlfiles.statement_files().keys())
JOBS_WITHOUT_SQL = sorted(JOBS.keys() - set(JOBS_WITH_SQL))


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected jobs concurrently, since jobs on small tables are mostly idle.

    Each job uses its own Spark session to avoid view name collisions.
    """

    def run_job(name: str, data_dir: str) -> pa.Table:
        return JOBS[name](spark.newSession(), data_dir).toArrow()

    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, fixture_name): pool.submit(
            run_job, name, request.getfixturevalue(fixture_name)
        )
        for name, fixture_name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["medium_dir", "tangled_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(request, results, name, tables):
    expected = run_sql(sqlfiles.load_statement(name), request.getfixturevalue(tables))
    assert_same_table(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_without_sql_accepts_empty_tables(results, name, tables):
    result = results[name, tables].result()
    if name == "table_statistics":
        assert [column.to_pylist() for column in result.columns[2:]] == [[0] * 19] * 3
    else:
        assert result.num_rows == 0
