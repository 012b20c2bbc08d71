"""Check that every job with a SQL definition returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from duebook import plans
from duebook.operators.skew import HOT_KEY_ROWS_SETTING
from duebook.plans.catalog import JOBS, STEPS
from duebook.plans.definitions import load_sql_definitions
from tests.awkward import awkward_folder
from tests.support import assert_same_rows, configured, data_folder, run_sql

SQL_DEFINITION_NAMES = {
    file.stem for file in Path(plans.__file__).parent.rglob("*.sql")
}
JOBS_WITH_SQL = sorted(SQL_DEFINITION_NAMES & set(JOBS))
STEPS_WITH_SQL = sorted(SQL_DEFINITION_NAMES & set(STEPS))


def start_comparisons(spark, data_dir, request):
    """Run the selected jobs concurrently, since each spends most of its time waiting for Spark."""
    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    sql_definitions = load_sql_definitions()

    def run_job(name):
        return (JOBS | STEPS)[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        job_names = [item.callspec.params["name"] for item in selected_tests]
        futures = {name: pool.submit(run_job, name) for name in job_names}

    def assert_matches_sql(name):
        assert_same_rows(
            futures[name].result(), run_sql(sql_definitions[name], data_dir)
        )

    return assert_matches_sql


@pytest.fixture(scope="module")
def compare_on_sample(spark, sample_dir, request):
    return start_comparisons(spark, sample_dir, request)


@pytest.fixture(scope="module")
def compare_on_awkward_rows(spark, tmp_path_factory, request):
    with configured(spark, {HOT_KEY_ROWS_SETTING: 6}):
        return start_comparisons(
            spark, awkward_folder(tmp_path_factory.mktemp("awkward")), request
        )


@pytest.fixture(scope="module")
def compare_on_empty_tables(spark, tmp_path_factory, request):
    return start_comparisons(
        spark, data_folder(tmp_path_factory.mktemp("empty")), request
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL + STEPS_WITH_SQL)
def test_matches_sql_on_sample_tables(compare_on_sample, name):
    compare_on_sample(name)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_with_hot_keys(compare_on_awkward_rows, name):
    compare_on_awkward_rows(name)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_empty_tables(compare_on_empty_tables, name):
    compare_on_empty_tables(name)
