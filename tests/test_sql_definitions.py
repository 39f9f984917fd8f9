"""Test deterministic jobs against their SQL definitions on typical, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from wardlake.definitions import has_sql_definition, get_sql_definition
from wardlake.jobs import JOBS, JOBS_BY_TOPIC
from wardlake.operators.ordered import MIN_SLICE_ROWS_SETTING

JOBS_WITH_SQL = [name for name in JOBS if has_sql_definition(name)]
# Columns that differ from run to run.
NONDETERMINISTIC_COLUMNS = (
    "run_id",
    "secs",
    "_loaded_at",
    "_batch_id",
    "files_before",
    "files_after",
)
SETTINGS = {
    "small_dir": {},
    # Simulate large inputs by splitting groups into slices and disabling automatic broadcast joins.
    "awkward_dir": {
        MIN_SLICE_ROWS_SETTING: "5",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/New_York",
    },
    "empty_dir": {},
}


def compare(spark, job, data_dir, settings):
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    result_df = JOBS[job](session, data_dir).drop(*NONDETERMINISTIC_COLUMNS)
    assert_matches_sql(result_df, get_sql_definition(job), data_dir)


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since each small job uses only one core."""
    pool = ThreadPoolExecutor(max_workers=5)
    futures = {}
    for item in request.session.items:
        if "comparisons" in item.fixturenames:
            job = item.callspec.params["job"]
            data_fixture = item.callspec.params["data"]
            data_dir = request.getfixturevalue(data_fixture)
            futures[job, data_fixture] = pool.submit(
                compare, spark, job, data_dir, SETTINGS[data_fixture]
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
@pytest.mark.parametrize("data", SETTINGS)
def test_job_matches_sql_definition(comparisons, job, data):
    comparisons[job, data].result()


def test_only_estimates_models_and_fuzzy_matching_lack_sql_definitions():
    approximate_jobs = {
        job.__name__ for job in JOBS_BY_TOPIC["Estimates"] + JOBS_BY_TOPIC["Models"]
    }
    assert set(JOBS) - set(JOBS_WITH_SQL) == approximate_jobs | {
        "fuzzy_patient_matching"
    }
