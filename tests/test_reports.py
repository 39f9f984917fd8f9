"""Test that reports built from stored silver tables match those built from raw data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_data import generate_edge_case_tables, write_datasets
from tests.comparison import assert_matches_sql
from wardlake.definitions import has_sql_definition, get_sql_definition
from wardlake.jobs import JOBS
from wardlake.plans.silver import six_datasets_load
from wardlake.reports import REPORTS, run_report


@pytest.fixture
def data_dir(spark, tmp_path):
    return write_datasets(tmp_path, generate_edge_case_tables(seed=2))


def test_every_report_matches_its_job(spark, warehouse, data_dir):
    def check_report(name):
        report_df = run_report(name, warehouse)
        if has_sql_definition(name):
            assert_matches_sql(report_df, get_sql_definition(name), data_dir)
        else:
            expected_df = JOBS[name](spark, data_dir)
            assert (report_df.dtypes, report_df.count()) == (
                expected_df.dtypes,
                expected_df.count(),
            )

    six_datasets_load(spark, data_dir, warehouse)
    with ThreadPoolExecutor(max_workers=5) as pool:
        futures = {name: pool.submit(check_report, name) for name in REPORTS}
    assert {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    } == {}
