"""Check that jobs with exact results match their reference SQL statements."""

import pytest
from bidwright.jobs import discover_jobs
from tests.compare import assert_matches_statement

JOBS = discover_jobs()


@pytest.mark.parametrize("name", ["accounting_job", "regional_history_job"])
def test_core_job_matches_sql_on_sample_data(spark, name, folder_of):
    assert_matches_statement(
        JOBS[name](spark, folder_of("sf0.01")), name, folder_of("sf0.01")
    )
