"""Test that every job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from paireval.cli import JOBS
from paireval.operators import joins
from paireval.plans.plain_sql import get_job_sql
from tests.comparing import assert_same_rows, collect_rows, run_reference_sql

JOBS_WITH_REFERENCE_SQL = [name for name, job in JOBS.items() if get_job_sql(job)]


@pytest.fixture(
    scope="module",
    params=["odd_dir", pytest.param("sample_dir", marks=pytest.mark.slow)],
)
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def outcomes(request, spark, folder):
    """Run the selected jobs concurrently, since running them serially leaves most cores idle."""
    tests = (test for test in request.session.items if "outcomes" in test.fixturenames)
    job_names = sorted({test.callspec.params["name"] for test in tests})
    with ThreadPoolExecutor(4) as pool:
        return {
            n: pool.submit(lambda job: collect_rows(job(spark, folder)), JOBS[n])
            for n in job_names
        }


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(folder, outcomes, name):
    expected = run_reference_sql(JOBS[name], folder)
    assert expected
    assert_same_rows(outcomes[name].result(), expected)


@pytest.mark.parametrize(
    "name",
    [
        "confident_errors",
        "contaminated_rows",
        "decontaminate_train",
        "early_stop",
        "file_fingerprints",
        "first_n_cap",
        "merge_resumed_logs",
        "stream_training_monitor",
    ],
)
def test_job_matches_reference_sql_with_skew_and_no_broadcast(
    spark, odd_dir, name, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "_SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(joins, "HOT_ROWS", 2)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    assert_same_rows(JOBS[name](spark, odd_dir), run_reference_sql(JOBS[name], odd_dir))
