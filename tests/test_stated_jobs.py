"""Tests that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from offerloom.cli import JOBS
from offerloom.plans import sql
from tests.support import assert_matches_reference_sql, tight_limits

# Together, these jobs cover every code path for data that exceeds the size limits.
SIZE_SENSITIVE_JOBS = [
    "ab_adoption_readout",
    "baseline_cross_validation",
    "build_user_item_matrix",
    "cold_start_backtest",
    "duplicate_events",
    "fold_in_similar_smes",
    "interaction_log_merge",
    "item_cf_drivers",
    "neighbour_profiles",
    "numeric_column_profile",
    "one_hot_sme_features",
    "popularity_recommendations",
    "product_associations",
    "product_eligibility",
    "ratings_refresh",
    "reregistered_smes",
    "rule_violations",
    "serve_requests",
    "stratified_split",
    "weighted_cold_start",
]

# These jobs also run on realistic sample data, with a session config other than the recommended one.
CORE_JOBS = [
    "bias_baseline",
    "crm_export_ingest",
    "full_evaluation",
    "item_cf_recommendations",
    "promote_champion",
    "raw_data_checks",
    "serve_requests",
    "serving_mode_routing",
    "stream_daily_funnel",
    "weekly_precision_monitor",
]
ALTERNATE_SESSION_CONFIG = {
    "spark.sql.session.timeZone": "Pacific/Auckland",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "10m",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
}


def _run_selected_jobs(
    request, spark, data_dir: str, *extra_jobs: str
) -> dict[str, Future]:
    """Concurrently run `extra_jobs` and the jobs of all selected tests that use the calling fixture."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    job_names = [*[test.callspec.params["name"] for test in tests], *extra_jobs]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
            for name in job_names
        }


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_data):
    return _run_selected_jobs(request, spark, odd_data, "default_probability")


@pytest.fixture(scope="module")
def beyond_limits(request, spark, odd_data):
    with tight_limits():
        return _run_selected_jobs(request, spark, odd_data)


@pytest.fixture(scope="module")
def on_samples(request, spark, small_data):
    original_config = {key: spark.conf.get(key) for key in ALTERNATE_SESSION_CONFIG}
    try:
        for key, value in ALTERNATE_SESSION_CONFIG.items():
            spark.conf.set(key, value)
        return _run_selected_jobs(request, spark, small_data)
    finally:
        for key, value in original_config.items():
            spark.conf.set(key, value)


@pytest.mark.parametrize("name", sql.list_sql_jobs())
def test_job_matches_sql_on_edge_case_data(on_odd_rows, odd_data, name):
    assert_matches_reference_sql(on_odd_rows[name].result(), name, odd_data)


@pytest.mark.parametrize("name", sql.list_sql_jobs(given_risk=True))
def test_hybrid_job_matches_sql_given_default_probabilities(
    on_odd_rows, odd_data, name
):
    probabilities = on_odd_rows["default_probability"].result()
    assert_matches_reference_sql(
        on_odd_rows[name].result(), name, odd_data, default_probability=probabilities
    )


@pytest.mark.parametrize("name", SIZE_SENSITIVE_JOBS)
def test_job_matches_sql_when_size_limits_are_exceeded(beyond_limits, odd_data, name):
    assert_matches_reference_sql(beyond_limits[name].result(), name, odd_data)


@pytest.mark.parametrize("name", CORE_JOBS)
def test_job_matches_sql_on_sample_data(on_samples, small_data, name):
    assert_matches_reference_sql(on_samples[name].result(), name, small_data)
