"""Test the query plan properties that determine whether a job scales to large tables."""

import inspect
import re

import pytest

from adweave.cli import load_jobs
from adweave.operators import joins
from adweave.plans.bidding import expected_sql as bidding_sql
from adweave.plans.graph import expected_sql as graph_sql
from adweave.sources.schemas import SCHEMAS
from tests.support import TableWriter, assert_matches_sql, get_executed_plan, rows

JOBS = {
    name: job
    for name, job in load_jobs().items()
    if "data_dir" in inspect.signature(job).parameters
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    tables = TableWriter(tmp_path_factory.mktemp("empty"))
    for name in SCHEMAS:
        tables.add(name, [])
    return tables.dir


@pytest.fixture
def run(spark, empty_dir, written_plans):
    """Provide a job runner that returns the result and the plans of all writes and of the result."""

    def run_job(name: str):
        result_df = JOBS[name](spark, empty_dir)
        return result_df, "\n".join([*written_plans, get_executed_plan(result_df)])

    return run_job


@pytest.mark.parametrize(
    "name, first, last",
    [
        ("campaign_activity_report", 20240310, 20240310),
        ("app_keyword_screen", 20240304, 20240310),
        ("rolling_yield_report", 20240124, 20240308),
        ("session_bid_scores", 20240303, 20240309),
    ],
)
def test_date_range_is_pushed_down_to_every_session_scan(run, name, first, last):
    scans = re.findall(r"FileScan.*won_sessions.*PushedFilters: (.*)", run(name)[1])
    assert scans
    for filters in scans:
        assert (
            f"GreaterThanOrEqual(d,{first})" in filters
            and f"LessThanOrEqual(d,{last})" in filters
        )


@pytest.mark.parametrize(
    "name",
    [
        "audience_segment_export",
        "retargeting_audience",
        "install_lag",
        "prior_estimation",
        "bid_model_build",
    ],
)
def test_unused_event_parameters_are_pruned_from_read_schema(run, name):
    schemas = " ".join(re.findall("ReadSchema: .*", run(name)[1]))
    assert "ad_event_type" in schemas and "ad_event_parameters" not in schemas


@pytest.mark.parametrize(
    "name, sql",
    [
        ("app_density_clusters", graph_sql.APP_DENSITY_CLUSTERS),
        ("bid_model_refresh", bidding_sql.BID_MODEL_REFRESH),
    ],
    ids=["graph", "bidding"],
)
def test_results_match_sql_when_lookups_exceed_broadcast_limit(
    spark, samples, many_partitions, monkeypatch, name, sql
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    data_dir = str(samples / "sf0.01")
    assert_matches_sql(JOBS[name](spark, data_dir), data_dir, sql)
