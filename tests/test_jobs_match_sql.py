"""Tests that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from outreach.cli import discover_jobs
from tests.support import assert_matches_sql, data_dir

JOBS = discover_jobs()
AREAS = ("ingest", "features", "labels", "rule", "targeting", "profiling", "revenue")
MODULES = [
    *(f"outreach.plans.{area}_sql" for area in AREAS),
    "outreach.streaming.jobs_sql",
]
STATEMENTS = {
    name.lower(): sql
    for module in MODULES
    for name, sql in vars(import_module(module)).items()
    if name.isupper() and name.lower() in JOBS
}


def compare(spark, name):
    input_dir = data_dir("sf0.001")
    assert_matches_sql(JOBS[name](spark, input_dir), STATEMENTS[name], input_dir)


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since query planning dominates on small tables."""
    tests = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(compare, spark, name) for name in names}


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "channel_target_lists",
        "email_features",
        "multi_touch_attribution",
        "session_channel_transitions",
    ],
)
def test_slicing_large_groups_preserves_results(spark, small_slices, name):
    compare(spark, name)
