"""Tests for campaign performance, with and without pre-filtering touchpoints by campaign ID."""

import re

import pytest

from outreach.operators.campaigns import compute_campaign_performance
from outreach.sources.storage import materialize
from tests.support import create_df, physical_plan

TOUCHPOINT_SCHEMA = (
    "touchpoint_id string, campaign_id string, customer_id string, touchpoint_type string,"
    " revenue_attributed double"
)
EXPECTED = [
    ("idle", 0, 0, 0, 0, 0, 0, 0),
    ("mail", 5, 2, 1, 2, 5, 0.4, 0.5),
    ("mail", 5, 2, 1, 2, 5, 0.4, None),
    (None, 0, 0, 0, 0, 0, 0, None),
]


@pytest.fixture(scope="module")
def campaigns(spark):
    budgets = [("mail", 10), ("mail", 0), ("idle", 5), (None, None)]
    return create_df(spark, "campaign_id string, budget bigint", budgets)


@pytest.fixture(scope="module")
def touchpoints(spark):
    rows = [
        *[("t1", "mail", "a", "click", 2.0)] * 3,
        *[("t2", "mail", "a", None, None)] * 2,
        ("t2", "mail", "a", "impression", None),
        *(("t3", "mail", "", "form_submit", zero) for zero in (0.0, -0.0)),
        *[(None, "mail", None, "click", 3.0)] * 2,
        *(
            ("t1", campaign_id, "a", "click", 9.0)
            for campaign_id in (None, "", "unknown", "Mail")
        ),
    ]
    return create_df(spark, TOUCHPOINT_SCHEMA, rows)


def collect_sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_unknown_campaigns_are_filtered_before_shuffle(campaigns, touchpoints):
    plan = physical_plan(
        compute_campaign_performance(campaigns, materialize(touchpoints, "touchpoints"))
    )
    after_scan = re.search(
        r"ReadSchema: struct<touchpoint_id.*?\) Exchange", plan, re.DOTALL
    )
    assert re.search(r"Condition : .*campaign_id.* IN ", after_scan[0])


def test_drops_only_exact_duplicates_and_unknown_campaigns(campaigns, touchpoints):
    assert (
        collect_sorted(compute_campaign_performance(campaigns, touchpoints)) == EXPECTED
    )


def test_large_campaign_list_skips_prefilter(spark, campaigns, touchpoints):
    extra_campaigns = spark.range(20_000).selectExpr(
        "concat('other ', id) AS campaign_id", "id AS budget"
    )
    results = compute_campaign_performance(
        extra_campaigns.union(campaigns), materialize(touchpoints, "touchpoints")
    )
    assert "xxhash64" not in physical_plan(results) and results.count() == 20_004
    assert (
        collect_sorted(results.filter("(campaign_id LIKE 'other %') IS NOT TRUE"))
        == EXPECTED
    )


def test_handles_empty_inputs(campaigns, touchpoints):
    results = compute_campaign_performance(campaigns, touchpoints.limit(0)).collect()
    assert [row[1:7] for row in results] == [(0,) * 6] * 4
    assert compute_campaign_performance(campaigns.limit(0), touchpoints).isEmpty()
