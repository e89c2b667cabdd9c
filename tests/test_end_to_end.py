"""End-to-end tests for a full pipeline run and the reports that read its persisted stages."""

import json
import shutil
from collections import Counter
from math import inf

import pyarrow.parquet as pq
import pytest

from outreach.model import QUICK_FOREST, ModelSettings
from outreach.operators.feature_checks import FeatureCheckError
from outreach.operators.features import build_features
from outreach.plans import dashboard, mart
from outreach.plans.rule_sql import RULE_RECOMMENDATIONS
from outreach.plans.workspace import Workspace
from outreach.streaming.jobs import stream_model_scoring
from tests.support import assert_matches_sql, index_by_key, data_dir, run_sql

N_CUSTOMERS = 4000


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("run")


@pytest.fixture(scope="module")
def sizes(spark, folder):
    report = dashboard.end_to_end_run(
        spark, data_dir("sf0.01"), str(folder), settings=QUICK_FOREST
    )
    return index_by_key(report, "artifact")


@pytest.fixture
def run(spark, folder, sizes):
    """Return the job arguments (session, data directory, workspace) for the completed run."""
    return spark, data_dir("sf0.01"), str(folder)


def test_all_stages_are_persisted(sizes, run):
    assert len(sizes) == 9
    for name in (
        "features_train",
        "features_holdout",
        "rule_predictions",
        "model_predictions",
    ):
        assert sizes[name][1:] == (N_CUSTOMERS, N_CUSTOMERS)
    assert sizes["budget_strategies"][1:] == (7, None)
    assert_matches_sql(Workspace(*run).rule_predictions(), RULE_RECOMMENDATIONS, run[1])


def test_restart_recomputes_only_incomplete_stages(sizes, run, folder):
    original_files = sorted(
        [*folder.glob("features_train/*"), *folder.glob("model/**/*")]
    )
    (folder / "model_predictions" / "_SUCCESS").unlink()
    (folder / "model_predictions" / "part-stray.csv").write_text(
        "customer_id\nleft over\n"
    )
    assert index_by_key(dashboard.end_to_end_run(*run), "artifact") == sizes
    assert (
        sorted([*folder.glob("features_train/*"), *folder.glob("model/**/*")])
        == original_files
    )


def test_workspace_rejects_mismatched_settings(run):
    with pytest.raises(ValueError, match="other .*settings"):
        Workspace(*run, settings=ModelSettings(n_rounds=3))


def test_campaigns_stay_within_budget_and_audience(run):
    assignments = index_by_key(
        dashboard.flat_cost_spend_optimization(*run, cost=1500.0)
    ).values()
    campaigns = {
        c["campaign_id"]: c for c in run_sql("FROM campaigns_meta", run[1]).to_pylist()
    }
    customers = {
        c["customer_id"]: c for c in run_sql("FROM customers", run[1]).to_pylist()
    }
    assert 0 < len(assignments) < N_CUSTOMERS
    for campaign, n_assigned in Counter(row.campaign_id for row in assignments).items():
        assert n_assigned * 1500 <= campaigns[campaign]["budget"]
    for row in assignments:
        campaign = campaigns[row.campaign_id]
        audience = campaign["target_audience"].removesuffix(" Users")
        assert audience in ("All", customers[row.customer_id]["customer_segment"])
        assert row.channel == campaign["channel"]
    assert (
        sum(row.expected_engagement for row in assignments) / len(assignments) > 1.3 / 7
    )


def test_each_campaign_uses_its_cheapest_quote_and_stays_within_budget(run):
    assignments = index_by_key(dashboard.quoted_spend_optimization(*run)).values()
    min_cost_sql = (
        "SELECT campaign_id, min(cost_cents) FROM contact_quotes WHERE cost_cents > 0"
    )
    min_cost_cents = dict(
        zip(*run_sql(f"{min_cost_sql} GROUP BY ALL", run[1]).to_pydict().values())
    )
    assignment_counts = Counter(row.campaign_id for row in assignments)
    assert (
        0 < len(assignments) < N_CUSTOMERS
        and len({row.cost for row in assignments}) > 1
    )
    for row in assignments:
        assert row.cost == min_cost_cents[row.campaign_id] / 100
        assert (
            assignment_counts[row.campaign_id] * min_cost_cents[row.campaign_id]
            <= row.campaign_budget * 100
        )


def test_mart_publishes_stages_unchanged(run):
    workspace = Workspace(*run)
    overview = index_by_key(mart.customer_mart(*run))
    stages = {
        "features": workspace.holdout_features(),
        "labels": workspace.holdout_labels(),
        "rule_predictions": workspace.rule_predictions(),
        "model_predictions": workspace.model_predictions(),
    }
    for name, stage_df in stages.items():
        published_df = run[0].table(f"mart_{name}")
        assert published_df.dtypes == stage_df.dtypes and index_by_key(
            published_df
        ) == index_by_key(stage_df)
    assert (
        overview.keys()
        == index_by_key(stages["labels"]).keys()
        | index_by_key(stages["features"]).keys()
    )
    unscored_id = next(
        customer_id
        for customer_id, row in overview.items()
        if row.outcome == "unscored"
    )
    lookup_df = mart.customer_mart_lookup(
        run[0], f"{run[2]}/mart", [unscored_id, "cust_00000042", "none"]
    )
    assert index_by_key(lookup_df) == {
        customer_id: overview[customer_id]
        for customer_id in (unscored_id, "cust_00000042")
    }


def test_replay_filters_contacts_by_published_ranks(run):
    replay = sorted(dashboard.contact_policy_replay(*run).collect())
    rule_rankings = index_by_key(Workspace(*run).rule_predictions())
    model_ranks = {
        row[:2]: row.rank_no for row in dashboard.probability_breakdown(*run).collect()
    }
    december_sql = """SELECT DISTINCT touchpoint_id, customer_id, channel FROM marketing_touchpoints
                  WHERE strftime(touchpoint_timestamp, '%Y-%m') = '2023-12'"""
    contacts = [
        (c["customer_id"], c["channel"])
        for c in run_sql(december_sql, run[1]).to_pylist()
    ]
    contacts = [contact for contact in contacts if contact in model_ranks]
    for row in replay:
        assert row.rule_contacts == sum(
            channel in rule_rankings[customer_id][1 : 1 + row.k]
            for customer_id, channel in contacts
        )
        assert row.model_saved == sum(
            model_ranks[contact] > row.k for contact in contacts
        )
    assert (
        replay[0].model_contacts >= 0.22 * len(contacts)
        and replay[6][1:5] == replay[6][5:]
    )


def test_failed_feature_check_aborts_run_before_training(run, folder, tmp_path):
    for stage in ("features_holdout", "labels_train", "labels_holdout"):
        shutil.copytree(folder / stage, tmp_path / stage)
    run[0].read.parquet(f"{folder}/features_train").limit(9).write.parquet(
        f"{tmp_path}/features_train"
    )
    with pytest.raises(FeatureCheckError, match="row_count"):
        dashboard.end_to_end_run(*run[:2], str(tmp_path), settings=QUICK_FOREST)
    assert not (tmp_path / "model").exists()
