"""Randomized and approximate jobs must be reproducible and within tolerance of the true values."""

from collections import Counter

import numpy as np
import pytest

from outreach import CHANNELS
from outreach.operators import feature_profile, sampling, serving
from outreach.plans import experiments, profiling
from outreach.plans.labels_sql import CONTACTS
from tests.support import index_by_key, data_dir, run_sql


def is_within_tolerance(count, expected):
    return abs(count - expected) <= 5 * expected**0.5 + 3


def test_resample_has_exact_size_and_is_independent_of_partitioning(
    spark, small_slices
):
    df = spark.range(2000)
    draws = sorted(sampling.resample(df, "id").collect())
    assert [draw.draw_no for draw in draws] == list(range(1, 2001))
    assert len({draw.id for draw in draws}) == pytest.approx(0.632 * 2000, abs=60)
    assert sorted(sampling.resample(df.repartition(7), "id").collect()) == draws
    assert (
        experiments.resample_customers(spark, data_dir("sf0.001"), size=9).count() == 9
    )


def test_stratified_folds_are_balanced_shuffled_and_deterministic(spark, small_slices):
    df = spark.range(1003).selectExpr("id", "IF(id % 10 = 0, 'rare', 'usual') AS kind")
    folds = sorted(sampling.stratified_folds(df, "id", "kind").collect())
    for stratum in ("rare", "usual"):
        sizes = Counter(row.fold_no for row in folds if row.kind == stratum)
        assert (
            sorted(sizes) == [1, 2, 3, 4, 5]
            and max(sizes.values()) - min(sizes.values()) <= 1
        )
    assert is_within_tolerance(
        sum(a.fold_no == b.fold_no for a, b in zip(folds, folds[1:])), 200
    )
    assert (
        sorted(sampling.stratified_folds(df.repartition(3), "id", "kind").collect())
        == folds
    )


def test_channel_assignment_frequencies_match_probabilities(spark):
    rows = index_by_key(
        experiments.weighted_channel_assignment(spark, data_dir("sf0.01"))
    ).values()
    group_sizes = Counter(row.acquisition_channel for row in rows)
    assert len(rows) == 4000
    for (group, _, probability), count in Counter(row[1:] for row in rows).items():
        assert probability > 0 and is_within_tolerance(
            count, probability * group_sizes[group]
        )


def test_campaign_match_samples_uniformly_within_channel(spark):
    folder = data_dir("sf0.01")
    rows = index_by_key(
        experiments.random_campaign_match(spark, folder), "touchpoint_id"
    ).values()
    campaigns = run_sql("FROM campaigns_meta", folder).to_pylist()
    channel_by_campaign = {
        campaign["campaign_id"]: campaign["channel"] for campaign in campaigns
    }
    campaign_counts = Counter(channel_by_campaign.values())
    touchpoint_counts = Counter(row.channel for row in rows)
    for (channel, n_candidates, campaign), count in Counter(
        row[1:] for row in rows
    ).items():
        assert n_candidates == (campaign_counts[channel] if channel else 0)
        if n_candidates:
            assert channel_by_campaign[campaign] == channel
            assert is_within_tolerance(count, touchpoint_counts[channel] / n_candidates)
        else:
            assert campaign == "Unknown"


def test_masking_nulls_expected_fraction_of_scores(spark):
    rows = experiments.mask_engagement_scores(spark, data_dir("sf0.01")).collect()
    assert is_within_tolerance(sum(row.is_masked for row in rows), 0.05 * len(rows))
    assert all(
        row.masked_score == (None if row.is_masked else row.original_score)
        for row in rows
    )


def test_approx_reach_is_close_to_exact_distinct_count(spark):
    folder = data_dir("sf0.01")
    sql = f"""SELECT coalesce(m, 'all') AS a, coalesce(channel, 'all') AS b, count(*),
            count(DISTINCT customer_id)
        FROM (SELECT *, strftime(ts, '%Y-%m') AS m FROM ({CONTACTS}))
        WHERE customer_id IS NOT NULL AND ts IS NOT NULL AND channel IN {CHANNELS}
        GROUP BY CUBE (m, channel)"""
    exact = sorted(tuple(row.values()) for row in run_sql(sql, folder).to_pylist())
    estimates = sorted(profiling.approx_channel_reach(spark, folder).collect())
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    assert [row[3] for row in estimates] == pytest.approx(
        [row[3] for row in exact], rel=0.03
    )


def test_approx_quantiles_and_deciles_have_small_rank_error(spark):
    df = spark.range(20_000).selectExpr("id AS customer_id", "id / 20000 AS confidence")
    profile = feature_profile.approximate_quantiles(df).first()
    assert profile[2:] == pytest.approx([0, 0.25, 0.5, 0.75, 0.9, 0.99, 1], abs=0.002)
    deciles = [row.decile for row in sorted(serving.confidence_deciles(df).collect())]
    assert deciles == sorted(deciles)
    assert np.bincount(deciles) == pytest.approx([2000] * 10, abs=50)
