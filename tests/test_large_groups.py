"""Tests that ordered scans, quantiles and lookups remain exact under heavy key skew."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from outreach.operators.joins import MAX_LOOKUP_BYTES_SETTING, join_lookup, join_salted
from outreach.operators.ordered import OrderedGroups, after, before, group_aggregate
from outreach.operators.quantiles import exact_quantiles, quantile_edges
from outreach.operators.ranking import rank_globally, rank_rows
from outreach.plans import profiling, revenue
from tests.support import index_by_key, data_dir, create_df, physical_plan


def make_skewed_rows():
    rng = random.Random(1)
    groups = ["hot"] * 600 + [None] * 200 + [f"g{n % 40}" for n in range(200)]
    return [
        (g, f"it's ${{é}}\\{n:04d}", rng.uniform(-9, 9)) for n, g in enumerate(groups)
    ]


@pytest.fixture
def skewed(spark, small_slices):
    return create_df(
        spark, "g string, id string, x double", make_skewed_rows()
    ).repartition(5)


def test_only_large_groups_are_sliced(skewed):
    sliced_rows = OrderedGroups(skewed, ["g"], ["id"]).assign(skewed).collect()
    slice_sizes = Counter((row.g, row.slice_no) for row in sliced_rows)
    assert max(slice_sizes.values()) < 100
    assert {slice_no for group, slice_no in slice_sizes if group == "g7"} == {0}


def test_running_aggregates_match_brute_force(skewed):
    scanned_df = OrderedGroups(skewed, ["g"], ["id"]).scan(
        skewed,
        n=before("sum", "1"),
        low=after("min", "x"),
        high=group_aggregate("max", "x"),
    )
    actual = index_by_key(scanned_df, "id")
    rows = make_skewed_rows()
    assert len(actual) == len(rows)
    for group, key, _ in rows:
        group_rows = [row for row in rows if row[0] == group]
        assert actual[key].n == sum(other_key < key for _, other_key, _ in group_rows)
        assert actual[key].low == min(
            (x for _, other_key, x in group_rows if other_key > key), default=None
        )
        assert actual[key].high == max(x for _, _, x in group_rows)


def test_quantiles_match_numpy(skewed):
    quantiles = {
        "a": Fraction(0),
        "b": Fraction(3, 10),
        "c": Fraction(1, 2),
        "d": Fraction(1),
    }
    for group, row in index_by_key(
        exact_quantiles(skewed, "x", quantiles, ["g"]), "g"
    ).items():
        values = [x for g, _, x in make_skewed_rows() if g == group]
        assert list(row[1:]) == pytest.approx(np.quantile(values, [0, 0.3, 0.5, 1]))


def test_quantile_edges_are_deduplicated(spark):
    values_df = create_df(
        spark, "x double", [(x,) for x in [0.1] * 4 + [0.2, 0.3, 0.4, 0.5, None]]
    )
    assert quantile_edges(values_df, "x", 4) == pytest.approx([0.1, 0.15, 0.325, 0.5])


def test_lookup_above_broadcast_threshold_matches_broadcast_join(spark, skewed):
    lookup_df = create_df(
        spark, "g string, name string", [("hot", "busy"), (None, "nobody")]
    )
    broadcast_result = index_by_key(join_lookup(skewed, lookup_df, ["g"], "id"), "id")
    spark.conf.set(MAX_LOOKUP_BYTES_SETTING, "1")
    try:
        assert (
            index_by_key(join_lookup(skewed, lookup_df, ["g"], "id"), "id")
            == broadcast_result
        )
    finally:
        spark.conf.unset(MAX_LOOKUP_BYTES_SETTING)
    assert Counter(r.name for r in broadcast_result.values()) == {
        "busy": 600,
        "nobody": 200,
        None: 200,
    }


def test_salted_join_matches_unsalted_join(spark, skewed):
    lookup_df = create_df(
        spark,
        "g string, name string",
        [("hot", "busy"), ("g1", "rare"), ("no", "unused")],
    )
    salted_df = join_salted(skewed, lookup_df, ["g"], "id", "left")
    assert index_by_key(salted_df, "id") == index_by_key(
        skewed.join(lookup_df, "g", "left"), "id"
    )


def test_sliced_ranking_matches_single_partition_ranking(skewed):
    values_df = skewed.selectExpr(
        "id", "IF(g IS NULL, NULL, round(x) + x * 1e-12) AS x"
    )
    ranked_df = rank_globally(values_df, "x", "id", tolerance=1e-9)
    assert index_by_key(ranked_df, "id") == index_by_key(
        rank_rows(values_df, "x", "id"), "id"
    )


def test_sliced_jobs_scan_event_logs_once(spark, small_slices):
    """Event logs are scanned once to materialize a table, so the final plan must not scan them."""
    for job in (revenue.multi_touch_attribution, revenue.session_channel_transitions):
        plan = physical_plan(job(spark, data_dir("sf0.001")))
        assert (
            "timelines" in plan
            and "web_sessions" not in plan
            and "touchpoints" not in plan
        )
    assert "SinglePartition" not in physical_plan(
        profiling.monthly_channel_trend(spark, data_dir("sf0.001"))
    )
