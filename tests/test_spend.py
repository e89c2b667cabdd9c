import random
import tracemalloc
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from outreach.operators import spend
from outreach.operators.demand import (
    NO_POOL,
    Market,
    _build_blocks,
    _compute_block_demand,
    _pack_runs,
)
from outreach.operators.prices import PriceConvergenceError, find_clearing_prices
from outreach.operators.serving import PROBABILITY_COLUMNS
from outreach.operators.spend import assign_campaigns
from tests.support import index_by_key, create_df

CAMPAIGN_SCHEMA = (
    "campaign_id string, channel string, target_audience string, budget bigint, "
    "performance_score double"
)


def assign(spark, customers, campaigns):
    """Assign campaigns at unit cost. Each customer is (id, segment, {channel: probability})."""
    schema = ", ".join(f"{name} double" for name in PROBABILITY_COLUMNS.values())
    rows = [
        (*fields, *(probs.get(c, 0.0) for c in PROBABILITY_COLUMNS))
        for *fields, probs in customers
    ]
    predictions_df = create_df(
        spark, f"customer_id string, customer_segment string, {schema}", rows
    )
    return index_by_key(
        assign_campaigns(
            predictions_df, create_df(spark, CAMPAIGN_SCHEMA, campaigns), cost=1.0
        )
    )


def test_assignment_uses_customer_probability_for_campaign_channel(spark):
    customers = [
        (customer_id, "New", {"Email": 0.36, "Direct": 0.35, "YouTube": prob})
        for customer_id, prob in (("a", 0.01), ("b", 0.29))
    ]
    assignments = assign(spark, customers, [("video", "YouTube", "All Users", 1, 0.5)])
    assert {
        customer_id: row.expected_engagement for customer_id, row in assignments.items()
    } == {"b": 0.29}


def test_highest_probability_customers_get_top_rated_campaign(spark):
    customers = [(f"c{n}", None, {"Email": n / 10}) for n in range(1, 6)]
    campaigns = [
        ("poor", "Email", "All Users", 1, 0.1),
        ("good", "Email", "All Users", 2, 0.9),
    ]
    assignments = assign(spark, customers, campaigns)
    assert {
        customer_id: row.campaign_id for customer_id, row in assignments.items()
    } == {"c5": "good", "c4": "good", "c3": "poor"}
    assert assign(spark, customers, []) == assign(spark, [], campaigns) == {}


@pytest.mark.parametrize("seed", range(4))
def test_assignment_matches_brute_force_optimum(spark, seed):
    rng = random.Random(seed)
    channels = ("Email", "Direct")
    customers = [
        (
            f"c{n}",
            rng.choice(["A", "B", None]),
            {c: rng.choice([0.2, 0.2001, 0.35]) for c in channels},
        )
        for n in range(7)
    ]
    campaigns = [
        (f"{audience} by {channel}", channel, audience, rng.randint(1, 2), 0.5)
        for audience, channel in zip(["All Users", "All Users", "A", "B"], channels * 2)
    ]
    eligible_campaigns = [
        [None, *(c for c in campaigns if c[2] in ("All Users", s))]
        for _, s, _ in customers
    ]
    optimum = max(
        sum(
            probs[campaign[1]]
            for (_, _, probs), campaign in zip(customers, allocation)
            if campaign
        )
        for allocation in product(*eligible_campaigns)
        if all(allocation.count(campaign) <= campaign[3] for campaign in campaigns)
    )
    assignments = assign(spark, customers, campaigns)
    assert sum(
        row.expected_engagement for row in assignments.values()
    ) == pytest.approx(optimum, abs=1e-9)
    assert Counter(row.campaign_id for row in assignments.values()) <= Counter(
        {c[0]: c[3] for c in campaigns}
    )
    for (customer_id, _, _), options in zip(customers, eligible_campaigns):
        assert customer_id not in assignments or assignments[
            customer_id
        ].campaign_id in [c[0] for c in options[1:]]


def test_prices_only_candidates_and_initial_thresholds_do_not_affect_assignments(
    spark, monkeypatch
):
    rng = random.Random(0)
    channels = ("Email", "Direct")
    customers = [
        (
            f"c{n}",
            ("A", "B", None)[n % 3],
            {c: round(rng.random(), 2) for c in channels},
        )
        for n in range(1500)
    ]
    campaigns = [
        ("all", "Email", "All Users", 12, 0.5),
        ("a", "Direct", "A", 9, 0.5),
        ("rare", "Direct", "C", 4, 0.5),
    ]
    customers.append(("alone", "C", {"Direct": 0.01}))
    candidate_counts = []

    def spy_market(offers, n_pools):
        candidate_counts.append(offers.count())
        return Market(offers, n_pools)

    def assign_with_threshold(threshold):
        candidate_counts.clear()
        monkeypatch.setattr(
            spend, "_first_bars", lambda *args: np.full(args[-1], threshold)
        )
        return assign(spark, customers, campaigns)

    monkeypatch.setattr(spend, "Market", spy_market)
    assignments = assign(spark, customers, campaigns)
    assert len(assignments) == 22 and sum(candidate_counts) < 100
    assert assign_with_threshold(-np.inf) == assignments and candidate_counts == [
        len(customers)
    ]
    assert assign_with_threshold(0.999) == assignments and len(candidate_counts) > 1


def make_market(spark, valuations):
    rows = [([*enumerate(values), (NO_POOL, 0.0)],) for values in valuations.tolist()]
    offers_df = spark.createDataFrame(
        rows, "offers array<struct<pool: int, worth: double>>"
    )
    return Market(offers_df.coalesce(2), valuations.shape[1])


def test_preaggregating_decided_customers_preserves_demand(spark):
    valuations = np.random.default_rng(0).random((3000, 3))
    price_deltas = np.array([1.0, -2.0, 0.5])
    steps = [
        (0.5, 1e-3),
        (0.501, 1e-4),
        (0.5011, 1e-5),
        (0.52, 1e-5),
        (0.1, 1e-5),
        (0.1, 0.05),
    ]
    with make_market(spark, valuations) as market:
        for price, temperature in steps:
            prices = np.array([price, 0.5, 0.6])
            surplus = np.pad(valuations - prices, ((0, 0), (0, 1)))
            weights = np.exp(
                (surplus - surplus.max(axis=1, keepdims=True)) / temperature
            )
            probs = (weights / weights.sum(axis=1, keepdims=True))[:, :3]
            jacobian = np.diag(probs.sum(axis=0)) - probs.T @ probs
            demand = market.measure(prices, temperature)
            assert list(demand.sharp) == list(np.bincount(surplus.argmax(axis=1))[:3])
            assert demand.blurred == pytest.approx(probs.sum(axis=0), abs=1e-8)
            assert demand.lost_by(price_deltas) == pytest.approx(
                jacobian @ price_deltas, abs=1e-8
            )
            assert temperature > 1e-5 or market._folds[-1].takers.sum() > 2950


def test_price_search_fails_to_converge_on_identical_valuations(spark):
    with make_market(spark, np.full((3, 1), 0.5)) as market, pytest.raises(
        PriceConvergenceError
    ):
        find_clearing_prices(market.measure, np.array([1]))


def test_block_demand_does_not_materialize_pool_pairs_per_customer():
    valuations = np.random.default_rng(0).random((2000, 40))
    *_, block = _build_blocks(
        ((list(range(40)), values) for values in valuations.tolist()), 40
    )
    tracemalloc.start()
    try:
        _compute_block_demand(*block, np.zeros(40), 0.05)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 10 * valuations.nbytes


def test_customers_with_same_pools_are_packed_into_one_row_per_batch():
    pools = (
        [[0, 1, NO_POOL]] * 25_000
        + [[0, 2, NO_POOL]] * 3
        + [[NO_POOL]]
        + [[2, NO_POOL]] * 2
    )
    valuations = [
        [i + j / 8 for j in range(len(pool_ids))] for i, pool_ids in enumerate(pools)
    ]
    batches = pa.table({"pool": pools, "worth": valuations}).to_batches(6_000)
    runs = [
        run
        for batch in _pack_runs([batches[0][:0], *batches])
        for run in batch.to_pylist()
    ]
    assert len(runs) == len(batches) + 3
    blocks = list(
        _build_blocks(((run["pools"], np.frombuffer(run["worths"])) for run in runs), 3)
    )
    assert [len(rows) for _, rows in blocks] == [0, 12_000, 12_000, 1_000, 3, 1, 2]
    unpacked = [
        (pool_ids.tolist(), row) for pool_ids, rows in blocks for row in rows.tolist()
    ]
    assert unpacked == [
        ([pool % 4 for pool in pool_ids], row)
        for pool_ids, row in zip(pools, valuations)
    ]
