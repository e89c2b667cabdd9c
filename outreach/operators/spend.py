"""Assign each customer to at most one campaign, maximizing expected engagement within budget.

A campaign's budget determines its capacity (`n_seats`), the number of customers it can contact.
An assignment's value is the predicted probability that the customer engages on the campaign's
channel, and only members of the campaign's audience are eligible. Campaigns with the same audience
and channel are interchangeable, so their capacity is combined into one pool.

Each customer is assigned the best of their eligible pools, given their probabilities and the
market-clearing prices at which demand fits capacity (see `prices`). This assignment is optimal. The
price search only reads candidates for assignment, so it scales with capacity, not customer count.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from outreach.functions.draws import random_fraction
from outreach.functions.sql import aggregate, array_expr, literal, is_in, struct_expr
from outreach.operators.campaigns import (
    CAMPAIGN_AUDIENCE,
    CUSTOMER_AUDIENCE,
    ALL_USERS_AUDIENCE,
)
from outreach.operators.demand import NO_POOL, Market
from outreach.operators.joins import join_lookup
from outreach.operators.ordered import OrderedGroups, after, before, add_row_numbers
from outreach.operators.prices import best_offer, find_clearing_prices
from outreach.operators.quotes import contact_costs
from outreach.operators.serving import PROBABILITY_COLUMNS
from outreach.periods import DateWindow
from outreach.sources.storage import materialize
from outreach.vocabulary import CHANNELS, SORTED_CHANNELS

# Precision of the predicted probabilities.
_PROBABILITY_STEP = 1e-4
# Number of bins in the probability histogram used to estimate the initial thresholds.
_LEVELS = 1_000
_CHANCES = [f"coalesce({name}, 0)" for name in PROBABILITY_COLUMNS.values()]
_CHANNEL_NO = f"array_position({literal(SORTED_CHANNELS)}, channel) - 1 AS channel_no"


def cost_per_customer(campaigns: DataFrame, touchpoints: DataFrame) -> float | None:
    """Return the historical cost per customer: campaign budgets divided by customers reached."""
    reach = aggregate(
        touchpoints, ["campaign_id"], "count(DISTINCT customer_id) AS reached"
    )
    funded = campaigns.filter("budget > 0").join(
        reach.filter("reached > 0"), "campaign_id"
    )
    return aggregate(funded, [], "sum(budget) / sum(reached)").first()[0]


def filter_active_campaigns(campaigns: DataFrame, window: DateWindow) -> DataFrame:
    """Return campaigns whose dates overlap `window`. A null date is treated as unbounded."""
    outside_window = (
        f"end_date < {literal(window.start)} OR start_date > {literal(window.end)}"
    )
    return campaigns.filter(f"({outside_window}) IS NOT TRUE")


def assign_campaigns(
    predictions: DataFrame, campaigns: DataFrame, cost: float
) -> DataFrame:
    """Assign customers to campaigns within budget, at a flat `cost` per customer."""
    if not cost > 0:
        raise ValueError(f"The cost per customer must be above 0, got {cost}")
    unit_cost = literal(float(cost))
    priced = campaigns.selectExpr(
        "*", f"{unit_cost} AS cost", f"floor(budget / {unit_cost}) AS n_seats"
    )
    return allocate_capacity(predictions, priced)


def assign_at_quoted_prices(
    predictions: DataFrame, campaigns: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Assign customers to campaigns within budget, at each campaign's cheapest quote, if any."""
    priced = contact_costs(campaigns, quotes).withColumnRenamed("n_contacts", "n_seats")
    return allocate_capacity(
        predictions, priced.selectExpr("*", "cost_cents / 100 AS cost")
    )


def plan_contacts(
    predictions: DataFrame, campaigns: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Assign customers as in `assign_at_quoted_prices`, but return a row for every customer.

    `probabilities` is ordered alphabetically by channel. Unassigned customers have a null
    campaign, channel and cost, and an expected engagement of 0.
    """
    priced = contact_costs(campaigns, quotes).withColumnRenamed("n_contacts", "n_seats")
    assignments = allocate_capacity(
        predictions, priced.selectExpr("*", "cost_cents AS cost")
    )
    probabilities = f"{array_expr(PROBABILITY_COLUMNS.values())} AS probabilities"
    all_customers = predictions.selectExpr("customer_id", probabilities).join(
        assignments, "customer_id", "left"
    )
    return all_customers.selectExpr(
        "customer_id",
        "campaign_id",
        "channel",
        "cost AS cost_cents",
        "coalesce(expected_engagement, 0) AS expected_engagement",
        "probabilities",
    )


def allocate_capacity(predictions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Assign up to `n_seats` customers to each campaign at `cost` each, one row per assignment.

    `predictions` must include `customer_segment`. Within a pool, the customers most likely to
    engage go to the campaigns with the highest `performance_score`.
    """
    pool_key = ["audience", "channel"]
    capacity = materialize(_cumulative_capacity(campaigns), "seats")
    pools = add_row_numbers(
        aggregate(capacity, pool_key, "sum(n_seats) AS n_seats"), [], pool_key
    )
    pools = materialize(
        pools.selectExpr(*pool_key, "int(row_no - 1) AS pool", "n_seats"), "pools"
    )
    supply = np.array(
        [size for _, size in sorted(pools.select("pool", "n_seats").collect())]
    )

    candidates, prices = _clear_market(predictions, pools, supply)
    best_offers = candidates.selectExpr(
        "customer_id", f"inline(array({best_offer(prices)}))"
    )
    selected = best_offers.filter(f"pool != {NO_POOL}").selectExpr(
        "*", "-engagement AS negated"
    )
    ranked = add_row_numbers(
        materialize(selected, "takers"), ["pool"], ["negated", "customer_id"]
    )
    return _assign_by_row_number(
        ranked, join_lookup(capacity, pools.drop("n_seats"), pool_key, "campaign_id")
    ).selectExpr(
        "customer_id",
        "seat.campaign_id",
        "seat.channel",
        "engagement AS expected_engagement",
        "seat.cost",
        "seat.budget AS campaign_budget",
    )


def _cumulative_capacity(campaigns: DataFrame) -> DataFrame:
    """Return each campaign's capacity and `up_to`, the pool's running total in fill order."""
    funded = campaigns.filter(is_in("channel", CHANNELS)).selectExpr(
        "campaign_id",
        f"{CAMPAIGN_AUDIENCE} AS audience",
        "channel",
        "budget",
        "cost",
        "n_seats",
        "-coalesce(performance_score, 0) AS negated_rating",
    )
    funded = funded.filter("audience IS NOT NULL AND n_seats > 0")
    pools = OrderedGroups(
        funded, ["audience", "channel"], ["negated_rating", "campaign_id"]
    )
    return pools.scan(funded, earlier=before("sum", "n_seats")).selectExpr(
        *funded.drop("negated_rating").columns, "earlier + n_seats AS up_to"
    )


def _clear_market(
    predictions: DataFrame, pools: DataFrame, supply: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    """Return the candidate customers' `offers` and the market-clearing prices for all customers.

    Only customers whose probability meets the threshold of an eligible pool enter the search. If
    every price ends at least one probability step above its threshold, no excluded customer would
    choose a pool, even with jitter. Otherwise the thresholds are lowered and the search is repeated.
    The initial thresholds therefore affect only the runtime, never the result.
    """
    columns = "customer_id", "customer_segment", *PROBABILITY_COLUMNS.values()
    probabilities = materialize(predictions.select(*columns), "chances")
    thresholds = _first_bars(probabilities, pools, len(supply))
    while True:
        offers = _build_offers(
            _filter_eligible_customers(probabilities, pools, thresholds),
            pools,
            len(supply),
        )
        candidates = materialize(offers.repartition("customer_id"), "offers")
        with Market(candidates, len(supply)) as market:
            prices = find_clearing_prices(market.measure, supply)
        if np.all(prices >= thresholds + _PROBABILITY_STEP):
            return candidates, prices
        thresholds = np.minimum(thresholds, prices - 2 * _PROBABILITY_STEP)


def _first_bars(predictions: DataFrame, pools: DataFrame, n_pools: int) -> np.ndarray:
    """Estimate an initial probability threshold for each pool.

    The threshold admits twice as many audience members as the channel has capacity for. Channels
    with little capacity use the channel average, since other channels compete for the same members.
    """

    def build_capacity_expr(*partition_by: str) -> str:
        over_clause = (
            f"OVER (PARTITION BY {', '.join(partition_by)})"
            if partition_by
            else "OVER ()"
        )
        audience_capacity = f"sum(double(n_seats)) OVER (PARTITION BY {', '.join(['audience', *partition_by])})"
        shared_capacity = (
            f"sum(IF(audience = '{ALL_USERS_AUDIENCE}', n_seats, 0D)) {over_clause}"
        )
        return f"IF(audience = '{ALL_USERS_AUDIENCE}', sum(double(n_seats)) {over_clause}, {audience_capacity} + {shared_capacity})"

    target_count = f"2 * greatest({build_capacity_expr('channel')}, {build_capacity_expr()} / {len(CHANNELS)})"
    pool_targets = pools.selectExpr(
        "pool", "audience", _CHANNEL_NO, f"{target_count} AS n_wanted"
    )
    bins = array_expr(f"floor({probability} * {_LEVELS})" for probability in _CHANCES)
    binned = predictions.selectExpr("customer_segment", f"posexplode_outer({bins})")
    histogram = aggregate(binned, binned.columns, "count(*) AS n").selectExpr(
        f"explode(array({CUSTOMER_AUDIENCE}, '{ALL_USERS_AUDIENCE}')) AS audience",
        "pos AS channel_no",
        "col AS level",
        "n",
    )
    pool_key = ["audience", "channel_no"]
    running_total = f"sum(n) OVER (PARTITION BY {', '.join(pool_key)} ORDER BY level DESC) AS n_ahead"
    cumulative_counts = aggregate(
        histogram, [*pool_key, "level"], "sum(n) AS n"
    ).selectExpr("*", running_total)
    qualifying_bins = cumulative_counts.join(pool_targets, pool_key).filter(
        "n_ahead >= n_wanted"
    )
    thresholds = np.full(n_pools, -np.inf)
    for pool, bin_index in aggregate(qualifying_bins, ["pool"], "max(level)").collect():
        thresholds[pool] = bin_index / _LEVELS - 2 * _PROBABILITY_STEP
    return thresholds


def _filter_eligible_customers(
    predictions: DataFrame, pools: DataFrame, thresholds: np.ndarray
) -> DataFrame:
    """Return customers who meet the threshold of at least one pool they are eligible for."""
    if np.isinf(thresholds).all():
        return predictions
    pool_thresholds = pools.selectExpr(
        "audience", _CHANNEL_NO, f"{literal(thresholds.tolist())}[pool] AS bar"
    )
    channel_thresholds = array_expr(
        f"max(bar) FILTER (WHERE channel_no = {k})" for k in range(len(CHANNELS))
    )
    thresholds_by_audience = aggregate(
        pool_thresholds, ["audience"], f"{channel_thresholds} AS bars"
    )
    audience_exprs = f"{CUSTOMER_AUDIENCE} AS own", f"'{ALL_USERS_AUDIENCE}' AS common"
    customers = predictions.selectExpr("*", *audience_exprs)
    for audience in ("own", "common"):
        threshold_lookup = thresholds_by_audience.toDF(audience, f"{audience}_bars")
        customers = join_lookup(customers, threshold_lookup, [audience], "customer_id")
    conditions = (
        f"{probability} >= least(own_bars[{k}], common_bars[{k}])"
        for k, probability in enumerate(_CHANCES)
    )
    return customers.filter(" OR ".join(conditions)).select(*predictions.columns)


def _build_offers(predictions: DataFrame, pools: DataFrame, n_pools: int) -> DataFrame:
    """Build each customer's `offers`: their segment's pools, all-users pools, and no assignment.

    Random jitter on each `worth` lets prices break ties between otherwise equal customers. Any
    better assignment could be reached by moving at most one customer per pool, and their combined
    jitter is less than one probability step, so it never masks an improvement.
    """
    pools_by_audience = aggregate(
        pools, ["audience"], f"collect_list(struct(pool, {_CHANNEL_NO})) AS open"
    )
    customers = predictions.selectExpr(
        "customer_id",
        f"{CUSTOMER_AUDIENCE} AS own",
        f"'{ALL_USERS_AUDIENCE}' AS common",
        f"{array_expr(PROBABILITY_COLUMNS.values())} AS chances",
    )
    for audience in ("own", "common"):
        pool_lookup = pools_by_audience.toDF(audience, f"{audience}_pools")
        customers = join_lookup(customers, pool_lookup, [audience], "customer_id")
    max_jitter = literal(_PROBABILITY_STEP / (n_pools + 1))
    jitter = f"{random_fraction('customer_id, p.pool', 0)} * {max_jitter}"
    probability = "coalesce(chances[p.channel_no], 0)"
    offer = struct_expr(
        pool="p.pool", worth=f"{probability} + {jitter}", engagement=probability
    )
    no_pool_offer = struct_expr(pool=str(NO_POOL), worth="0D", engagement="0D")
    offers = f"transform(flatten(array_compact(array(own_pools, common_pools))), p -> {offer})"
    return customers.selectExpr(
        "customer_id", f"array_append({offers}, {no_pool_offer}) AS offers"
    )


def _assign_by_row_number(
    ranked_customers: DataFrame, capacity: DataFrame
) -> DataFrame:
    """Add `seat`: the first campaign in the customer's pool with `up_to` >= their `row_no`."""
    boundaries = capacity.selectExpr(
        "pool",
        "up_to AS row_no",
        "true AS is_end",
        "struct(up_to, campaign_id, channel, budget, cost) AS own",
    )
    customers = ranked_customers.selectExpr(
        "pool", "row_no", "false AS is_end", "customer_id", "engagement"
    )
    combined = materialize(
        customers.unionByName(boundaries, allowMissingColumns=True), "queue"
    )
    assigned = OrderedGroups(combined, ["pool"], ["row_no", "is_end"]).scan(
        combined, seat=after("min", "own")
    )
    return assigned.filter("NOT is_end AND seat IS NOT NULL")
