"""Market-clearing prices for assigning customers to pools with limited capacity.

Each customer picks the pool with the highest surplus (value minus price), or none. If no pool
exceeds its capacity and only zero-priced pools have spare capacity, the assignment is optimal.

Each iteration evaluates customer `demand`, and only one price per pool is kept between iterations.
Choices are smoothed at first, so that demand is differentiable and Newton's method can balance it.
The smoothing ("blur") is then reduced until the unsmoothed ("sharp") choices clear the market.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from outreach.functions.sql import let, literal
from outreach.operators.demand import Demand

_FIRST_BLUR = 0.05
_LAST_BLUR = 1e-14
_SHARPENING = 5
# Initial and minimum trust radius: the largest price change per step, in units of the smoothing.
_FIRST_REACH, _LAST_REACH = 4.0, 1e-3


class PriceConvergenceError(ArithmeticError):
    """Raised when no market-clearing prices are found, so no assignment is provably optimal."""


def best_offer(prices: np.ndarray) -> str:
    """Build SQL that picks the highest-surplus entry of `offers` (`pool` and `worth` structs)."""
    price_expr = f"coalesce(get({literal(prices.tolist())}, offer.pool), 0)"
    surplus_expr = f"transform(offers, offer -> offer.worth - {price_expr})"
    return let(
        "gains", surplus_expr, "offers[array_position(gains, array_max(gains)) - 1]"
    )


def find_clearing_prices(
    compute_demand: Callable[[np.ndarray, float], Demand], capacities: np.ndarray
) -> np.ndarray:
    """Find market-clearing prices, evaluating demand with `compute_demand(prices, smoothing)`."""
    prices = np.zeros(len(capacities))
    prev_prices = None
    smoothing = _FIRST_BLUR
    while True:
        prices, demand = _solve_smoothed_prices(
            compute_demand, capacities, prices, smoothing
        )
        if _is_market_cleared(demand, capacities, prices):
            return prices
        if smoothing < _LAST_BLUR:
            imbalance = np.abs(demand.sharp - capacities)[
                (prices > 0) | (demand.sharp > capacities)
            ].sum()
            raise PriceConvergenceError(
                f"{imbalance:.0f} customers are too alike to be priced apart"
            )
        # Prices approach their limit in proportion to the smoothing, so extrapolate a warm start.
        trend = 0 if prev_prices is None else (prices - prev_prices) / _SHARPENING
        prices, prev_prices, smoothing = (
            (prices + trend).clip(0),
            prices,
            smoothing / _SHARPENING,
        )


def _is_market_cleared(
    demand: Demand, capacities: np.ndarray, prices: np.ndarray
) -> bool:
    return bool(
        np.all(
            np.where(prices > 0, demand.sharp == capacities, demand.sharp <= capacities)
        )
    )


def _solve_smoothed_prices(
    compute_demand: Callable[[np.ndarray, float], Demand],
    capacities: np.ndarray,
    prices: np.ndarray,
    smoothing: float,
) -> tuple[np.ndarray, Demand]:
    """Take damped Newton steps until smoothed demand matches capacity wherever price is above 0."""
    demand = compute_demand(prices, smoothing)
    trust_radius = _FIRST_REACH
    while (
        not _is_market_cleared(demand, capacities, prices)
        and trust_radius > _LAST_REACH
    ):
        excess = demand.blurred - capacities
        active_mask = (prices > 0) | (excess > 0)
        if _has_converged(demand, active_mask, excess):
            break
        step = _newton_step(
            demand,
            active_mask,
            excess,
            damping=np.abs(excess[active_mask]).max() / trust_radius,
        )
        trial_prices = (prices + smoothing * step).clip(0)
        trial_demand = compute_demand(trial_prices, smoothing)
        # Reject a step that overshoots by more than it corrects.
        if (excess + trial_demand.blurred - capacities) @ (trial_prices - prices) > 0:
            prices = trial_prices
            demand = trial_demand
            trust_radius = trust_radius * 2
        else:
            trust_radius = (
                min(trust_radius, np.abs(trial_prices - prices).max() / smoothing) / 2
            )
    return prices, demand


def _newton_step(
    demand: Demand, active_mask: np.ndarray, excess: np.ndarray, damping: float
) -> np.ndarray:
    """Solve for the step in active prices that removes `excess`, using conjugate gradients."""
    preconditioner = demand.own_slopes() + damping
    step = np.zeros(len(excess))
    residual = excess * active_mask
    direction = residual / preconditioner
    norm_sq = initial_norm_sq = residual @ direction
    for _ in range(10 * len(excess)):
        if norm_sq <= 1e-24 * initial_norm_sq:
            break
        matvec = (demand.lost_by(direction) + damping * direction) * active_mask
        step_size = norm_sq / (direction @ matvec)
        step = step + step_size * direction
        residual = residual - step_size * matvec
        norm_sq, prev_norm_sq = residual @ (residual / preconditioner), norm_sq
        direction = residual / preconditioner + norm_sq / prev_norm_sq * direction
    return step


def _has_converged(demand: Demand, active_mask: np.ndarray, excess: np.ndarray) -> bool:
    """Check that excess demand is small and no price would move by half the smoothing or more."""
    within_tolerance = np.all(
        np.abs(excess * active_mask) < 0.05 * (1 + demand.own_slopes())
    )
    return bool(
        within_tolerance
        and np.all(np.abs(_newton_step(demand, active_mask, excess, 0.1)) < 0.5)
    )
