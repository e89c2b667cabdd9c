from datetime import datetime
from math import inf

import pytest

from outreach.plans import revenue
from outreach.sources.schemas import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    SESSIONS,
    TOUCHPOINTS,
)
from tests.support import index_by_key, write_raw


def test_large_order_lines_are_numbered_and_priced_in_decimal(
    spark, small_slices, tmp_path
):
    write_raw(tmp_path, ORDERS, "order_id", [("big",), ("small",), ("empty",)])
    priced_items = [
        ("small", 1, 2.675),
        ("small", -1, 0.125),
        ("small", 2, inf),
        ("orphan", 1, 1.0),
    ]
    write_raw(
        tmp_path,
        ORDER_ITEMS,
        "order_id quantity unit_price",
        priced_items + [("big",)] * 300,
    )
    lines = sorted(revenue.order_line_totals(spark, str(tmp_path)).collect())
    assert [line.total_price for line in lines[:3]] == [2.68, -0.12, None]
    assert [line.item_no for line in lines] == [1, 2, 3, *range(1, 301)]


def test_reconciliation_assigns_first_matching_status(spark, tmp_path):
    orders = [("a", 0.3, 0.1), ("b", 8.0, 2.0), ("c", 10.01, None), ("d", 7.0, 2.0)]
    orders += [("e", 10.0), ("f", inf), ("g", 4.0), ("i", 1.0)]
    items = [
        ("a", 1, 0.1),
        ("a", 1, 0.2),
        *((order_id, 4, 2.5) for order_id in "bcdefh"),
    ]
    items += [("e", None, 1.0), ("i", 1, inf)]
    write_raw(tmp_path, ORDERS, "order_id order_value discount_amount", orders)
    write_raw(tmp_path, ORDER_ITEMS, "order_id quantity unit_price", items)
    reconciled_df = revenue.order_reconciliation(spark, str(tmp_path)).drop(
        "customer_id"
    )
    assert sorted(reconciled_df.collect()) == [
        ("a", 2, 0, 0.3, 0.3, 0, "balanced"),
        ("b", 1, 0, 8, 10, -2, "discounted"),
        ("c", 1, 0, 10.01, 10, 0.01, "over"),
        ("d", 1, 0, 7, 10, -3, "under"),
        ("e", 2, 1, 10, 10, 0, "unpriced"),
        ("f", 1, 0, None, 10, None, "unpriced"),
        ("g", 0, 0, 4, None, None, "no_lines"),
        ("h", 1, 0, None, 10, None, "no_order"),
        ("i", 1, 1, 1, None, None, "unpriced"),
    ]


def test_customer_value_excludes_future_orders_and_shifts_pre_acquisition_orders(
    spark, tmp_path
):
    write_raw(
        tmp_path,
        CUSTOMERS,
        "customer_id acquisition_date",
        [("a", "2023-11-05"), ("b",)],
    )
    orders = [
        ("a", "2023-06-01", 0.25),
        ("a", "2023-07-01", inf),
        ("a", "2023-11-01", 9.0),
    ]
    write_raw(tmp_path, ORDERS, "customer_id order_timestamp order_value", orders)
    assert sorted(revenue.customer_value_as_of(spark, str(tmp_path)).collect()) == [
        ("a", 2, 0.25, 0.12, datetime(2023, 11, 6), True),
        ("b", 0, 0, 0, None, False),
    ]


def test_attribution_lookback_bounds_are_inclusive(spark, tmp_path):
    orders = [
        ("a", "2023-12-01", 90.0),
        (None, "2023-12-01", 5.0),
        ("a", "2023-01-01", -1.0),
    ]
    write_raw(tmp_path, ORDERS, "customer_id order_timestamp order_value", orders)
    touchpoints = [
        ("early", "a", "2023-10-31 23:59:59.5", "Instagram"),
        *[("copied", "a", "2023-11-01", "YouTube")] * 2,
        ("last", "a", "2023-12-01", "Email"),
    ]
    columns = "touchpoint_id customer_id touchpoint_timestamp channel"
    write_raw(tmp_path, TOUCHPOINTS, columns, touchpoints)
    session = ("a", "2023-12-01", "Direct")
    write_raw(
        tmp_path, SESSIONS, "customer_id session_start_timestamp channel", [session]
    )
    credits = revenue.multi_touch_attribution(spark, str(tmp_path)).collect()
    assert {row[0]: row[1:] for row in credits if any(row[1:])} == {
        "YouTube": (90, 0, 30),
        "Email": (0, 0, 30),
        "Direct": (0, 90, 30),
        "Unattributed": (4, 4, 4),
    }


def test_removal_effects_match_hand_computed_markov_chain(spark, tmp_path):
    journeys = [
        ("a", "2023-06-01", "Email", "click"),
        ("a", "2023-06-02", "Direct", "form_submit"),
        ("a", "2023-06-03", "YouTube", "form_submit"),
        ("b", "2023-06-01", "Email", None),
        ("c", "2023-06-01", "Direct", "click"),
    ]
    columns = "customer_id touchpoint_timestamp channel touchpoint_type"
    write_raw(tmp_path, TOUCHPOINTS, columns, journeys)
    effects = index_by_key(
        revenue.journey_removal_attribution(spark, str(tmp_path)), "channel"
    )
    assert effects["Email"][1:] == pytest.approx((1 / 3, 1 / 6, 1 / 2, 1 / 3))
    assert effects["Direct"][1:] == pytest.approx((1 / 3, 0, 1, 2 / 3))
    assert effects["YouTube"].removal_effect == 0
