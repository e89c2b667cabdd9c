"""Tests that monetary calculations match Python's exact Decimal arithmetic at any magnitude."""

import random
from decimal import ROUND_HALF_EVEN, Decimal, localcontext
from math import inf, isfinite, nan

import pytest

from outreach.plans import revenue
from outreach.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS
from tests.support import write_raw

MAX_INT64 = 2**63 - 1
EDGE_CASE_AMOUNTS = [
    0.0,
    -0.0,
    0.004,
    0.005,
    0.015,
    -0.025,
    0.075,
    9.995,
    999999999.995,
    1e-300,
    2e23,
    1e23,
]
EDGE_CASE_AMOUNTS += [
    99999999999999.99,
    1e14,
    100000000000000.02,
    2.82879384806159e17,
    1.7e308,
    0.1 + 0.2,
]


@pytest.fixture(autouse=True)
def unlimited_digits():
    with localcontext(prec=2000):
        yield


@pytest.fixture(params=["true", "false"])
def session(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.unset("spark.sql.ansi.enabled")


def make_random_amount(rng):
    half_cents = float(f"{rng.randrange(10 ** rng.randint(1, 14))}5e-3")
    any_magnitude = float(f"{rng.randrange(10**15)}e{rng.randint(-40, 40)}")
    full_precision = rng.uniform(0, 10 ** rng.randint(0, 15))
    return rng.choice([1, -1]) * rng.choice(
        [half_cents, any_magnitude, full_precision, rng.choice(EDGE_CASE_AMOUNTS)]
    )


def round_to_cents(amount):
    return float(amount.quantize(Decimal("0.01"), ROUND_HALF_EVEN))


def test_line_totals(session, tmp_path):
    rng = random.Random(0)
    quantities = [
        0,
        1,
        -1,
        3,
        10**10 - 1,
        10**10,
        10**10 + 1,
        MAX_INT64,
        -MAX_INT64 - 1,
    ]
    lines = [
        (n, price)
        for n in quantities
        for price in EDGE_CASE_AMOUNTS + [make_random_amount(rng) for _ in range(300)]
    ]
    invalid_lines = [(None, 1.0), (1, None), (1, nan), (0, inf), (2, -inf)]
    write_raw(tmp_path, ORDERS, "order_id", [("o",)])
    rows = [("o", *line) for line in lines + invalid_lines]
    write_raw(tmp_path, ORDER_ITEMS, "order_id quantity unit_price", rows)
    actual = sorted(revenue.order_line_totals(session, str(tmp_path)).collect())
    expected = [round_to_cents(n * Decimal(repr(price))) for n, price in lines] + [
        None
    ] * len(invalid_lines)
    assert [line.total_price for line in actual] == expected
    assert expected[lines.index((10**10 + 1, 0.075))] == 750000000.08


def test_order_reconciliation(session, tmp_path):
    rng = random.Random(3)
    quantities = [0, 1, -1, 7, 10**10 + 1, MAX_INT64, -MAX_INT64 - 1]
    baskets = [
        (
            make_random_amount(rng),
            [
                (rng.choice(quantities), make_random_amount(rng))
                for _ in range(rng.randint(1, 6))
            ],
        )
        for _ in range(400)
    ]
    baskets += [
        (0.03, [(MAX_INT64, 1e280), (1, 0.01), (-MAX_INT64, 1e280)]),
        (1e14, [(1, 0.01)] * 900),
    ]
    orders = [(f"o{k:04d}", value) for k, (value, _) in enumerate(baskets)]
    items = [
        (f"o{k:04d}", *line) for k, (_, lines) in enumerate(baskets) for line in lines
    ]
    write_raw(tmp_path, ORDERS, "order_id order_value", orders)
    write_raw(tmp_path, ORDER_ITEMS, "order_id quantity unit_price", items)
    actual = sorted(revenue.order_reconciliation(session, str(tmp_path)).collect())
    for row, (value, lines) in zip(actual, baskets, strict=True):
        prices = (n * Decimal(repr(price)) for n, price in lines)
        total = sum(
            price.quantize(Decimal("0.01"), ROUND_HALF_EVEN) for price in prices
        )
        expected = (
            len(lines),
            float(total),
            round_to_cents(Decimal(repr(value)) - total),
        )
        assert (row.n_lines, row.lines_total, row.difference) == expected, lines
    assert actual[-2].difference == 0.02


def test_customer_totals_and_averages(session, tmp_path):
    rng = random.Random(1)
    customer_orders = [
        [make_random_amount(rng) for _ in range(rng.randint(1, 9))] for _ in range(400)
    ]
    customer_orders += [
        [1e14, 0.01, -1e14],
        [1e300, -0.03, -1e300, nan],
        [-1e9, 1e-9],
        [0.01, 1e-200],
    ]
    customer_orders += [
        [0.01, 0.0],
        [99999999999999.99] * 700,
        [1.7e308] * 2,
        [5.5, -5.5],
        [None, inf],
        [],
    ]
    write_raw(tmp_path, CUSTOMERS, "age", [(30,)] * len(customer_orders))
    orders = [
        (f"id_{k:04d}", "2023-06-01", v)
        for k, amounts in enumerate(customer_orders)
        for v in amounts
    ]
    write_raw(tmp_path, ORDERS, "customer_id order_timestamp order_value", orders)
    actual = sorted(revenue.customer_value_as_of(session, str(tmp_path)).collect())
    for row, amounts in zip(actual, customer_orders, strict=True):
        total = sum(
            (Decimal(repr(v)) for v in amounts if v and isfinite(v)), Decimal(0)
        )
        assert row[1:4] == (
            len(amounts),
            float(total),
            round_to_cents(total / max(len(amounts), 1)),
        ), amounts


def test_average_order_value_for_any_order_count(session, tmp_path):
    rng = random.Random(2)
    counts = [1, 2, 3, 8, 10**9, 10**10 + 1, MAX_INT64]
    valid_rows = [
        (n, total)
        for n in counts
        for total in EDGE_CASE_AMOUNTS + [make_random_amount(rng) for _ in range(100)]
    ]
    invalid_rows = [(0, 5.0), (-1, 5.0), (None, 5.0), (2, None), (2, inf)]
    write_raw(
        tmp_path, CUSTOMERS, "total_orders total_revenue", valid_rows + invalid_rows
    )
    actual = sorted(revenue.customer_value_fields(session, str(tmp_path)).collect())
    expected = [round_to_cents(Decimal(repr(total)) / n) for n, total in valid_rows] + [
        0
    ] * len(invalid_rows)
    assert [row.avg_order_value for row in actual] == expected
    assert [row.total_revenue for row in actual[: len(valid_rows)]] == [
        total for _, total in valid_rows
    ]
