"""Order lines and customer value. Amounts of any size are summed and rounded as exact decimals."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.functions import decimals
from outreach.functions.numeric import is_finite
from outreach.functions.sql import literal
from outreach.operators.ordered import OrderedGroups, before

_LINE_TOTAL = decimals.round_decimal(
    decimals.multiply_exact("unit_price", "quantity"), 2
)


def price_order_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Number the items of each known order and compute line totals, rounded half-even to cents."""
    line_groups = OrderedGroups(items, ["order_id"], ["order_item_id"])
    headers_df = line_groups.spread(
        orders.select("order_id", "customer_id", "order_timestamp")
    )
    joined_df = line_groups.assign(items).join(headers_df, ["order_id", "slice_no"])
    return line_groups.scan_sliced(
        joined_df, items, earlier=before("sum", "1")
    ).selectExpr(
        "order_item_id",
        "order_id",
        "int(earlier + 1) AS item_no",
        "customer_id",
        "order_timestamp",
        "product_name",
        "quantity",
        f"{decimals.to_double(_LINE_TOTAL)} AS total_price",
    )


def reconcile_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compare booked value with the total of priced lines for every order ID in either table.

    `difference` is the booked value minus that total, rounded once to cents. `status` is the first
    match among `no_order`, `no_lines`, `unpriced` (the order or a line has no finite amount),
    `balanced`, `discounted` (the discount explains the difference), `over` and `under`. Lines are
    aggregated before the join, so even a very large order joins to its header as a single row.
    """
    lines_df = items.selectExpr(
        "order_id",
        f"{_LINE_TOTAL} AS total",
        "1L AS n_lines",
        f"IF(quantity IS NOT NULL AND {is_finite('unit_price')}, 0L, 1L) AS n_unpriced",
    )
    totals_df = decimals.sum_exact_by_group(
        lines_df, ["order_id"], "total", n_lines="sum", n_unpriced="sum"
    )
    joined_df = orders.selectExpr("*", "true AS is_booked").join(
        totals_df, "order_id", "full"
    )
    difference_expr = decimals.plus(
        decimals.from_double("order_value"), decimals.negated("total")
    )
    residual_expr = decimals.plus("gap", decimals.from_double("discount_amount"))
    compared_df = joined_df.selectExpr("*", f"{difference_expr} AS gap").selectExpr(
        "*", f"{_round_to_cents('gap')} AS difference"
    )
    return compared_df.selectExpr(
        "order_id",
        "customer_id",
        "coalesce(n_lines, 0) AS n_lines",
        "coalesce(n_unpriced, 0) AS n_unpriced",
        f"IF({is_finite('order_value')}, order_value, NULL) AS booked_value",
        f"{decimals.to_double('total')} AS lines_total",
        "difference",
        f"""CASE WHEN is_booked IS NULL THEN 'no_order'
                 WHEN n_lines IS NULL THEN 'no_lines'
                 WHEN n_unpriced > 0 OR difference IS NULL THEN 'unpriced'
                 WHEN difference = 0 THEN 'balanced'
                 WHEN {_round_to_cents(residual_expr)} = 0 THEN 'discounted'
                 WHEN difference > 0 THEN 'over' ELSE 'under' END AS status""",
    )


def value_as_of(customers: DataFrame, orders: DataFrame, as_of: date) -> DataFrame:
    """Recompute each customer's value fields from orders placed on or before `as_of`."""
    orders_to_date_df = orders.filter(
        f"order_timestamp <= {literal(datetime.combine(as_of, time.max))}"
    )
    purchases_df = orders_to_date_df.selectExpr(
        "customer_id",
        f"{decimals.from_double('order_value')} AS total_revenue",
        "1L AS total_orders",
        "order_timestamp AS last_purchase_date",
    )
    totals_df = decimals.sum_exact_by_group(
        purchases_df,
        ["customer_id"],
        "total_revenue",
        total_orders="sum",
        last_purchase_date="max",
    )
    acquisitions_df = customers.select("customer_id", "acquisition_date")
    return _derive_value_fields(acquisitions_df.join(totals_df, "customer_id", "left"))


def repair_value_fields(customers: DataFrame) -> DataFrame:
    """Keep the CRM totals, recompute the stale average and correct invalid purchase dates."""
    revenue = F.expr(decimals.from_double("total_revenue"))
    return _derive_value_fields(customers.withColumn("total_revenue", revenue))


def _round_to_cents(decimal_expr: str) -> str:
    return decimals.to_double(decimals.round_decimal(decimal_expr, 2))


def _derive_value_fields(totals_df: DataFrame) -> DataFrame:
    """Derive value fields, moving a last purchase that predates acquisition to one day after it."""
    average_expr = decimals.to_double(
        decimals.divide_rounded("total_revenue", "total_orders", 2)
    )
    return totals_df.selectExpr(
        "customer_id",
        "coalesce(total_orders, 0) AS total_orders",
        f"coalesce({decimals.to_double('total_revenue')}, 0) AS total_revenue",
        f"coalesce(IF(total_orders > 0, {average_expr}, 0), 0) AS avg_order_value",
        """IF(last_purchase_date < acquisition_date, acquisition_date + INTERVAL 24 HOURS,
              last_purchase_date) AS last_purchase_date""",
        "coalesce(last_purchase_date < acquisition_date, false) AS date_moved",
    )
