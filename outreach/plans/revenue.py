"""Revenue analysis jobs for orders, campaigns and customer journeys."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from outreach.operators import campaigns, journeys, orders, quotes
from outreach.periods import TRAIN
from outreach.plans.labels import read_contacts
from outreach.sources.schemas import (
    CAMPAIGNS,
    CONTACT_QUOTES,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    SESSIONS,
    TOUCHPOINTS,
)
from outreach.sources.tables import RawTables


def order_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each order into numbered line items and compute each line's total price."""
    tables = RawTables(spark, data_dir)
    return orders.price_order_lines(tables.read(ORDERS), tables.read(ORDER_ITEMS))


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's booked value with its exact line item total and classify mismatches."""
    tables = RawTables(spark, data_dir)
    return orders.reconcile_orders(tables.read(ORDERS), tables.read(ORDER_ITEMS))


def customer_value_as_of(
    spark: SparkSession, data_dir: str, as_of: date = TRAIN.features.last_day
) -> DataFrame:
    """Compute point-in-time customer value from the order log, so later purchases cannot leak in."""
    tables = RawTables(spark, data_dir)
    return orders.value_as_of(tables.read(CUSTOMERS), tables.read(ORDERS), as_of)


def customer_value_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the CRM's average order value and fix purchase dates that precede acquisition."""
    return orders.repair_value_fields(RawTables(spark, data_dir).read(CUSTOMERS))


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's reach, clicks and attributed revenue relative to its budget."""
    tables = RawTables(spark, data_dir)
    return campaigns.compute_campaign_performance(
        tables.read(CAMPAIGNS), tables.read(TOUCHPOINTS)
    )


def campaign_contact_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each campaign's cheapest vendor and how many contacts its budget covers at that price."""
    tables = RawTables(spark, data_dir)
    budgets = tables.read(CAMPAIGNS).select("campaign_id", "channel", "budget")
    return quotes.contact_costs(budgets, tables.read(CONTACT_QUOTES))


def vendor_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each vendor is cheapest and its mean premium over the lowest quote."""
    tables = RawTables(spark, data_dir)
    return quotes.compare_vendors(tables.read(CAMPAIGNS), tables.read(CONTACT_QUOTES))


def session_channel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count channel transitions between a customer's consecutive sessions, with the mean time gap."""
    return journeys.channel_transitions(RawTables(spark, data_dir).read(SESSIONS))


def multi_touch_attribution(
    spark: SparkSession,
    data_dir: str,
    lookback_hours: int = journeys.DEFAULT_LOOKBACK_HOURS,
) -> DataFrame:
    """Attribute order revenue to preceding channels using first-touch, last-touch and linear models."""
    tables = RawTables(spark, data_dir)
    return journeys.attribute_revenue(
        tables.read(ORDERS), read_contacts(tables), lookback_hours
    )


def journey_removal_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's removal effect: the conversions journeys would lose without it."""
    return journeys.removal_effects(RawTables(spark, data_dir).read(TOUCHPOINTS))
