"""Explicit schemas for the raw tables. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from outreach.vocabulary import CHANNELS, CONTENT_TYPES, EMAIL_EVENT_TYPES, PLATFORMS


@dataclass(frozen=True)
class Table:
    """A table's name and column types. The first column is the ID column."""

    name: str
    columns: Mapping[str, str]

    @property
    def id_column(self) -> str:
        return next(iter(self.columns))

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


@dataclass(frozen=True)
class EventLog(Table):
    """A table of customer events. Rows with the same ID are exact duplicates."""

    time_column: str
    category_column: str
    categories: tuple[str, ...]


CUSTOMERS = Table(
    "customers",
    {
        "customer_id": "string",
        "age": "bigint",
        "gender": "string",
        "city": "string",
        "customer_segment": "string",
        "acquisition_channel": "string",
        "acquisition_date": "timestamp_ntz",
        "last_purchase_date": "timestamp_ntz",
        "total_revenue": "double",
        "total_orders": "bigint",
        "avg_order_value": "double",
        "customer_status": "string",
        "lifetime_value": "double",
    },
)

TOUCHPOINTS = EventLog(
    "marketing_touchpoints",
    {
        "touchpoint_id": "string",
        "customer_id": "string",
        "touchpoint_timestamp": "timestamp_ntz",
        "channel": "string",
        "touchpoint_type": "string",
        "campaign_id": "string",
        "revenue_attributed": "double",
        "received_at": "timestamp_ntz",
    },
    time_column="touchpoint_timestamp",
    category_column="channel",
    categories=CHANNELS,
)

SESSIONS = EventLog(
    "web_sessions",
    {
        "session_id": "string",
        "customer_id": "string",
        "session_start_timestamp": "timestamp_ntz",
        "channel": "string",
        "device_type": "string",
        "page_views": "bigint",
        "session_duration_seconds": "bigint",
        "engagement_score": "double",
        "bounce_rate": "double",
        "received_at": "timestamp_ntz",
    },
    time_column="session_start_timestamp",
    category_column="channel",
    categories=CHANNELS,
)

EMAILS = EventLog(
    "email_engagement",
    {
        "email_event_id": "string",
        "campaign_id": "string",
        "customer_id": "string",
        "event_timestamp": "timestamp_ntz",
        "event_type": "string",
        "open_count": "bigint",
        "click_count": "bigint",
        "time_to_open_minutes": "double",
    },
    time_column="event_timestamp",
    category_column="event_type",
    categories=EMAIL_EVENT_TYPES,
)

SOCIAL = EventLog(
    "social_media_engagement",
    {
        "social_engagement_id": "string",
        "customer_id": "string",
        "platform": "string",
        "engagement_timestamp": "timestamp_ntz",
        "engagement_type": "string",
        "sentiment_score": "double",
    },
    time_column="engagement_timestamp",
    category_column="platform",
    categories=PLATFORMS,
)

CONTENT = EventLog(
    "content_engagement",
    {
        "engagement_id": "string",
        "customer_id": "string",
        "engagement_timestamp": "timestamp_ntz",
        "content_type": "string",
        "engagement_type": "string",
        "time_spent_seconds": "bigint",
        "completion_percentage": "double",
    },
    time_column="engagement_timestamp",
    category_column="content_type",
    categories=CONTENT_TYPES,
)

CAMPAIGNS = Table(
    "campaigns_meta",
    {
        "campaign_id": "string",
        "campaign_name": "string",
        "campaign_type": "string",
        "channel": "string",
        "target_audience": "string",
        "budget": "bigint",
        "start_date": "timestamp_ntz",
        "end_date": "timestamp_ntz",
        "performance_score": "double",
    },
)

CONTACT_QUOTES = Table(
    "contact_quotes",
    {
        "quote_id": "bigint",
        "campaign_id": "string",
        "vendor_name": "string",
        "cost_cents": "bigint",
    },
)

ORDERS = Table(
    "customer_orders",
    {
        "order_id": "string",
        "customer_id": "string",
        "order_timestamp": "timestamp_ntz",
        "payment_method": "string",
        "order_value": "double",
        "discount_amount": "double",
    },
)

ORDER_ITEMS = Table(
    "order_items",
    {
        "order_item_id": "string",
        "order_id": "string",
        "product_name": "string",
        "quantity": "bigint",
        "unit_price": "double",
    },
)

TOUCHPOINT_LINES = Table(
    "touchpoint_csv_lines",
    {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "raw_line": "string",
    },
)

EVENT_LOGS = (TOUCHPOINTS, SESSIONS, EMAILS, SOCIAL, CONTENT)
EXPORTED_TABLES = (CUSTOMERS, *EVENT_LOGS, CAMPAIGNS, ORDERS, ORDER_ITEMS)

# Table and column aliases used in CSV exports.
CSV_FILE_NAMES = {"web_sessions": "sessions", "customer_orders": "orders"}
CSV_COLUMN_NAMES = {"timestamp": "touchpoint_timestamp", "location": "city"}
