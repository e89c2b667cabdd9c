"""Vendor quotes for the cost per contact, and the number of contacts each campaign can afford.

A quote is valid if its price is positive and its `campaign_id` exactly matches a known campaign.
Prices are in cents (hundredths of the budget's currency unit).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from outreach.functions.sql import aggregate
from outreach.operators.joins import join_salted


def contact_costs(campaigns: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return every campaign with its cheapest quote and the `n_contacts` that its budget covers.

    Ties are broken by lowest `quote_id`. Campaigns without a valid quote or budget get 0 contacts.
    """
    cheapest_df = aggregate(
        quotes.filter("cost_cents > 0"),
        ["campaign_id"],
        "count(*) AS n_quotes",
        "min(struct(cost_cents, quote_id, vendor_name)) AS best",
    )
    return campaigns.join(cheapest_df, "campaign_id", "left").selectExpr(
        *campaigns.columns,
        "coalesce(n_quotes, 0) AS n_quotes",
        "best.*",
        "greatest(CAST(budget AS DECIMAL(19, 0)) * 100 DIV best.cost_cents, 0) AS n_contacts",
    )


def compare_vendors(campaigns: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return each vendor's campaigns won and mean premium over the cheapest quote per campaign.

    Quotes with a null vendor form one group. The premium is null for vendors with no valid quote.
    """
    winning_quotes_df = contact_costs(campaigns, quotes).selectExpr(
        "campaign_id", "quote_id AS winner", "cost_cents AS lowest", "n_contacts"
    )
    premium_expr = "IF(cost_cents > 0, cost_cents / lowest - 1, NULL)"
    return aggregate(
        join_salted(quotes, winning_quotes_df, ["campaign_id"], "quote_id", "left"),
        ["vendor_name"],
        "count(*) AS n_quotes",
        f"count({premium_expr}) AS n_usable",
        "count_if(quote_id = winner) AS n_won",
        "sum(IF(quote_id = winner, n_contacts, 0)) AS n_contacts_won",
        f"avg({premium_expr}) AS mean_premium",
    )
