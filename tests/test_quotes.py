import pytest

from outreach.plans.revenue import campaign_contact_costs, vendor_price_comparison
from outreach.sources.schemas import CAMPAIGNS, CONTACT_QUOTES
from tests.support import index_by_key, write_raw


@pytest.fixture
def folder(tmp_path):
    budgets = [("tied", 7), ("unquoted", 50), ("unfunded", None), ("small", 1)]
    quotes = [
        (1, "tied", "dear", 14),
        (3, "tied", "dear", 7),
        (2, "tied", "keen", 7),
        (4, "unquoted", "keen", 0),
        (5, "unquoted", "keen", None),
        (6, "unfunded", "keen", 10),
        (7, "small", None, 30),
        (8, "SMALL", "lost", 1),
        (9, None, "lost", 1),
        (10, "small", "lost", -1),
    ]
    write_raw(tmp_path, CAMPAIGNS, "campaign_id budget", budgets)
    write_raw(
        tmp_path, CONTACT_QUOTES, "quote_id campaign_id vendor_name cost_cents", quotes
    )
    return str(tmp_path)


def test_affordable_contacts_use_cheapest_valid_quote_and_round_down(spark, folder):
    costs = index_by_key(campaign_contact_costs(spark, folder), "campaign_id")
    assert {campaign_id: row[3:] for campaign_id, row in costs.items()} == {
        "tied": (3, 7, 2, "keen", 100),
        "unquoted": (0, None, None, None, 0),
        "unfunded": (1, 10, 6, "keen", 0),
        "small": (1, 30, 7, None, 3),
    }


def test_vendor_prices_are_compared_to_cheapest_quote_per_campaign(spark, folder):
    vendors = index_by_key(vendor_price_comparison(spark, folder), "vendor_name")
    assert {vendor_name: row[1:] for vendor_name, row in vendors.items()} == {
        "dear": (2, 2, 0, 0, 0.5),
        "keen": (4, 2, 2, 100, 0.0),
        None: (1, 1, 1, 3, 0.0),
        "lost": (3, 0, 0, 0, None),
    }
