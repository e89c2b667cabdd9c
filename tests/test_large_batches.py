"""Tests for looking up stored rows when a batch has too many keys to broadcast."""

from outreach.operators.joins import MAX_LOOKUP_BYTES_SETTING
from outreach.sources.buckets import sort_by_key_bucket, lookup_by_keys
from outreach.sources.storage import materialize
from tests.support import physical_plan


def test_superset_lookup_avoids_shuffle(spark):
    totals_df = spark.range(9_000).selectExpr(
        "string(id) AS customer_id", "id AS total"
    )
    stored_df = materialize(sort_by_key_bucket(totals_df, "customer_id"), "totals")
    keys_df = totals_df.filter("total < 50")
    expected = set(keys_df.collect())
    assert (
        set(lookup_by_keys(stored_df, keys_df, "customer_id", only=False).collect())
        == expected
    )

    spark.conf.set(MAX_LOOKUP_BYTES_SETTING, "0")
    try:
        exact_df, superset_df = (
            lookup_by_keys(stored_df, keys_df, "customer_id", exact)
            for exact in (True, False)
        )
    finally:
        spark.conf.unset(MAX_LOOKUP_BYTES_SETTING)
    assert "Exchange" not in physical_plan(superset_df)
    assert (
        set(exact_df.collect()) == expected <= set(superset_df.collect())
        and superset_df.count() < 500
    )
