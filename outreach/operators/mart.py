"""Customer data mart: one row per customer with features, label, and rule and model predictions."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame

from outreach.functions.sql import is_in
from outreach.vocabulary import CHANNELS, column_key


def _sum_over_channels(template: str) -> str:
    return " + ".join(template.format(column_key(channel)) for channel in CHANNELS)


# Columns that the overview selects from each source table.
_COLUMNS_BY_TABLE = {
    "features": (
        "customer_segment",
        "lifetime_value",
        f"{_sum_over_channels('tp_{}_count')} AS n_touchpoints",
        f"{_sum_over_channels('sess_{}_count')} AS n_sessions",
    ),
    "rule_predictions": ("rank_1 AS rule_channel", "confidence AS rule_confidence"),
    "model_predictions": ("rank_1 AS model_channel", "confidence AS model_confidence"),
    "labels": ("label_channel", "low_confidence"),
}
_OUTCOME = """CASE WHEN coalesce(rule_channel, model_channel) IS NULL THEN 'unscored'
                   WHEN label_channel IS NULL THEN 'unlabelled'
                   WHEN rule_channel = label_channel AND model_channel = label_channel THEN 'both'
                   WHEN rule_channel = label_channel THEN 'rule_only'
                   WHEN model_channel = label_channel THEN 'model_only'
                   ELSE 'neither' END AS outcome"""


def customer_overview(
    tables: Mapping[str, DataFrame], customer_ids: Collection[str] | None = None
) -> DataFrame:
    """Return one row per customer in any of the four `tables`, optionally only `customer_ids`.

    `outcome` indicates which top-ranked predictions match the label. A full outer join would lose
    the tables' shared bucketing, so each table is instead anti-joined to the preceding tables and
    left-joined to the following ones, and the results are unioned.
    """
    customer_filter = "customer_id IS NOT NULL"
    if customer_ids is not None:
        customer_filter = is_in("customer_id", customer_ids)
    source_dfs = [
        tables[name]
        .filter(customer_filter)
        .selectExpr("customer_id", *_COLUMNS_BY_TABLE[name])
        for name in _COLUMNS_BY_TABLE
    ]

    def build_union_branch(index: int) -> DataFrame:
        df = source_dfs[index]
        for join_type, other_dfs in (
            ("left_anti", source_dfs[:index]),
            ("left", source_dfs[index + 1 :]),
        ):
            for other_df in other_dfs:
                df = df.join(other_df.hint("merge"), "customer_id", join_type)
        return df

    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(
        union_by_name, map(build_union_branch, range(len(source_dfs)))
    ).selectExpr("*", _OUTCOME)
