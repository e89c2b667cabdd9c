"""Replay historical contacts as if customers had been reached only on their top-k channels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from outreach.functions.numeric import finite_or_zero
from outreach.functions.sql import aggregate, array_expr, is_in, struct_expr
from outreach.periods import DateWindow
from outreach.vocabulary import CHANNELS


def replay_contacts(
    touchpoints: DataFrame, window: DateWindow, policies: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each policy's kept and saved contacts, clicks and revenue for every cutoff `k`.

    A policy has a `ranking` of all channels per `customer_id`, and keeps a contact if its channel
    is in the top k. Contacts are the touchpoints in `window` for ranked customers on known
    channels. Contacts are deduplicated, and non-finite revenue counts as 0.
    """
    in_window = touchpoints.filter(window.holds("touchpoint_timestamp"))
    contacts = in_window.filter(
        f"customer_id IS NOT NULL AND {is_in('channel', CHANNELS)}"
    ).selectExpr(
        "touchpoint_id",
        "customer_id",
        "channel",
        "touchpoint_type <=> 'click' AS is_click",
        f"{finite_or_zero('revenue_attributed')} AS revenue",
    )
    # Pre-aggregate to one row per customer and channel so busy accounts do not skew the join.
    agg_exprs = (
        "count(*) AS contacts",
        "count_if(is_click) AS clicks",
        "sum(revenue) AS revenue",
    )
    totals = aggregate(contacts.distinct(), ["customer_id", "channel"], *agg_exprs)
    for name, policy in policies.items():
        ranked = totals.join(
            policy.select("customer_id", "ranking").hint("merge"), "customer_id"
        )
        totals = ranked.selectExpr(
            *totals.columns, f"array_position(ranking, channel) AS {name}"
        )

    def build_metrics_struct(k: int) -> str:
        def sum_where(column: str, condition: str) -> str:
            return f"coalesce(sum({column}) FILTER (WHERE {condition}), 0)"

        metrics = {}
        for name in policies:
            metrics[f"{name}_contacts"] = sum_where("contacts", f"{name} <= {k}")
            metrics[f"{name}_saved"] = sum_where("contacts", f"{name} > {k}")
            metrics[f"{name}_clicks"] = sum_where("clicks", f"{name} <= {k}")
            metrics[f"{name}_revenue"] = sum_where("revenue", f"{name} <= {k}")
        return struct_expr(k=str(k), **metrics)

    metrics_by_k = array_expr(map(build_metrics_struct, range(1, len(CHANNELS) + 1)))
    return aggregate(totals, [], f"{metrics_by_k} AS limits").selectExpr(
        "inline(limits)"
    )
