"""Reports on training label quality and month-over-month label changes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from outreach.functions.numeric import share_of_total
from outreach.functions.sql import (
    aggregate,
    literal,
    explode_structs,
    create_literal_df,
    struct_expr,
)
from outreach.operators.labels import LABEL_COLUMNS
from outreach.operators.quantiles import describe_column
from outreach.periods import Windows, customer_key, explode_windows, split_key

# Maps each validation report section to the SQL expression that categorizes a customer or label.
_REPORT_SECTIONS = {
    "channel": "label_channel",
    "source": "label_source",
    "confidence": "CASE low_confidence WHEN true THEN 'low' WHEN false THEN 'high' END",
    "coverage": "CASE WHEN is_known THEN IF(label_channel IS NULL, 'excluded', 'labelled') END",
}
_REQUIRED_REPORT_ROWS = [
    ("confidence", "high"),
    ("confidence", "low"),
    ("coverage", "labelled"),
    ("coverage", "excluded"),
]


def validation_report(
    labels: DataFrame, customers: DataFrame, windows: Windows
) -> DataFrame:
    """Report the labels' channel balance, evidence source, confidence and customer coverage."""
    known_customers_df = explode_windows(
        customers.selectExpr("customer_id", "true AS is_known"), windows
    )
    items_expr = explode_structs(
        struct_expr(section=literal(name), item=item)
        for name, item in _REPORT_SECTIONS.items()
    )
    split_cols = split_key(labels)
    items_df = (
        labels.join(known_customers_df, customer_key(labels), "full")
        .selectExpr(*split_cols, items_expr, "label_score", "1 AS counts")
        .filter("item IS NOT NULL")
    )
    required_rows_df = create_literal_df(
        labels.sparkSession, ["section", "item"], _REQUIRED_REPORT_ROWS
    )
    stats_df = aggregate(
        items_df.unionByName(
            explode_windows(required_rows_df, windows), allowMissingColumns=True
        ),
        [*split_cols, "section", "item"],
        "count(counts) AS n",
        "avg(label_score) AS mean_label_score",
    )
    pct_expr = f"100 * {share_of_total('n', *split_cols, 'section')} AS pct"
    return stats_df.selectExpr(
        *split_cols, "section", "item", "n", pct_expr, "mean_label_score"
    )


def summary_stats(labels: DataFrame) -> DataFrame:
    """Compute moments and exact quartiles of the label scores and interaction counts."""
    split_cols = split_key(labels)
    measures_df = labels.unpivot(
        split_cols, ["label_score", "n_interactions"], "measure_name", "measure"
    )
    return describe_column(measures_df, "measure", [*split_cols, "measure_name"])


def volume_by_confidence(labels: DataFrame) -> DataFrame:
    """Summarize interaction counts for high- and low-confidence labels."""
    group_cols = [*split_key(labels), "low_confidence"]
    return describe_column(labels, "n_interactions", group_cols).selectExpr(
        *group_cols,
        "n AS n_labels",
        "mean_value AS mean_interactions",
        "p50 AS median_interactions",
    )


def count_label_transitions(
    labels: DataFrame, from_split: str, to_split: str
) -> DataFrame:
    """Count customers per label transition between the windows named `from_split` and `to_split`."""
    label_exprs = (
        f"coalesce(max(label_channel) FILTER (WHERE split_name = {literal(split)}), '(none)')"
        f" AS {column}"
        for split, column in ((from_split, "from_channel"), (to_split, "to_channel"))
    )
    filtered_df = labels.filter(
        f"split_name IN ({literal(from_split)}, {literal(to_split)})"
    )
    transitions_df = aggregate(filtered_df, ["customer_id"], *label_exprs)
    counts_df = aggregate(
        transitions_df, ["from_channel", "to_channel"], "count(*) AS n_customers"
    )
    return counts_df.selectExpr(
        "*", f"{share_of_total('n_customers', 'from_channel')} AS row_share"
    )


def init_correction_columns(labels: DataFrame) -> DataFrame:
    """Add the columns that track later corrections to month-end labels."""
    return labels.selectExpr(
        "*", "label_channel AS previous_channel", "'unchanged' AS change_kind"
    )


def find_label_corrections(
    stored_labels: DataFrame, new_labels: DataFrame
) -> DataFrame:
    """Return new labels based on more events than the stored ones, tagged as inserted or updated."""
    previous_df = stored_labels.selectExpr(
        "customer_id", "previous_channel", "n_interactions AS n_before"
    )
    return (
        new_labels.join(previous_df, "customer_id", "left")
        .filter("n_interactions > coalesce(n_before, 0)")
        .selectExpr(
            "customer_id",
            *LABEL_COLUMNS,
            "previous_channel",
            "IF(previous_channel IS NULL, 'inserted', 'updated') AS change_kind",
        )
    )
