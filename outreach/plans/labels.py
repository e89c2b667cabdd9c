"""Build, update and report on customers' preferred-channel labels."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach.functions.sql import aggregate, literal, is_in
from outreach.operators import label_reports
from outreach.operators.histograms import grouped_histogram
from outreach.operators.joins import is_broadcastable
from outreach.operators.labels import (
    DEFAULT_RULES,
    LabelRules,
    choose_labels,
    union_contacts,
    label_customers,
    label_months,
    top_channels,
    aggregate_evidence,
)
from outreach.periods import (
    HOLDOUT,
    SPLITS,
    TRAIN,
    DateWindow,
    Split,
    Windows,
    label_windows,
)
from outreach.session import run_in_parallel
from outreach.sources.csv_files import write_csv
from outreach.sources.keyed_table import KeyedTable
from outreach.sources.schemas import CUSTOMERS, SESSIONS, TOUCHPOINTS
from outreach.sources.storage import (
    is_write_complete,
    materialize,
    scratch_path,
    scratch_scope,
    write_table,
)
from outreach.sources.tables import RawTables
from outreach.vocabulary import CHANNELS

log = logging.getLogger(__name__)


def read_contacts(tables: RawTables) -> DataFrame:
    return union_contacts(tables.read(TOUCHPOINTS), tables.read(SESSIONS))


def build_labels(
    tables: RawTables, windows: Windows, rules: LabelRules = DEFAULT_RULES
) -> DataFrame:
    return label_customers(read_contacts(tables), windows, rules)


def write_labels(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow,
    out_path: str,
    rules: LabelRules = DEFAULT_RULES,
) -> DataFrame:
    """Write one window's labels as CSV, sorted by customer, and log the low-confidence count."""
    with scratch_scope(spark):
        # Materialize first: a global sort evaluates its input twice, once to sample the sort keys.
        labels = materialize(
            build_labels(RawTables(spark, data_dir), window, rules), "labels"
        )
        written_labels = write_csv(labels.orderBy("customer_id"), out_path)
        counts = aggregate(labels, [], "count(*)", "count_if(low_confidence)").first()
    log.info("%s: %s labels, %s low-confidence", window, *counts)
    return written_labels


def channel_labels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    splits: Sequence[Split] = SPLITS,
    rules: LabelRules = DEFAULT_RULES,
) -> DataFrame:
    """Label the active customers in each split's label window, and write `labels_<split>` as CSV."""
    out_dir = out_dir or scratch_path(spark, "labels")

    def write_split(split: Split) -> DataFrame:
        path = f"{out_dir}/labels_{split.name}"
        written_labels = write_labels(spark, data_dir, split.labels, path, rules)
        return written_labels.selectExpr(f"{literal(split.name)} AS split_name", "*")

    return reduce(
        DataFrame.union,
        run_in_parallel(spark, (partial(write_split, split) for split in splits)),
    )


def channel_evidence(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = TRAIN.labels,
    rules: LabelRules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate the labels' weighted touchpoint and session evidence per customer and channel."""
    contacts = read_contacts(RawTables(spark, data_dir)).filter("channel IS NOT NULL")
    return aggregate_evidence(contacts, window, rules).drop("n_contacts")


def label_top_channels(
    spark: SparkSession, data_dir: str, window: DateWindow = TRAIN.labels
) -> DataFrame:
    """Return each active customer's top three channels, ranked by observed evidence."""
    return top_channels(channel_evidence(spark, data_dir, window))


def label_validation_report(
    spark: SparkSession, data_dir: str, splits: Sequence[Split] = SPLITS
) -> DataFrame:
    """Report label class balance, customer coverage, confidence and evidence source per split."""
    tables = RawTables(spark, data_dir)
    windows = label_windows(*splits)
    labels = build_labels(tables, windows)
    return label_reports.validation_report(labels, tables.read(CUSTOMERS), windows)


def label_summary_stats(
    spark: SparkSession, data_dir: str, splits: Sequence[Split] = SPLITS
) -> DataFrame:
    """Compute moments and exact quartiles of label scores and interaction counts."""
    return label_reports.summary_stats(
        _materialize_label_measures(spark, data_dir, label_windows(*splits))
    )


def confidence_vs_volume(
    spark: SparkSession, data_dir: str, splits: Sequence[Split] = SPLITS
) -> DataFrame:
    """Compare interaction volume between customers with high- and low-confidence labels."""
    labels = _materialize_label_measures(spark, data_dir, label_windows(*splits))
    return label_reports.volume_by_confidence(labels)


def label_score_histogram(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = TRAIN.labels,
    bins: int = 30,
) -> DataFrame:
    """Compute a histogram of label scores, overall and per channel."""
    group_filters = {
        "all": "true",
        **{channel: f"label_channel = {literal(channel)}" for channel in CHANNELS},
    }
    return grouped_histogram(
        _materialize_label_measures(spark, data_dir, window),
        "label_score",
        bins,
        group_filters,
    )


def label_transitions(
    spark: SparkSession,
    data_dir: str,
    earlier: DateWindow = TRAIN.labels,
    later: DateWindow = HOLDOUT.labels,
) -> DataFrame:
    """Count transitions in customers' preferred channels between two windows."""
    labels = build_labels(
        RawTables(spark, data_dir), {"earlier": earlier, "later": later}
    )
    return label_reports.count_label_transitions(labels, "earlier", "later")


def monthly_label_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rebuild: Sequence[str] = (),
    rules: LabelRules = DEFAULT_RULES,
) -> DataFrame:
    """Backfill labels for every calendar month in the event logs, partitioned by `label_month`.

    Completed partitions are skipped unless listed in `rebuild`, e.g. `2023-11`. The remaining
    months are labelled in one pass over the logs, then each partition is written and marked
    complete independently.
    """
    out_dir = out_dir or scratch_path(spark, "label_history")
    contacts = read_contacts(RawTables(spark, data_dir)).filter(
        "event_time IS NOT NULL"
    )
    month_starts = (
        contacts.selectExpr("trunc(date(event_time), 'month')").distinct().collect()
    )
    months = sorted({*(day.isoformat()[:7] for (day,) in month_starts), *rebuild})
    partition_paths = {month: f"{out_dir}/label_month={month}" for month in months}
    pending_months = [
        month
        for month in months
        if month in rebuild or not is_write_complete(spark, partition_paths[month])
    ]

    if pending_months:
        backfill_window = DateWindow(
            DateWindow.parse(pending_months[0]).first_day,
            DateWindow.parse(pending_months[-1]).last_day,
        )
        labels = label_months(
            contacts.filter(backfill_window.holds("event_time")), rules
        )
        labels = materialize(
            labels.filter(is_in("label_month", pending_months)),
            "labels",
            ["label_month"],
        )

        def write_partition(month: str) -> None:
            month_labels = labels.filter(f"label_month = {literal(month)}")
            write_table(month_labels.drop("label_month"), partition_paths[month])

        run_in_parallel(
            spark, (partial(write_partition, month) for month in pending_months)
        )

    history = label_months(contacts)
    if not months:
        return history
    return spark.read.schema(history.schema).parquet(out_dir).select(*history.columns)


def late_label_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    window: DateWindow = TRAIN.labels,
    rules: LabelRules = DEFAULT_RULES,
) -> DataFrame:
    """Store a window's labels as of its end, then upsert corrections from late-arriving events.

    Only customers with late events are relabelled, and only changed labels are written, so the
    job can be rerun whenever new events arrive. Returns the stored table.
    """
    label_table = KeyedTable(
        spark, out_dir or scratch_path(spark, "labels"), ["customer_id"]
    )
    contacts = read_contacts(RawTables(spark, data_dir)).filter(
        window.holds("event_time")
    )
    is_late = f"received_at > {literal(window.end)}"
    if label_table.version() is None:
        initial_labels = label_customers(
            contacts.filter(f"({is_late}) IS NOT TRUE"), window, rules
        )
        label_table.upsert(
            label_reports.init_correction_columns(initial_labels), version=0
        )

    affected_customers = materialize(
        contacts.filter(is_late).select("customer_id").distinct(), "touched"
    )
    if is_broadcastable(affected_customers):
        affected_contacts = contacts.join(
            F.broadcast(affected_customers), "customer_id", "left_semi"
        )
        evidence = aggregate_evidence(affected_contacts, window, rules)
    else:
        # Aggregate before joining to avoid shuffling every event, and the skew from sending all of
        # a shared account's events to one task.
        evidence = aggregate_evidence(contacts, window, rules).join(
            affected_customers, "customer_id"
        )
    corrections = label_reports.find_label_corrections(
        label_table.read_groups(affected_customers), choose_labels(evidence, rules)
    )
    label_table.upsert(corrections, label_table.version() + 1)
    return label_table.read()


def _materialize_label_measures(
    spark: SparkSession, data_dir: str, windows: Windows
) -> DataFrame:
    """Materialize labels without `customer_id`, for reports that scan them more than once."""
    labels = build_labels(RawTables(spark, data_dir), windows)
    return materialize(labels.drop("customer_id"), "labels")
