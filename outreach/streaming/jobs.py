"""Structured Streaming jobs that share their aggregation and scoring logic with the batch jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from outreach.functions.numeric import finite_or_zero
from outreach.functions.sql import aggregate, literal, is_in
from outreach.model import ChannelModel
from outreach.operators import features, labels, rule
from outreach.operators.feature_catalog import MOMENTUM_DAYS
from outreach.operators.log_profile import daily_activity
from outreach.operators.monthly_totals import MonthlyTotals
from outreach.periods import HOLDOUT, SPLITS, TRAIN, DateWindow, Split, feature_windows
from outreach.plans.workspace import Workspace
from outreach.session import run_in_parallel
from outreach.sources.buckets import sort_by_key_bucket, lookup_by_keys
from outreach.sources.keyed_table import KeyedTable
from outreach.sources.schemas import CUSTOMERS, EVENT_LOGS, SESSIONS, TOUCHPOINTS
from outreach.sources.storage import (
    is_write_complete,
    read_json,
    scratch_path,
    write_json,
    write_table,
)
from outreach.sources.tables import RawTables
from outreach.streaming.rolling import RollingWindow
from outreach.streaming.runner import (
    CATCH_UP,
    Pace,
    append_new_rows,
    run_upsert_stream,
    run_foreach_batch,
    create_empty_batch,
    run,
)
from outreach.vocabulary import CHANNELS

_USABLE = f"customer_id IS NOT NULL AND event_time IS NOT NULL AND {is_in('channel', CHANNELS)}"


def stream_session_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Write each session exactly once to `sessions`, partitioned by `event_date`.

    Sessions missing a customer ID or timestamp go to `quarantine` instead, with a rejection reason.
    """
    out_dir = out_dir or scratch_path(spark, "session_ingest")
    stream_df = RawTables(spark, data_dir).stream(SESSIONS, pace.files_per_batch)
    dated_df = stream_df.selectExpr("*", "date(session_start_timestamp) AS event_date")
    reason_expr = """CASE WHEN customer_id IS NULL THEN 'no_customer'
                     WHEN event_date IS NULL THEN 'no_time' END AS reason"""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sessions_df = batch_df.selectExpr("*", reason_expr)
        valid_df = sessions_df.filter("reason IS NULL").drop("reason")
        append_new_rows(valid_df, f"{out_dir}/sessions", "session_id", "event_date")
        invalid_df = sessions_df.filter("reason IS NOT NULL")
        append_new_rows(invalid_df, f"{out_dir}/quarantine", "session_id", "reason")

    run(dated_df.writeStream.foreachBatch(write_batch), out_dir, pace)
    if not is_write_complete(spark, f"{out_dir}/sessions"):
        write_batch(create_empty_batch(dated_df), -1)
    return spark.read.schema(dated_df.schema).parquet(f"{out_dir}/sessions")


def stream_daily_channel_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain daily touchpoint, click and revenue totals per channel, including late events."""
    out_dir = out_dir or scratch_path(spark, "daily_activity")
    totals_df = daily_activity(
        RawTables(spark, data_dir).stream(TOUCHPOINTS, pace.files_per_batch)
    )
    table = KeyedTable(spark, f"{out_dir}/activity", ["event_date", "channel"])
    return run_upsert_stream(totals_df, table, out_dir, pace)


def stream_customer_signals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain touchpoint and session counts and latest event times per customer and channel."""
    out_dir = out_dir or scratch_path(spark, "customer_signals")
    signals_df = aggregate(
        _read_contact_stream(spark, data_dir, pace).filter(_USABLE),
        ["customer_id", "channel"],
        "count_if(NOT is_session) AS tp_count",
        "count_if(touchpoint_type = 'click') AS tp_clicks",
        "count_if(is_session) AS sess_count",
        f"{finite_or_zero('count_if(is_session) * avg(engagement_score)')} AS sess_weighted_eng",
        "max(event_time) FILTER (WHERE NOT is_session) AS last_touchpoint",
        "max(event_time) FILTER (WHERE is_session) AS last_session",
    )
    table = KeyedTable(spark, f"{out_dir}/signals", ["customer_id", "channel"])
    return run_upsert_stream(signals_df, table, out_dir, pace)


def stream_rolling_recency(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
    window_days: int = HOLDOUT.features.days,
    momentum_days: int = MOMENTUM_DAYS,
) -> DataFrame:
    """Maintain recency and momentum per customer and channel over a rolling event-time window.

    The window ends on the latest event date seen. As it advances, inactive customers' metrics are
    recomputed, and their rows are dropped once their last event falls outside it. Late events are
    counted as long as their date is still within the window.
    """
    out_dir = out_dir or scratch_path(spark, "rolling_recency")
    table = KeyedTable(spark, f"{out_dir}/recency", ["customer_id", "channel"])
    window = RollingWindow(table, window_days, momentum_days)
    counts_df = window.daily_counts(
        _read_contact_stream(spark, data_dir, pace).filter(_USABLE)
    )
    return run_foreach_batch(counts_df, table, out_dir, pace, window.advance).drop(
        "days"
    )


def stream_feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
    splits: Sequence[Split] = SPLITS,
    momentum_days: int = MOMENTUM_DAYS,
) -> DataFrame:
    """Maintain monthly totals for all five event logs and build the feature table from them.

    Each event is read once and added to its event month, however late it arrives. The stream is
    stateless: `<out_dir>/totals` stores every month and supports any window of whole months.
    """
    out_dir = out_dir or scratch_path(spark, "live_features")
    tables = RawTables(spark, data_dir)
    totals = MonthlyTotals(spark, f"{out_dir}/totals", momentum_days)
    streams = (
        tables.stream(log, pace.files_per_batch).selectExpr(
            "*", f"{literal(log.name)} AS log_name"
        )
        for log in EVENT_LOGS
    )
    stream_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), streams
    )

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            totals.add(
                lambda log: batch_df.filter(f"log_name = {literal(log.name)}"), batch_id
            )
        finally:
            batch_df.unpersist()

    run(stream_df.writeStream.foreachBatch(update_totals), out_dir, pace)
    if totals.last_batch() is None:
        update_totals(create_empty_batch(stream_df), -1)
    return totals.activity(feature_windows(*splits)).features_for(
        tables.read(CUSTOMERS)
    )


def stream_channel_labels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
    window: DateWindow = HOLDOUT.labels,
    rules: labels.LabelRules = labels.DEFAULT_RULES,
) -> DataFrame:
    """Maintain labels for an open label window, recomputing only customers with new events."""
    out_dir = out_dir or scratch_path(spark, "running_labels")
    evidence_table = KeyedTable(
        spark, f"{out_dir}/evidence", ["customer_id", "channel"]
    )
    table = KeyedTable(spark, f"{out_dir}/labels", ["customer_id"])

    def recompute_labels(updates_df: DataFrame, batch_id: int) -> DataFrame:
        evidence_table.upsert(updates_df, batch_id)
        return labels.choose_labels(evidence_table.read_groups(updates_df), rules)

    evidence_df = labels.aggregate_evidence(
        _read_contact_stream(spark, data_dir, pace), window, rules
    )
    return run_upsert_stream(evidence_df, table, out_dir, pace, recompute_labels)


def stream_rule_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
    window: DateWindow = HOLDOUT.features,
    scale_window: DateWindow = TRAIN.features,
) -> DataFrame:
    """Re-rank a known customer's channels whenever their events arrive.

    Signals are normalized by their maxima over `scale_window`, stored once before streaming. One
    customer's events therefore never affect another's score, and scores may exceed 1.
    """
    out_dir = out_dir or scratch_path(spark, "live_recommendations")
    tables = RawTables(spark, data_dir)
    feature_names = rule.SIGNAL_FEATURES

    def compute_training_maxima() -> DataFrame:
        return rule.signal_maxima(
            features.build_features(tables.read, scale_window, feature_names)
        )

    def build_customer_lookup() -> DataFrame:
        return sort_by_key_bucket(
            tables.read(CUSTOMERS).select("customer_id"), "customer_id"
        )

    maxima_df = _load_or_build(spark, f"{out_dir}/maxima", compute_training_maxima)
    customers_df = _load_or_build(spark, f"{out_dir}/customers", build_customer_lookup)
    table = KeyedTable(spark, f"{out_dir}/recommendations", ["customer_id"])

    def score_batch(totals_df: DataFrame, batch_id: int) -> DataFrame:
        active_df = totals_df.filter("n_in_window > 0")
        matched_df = active_df.join(
            lookup_by_keys(customers_df, active_df, "customer_id"),
            "customer_id",
            "left_semi",
        )
        signals_df = features.apply_formulas(matched_df, window, feature_names)
        return rule.recommend(signals_df, maxima=maxima_df).selectExpr(
            "customer_id",
            *rule.RANK_COLUMNS[:3],
            f"{rule.channel_score_expression('rank_1')} AS top_score",
            "confidence",
            "margin",
        )

    touchpoints_df, sessions_df = (
        features.prepare_window_events(
            tables.stream(log, pace.files_per_batch), log, window
        )
        for log in (TOUCHPOINTS, SESSIONS)
    )
    running_totals_df = aggregate(
        touchpoints_df.unionByName(sessions_df, allowMissingColumns=True).filter(
            is_in("channel", CHANNELS)
        ),
        ["customer_id"],
        "count(coalesce(tp_channel, sess_channel)) AS n_in_window",
        *features.aggregate_expressions(TOUCHPOINTS, feature_names),
        *features.aggregate_expressions(SESSIONS, feature_names),
    )
    return run_upsert_stream(running_totals_df, table, out_dir, pace, score_batch)


def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
    window: DateWindow = HOLDOUT.features,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each incoming customer record with the saved model and upsert the prediction.

    The first run aggregates the event logs into one table in `out_dir`, in which each micro-batch
    looks up its customers. If `model_dir` is not set, the first run also trains a model there.
    """
    out_dir = out_dir or scratch_path(spark, "live_predictions")
    tables = RawTables(spark, data_dir)

    def load_model() -> ChannelModel:
        model_path = (
            model_dir
            or Workspace(spark, data_dir, f"{out_dir}/training").trained_model()
        )
        return ChannelModel.load(spark, model_path)

    def build_activity_totals() -> DataFrame:
        activity = features.summarize_activity(tables.read, window).merged()
        write_json(
            spark, f"{out_dir}/activity.json", {"usual_minutes": activity.usual_minutes}
        )
        return sort_by_key_bucket(*activity.totals, "customer_id")

    load_totals = partial(
        _load_or_build, spark, f"{out_dir}/activity", build_activity_totals
    )
    model, totals_df = run_in_parallel(spark, [load_model, load_totals])
    constants = read_json(spark, f"{out_dir}/activity.json")

    def score_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        batch_totals_df = lookup_by_keys(totals_df, batch_df, "customer_id", only=False)
        batch_activity = features.ActivityAggregates(
            window, None, [batch_totals_df], **constants
        )
        predictions_df = model.predict(batch_activity.features_for(batch_df))
        return predictions_df.select(
            "customer_id", *rule.RANK_COLUMNS[:3], "confidence", "margin"
        )

    table = KeyedTable(spark, f"{out_dir}/predictions", ["customer_id"])
    return run_upsert_stream(
        tables.stream(CUSTOMERS, pace.files_per_batch),
        table,
        out_dir,
        pace,
        score_batch,
    )


def _read_contact_stream(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    tables = RawTables(spark, data_dir)
    streams = (
        tables.stream(log, pace.files_per_batch) for log in (TOUCHPOINTS, SESSIONS)
    )
    return labels.union_contacts(*streams)


def _load_or_build(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at `path`, or build and write it if no earlier run completed the write."""
    return (
        spark.read.parquet(path)
        if is_write_complete(spark, path)
        else write_table(build(), path)
    )
