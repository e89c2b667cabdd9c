"""Tests that incremental monthly aggregates match a full rebuild, however late events arrive."""

import shutil
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from outreach import HOLDOUT, DateWindow, RawTables
from outreach.operators.features import prepare_month_events, prepare_window_events
from outreach.sources.schemas import (
    CUSTOMERS,
    EMAILS,
    EVENT_LOGS,
    SESSIONS,
    TOUCHPOINTS,
)
from outreach.streaming.jobs import stream_feature_table
from outreach.streaming.jobs_sql import STREAM_FEATURE_TABLE
from tests.support import assert_matches_sql, data_dir, create_df, write_raw

WINTER_WINDOW = DateWindow.parse("2023-01-01..2023-02-28")


def make_event_logs(spark, raw_dir, event_time, amount):
    """Write a touchpoint, session and email for one customer at `event_time`; return a reader."""
    raw_dir.mkdir()
    for log in EVENT_LOGS:
        write_raw(raw_dir, log, "customer_id", [])
    for log, metric_col in (
        (TOUCHPOINTS, "revenue_attributed"),
        (SESSIONS, "engagement_score"),
        (EMAILS, "time_to_open_minutes"),
    ):
        rows = [
            (*event_key, amount, "Email")
            for event_key in (("a", event_time), (None, event_time), ("a", None))
        ]
        write_raw(
            raw_dir, log, f"customer_id {log.time_column} {metric_col} channel", rows
        )
    return RawTables(spark, str(raw_dir)).read


@pytest.mark.parametrize("momentum_days", [1, 28, 29, 30, 75])
def test_months_derived_from_event_time_match_explicit_windows(spark, momentum_days):
    midnights = (datetime(2022, 10, 1) + timedelta(day) for day in range(220))
    timestamps = [
        day - timedelta(seconds=offset)
        for day in midnights
        for offset in (0, 0.5, 1, 1.5)
    ]
    schema = "customer_id string, touchpoint_timestamp timestamp_ntz, channel string"
    events = create_df(spark, schema, [("a", ts, "Email") for ts in timestamps])
    months = {
        name: DateWindow.parse(name) for name in ("2022-12", "2023-02", "2023-03")
    }
    expected = prepare_window_events(events, TOUCHPOINTS, months, momentum_days)
    # Explicit windows start at midnight, so they include rows that contribute to no aggregate.
    expected = expected.filter(
        "coalesce(tp_channel, recent_channel) IS NOT NULL"
    ).collect()
    actual = prepare_month_events(events, TOUCHPOINTS, months, momentum_days).collect()
    assert expected and Counter(actual) == Counter(expected)


def test_stream_matches_full_rebuild_after_batch_replay(spark, tmp_path):
    source_dir = data_dir("sf0.001")
    input_dir = tmp_path / "feed"
    output_dir = tmp_path / "out"

    def write_batch(batch_index):
        for log in EVENT_LOGS:
            table = pq.read_table(f"{source_dir}/{log.name}.parquet")
            shuffled_indices = np.random.default_rng(0).permutation(len(table))
            log_dir = input_dir / f"{log.name}.parquet"
            log_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                table.take(shuffled_indices[batch_index::2]),
                log_dir / f"{batch_index}.parquet",
            )

    write_batch(0)
    shutil.copyfile(f"{source_dir}/customers.parquet", input_dir / "customers.parquet")
    stream_feature_table(spark, str(input_dir), str(output_dir), splits=[HOLDOUT])
    for commit_file in (output_dir / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    write_batch(1)
    features = stream_feature_table(spark, str(input_dir), str(output_dir))
    assert_matches_sql(features, STREAM_FEATURE_TABLE, source_dir)


def test_empty_stream_yields_default_features(spark, tmp_path):
    for log in EVENT_LOGS:
        (tmp_path / f"{log.name}.parquet").mkdir()
    write_raw(tmp_path, CUSTOMERS, "customer_id", [("a",)])
    (row,) = stream_feature_table(spark, str(tmp_path), splits=[HOLDOUT]).collect()
    assert (
        row.tp_Email_count,
        row.recency_Email_tp_days,
        row.email_time_to_open_med,
    ) == (0, 153, 0)
