"""Test that streaming jobs match batch results with out-of-order micro-batches and a crash."""

import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest

from outreach.sources.schemas import SESSIONS, TOUCHPOINTS
from outreach.streaming import Pace, jobs, jobs_sql
from tests.support import assert_matches_sql, data_dir, run_sql

STREAMING_AGGREGATION_JOBS = [
    "stream_daily_channel_activity",
    "stream_customer_signals",
    "stream_channel_labels",
    "stream_rolling_recency",
]


def write_feed_batch(feed_dir, batch_index):
    for table in (SESSIONS, TOUCHPOINTS):
        events = pq.read_table(f"{data_dir('sf0.001')}/{table.name}.parquet")
        shuffled_indices = np.random.default_rng(0).permutation(len(events))
        table_dir = feed_dir / f"{table.name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            events.take(shuffled_indices[batch_index::2]),
            table_dir / f"{batch_index}.parquet",
        )


def run_with_crash_recovery(spark, job, tmp_path):
    """Run the job, delete the first batch's commit file, and restart to replay that written batch."""
    feed_dir = tmp_path / "feed"
    output_dir = tmp_path / "out"
    write_feed_batch(feed_dir, 0)
    shutil.copyfile(
        f"{data_dir('sf0.001')}/customers.parquet", feed_dir / "customers.parquet"
    )
    job(spark, str(feed_dir), str(output_dir))
    for commit_file in (output_dir / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    write_feed_batch(feed_dir, 1)
    return job(spark, str(feed_dir), str(output_dir), Pace(files_per_batch=1))


@pytest.mark.parametrize("name", STREAMING_AGGREGATION_JOBS)
def test_aggregations_are_idempotent_on_replay(spark, tmp_path, name):
    result_df = run_with_crash_recovery(spark, getattr(jobs, name), tmp_path)
    assert_matches_sql(result_df, getattr(jobs_sql, name.upper()), data_dir("sf0.001"))


def test_recommendations_are_idempotent_on_replay_with_stored_maxima(spark, tmp_path):
    jobs.stream_rule_recommendations(spark, data_dir("sf0.001"), f"{tmp_path}/whole")
    shutil.copytree(tmp_path / "whole" / "maxima", tmp_path / "out" / "maxima")
    result_df = run_with_crash_recovery(
        spark, jobs.stream_rule_recommendations, tmp_path
    )
    assert_matches_sql(
        result_df, jobs_sql.STREAM_RULE_RECOMMENDATIONS, data_dir("sf0.001")
    )


def test_sessions_are_ingested_exactly_once(spark, tmp_path):
    result_df = run_with_crash_recovery(spark, jobs.stream_session_ingest, tmp_path)
    assert_matches_sql(result_df, jobs_sql.STREAM_SESSION_INGEST, data_dir("sf0.001"))
    n_quarantined = spark.read.parquet(f"{tmp_path}/out/quarantine").count()
    distinct_ids = run_sql(
        "SELECT DISTINCT session_id FROM web_sessions", data_dir("sf0.001")
    )
    assert n_quarantined > 0 and result_df.count() + n_quarantined == len(distinct_ids)


@pytest.mark.parametrize(
    "name",
    [
        *STREAMING_AGGREGATION_JOBS,
        "stream_rule_recommendations",
        "stream_session_ingest",
    ],
)
def test_empty_feed_produces_empty_table(spark, tmp_path, name):
    for table in (SESSIONS, TOUCHPOINTS):
        (tmp_path / f"{table.name}.parquet").mkdir()
    shutil.copyfile(
        f"{data_dir('sf0.001')}/customers.parquet", tmp_path / "customers.parquet"
    )
    empty_result_sql = f"FROM ({getattr(jobs_sql, name.upper())}) LIMIT 0"
    assert_matches_sql(
        getattr(jobs, name)(spark, str(tmp_path)), empty_result_sql, data_dir("sf0.001")
    )
