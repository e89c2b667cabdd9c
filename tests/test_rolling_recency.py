"""Test that inactive customers' recency grows and their rows and state expire as the window slides."""

from datetime import date

import pytest

from outreach.sources.schemas import SESSIONS, TOUCHPOINTS
from outreach.streaming.jobs import stream_rolling_recency
from tests.support import index_by_key, write_raw


def test_updates_recency_counts_late_events_and_expires_state(spark, tmp_path):
    def process_batch(batch_name, touchpoints=(), sessions=()):
        for table, rows in ((TOUCHPOINTS, touchpoints), (SESSIONS, sessions)):
            feed_dir = tmp_path / "feed" / f"{table.name}.parquet"
            feed_dir.mkdir(parents=True, exist_ok=True)
            columns = f"channel customer_id {table.time_column}"
            write_raw(tmp_path, table, columns, [("Email", *row) for row in rows])
            (feed_dir / f"{batch_name}.parquet").write_bytes(
                (tmp_path / feed_dir.name).read_bytes()
            )
        result_df = stream_rolling_recency(
            spark,
            f"{tmp_path}/feed",
            f"{tmp_path}/out",
            window_days=10,
            momentum_days=3,
        )
        return {
            customer_id: row[2:] for customer_id, row in index_by_key(result_df).items()
        }

    initial_events = [
        ("quiet", "1969-03-03 23:59:58"),
        ("quiet", "1969-03-03 23:59:59.5"),
    ]
    initial_events.append((None, "1999-01-01"))
    assert process_batch(
        "first", initial_events, [("gone", "1969-03-02"), ("busy", "1969-03-05")]
    ) == {
        "quiet": (date(1969, 3, 5), 2, 0, 2, 10, 0.5),
        "gone": (date(1969, 3, 5), 0, 1, 10, 3, 0),
        "busy": (date(1969, 3, 5), 0, 1, 10, 0, 0),
    }
    expected = {
        "quiet": (date(1969, 3, 12), 2, 0, 9, 10, 0),
        "busy": (date(1969, 3, 12), 1, 1, 0, 7, 1),
    }
    assert process_batch("later", [("busy", "1969-03-12")]) == expected
    late_events = [("quiet", "1969-03-03"), ("gone", "1969-03-02 23:59:59")]
    assert process_batch("late", late_events) == {
        **expected,
        "quiet": (date(1969, 3, 12), 3, 0, 9, 10, 0),
    }

    state_df = spark.read.format("statestore").load(f"{tmp_path}/out/checkpoint")
    assert sorted(row.key.customer_id for row in state_df.select("key").collect()) == [
        "busy",
        "busy",
        "quiet",
    ]
    with pytest.raises(ValueError, match="other periods"):
        stream_rolling_recency(spark, f"{tmp_path}/feed", f"{tmp_path}/out")
