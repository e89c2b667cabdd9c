import pytest

from outreach import TRAIN, DateWindow
from outreach.plans.labels import late_label_merge, monthly_label_backfill, write_labels
from outreach.sources.schemas import SESSIONS, TOUCHPOINTS
from tests.support import index_by_key, write_raw

DAY, LATE = "2023-11-15", "2023-12-01"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("raw")
    touchpoints = [
        *[
            ("both", "Email", "click"),
            ("both", "Facebook", None),
            ("both", None, "click"),
        ],
        *[("tie", "Email", "click"), ("tie", "Direct", "click")],
        *[("clear", "Email", "impression")] * 13,
        *[("clear", "Direct", "impression")] * 10,
        *[("close", "Email", "email_sent")] * 25,
        *[("close", "Direct", "impression")] * 10,
        *[("nameless", None, "click"), ("moved", "Email", "impression")],
    ]
    rows = [
        *((*row, DAY, DAY) for row in touchpoints),
        ("moved", " Direct", "form_submit", DAY, LATE),
        ("new", "Email", "click", DAY, LATE),
        ("tie", "YouTube", "click", LATE, LATE),
    ]
    columns = "customer_id channel touchpoint_type touchpoint_timestamp received_at"
    write_raw(path, TOUCHPOINTS, columns, rows)
    sessions = [
        ("both", "Email", 60.0, DAY, DAY),
        ("unscored", "Direct", None, DAY, DAY),
    ]
    columns = "customer_id channel engagement_score session_start_timestamp received_at"
    write_raw(path, SESSIONS, columns, sessions)
    return str(path)


def test_labels_match_hand_computed_values(spark, folder, tmp_path, caplog):
    caplog.set_level("INFO", "outreach")
    labels = index_by_key(
        write_labels(spark, folder, TRAIN.labels, str(tmp_path / "labels"))
    )
    assert {customer_id: tuple(row)[1:] for customer_id, row in labels.items()} == {
        "both": ("Email", 8.0, "combined", 4, False),
        "tie": ("Direct", 3.0, "tp_only", 2, True),
        "clear": ("Email", 13.0, "tp_only", 23, False),
        "close": ("Email", 12.5, "tp_only", 35, True),
        "unscored": ("Direct", 0.0, "none", 1, False),
        "moved": (" Direct", 4.0, "tp_only", 2, False),
        "new": ("Email", 3.0, "tp_only", 1, False),
    }
    assert list(labels) == sorted(labels)
    assert "7 labels, 2 low-confidence" in caplog.text


def test_window_without_events_has_no_labels(spark, folder, tmp_path):
    assert write_labels(
        spark, folder, DateWindow.parse("2020-01"), f"{tmp_path}/none"
    ).isEmpty()


def test_late_merge_upserts_only_affected_customers_and_is_idempotent(
    spark, folder, tmp_path
):
    merged = index_by_key(late_label_merge(spark, folder, str(tmp_path)))
    changes = {
        customer_id: tuple(row)[-2:]
        for customer_id, row in merged.items()
        if row.change_kind != "unchanged"
    }
    assert changes == {"moved": ("Email", "updated"), "new": (None, "inserted")}
    assert index_by_key(late_label_merge(spark, folder, str(tmp_path))) == merged


def test_backfill_recomputes_only_incomplete_partitions(spark, folder, tmp_path):
    first_run = sorted(monthly_label_backfill(spark, folder, str(tmp_path)).collect())
    november_files = sorted((tmp_path / "label_month=2023-11").iterdir())
    (tmp_path / "label_month=2023-12" / "_SUCCESS").unlink()
    assert (
        sorted(monthly_label_backfill(spark, folder, str(tmp_path)).collect())
        == first_run
    )
    assert sorted((tmp_path / "label_month=2023-11").iterdir()) == november_files
    assert (tmp_path / "label_month=2023-12" / "_SUCCESS").exists()
