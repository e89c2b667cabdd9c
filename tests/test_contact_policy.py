from math import inf

from outreach import DateWindow, RawTables
from outreach.operators.contact_policy import replay_contacts
from outreach.sources.schemas import TOUCHPOINTS
from outreach.vocabulary import CHANNELS
from tests.support import write_raw


def test_replay_matches_hand_computed_results(spark, tmp_path):
    """Expected values assume CHANNELS lists Email first, Facebook second and YouTube last."""
    included_rows = [
        *[("copied", "a", "2023-12-01", "Email", "click", 5.0)] * 2,
        ("refund", "a", "2023-12-31 23:59:59.5", "Facebook", "Click", -2.0),
        ("endless", "a", "2023-12-09", "YouTube", "click", inf),
        ("blank", "a", "2023-12-09", "YouTube", None, None),
    ]
    excluded_rows = [
        ("early", "a", "2023-11-30 23:59:59", "Email", "click", 1.0),
        ("stranger", "b", "2023-12-09", "Email", "click", 1.0),
        ("misspelt", "a", "2023-12-09", "email", "click", 1.0),
    ]
    columns = "touchpoint_id customer_id touchpoint_timestamp channel touchpoint_type"
    write_raw(
        tmp_path,
        TOUCHPOINTS,
        f"{columns} revenue_attributed",
        included_rows + excluded_rows,
    )
    policies = {
        name: spark.createDataFrame(
            [("a", ranking)], "customer_id string, ranking array<string>"
        )
        for name, ranking in (("listed", CHANNELS), ("reversed", CHANNELS[::-1]))
    }

    def replay(month):
        touchpoints = RawTables(spark, str(tmp_path)).read(TOUCHPOINTS)
        return sorted(
            replay_contacts(touchpoints, DateWindow.parse(month), policies).collect()
        )

    assert replay("2023-12") == [
        (1, 1, 3, 1, 5, 2, 2, 1, 0),
        *((k, 2, 2, 1, 3, 2, 2, 1, 0) for k in range(2, 6)),
        (6, 2, 2, 1, 3, 3, 1, 1, -2),
        (7, 4, 0, 2, 3, 4, 0, 2, 3),
    ]
    assert replay("2024-01") == [(k, *[0] * 8) for k in range(1, 8)]
