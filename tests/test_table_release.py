"""Test that raw tables are profiled on write and released atomically as a set."""

import pytest

from outreach import RawTables
from outreach.operators.table_checks import (
    TableStats,
    ShapeLimits,
    TableCheckError,
    find_violations,
    write_with_stats,
)
from outreach.plans.ingest import checked_table_release
from outreach.sources.schemas import CUSTOMERS, SESSIONS
from tests.support import index_by_key, write_raw


def test_write_with_stats_computes_each_row_once(spark, tmp_path):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    df = spark.range(100, numPartitions=2).mapInArrow(count_rows, "id long")
    df = df.selectExpr("id AS n_rows", "nullif(id % 4, 0) AS `odd.name`")
    assert write_with_stats(df, f"{tmp_path}/rows") == TableStats(
        100, {"n_rows": 0, "odd.name": 25}
    )
    assert row_counter.value == 100


@pytest.mark.parametrize(
    ("n_rows", "no_id", "no_age", "expected"),
    [
        (90, 0, 27, []),
        (89, 0, 0, ["customers shrank from 100 to 89 rows"]),
        (0, 0, 0, ["customers shrank from 100 to 0 rows"]),
        (100, 0, 31, ["customers.age went from 10% to 31% null"]),
        (500, 1, 0, ["customers has no customer_id in 1 of its rows"]),
    ],
)
def test_reports_violations_only_beyond_thresholds(n_rows, no_id, no_age, expected):
    previous_stats = TableStats(100, {"customer_id": 0, "age": 10})
    current_stats = TableStats(
        n_rows, {"customer_id": no_id, "age": no_age, "city": n_rows}
    )
    assert (
        list(find_violations(CUSTOMERS, current_stats, previous_stats, ShapeLimits()))
        == expected
    )


def test_one_failing_table_blocks_entire_release(spark, tmp_path):
    output_dir = f"{tmp_path}/out"
    tables = [CUSTOMERS, SESSIONS]

    def run_release(ages, n_sessions, **options):
        write_raw(tmp_path, CUSTOMERS, "age", [(age,) for age in ages])
        write_raw(tmp_path, SESSIONS, "channel", [("Email",)] * n_sessions)
        return checked_table_release(
            spark, str(tmp_path), output_dir, tables, **options
        )

    def count_released_rows():
        return [
            RawTables.of_release(spark, output_dir).read(table).count()
            for table in tables
        ]

    with pytest.raises(FileNotFoundError, match="Nothing has been released"):
        count_released_rows()
    run_release([30, 40], 0)
    assert count_released_rows() == [2, 0]
    with pytest.raises(
        TableCheckError, match="customers.age went from 0% to 100% null"
    ):
        run_release([None] * 3, 5)
    assert (
        count_released_rows() == [2, 0]
        and len(list(tmp_path.glob("out/release-*"))) == 1
    )

    report_df = run_release([None] * 3, 5, limits=ShapeLimits(max_null_rise=1))
    age_stats = index_by_key(
        report_df.filter("table_name = 'customers'"), "column_name"
    )["age"]
    assert count_released_rows() == [3, 5] and age_stats[2:] == (3, 3, 2, 0)
    with pytest.raises(TableCheckError, match="web_sessions would no longer"):
        checked_table_release(spark, str(tmp_path), output_dir, [CUSTOMERS])
