"""Jobs behave as specified on empty tables and on corrupt input values."""

import pyarrow.parquet as pq
import pytest

from outreach.sources.schemas import CUSTOMERS, EXPORTED_TABLES
from tests.support import assert_matches_sql, data_dir, run_sql, write_raw
from tests.test_jobs_match_sql import JOBS, STATEMENTS

# Synthetic corruption for testing: each expression replaces about 1 in 60 values.
CORRUPT_VALUE_EXPRS = {
    "double": ["'inf'::DOUBLE", "'-inf'::DOUBLE", "-{}"],
    "string": ["''", "'a\"' || chr(10) || 'b,'"],
    "timestamp_ntz": ["TIMESTAMP '1899-12-30'", "TIMESTAMP '2199-12-31 23:59:59'"],
    "bigint": ["-{}"],
}


@pytest.fixture(scope="module")
def damaged(tmp_path_factory):
    folder = tmp_path_factory.mktemp("damaged")
    for table in EXPORTED_TABLES:
        select_exprs = [table.id_column]
        for name, dtype in list(table.columns.items())[1:]:
            cases = " ".join(
                f"WHEN {i} THEN {expr.format(name)}"
                for i, expr in enumerate(CORRUPT_VALUE_EXPRS[dtype])
            )
            bucket_expr = f"hash({table.id_column}, '{name}') % 60"
            select_exprs.append(f"CASE {bucket_expr} {cases} ELSE {name} END AS {name}")
        corrupt_table = run_sql(
            f"SELECT {', '.join(select_exprs)} FROM {table.name}", data_dir("sf0.001")
        )
        pq.write_table(corrupt_table, folder / f"{table.name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "name",
    [
        "feature_table",
        "channel_labels",
        "rule_recommendations",
        "multi_touch_attribution",
    ],
)
def test_jobs_match_reference_sql_on_corrupt_data(spark, damaged, name):
    assert_matches_sql(JOBS[name](spark, damaged), STATEMENTS[name], damaged)


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("age_histogram", 0),
        ("approx_channel_reach", 1),
        ("event_log_audit", 5),
        ("label_validation_report", 8),
        ("rule_confusion_matrix", 49),
        ("segment_fallback_recommendations", 1),
    ],
)
def test_report_row_counts_with_empty_event_tables(spark, tmp_path, name, n_rows):
    for table in EXPORTED_TABLES:
        write_raw(
            tmp_path, table, table.id_column, [("only",)] if table is CUSTOMERS else []
        )
    assert len(JOBS[name](spark, str(tmp_path)).collect()) == n_rows
