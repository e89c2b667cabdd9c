"""Features are validated on write and released only if the data quality checks pass."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from outreach.operators.feature_checks import FeatureCheckError, write_with_column_stats
from outreach.plans.features import checked_feature_release, feature_quality_checks
from outreach.sources.releases import get_current_release, read_release
from outreach.sources.schemas import CUSTOMERS
from outreach.sources.storage import materialize
from tests.support import index_by_key, write_raw

HEADER = "customer_id,recency_Email_tp_days,tp_Email_count\n"


@pytest.fixture
def release(spark, tmp_path):
    write_raw(tmp_path, CUSTOMERS, "customer_id", [("a",), ("b",)])

    def run_release(csv_rows):
        (tmp_path / "in.csv").write_text(HEADER + csv_rows)
        return checked_feature_release(
            spark, str(tmp_path), f"{tmp_path}/out", features_path=f"{tmp_path}/in.csv"
        )

    return run_release


def test_write_with_column_stats_computes_each_row_once(spark):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    age_expr = "CASE id WHEN 3 THEN double('nan') WHEN 4 THEN double('inf') WHEN 5 THEN NULL ELSE id END"
    df = spark.range(100).mapInArrow(count_rows, "id long")
    df = df.select(
        F.col("id").cast("string").alias("customer_id"), F.expr(age_expr).alias("age")
    )
    _, stats_df = write_with_column_stats(df, partial(materialize, name="rows"))
    assert index_by_key(stats_df, "feature_name")["age"][1:] == (100, 2, 1, 0, 99)
    assert row_counter.value == 100


def test_failed_checks_block_release_and_preserve_previous_release(
    spark, release, tmp_path
):
    with pytest.raises(FeatureCheckError, match=r"row_count \(observed 0\)"):
        release("")
    with pytest.raises(FileNotFoundError):
        read_release(spark, f"{tmp_path}/out")
    release_checks = release("a,155,1\nb,0,1\n")
    standalone_checks = feature_quality_checks(
        spark, str(tmp_path), f"{tmp_path}/in.csv"
    )
    assert sorted(release_checks.collect()) == sorted(standalone_checks.collect())
    with pytest.raises(FeatureCheckError, match="infinite_values.*missing_values"):
        release("a,1,inf\nb,2,\n")
    assert sorted(read_release(spark, f"{tmp_path}/out").collect()) == [
        ("a", 155, 1),
        ("b", 0, 1),
    ]
    metadata = get_current_release(spark, f"{tmp_path}/out").facts
    assert (metadata["n_rows"], metadata["n_columns"]) == (2, 3)
    assert len(list((tmp_path / "out").glob("release-*"))) == 1


@pytest.mark.parametrize(("recency", "observed"), [("155.9", 156), ("1e19", 2**63 - 1)])
def test_recency_beyond_feature_window_fails_checks(
    spark, release, tmp_path, recency, observed
):
    error_pattern = rf"failed: max_channel_recency \(observed {observed}\)$"
    with pytest.raises(FeatureCheckError, match=error_pattern):
        release(f"a,{recency},1\nb,0,1\n")
    with pytest.raises(FeatureCheckError, match=error_pattern):
        feature_quality_checks(spark, str(tmp_path), f"{tmp_path}/in.csv")
