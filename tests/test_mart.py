"""Bucketed mart tables join without a shuffle, and point lookups scan very few rows."""

import pyarrow.parquet as pq
import pytest

from outreach.model.training import build_training_set
from outreach.operators import evaluation
from outreach.operators.mart import customer_overview
from outreach.plans.mart import customer_mart_lookup
from outreach.sources.bucketed_tables import BucketedTables
from outreach.vocabulary import CHANNELS, column_key
from tests.support import index_by_key, create_df, physical_plan, count_scanned_rows

N_CUSTOMERS = 200_000
LABEL_SCHEMA = "customer_id string, label_channel string, low_confidence boolean"


def inputs(spark, n=N_CUSTOMERS):
    ids_df = spark.range(n).selectExpr("id", "concat('c', id) AS customer_id")
    count_exprs = (
        f"{count}L AS {prefix}_{column_key(channel)}_count"
        for prefix, count in (("tp", 1), ("sess", 2))
        for channel in CHANNELS
    )
    profile_exprs = (
        "IF(id = 0, NULL, 'New') AS customer_segment",
        "double(id) AS lifetime_value",
    )

    def build_predictions(modulus):
        rank_1_expr = f"IF(id % {modulus} = 0, 'Email', 'Direct') AS rank_1"
        other_exprs = (
            "'YouTube' AS rank_2",
            "'Facebook' AS rank_3",
            f"1 / {modulus} AS confidence",
        )
        return ids_df.selectExpr("customer_id", rank_1_expr, *other_exprs)

    label_rows = [(f"c{k}", "Email", k == 3) for k in range(4)] + [
        ("C0", "Email", False)
    ]
    return {
        "features": ids_df.filter("id != 7").selectExpr(
            "customer_id", *profile_exprs, *count_exprs
        ),
        "labels": create_df(spark, LABEL_SCHEMA, label_rows),
        "rule_predictions": build_predictions(2),
        "model_predictions": build_predictions(3),
    }


@pytest.fixture(scope="module")
def mart(spark, tmp_path_factory):
    tables = BucketedTables(
        spark, f"{tmp_path_factory.mktemp('mart')}/it's here", "large"
    )
    tables.publish(inputs(spark))
    return tables


def test_overview_has_one_row_and_outcome_per_id_in_any_table(mart):
    overview_df = customer_overview(mart.open())
    rows = index_by_key(overview_df.filter("length(customer_id) = 2"))
    assert overview_df.count() == N_CUSTOMERS + 1
    assert rows["c0"][:5] == ("c0", None, 0, 7, 14)
    assert rows["c0"][5:] == ("Email", 1 / 2, "Email", 1 / 3, "Email", False, "both")
    assert rows["C0"] == ("C0", *[None] * 8, "Email", False, "unscored")
    assert rows["c7"][1:6] == (None, None, None, None, "Direct")
    outcomes = [rows[f"c{k}"].outcome for k in range(1, 5)]
    assert outcomes == ["neither", "rule_only", "model_only", "unlabelled"]


def test_joins_on_customer_id_do_not_shuffle(spark, mart):
    tables = {name: df.hint("merge") for name, df in mart.open().items()}
    sql_join = """SELECT /*+ MERGE(f) */ * FROM large_features f
                 JOIN large_model_predictions USING (customer_id)"""
    joined_dfs = [
        customer_overview(mart.open()),
        build_training_set(tables["features"], tables["labels"]),
        evaluation.join_predictions_to_labels(
            tables["rule_predictions"], tables["labels"]
        ),
        spark.sql(sql_join),
    ]
    for plan in map(physical_plan, joined_dfs):
        assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_lookup_reads_one_page_per_scan_and_no_rows_for_missing_id(spark, mart):
    def look_up(*ids):
        return customer_mart_lookup(spark, mart.folder, ids, "looked_up")

    full_scan_df = customer_overview(mart.open()).filter(
        "concat(customer_id, '') = 'c123456'"
    )
    assert look_up("c123456").collect() == full_scan_df.collect() != []
    page_rows = count_scanned_rows(
        spark.table("large_features").filter("customer_id = 'c123456'")
    )
    n_scans = physical_plan(look_up("c123456")).count(") Scan parquet")
    assert (
        0 < page_rows <= N_CUSTOMERS / 200
        and count_scanned_rows(look_up("c123456")) <= n_scans * page_rows
    )
    assert count_scanned_rows(look_up("c123456x")) == 0
    assert look_up("c123456x").collect() == look_up().collect() == []


def test_publish_is_atomic_and_idempotent(spark, tmp_path):
    small_mart = BucketedTables(spark, str(tmp_path), "small")
    tables = inputs(spark, 20)
    for name, df in small_mart.publish(tables).items():
        assert df.dtypes == tables[name].dtypes and index_by_key(df) == index_by_key(
            tables[name]
        )
    files = sorted(tmp_path.rglob("*.parquet"))
    for file in files:
        ids = pq.read_table(file)["customer_id"].to_pylist()
        assert ids == sorted(ids)
    small_mart.publish({name: df.repartition(3) for name, df in tables.items()})
    with pytest.raises(Exception, match="customer_id"):
        small_mart.publish({**inputs(spark, 30), "labels": spark.range(3)})
    assert sorted(tmp_path.rglob("*.parquet")) == files
    assert spark.table("small_rule_predictions").count() == 20
    small_mart.publish(
        {**inputs(spark, 30), "labels": create_df(spark, LABEL_SCHEMA, [])}
    )
    assert spark.table("small_rule_predictions").count() == 30
    assert spark.table("small_labels").count() == 0


def test_unrelated_table_with_conflicting_name_is_not_dropped(spark, mart, tmp_path):
    spark.range(3).write.option("path", str(tmp_path)).saveAsTable("taken_features")
    with pytest.raises(ValueError, match="taken by another table"):
        BucketedTables(spark, mart.folder, "taken").open()
    assert spark.table("taken_features").count() == 3
    with pytest.raises(FileNotFoundError, match="nowhere"):
        customer_mart_lookup(spark, f"{tmp_path}/nowhere", ["c1"])
