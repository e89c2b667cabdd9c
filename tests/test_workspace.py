"""Test which intermediate tables a workspace writes when training a model."""

from pyspark.sql import DataFrameWriter

from outreach.periods import explode_windows
from outreach.plans import workspace


def test_features_are_written_once_per_split(spark, tmp_path, monkeypatch):
    customers_df = spark.range(3).selectExpr("string(id) AS customer_id")
    written_tables = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path, **options):
        written_tables.append(path.rpartition("/")[2])
        original_parquet(writer, path, **options)

    ws = workspace.Workspace(spark, "unused", str(tmp_path))
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    monkeypatch.setattr(
        workspace,
        "build_features",
        lambda _, windows: explode_windows(customers_df, windows),
    )
    monkeypatch.setattr(ws, "trained_model", lambda _: ws.features(ws.train))
    assert [df.count() for df in ws.model_and_holdout()] == [3, 3]
    assert sorted(written_tables) == ["features_holdout", "features_train"]
