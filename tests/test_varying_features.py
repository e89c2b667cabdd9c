"""Test that constant features are detected exactly, without a full scan of every varying feature."""

from outreach.operators import feature_checks


def test_only_initially_constant_features_are_fully_scanned(spark, monkeypatch):
    features_df = spark.range(0, 5000, 1, 1).selectExpr(
        "int(id = 4999) AS late",
        "id AS early",
        "1 AS constant",
        "IF(id % 2 = 0, double('NaN'), 1) AS gappy",
    )
    scans = []
    original_column_stats = feature_checks.column_stats

    def spy_column_stats(df, columns, *args):
        scans.append((df.count(), list(columns)))
        return original_column_stats(df, columns, *args)

    monkeypatch.setattr(feature_checks, "column_stats", spy_column_stats)
    assert feature_checks.varying_features(features_df) == ["late", "early"]
    assert [columns for n_rows, columns in scans if n_rows == 5000] == [
        ["late", "constant", "gappy"]
    ]
