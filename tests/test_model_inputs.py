"""Tests for reading a CSV feature table as model scoring input."""

import pytest

from outreach.sources import artifacts


@pytest.fixture
def path(tmp_path):
    csv_path = tmp_path / "features.csv"
    csv_path.write_text(
        'city,age,visits,customer_id\n"A,\nB",41,3,a\n,inf,,b\nC,2.5,4,c\n'
    )
    return str(csv_path)


def test_known_input_columns_skip_schema_inference(spark, path, monkeypatch):
    inferred_rows = artifacts.read_artifact(spark, path).drop("visits").collect()
    monkeypatch.setattr(artifacts, "infer_types", lambda *_: pytest.fail("Read twice"))
    rows = (
        artifacts.read_artifact(spark, path, ["age", "gender"]).drop("visits").collect()
    )
    assert (
        rows
        == inferred_rows
        == [("A,\nB", 41, "a"), (None, float("inf"), "b"), ("C", 2.5, "c")]
    )


def test_unknown_input_column_type_is_inferred(spark, path):
    assert (
        dict(artifacts.read_artifact(spark, path, ["visits"]).dtypes)["visits"]
        == "bigint"
    )
