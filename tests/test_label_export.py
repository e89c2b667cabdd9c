"""Tests for writing labels sorted by customer ID."""

from pyspark.sql import functions as F

from outreach.periods import TRAIN
from outreach.plans import labels


def test_sorted_write_computes_labels_only_once(spark, tmp_path, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counting_udf(row_id):
        call_count.add(1)
        return f"c{9 - row_id}"

    labels_df = spark.range(0, 10, 1, 2).select(
        counting_udf("id").alias("customer_id"), F.lit(False).alias("low_confidence")
    )
    monkeypatch.setattr(labels, "build_labels", lambda *_: labels_df)
    written_df = labels.write_labels(
        spark, "unused", TRAIN.labels, str(tmp_path / "labels")
    )
    assert [row.customer_id for row in written_df.collect()] == [
        f"c{n}" for n in range(10)
    ]
    assert call_count.value == 10
