"""Test the rule's whole-stage codegen under Spark's default hugeMethodLimit."""

import re

from outreach.operators import rule
from outreach.sources.storage import materialize

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


def test_generated_methods_stay_below_jit_size_limit(spark, capsys):
    signal_exprs = (
        f"id + {i} AS {name}" for i, name in enumerate(rule.SIGNAL_FEATURES)
    )
    features_df = materialize(
        spark.range(3).selectExpr("string(id) AS customer_id", *signal_exprs), "rows"
    )
    original_limit = spark.conf.get(HUGE_METHOD_LIMIT_KEY)
    spark.conf.unset(HUGE_METHOD_LIMIT_KEY)
    try:
        rule.recommend(features_df).explain("codegen")
    finally:
        spark.conf.set(HUGE_METHOD_LIMIT_KEY, original_limit)
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8_000
