"""Tests for converting class probabilities into ranked predictions."""

import re

from outreach.model import ChannelModel, ModelSettings
from outreach.sources.storage import materialize

# HotSpot does not JIT-compile methods with more than this many bytes of bytecode.
HUGE_METHOD_LIMIT = 8000


def test_prediction_ranking_codegen_stays_under_jit_limit(spark, capsys, monkeypatch):
    probabilities_expr = "array(0.1D, 0.3D, 0.3D, 0.2D, 0.1D, 0D, 0D) AS chances"
    scored_df = materialize(
        spark.range(1).selectExpr("'a' AS customer_id", probabilities_expr), "scored"
    )
    monkeypatch.setattr(ChannelModel, "chances", lambda *_: scored_df)
    predictions_df = ChannelModel([], None, ModelSettings()).predict(scored_df)
    assert predictions_df.first()[:6] == (
        "a",
        "Email",
        "Facebook",
        "Google Ads",
        0.3,
        0,
    )
    predictions_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < HUGE_METHOD_LIMIT
