import numpy as np
import pytest

from outreach import CHANNELS
from outreach.functions.numeric import round_half_even
from outreach.operators import budget, evaluation, rule, rule_tuning
from tests.support import index_by_key, create_df

LABEL_SCHEMA = "customer_id string, label_channel string, low_confidence boolean"


def make_top1_predictions(spark, channels):
    return create_df(
        spark, "customer_id string, rank_1 string", list(zip("abcdefgh", channels))
    )


def test_missing_signals_default_to_zero_and_ties_break_by_channel_order(spark):
    counts_df = create_df(
        spark, "customer_id string, tp_Direct_count bigint", list(zip("abc", [4, 2, 0]))
    )
    scored = index_by_key(rule.recommend(counts_df))
    assert [scored[c].score_Direct for c in "abc"] == [0.1667, 0.0833, 0]
    assert [scored[c].confidence for c in "abc"] == [1, 1, 0.1429]
    assert tuple(scored["c"])[1:8] == CHANNELS
    assert (scored["a"].rank_1, scored["a"].rank_2) == ("Direct", "Email")


def test_round_half_even_treats_near_halves_as_ties(spark):
    df = create_df(
        spark, "x double", [(0.00125 + 5e-13,), (0.00135 - 5e-13,), (0.00125 + 1e-11,)]
    )
    rounded = df.selectExpr(round_half_even("x")).collect()
    assert [row[0] for row in rounded] == [0.0012, 0.0014, 0.0013]


def test_evaluation_summary_matches_hand_computed_metrics(spark):
    labels = [
        ("a", "Email", False),
        ("b", "Email", False),
        ("c", "Direct", False),
        ("d", "", True),
    ]
    predictions_df = make_top1_predictions(
        spark, ["Email", "Direct", "Direct", "Email"]
    )
    summary = evaluation.evaluate(
        predictions_df, create_df(spark, LABEL_SCHEMA, labels), top_k=1
    ).first()
    metrics = (
        summary.n_evaluated,
        summary.accuracy,
        summary.macro_f1,
        summary.weighted_f1,
    )
    assert metrics == pytest.approx((3, 2 / 3, 4 / 21, 2 / 3))


def test_evaluate_raises_when_no_customers_match(spark):
    labels_df = create_df(spark, LABEL_SCHEMA, [("z", "Email", False)])
    with pytest.raises(ValueError, match="No customer"):
        evaluation.evaluate(make_top1_predictions(spark, ["Email"]), labels_df, top_k=1)


def test_bootstrap_interval_is_close_to_normal_approximation(spark):
    label_ranks_df = spark.range(2000).selectExpr("nullif(id % 5, 0) AS label_place")
    for row in evaluation.bootstrap_interval(label_ranks_df).collect():
        assert row.estimate == {"accuracy": 0.2, "top3_accuracy": 0.6}[row.metric]
        std_error = (row.estimate * (1 - row.estimate) / 2000) ** 0.5
        normal_ci = (row.estimate - 1.96 * std_error, row.estimate + 1.96 * std_error)
        assert (row.ci_lower, row.ci_upper) == pytest.approx(
            normal_ci, abs=0.6 * std_error
        )


def test_budget_text_is_rounded_from_exact_fractions(spark):
    predictions_df = make_top1_predictions(spark, ["Email"] * 3 + ["Direct"])
    shares = index_by_key(budget.allocate_budget(predictions_df, 10_000.10), "channel")
    formatted = {
        channel: (row.share_text, row.amount_text) for channel, row in shares.items()
    }
    assert formatted == {
        "Email": ("75.00%", "$7,500.08"),
        "Direct": ("25.00%", "$2,500.02"),
    }
    with pytest.raises(ValueError, match="at least 0"):
        budget.allocate_budget(predictions_df, -1)


def test_weight_search_matches_brute_force(spark):
    signals = np.random.default_rng(3).random((300, 7, 6))
    labels = signals[:, :, 5].argmax(axis=1)
    schema = ", ".join(
        [*(f"{name} double" for name in rule.SIGNAL_FEATURES), "label_channel string"]
    )
    df = create_df(
        spark, schema, [(*x.ravel(), CHANNELS[y]) for x, y in zip(signals, labels)]
    )

    def count_correct(weights):
        return int(((signals @ weights).argmax(axis=1) == labels).sum())

    history = [np.array(rule.DEFAULT_WEIGHTS)]
    for _ in range(3):
        history.append(
            max(
                (
                    history[-1] + delta * unit
                    for unit in np.eye(6)
                    for delta in (0.5, -0.5)
                ),
                key=count_correct,
            )
        )
    steps = sorted(rule_tuning.search_weights(df, df, max_steps=3).collect())
    assert steps == [
        (step, *w, count_correct(w), count_correct(w)) for step, w in enumerate(history)
    ]
