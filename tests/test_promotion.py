"""Monthly model versions are compared fairly, and restarts do not repeat completed work."""

import pytest
from outreach.model import ModelSettings
from outreach.model.registry import PromotionDecision
from outreach.operators.features import build_features

SMALL = ModelSettings(n_rounds=10, min_rows_per_leaf=5, learning_rate=0.2)


def test_challenger_is_not_promoted_on_tie():
    assert not PromotionDecision("2023-09", "2023-07", "2023-08", 9, 9, 4, 4).promoted
