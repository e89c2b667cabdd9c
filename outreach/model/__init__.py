"""Next-channel classifier: gradient-boosted trees, or an MLlib random forest or neural network."""

from outreach.model.classifier import ChannelModel
from outreach.model.settings import FULL_SIZE, QUICK_FOREST, ModelSettings
from outreach.model.training import TrainingSet

__all__ = ["FULL_SIZE", "QUICK_FOREST", "ChannelModel", "ModelSettings", "TrainingSet"]
