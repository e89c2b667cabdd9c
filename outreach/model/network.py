"""Score a fitted MLlib neural network in Arrow batches, avoiding per-row vector conversion."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.ml.feature import StandardScalerModel
from pyspark.sql import Column

from outreach.model.scoring import FeatureOverrides, score_batches


def predict_network_probabilities(
    scaler: StandardScalerModel,
    network: MultilayerPerceptronClassificationModel,
    inputs: Column,
    variants: FeatureOverrides = (),
) -> Column:
    """Apply scaling, sigmoid layers and a softmax to `inputs`, matching MLlib up to rounding."""
    mean = scaler.mean.toArray()
    std = scaler.std.toArray()
    scale = np.divide(1, std, out=np.zeros(len(std)), where=std != 0)
    layers = []
    remaining_weights = network.weights.toArray()
    for n_in, n_out in pairwise(network.getLayers()):
        weights, bias, remaining_weights = np.split(
            remaining_weights, [n_in * n_out, (n_in + 1) * n_out]
        )
        layers.append((weights.reshape(n_in, n_out), bias))

    def forward(batch: np.ndarray) -> np.ndarray:
        activations = (batch - mean) * scale
        for layer_index, (weights, bias) in enumerate(layers):
            if layer_index:
                activations = np.exp(-np.logaddexp(0, -activations))
            # Avoid BLAS matmul, whose rounding depends on a row's position in the batch.
            activations = np.einsum("ri,io->ro", activations, weights) + bias
        exp_logits = np.exp(activations - activations.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    return score_batches(forward, inputs, variants)
