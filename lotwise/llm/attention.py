"""A multiple-instance network with gated attention (Ilse, Tomczak and Welling, ICML 2018).

A *bag* is the group of instances (feature rows) between two consecutive bounds, and only bags have
labels. Each instance is encoded, gated attention weights the encodings within each bag, and a
linear layer scores the weighted mean.
"""

from typing import NamedTuple

import numpy as np

from lotwise.llm import buffers

_HIDDEN, _GATE = 24, 12
_STEPS, _BATCH_BAGS = 1200, 48
_LEARNING_RATE, _DECAY = 0.01, 0.004


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Activations(NamedTuple):
    """Forward pass outputs: four per-instance arrays followed by two per-bag arrays."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class Network(NamedTuple):
    """The weights of the network, or their gradients."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    focus: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(
        cls, num_features: int, base_rate: float, rng: np.random.Generator
    ) -> "Network":
        """Initialize random weights such that every bag scores ``base_rate``."""

        def sample(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        gate = sample(_HIDDEN, _GATE), sample(_HIDDEN, _GATE), sample(_GATE)
        bias = np.log([base_rate / (1 - base_rate)])
        return cls(
            sample(num_features, _HIDDEN),
            np.zeros(_HIDDEN),
            *gate,
            np.zeros(_HIDDEN),
            bias
        )

    def forward(self, features: np.ndarray, bounds: np.ndarray) -> Activations:
        """Run a forward pass to score each bag. Bags must not be empty."""
        bag_ids = buffers.bounds_to_group_ids(bounds)
        bag_starts = bounds[:-1]
        encoded = np.tanh(features @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = sigmoid(encoded @ self.gate)
        logits = (content * gate) @ self.focus
        attention = np.exp(logits - np.maximum.reduceat(logits, bag_starts)[bag_ids])
        attention /= np.add.reduceat(attention, bag_starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
        scores = sigmoid(pooled @ self.output + self.output_bias)
        return Activations(encoded, content, gate, attention, pooled, scores)

    def gradients(
        self, features: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> "Network":
        """Compute the gradients of the mean cross-entropy loss over labelled bags."""
        encoded, content, gate, attention, pooled, scores = self.forward(
            features, bounds
        )
        bag_ids = buffers.bounds_to_group_ids(bounds)
        error = (scores - labels) / len(labels)
        grad_logits = (
            attention * error[bag_ids] * ((encoded - pooled[bag_ids]) @ self.output)
        )
        grad_product = np.outer(grad_logits, self.focus)
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_encoded = np.outer(attention * error[bag_ids], self.output)
        grad_encoded += grad_content @ self.content.T + grad_gate @ self.gate.T
        grad_encoded *= 1 - encoded**2
        return Network(
            features.T @ grad_encoded,
            grad_encoded.sum(axis=0),
            encoded.T @ grad_content,
            encoded.T @ grad_gate,
            grad_logits @ (content * gate),
            error @ pooled,
            error.sum(keepdims=True),
        )


def train(
    features: np.ndarray, bounds: np.ndarray, labels: np.ndarray, seed: int = 0
) -> Network:
    """Train a network with Adam on mini-batches of bags. With no bags, it always predicts 0.5."""
    rng = np.random.default_rng(seed)
    network = Network.initial(
        features.shape[1], (labels.sum() + 1) / (len(labels) + 2), rng
    )
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    sizes = np.diff(bounds)
    for step in range(1, _STEPS + 1 if len(labels) else 0):
        bags = rng.integers(len(labels), size=_BATCH_BAGS)
        batch = features[buffers.concat_ranges(bounds[bags], sizes[bags])].astype(
            np.float64
        )
        gradients = network.gradients(
            batch, buffers.counts_to_bounds(sizes[bags]), labels[bags]
        )
        lr = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weights, gradient, (mean, mean_sq) in zip(
            network, gradients, moments, strict=True
        ):
            gradient += _DECAY * weights
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.001 * (gradient**2 - mean_sq)
            weights -= lr * mean / (np.sqrt(mean_sq) + 1e-8)
    return network
