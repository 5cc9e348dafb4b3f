"""A gated-attention network that classifies bags of instances (Ilse, Tomczak and Welling, 2018)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from courtledger.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

_BATCH_SIZE = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Activations(NamedTuple):
    """Forward pass outputs: four per-instance arrays followed by two per-bag arrays."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


class AttentionNetwork(NamedTuple):
    """Model weights. Rows of ``x`` are instances, which ``offsets`` splits into non-empty bags."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    relevance: np.ndarray
    classifier: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, n_features: int, width: int, rng: np.random.Generator
    ) -> AttentionNetwork:
        def init_layer(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.5 / np.sqrt(shape[0]), shape)

        attn_dim = width // 2
        attention = (
            init_layer(width, attn_dim),
            init_layer(width, attn_dim),
            init_layer(attn_dim),
        )
        return cls(
            init_layer(n_features, width),
            np.zeros(width),
            *attention,
            init_layer(width),
            np.zeros(1),
        )

    def forward(self, x: np.ndarray, offsets: np.ndarray) -> Activations:
        bag_starts = offsets[:-1]
        bag_ids = offsets_to_row_indices(offsets)
        encoded = np.tanh(x @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = _sigmoid(encoded @ self.gate)
        scores = (content * gate) @ self.relevance
        attention = np.exp(scores - np.maximum.reduceat(scores, bag_starts)[bag_ids])
        attention /= np.add.reduceat(attention, bag_starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
        probability = _sigmoid(pooled @ self.classifier + self.bias)
        return Activations(encoded, content, gate, attention, pooled, probability)

    def gradient(
        self, x: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> AttentionNetwork:
        """Compute the gradient of the mean log loss over bags with respect to each weight."""
        encoded, content, gate, attention, pooled, probability = self.forward(
            x, offsets
        )
        bag_ids = offsets_to_row_indices(offsets)
        grad_logits = (probability - labels) / len(labels)
        weighted_grad = attention * grad_logits[bag_ids]
        grad_scores = weighted_grad * ((encoded - pooled[bag_ids]) @ self.classifier)
        grad_product = np.outer(grad_scores, self.relevance)
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_encoded = np.outer(weighted_grad, self.classifier)
        grad_encoded += grad_content @ self.content.T + grad_gate @ self.gate.T
        grad_preactivation = grad_encoded * (1 - encoded**2)
        return AttentionNetwork(
            encoder=x.T @ grad_preactivation,
            encoder_bias=grad_preactivation.sum(axis=0),
            content=encoded.T @ grad_content,
            gate=encoded.T @ grad_gate,
            relevance=grad_scores @ (content * gate),
            classifier=grad_logits @ pooled,
            bias=grad_logits.sum(keepdims=True),
        )


def train(
    x: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    width: int,
    steps: int,
    seed: int,
) -> AttentionNetwork:
    """Train a network on binary bag labels with Adam. With no bags, it always predicts 0.5."""
    rng = np.random.default_rng(seed)
    network = AttentionNetwork.random(x.shape[1], width, rng)
    if not len(labels):
        return network._replace(classifier=np.zeros(width))
    first_moments = [np.zeros_like(weights) for weights in network]
    second_moments = [np.zeros_like(weights) for weights in network]
    for step in range(1, steps + 1):
        bag_ids = rng.choice(len(labels), min(_BATCH_SIZE, len(labels)), replace=False)
        starts = offsets[bag_ids]
        stops = offsets[bag_ids + 1]
        grads = network.gradient(
            x[concat_ranges(starts, stops)],
            lengths_to_offsets(stops - starts),
            labels[bag_ids],
        )
        lr = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, grad, m, v in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            grad += _WEIGHT_DECAY * weights
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= lr * m / (np.sqrt(v) + 1e-8)
    return network
