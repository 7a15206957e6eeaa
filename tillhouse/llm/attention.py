"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A bag of instances has one label. Each instance x is encoded as h = tanh(Ex + e) and has the attention logit
w @ (tanh(Vh) * sigmoid(Uh)). The bag's score is a logistic function of the mean of its h, weighted by the
softmax of those logits. Bag i is rows ``offsets[i]:offsets[i + 1]`` of one matrix and must not be empty.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from tillhouse.llm.batches import sizes_to_offsets, concat_ranges


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and hyperparameters for training with Adam."""

    hidden: int = 32
    gates: int = 16
    steps: int = 1200
    bags_per_step: int = 64
    learning_rate: float = 0.01
    weight_decay: float = 1e-4
    seed: int = 0


class Activations(NamedTuple):
    """Forward pass outputs. ``scores`` and ``pooled`` have one row per bag; the others have one per instance."""

    scores: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray


class GatedAttention(NamedTuple):
    """Parameters of the gated attention network."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls,
        instances: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        config: TrainingConfig,
    ) -> Self:
        """Minimize the cross-entropy loss, sampling bags by weight. With no training bags, every score is 0.5."""
        rng = np.random.default_rng(config.seed)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(scale=shape[0] ** -0.5, size=shape)

        hidden_dim, gate_dim = config.hidden, config.gates
        layers = (
            init_weights(instances.shape[1], hidden_dim),
            np.zeros(hidden_dim),
            init_weights(hidden_dim, gate_dim),
            init_weights(hidden_dim, gate_dim),
        )
        network = cls(
            *layers, init_weights(gate_dim), np.zeros(hidden_dim), np.zeros(1)
        )
        first_moments, second_moments = (
            [np.zeros_like(param) for param in network] for _ in range(2)
        )
        bag_sizes = np.diff(offsets)
        for step in range(1, config.steps + 1 if len(labels) else 0):
            bag_indices = rng.choice(
                len(labels),
                config.bags_per_step,
                p=sample_weights / sample_weights.sum(),
            )
            batch = instances[
                concat_ranges(offsets[bag_indices], bag_sizes[bag_indices])
            ]
            gradients = network.gradients(
                batch, sizes_to_offsets(bag_sizes[bag_indices]), labels[bag_indices]
            )
            step_size = (
                config.learning_rate
                * (1 - step / config.steps)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for param, gradient, first_moment, second_moment in zip(
                network, gradients, first_moments, second_moments, strict=True
            ):
                gradient = gradient + config.weight_decay * param
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return network

    def forward(self, instances: np.ndarray, offsets: np.ndarray) -> Activations:
        bag_starts = offsets[:-1]
        bag_sizes = np.diff(offsets)
        encoded = np.tanh(instances @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = sigmoid(encoded @ self.gate)
        attention_logits = (content * gate) @ self.attention
        attention = np.exp(
            attention_logits
            - np.repeat(np.maximum.reduceat(attention_logits, bag_starts), bag_sizes)
        )
        attention /= np.repeat(np.add.reduceat(attention, bag_starts), bag_sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
        return Activations(
            sigmoid(pooled @ self.output + self.output_bias),
            attention,
            pooled,
            encoded,
            content,
            gate,
        )

    def gradients(
        self, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> Self:
        """Return the gradient of the mean cross-entropy loss over the bags with respect to each parameter."""
        scores, attention, pooled, encoded, content, gate = self.forward(
            instances, offsets
        )
        bag_indices = np.repeat(np.arange(len(labels)), np.diff(offsets))
        grad_logits = (scores - labels) / len(labels)
        grad_attention_logits = (
            grad_logits[bag_indices]
            * attention
            * ((encoded - pooled[bag_indices]) @ self.output)
        )
        grad_gated = np.outer(grad_attention_logits, self.attention)
        grad_content = grad_gated * gate * (1 - content**2)
        grad_gate = grad_gated * content * gate * (1 - gate)
        grad_encoded = np.outer(grad_logits[bag_indices] * attention, self.output)
        grad_preactivation = (
            grad_encoded + grad_content @ self.content.T + grad_gate @ self.gate.T
        ) * (1 - encoded**2)
        return type(self)(
            instances.T @ grad_preactivation,
            grad_preactivation.sum(axis=0),
            encoded.T @ grad_content,
            encoded.T @ grad_gate,
            grad_attention_logits @ (content * gate),
            grad_logits @ pooled,
            grad_logits.sum(keepdims=True),
        )
