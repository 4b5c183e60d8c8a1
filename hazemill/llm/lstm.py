"""A NumPy bidirectional LSTM for binary sequence labelling.

Variable-length sequences are batched without padding: timestep t processes the t-th item of every
sequence that is long enough, counting from the start in one direction and the end in the other.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from hazemill.llm.arrays import lengths_to_offsets

_DIRECTION_INDICES = np.arange(2)[:, None]

# Decay rates for Adam's first and second moment estimates (beta1, beta2).
_MOMENTUM, _SCALE_MOMENTUM = 0.9, 0.99


class BiLstm:
    """A dense embedding layer, forward and backward LSTMs, and a logistic output over all three."""

    def __init__(
        self, num_features: int, embed_dim: int = 32, memory: int = 16, seed: int = 0
    ) -> None:
        rng = np.random.default_rng(seed)

        def init_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        gate_bias = np.zeros((2, 1, 4 * memory), np.float32)
        gate_bias[..., memory : 2 * memory] = 1
        self._memory = memory
        self.weights = {
            "dense": init_normal(0.05, num_features, embed_dim),
            "dense_bias": init_normal(0, embed_dim),
            "gates": init_normal(embed_dim**-0.5, 2, embed_dim + memory, 4 * memory),
            "gate_bias": gate_bias,
            "output": init_normal(0.1, embed_dim + 2 * memory),
            "output_bias": init_normal(0, 1),
        }

    @classmethod
    def from_weights(cls, weights: dict[str, np.ndarray]) -> "BiLstm":
        """Build a model from existing `weights`."""
        model = cls(*weights["dense"].shape, memory=weights["gates"].shape[-1] // 4)
        model.weights = weights
        return model

    def embed(self, features: np.ndarray) -> np.ndarray:
        return np.tanh(features @ self.weights["dense"] + self.weights["dense_bias"])

    def log_odds(self, embeddings: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the positive-class logit for each item in sequences of the given `lengths`."""
        return (
            self._read(embeddings, lengths) @ self.weights["output"]
            + self.weights["output_bias"]
        )

    def fit(
        self,
        sequences: Sequence[tuple[np.ndarray, np.ndarray]],
        steps: int,
        noise_std: np.ndarray | float = 0.0,
        batch_size: int = 24,
        learning_rate: float = 0.02,
    ) -> None:
        """Train on (features, labels) pairs with Adam, decaying the learning rate linearly to zero.

        `noise_std` is the standard deviation of the Gaussian noise added to each feature, which is
        resampled at every step.
        """
        rng = np.random.default_rng(0)
        first_moments, second_moments = (
            {name: 0.0 for name in self.weights} for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch_idx = rng.choice(len(sequences), batch_size)
            features, labels = zip(*(sequences[index] for index in batch_idx))
            lengths = np.array([len(sequence) for sequence in labels])
            features = np.vstack(features)
            features += noise_std * rng.standard_normal(features.shape, np.float32)
            grads = self.gradients(features, lengths, np.concatenate(labels))
            bias_correction = (1 - _SCALE_MOMENTUM**step) ** 0.5 / (1 - _MOMENTUM**step)
            step_size = learning_rate * (1 - (step - 1) / steps) * bias_correction
            for name, grad in grads.items():
                first_moments[name] = (
                    _MOMENTUM * first_moments[name] + (1 - _MOMENTUM) * grad
                )
                second_moments[name] = (
                    _SCALE_MOMENTUM * second_moments[name]
                    + (1 - _SCALE_MOMENTUM) * grad**2
                )
                self.weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-6)
                )

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the mean cross-entropy gradient for each weight by backpropagation through time."""
        embeddings, tape = self.embed(features), []
        encoded = self._read(embeddings, lengths, tape)
        probs = _sigmoid(encoded @ self.weights["output"] + self.weights["output_bias"])
        d_logits = (probs - labels) / len(labels)
        embed_dim = embeddings.shape[1]
        d_embeddings, d_states = np.hsplit(
            np.outer(d_logits, self.weights["output"]), [embed_dim]
        )
        d_states = np.stack(np.hsplit(d_states, 2))

        grads = {
            name: np.zeros_like(self.weights[name]) for name in ("gates", "gate_bias")
        }
        d_hidden, d_cell = np.zeros(
            (2, 2, len(lengths), self._memory), embeddings.dtype
        )
        for (
            item_idx,
            inputs,
            prev_cell,
            (input_gate, forget_gate, output_gate),
            candidate,
            cell_tanh,
        ) in reversed(tape):
            active = np.s_[:, : item_idx.shape[1]]
            d_hidden_t = d_hidden[active] + d_states[_DIRECTION_INDICES, item_idx]
            d_cell_t = d_cell[active] + d_hidden_t * output_gate * (1 - cell_tanh**2)
            d_gates = np.concatenate(
                [
                    d_cell_t * candidate * input_gate * (1 - input_gate),
                    d_cell_t * prev_cell * forget_gate * (1 - forget_gate),
                    d_hidden_t * cell_tanh * output_gate * (1 - output_gate),
                    d_cell_t * input_gate * (1 - candidate**2),
                ],
                axis=2,
            )
            grads["gates"] += inputs.swapaxes(1, 2) @ d_gates
            grads["gate_bias"] += d_gates.sum(axis=1, keepdims=True)
            d_inputs = d_gates @ self.weights["gates"].swapaxes(1, 2)
            for direction in range(2):
                d_embeddings[item_idx[direction]] += d_inputs[direction, :, :embed_dim]
            d_hidden[active], d_cell[active] = (
                d_inputs[..., embed_dim:],
                d_cell_t * forget_gate,
            )

        d_dense = d_embeddings * (1 - embeddings**2)
        return grads | {
            "dense": features.T @ d_dense,
            "dense_bias": d_dense.sum(axis=0),
            "output": encoded.T @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }

    def _read(
        self, embeddings: np.ndarray, lengths: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Return each embedding concatenated with its forward and backward hidden states.

        If `tape` is given, each timestep's activations are appended to it for backpropagation.
        """
        hidden_size = self._memory
        states = np.zeros((2, len(embeddings), hidden_size), embeddings.dtype)
        hidden, cell = np.zeros((2, 2, len(lengths), hidden_size), embeddings.dtype)
        for item_idx in _iter_timesteps(lengths):
            active = np.s_[:, : item_idx.shape[1]]
            inputs = np.concatenate([embeddings[item_idx], hidden[active]], axis=2)
            preactivations = inputs @ self.weights["gates"] + self.weights["gate_bias"]
            gates = _sigmoid(preactivations[..., : 3 * hidden_size])
            candidate = np.tanh(preactivations[..., 3 * hidden_size :])
            input_gate = gates[..., :hidden_size]
            forget_gate = gates[..., hidden_size:-hidden_size]
            output_gate = gates[..., -hidden_size:]
            prev_cell = cell[active]
            cell = forget_gate * prev_cell + input_gate * candidate
            cell_tanh = np.tanh(cell)
            states[_DIRECTION_INDICES, item_idx] = hidden = output_gate * cell_tanh
            if tape is not None:
                tape.append(
                    (
                        item_idx,
                        inputs,
                        prev_cell,
                        (input_gate, forget_gate, output_gate),
                        candidate,
                        cell_tanh,
                    )
                )
        return np.hstack([embeddings, *states])


def _iter_timesteps(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the forward and backward item indices for each timestep.

    Sequences are ordered longest first, so the active ones always form a prefix of the batch.
    """
    order = np.argsort(-lengths, kind="stable")
    offsets = lengths_to_offsets(lengths)
    start_idx = np.stack([offsets[:-1][order], offsets[1:][order] - 1])
    for step, num_active in enumerate(
        len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    ):
        yield start_idx[:, :num_active] + [[step], [-step]]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
