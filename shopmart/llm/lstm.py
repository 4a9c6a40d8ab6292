"""A small bidirectional LSTM for sequence labelling, implemented in NumPy.

Variable-length sequences are packed without padding. They are sorted by descending length, so the
active sequences at each time step always form a prefix of the batch.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from shopmart.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from shopmart.llm.boosting import sigmoid


class _StepSchedule:
    """Input row indices for each time step, in the forward and backward directions."""

    def __init__(self, lengths: np.ndarray):
        order = np.argsort(-lengths, kind="stable")
        batch_sizes = np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=0))
        )
        seq_ids = order[concat_ranges(0, batch_sizes)]
        steps = parent_indices(batch_sizes)
        offsets = lengths_to_offsets(lengths)
        self.rows = np.stack(
            [offsets[seq_ids] + steps, offsets[seq_ids + 1] - 1 - steps]
        )
        self.steps = [
            slice(start, stop)
            for start, stop in pairwise(lengths_to_offsets(batch_sizes).tolist())
        ]


class BiLstm:
    """A dense layer, an LSTM in each direction, and a logistic output over all three.

    The weights of the two directions are stacked so that one matrix multiplication computes both.
    """

    def __init__(
        self, input_dim: int, embed_dim: int = 32, hidden_dim: int = 16, seed: int = 0
    ):
        self._random = np.random.default_rng(seed)
        self._hidden = hidden_dim
        shapes = {
            "embed": (input_dim, embed_dim),
            "input": (2, embed_dim, 4 * hidden_dim),
            "recurrent": (2, hidden_dim, 4 * hidden_dim),
            "from_states": (2, hidden_dim, 1),
            "from_embedding": (embed_dim, 1),
        }
        weights = {
            name: self._random.normal(0, s[-2] ** -0.5, s) for name, s in shapes.items()
        }
        # Gate order: input, forget, output, candidate. The forget bias starts at 1 to retain state.
        weights["gate_bias"] = np.tile(np.repeat([0, 1, 0, 0], hidden_dim), (2, 1, 1))
        weights |= {"embed_bias": np.zeros(embed_dim), "bias": np.zeros(1)}
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def _forward(self, inputs: np.ndarray, schedule: _StepSchedule):
        weights, hidden_dim = self.weights, self._hidden
        embedded = np.maximum(inputs @ weights["embed"] + weights["embed_bias"], 0)
        gates = embedded[schedule.rows] @ weights["input"] + weights["gate_bias"]
        states, cells = np.zeros((2, 2, len(inputs), hidden_dim), embedded.dtype)
        state = cell = np.zeros_like(states[:, schedule.steps[0]])
        for step in schedule.steps:
            step_gates = gates[:, step]
            batch_size = step.stop - step.start
            step_gates += state[:, :batch_size] @ weights["recurrent"]
            step_gates[..., : 3 * hidden_dim] = sigmoid(
                step_gates[..., : 3 * hidden_dim]
            )
            step_gates[..., 3 * hidden_dim :] = np.tanh(
                step_gates[..., 3 * hidden_dim :]
            )
            input_gate, forget_gate, output_gate, candidate = self._split(step_gates)
            cells[:, step] = cell = (
                forget_gate * cell[:, :batch_size] + input_gate * candidate
            )
            states[:, step] = state = output_gate * np.tanh(cell)
        logits = embedded @ weights["from_embedding"] + weights["bias"]
        for indices, direction_logits in zip(
            schedule.rows, states @ weights["from_states"]
        ):
            logits[indices] += direction_logits
        return sigmoid(logits[:, 0]), embedded, gates, states, cells

    def _split(self, gates: np.ndarray) -> list[np.ndarray]:
        return [gates[..., i * self._hidden : (i + 1) * self._hidden] for i in range(4)]

    def predict(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of the concatenated sequences."""
        return (
            self._forward(inputs, _StepSchedule(lengths))[0]
            if len(inputs)
            else np.empty(0)
        )

    def gradients(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> dict:
        """Compute gradients of the mean logistic loss. Rows labelled NaN only provide context."""
        weights = self.weights
        schedule = _StepSchedule(lengths)
        probs, embedded, gates, states, cells = self._forward(inputs, schedule)
        d_logits = np.nan_to_num(probs - labels)[:, None] / len(inputs)
        prev_states = np.zeros_like(states)
        prev_cells = np.zeros_like(cells)
        d_states = d_logits[schedule.rows] * weights["from_states"].swapaxes(1, 2)
        d_cells = np.zeros_like(cells)
        d_gates = np.empty_like(gates)
        for prev_step, step in reversed(list(pairwise([None, *schedule.steps]))):
            if prev_step:
                prev_step = slice(
                    prev_step.start, prev_step.start + step.stop - step.start
                )
                prev_states[:, step] = states[:, prev_step]
                prev_cells[:, step] = cells[:, prev_step]
            input_gate, forget_gate, output_gate, candidate = self._split(
                gates[:, step]
            )
            tanh_cell = np.tanh(cells[:, step])
            d_cell = d_cells[:, step] + d_states[:, step] * output_gate * (
                1 - tanh_cell**2
            )
            gate_grads = [
                d_cell * candidate * input_gate * (1 - input_gate),
                d_cell * prev_cells[:, step] * forget_gate * (1 - forget_gate),
                d_states[:, step] * tanh_cell * output_gate * (1 - output_gate),
                d_cell * input_gate * (1 - candidate**2),
            ]
            d_gates[:, step] = np.concatenate(gate_grads, axis=2)
            if prev_step:
                d_cells[:, prev_step] = d_cell * forget_gate
                d_states[:, prev_step] += d_gates[:, step] @ weights[
                    "recurrent"
                ].swapaxes(1, 2)
        d_embedded = d_logits * weights["from_embedding"].T
        for indices, grad in zip(
            schedule.rows, d_gates @ weights["input"].swapaxes(1, 2)
        ):
            d_embedded[indices] += grad
        d_embedded *= embedded > 0
        return {
            "embed": inputs.T @ d_embedded,
            "embed_bias": d_embedded.sum(axis=0),
            "input": embedded[schedule.rows].swapaxes(1, 2) @ d_gates,
            "recurrent": prev_states.swapaxes(1, 2) @ d_gates,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "from_states": states.swapaxes(1, 2) @ d_logits[schedule.rows],
            "from_embedding": embedded.T @ d_logits,
            "bias": d_logits.sum(axis=0),
        }

    def fit(
        self,
        sequences: Sequence[np.ndarray],
        labels: Sequence[np.ndarray],
        updates: int,
        batch_size: int = 24,
        learning_rate: float = 0.02,
    ) -> None:
        """Train with Adam (Kingma and Ba, 2015) on random batches, with learning rate decay."""
        first_moments, second_moments = (
            {name: 0.0 for name in self.weights} for _ in range(2)
        )
        for step in range(1, updates + 1):
            batch_indices = self._random.integers(len(sequences), size=batch_size)
            inputs = np.concatenate([sequences[i] for i in batch_indices])
            targets = np.concatenate([labels[i] for i in batch_indices])
            lengths = np.array([len(sequences[i]) for i in batch_indices])
            bias_correction = (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            step_size = (
                learning_rate * bias_correction * min(1, 2 * (1 - step / (updates + 1)))
            )
            for name, grad in self.gradients(inputs, lengths, targets).items():
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * grad
                second_moments[name] = 0.99 * second_moments[name] + 0.01 * grad**2
                self.weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-8)
                )
