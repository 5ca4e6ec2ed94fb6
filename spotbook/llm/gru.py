"""A NumPy bidirectional GRU (Cho et al., 2014) for per-byte classification.

Gates and candidate states use the softsign activation ``x / (1 + |x|)``, which is shaped like tanh
but much cheaper. The reset gate is applied after the recurrent matrix product. Both directions are
computed in the same array operations, with axes (step, direction, unit, window) where applicable.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from spotbook.llm.training import softmax

# Right-pads a window. Its input weights stay zero, so the backward state stays zero over padding.
PADDING_ID = 256


class _StepCache(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


class BiGru(NamedTuple):
    """Bidirectional GRU weights, stacked per direction as update gate, reset gate and candidate."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, units: int, num_classes: int, rng: np.random.Generator) -> Self:
        """Initialise a network with small random weights and ``units`` hidden units per direction."""
        inputs = rng.normal(0, 0.3, (2, PADDING_ID + 1, 3 * units))
        inputs[:, PADDING_ID] = 0
        recurrent = rng.normal(0, units**-0.5, (2, 3 * units, units))
        outputs = rng.normal(0, units**-0.5, (2, num_classes, units))
        return cls(
            *map(np.float32, (inputs, recurrent, outputs, np.zeros((num_classes, 1))))
        )

    def label(self, input_ids: np.ndarray) -> np.ndarray:
        """Predict probabilities shaped (position, class, window) from (position, window) ids."""
        return self._probabilities(
            np.stack([self.outputs @ s.state for s in self._run(input_ids)])
        )

    def gradients(self, input_ids: np.ndarray, labels: np.ndarray) -> Self:
        """Backpropagate the mean per-byte cross-entropy through time, with one label per window."""
        steps = list(self._run(input_ids))
        states = np.stack([step.state for step in steps])
        logit_grads = self._probabilities(self.outputs @ states)
        logit_grads[:, labels, np.arange(len(labels))] -= 1
        valid_mask = input_ids != PADDING_ID
        logit_grads *= (valid_mask / valid_mask.sum()).astype(logit_grads.dtype)[
            :, None
        ]
        step_logit_grads = _stack_bidirectional(logit_grads)
        output_grads = self.outputs.mT @ step_logit_grads

        units = states.shape[2]
        input_grads = []
        recurrent_grads = []
        carry_grad = np.zeros_like(states[0])
        for step, output_grad in zip(reversed(steps), output_grads[::-1]):
            state_grad = carry_grad + output_grad
            update = step.gates[:, :units]
            reset = step.gates[:, units:]
            candidate_grad = state_grad * update * (1 - np.abs(step.candidate)) ** 2
            gate_grads = np.hstack(
                [
                    state_grad * (step.candidate - step.before),
                    candidate_grad * step.recalled,
                ]
            )
            gate_grads *= 2 * np.minimum(step.gates, 1 - step.gates) ** 2
            input_grads.append(np.hstack([gate_grads, candidate_grad]))
            recurrent_grads.append(np.hstack([gate_grads, candidate_grad * reset]))
            carry_grad = (
                state_grad * (1 - update) + self.recurrent.mT @ recurrent_grads[-1]
            )

        prev_states = np.stack([step.before for step in steps])
        return BiGru(
            inputs=self._sum_by_symbol(
                _stack_bidirectional(input_ids), np.stack(input_grads[::-1])
            ),
            recurrent=(np.stack(recurrent_grads[::-1]) @ prev_states.mT).sum(axis=0),
            outputs=(step_logit_grads @ states.mT).sum(axis=0),
            bias=logit_grads.sum(axis=(0, 2))[:, None],
        )

    def _run(self, input_ids: np.ndarray) -> Iterator[_StepCache]:
        units = self.recurrent.shape[2]
        embeddings = self.inputs.reshape(-1, 3 * units)
        state = np.zeros((2, units, input_ids.shape[1]), embeddings.dtype)
        for indices in _stack_bidirectional(input_ids) + np.array(
            [[0], [PADDING_ID + 1]]
        ):
            input_proj = embeddings.take(indices, axis=0).mT
            hidden_proj = self.recurrent @ state
            gates = hidden_proj[:, : 2 * units]
            candidate_proj = hidden_proj[:, 2 * units :]
            gates = _softsign(gates + input_proj[:, : 2 * units])
            gates *= 0.5
            gates += 0.5
            candidate = _softsign(
                gates[:, units:] * candidate_proj + input_proj[:, 2 * units :]
            )
            prev_state = state
            state = state + gates[:, :units] * (candidate - state)
            yield _StepCache(prev_state, gates, candidate_proj, candidate, state)

    def _probabilities(self, logits: np.ndarray) -> np.ndarray:
        return softmax(logits[:, 0] + logits[::-1, 1] + self.bias, axis=1)

    def _sum_by_symbol(self, input_ids: np.ndarray, grads: np.ndarray) -> np.ndarray:
        indices = (
            np.arange(self.inputs.size)
            .reshape(self.inputs.shape)[[[0], [1]], input_ids]
            .mT
        )
        sums = np.bincount(indices.ravel(), grads.ravel(), self.inputs.size)
        sums = sums.reshape(self.inputs.shape).astype(grads.dtype)
        sums[:, PADDING_ID] = 0
        return sums


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


def _softsign(values: np.ndarray) -> np.ndarray:
    """Compute ``values / (1 + |values|)`` in place."""
    divisor = np.abs(values)
    divisor += 1
    values /= divisor
    return values
