"""A NumPy factorisation machine (Rendle, 2010) for binary classification on sparse features."""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np

from spotbook.llm.arrays import segment_sum


class SparseFeatures(NamedTuple):
    """A CSR-style sparse matrix in which row ``i`` has ``counts[i]`` (column, value) entries."""

    columns: np.ndarray
    values: np.ndarray
    counts: np.ndarray

    @classmethod
    def from_entries(cls, num_rows: int, *entries: Sequence[np.ndarray]) -> Self:
        """Build a matrix from groups of (row, column, value) arrays, broadcast within each group."""
        flattened = [map(np.ravel, np.broadcast_arrays(*group)) for group in entries]
        rows, columns, values = map(np.concatenate, zip(*flattened))
        order = np.argsort(rows, kind="stable")
        counts = np.bincount(rows, minlength=num_rows)
        return cls(
            columns[order].astype(np.int32), values[order].astype(np.float32), counts
        )


class FactorisationMachine(NamedTuple):
    """A logistic model whose pairwise feature interactions are dot products of latent factors.

    The sum over all pairs equals half the difference between the squared sum and the sum of
    squares, so the cost per row is linear rather than quadratic in its number of features.
    """

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def untrained(cls, num_features: int, rank: int, rng: np.random.Generator) -> Self:
        """Initialise a model whose predicted probabilities are all close to 0.5."""
        factors = rng.normal(0, 0.01, (rank, num_features))
        return cls(*map(np.float32, (np.zeros(1), np.zeros(num_features), factors)))

    def probabilities(self, features: SparseFeatures) -> np.ndarray:
        """Return the probability of class 1 for each row."""
        return self._forward(features)[0]

    def gradients(self, features: SparseFeatures, labels: np.ndarray) -> Self:
        """Compute the gradients of the mean cross-entropy loss over the rows."""
        probabilities, terms, sums = self._forward(features)
        logit_grads = (probabilities - labels) / len(labels)
        entry_grads = np.repeat(logit_grads, features.counts) * features.values
        leave_one_out_sums = np.repeat(sums, features.counts, axis=1) - terms

        def sum_by_column(values: np.ndarray) -> np.ndarray:
            return np.bincount(features.columns, values, len(self.weights)).astype(
                terms.dtype
            )

        factor_grads = np.stack(
            [
                sum_by_column(entry_grads * factor_sum)
                for factor_sum in leave_one_out_sums
            ]
        )
        return FactorisationMachine(
            logit_grads.sum(keepdims=True), sum_by_column(entry_grads), factor_grads
        )

    def _forward(
        self, features: SparseFeatures
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        columns, values, counts = features
        terms = self.factors.take(columns, axis=1) * values
        sums = segment_sum(terms, counts)
        interactions = (
            (sums * sums).sum(axis=0) - segment_sum((terms * terms).sum(axis=0), counts)
        ) / 2
        logits = (
            self.bias
            + segment_sum(self.weights[columns] * values, counts)
            + interactions
        )
        return 0.5 + 0.5 * np.tanh(logits.astype(np.float64) / 2), terms, sums
