"""A second-order factorization machine on sparse rows (Rendle, "Factorization Machines", 2010).

Parameters are stored in one matrix with a row per feature: its linear weight, then its latent
factors. A pairwise interaction is the inner product of two features' factors. The last row holds
the bias.
"""

from typing import NamedTuple, Self

import numpy as np

from ledgerlog.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)


class SparseRows(NamedTuple):
    """Rows in CSR format: row ``n`` spans ``offsets[n]`` to ``offsets[n + 1]``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> Self:
        """Return the rows at the given indices."""
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        positions = concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths),
            self.features[positions],
            self.values[positions],
        )


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column, n_groups) for column in values.T]
    )


def _forward(
    params: np.ndarray, rows: SparseRows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the logits, each entry's parameters scaled by its value, and their sums per row."""
    n_rows = len(rows.offsets) - 1
    row_indices = offsets_to_row_indices(rows.offsets)
    terms = params[rows.features] * rows.values[:, None]
    row_sums = _sum_by_group(row_indices, terms, n_rows)
    sum_squares = np.bincount(
        row_indices, np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), n_rows
    )
    interactions = (np.square(row_sums[:, 1:]).sum(axis=1) - sum_squares) / 2
    return params[-1, 0] + row_sums[:, 0] + interactions, terms, row_sums


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def predict_probabilities(params: np.ndarray, rows: SparseRows) -> np.ndarray:
    """Return the positive-class probability for each row."""
    return _sigmoid(_forward(params, rows)[0])


def gradient(
    params: np.ndarray, rows: SparseRows, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the weighted logistic loss, summed over rows."""
    logits, terms, row_sums = _forward(params, rows)
    errors = sample_weights * (_sigmoid(logits) - labels)
    row_indices = offsets_to_row_indices(rows.offsets)
    entry_grads = row_sums[row_indices] - terms
    entry_grads[:, 0] = 1
    entry_grads *= (errors[row_indices] * rows.values)[:, None]
    grad = _sum_by_group(rows.features, entry_grads, len(params)).astype(float)
    grad[-1, 0] = errors.sum()
    return grad
