"""Classifier chains (Read et al., 2011) of sparse logistic regression models."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

NUM_ITERATIONS = 300
L2_PENALTY = 0.01
# Matrix entries per block, sized so that the weights a block references fit in the CPU cache.
BLOCK_ENTRIES = 2**13


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in COO format: the row, column and value of each nonzero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed(self) -> "SparseRows":
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])

    def with_column(self, values: np.ndarray) -> "SparseRows":
        num_rows, num_cols = self.shape
        return SparseRows(
            np.append(self.rows, np.arange(num_rows)),
            np.append(self.columns, np.full(num_rows, num_cols)),
            np.append(self.values, values),
            (num_rows, num_cols + 1),
        )


def fit_chain(
    features: SparseRows,
    labels: np.ndarray,
    folds: np.ndarray,
    l1_penalty: float,
    sample_weights: np.ndarray | int = 1,
) -> list[np.ndarray]:
    """Fit one model per column of ``labels`` (0, 1 or NaN if missing) and return their weights.

    Each model is trained on ``features``, which must be non-negative, and the out-of-fold
    probabilities of the preceding categories. In-sample probabilities would be more accurate than
    those available at inference time, causing later models to rely on them too heavily.
    ``sample_weights`` gives the number of times each row is counted.
    """
    chain = []
    fold_ids, fold_indices = np.unique(folds, return_inverse=True)
    for targets in labels.T:
        labeled_weights = ~np.isnan(targets) * sample_weights
        is_last = len(chain) == labels.shape[1] - 1
        fold_train_weights = (
            []
            if is_last
            else [labeled_weights * (folds != fold_id) for fold_id in fold_ids]
        )
        train_weights = np.column_stack([*fold_train_weights, labeled_weights])
        weights, probabilities = _fit_logistic(
            features, targets, train_weights, l1_penalty
        )
        chain.append(weights[:, -1].copy())
        if not is_last:
            features = features.with_column(
                probabilities[np.arange(len(targets)), fold_indices]
            )
    return chain


def predict_chain(
    features: SparseRows, chain: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Predict the probabilities of each category, in chain order."""
    probabilities = []
    for weights in chain:
        probabilities.append(_sigmoid(features.times(weights)))
        features = features.with_column(probabilities[-1])
    return probabilities


def _fit_logistic(
    features: SparseRows,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    l1_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit elastic net logistic regressions by accelerated proximal gradient descent.

    Each column of ``sample_weights`` defines one model and yields one column of the returned
    weights and probabilities. All models share each pass over ``features``.
    """
    matmul = _prepare_sparse_matmul(features)
    transposed_matmul = _prepare_sparse_matmul(features.transposed())
    weights = lookahead = np.zeros((features.shape[1], sample_weights.shape[1]))
    targets = np.nan_to_num(targets)[:, None]
    # The row sums of X'X / 4 bound the curvature, which gives a safe step size for each weight.
    curvature = transposed_matmul(sample_weights * matmul(weights + 1)) / 4 + L2_PENALTY
    for iteration in range(NUM_ITERATIONS):
        residuals = sample_weights * (_sigmoid(matmul(lookahead)) - targets)
        updated = (
            lookahead
            - (transposed_matmul(residuals) + L2_PENALTY * lookahead) / curvature
        )
        thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - l1_penalty / curvature, 0
        )
        weights, lookahead = thresholded, thresholded + iteration / (iteration + 3) * (
            thresholded - weights
        )
    return weights, _sigmoid(matmul(weights))


def _prepare_sparse_matmul(matrix: SparseRows) -> Callable[[np.ndarray], np.ndarray]:
    """Build a reusable sparse-dense matmul function, padding rows of similar length into blocks."""
    row_lengths = np.bincount(matrix.rows, minlength=matrix.shape[0])
    row_starts = np.cumsum(row_lengths) - row_lengths
    entries_by_row = np.argsort(matrix.rows, kind="stable")
    remaining_rows = np.argsort(-row_lengths, kind="stable")[
        : np.count_nonzero(row_lengths)
    ]
    blocks = []
    while len(remaining_rows):
        positions = np.arange(row_lengths[remaining_rows[0]])
        rows, remaining_rows = np.split(
            remaining_rows, [max(BLOCK_ENTRIES // len(positions), 1)]
        )
        valid_mask = positions < row_lengths[rows, None]
        entries = entries_by_row[row_starts[rows, None] + positions * valid_mask]
        blocks.append(
            (
                rows,
                matrix.columns[entries],
                (matrix.values[entries] * valid_mask)[:, None],
            )
        )

    def matmul(dense: np.ndarray) -> np.ndarray:
        product = np.zeros((matrix.shape[0], dense.shape[1]))
        for rows, columns, values in blocks:
            product[rows] = (values @ dense.take(columns, axis=0))[:, 0]
        return product

    return matmul


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
