"""Soft-voting random forest inference on one Arrow batch of samples.

Each tree routes a sample to a leaf, and the leaves' class probabilities are summed into a score
per grade. The highest-scoring grade is predicted. Scores within `TIE_TOLERANCE` of the maximum
count as ties, which resolve to the lowest grade.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

TIE_TOLERANCE = 1e-9


def build_feature_matrix(columns: Sequence[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """Return a features-by-samples matrix and a mask of samples with null or non-finite values."""
    matrix = np.stack([column.to_numpy(zero_copy_only=False) for column in columns])
    return matrix, ~np.isfinite(matrix).all(axis=0)


def to_list_array(matrix: np.ndarray, null_mask: np.ndarray) -> pa.Array:
    """Convert matrix rows to an Arrow list array, with nulls where `null_mask` is true."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=pa.array(null_mask))


class ForestPredictor:
    """Vectorized predictor that stores all trees as flat arrays indexed by node.

    `children` interleaves each node's left and right child indices. A leaf points to itself, so a
    whole batch can be traversed one level at a time without branching. `shares` holds the class
    probabilities, with one column per entry in `grades` (those with nonzero weight in any node).
    """

    def __init__(
        self,
        roots: np.ndarray,
        depth: int,
        children: np.ndarray,
        feature: np.ndarray,
        threshold: np.ndarray,
        class_counts: np.ndarray,
    ) -> None:
        self.roots = roots
        self.depth = depth
        self.children = children.ravel()
        self.feature = feature
        self.threshold = threshold
        self.num_classes = class_counts.shape[1]
        self.grades = np.flatnonzero(class_counts.any(axis=0)).astype(np.int32)
        # On very small datasets a tree's bootstrap sample can be empty. Such trees do not vote.
        weights = class_counts.sum(axis=1, keepdims=True)
        self.num_votes = int(np.count_nonzero(weights[roots]))
        probabilities = class_counts[:, self.grades] / np.where(weights > 0, weights, 1)
        self.shares = np.ascontiguousarray(probabilities)

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        """Return the predicted grade for each sample."""
        return self._winners(self._totals(matrix))

    def vote(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted grades and a samples-by-grades score matrix starting at grade 0."""
        scores = self._totals(matrix)
        all_class_scores = np.zeros((len(scores), self.num_classes))
        all_class_scores[:, self.grades] = scores
        return self._winners(scores), all_class_scores

    def predict_by_tree_count(self, matrix: np.ndarray) -> np.ndarray:
        """Return staged predictions per sample, where column i uses the first i + 1 trees."""
        scores = self._no_votes(matrix)
        staged_predictions = []
        for path in self._paths(matrix):
            scores += self._shares_at(path[-1])
            staged_predictions.append(self._winners(scores))
        return np.column_stack(staged_predictions)

    def predict_by_depth(self, matrix: np.ndarray) -> np.ndarray:
        """Return staged predictions per sample, where column d truncates all trees at depth d."""
        scores_by_depth = [self._no_votes(matrix) for _ in range(self.depth + 1)]
        for path in self._paths(matrix):
            for scores, nodes in zip(scores_by_depth, path):
                scores += self._shares_at(nodes)
        return np.column_stack([self._winners(scores) for scores in scores_by_depth])

    def _paths(self, matrix: np.ndarray) -> Iterator[list[np.ndarray]]:
        """Yield each tree's decision paths: the node reached by every sample at each depth."""
        n_samples = matrix.shape[1]
        values = matrix.ravel()
        sample_indices = np.arange(n_samples)
        feature_offsets = self.feature * n_samples
        for root in self.roots:
            path = [root]
            for _ in range(self.depth):
                # All indices are in range; "wrap" just skips the bounds check, doubling the speed.
                nodes = path[-1]
                feature_values = values.take(
                    feature_offsets.take(nodes, mode="wrap") + sample_indices,
                    mode="wrap",
                )
                goes_right = feature_values > self.threshold.take(nodes, mode="wrap")
                path.append(self.children.take(nodes + nodes + goes_right, mode="wrap"))
            yield path

    def _totals(self, matrix: np.ndarray) -> np.ndarray:
        scores = self._no_votes(matrix)
        for path in self._paths(matrix):
            scores += self._shares_at(path[-1])
        return scores

    def _no_votes(self, matrix: np.ndarray) -> np.ndarray:
        return np.zeros((matrix.shape[1], len(self.grades)))

    def _shares_at(self, nodes: np.ndarray) -> np.ndarray:
        return self.shares.take(nodes, axis=0, mode="wrap")

    def _winners(self, scores: np.ndarray) -> np.ndarray:
        scores_by_grade = np.ascontiguousarray(scores.T)
        is_top_score = scores_by_grade >= scores_by_grade.max(axis=0) - TIE_TOLERANCE
        return self.grades[is_top_score.argmax(axis=0)]
