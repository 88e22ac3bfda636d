"""Support vector machine (SVM) with a gap-weighted subsequence kernel (Lodhi et al., 2002).

The kernel scores two strings by their common subsequences, with weights that decay as more
characters are skipped. This makes it robust to inserted, doubled or deleted letters. The SVM is
trained in the span of a few *landmark* strings (the Nystroem method). Its decision function is a
weighted sum of kernel values against the landmarks, which reduces to one weight per subsequence, so
scoring cost is independent of the number of landmarks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa

from tillhouse.llm.batches import (
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

_HASH_BITS = 20
_STRING_BATCH_SIZE = 512
_POINT_BATCH_SIZE = 2048
_START, _END = 1, 2


@dataclass(frozen=True)
class SubsequenceKernel:
    """Kernel over subsequences of the given lengths, with a total gap of at most ``max_gap``.

    Strings are UTF-32 arrays and are padded with start and end markers. Subsequences are indexed by
    feature hashing. Features are scaled by string length to have unit norm if none repeats.
    """

    lengths: tuple[int, ...] = (3, 4)
    max_gap: int = 2
    decay: float = 0.7

    def features(
        self, strings: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (string indices, hash slots, weights) for each batch of equal-length strings.

        The hash slots have one column per string.
        """
        data, offsets = flatten_bytes(strings)
        code_points = data.view("<u4")
        starts = offsets[:-1] // 4
        sizes = np.diff(offsets) // 4
        for size in np.unique(sizes).tolist():
            positions = [self._picks(size + 2, length) for length in self.lengths]
            gaps = np.concatenate(
                [pos[-1] - pos[0] + 1 - len(pos) for pos in positions]
            )
            weights = (self.decay**gaps / np.linalg.norm(self.decay**gaps)).astype(
                np.float32
            )
            group_indices = np.flatnonzero(sizes == size)
            for batch_start in range(0, len(group_indices), _STRING_BATCH_SIZE):
                indices = group_indices[batch_start : batch_start + _STRING_BATCH_SIZE]
                padded = np.empty((size + 2, len(indices)), np.uint64)
                padded[0], padded[-1] = _START, _END
                padded[1:-1] = code_points[starts[indices] + np.arange(size)[:, None]]
                char_hashes = [
                    (mix64(padded + (i << 32)) >> 64 - _HASH_BITS).astype(np.int32)
                    for i in range(max(self.lengths))
                ]
                slots = [
                    sum(map(np.ndarray.__getitem__, char_hashes, pos))
                    for pos in positions
                ]
                yield indices, np.concatenate(slots) & (1 << _HASH_BITS) - 1, weights

    def _picks(self, size: int, length: int) -> np.ndarray:
        """Return the character positions of a string's subsequences, one subsequence per column."""
        span = length + self.max_gap
        positions = [
            (first, *rest)
            for first in range(size)
            for rest in combinations(range(size)[first + 1 : first + span], length - 1)
        ]
        return np.array(positions, np.intp).reshape(-1, length).T


@dataclass(frozen=True)
class StringClassifier:
    """A trained SVM, stored as a bias and one weight per subsequence found in the landmarks."""

    kernel: SubsequenceKernel
    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, strings: pa.Array) -> np.ndarray:
        """Return each string's decision value. Positive values indicate the positive class."""
        weight_table = np.zeros(1 << _HASH_BITS, np.float32)
        weight_table[self.slots] = self.weights
        margins = np.full(len(strings), self.bias)
        for indices, slots, weights in self.kernel.features(strings):
            margins[indices] += (weight_table.take(slots) * weights[:, None]).sum(
                axis=0, dtype=float
            )
        return margins


class NystroemFeatureMap:
    """Nystroem feature map, whose dot products are kernel values projected onto the landmarks."""

    def __init__(self, kernel: SubsequenceKernel, strings: pa.Array):
        self.kernel, self._count = kernel, len(strings)
        features = (
            np.broadcast_arrays(i, s, w[:, None])
            for i, s, w in kernel.features(strings)
        )
        landmark_ids, slots, weights = (
            np.concatenate(parts, axis=None) for parts in zip(*features)
        )
        # Build an inverted index from each subsequence to its landmarks and their weights.
        order = np.argsort(slots, kind="stable")
        self._owners = landmark_ids[order]
        self._slots = slots[order]
        self._weights = weights[order]
        self._starts = lengths_to_offsets(np.bincount(slots, minlength=1 << _HASH_BITS))
        eigvals, eigvecs = np.linalg.eigh(self.kernel_values(strings).astype(float))
        mask = eigvals > 1e-4
        self._whitening = (eigvecs[:, mask] / np.sqrt(eigvals[mask])).astype(np.float32)

    def kernel_values(self, strings: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between ``strings`` and the landmarks."""
        values = np.empty((len(strings), self._count), np.float32)
        for indices, slots, weights in self.kernel.features(strings):
            for index, string_slots in zip(indices, slots.T):
                posting_counts = (
                    self._starts[string_slots + 1] - self._starts[string_slots]
                )
                postings = concat_ranges(self._starts[string_slots], posting_counts)
                products = np.repeat(weights, posting_counts) * self._weights[postings]
                values[index] = np.bincount(
                    self._owners[postings], products, self._count
                )
        return values

    def coordinates(self, strings: pa.Array) -> np.ndarray:
        points = np.empty((len(strings), self._whitening.shape[1]), np.float32)
        for batch_start in range(0, len(strings), _POINT_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _POINT_BATCH_SIZE)
            points[batch] = self.kernel_values(strings[batch]) @ self._whitening
        return points

    def fit(
        self, points: np.ndarray, labels: np.ndarray, costs: np.ndarray
    ) -> StringClassifier:
        """Train a classifier on points in this feature space, with labels of 1 or -1."""
        coef = _fit_linear_svm(points, labels, costs)
        landmark_weights = self._whitening @ coef[:-1].astype(np.float32)
        slots, slot_starts = np.unique(self._slots, return_index=True)
        weights = np.add.reduceat(
            self._weights * landmark_weights[self._owners], slot_starts
        )
        return StringClassifier(self.kernel, slots, weights, float(coef[-1]))


def _fit_linear_svm(
    points: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Fit a linear SVM by Newton's method in the primal. Returns the weights, then the bias."""

    def slack(coef: np.ndarray) -> np.ndarray:
        return np.maximum(
            1 - labels * (points @ coef[:-1].astype(np.float32) + coef[-1]), 0
        )

    def loss(coef: np.ndarray) -> float:
        return coef @ coef + costs @ slack(coef) ** 2

    coef = np.append(np.zeros(points.shape[1]), -1.0)
    while True:
        active_set = np.flatnonzero(slack(coef))
        hessian = np.eye(len(coef))
        rhs = np.zeros(len(coef))
        for rows in np.array_split(
            active_set, len(active_set) // _POINT_BATCH_SIZE + 1
        ):
            sqrt_costs = np.sqrt(costs[rows], dtype=np.float32)
            scaled = (
                np.pad(points[rows], ((0, 0), (0, 1)), constant_values=1)
                * sqrt_costs[:, None]
            )
            hessian += scaled.T @ scaled
            rhs += scaled.T @ (sqrt_costs * labels[rows]).astype(np.float32)
        step = np.linalg.solve(hessian, rhs) - coef
        prev_loss = loss(coef)
        coef = min((coef + step / 2**halvings for halvings in range(10)), key=loss)
        if loss(coef) > prev_loss * (1 - 1e-4):
            return coef
