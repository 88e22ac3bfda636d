"""DartMinHash signatures of weighted sets (Christiani, 2020).

Each element has a weight-by-time plane of points ("darts") placed by hashing, on average one per
unit area. A dart hits a set if it lies below its element's weight. Each dart maps to one signature
coordinate, which keeps its earliest hit. The probability that two sets agree on a coordinate
equals their weighted Jaccard similarity.

Only the earliest few darts per coordinate are generated, so the cost scales with the number of
elements plus the signature length, rather than with their product as in plain MinHash.
"""

import math

import numpy as np

from tillhouse.llm.batches import concat_ranges, mix64

# Lookup table of Poisson dart counts for a unit-area cell, indexed by 16 bits of the cell's hash.
_DARTS_PER_CELL = np.searchsorted(
    np.cumsum([1 / (math.e * math.factorial(n)) for n in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)
_FRACTION = 1 << 24


def signature(elements: np.ndarray, weights: np.ndarray, length: int) -> np.ndarray:
    """Return the earliest dart per coordinate, for distinct 64-bit elements of positive weight."""
    max_time = length * (math.log(length) + 3) / weights.sum()
    while True:
        darts, times = _generate_darts(elements, weights, max_time)
        coordinates = (darts >> 48).astype(np.intp) * length >> 16
        min_times = np.full(length, np.inf)
        np.minimum.at(min_times, coordinates, times)
        if min_times.max() < np.inf:
            break
        max_time *= 2
    is_earliest = times == min_times[coordinates]
    minhashes = np.empty(length, np.uint64)
    minhashes[coordinates[is_earliest]] = darts[is_earliest]
    return minhashes


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, max_time: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return all darts that hit the set before ``max_time``, with their times.

    Both axes are split at 1, 3, 7, 15 and so on. The region of the i-th weights and j-th times is a
    grid of 2^j by 2^i unit-area cells, so that neither huge nor tiny weights need many cells.
    """
    all_darts, all_times = [], []
    for i in range(math.ceil(weights.max()).bit_length()):
        in_region = weights > 2**i - 1
        elements = elements[in_region]
        weights = weights[in_region]
        for j in range(math.ceil(max_time).bit_length()):
            start_time, duration = 2**j - 1, 2.0 ** (j - i)
            n_rows = min(math.ceil((max_time - start_time) / duration), 2**i)
            widths = np.minimum((weights - (2**i - 1)) * duration, 2**j)
            cell_counts = np.ceil(widths).astype(np.int64) * n_rows
            column, row = np.divmod(concat_ranges(0, cell_counts), n_rows)
            cell_ids = (column << 38 | row << 14 | i << 7 | j).astype(np.uint64)
            cell_hashes = mix64(np.repeat(elements, cell_counts) + mix64(cell_ids + 1))

            dart_counts = _DARTS_PER_CELL[(cell_hashes >> 48).astype(np.intp)]
            cell = np.repeat(np.arange(len(cell_hashes)), dart_counts)
            darts = mix64(
                concat_ranges(cell_hashes.view(np.int64), dart_counts).view(np.uint64)
            )
            weight_pos = column[cell] + (darts & _FRACTION - 1) / _FRACTION
            times = (
                start_time
                + (row[cell] + (darts >> 24 & _FRACTION - 1) / _FRACTION) * duration
            )
            is_hit = (weight_pos < np.repeat(widths, cell_counts)[cell]) & (
                times < max_time
            )
            all_darts.append(darts[is_hit])
            all_times.append(times[is_hit])
    return np.concatenate(all_darts), np.concatenate(all_times)
