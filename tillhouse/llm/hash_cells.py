"""Partition a vector index into *cells* by the leading bits of each vector's hash.

Each bit records a vector's side of a random hyperplane through the centre of the data. Neighbours
rarely lie across a hyperplane that is far from the query, so given a search radius, a query only
probes the cells across its nearest hyperplanes (multi-probe LSH; Lv et al., 2007).
"""

import heapq
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.vectors import as_matrix, normalize_rows


class CellPartitioner:
    """Allocates about ``count`` cells across vector lengths, by each length's share of the sample.

    A length missing from the sample is assumed to be rare and gets a single cell.
    """

    def __init__(self, sample: pa.ChunkedArray, count: int, seed: int):
        rng = np.random.default_rng(seed).spawn(1)[0]
        lengths = pc.list_value_length(sample).to_numpy()
        self._planes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for length in np.unique(lengths).tolist():
            points = as_matrix(sample.filter(lengths == length))
            n_bits = math.ceil(math.log2(count * points.size / lengths.sum()))
            if n_bits > 0:
                normals = normalize_rows(
                    rng.standard_normal((n_bits, length))
                ) * math.sqrt(length)
                self._planes[length] = np.median(points, axis=0), normals

    def of(self, vectors: pa.Array) -> np.ndarray:
        """Return each vector's cell id, among the cells for its length."""
        lengths = pc.list_value_length(vectors).to_numpy()
        cells = np.zeros(len(vectors), np.int64)
        for length in self._planes.keys() & np.unique(lengths).tolist():
            (centre, normals), row_mask = self._planes[length], lengths == length
            centred = as_matrix(vectors.filter(row_mask)) - centre
            for bit, normal in enumerate(normals):
                # Unlike a matrix product, this rounds equal vectors identically in every batch.
                cells[row_mask] |= ((centred * normal).sum(axis=1) > 0).astype(
                    np.int64
                ) << bit
        return cells

    def around(
        self, vector: Sequence[float], query_cell: int, radius: float, coverage: float
    ) -> Iterator[int]:
        """Yield cells that, with ``query_cell``, hold a ``coverage`` fraction of the neighbours.

        If ``radius`` reaches the centre, no direction can be pruned, so all other cells are probed.
        """
        if len(vector) not in self._planes or radius == 0:
            return
        centre, normals = self._planes[len(vector)]
        centred = np.asarray(vector, float) - centre
        centre_distance = np.linalg.norm(centred)
        if radius >= centre_distance:
            yield from (query_cell ^ mask for mask in range(1, 1 << len(normals)))
            return
        # The maximum angle between the vector and a neighbour, measured at the centre.
        max_angle = math.asin(radius / centre_distance)
        margins = np.abs(normals @ centred) / (centre_distance * math.tan(max_angle))
        flip_probs = np.array(
            [math.erfc(margin / math.sqrt(2)) / 2 for margin in margins]
        )
        yield from (
            query_cell ^ mask for mask in _iter_probe_masks(flip_probs, coverage)
        )


def _iter_probe_masks(flip_probs: np.ndarray, coverage: float) -> Iterator[int]:
    """Yield masks of independent bit flips, most probable first, until ``coverage`` is reached."""
    bits = np.argsort(-flip_probs, kind="stable").tolist()
    odds = (flip_probs / (1 - flip_probs))[bits].tolist()
    cumulative_prob = float(np.prod(1 - flip_probs))
    # Each entry adds the bit at ``rank`` to a mask of earlier bits, whose probability it stores.
    heap = [(-cumulative_prob * odds[0], 0, 0, cumulative_prob)]
    while heap and cumulative_prob < coverage:
        _, rank, prev_mask, prev_prob = heapq.heappop(heap)
        mask = prev_mask | 1 << bits[rank]
        prob = prev_prob * odds[rank]
        yield mask
        cumulative_prob += prob
        if rank + 1 < len(bits):
            for base_mask, base_prob in ((mask, prob), (prev_mask, prev_prob)):
                heapq.heappush(
                    heap, (-base_prob * odds[rank + 1], rank + 1, base_mask, base_prob)
                )
