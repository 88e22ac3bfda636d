"""Binary codes from iterative quantisation (ITQ; Gong and Lazebnik, 2011), indexed in hash tables.

ITQ learns a rotation of the centred principal components that minimises the quantisation error,
which also balances the bits. Several rotations are concatenated to form a longer code. As in
multi-index hashing (Norouzi et al., 2012), each table is keyed by a substring of the code: codes a
few bits apart match on some substring, and candidates are then filtered by full Hamming distance.
"""

import math
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.batches import mix64
from tillhouse.llm.vectors import normalize_rows

CODE_BITS = 256

_BITS_PER_ROTATION = 64
_ROTATION_STEPS = 30
_TRIAL_PAIRS = 4000
_MAX_TABLES = 128


@dataclass(frozen=True)
class CodeIndex:
    """A fitted projection, the key mask of each hash table, and the candidate Hamming radius."""

    centre: np.ndarray
    projection: np.ndarray
    masks: np.ndarray
    radius: int

    def codes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as a row of 64-bit words."""
        return _packed((unit_vectors - self.centre) @ self.projection > 0)

    def buckets(self, codes: np.ndarray) -> np.ndarray:
        """Return the bucket key of each code in each table."""
        keys = np.zeros((len(codes), len(self.masks)), np.uint64)
        for word, mask in zip(codes.T, self.masks.T):
            keys = mix64(keys + (word[:, None] & mask))
        return keys.view(np.int64)

    def retrieved(
        self, table: int, left: np.ndarray, right: np.ndarray, pair_mask: np.ndarray
    ):
        """Return the pairs in ``pair_mask`` within the radius that collide in no earlier table."""
        distances = np.zeros(pair_mask.shape, np.uint16)
        for left_word, right_word in zip(left.T, right.T):
            distances += np.bitwise_count(left_word[:, None] ^ right_word)
        left_idx, right_idx = np.nonzero(pair_mask & (distances <= self.radius))
        for mask in self.masks[:table]:
            keys_differ = ((left[left_idx] ^ right[right_idx]) & mask).any(axis=1)
            left_idx = left_idx[keys_differ]
            right_idx = right_idx[keys_differ]
        return left_idx, right_idx


def fit_index(
    sample: np.ndarray, cosine: float, recall: float, key_bits: int
) -> CodeIndex:
    """Fit codes to a sample of unit vectors, and tune the table count and radius empirically.

    Tuning uses the hardest pairs that must be retrieved: holdout vectors with synthetic neighbours
    at exactly the given cosine. Keys are shortened from ``key_bits`` if no number of tables reaches
    the target recall.
    """
    rng = np.random.default_rng(0)
    holdout, sample = sample[::2], sample[1::2]
    vectors = holdout[np.arange(_TRIAL_PAIRS) % len(holdout)]
    neighbours = _sample_at_cosine(vectors, cosine, rng)
    # Shrink the mean: in a small sample it is so close to the vectors that angles are unreliable.
    centre = sample.sum(axis=0) / (len(sample) + sample.shape[1])
    centred = sample - centre
    components = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :CODE_BITS]
    n_blocks = math.ceil(components.shape[1] / _BITS_PER_ROTATION)
    rotated = []
    while sum(block.shape[1] for block in rotated) < CODE_BITS:
        block = components[:, len(rotated) % n_blocks :: n_blocks]
        rotated.append(block @ fit_rotation(centred @ block, rng))
    projection = np.hstack(rotated)[:, :CODE_BITS]

    flips = ((vectors - centre) @ projection > 0) != (
        (neighbours - centre) @ projection > 0
    )
    radius = int(flips.sum(axis=1).max() + CODE_BITS // 64)
    for n_bits in range(key_bits, -1, -1):
        masks = _build_substring_masks(n_bits, rng)
        collisions = ~(_packed(flips)[:, None] & masks).any(axis=2)
        meets_recall = np.logical_or.accumulate(collisions, axis=1).mean(axis=0) >= min(
            recall, 1
        )
        if meets_recall.any():
            break
    return CodeIndex(centre, projection, masks[: meets_recall.argmax() + 1], radius)


def fit_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit an ITQ rotation by alternating sign quantisation and orthogonal Procrustes updates."""
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))[0]
    for _ in range(_ROTATION_STEPS):
        u, _, vt = np.linalg.svd(points.T @ np.where(points @ rotation > 0, 1.0, -1.0))
        rotation = u @ vt
    return rotation


def _packed(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)


def _sample_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample a neighbour at the given cosine for each unit vector. In 1-D, return the input."""
    if vectors.shape[1] == 1:
        return vectors
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    return cosine * vectors + math.sqrt(1 - cosine**2) * normalize_rows(orthogonal)


def _build_substring_masks(n_bits: int, rng: np.random.Generator) -> np.ndarray:
    """Build masks for disjoint substrings of the code, reshuffling the bits when they run out."""
    masks = np.zeros((_MAX_TABLES, CODE_BITS), bool)
    unused = np.arange(CODE_BITS)
    for mask in masks:
        if len(unused) < n_bits:
            unused = rng.permutation(CODE_BITS)
        mask[unused[:n_bits]], unused = True, unused[n_bits:]
    return _packed(masks)
