"""Shared helpers for embedding operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit


def is_valid_embedding() -> Column:
    """Return a predicate that checks ``embedding`` is a nonzero vector of finite values."""
    all_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    return coalesce(all_finite & exists("embedding", lambda x: x != 0), lit(False))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more valid vectors of equal dimension to the rows of a float64 matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)
