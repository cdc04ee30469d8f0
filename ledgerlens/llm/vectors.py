"""Reading embedding vectors into NumPy, with odd ones left out."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Integers made from components stay within this bound, so that squared distances fit in 64 bits.
LARGEST = 1 << 26


def whole_vectors(embeddings: DataFrame, *columns: str, dimensions: int = 64) -> DataFrame:
    """``vec_id``, ``embedding`` and ``columns`` of the rows whose vector has ``dimensions`` components, all finite.

    Left out are rows whose vector is NULL, has another length or holds a NULL,
    a NaN or an infinity. Rows with a repeated or NULL ``vec_id`` stay.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return embeddings.select(F.col("vec_id").cast("long"), "embedding", *columns).where((F.size("embedding") == dimensions) & finite)


def matrix(column: pa.Array, dimensions: int = 64) -> np.ndarray:
    """A column of whole vectors as doubles, one row per vector."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)


def integers(rows: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component; beyond ``LARGEST`` either way it counts as that."""
    return np.clip(np.floor(scale * rows), -LARGEST, LARGEST).astype(np.int64)
