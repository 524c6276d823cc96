"""Vectors of an Arrow column as a matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def finite_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows whose vector has only finite entries: their places, lengths and entries (zeros after short vectors)."""
    start = column.offsets.to_numpy()
    flat = pc.fill_null(column.values.cast(pa.float64()), np.nan).to_numpy()
    wrong = np.concatenate([[0], np.cumsum(~np.isfinite(flat))])
    good = column.is_valid().to_numpy(zero_copy_only=False) & (wrong[start[1:]] == wrong[start[:-1]])
    size = np.diff(start)
    entries = flat[start[0] : start[-1]][np.repeat(good, size)]
    size = size[good]
    matrix = np.zeros((len(size), size.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < size[:, None]] = entries
    return np.flatnonzero(good), size, matrix
