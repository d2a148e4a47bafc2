"""Arrow <-> NumPy helpers for batch functions run by ``mapInArrow``.

Spark hands each task its partition as Arrow record batches; these helpers turn
a list column into a dense matrix without a per-row loop and back again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Rows of long vectors that a task works on at once.
SLICE_ROWS = 2048
# Packed vectors hold all their values as one of these, the first that is exact.
PACKED_TYPES = (np.uint8, np.float32, np.float64)


def _flat(arr: pa.Array | pa.ChunkedArray) -> pa.Array:
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    return arr


def in_slices(batches, rows: int = SLICE_ROWS):
    """The batches in parts of at most ``rows`` rows, which bounds the matrices made of them."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def pack(arr: pa.Array) -> pa.Array:
    """Binary column of the vectors of a list column, each in the fewest bytes a value that hold it exactly."""
    return pack_matrix(to_matrix(arr, len(pc.list_flatten(arr)) // max(len(arr), 1)))


def pack_matrix(x: np.ndarray) -> pa.Array:
    """As ``pack``, with one vector per matrix row."""
    packed = np.empty(len(x), dtype=object)
    left = np.ones(len(x), dtype=bool)
    for kind in PACKED_TYPES:
        with np.errstate(invalid="ignore", over="ignore"):
            short = x[left].astype(kind)
            exact = (short == x[left]).all(axis=1) | (kind is PACKED_TYPES[-1])
        rows = np.flatnonzero(left)[exact]
        packed[rows] = [row.tobytes() for row in short[exact]]
        left[rows] = False
    return pa.array(packed, pa.binary())


def _unpack(arr: pa.Array, dim: int) -> np.ndarray:
    out = np.empty((len(arr), dim))
    if not len(arr):
        return out
    arr = arr.cast(pa.large_binary())
    _, offsets, data = arr.buffers()
    at = np.frombuffer(offsets, np.int64)[arr.offset: arr.offset + len(arr) + 1]
    held = np.frombuffer(data, np.uint8)
    widths = np.diff(at)
    for width in np.unique(widths):
        kind = next((t for t in PACKED_TYPES if np.dtype(t).itemsize * dim == width), None)
        if kind is None:
            raise ValueError(f"expected {dim} values in every vector")
        if width * len(arr) == at[-1] - at[0] and (widths == width).all():
            return held[at[0]: at[-1]].view(kind).reshape(len(arr), dim).astype(np.float64)
        rows = np.flatnonzero(widths == width)
        out[rows] = held[at[rows][:, None] + np.arange(width)].view(kind)
    return out


def to_matrix(arr: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """(rows, dim) float64 matrix from a list column whose lists all hold ``dim`` values, or from packed ones."""
    arr = _flat(arr)
    if pa.types.is_binary(arr.type) or pa.types.is_large_binary(arr.type):
        return _unpack(arr, dim)
    values = pc.list_flatten(arr).to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    if values.size != len(arr) * dim:
        raise ValueError(f"expected {dim} values in every vector")
    return values.reshape(len(arr), dim)


def from_matrix(mat: np.ndarray) -> pa.ListArray:
    """List column (``array<double>``) with one list per matrix row."""
    rows, dim = mat.shape
    offsets = pa.array(np.arange(0, (rows + 1) * dim, dim, dtype=np.int64), type=pa.int64())
    return pa.LargeListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(mat).ravel())).cast(
        pa.list_(pa.float64())
    )


def scatter_dense(indices: pa.Array, values: pa.Array, dim: int) -> np.ndarray:
    """Dense (rows, dim) matrix from sparse index/value list columns.

    Indices must already be validated: non-null, distinct and within 0..dim-1.
    """
    indices = _flat(indices)
    values = _flat(values)
    rows = pc.list_parent_indices(indices).to_numpy(zero_copy_only=False)
    cols = pc.list_flatten(indices).to_numpy(zero_copy_only=False)
    vals = pc.list_flatten(values).to_numpy(zero_copy_only=False)
    dense = np.zeros((len(indices), dim), dtype=np.float64)
    dense[rows, cols] = vals
    return dense
