"""Arrays of numbers packed into few table rows, so that shuffles carry bytes instead of rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def packed(keys: np.ndarray, columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    """One row per distinct key; each column holds that key's values, all first bytes before all second ones.

    In this order the high bytes of ids and positions are long runs, which the shuffle compresses to almost nothing.
    """
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    cuts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    bounds = np.r_[cuts, len(keys)]
    arrays = [pa.array(keys[cuts], pa.int32())]
    for values in columns:
        planes = values[order].view(np.uint8).reshape(-1, values.itemsize)
        arrays.append(pa.array([planes[a:b].T.tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, names=names)


def unpacked(table: pa.Table, name: str, dtype) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    rows = [np.frombuffer(b, np.uint8).reshape(width, -1).T for b in table.column(name).to_pylist()]
    return np.ascontiguousarray(np.concatenate([np.zeros((0, width), np.uint8), *rows])).view(dtype).reshape(-1)
