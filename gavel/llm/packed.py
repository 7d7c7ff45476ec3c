"""Send arrays of numbers through a Spark shuffle as one row per destination.

A row for every hash of every text would cost far more than the hash itself.
Tasks therefore group their numbers by destination and emit a row per
destination, holding one binary value per column; Spark moves and groups
these rows like any others.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def pack(to: np.ndarray, columns: dict[str, np.ndarray], **fixed: int) -> pa.RecordBatch:
    """One row (``to``, ``fixed`` integers, a binary per column) per value of ``to``."""
    order = np.argsort(to, kind="stable")
    to = to[order]
    cut = np.flatnonzero(np.r_[True, to[1:] != to[:-1]]) if len(to) else np.zeros(0, np.int64)
    arrays = [pa.array(to[cut].astype(np.int32)), *(pa.array(np.full(len(cut), v, np.int32)) for v in fixed.values())]
    for values in columns.values():
        values = np.ascontiguousarray(values[order])
        offsets = (np.r_[cut, len(to)] * values.itemsize).astype(np.int32)
        arrays.append(pa.Array.from_buffers(pa.binary(), len(cut), [None, pa.py_buffer(offsets), pa.py_buffer(values)]))
    return pa.RecordBatch.from_arrays(arrays, names=["to", *fixed, *columns])


def unpack(table: pa.Table, name: str, kind: type) -> np.ndarray:
    """All numbers of a packed column, in row order."""
    parts = [np.frombuffer(v, kind) for v in _values(table, name)]
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def _values(table: pa.Table, name: str) -> Sequence[memoryview]:
    return [v.as_buffer() for chunk in table.column(name).chunks for v in chunk if v.is_valid]


def prime_from(n: int) -> int:
    """The least prime not below ``n``: ids in steps of any other number
    spread evenly over their remainders by it."""
    n = max(2, n)
    while any(n % k == 0 for k in range(2, int(n**0.5) + 1)):
        n += 1
    return n
