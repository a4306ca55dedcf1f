"""Vector helpers: factor dot products as native expressions, sparse 0/1 vectors for ML."""

from __future__ import annotations

from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot(u: Column | str, v: Column | str, length: int | None = None) -> Column:
    """Dot product of two numeric arrays in double precision, summed left to right.

    With ``length`` known the sum is unrolled into plain arithmetic on array
    elements, which compiles into the generated code of the stage; without it a
    higher-order function handles any length. Either way the result is null
    when a side is null or the lengths differ (or differ from ``length``), so a
    malformed factor never produces a silently truncated score.
    """
    a, b = _col(u), _col(v)
    if length is not None:
        total = F.lit(0.0)
        for i in range(length):
            total = total + a[i].cast("double") * b[i].cast("double")
        return F.when((F.size(a) == length) & (F.size(b) == length), total)
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    total = F.aggregate(products, F.lit(0.0), lambda acc, p: acc + p)
    return F.when(F.size(a) == F.size(b), total)


def binary_sparse_vector(size: Column | str, indices: Column | str) -> Column:
    """A 0/1 sparse ML vector of ``size`` with ones at the sorted ``indices``.

    The vector type has no SQL constructor, so a small Python helper builds it.
    It runs once per matrix row (a course), never per enrollment record. The
    helper is defined inside this function so that it travels to executors by
    value and needs nothing installed there beyond PySpark.
    """

    def build(n, idx):
        if n is None or idx is None:
            return None
        return SparseVector(int(n), [int(i) for i in idx], [1.0] * len(idx))

    return F.udf(build, VectorUDT())(_col(size), _col(indices))
