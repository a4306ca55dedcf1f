"""Tables of embedding vectors as numpy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOUBLES = "array<double>"


def one_per_id(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` as doubles, one row per vec_id: rows that repeat it count once, with the least vector."""
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    return rows.groupBy("vec_id").agg(F.min("embedding").cast(DOUBLES).alias("embedding"))


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors that have a direction: not null, not zero, all components finite, and a vec_id."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where("vec_id is not null").where(finite & F.exists("embedding", lambda x: x != 0))


def common_shape(vectors: DataFrame) -> tuple[int, float] | None:
    """The number of components that most vectors have (of equal counts the larger) and the greatest length among those vectors.

    Vectors with another number of components cannot be compared with them. None for an empty table.
    """
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    found = vectors.groupBy(F.size("embedding").alias("size")).agg(F.count(F.lit(1)).alias("n"), F.max(norm).alias("longest"))
    row = found.orderBy(F.desc("n"), F.desc("size")).first()
    return row and (row["size"], row["longest"])


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(column):
        return np.zeros((0, 0))
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
