"""Groups of nearly equal vectors: all pairs in blocks, on short codes, by a bound from a part of the components.

Every vector becomes a code: its direction with 16 bits a component. The codes are dealt into chunks and every two chunks
meet in one task, so a vector is copied once per chunk, and only its code. For unit vectors x and y split into head and
tail, x·y is at most head(x)·head(y) + |tail(x)| |tail(y)|. Only pairs for which that reaches SIMILARITY are compared
whole, and pairs that are too close to SIMILARITY for codes to tell are decided on the vectors themselves. No linked pair can be missed.

Within a task, pairs only add to counts and to a union of groups; what leaves it is one row per linked vector, and the
undecided pairs. The time grows with the square of the number of vectors, the copies with that number over CHUNK_ROWS.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.llm.components import connected_components
from gradewise.llm.vectors import DOUBLES, common_shape, matrix, one_per_id, usable
from gradewise.session import Scratch

SIMILARITY = 0.95
# Vectors of a chunk, and components of all of them.
CHUNK_ROWS = 131_072
CHUNK_VALUES = 1 << 23
# Chunks of a smaller table, so that several tasks share the work.
LEAST_CHUNKS = 4
# Share of the components in the head.
HEAD = 3 / 8
# Rows and columns compared at a time.
TILE = 512, 2048

_SCALE = 32767
_ROUNDING = 1e-5


def _rotation(width: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(1).standard_normal((width, width)))[0]


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors; scaling by the largest component first keeps squares in range."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The direction of each vector in units of its largest component."""
    for batch in batches:
        vectors = matrix(batch.column("embedding"))
        if len(vectors):
            codes = np.rint(vectors / np.abs(vectors).max(axis=1, keepdims=True) * _SCALE).astype(np.int16)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array([c.tobytes() for c in codes], pa.binary())], names=["vec_id", "code"])


def _decode(codes: pa.ChunkedArray) -> np.ndarray:
    """Unit vectors of the codes, rotated so that every component carries its share."""
    parts = []
    for chunk in codes.chunks:
        if len(chunk):
            values = np.frombuffer(b"".join(chunk.to_pylist()), np.int16).reshape(len(chunk), -1)
            parts.append((_unit(values.astype(float)) @ _rotation(values.shape[1])).astype(np.float32))
    return np.concatenate(parts)


def merge(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the groups of each pair; a label is the smallest row of its group."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        np.minimum.at(labels, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (labels[labels] != labels).any():
            labels = labels[labels]


def _alike(unit: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a row and a column whose heads allow for a link, each pair once."""
    cut = int(np.ceil(unit.shape[1] * HEAD))
    heads = np.hstack([unit[:, :cut], np.sqrt((unit[:, cut:] ** 2).sum(axis=1, keepdims=True))])
    same = rows is columns
    for at in range(0, len(rows), TILE[0]):
        tile = heads[rows[at : at + TILE[0]]]
        for start in range(at if same else 0, len(columns), TILE[1]):
            others = heads[columns[start : start + TILE[1]]]
            i, j = np.divmod(np.flatnonzero(tile @ others.T >= SIMILARITY - _ROUNDING), len(others))
            i, j = rows[at + i], columns[start + j]
            yield (i[i < j], j[i < j]) if same else (i, j)


def _compare(key: tuple, table: pa.Table) -> pa.Table:
    """Links inside one chunk, or between two: how many each vector has, and the group it falls in.

    Pairs that the codes leave open come as ``vec_id`` and ``other``.
    """
    table = table.sort_by("vec_id")
    ids, side = table.column("vec_id").to_numpy(), table.column("side").to_numpy()
    unit = _decode(table.column("code"))
    # A code is off by half a unit in each component at most, and a unit vector has no component above 1.
    doubt = np.sqrt(unit.shape[1]) / _SCALE + _ROUNDING
    counts, labels, open_pairs = np.zeros(len(ids), np.int64), np.arange(len(ids)), [np.zeros((2, 0), np.int64)]
    rows = np.arange(len(ids))
    for i, j in _alike(unit, *((rows, rows) if key[0] == key[1] else (rows[side == 0], rows[side == 1]))):
        for low in range(0, len(i), 65536):
            a, b = i[low : low + 65536], j[low : low + 65536]
            cosine = np.einsum("ij,ij->i", unit[a], unit[b])
            unsure = np.abs(cosine - SIMILARITY) <= doubt
            open_pairs.append(np.stack([ids[a[unsure]], ids[b[unsure]]]))
            linked = (cosine >= SIMILARITY) & ~unsure
            a, b = a[linked], b[linked]
            if len(a):
                np.add.at(counts, a, 1), np.add.at(counts, b, 1)
                labels = merge(labels, a, b)
    linked, (a, b) = np.flatnonzero(counts), np.concatenate(open_pairs, axis=1)
    return pa.table({
        "vec_id": np.concatenate([ids[linked], a]),
        "n_links": np.concatenate([counts[linked], np.zeros(len(a), np.int64)]),
        "root": np.concatenate([ids[labels[linked]], a]),
        "other": pa.array(np.concatenate([np.zeros(len(linked), np.int64), b]), mask=np.arange(len(linked) + len(a)) < len(linked)),
    })


def _decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose vectors are linked, as a link of either end."""
    for batch in batches:
        if batch.num_rows:
            linked = (_unit(matrix(batch.column("left"))) * _unit(matrix(batch.column("right")))).sum(axis=1) >= SIMILARITY
            a, b = (batch.column(c).to_numpy()[linked] for c in ("vec_id", "other"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([a, b])), pa.array(np.ones(2 * len(a), np.int64)), pa.array(np.tile(np.minimum(a, b), 2))],
                names=["vec_id", "n_links", "root"],
            )


def similar_vector_groups(spark: SparkSession, table: DataFrame) -> DataFrame:
    """One row per vec_id of ``table``: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest vec_id reachable by links, and
    ``kept`` marks the vector that has it. Vectors that are null, zero, not finite or have another number of components than
    most link with nothing. Rows that repeat a vec_id count once. Other columns are ignored.
    """
    scratch = Scratch(spark, "similar-vectors")
    # Kept in the type they came in, which takes half the room of doubles for most tables.
    vectors = scratch.save(one_per_id(table).withColumn("embedding", F.col("embedding").cast(table.schema["embedding"].dataType)), "vectors")
    whole = usable(vectors.withColumn("embedding", F.col("embedding").cast(DOUBLES)))
    size, _ = common_shape(whole) or (1, 0.0)
    whole = whole.where(F.size("embedding") == size)
    chunks = max(LEAST_CHUNKS, -(-whole.count() // max(min(CHUNK_ROWS, CHUNK_VALUES // size), 1)))
    own = F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))
    meetings = (
        whole.mapInArrow(_encode, "vec_id long, code binary").withColumn("own", own).withColumn("other", other)
        .select(F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), (F.col("own") > F.col("other")).cast("int").alias("side"), "vec_id", "code")
    )
    found = scratch.save(meetings.groupBy("low", "high").applyInArrow(_compare, "vec_id long, n_links long, root long, other long"), "found")
    left = whole.select("vec_id", F.col("embedding").alias("left"))
    right = whole.select(F.col("vec_id").alias("other"), F.col("embedding").alias("right"))
    undecided = found.where("other is not null").select("vec_id", "other").join(left, "vec_id").join(right, "other")
    decided = undecided.mapInArrow(_decide, "vec_id long, n_links long, root long")
    linked = scratch.save(found.where("other is null").select("vec_id", "n_links", "root").unionByName(decided), "linked")
    scratch.drop("found")
    groups = connected_components(spark, linked.select(F.col("vec_id").alias("a"), F.col("root").alias("b")), scratch)
    counted = linked.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    return (
        vectors.select("vec_id").join(counted, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly equal vectors in the whole ``embeddings`` table."""
    return similar_vector_groups(spark, spark.read.parquet(f"{folder}/embeddings.parquet"))
