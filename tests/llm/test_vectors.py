"""Vector search and vector groups against comparing all pairs."""

import numpy as np
import pyarrow as pa
import pytest

from gradewise.llm import similar_vectors as S
from gradewise.llm import vector_search as V

SCHEMA = "vec_id long, embedding array<float>, label int, leaf long, block long"


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 0, 1, 2) for i, v in rows], SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    """Clusters of near copies among random vectors, with equal, scaled and useless ones."""
    random = np.random.default_rng(2)
    points = random.standard_normal((700, 16)).astype(np.float32)
    points[:250] = points[0] + 0.03 * random.standard_normal((250, 16))
    points[300:310] = points[300]
    points[320] = 7 * points[321]
    nan, inf = float("nan"), float("inf")
    useless = [(900, None), (901, [0] * 16), (902, [nan] + [1] * 15), (903, [None] + [1] * 15), (904, [inf] * 16), (None, [1] * 16)]
    return [(i, p.tolist()) for i, p in enumerate(points)], useless, points.astype(float)


def test_groups(spark, vectors, monkeypatch):
    rows, useless, points = vectors
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = unit @ unit.T >= S.SIMILARITY
    labels = S.merge(np.arange(len(points)), *np.nonzero(near))
    want = [(i, int(near[i].sum()) - 1, int(labels[i]), bool(labels[i] == i)) for i in range(len(points))]
    want += [(i, 0, i, True) for i, _ in useless if i is not None]
    for chunk in (S.CHUNK_ROWS, 90):
        monkeypatch.setattr(S, "CHUNK_ROWS", chunk)
        found = S.similar_vector_groups(spark, table(spark, rows + rows[:3] + useless)).where("vec_id is not null").collect()
        assert sorted(map(tuple, found)) == want
    assert S.similar_vector_groups(spark, table(spark, [])).count() == 0
    assert S.similar_vector_groups(spark, table(spark, useless)).count() == len(useless)


def test_vectors_meet_as_codes_and_close_pairs_are_decided_on_the_vectors(spark):
    """Made-up pairs at, just above and just below the threshold, closer to it than a code can tell."""
    rows, want = [], []
    for k, shift in enumerate((0, 1e-9, -1e-9, 1e-5, -1e-5, 1e-3, -1e-3)):
        cosine = S.SIMILARITY + shift
        a, b = np.zeros(32), np.zeros(32)
        a[2 * k + 3], b[2 * k + 3], b[2 * k + 4] = 1, cosine, (1 - cosine**2) ** 0.5
        rows += [(2 * k, a.tolist()), (2 * k + 1, (5 * b).tolist())]
        if shift:
            want += [(2 * k, int(shift > 0), 2 * k), (2 * k + 1, int(shift > 0), 2 * k + (shift < 0))]
    doubles = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = S.similar_vector_groups(spark, doubles).where("vec_id > 1").select("vec_id", "n_links", "component_id")
    assert sorted(map(tuple, found.collect())) == want


def test_copies_of_a_vector_grow_with_chunks_only():
    """A task gets a code of 16 bits a component, and all its vectors at once."""
    batch = pa.RecordBatch.from_pydict({"vec_id": [1, 2], "embedding": [[0.5] * 64, [1.0] + [0.0] * 63]})
    codes = pa.Table.from_batches(S._encode([batch]))
    assert codes.num_rows == 2 and all(len(c) == 128 for c in codes["code"].to_pylist())


def test_search(spark, vectors):
    rows, useless, points = vectors
    everything = table(spark, rows + rows[:3] + useless)
    found = {}
    for r in V.nearest_vectors(spark, everything, everything.where("vec_id % 7 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    hits = 0
    for query in range(0, 700, 7):
        scores = (points[query] * points).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != query][: V.NEIGHBOURS]
        got = found[query]
        assert [g[0] for g in got] == list(range(1, V.NEIGHBOURS + 1))
        assert all(abs(scores[i] - s) < 1e-9 for _, i, s in got) and got == sorted(got, key=lambda g: (-g[2], g[1]))
        hits += len(set(best) & {g[1] for g in got})
    assert hits >= 0.9 * 100 * V.NEIGHBOURS and set(found) == set(range(0, 700, 7))


def test_vectors_of_another_length_take_no_part(spark):
    rows = table(spark, [(1, [1, 0]), (2, [1, 0]), (3, [1, 0, 0]), (4, [1]), (5, [])])
    assert sorted(map(tuple, S.similar_vector_groups(spark, rows).collect())) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True), (5, 0, 5, True)]
    assert sorted((r.query_id, r.vec_id) for r in V.nearest_vectors(spark, rows, rows).collect()) == [(1, 2), (2, 1)]


def test_search_of_few_or_no_vectors(spark):
    few = table(spark, [(1, [1, 0]), (2, [1, 0]), (3, [0, 1])])
    rows = V.nearest_vectors(spark, few, few).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in rows[:2]] == [(1, 1, 2, 1.0), (1, 2, 3, 0.0)] and len(rows) == 6
    assert V.nearest_vectors(spark, few.limit(0), few).count() == 0
    assert V.nearest_vectors(spark, few, few.limit(0)).count() == 0
    assert V.nearest_vectors(spark, few.limit(1), few.limit(1)).count() == 0
