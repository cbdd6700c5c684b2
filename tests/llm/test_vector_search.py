"""Vector search against all inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedline.llm.vector_search import nearest

COLUMNS = "vec_id long, embedding array<float>, score string"


def exact(rows, k, step):
    rows = {i: np.array(v, np.float32).astype(float) for i, v in rows.items()}
    out = {}
    for q in rows:
        if q % step == 0:
            scores = {i: float(v @ rows[q]) for i, v in rows.items() if i != q}
            out[q] = sorted(scores, key=lambda i: (-round(scores[i], 9), i))[:k], scores
    return out


@pytest.mark.parametrize("inner", [3, 24])
def test_recall_with_many_leaves(spark, inner):
    rng = np.random.default_rng(inner)
    data = rng.normal(size=(3000, inner)) @ rng.normal(size=(inner, 24)) * rng.uniform(0.5, 1.5, size=(3000, 1))
    rows = dict(enumerate(data.astype(np.float32).tolist()))
    found = {}
    for r in nearest(spark.createDataFrame([(i, v, "x") for i, v in rows.items()], COLUMNS), F.col("vec_id") % 20 == 0, leaf_rows=50).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    want = exact(rows, 20, 20)
    assert set(found) == set(want)
    hits = 0
    for q, (best, scores) in want.items():
        got = sorted(found[q])
        assert [r for r, _, _ in got] == list(range(1, 21))
        assert all(score == pytest.approx(scores[i], abs=1e-9) for _, i, score in got)
        hits += len(set(best) & {i for _, i, _ in got})
    assert hits >= 0.95 * 20 * len(want)


def test_copies_and_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    rows = {i: [1.0, 2.0, 0.5] if i % 3 == 0 else rng.normal(size=3).astype(np.float32).tolist() for i in range(300)}
    odd = [(1000, None), (1001, []), (1002, [0.0, 0.0, 0.0]), (1003, [1.0, None, 1.0]), (1004, [float("nan"), 1.0, 1.0]),
           (1005, [float("inf"), 1.0, 1.0]), (1010, [9.0, 9.0]), (0, rows[0])]
    data = spark.createDataFrame([(i, v, "x") for i, v in [*rows.items(), *odd]], COLUMNS)
    found = {}
    for r in nearest(data, F.col("vec_id") % 10 == 0, k=5, leaf_rows=1000).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    assert {q: [ranks[r] for r in sorted(ranks)] for q, ranks in found.items()} == {q: best for q, (best, _) in exact(rows, 5, 10).items()}


def test_few_or_no_rows(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], "x"), (1, [1.0, 1.0], "x"), (2, [1.0, 1.0], "x")], COLUMNS)
    assert [tuple(r) for r in nearest(few, F.lit(True)).orderBy("query_id", "rank").collect()] == [
        (0, 1, 1, 1.0), (0, 2, 2, 1.0), (1, 1, 2, 2.0), (1, 2, 0, 1.0), (2, 1, 1, 2.0), (2, 2, 0, 1.0)]
    assert nearest(few.limit(0), F.lit(True)).count() == 0
