from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm.neighbours import nearest_neighbours


def brute_force(rows, is_query):
    good = [(i, np.array(v, float)) for i, v in rows if v is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    out = {}
    for q, v in good:
        if is_query(q):
            out[q] = sorted((-float(v @ x), i) for i, x in good if i != q)[:20]
    return out


def compare(spark, docs, rows, step):
    got = {}
    for r in nearest_neighbours(docs, F.col("vec_id") % step == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((-r.score, r.vec_id))
        assert r.rank == len(got[r.query_id])
    want = brute_force(rows, lambda i: i % step == 0)
    assert set(got) == set(want)
    for q, found in got.items():
        assert found == sorted(found) and len(found) == len(want[q])
    vectors = {i: np.array(v, float) for i, v in rows if v is not None and None not in v}
    assert all(abs(s + vectors[q] @ vectors[i]) < 1e-9 for q, found in got.items() for s, i in found)
    return np.mean([len({i for _, i in got[q]} & {i for _, i in want[q]}) / max(len(want[q]), 1) for q in want])


def test_recall_on_table(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    assert compare(spark, docs, [(r.vec_id, r.embedding) for r in docs.select("vec_id", "embedding").collect()], 20) >= 0.9


def test_odd_and_equal_vectors(spark):
    """Made-up vectors of different lengths, a third of them equal, and some that take no part."""
    rng = np.random.default_rng(3)
    rows = [(i, [1.0, 2.0, 0.5] if i % 3 == 0 else [float(x) for x in rng.normal(size=3) * rng.uniform(0.5, 2)]) for i in range(300)]
    rows += [(300, None), (301, [0.0, 0.0, 0.0]), (302, [1.0, None, 2.0]), (303, [float("nan"), 1.0, 1.0]), (304, [float("inf"), 1.0, 1.0])]
    docs = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, rank int")
    rows = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    assert compare(spark, docs, rows, 6) >= 0.9


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert nearest_neighbours(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    two = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], schema)
    assert sorted((r.query_id, r.vec_id, r.score) for r in nearest_neighbours(two, F.lit(True)).collect()) == [(1, 2, 0.0), (2, 1, 0.0)]
