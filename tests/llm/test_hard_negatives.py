from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import hard_negatives as module
from tidemark.llm.hard_negatives import PackedTree, hard_negatives, pages_of


def brute_force(rows, step):
    """Every row's score with every anchor."""
    good = [(i, np.array(v, float), label) for i, v, label in rows if i is not None and label is not None and v is not None and None not in v and np.isfinite(v).all()]
    width = max((len(v) for _, v, _ in good), default=0)
    good = [(i, np.pad(v, (0, width - len(v))), label) for i, v, label in good]
    out = []
    for a, v, own in good:
        if a % step:
            continue
        ranked = sorted((-(v @ x), i, label) for i, x, label in good if i != a)
        for s, p, _ in [r for r in ranked if r[2] == own][:5]:
            inside = [(n, -t) for t, n, label in ranked if label != own and 50 * -s <= 100 * -t <= 95 * -s][:3]
            out += [(a, p, k, n, -s, t) for k, (n, t) in enumerate(inside, 1)]
    return sorted(out)


def check(spark, rows, step):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, label int, rank string, tile int")
    found = sorted(tuple(r) for r in hard_negatives(docs, F.col("vec_id") % step == 0).collect())
    assert found == brute_force(rows, step)
    return found


@pytest.mark.parametrize("dims", [1, 3, 12])
def test_equal_to_brute_force(spark, dims, monkeypatch):
    """Whole numbers, so that there are many equal scores; clusters, copies and several tiles."""
    monkeypatch.setattr(module, "TILE_ROWS", 300)
    rng = np.random.default_rng(dims)
    centres = rng.integers(-20, 20, (6, dims))
    rows = [(i, (centres[i % 6] + rng.integers(-4, 5, dims)).astype(float).tolist(), int(rng.integers(0, 4))) for i in range(900)]
    rows += [(i, centres[0].astype(float).tolist(), i % 2) for i in range(900, 1300)]
    assert check(spark, rows, 40)


def test_rows_that_take_no_part(spark):
    """Nulls, non-finite and empty vectors, different lengths, zeros and few rows of a label."""
    rows = [(0, [4.0, 1.0], 1), (10, [3.0], 1), (1, [2.0, 1.0], 2), (2, [3.0, 0.0, 5.0], 2), (3, [0.0, 0.0], 1), (4, [], 3)]
    rows += [(5, None, 1), (6, [1.0, None], 1), (7, [float("nan"), 1.0], 2), (8, [float("inf"), 1.0], 2), (9, [2.0, 2.0], None), (None, [2.0, 2.0], 2)]
    assert check(spark, rows, 10)
    assert check(spark, rows[:1], 10) == []
    assert check(spark, [], 10) == []


def test_boxes_bound_scores():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(1000, 5))
    pages = pages_of(x, 20)
    assert np.bincount(pages).max() <= 20
    x, pages = x[np.argsort(pages, kind="stable")], np.sort(pages)
    tree, asked = PackedTree(x, pages), rng.normal(size=(7, 5))
    least, most = tree.score_bounds(asked)
    scores = asked @ x.T
    for page in range(pages.max() + 1):
        inside = scores[:, pages == page]
        assert (least[:, page] <= inside.min(1)).all() and (inside.max(1) <= most[:, page]).all()
    assert (least[:, -1] <= scores.min(1)).all() and (scores.max(1) <= most[:, -1]).all()
