"""Mined negatives against a version that compares everything, and the parts of the method."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablekit.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, rank int"


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 70), (101, 77, 35), (130, 40, 257), (0, 64, 40)])
@pytest.mark.parametrize("largest", [300, 2**30])
def test_products_are_exact(shape, largest):
    rng, (rows, inner, columns) = np.random.default_rng(1), shape
    a, b = (rng.integers(-largest, largest, s) for s in ((rows, inner), (inner, columns)))
    assert np.array_equal(hard_negatives.product(a, b), a @ b)


def test_heaps_keep_the_best_and_of_equal_ones_the_first():
    scores = np.random.default_rng(2).integers(0, 9, (4, 60))
    heaps = hard_negatives.Heaps(4, 5)
    for at in range(0, 60, 7):
        heaps.push(scores[:, at : at + 7], np.arange(at, min(at + 7, 60)))
    for row in range(4):
        assert heaps.ids[row].tolist() == np.lexsort((np.arange(60), -scores[row]))[:5].tolist()


def expected(rows):
    items = {i: (label, np.floor(256 * np.array(v, float)).astype(int)) for i, label, v, _ in rows if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    found = set()
    for anchor in (i for i in items if i % 10 == 0):
        scored = sorted((-int(items[anchor][1] @ v), i, label) for i, (label, v) in items.items() if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == items[anchor][0]][:5]:
            below = [(n, i) for n, i, label in scored if label != items[anchor][0] and 80 * -p <= 100 * -n <= 100 * -p]
            found |= {(anchor, positive, k + 1, i, -p, -n) for k, (n, i) in enumerate(below[:5])}
    return found


def test_negatives_match_brute_force_over_several_blocks(spark, monkeypatch):
    """With many equal vectors, odd rows and one label on a third of all."""
    monkeypatch.setattr(hard_negatives, "_ANCHORS", 15)
    monkeypatch.setattr(hard_negatives, "_ITEMS", 100)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(8, 12))[rng.integers(0, 8, 400)] + 0.4 * rng.normal(size=(400, 12))
    vectors[100:180] = vectors[100]
    rows = [(i, int(rng.integers(0, 5)) if i % 3 else 0, v.tolist(), 1) for i, v in enumerate(vectors)]
    bad = [None, float("nan"), float("inf")]
    rows += [(400, None, rows[0][2], 1), (410, 1, None, 1), *((420 + 10 * i, 1, [x] + [0.5] * 11, 1) for i, x in enumerate(bad))]
    rows += [(500, 77, rows[1][2], 1), (510, 1, [0.0] * 12, 1)]
    table = spark.createDataFrame([*rows, rows[5], rows[10]], SCHEMA)
    found = [tuple(r) for r in hard_negatives.mine(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows) and len(found) > 500
    assert hard_negatives.mine(table.limit(0), F.lit(True)).count() == 0
