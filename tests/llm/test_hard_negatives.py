"""Hard negatives against scoring every pair, and the bounds that save it."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastebud.llm import hard_negatives as module
from tastebud.llm.hard_negatives import hard_negatives, spanning_tree

SCHEMA = "vec_id long, vector array<float>, label int, score int"


def _expected(rows, every):
    usable = {i: (label, [math.floor(256 * np.float32(x)) for x in v]) for i, v, label, _ in rows
              if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a, (label, v) in usable.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in usable.items() if i != a)
        for p, i, _ in [s for s in scores if s[2] == label][:5]:
            near = [(n, j) for n, j, other in scores if other != label and 50 * -p <= 100 * -n <= 95 * -p][:3]
            out += [(a, i, rank, j, -p, -n) for rank, (n, j) in enumerate(near, 1)]
    return sorted(out)


@pytest.fixture
def rows():
    draw = random.Random(8)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(12)]
    rows = [(i, [x + draw.gauss(0, 0.2) for x in draw.choice(centres)], draw.randrange(3), 1) for i in range(700)]
    rows += [(700 + i, rows[10][1], i % 3, 1) for i in range(40)]  # many equal vectors
    rows += [(800, None, 1, 1), (810, [], 1, 1), (820, [1.0, None], 1, 1), (830, [math.nan] * 6, 1, 1),
             (840, [math.inf] * 6, 1, 1), (850, [1.0] * 6, None, 1), (None, [1.0] * 6, 1, 1), (860, [2.0, 1.0], 2, 1)]
    return rows + rows[:5]


@pytest.mark.parametrize("anchors_in_block", [8192, 9])
def test_every_pair_agrees(spark, rows, anchors_in_block, monkeypatch):
    monkeypatch.setattr(module, "_BLOCK_ANCHORS", anchors_in_block)
    monkeypatch.setattr(module, "_ROWS", 100)
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == _expected(rows, 10)


def test_tables_without_rows_or_anchors(spark, rows):
    some = spark.createDataFrame(rows[:20], SCHEMA)
    assert hard_negatives(some.limit(0), F.lit(True)).count() == 0
    assert hard_negatives(some, F.lit(False)).count() == 0


def test_spanning_tree_is_short_and_in_order():
    points = np.random.default_rng(3).normal(size=(60, 4))
    order, parent, edge = spanning_tree(points)
    assert sorted(order) == list(range(60)) and parent[0] == -1 and (parent[1:] < np.arange(1, 60)).all()
    gaps = sorted((np.linalg.norm(points[a] - points[b]), a, b) for a in range(60) for b in range(a))
    group, total = list(range(60)), 0
    for gap, a, b in gaps:  # Kruskal's algorithm
        if group[a] != group[b]:
            total += gap
            group = [group[a] if g == group[b] else g for g in group]
    assert edge.sum() == pytest.approx(total)


def test_bounds_spare_rows_far_from_the_window(monkeypatch):
    draw = np.random.default_rng(1)
    rows = np.concatenate([draw.normal(c, 1, (n, 8)) for c, n in ((100, 20), (-100, 380))]).round()
    points = draw.normal(100, 1, (30, 8)).round()
    order, parent, edge = spanning_tree(points)
    scored = []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            scored.append(len(self))
            return np.asarray(self) @ other

    windows = [[module._Best(-math.inf, math.inf, 5)] for _ in order]
    ids = np.arange(400)
    tree = (np.full(30, -1), np.zeros(30), points[order], parent, edge)
    module._search(ids, np.zeros(400), rows, tree, windows, True)
    again = [[module._Best(w[0].low, math.inf, 5)] for w in windows]
    module._search(ids, np.zeros(400), rows.view(Counted), tree, again, True)
    assert scored[0] == 400 and sum(scored[1:]) <= 20 * 29
    for k, own in enumerate(again):
        exact = rows @ points[order][k]
        assert own[0].ids.tolist() == np.lexsort((ids, -exact))[:5].tolist()
