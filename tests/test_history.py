"""Product families by union of linked products, and the error of sketched top products."""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter, defaultdict

from tastebud.plans import approx, history, products
from tastebud.schema import REVIEW_SCHEMA
from tastebud.sources.tables import read_reviews


def test_families_match_enumeration(spark):
    draw = random.Random(12)
    rows = []
    for n in range(400):
        base = draw.randrange(25)
        for p in {base, *(base + k for k in (1, 2) if draw.random() < 0.45)}:
            rows += [(n, f"p{p:02d}", f"u{n % 40}", "n", 1, 1, 5, n % 90, "s", f"text {n % 7}")] * draw.randint(1, 2)
    rows += [(1, "p00", None, "n", 1, 1, 5, 3, "s", "t"), (2, "other", "u1", "n", 1, 1, 5, 3, "s", ""), (3, "alone", "u1", "n", 1, 1, 5, 3, "s", "t")]
    carried = defaultdict(set)
    for _, p, user, _, _, _, _, at, _, text in rows:
        if user and text:
            carried[p].add((user, at, text))
    family = {p: p for p in carried}
    for _ in carried:
        for p, q in itertools.combinations(sorted(carried), 2):
            if 2 * len(carried[p] & carried[q]) >= min(len(carried[p]), len(carried[q])):
                family[p] = family[q] = min(family[p], family[q])
    size = Counter(family.values())
    assert 1 < len(size) < len(carried)
    want = {(p, f, size[f], len(carried[p]), len(set().union(*(carried[q] for q in family if family[q] == f))))
            for p, f in family.items()}
    got = history.product_families(spark.createDataFrame(rows, REVIEW_SCHEMA))
    assert {tuple(r) for r in got.collect()} == want


def test_sketched_top_products_stay_within_their_error(spark, data_root):
    reviews = read_reviews(spark, os.path.join(data_root, "sf0.01", "food_reviews.parquet"))
    exact = defaultdict(dict)
    for r in products.product_year_review_counts(reviews).collect():
        exact[r["year"]][r["product_id"]] = r[2]
    for tracked in (10_000, 200):  # the second is far below the number of products
        got = defaultdict(dict)
        for r in approx.approx_top_products_per_year(reviews, tracked=tracked).collect():
            got[r.year][r.product_id] = r.review_count
        assert got.keys() == exact.keys()
        for year, counts in exact.items():
            error = 3.5 / tracked * sum(counts.values())
            tenth = sorted(counts.values(), reverse=True)[:10][-1]
            assert len(got[year]) <= 10
            assert all(abs(n - counts[p]) <= error and counts[p] >= tenth - 2 * error for p, n in got[year].items())
            assert all(p in got[year] for p, n in counts.items() if n > tenth + 2 * error)
