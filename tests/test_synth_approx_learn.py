"""Scale-up properties, approximate statistics within their error, and the
held-out quality of the text classifier."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tastebud.functions.calendar import epoch_year
from tastebud.plans import approx, learn, synth, users
from tastebud.sources.tables import read_reviews

KEPT = ["review_id", "profile_name", "unix_time", "summary"]


@pytest.fixture(scope="module")
def reviews(spark, data_root):
    return read_reviews(spark, os.path.join(data_root, "sf0.01", "food_reviews.parquet"))


def test_scale_up_keeps_rows_and_draws_in_range(reviews):
    scaled = synth.scale_up_reviews(reviews, factor=5, seed=42)
    n = reviews.count()
    assert scaled.count() == 5 * n
    assert scaled.where("copy_no = 0").drop("copy_no").exceptAll(reviews).count() == 0
    for c in range(5):
        assert scaled.where(F.col("copy_no") == c).select(KEPT).exceptAll(
            reviews.select(KEPT)).count() == 0
    copies = scaled.where("copy_no > 0")
    bad = copies.where(~F.col("product_id").rlike(r"^[A-Z0-9]{10}$")
                       | ~F.col("user_id").rlike(r"^[A-Z0-9]{14}$")
                       | ~F.col("helpful_den").between(0, 100)
                       | ~F.col("helpful_num").between(0, F.col("helpful_den"))
                       | ~F.col("score").between(1, 5)
                       | ~(F.col("text").rlike(r"^[\p{L}\p{N}]+$") | (F.col("text") == "I like it")))
    assert bad.count() == 0


def test_scale_up_texts_shrink_from_copy_to_copy(reviews):
    scaled = synth.scale_up_reviews(reviews, factor=4, seed=7)
    rows = scaled.select("review_id", "copy_no", "text").collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r.review_id, {}).setdefault(r.copy_no, set()).add(r.text)
    for versions in by_id.values():
        for c in (2, 3):
            for t in versions.get(c, ()):
                assert t == "I like it" or any(p.startswith(t) for p in versions[c - 1])


def test_scale_up_ignores_partitioning(reviews):
    a = synth.scale_up_reviews(reviews.repartition(1), factor=3)
    b = synth.scale_up_reviews(reviews.repartition(7), factor=3)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_approximate_distinct_counts_within_tolerance(reviews):
    dated = reviews.where("unix_time is not null").withColumn("year", epoch_year("unix_time"))
    exact = {(r.year, r.product_id): r.n for r in dated.where(
        "product_id is not null and user_id is not null").groupBy("year", "product_id").agg(
        F.count_distinct("user_id").alias("n")).collect()}
    got = {(r.year, r.product_id): r.reviewers
           for r in approx.approx_reviewers_per_product_year(reviews).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= max(0.1 * v, 2) for k, v in exact.items())
    exact_years = {r.year: r.n for r in dated.where("user_id is not null").groupBy("year")
                   .agg(F.count_distinct("user_id").alias("n")).collect()}
    years = {r.year: r.users for r in approx.approx_users_per_year(reviews).collect()}
    assert set(years) == set(exact_years)
    assert all(abs(years[y] - v) <= max(0.03 * v, 2) for y, v in exact_years.items())


def test_appreciation_quantiles_within_one_percent(reviews):
    values = sorted(r.appreciation for r in users.user_appreciation(reviews).collect())
    got = approx.approx_appreciation_quantiles(reviews).orderBy("percentile").collect()
    assert [r.percentile for r in got] == list(range(1, 100))
    n = len(values)
    previous = -1.0
    for r in got:
        assert 0.0 <= r.appreciation <= 1.0 and r.appreciation >= previous
        previous = r.appreciation
        at_most = sum(v <= r.appreciation for v in values) / n
        below = sum(v < r.appreciation for v in values) / n
        assert below - 0.01 <= r.percentile / 100 <= at_most + 0.01


def test_classifier_beats_the_required_auc_and_reloads(spark, reviews, tmp_path):
    path = str(tmp_path / "model")
    scored = learn.liked_review_classifier(reviews, model_path=path)
    labels = (reviews.where("text is not null and score is not null")
              .where(F.pmod("review_id", F.lit(10)) == 0)
              .select("review_id", "text", (F.col("score") >= 4).cast("double").alias("label")))
    assert scored.count() == labels.count()
    model = learn.PipelineModel.load(path)
    assert learn.score_reviews(model, labels.select("review_id", "text")).count() == labels.count()
    both = model.transform(labels).select(
        "label", learn.vector_to_array("probability")[1].alias("p"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label").evaluate(both)
    assert auc >= 0.75


def test_recommendations_are_the_best_unrated_products(spark, reviews):
    import numpy as np

    model, ratings, users, items = learn.fit_recommender(reviews)
    recs = learn.recommend(model, ratings, users, items, n=10)
    uf = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    itf = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    seen = {}
    for r in ratings.select("u", "i").collect():
        seen.setdefault(r.u, set()).add(r.i)
    uid = {r.user_id: r.u for r in users.collect()}
    iid = {r.product_id: r.i for r in items.collect()}
    got = {}
    for r in recs.collect():
        got.setdefault(uid[r.user_id], []).append((r.rec_rank, iid[r.product_id], r.predicted))
    item_ids = sorted(itf)
    matrix = np.stack([itf[i] for i in item_ids])
    for u, rows in list(got.items())[:200]:
        rows.sort()
        assert [rank for rank, _, _ in rows] == list(range(1, len(rows) + 1))
        scores = matrix @ uf[u]
        best = sorted(((-s, i) for s, i in zip(scores, item_ids) if i not in seen[u]))[:10]
        assert all(i not in seen[u] for _, i, _ in rows)
        assert np.allclose([p for _, _, p in rows], [-s for s, _ in best], atol=1e-4)


def test_best_items_come_from_small_groups_without_losing_any(spark):
    import numpy as np

    draw = np.random.default_rng(3)  # made-up factors on a coarse grid, so that scores tie
    users, items = draw.integers(-4, 5, (300, 4)) / 2, draw.integers(-4, 5, (5000, 4)) / 2
    tables = [spark.createDataFrame([(n, row.tolist()) for n, row in enumerate(t)], "id int, features array<float>")
              for t in (users, items)]
    for k, n_items in ((7, 5000), (12, 9)):
        got = {}
        for r in learn.best_items(tables[0], tables[1].where(f"id < {n_items}"), k, group_size=40).collect():
            got.setdefault(r.u, []).append((-r.predicted, r.i))
        scores = users @ items[:n_items].T
        assert {u: sorted(rows) for u, rows in got.items()} == {
            u: sorted((-s, i) for i, s in enumerate(row))[:k] for u, row in enumerate(scores)}
