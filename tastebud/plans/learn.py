"""Learned jobs: whether a review's text says its writer liked the product, and
product recommendations from a factor model of scores.

Both train with Spark ML, whose fitting is distributed (tree aggregation of
gradients for logistic regression, blocked least squares for ALS).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastebud.operators.affinity import materialize
from tastebud.operators.ranking import top_n_per_group, with_position


def _labelled(reviews: DataFrame, min_score: int = 4) -> DataFrame:
    return (reviews.where(F.col("text").isNotNull() & F.col("score").isNotNull())
            .select("review_id", "text",
                    (F.col("score") >= min_score).cast("double").alias("label")))


def text_pipeline(num_features: int = 1 << 18, reg_param: float = 0.1,
                  max_iter: int = 30) -> Pipeline:
    """Clean text, words and word pairs hashed to ``num_features``, TF-IDF,
    logistic regression."""
    clean = SQLTransformer(statement=(
        "SELECT *, trim(regexp_replace(lower(regexp_replace(regexp_replace(text, "
        "'<[^>\\\\n]*>', ''), '[!-/:-@\\\\[-`{-~]', ' ')), '\\\\s+', ' ')) AS clean "
        "FROM __THIS__"))
    words = RegexTokenizer(inputCol="clean", outputCol="words", pattern=" ", minTokenLength=1)
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    joined = SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__")
    tf = HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                            regParam=reg_param, elasticNetParam=0.0)
    return Pipeline(stages=[clean, words, pairs, joined, tf, idf, lr])


def split_by_id(labelled: DataFrame, buckets: int = 10) -> tuple[DataFrame, DataFrame]:
    """Training rows (review_id mod ``buckets`` not 0) and test rows (mod 0)."""
    held_out = F.pmod(F.col("review_id"), F.lit(buckets)) == 0
    return labelled.where(~held_out | F.col("review_id").isNull()), labelled.where(held_out)


def fit_liked_classifier(reviews: DataFrame, model_path: str | None = None,
                         **params) -> PipelineModel:
    """Fit the text classifier on the training rows; save it if asked."""
    train, _ = split_by_id(_labelled(reviews))
    model = text_pipeline(**params).fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def score_reviews(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """(review_id, p_liked) for every review with text."""
    scored = model.transform(reviews.where(F.col("text").isNotNull())
                             .select("review_id", "text"))
    return scored.select("review_id", vector_to_array("probability")[1].alias("p_liked"))


def liked_review_classifier(reviews: DataFrame, model_path: str | None = None,
                            **params) -> DataFrame:
    """Fit on training rows and score the held-out rows."""
    model = fit_liked_classifier(reviews, model_path, **params)
    _, test = split_by_id(_labelled(reviews))
    return score_reviews(model, test.select("review_id", "text"))


def _numbered(values: DataFrame, col: str, name: str) -> DataFrame:
    """Dense 0-based integer ids for the distinct values of ``col``, assigned
    without collecting the values to the driver."""
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct()
    return (with_position(distinct, [F.asc(col)], "pos")
            .select(col, (F.col("pos") - 1).cast("int").alias(name)))


def fit_recommender(reviews: DataFrame, rank: int = 10, max_iter: int = 10,
                    reg_param: float = 0.1, seed: int = 42):
    """Fit ALS on mean scores per (user, product).

    Returns the model, the ratings it was fitted on (integer ids ``u``, ``i``)
    and the id tables (``user_id``, ``u``) and (``product_id``, ``i``).
    """
    rated = (reviews.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
                           & F.col("score").isNotNull())
             .groupBy("user_id", "product_id").agg(F.avg("score").alias("rating")))
    users = materialize(_numbered(rated, "user_id", "u"))
    items = materialize(_numbered(rated, "product_id", "i"))
    ratings = materialize(rated.join(users, "user_id").join(items, "product_id")
                          .select("u", "i", "rating"))
    model = ALS(rank=rank, maxIter=max_iter, regParam=reg_param, userCol="u", itemCol="i",
                ratingCol="rating", seed=seed, coldStartStrategy="drop",
                nonnegative=False).fit(ratings)
    return model, ratings, users, items


class _Best:
    """The ``k`` best items so far of a group of users; equal scores go to the smaller id."""

    def __init__(self, ids: np.ndarray, factors: np.ndarray, k: int):
        self.ids, self.factors, self.k = ids, factors, k
        self.norms = np.linalg.norm(factors, axis=1)
        self.items = np.full((len(ids), k), -1, np.int64)
        self.scores = np.full((len(ids), k), -np.inf, np.float32)

    def offer(self, items: np.ndarray, factors: np.ndarray, users_at_once: int = 4096) -> None:
        # No score exceeds the product of the two norms (with room for rounding).
        reach = self.norms * np.linalg.norm(factors, axis=1).max() * 1.0001 + 1e-6
        open_users = np.flatnonzero(reach >= self.scores[:, -1])
        for at in range(0, len(open_users), users_at_once):
            users = open_users[at:at + users_at_once]
            scores = self.factors[users] @ factors.T
            bar = self.scores[users, -1]
            if len(items) >= self.k and np.isneginf(bar).any():
                bar = np.maximum(bar, np.partition(scores, -self.k, axis=1)[:, -self.k])
            row, col = np.nonzero(scores >= bar[:, None])
            if len(row):
                self._keep(users, row, items[col], scores[row, col])

    def _keep(self, users: np.ndarray, row: np.ndarray, items: np.ndarray, scores: np.ndarray) -> None:
        changed, row = np.unique(row, return_inverse=True)
        users = users[changed]
        row = np.concatenate([np.repeat(np.arange(len(users)), self.k), row])
        items = np.concatenate([self.items[users].ravel(), items])
        scores = np.concatenate([self.scores[users].ravel(), scores])
        order = np.lexsort((items, -scores, row))
        first = np.searchsorted(row[order], np.arange(len(users)))
        best = order[first[:, None] + np.arange(self.k)]
        self.items[users], self.scores[users] = items[best], scores[best]

    def rows(self) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(self.ids), 4096):
            items, scores = self.items[at:at + 4096], self.scores[at:at + 4096]
            user, place = np.nonzero(items >= 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(self.ids[at + user], pa.int32()), pa.array(items[user, place], pa.int32()),
                 pa.array(scores[user, place], pa.float32())], names=["u", "i", "predicted"])


def best_items(users: DataFrame, items: DataFrame, k: int, group_size: int = 1 << 15) -> DataFrame:
    """(u, i, predicted): per user, the ``k`` items with the largest product of factors.

    Both tables hold ``id`` and ``features``. Users are dealt into groups, and every
    group reads all items once, those with the largest norms first. A task holds one
    group's users and their best items so far; a user is done when the norms of the
    items left are too small to change the list.
    """
    group_size = max(1, min(group_size, (1 << 22) // k))
    groups = -(-users.count() // group_size) or 1
    norm = F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x)
    dealt = users.select(F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("part"),
                         F.lit(0.0).alias("turn"), "id", "features")
    copied = items.select(F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"),
                          (1 / (norm + 1e-30)).alias("turn"), "id", "features")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, waiting, best = None, [], None
        for batch in batches:
            parts, turns, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in range(3))
            factors = batch.column(3).flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
            # Runs of rows of one group and kind, in slices that keep the scores small.
            kind = parts * 2 + (turns > 0)
            cuts = np.union1d(np.flatnonzero(np.diff(kind)) + 1, np.arange(0, len(ids), 2048))
            for a, b in zip(cuts, [*cuts[1:], len(ids)]):
                if parts[a] != part:
                    if best:
                        yield from best.rows()
                    part, waiting, best = parts[a], [], None
                if turns[a] == 0:
                    waiting.append((ids[a:b], factors[a:b]))
                elif waiting:
                    best = best or _Best(*map(np.concatenate, zip(*waiting)), k)
                    best.offer(ids[a:b], factors[a:b])
        if best:
            yield from best.rows()

    return (dealt.union(copied).repartition(groups, "part").sortWithinPartitions("part", "turn")
            .mapInArrow(search, "u int, i int, predicted float"))


def recommend(model, reviewed: DataFrame, users: DataFrame, items: DataFrame,
              n: int = 10) -> DataFrame:
    """Per user, the ``n`` products outside ``reviewed`` (``u``, ``i``) that score highest.

    Recommendations are asked for ``n`` plus a margin; the few users whose top
    list is mostly products they already reviewed are asked again with a doubled
    margin until every user has ``n`` such products or none are left.
    """
    n_items = items.count()
    seen = reviewed.select("u", "i")
    pending = users.select("u")
    chunks = []
    k = n + 10
    while True:
        asked = min(k, n_items)
        factors = model.userFactors.join(pending.select(F.col("u").alias("id")), "id", "left_semi")
        recs = best_items(factors, model.itemFactors, asked)
        fresh = materialize(recs.join(seen, ["u", "i"], "left_anti"))
        if asked >= n_items:
            chunks.append(fresh)
            break
        enough = (fresh.groupBy("u").agg(F.count(F.lit(1)).alias("c"))
                  .where(F.col("c") >= n).select("u"))
        chunks.append(fresh.join(enough, "u", "left_semi"))
        pending = materialize(pending.join(enough, "u", "left_anti"))
        if pending.limit(1).count() == 0:
            break
        k *= 2
    recs = chunks[0]
    for more in chunks[1:]:
        recs = recs.unionByName(more)
    ranked = top_n_per_group(recs, ["u"], [F.desc("predicted"), F.asc("i")], n, "rec_rank")
    return (ranked.join(users, "u").join(items, "i")
            .select("user_id", F.col("rec_rank").cast("int"), "product_id", "predicted"))


def product_recommendations(reviews: DataFrame, n: int = 10, **params) -> DataFrame:
    """Per reviewer, the ``n`` unreviewed products with the highest predicted
    score from a factor model (ALS) of their scores."""
    model, _, users, items = fit_recommender(reviews, **params)
    # A review without a score gives no rating, but its product is not new to the user.
    reviewed = materialize(reviews.select("user_id", "product_id").distinct()
                           .join(users, "user_id").join(items, "product_id").select("u", "i"))
    return recommend(model, reviewed, users, items, n)
