"""Products and reviewers over time, and products that carry the same reviews.

Running totals are taken over the moments at which a product or user was reviewed, one
row each with the counts of that moment, and not over single reviews. So a product that
holds a tenth of all reviews is no larger for a window than its number of moments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastebud.operators.affinity import materialize
from tastebud.operators.graph import connected_components


def _moments(rows: DataFrame, key: str) -> DataFrame:
    """Per ``key`` and time: reviews, scores and their sum, and the same of all earlier times."""
    sums = {"n": F.count(F.lit(1)), "rated": F.count("score"), "total": F.sum(F.col("score").cast("long"))}
    earlier = Window.partitionBy(key).orderBy("unix_time").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.groupBy(key, "unix_time").agg(*(v.alias(c) for c, v in sums.items()))
            .withColumns({f"{c}_before": F.sum(c).over(earlier) for c in sums}))


def reviews_with_history(reviews: DataFrame) -> DataFrame:
    """Every review with the number and mean score of earlier reviews of its product and by
    its user. Reviews of the same second are not earlier. Rows without a product, user or
    time are left out."""
    rows = reviews.where("product_id is not null and user_id is not null and unix_time is not null").select(
        "review_id", "product_id", "user_id", "unix_time", "score")
    found = rows
    for key, kind in (("product_id", "product"), ("user_id", "user")):
        known = _moments(rows, key).select(
            key, "unix_time", F.coalesce("n_before", F.lit(0)).alias(f"{kind}_reviews"),
            F.try_divide("total_before", "rated_before").alias(f"{kind}_score"))
        found = found.join(known, [key, "unix_time"])
    return found.select(*rows.columns, "product_reviews", "product_score", "user_reviews", "user_score")


def product_score_shifts(reviews: DataFrame) -> DataFrame:
    """For every product, the moment that best splits its scores into two levels.

    The gain of a moment is what splitting there takes off the scores' squared distance from
    their mean. Products whose scores never change are left out.
    """
    rows = reviews.where("product_id is not null and unix_time is not null and score is not null")
    whole = Window.partitionBy("product_id")
    split = (_moments(rows, "product_id")
             .withColumns({"all_n": F.sum("n").over(whole), "all_total": F.sum("total").over(whole)})
             .where("n_before > 0")
             .select("product_id", F.col("unix_time").alias("shift_time"), F.col("n_before").alias("reviews_before"),
                     (F.col("all_n") - F.col("n_before")).alias("reviews_after"),
                     (F.col("total_before") / F.col("n_before")).alias("score_before"),
                     ((F.col("all_total") - F.col("total_before")) / (F.col("all_n") - F.col("n_before"))).alias("score_after")))
    a, b, x, y = (F.col(c) for c in ("reviews_before", "reviews_after", "score_before", "score_after"))
    split = split.withColumn("gain", a * b / (a + b) * (x - y) * (x - y))
    best = F.max_by(F.struct(*split.columns[1:]), F.struct(F.round("gain", 9), -F.col("shift_time")))
    return split.where(F.round("gain", 9) > 0).groupBy("product_id").agg(best.alias("best")).select("product_id", "best.*")


def product_families(reviews: DataFrame) -> DataFrame:
    """Products grouped by the reviews they share, such as sizes and flavours of one item.

    Two products are linked if the reviews that both carry are at least half of those of
    one of them; a family is what links connect. A review is a user, a time and a text.
    """
    given = reviews.where("product_id is not null and user_id is not null and unix_time is not null and text <> ''")
    carried = materialize(given.select("product_id", F.struct(
        "user_id", "unix_time", F.sha2("text", 256).alias("text")).alias("review")).distinct())
    counts = carried.groupBy("product_id").agg(F.count(F.lit(1)).alias("reviews"))
    # Reviews carried by the same products count together before products are paired.
    lists = (carried.groupBy("review").agg(F.array_sort(F.collect_list("product_id")).alias("products"))
             .where(F.size("products") > 1).groupBy("products").agg(F.count(F.lit(1)).alias("n")))
    pairs = (lists.select("products", "n", F.posexplode("products").alias("at", "first"))
             .select("first", "n", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("second"))
             .groupBy("first", "second").agg(F.sum("n").alias("shared")))
    for side in ("first", "second"):
        pairs = pairs.join(counts.select(F.col("product_id").alias(side), F.col("reviews").alias(f"n_{side}")), side)
    links = pairs.where("2 * shared >= least(n_first, n_second)")
    found = connected_components(links, "first", "second").withColumnRenamed("node", "product_id")
    members = materialize(counts.join(found, "product_id", "left").select(
        "product_id", F.coalesce("component", "product_id").alias("family_id"), "reviews"))
    different = carried.join(members, "product_id").select("family_id", "review").distinct()
    families = (members.groupBy("family_id").agg(F.count(F.lit(1)).alias("family_size"))
                .join(different.groupBy("family_id").agg(F.count(F.lit(1)).alias("family_reviews")), "family_id"))
    return members.join(families, "family_id").select(
        "product_id", "family_id", "family_size", "reviews", "family_reviews")


# Reference SQL (DuckDB dialect, tables as views): every review looked up by itself.
REVIEWS_WITH_HISTORY_SQL = """
WITH r AS (
  SELECT review_id, product_id, user_id, unix_time, score FROM food_reviews
  WHERE product_id IS NOT NULL AND user_id IS NOT NULL AND unix_time IS NOT NULL
)
SELECT *, count(*) OVER p AS product_reviews, avg(score) OVER p AS product_score,
       count(*) OVER u AS user_reviews, avg(score) OVER u AS user_score
FROM r
WINDOW p AS (PARTITION BY product_id ORDER BY unix_time RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       u AS (PARTITION BY user_id ORDER BY unix_time RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

PRODUCT_SCORE_SHIFTS_SQL = """
WITH r AS (
  SELECT product_id, unix_time, score FROM food_reviews
  WHERE product_id IS NOT NULL AND unix_time IS NOT NULL AND score IS NOT NULL
), splits AS (
  SELECT t.product_id, t.unix_time AS shift_time,
         count(*) FILTER (WHERE r.unix_time < t.unix_time) AS reviews_before,
         count(*) FILTER (WHERE r.unix_time >= t.unix_time) AS reviews_after,
         avg(r.score) FILTER (WHERE r.unix_time < t.unix_time) AS score_before,
         avg(r.score) FILTER (WHERE r.unix_time >= t.unix_time) AS score_after
  FROM (SELECT DISTINCT product_id, unix_time FROM r) t JOIN r USING (product_id) GROUP BY ALL
), gains AS (
  SELECT *, reviews_before * reviews_after / (reviews_before + reviews_after)
            * (score_before - score_after) * (score_before - score_after) AS gain
  FROM splits WHERE reviews_before > 0
)
SELECT * FROM gains WHERE round(gain, 9) > 0
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY round(gain, 9) DESC, shift_time) = 1
"""
