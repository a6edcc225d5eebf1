"""User appreciation: how helpful other readers find each reviewer.

A review's helpfulness ratio is ``helpful_num / helpful_den`` when the votes
allow one (``0 <= num <= den``, ``den > 0``). A user's appreciation is the plain
mean of their reviews' ratios, not a ratio of sums. The mean is built from the
mergeable pair (sum of ratios, number of ratios), which Spark aggregates
partially on every map task before the shuffle by user.

Ratios are summed as ``decimal(38,18)``: the sum is exact, so it does not
depend on the order tasks add rows (a double sum does, in its last bits), and
sums from different sources merge and retract without drift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastebud.functions.votes import helpfulness_ratio, rank_key, valid_votes, vote_problem
from tastebud.operators.ranking import with_position


def review_helpfulness_ratios(reviews: DataFrame) -> DataFrame:
    """The ratio of every review with a user and usable votes."""
    return (reviews.where(F.col("user_id").isNotNull() & valid_votes())
                   .select("review_id", "user_id", helpfulness_ratio().alias("ratio")))


EXACT = "decimal(38,18)"


def exact_sums(ratios: DataFrame) -> DataFrame:
    """Per user, the exact (decimal) sum of ``ratio`` and the number of rows."""
    return (ratios.groupBy("user_id")
            .agg(F.sum(F.col("ratio").cast(EXACT)).alias("ratio_sum"),
                 F.count(F.lit(1)).alias("valid_reviews")))


def user_appreciation_sums(reviews: DataFrame) -> DataFrame:
    """Per user, the sum of ratios and the number of valid reviews."""
    sums = exact_sums(review_helpfulness_ratios(reviews))
    return sums.select("user_id", F.col("ratio_sum").cast("double").alias("ratio_sum"),
                       "valid_reviews")


def appreciation_from_sums(sums: DataFrame) -> DataFrame:
    """``user_id, appreciation`` from summed state (users with a count only)."""
    mean = (F.col("ratio_sum").cast(EXACT) / F.col("valid_reviews")).cast("double")
    return sums.where(F.col("valid_reviews") > 0).select("user_id", mean.alias("appreciation"))


def appreciation_order(descending: bool = True) -> list:
    key = rank_key("appreciation")
    return [key.desc() if descending else key.asc(), F.asc("user_id")]


def rank_users(appreciation: DataFrame, descending: bool = True) -> DataFrame:
    """Number users 1..n by appreciation (rounded to 9 decimals), then user id."""
    return with_position(appreciation, appreciation_order(descending)).select(
        "position", "user_id", "appreciation")


def user_appreciation(reviews: DataFrame, descending: bool = True) -> DataFrame:
    """Users ranked by appreciation, highest first by default."""
    sums = exact_sums(review_helpfulness_ratios(reviews))
    return rank_users(appreciation_from_sums(sums), descending)


def appreciation_preview(reviews: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most appreciated users; a top-k, planned without a full sort."""
    top = (appreciation_from_sums(exact_sums(review_helpfulness_ratios(reviews)))
           .orderBy(*appreciation_order()).limit(n))
    return with_position(top, appreciation_order()).select("position", "user_id",
                                                          "appreciation")


def appreciation_text_lines(reviews: DataFrame) -> DataFrame:
    """``user<TAB>appreciation`` lines with six decimals, in ranking order.

    The full double is rounded half away from zero to six decimals as a
    decimal, whose text keeps all six digits.
    """
    ranked = user_appreciation(reviews)
    six = F.round(F.col("appreciation").cast("decimal(38,18)"), 6).cast("string")
    return (ranked.orderBy("position")
                  .select(F.concat_ws("\t", "user_id", six).alias("line")))


def invalid_helpfulness_reviews(reviews: DataFrame) -> DataFrame:
    """Rows whose votes give no ratio, with the first reason that applies."""
    return (reviews.withColumn("reason", vote_problem())
                   .where(F.col("reason").isNotNull())
                   .select("review_id", "user_id", "helpful_num", "helpful_den", "reason"))


def user_review_counts(reviews: DataFrame, min_score: int = 4) -> DataFrame:
    """Per reviewer: reviews written, reviews with usable votes, products liked."""
    liked = F.when(F.col("score") >= min_score, F.col("product_id"))
    return (reviews.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count_if(valid_votes()).alias("valid_reviews"),
                 F.count_distinct(liked).alias("liked_products")))


def latest_versions(feed: DataFrame) -> DataFrame:
    """Per review id, the row with the latest arrival (identical rows count once).

    ``max_by`` over a struct is a mergeable aggregate, so redeliveries of one
    review are reduced on the map side before the shuffle by review id.
    """
    cols = [c for c in feed.columns if c != "review_id"]
    latest = F.max_by(F.struct(*cols), F.col("arrived_at"))
    return (feed.groupBy("review_id").agg(latest.alias("r"))
                .select("review_id", *[F.col("r")[c].alias(c) for c in cols]))


COUNTED = "review_id long, arrived_at timestamp, user_id string, ratio decimal(38,18)"


def merge_counted(counted: DataFrame, feed: DataFrame) -> DataFrame:
    """The versions of ``counted`` (see ``COUNTED``) brought up to date with ``feed``.

    There is one row per review: the version whose ratio the sums hold, null where it has
    none. A feed row replaces it only if it arrived later, so a feed merged again, or in
    parts and in any order, changes nothing more. ``old_user_id`` and ``old_ratio`` are
    what the sums held before; they are null for new reviews.
    """
    newest = latest_versions(feed.where("review_id is not null")).select(
        "review_id", F.struct("arrived_at", "user_id", F.when(
            F.col("user_id").isNotNull() & valid_votes(), helpfulness_ratio()).cast(EXACT).alias("ratio")).alias("new"))
    held = counted.select("review_id", F.struct("arrived_at", "user_id", "ratio").alias("old"))
    later = F.col("old").isNull() | (F.col("new.arrived_at") > F.col("old.arrived_at"))
    return (held.join(newest, "review_id", "full")
            .select("review_id", F.when(F.coalesce(later, F.lit(False)), F.col("new")).otherwise(F.col("old")).alias("now"),
                    F.col("old.user_id").alias("old_user_id"), F.col("old.ratio").alias("old_ratio"))
            .select("review_id", "now.*", "old_user_id", "old_ratio"))


def merge_sums(stored_sums: DataFrame, merged: DataFrame) -> DataFrame:
    """Per-user (ratio_sum, valid_reviews) after :func:`merge_counted`: replaced ratios are
    taken off and new ones added. Ratios that stay are not summed again."""
    changed = merged.where("not (user_id <=> old_user_id and ratio <=> old_ratio)")
    parts = [changed.where(f"{ratio} is not null").select(
        F.col(user).alias("user_id"), (sign * F.col(ratio)).cast(EXACT).alias("ratio_sum"),
        F.lit(sign).cast("long").alias("valid_reviews"))
        for user, ratio, sign in (("user_id", "ratio", 1), ("old_user_id", "old_ratio", -1))]
    stored = stored_sums.select("user_id", F.col("ratio_sum").cast(EXACT).alias("ratio_sum"), "valid_reviews")
    return (stored.unionByName(parts[0]).unionByName(parts[1]).groupBy("user_id")
            .agg(F.sum("ratio_sum").alias("ratio_sum"), F.sum("valid_reviews").alias("valid_reviews"))
            .where("valid_reviews > 0"))


def user_appreciation_merged(reviews: DataFrame, feed: DataFrame) -> DataFrame:
    """Appreciation over the export plus the current version of each feed review.

    The export is reduced to per-user sums, and the feed is merged into these.
    """
    merged = merge_counted(feed.sparkSession.createDataFrame([], COUNTED), feed)
    sums = exact_sums(review_helpfulness_ratios(reviews))
    return rank_users(appreciation_from_sums(merge_sums(sums, merged)))


# Reference SQL (DuckDB dialect, tables as views) for the jobs above.
_SQL_VALID = ("helpful_num IS NOT NULL AND helpful_den IS NOT NULL AND helpful_num >= 0"
              " AND helpful_den > 0 AND helpful_num <= helpful_den")

REVIEW_HELPFULNESS_RATIOS_SQL = f"""
SELECT review_id, user_id, CAST(helpful_num AS DOUBLE) / helpful_den AS ratio
FROM food_reviews WHERE user_id IS NOT NULL AND {_SQL_VALID}
"""

USER_APPRECIATION_SUMS_SQL = f"""
SELECT user_id, sum(ratio) AS ratio_sum, count(*) AS valid_reviews
FROM ({REVIEW_HELPFULNESS_RATIOS_SQL}) GROUP BY user_id
"""

USER_APPRECIATION_SQL = f"""
SELECT row_number() OVER (ORDER BY round(appreciation, 9) DESC, user_id) AS position,
       user_id, appreciation
FROM (SELECT user_id, avg(ratio) AS appreciation FROM ({REVIEW_HELPFULNESS_RATIOS_SQL})
      GROUP BY user_id)
"""

APPRECIATION_PREVIEW_SQL = f"SELECT * FROM ({USER_APPRECIATION_SQL}) WHERE position <= 10"

APPRECIATION_TEXT_LINES_SQL = f"""
SELECT user_id || chr(9) || printf('%.6f', round(CAST(appreciation AS DECIMAL(38, 18)), 6))
  AS line
FROM ({USER_APPRECIATION_SQL})
"""

INVALID_HELPFULNESS_REVIEWS_SQL = """
SELECT review_id, user_id, helpful_num, helpful_den,
  CASE WHEN helpful_num IS NULL OR helpful_den IS NULL THEN 'missing'
       WHEN helpful_num < 0 THEN 'negative'
       WHEN helpful_den <= 0 THEN 'no_votes'
       WHEN helpful_num > helpful_den THEN 'over' END AS reason
FROM food_reviews
WHERE NOT coalesce(helpful_num >= 0 AND helpful_den > 0 AND helpful_num <= helpful_den, false)
"""

USER_REVIEW_COUNTS_SQL = f"""
SELECT user_id, count(*) AS reviews,
       count(*) FILTER (WHERE {_SQL_VALID}) AS valid_reviews,
       count(DISTINCT product_id) FILTER (WHERE score >= 4) AS liked_products
FROM food_reviews WHERE user_id IS NOT NULL GROUP BY user_id
"""

USER_APPRECIATION_MERGED_SQL = f"""
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY arrived_at DESC) AS rn
    FROM review_stream) WHERE rn = 1
), everything AS (
  SELECT review_id, user_id, helpful_num, helpful_den FROM food_reviews
  UNION ALL
  SELECT review_id, user_id, helpful_num, helpful_den FROM latest
)
SELECT row_number() OVER (ORDER BY round(appreciation, 9) DESC, user_id) AS position,
       user_id, appreciation
FROM (SELECT user_id, avg(CAST(helpful_num AS DOUBLE) / helpful_den) AS appreciation
      FROM everything WHERE user_id IS NOT NULL AND {_SQL_VALID} GROUP BY user_id)
"""
