"""Approximate statistics for very large review sets.

Distinct counts use HyperLogLog++ (``approx_count_distinct``): a fixed-size
register array per group, merged on the map side, so no per-group set of ids
is ever built. Percentiles use Spark's mergeable quantile summary
(``percentile_approx``) over the per-user means.

The error settings follow the allowed error of each statistic:

* reviewers per (year, product): relative standard error 2%, so the 10%
  tolerance is five standard errors; small groups are counted almost exactly
  by the sketch's linear-counting range;
* active users per year: relative standard error 1% against a 3% tolerance;
* top products per year: 10,000 products tracked, so counts are within 0.035% of the
  year's reviews;
* percentiles: accuracy 10,000, a rank error of at most 1/10,000.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastebud.functions.calendar import epoch_year
from tastebud.plans.products import KEYS
from tastebud.plans.users import appreciation_from_sums, exact_sums, review_helpfulness_ratios


def approx_reviewers_per_product_year(reviews: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct reviewers of every product in every year."""
    return (reviews.where(epoch_year("unix_time").isNotNull() & F.col("product_id").isNotNull()
                          & F.col("user_id").isNotNull())
            .withColumn("year", epoch_year("unix_time"))
            .groupBy(*KEYS)
            .agg(F.approx_count_distinct("user_id", rsd).alias("reviewers")))


def approx_users_per_year(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct active reviewers per year."""
    return (reviews.where(epoch_year("unix_time").isNotNull() & F.col("user_id").isNotNull())
            .withColumn("year", epoch_year("unix_time"))
            .groupBy("year").agg(F.approx_count_distinct("user_id", rsd).alias("users")))


def approx_top_products_per_year(reviews: DataFrame, n_products: int = 10,
                                 tracked: int = 10_000) -> DataFrame:
    """The most-reviewed products per year with estimated counts.

    Each year has one frequent-items sketch. It follows ``tracked`` products at a time,
    however many there are, and merges on the map side. A count is off by at most
    3.5 / ``tracked`` of the year's reviews.
    """
    top = F.expr(f"approx_top_k(product_id, {n_products}, {tracked})")
    return (reviews.where(epoch_year("unix_time").isNotNull() & F.col("product_id").isNotNull())
            .groupBy(epoch_year("unix_time").alias("year")).agg(top.alias("top"))
            .select("year", F.inline("top").alias("product_id", "review_count")))


def approx_appreciation_quantiles(reviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Percentiles 1..99 of user appreciation."""
    levels = [p / 100.0 for p in range(1, 100)]
    appreciation = appreciation_from_sums(exact_sums(review_helpfulness_ratios(reviews)))
    values = appreciation.agg(
        F.percentile_approx("appreciation", levels, accuracy).alias("values"))
    return values.select(F.posexplode("values").alias("i", "appreciation")).select(
        (F.col("i") + 1).cast("int").alias("percentile"), "appreciation")
