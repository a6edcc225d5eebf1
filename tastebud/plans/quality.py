"""Data-quality jobs over the review export: repeats, conflicts and counts.

Row-level comparisons treat nulls as equal (two rows are repeats when every
column is equal or both null), which is what ``distinct`` and grouping do.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tastebud.functions.text import strip_markup, trim_space
from tastebud.functions.votes import valid_votes
from tastebud.plans.users import latest_versions
from tastebud.schema import REVIEW_COLUMNS, REVIEW_SCHEMA
from tastebud.sources.delivered import ingest_review_csv


def dedupe_reviews(reviews: DataFrame) -> DataFrame:
    """One row per distinct row over all ten columns."""
    return reviews.select(*REVIEW_COLUMNS).distinct()


def review_id_conflicts(reviews: DataFrame) -> DataFrame:
    """Review ids carried by two or more distinct rows.

    Rows are first reduced to distinct versions with their repeat counts (one
    aggregation over whole rows), then versions are counted per id; the
    product list is built from distinct versions only.
    """
    versions = (reviews.groupBy(*REVIEW_COLUMNS).agg(F.count(F.lit(1)).alias("copies")))
    return (versions.groupBy("review_id")
            .agg(F.sum("copies").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_versions"),
                 F.array_sort(F.collect_set("product_id")).alias("products"))
            .where(F.col("n_versions") >= 2)
            .select("review_id", "n_rows", "n_versions", "products"))


def variant_duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """One user, one time, one exact text under two or more products."""
    keys = ["user_id", "unix_time", "text"]
    usable = reviews.where(F.col("user_id").isNotNull() & F.col("unix_time").isNotNull()
                           & F.col("product_id").isNotNull() & F.col("text").isNotNull()
                           & (F.col("text") != ""))
    per_product = usable.groupBy(*keys, "product_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_product.groupBy(*keys)
            .agg(F.array_sort(F.collect_list("product_id")).alias("products"),
                 F.sum("n").alias("n_rows"))
            .where(F.size("products") >= 2)
            .select(*keys, "products", "n_rows"))


def review_quality_summary(reviews: DataFrame) -> DataFrame:
    """Data-quality counts as (metric, value) rows.

    The export is scanned once and reduced to its distinct rows with their
    number of copies (one shuffle of whole rows, which counting repeats needs
    anyway). Every per-row metric is then a copy-weighted sum over distinct
    rows, and shared ids one more aggregation over (review_id, copies).
    """
    versions = reviews.groupBy(*REVIEW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))

    def weighted(cond):
        return F.sum(F.when(cond, F.col("copies")).otherwise(0))

    metrics = [F.sum("copies").alias("rows")]
    metrics += [weighted(F.col(c).isNull()).alias(f"null_{c}") for c in REVIEW_COLUMNS]
    metrics += [
        weighted(~valid_votes()).alias("invalid_helpfulness"),
        weighted(F.col("score").isNotNull() & ~F.col("score").between(1, 5))
        .alias("score_out_of_range"),
        weighted(F.col("text").isNotNull() & (trim_space("text") == "")).alias("empty_text"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
    ]
    shared = (versions.groupBy("review_id").agg(F.sum("copies").alias("n"))
              .agg(F.count_if(F.col("n") > 1).alias("shared_ids")))
    return _stack(versions.agg(*metrics)).unionByName(_stack(shared))


def _stack(one_row: DataFrame) -> DataFrame:
    """A one-row frame of counts as (metric, value) rows."""
    pairs = [F.struct(F.lit(c).alias("metric"),
                      F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("value"))
             for c in one_row.columns]
    return one_row.select(F.explode(F.array(*pairs)).alias("m")).select("m.metric", "m.value")


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """The export with tags and ASCII punctuation deleted from ``text``.

    Case, digits, white space and other characters stay; every row is kept. Rows are
    ordered by review id.
    Writing it as one ordered CSV file is :func:`tastebud.sources.writers.write_single_csv`.
    """
    return reviews.select(*[strip_markup("text").alias("text") if c == "text" else F.col(c)
                            for c in REVIEW_COLUMNS]).orderBy("review_id")


def unify_reviews(reviews: DataFrame, lines: DataFrame, feed: DataFrame, path: str) -> None:
    """Write one clean review table from the export, delivered CSV lines and the feed.

    Of a feed review only its current version counts, and equal rows count once. Rows
    that lack an id, votes, a score or a time are set aside. Both kinds are written in one
    pass, as the two partitions of a Parquet table that replaces what ``path`` held;
    :func:`read_unified` reads either.
    """
    needed = ["review_id", "helpful_num", "helpful_den", "score", "unix_time"]
    sources = [reviews, latest_versions(feed), ingest_review_csv(lines)]
    rows = reduce(DataFrame.unionAll, [s.select(*REVIEW_COLUMNS) for s in sources]).distinct()
    complete = reduce(Column.__and__, [F.col(c).isNotNull() for c in needed])
    (rows.withColumn("complete", complete).write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy("complete").parquet(path))


def read_unified(spark: SparkSession, path: str, complete: bool = True) -> DataFrame:
    """The clean reviews written by :func:`unify_reviews`, or those set aside."""
    schema = T.StructType([*REVIEW_SCHEMA.fields, T.StructField("complete", T.BooleanType())])
    rows = spark.read.schema(schema).parquet(path)
    return rows.where(F.col("complete") == complete).drop("complete")


# Reference SQL (DuckDB dialect, tables as views) for the jobs above.
DEDUPE_REVIEWS_SQL = "SELECT DISTINCT * FROM food_reviews"

REVIEW_ID_CONFLICTS_SQL = """
SELECT review_id, sum(copies) AS n_rows, count(*) AS n_versions,
       list_sort(list(DISTINCT product_id) FILTER (WHERE product_id IS NOT NULL)) AS products
FROM (SELECT *, count(*) AS copies FROM food_reviews GROUP BY ALL)
GROUP BY review_id HAVING count(*) >= 2
"""

VARIANT_DUPLICATE_REVIEWS_SQL = """
SELECT user_id, unix_time, text, list_sort(list(DISTINCT product_id)) AS products,
       count(*) AS n_rows
FROM food_reviews
WHERE user_id IS NOT NULL AND unix_time IS NOT NULL AND product_id IS NOT NULL
  AND text IS NOT NULL AND text <> ''
GROUP BY user_id, unix_time, text HAVING count(DISTINCT product_id) >= 2
"""

REVIEW_QUALITY_SUMMARY_SQL = r"""
SELECT metric, CAST(value AS BIGINT) AS value FROM (
  UNPIVOT (
    SELECT count(*) AS "rows",
      count(*) FILTER (WHERE review_id IS NULL) AS null_review_id,
      count(*) FILTER (WHERE product_id IS NULL) AS null_product_id,
      count(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
      count(*) FILTER (WHERE profile_name IS NULL) AS null_profile_name,
      count(*) FILTER (WHERE helpful_num IS NULL) AS null_helpful_num,
      count(*) FILTER (WHERE helpful_den IS NULL) AS null_helpful_den,
      count(*) FILTER (WHERE score IS NULL) AS null_score,
      count(*) FILTER (WHERE unix_time IS NULL) AS null_unix_time,
      count(*) FILTER (WHERE summary IS NULL) AS null_summary,
      count(*) FILTER (WHERE text IS NULL) AS null_text,
      count(*) FILTER (WHERE NOT coalesce(helpful_num >= 0 AND helpful_den > 0
                                          AND helpful_num <= helpful_den, false))
        AS invalid_helpfulness,
      count(*) FILTER (WHERE score IS NOT NULL AND (score < 1 OR score > 5))
        AS score_out_of_range,
      count(*) FILTER (WHERE text IS NOT NULL AND regexp_replace(text,
        '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') = '') AS empty_text,
      (SELECT count(*) FROM food_reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM food_reviews))
        AS repeated_rows,
      (SELECT count(*) FROM (SELECT review_id FROM food_reviews GROUP BY review_id
                             HAVING count(*) > 1)) AS shared_ids
    FROM food_reviews
  ) ON COLUMNS(*) INTO NAME metric VALUE value
)
"""

CLEAN_REVIEWS_SQL = r"""
SELECT * REPLACE (regexp_replace(regexp_replace(text, '<[^>\n]*>', '', 'g'),
                                 '[!-/:-@\[-`{-~]', '', 'g') AS text)
FROM food_reviews
"""
