"""Job entry points over a folder of tables.

Each function takes a session and a folder holding ``food_reviews.parquet``,
``review_lines.parquet`` and ``review_stream.parquet`` (whichever the job
reads), and returns the job's result as a DataFrame. Jobs that keep state
between runs (streams, warehouse loads) work under the session's shared
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastebud.plans import affinity, approx, history, learn, products, quality, synth, users
from tastebud.sources import delivered
from tastebud.session import run_folder
from tastebud.sources.tables import read_feed, read_lines, read_reviews, table_path
from tastebud.streaming import feed


def _reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_reviews(spark, table_path(folder, "food_reviews"))


# Yearly top products and words.
def top_product_words(spark: SparkSession, folder: str) -> DataFrame:
    return products.top_product_words(_reviews(spark, folder))


def top_product_words_stripped(spark: SparkSession, folder: str) -> DataFrame:
    return products.top_product_words(_reviews(spark, folder), tokenizer="stripped")


def top_product_words_raw(spark: SparkSession, folder: str) -> DataFrame:
    return products.top_product_words(_reviews(spark, folder), tokenizer="raw")


def top_product_words_nonempty(spark: SparkSession, folder: str) -> DataFrame:
    return products.top_product_words(_reviews(spark, folder), require_tokens=True)


def top_product_words_nested(spark: SparkSession, folder: str) -> DataFrame:
    return products.top_product_words_nested(_reviews(spark, folder))


def top_products_preview(spark: SparkSession, folder: str) -> DataFrame:
    return products.top_products_preview(_reviews(spark, folder))


def liked_review_words(spark: SparkSession, folder: str) -> DataFrame:
    return products.liked_review_words(_reviews(spark, folder))


def product_year_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_year_review_counts(_reviews(spark, folder))


def top_products_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return products.top_products_per_year(_reviews(spark, folder))


def product_year_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_year_word_counts(_reviews(spark, folder))


def top_words_per_product_year(spark: SparkSession, folder: str) -> DataFrame:
    return products.top_words_per_product_year(_reviews(spark, folder))


def product_year_text(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_year_text(_reviews(spark, folder))


def reviews_with_product_count(spark: SparkSession, folder: str) -> DataFrame:
    return products.reviews_with_product_count(_reviews(spark, folder))


def top_product_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return products.top_product_reviews(_reviews(spark, folder))


def reviews_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return products.reviews_per_year(_reviews(spark, folder))


def score_distribution_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return products.score_distribution_per_year(_reviews(spark, folder))


def review_text_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    return products.review_text_cleaned(_reviews(spark, folder))


def review_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return products.review_tokens(_reviews(spark, folder))


def top_reviewers_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return products.top_reviewers_per_year(_reviews(spark, folder))


def product_score_summary(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_score_summary(_reviews(spark, folder))


# User appreciation.
def user_appreciation(spark: SparkSession, folder: str) -> DataFrame:
    return users.user_appreciation(_reviews(spark, folder))


def review_helpfulness_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return users.review_helpfulness_ratios(_reviews(spark, folder))


def user_appreciation_sums(spark: SparkSession, folder: str) -> DataFrame:
    return users.user_appreciation_sums(_reviews(spark, folder))


def appreciation_preview(spark: SparkSession, folder: str) -> DataFrame:
    return users.appreciation_preview(_reviews(spark, folder))


def appreciation_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return users.appreciation_text_lines(_reviews(spark, folder))


def invalid_helpfulness_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return users.invalid_helpfulness_reviews(_reviews(spark, folder))


def user_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    return users.user_review_counts(_reviews(spark, folder))


def user_appreciation_merged(spark: SparkSession, folder: str) -> DataFrame:
    feed = read_feed(spark, table_path(folder, "review_stream"))
    return users.user_appreciation_merged(_reviews(spark, folder), feed)


# Products and reviewers over time.
def reviews_with_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.reviews_with_history(_reviews(spark, folder))


def product_score_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return history.product_score_shifts(_reviews(spark, folder))


def product_families(spark: SparkSession, folder: str) -> DataFrame:
    return history.product_families(_reviews(spark, folder))


# Affinity.
def affinity_group_changes(spark: SparkSession, folder: str) -> DataFrame:
    return affinity.affinity_group_changes(
        _reviews(spark, folder), read_feed(spark, table_path(folder, "review_stream")))


def user_liked_products(spark: SparkSession, folder: str) -> DataFrame:
    return affinity.user_liked_products(_reviews(spark, folder))


def product_likers(spark: SparkSession, folder: str) -> DataFrame:
    return affinity.product_likers(_reviews(spark, folder))


def affinity_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return affinity.affinity_pairs(_reviews(spark, folder))


def affinity_groups(spark: SparkSession, folder: str) -> DataFrame:
    return affinity.affinity_groups(_reviews(spark, folder))


def affinity_groups_unfiltered(spark: SparkSession, folder: str) -> DataFrame:
    return affinity.affinity_groups_unfiltered(_reviews(spark, folder))


def affinity_groups_all_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return affinity.affinity_groups_all_sizes(_reviews(spark, folder))


def affinity_groups_all_sizes_bounded(spark: SparkSession, folder: str, max_size: int | None = None) -> DataFrame:
    return affinity.affinity_groups_all_sizes(_reviews(spark, folder), max_size=max_size)


def also_liked_products(spark: SparkSession, folder: str) -> DataFrame:
    return affinity.also_liked_products(_reviews(spark, folder))


def maximal_affinity_groups(spark: SparkSession, folder: str) -> DataFrame:
    return affinity.maximal_affinity_groups(_reviews(spark, folder))


def affinity_components(spark: SparkSession, folder: str) -> DataFrame:
    return affinity.affinity_components(_reviews(spark, folder))


def similar_users_approx(spark: SparkSession, folder: str) -> DataFrame:
    return affinity.similar_users_approx(_reviews(spark, folder))


# Data quality, cleaning and scale-up.
def dedupe_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dedupe_reviews(_reviews(spark, folder))


def review_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.review_id_conflicts(_reviews(spark, folder))


def variant_duplicate_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return quality.variant_duplicate_reviews(_reviews(spark, folder))


def review_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.review_quality_summary(_reviews(spark, folder))


def clean_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return quality.clean_reviews(_reviews(spark, folder))


def scale_up_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return synth.scale_up_reviews(_reviews(spark, folder), factor=5, seed=42)


# Delivered CSV files, as a table of lines.
def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_lines(spark, table_path(folder, "review_lines"))


def ingest_review_csv(spark: SparkSession, folder: str) -> DataFrame:
    return delivered.ingest_review_csv(_lines(spark, folder))


def review_csv_fields(spark: SparkSession, folder: str) -> DataFrame:
    return delivered.review_csv_fields(_lines(spark, folder))


def review_lines_no_header(spark: SparkSession, folder: str) -> DataFrame:
    return delivered.review_lines_no_header(_lines(spark, folder))


def valid_review_records(spark: SparkSession, folder: str) -> DataFrame:
    return delivered.valid_review_records(_lines(spark, folder))


def quarantine_review_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return delivered.quarantine_review_rejects(_lines(spark, folder))


def unified_reviews(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{run_folder(spark, 'unified_reviews')}/reviews"
    arrivals = read_feed(spark, table_path(folder, "review_stream"))
    quality.unify_reviews(_reviews(spark, folder), _lines(spark, folder), arrivals, path)
    return quality.read_unified(spark, path)


# Approximate statistics.
def approx_reviewers_per_product_year(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_reviewers_per_product_year(_reviews(spark, folder))


def approx_users_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_users_per_year(_reviews(spark, folder))


def approx_top_products_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_products_per_year(_reviews(spark, folder))


def approx_appreciation_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_appreciation_quantiles(_reviews(spark, folder))


# The live feed, replayed as a stream until every delivered row is processed.
def _feed_job(spark: SparkSession, folder: str, job: str, start, read) -> DataFrame:
    run = run_folder(spark, job)
    stream = feed.feed_stream(spark, table_path(folder, "review_stream"))
    query = start(stream, f"{run}/out", f"{run}/checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"{job} failed: {query.exception()}")
    return read(spark, f"{run}/out")


def stream_ingest_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return _feed_job(spark, folder, "stream_ingest_reviews", feed.start_landing,
                     feed.read_landing)


def stream_latest_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return _feed_job(spark, folder, "stream_latest_reviews", feed.start_latest,
                     feed.read_latest)


def stream_product_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _feed_job(spark, folder, "stream_product_year_counts",
                     feed.start_product_year_counts, feed.read_product_year_counts)


def stream_user_appreciation(spark: SparkSession, folder: str) -> DataFrame:
    return _feed_job(spark, folder, "stream_user_appreciation",
                     feed.start_user_appreciation, feed.read_user_appreciation)


def stream_daily_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _feed_job(spark, folder, "stream_daily_review_counts",
                     feed.start_daily_review_counts, feed.read_daily_review_counts)


def stream_top_product_words(spark: SparkSession, folder: str) -> DataFrame:
    return _feed_job(spark, folder, "stream_top_product_words",
                     feed.start_top_product_words, feed.read_top_product_words)


def stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return _feed_job(spark, folder, "stream_quarantine", feed.start_quarantine,
                     feed.read_quarantine)


def stream_trending_products(spark: SparkSession, folder: str) -> DataFrame:
    return _feed_job(spark, folder, "stream_trending_products",
                     feed.start_trending_products, feed.read_trending_products)


def stream_trending_products_closed(spark: SparkSession, folder: str) -> DataFrame:
    return _feed_job(spark, folder, "stream_trending_products_closed",
                     feed.start_trending_products, feed.read_trending_closed)


# Learned jobs.
def liked_review_classifier(spark: SparkSession, folder: str) -> DataFrame:
    model_path = f"{run_folder(spark, 'liked_review_classifier')}/model"
    return learn.liked_review_classifier(_reviews(spark, folder), model_path=model_path)


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return learn.product_recommendations(_reviews(spark, folder))
