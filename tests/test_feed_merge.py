"""A feed merged into stored sums again, or in parts, counts every review once."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from tastebud.__main__ import main
from tastebud.plans import users
from tastebud.schema import FEED_SCHEMA, REVIEW_SCHEMA


def _feed(spark, rows):
    """rows: (review_id, user_id, helpful_num, helpful_den, day of arrival)."""
    return spark.createDataFrame(
        [(i, "P", u, "n", num, den, 5, 0, "s", "t", datetime.datetime(2012, 11, day)) for i, u, num, den, day in rows],
        FEED_SCHEMA)


ROWS = [(1, "a", 1, 2, 1), (1, "a", 2, 2, 5), (1, "a", 2, 2, 5),  # updated and delivered twice
        (2, "a", 1, 4, 2), (3, "b", 1, 1, 2), (3, "b", None, 1, 9),  # the update has no usable votes
        (4, None, 1, 1, 3), (5, "c", 0, 0, 3), (5, "c", 1, 2, 4),
        (6, "d", 1, 2, 4), (6, "e", 1, 2, 6)]  # the update names another user
EXPORT = [(90, "P", "a", "n", 0, 3, 5, 0, "s", "t"), (91, "P", "z", "n", 1, 1, 5, 0, "s", "t")]
WANTED = {"a": (1 + 0.25 + 0, 3), "c": (0.5, 1), "e": (0.5, 1), "z": (1, 1)}


def _merge(spark, parts):
    sums = users.exact_sums(users.review_helpfulness_ratios(spark.createDataFrame(EXPORT, REVIEW_SCHEMA)))
    counted = spark.createDataFrame([], users.COUNTED)
    for part in parts:
        merged = users.merge_counted(counted, _feed(spark, part)).checkpoint()
        sums, counted = users.merge_sums(sums, merged).checkpoint(), merged.drop("old_user_id", "old_ratio")
    return {r.user_id: (float(r.ratio_sum), r.valid_reviews) for r in sums.collect()}


def test_repeated_and_partial_merges_equal_one_merge(spark):
    assert _merge(spark, [ROWS]) == WANTED
    assert _merge(spark, [ROWS, ROWS]) == WANTED
    assert _merge(spark, [[r] for r in ROWS[:5]] + [ROWS[3:]]) == WANTED
    assert _merge(spark, [ROWS[6:], ROWS[:6], []]) == WANTED  # later parts may hold older versions


def test_command_merges_again_without_change(spark, tmp_path):
    export, feed = str(tmp_path / "export"), str(tmp_path / "feed")
    spark.createDataFrame(EXPORT, REVIEW_SCHEMA).write.parquet(export)
    _feed(spark, ROWS).write.parquet(feed)
    sums, out = str(tmp_path / "sums"), str(tmp_path / "merged")
    assert main(["appreciation-sums", "--input", export, "--output", sums]) == 0
    for start in (sums, out, out):
        assert main(["merge-feed", "--input", feed, "--sums", start, "--output", out]) == 0
        got = spark.read.parquet(f"{out}/sums").select("user_id", F.col("ratio_sum").cast("double"), "valid_reviews")
        assert {r[0]: (r[1], r[2]) for r in got.collect()} == WANTED
