"""User appreciation on small hand-built reviews."""

from __future__ import annotations

import pytest

from tastebud.operators.ranking import with_position
from tastebud.plans import users
from tastebud.schema import REVIEW_SCHEMA
from pyspark.sql import functions as F


def votes(spark, rows):
    """rows: (user_id, helpful_num, helpful_den)."""
    full = [(i, "P", u, "n", num, den, 5, 0, "s", "t") for i, (u, num, den) in enumerate(rows)]
    return spark.createDataFrame(full, REVIEW_SCHEMA)


def appreciation(spark, rows):
    return [(r.position, r.user_id, r.appreciation)
            for r in users.user_appreciation(votes(spark, rows)).orderBy("position").collect()]


def test_mean_of_ratios_not_ratio_of_sums(spark):
    assert appreciation(spark, [("a", 1, 1), ("a", 1, 4)]) == [(1, "a", 0.625)]


def test_users_without_a_valid_review_are_absent(spark):
    got = appreciation(spark, [("a", 0, 0), ("a", 3, 2), ("a", -1, 2), ("a", None, 2),
                               ("b", 0, 5)])
    assert got == [(1, "b", 0.0)]


def test_votes_compare_as_integers(spark):
    got = appreciation(spark, [("a", 9, 10), ("a", 10, 9)])
    assert got == [(1, "a", 0.9)]


def test_ties_order_by_user_id(spark):
    got = appreciation(spark, [("b", 1, 2), ("a", 1, 2), ("c", 1, 1)])
    assert got == [(1, "c", 1.0), (2, "a", 0.5), (3, "b", 0.5)]


def test_invalid_reasons(spark):
    df = votes(spark, [("a", None, 1), ("a", -1, 2), ("a", 1, 0), ("a", 10, 9), ("a", 0, 5)])
    got = sorted(r.reason for r in users.invalid_helpfulness_reviews(df).collect())
    assert got == ["missing", "negative", "no_votes", "over"]


def test_text_lines_have_six_decimals(spark):
    df = votes(spark, [("a", 1, 3), ("b", 1, 1)])
    assert [r.line for r in users.appreciation_text_lines(df).collect()] == [
        "b\t1.000000", "a\t0.333333"]


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_global_position_does_not_depend_on_partitioning(spark, parts):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), F.col("id"))
    ranked = with_position(df.repartition(parts), [F.desc("k"), F.asc("id")])
    got = [(r.position, r.id) for r in ranked.orderBy("position").collect()]
    want = sorted(((-k, i) for k, i in df.collect()))
    assert got == [(n + 1, i) for n, (_, i) in enumerate(want)]


def test_seeded_shuffle_ignores_partitioning(spark):
    from tastebud.operators.ranking import shuffle_rows

    df = spark.range(0, 500)
    a = [r.id for r in shuffle_rows(df.repartition(1), 7, ["id"]).collect()]
    b = [r.id for r in shuffle_rows(df.repartition(9), 7, ["id"]).collect()]
    assert a == b and sorted(a) == list(range(500)) and a != sorted(a)
