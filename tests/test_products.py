"""Yearly top products and words on small hand-built reviews."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tastebud.functions.calendar import epoch_year
from tastebud.functions.text import tokenize
from tastebud.plans import products
from tastebud.schema import REVIEW_SCHEMA

from tests.plans import plan_text

Y1999 = 930000000  # 1999-06-21
Y2000 = 960000000  # 2000-06-03


def reviews(spark, rows):
    """rows: (review_id, product_id, unix_time, text); other fields are filler."""
    full = [(rid, pid, f"U{rid}", "name", 1, 2, 5, t, "s", text) for rid, pid, t, text in rows]
    return spark.createDataFrame(full, REVIEW_SCHEMA)


def test_ranks_products_and_words_with_ties_broken_by_id_and_word(spark):
    df = reviews(spark, [
        (1, "Z", Y1999, "beta"), (2, "Z", Y1999, "beta"), (3, "Z", Y1999, "alfa"),
        (4, "A", Y1999, "beta"), (5, "BB", Y1999, "gama"),
        (6, "A", Y2000, "gama"), (7, "A", Y2000, "gama"), (8, "A", Y2000, "beta"),
        (9, "A", Y2000, "beta"), (10, "SB", Y2000, "x"),
    ])
    got = {(r.year, r.product_rank, r.product_id, r.word_rank, r.word, r.word_count)
           for r in products.top_product_words(df, n_products=2, n_words=2).collect()}
    assert got == {
        (1999, 1, "Z", 1, "beta", 2), (1999, 1, "Z", 2, "alfa", 1),
        (1999, 2, "A", 1, "beta", 1),
        (2000, 1, "A", 1, "beta", 2), (2000, 1, "A", 2, "gama", 2),
    }


@pytest.mark.parametrize("tokenizer,expected", [
    ("spaced", ["stop", "nowplease"]),
    ("stripped", ["dont", "stopnowplease"]),
    ("raw", ["don't", "stop,now<br", "/>please"]),
])
def test_tokenizers_tell_cleaning_modes_apart(spark, tokenizer, expected):
    df = spark.createDataFrame([("Don't STOP,now<br />please  ok",)], "text string")
    words = df.select(F.filter(tokenize("text", tokenizer), lambda t: F.length(t) >= 4)
                      .alias("w")).first().w
    assert words == expected


def test_year_is_utc_in_any_session_zone(spark):
    df = spark.createDataFrame([(1325375999,), (1325376000,), (-1,)], "t long")
    assert [r.y for r in df.select(epoch_year("t").alias("y")).collect()] == [2011, 2012, 1969]


def test_empty_text_counts_as_a_review_but_gives_no_words(spark):
    df = reviews(spark, [(1, "P", Y1999, "<br />!!!"), (2, "P", Y1999, None),
                         (3, "Q", Y1999, "word word")])
    counts = {r.product_id: r.review_count for r in products.top_products_per_year(df).collect()}
    assert counts == {"P": 2, "Q": 1}
    got = products.top_product_words(df).collect()
    assert [(r.product_id, r.word, r.word_count) for r in got] == [("Q", "word", 2)]
    # Dropping reviews without any token changes the counts (line-oriented variant).
    nonempty = products.top_product_words(df, require_tokens=True).collect()
    assert [(r.product_id, r.review_count) for r in nonempty] == [("Q", 1)]


def test_nested_lists_words_in_rank_order(spark):
    df = reviews(spark, [(1, "P", Y1999, "aaaa bbbb bbbb cccc cccc cccc")])
    row = products.top_product_words_nested(df).first()
    assert [(w.word, w.word_count) for w in row.top_words] == [
        ("cccc", 3), ("bbbb", 2), ("aaaa", 1)]


def test_product_year_text_orders_by_review_id(spark):
    df = reviews(spark, [(2, "P", Y1999, "second"), (1, "P", Y1999, "first"),
                         (3, "P", Y1999, None), (4, "Q", Y1999, None)])
    got = {r.product_id: (r.n_reviews, r.all_text)
           for r in products.product_year_text(df).collect()}
    assert got == {"P": (3, "first second"), "Q": (1, "")}


def test_plan_limits_groups_before_the_shuffle_and_stays_in_the_jvm(spark, sf001):
    from tastebud import jobs

    plan = plan_text(jobs.top_product_words(spark, sf001))
    assert "WindowGroupLimit" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # Only the columns the job reads reach the scan.
    assert "ReadSchema: struct<product_id:string,unix_time:bigint,text:string>" in plan


def test_nested_equals_flat_result(spark, sf001):
    from tastebud import jobs

    flat = {(r.year, r.product_id, r.word_rank, r.word, r.word_count, r.product_rank,
             r.review_count) for r in jobs.top_product_words(spark, sf001).collect()}
    nested = set()
    for r in jobs.top_product_words_nested(spark, sf001).collect():
        for k, w in enumerate(r.top_words, start=1):
            nested.add((r.year, r.product_id, k, w.word, w.word_count, r.product_rank,
                        r.review_count))
    assert nested == flat


def test_word_counts_take_more_tasks_for_more_reviews(spark, rows=120):
    reviews = spark.range(rows).select(F.col("id").alias("review_id"), F.lit("P").alias("product_id"),
                                       F.lit(1325376000).alias("unix_time"), F.lit("good good tea, word").alias("text"))
    counts = products.product_year_word_counts(reviews, reviews_per_task=10)
    assert f", {rows // 10}), REPARTITION_BY_NUM" in plan_text(counts)
    assert {tuple(r) for r in counts.collect()} == {(2012, "P", "good", 2 * rows), (2012, "P", "word", rows)}
