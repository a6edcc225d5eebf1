"""Properties that hold for any input: results do not depend on partitioning,
values stay in range, and related jobs agree."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tastebud.plans import affinity, products, users
from tastebud.sources.tables import read_reviews


@pytest.fixture(scope="module")
def reviews(spark, data_root):
    return read_reviews(spark, os.path.join(data_root, "sf0.01", "food_reviews.parquet"))


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("job", [products.top_product_words, users.user_appreciation,
                                 affinity.affinity_pairs])
def test_results_survive_repartitioning(reviews, job):
    assert same_rows(job(reviews.repartition(1)), job(reviews.repartition(13, "review_id")))


def test_appreciation_lies_in_the_unit_interval(reviews):
    got = users.user_appreciation(reviews).agg(F.min("appreciation"), F.max("appreciation"),
                                               F.count(F.lit(1)), F.max("position")).first()
    assert 0.0 <= got[0] <= got[1] <= 1.0 and got[2] == got[3]


def test_all_sizes_restricted_to_triples_equals_the_groups(reviews):
    triples = affinity.affinity_groups(reviews).select("products", "users", "n_users")
    sized = (affinity.affinity_groups_all_sizes(reviews).where("n_products = 3")
             .select("products", "users", "n_users"))
    assert same_rows(triples, sized)


def test_groups_are_ordered_by_first_user_then_products(reviews):
    rows = affinity.affinity_groups(reviews).orderBy("position").collect()
    keys = [(r.users[0], r.products) for r in rows]
    assert keys == sorted(keys) and [r.position for r in rows] == list(range(1, len(rows) + 1))
