"""Users with affine tastes and the products they share.

Two users are affine when both gave at least ``min_score`` stars to at least
``min_common`` common products. The jobs here return the affine pairs, the
product sets such users share (triples, all sizes, or only maximal sets), the
communities of linked users, and approximate similar-user pairs.

See :mod:`tastebud.operators.affinity` for how pairs are found without
enumerating all pairs of likers of a popular product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastebud.operators.affinity import (
    affine_pairs, candidate_pairs, closed_sets, group_users, likes, materialize, prune_likes,
    shared_pairs, shared_products, shared_sets)
from tastebud.operators.graph import connected_components
from tastebud.operators.ranking import top_n_per_group, with_position
from tastebud.operators.sketches import lsh_candidates, minhash_bands
from tastebud.plans.users import latest_versions


def user_liked_products(reviews: DataFrame, min_score: int = 4) -> DataFrame:
    """Each user's liked products as a sorted list."""
    return (likes(reviews, min_score).groupBy("user_id")
            .agg(F.array_sort(F.collect_list("product_id")).alias("products"))
            .withColumn("n_products", F.size("products").cast("int")))


def product_likers(reviews: DataFrame, min_score: int = 4) -> DataFrame:
    """Each product's likers as a sorted list (it can be very long)."""
    return (likes(reviews, min_score).groupBy("product_id")
            .agg(F.array_sort(F.collect_list("user_id")).alias("users"))
            .withColumn("n_users", F.size("users").cast("int")))


def affinity_pairs(reviews: DataFrame, min_score: int | None = 4,
                   min_common: int = 3) -> DataFrame:
    """Pairs of users (user_a < user_b) with their shared liked products."""
    return affine_pairs(likes(reviews, min_score), min_common)


def _ordered_groups(groups: DataFrame) -> DataFrame:
    order = [F.col("users").getItem(0).asc(), F.col("products").asc()]
    # Sorting reads its input twice: once to find the ranges, once to sort.
    return with_position(materialize(groups), order).select("position", "products", "users", "n_users")


def affinity_groups(reviews: DataFrame, min_score: int | None = 4) -> DataFrame:
    """Every product triple liked by at least two users, with all its likers,
    numbered by first user and then products."""
    return _ordered_groups(group_users(shared_sets(likes(reviews, min_score), 3, 3)))


def affinity_groups_unfiltered(reviews: DataFrame) -> DataFrame:
    """Product-triple groups linking users to every product they reviewed."""
    return affinity_groups(reviews, None)


def affinity_groups_all_sizes(reviews: DataFrame, min_score: int = 4, min_size: int = 3,
                              max_size: int | None = None) -> DataFrame:
    """Every product set of ``min_size`` or more items liked by at least two users.

    ``max_size`` bounds the sets; without it a long shared list gives all its subsets.
    """
    groups = group_users(shared_sets(likes(reviews, min_score), min_size, max_size))
    return groups.select("products", F.size("products").cast("int").alias("n_products"),
                         "users", "n_users")


def maximal_affinity_groups(reviews: DataFrame, min_score: int = 4,
                            min_size: int = 3) -> DataFrame:
    """Only the shared sets that no further product extends: for each, the full
    set of products its users all like.

    Built by intersecting liked sets (see
    :func:`tastebud.operators.affinity.closed_sets`), so the work follows the
    number of maximal sets, not the 2^k subsets of a long shared list.
    """
    pruned = prune_likes(likes(reviews, min_score), min_size)
    pairs = shared_products(candidate_pairs(pruned, min_size), pruned, min_size)
    return closed_sets(pairs, min_size).select("products", "users", "n_products",
                                                        "n_users")


def affinity_group_changes(reviews: DataFrame, feed: DataFrame, min_score: int = 4) -> DataFrame:
    """The product triples whose groups of users formed or grew through the feed.

    Of a feed review only its current version counts. ``new_users`` did not like all three
    products before; ``formed`` tells whether fewer than two users did.
    """
    old = materialize(likes(reviews, min_score))
    current = latest_versions(feed.select("review_id", "arrived_at", "user_id", "product_id", "score"))
    fresh = materialize(likes(current, min_score).join(old, ["user_id", "product_id"], "left_anti"))
    groups = materialize(group_users(shared_sets(old.union(fresh), 3, 3)))
    # Who needed a like from the feed for one of the three products is new.
    new = (groups.select("products", F.explode("users").alias("user_id"))
           .select("products", "user_id", F.explode("products").alias("product_id"))
           .join(fresh, ["user_id", "product_id"], "left_semi")
           .groupBy("products").agg(F.array_sort(F.collect_set("user_id")).alias("new_users")))
    return groups.join(new, "products").select(
        "products", "users", "new_users", (F.size("users") - F.size("new_users") < 2).alias("formed"))


def also_liked_products(reviews: DataFrame, n: int = 10, min_score: int = 4) -> DataFrame:
    """For every product, the ``n`` others most liked by the same users.

    Products are compared by the cosine of their likers: common users over the root of
    the product of both numbers of likers. It is at most the root of the smaller number
    over the larger. So products of similar popularity are compared first. After that, a
    product much more or less popular is only worth a look if this bound reaches the
    last place in one of the two lists.
    """
    liked = prune_likes(likes(reviews, min_score), min_common=2)
    likers = liked.select("product_id", "popularity").distinct()

    def both_ways(pairs: DataFrame) -> DataFrame:
        sides = [likers.select(F.col("product_id").alias(c), F.col("popularity").alias(f"likers_{c}"))
                 for c in ("first", "second")]
        alike = (pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("common_users"))
                 .join(sides[0], "first").join(sides[1], "second")
                 .withColumn("similarity", F.col("common_users") / F.sqrt(
                     F.col("likers_first").cast("double") * F.col("likers_second"))))
        return alike.select(F.inline(F.array(*(
            F.struct(F.col(a).alias("product_id"), F.col(b).alias("also_product_id"), "common_users", "similarity")
            for a, b in (("first", "second"), ("second", "first"))))))

    def best(found: DataFrame) -> DataFrame:
        order = [F.desc(F.round("similarity", 9)), F.asc("also_product_id")]
        return top_n_per_group(found, ["product_id"], order, n, "also_rank")

    bound = "sqrt(least(popularity_first, popularity_second) / greatest(popularity_first, popularity_second))"
    near = materialize(best(both_ways(shared_pairs(liked, f"{bound} >= 0.5"))))
    last = near.where(F.col("also_rank") == n).select("product_id", F.col("similarity").alias("last"))
    listed = liked.join(last, "product_id", "left").fillna(0.0, ["last"])
    far = shared_pairs(listed, f"{bound} < 0.5 and {bound} >= least(last_first, last_second) - 1e-8")
    return best(near.drop("also_rank").unionByName(both_ways(far))).select(
        "product_id", F.col("also_rank").cast("int"), "also_product_id", "common_users", "similarity")


def affinity_components(reviews: DataFrame, min_score: int = 4,
                        min_common: int = 3) -> DataFrame:
    """Connected components of the graph linking affine users.

    Users who share ``min_common`` products share a set of that size, so linking the
    users of every such set to its first one connects the same users.
    """
    sets = shared_sets(likes(reviews, min_score), min_common, min_common)
    first = sets.groupBy("products").agg(F.min("user_id").alias("first"))
    links = sets.join(first, "products").select("first", "user_id").distinct()
    comps = connected_components(links, "first", "user_id")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (comps.join(sizes, "component")
                 .select(F.col("node").alias("user_id"),
                         F.col("component").alias("component_id"), "component_size"))


def similar_users_approx(reviews: DataFrame, min_score: int = 4, min_likes: int = 3,
                         min_similarity: float = 0.5, bands: int = 25,
                         rows: int = 3) -> DataFrame:
    """Pairs of users whose liked sets have Jaccard similarity of at least
    ``min_similarity``, found by MinHash LSH and verified exactly.

    With 25 bands of 3 rows a pair of similarity 0.5 is found with probability
    0.96; every reported similarity is exact.
    """
    liked = likes(reviews, min_score)
    sizes = liked.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    liked = liked.join(sizes.where(F.col("n") >= min_likes).select("user_id"), "user_id",
                       "left_semi")
    cands = lsh_candidates(minhash_bands(liked, "user_id", "product_id", bands, rows),
                           "user_id")
    la = liked.select(F.col("user_id").alias("a"), "product_id")
    lb = liked.select(F.col("user_id").alias("b"), "product_id")
    inter = (cands.join(la, "a").join(lb, ["b", "product_id"])
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared")))
    na = sizes.select(F.col("user_id").alias("a"), F.col("n").alias("na"))
    nb = sizes.select(F.col("user_id").alias("b"), F.col("n").alias("nb"))
    sim = F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))
    return (inter.join(na, "a").join(nb, "b")
            .select(F.col("a").alias("user_a"), F.col("b").alias("user_b"),
                    sim.cast("double").alias("similarity"))
            .where(F.col("similarity") >= min_similarity))


# Reference SQL (DuckDB dialect, tables as views): brute-force formulations that
# enumerate every pair or triple directly, for the test suite on small data.
def _likes_sql(min_score: int | None = 4) -> str:
    score = f" AND score >= {min_score}" if min_score is not None else ""
    return ("SELECT DISTINCT user_id, product_id FROM food_reviews"
            f" WHERE user_id IS NOT NULL AND product_id IS NOT NULL{score}")


USER_LIKED_PRODUCTS_SQL = f"""
SELECT user_id, list_sort(list(product_id)) AS products, CAST(count(*) AS INTEGER) AS n_products
FROM ({_likes_sql()}) GROUP BY user_id
"""

PRODUCT_LIKERS_SQL = f"""
SELECT product_id, list_sort(list(user_id)) AS users, CAST(count(*) AS INTEGER) AS n_users
FROM ({_likes_sql()}) GROUP BY product_id
"""

AFFINITY_PAIRS_SQL = f"""
WITH likes AS ({_likes_sql()})
SELECT a.user_id AS user_a, b.user_id AS user_b, list_sort(list(a.product_id)) AS products,
       CAST(count(*) AS INTEGER) AS n_products
FROM likes a JOIN likes b ON a.product_id = b.product_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id HAVING count(*) >= 3
"""


def _triple_groups_sql(min_score: int | None) -> str:
    return f"""
WITH likes AS ({_likes_sql(min_score)}), triples AS (
  SELECT l1.user_id, l1.product_id AS p1, l2.product_id AS p2, l3.product_id AS p3
  FROM likes l1
  JOIN likes l2 ON l1.user_id = l2.user_id AND l1.product_id < l2.product_id
  JOIN likes l3 ON l2.user_id = l3.user_id AND l2.product_id < l3.product_id
), groups AS (
  SELECT [p1, p2, p3] AS products, list_sort(list(user_id)) AS users FROM triples
  GROUP BY p1, p2, p3 HAVING count(*) >= 2
)
SELECT row_number() OVER (ORDER BY users[1], products) AS position, products, users,
       CAST(len(users) AS INTEGER) AS n_users
FROM groups
"""


AFFINITY_GROUPS_SQL = _triple_groups_sql(4)
AFFINITY_GROUPS_UNFILTERED_SQL = _triple_groups_sql(None)

ALSO_LIKED_PRODUCTS_SQL = f"""
WITH likes AS ({_likes_sql()}), sizes AS (
  SELECT product_id, count(*) AS n FROM likes GROUP BY product_id
), pairs AS (
  SELECT a.product_id, b.product_id AS also_product_id, count(*) AS common_users
  FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.product_id <> b.product_id
  GROUP BY ALL HAVING count(*) >= 2
), compared AS (
  SELECT p.*, common_users / sqrt(a.n * b.n) AS similarity
  FROM pairs p JOIN sizes a USING (product_id) JOIN sizes b ON b.product_id = also_product_id
)
SELECT * FROM (
  SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id
           ORDER BY round(similarity, 9) DESC, also_product_id) AS INTEGER) AS also_rank,
         also_product_id, common_users, similarity FROM compared) WHERE also_rank <= 10
"""

AFFINITY_GROUP_CHANGES_SQL = f"""
WITH latest AS (
  SELECT * FROM review_stream QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY arrived_at DESC) = 1
), old AS ({_likes_sql()}), likes AS (
  SELECT user_id, product_id FROM old UNION
  SELECT user_id, product_id FROM latest WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND score >= 4
), flagged AS (
  SELECT l.*, o.user_id IS NULL AS fresh FROM likes l LEFT JOIN old o USING (user_id, product_id)
), groups AS (
  SELECT [a.product_id, b.product_id, c.product_id] AS products, list_sort(list(user_id)) AS users,
         coalesce(list_sort(list(user_id) FILTER (WHERE a.fresh OR b.fresh OR c.fresh)), []) AS new_users
  FROM flagged a JOIN flagged b USING (user_id) JOIN flagged c USING (user_id)
  WHERE a.product_id < b.product_id AND b.product_id < c.product_id
  GROUP BY products HAVING count(*) >= 2
)
SELECT *, len(users) - len(new_users) < 2 AS formed FROM groups WHERE len(new_users) > 0
"""
