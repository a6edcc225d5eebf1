"""Likes, shared-taste pairs and shared product sets.

A *like* is a distinct (user, product) pair from a review scored at least
``min_score``. Two users are *affine* when they like at least ``min_common``
products in common.

Finding affine pairs naively self-joins likes on product, which emits every
pair of likers of every product: quadratic in the likers of the most popular
product. Instead users meet at *keys* chosen by prefix filtering (Chaudhuri,
Ganti and Kaushik, ICDE 2006; Wang, Li and Feng, SIGMOD 2012):

1. prune likes that cannot matter: products with one liker, then users with
   fewer than ``min_common`` likes left;
2. order products globally from rarest to most popular. Two users sharing three
   products both like the rarest of these and, besides it, two more popular ones;
3. if that rarest product has few likers, it is the key. Otherwise all their
   common products are crowded, and the two rarest of them together are the key.
   So no two users meet because of a single popular product;
4. where two users meet, compare what they like beyond the key, and go on only with
   those who share enough of it;
5. verify candidates by looking up the likes of the user with fewer of them.

Sets of products that two or more users like grow from pairs of products. A
user with very many likes would give a row for any two of them, nearly all
useless. So every product's *busiest* liker sits out when its pairs are drawn up,
and is looked up afterwards. No set is lost: of two users who like a set, one has
fewer likes than the other and is not the busiest liker of any of its products.

All steps are joins and aggregations; skewed join partitions (a user or product
with very many rows) are split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastebud.session import work_root


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Used where a small derived table (likes, pairs) feeds several branches of
    a plan: each branch then reads the stored rows instead of recomputing the
    lineage, and a lost executor does not send the job back to the scan.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def likes(reviews: DataFrame, min_score: int | None = 4) -> DataFrame:
    """Distinct (user_id, product_id) pairs scored at least ``min_score``.

    ``min_score=None`` links a user to every product they reviewed, whatever
    the score.
    """
    cond = F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
    if min_score is not None:
        cond = cond & (F.col("score") >= min_score)
    return reviews.where(cond).select("user_id", "product_id").distinct()


def _count_by(df: DataFrame, keys: str | list[str], name: str) -> DataFrame:
    return df.groupBy(keys).agg(F.count(F.lit(1)).alias(name))


def prune_likes(liked: DataFrame, min_common: int = 3, min_likers: int = 2,
                rounds: int = 1) -> DataFrame:
    """Drop likes that cannot be part of a shared set of ``min_common`` products.

    A shared product needs ``min_likers`` likers and a sharing user needs
    ``min_common`` likes; each round applies both rules once. Counts are
    aggregations joined back, never windows, so no product's or user's rows
    are gathered into one task. The kept likes carry ``popularity``, their
    product's liker count, and ``n_likes``, their user's number of likes.
    """
    liked = liked.select("user_id", "product_id")
    for _ in range(rounds):
        shared = (_count_by(liked, "product_id", "popularity")
                  .where(F.col("popularity") >= min_likers))
        kept = liked.join(shared, "product_id")
        active = _count_by(kept, "user_id", "n_likes").where(F.col("n_likes") >= min_common)
        liked = materialize(kept.join(active, "user_id"))
    return liked


def candidate_pairs(liked: DataFrame, min_common: int = 3, crowded: int = 64, compared: int = 64) -> DataFrame:
    """(fewer, more): user pairs that meet at a key, a superset of those sharing
    ``min_common`` products. ``fewer`` is the user with fewer likes (ties by id).

    ``liked`` comes from :func:`prune_likes`. A product with up to ``crowded`` likers
    is a key of its own; more popular ones count only two at a time. Most users who
    meet share nothing but the key. So a key comes with the user's more popular likes,
    if these are fewer than ``compared``, and two such lists must have the missing
    products in common. The result, once verified, depends on neither number.
    """
    # A common product with min_common - 1 more popular ones is not among a user's last.
    last_first = Window.partitionBy("user_id").orderBy(F.desc("popularity"), F.desc("product_id"))
    ranked = liked.withColumn("from_last", F.row_number().over(last_first)).withColumn("later", F.when(
        F.col("from_last") <= compared, F.collect_list("product_id").over(last_first.rowsBetween(-compared, -1))))
    single = F.col("from_last") >= min_common
    alone = (F.col("popularity") <= crowded) if min_common > 1 else F.lit(True)
    keys = ranked.where(single & alone).select("user_id", "n_likes", F.array("product_id").alias("key"), "later")
    if min_common > 1:
        busy = ranked.where((F.col("popularity") > crowded) & (F.col("from_last") >= min_common - 1))
        second = busy.select("user_id", F.col("product_id").alias("second"), F.col("from_last").alias("place"), "later")
        keys = keys.unionByName(busy.drop("later").join(second, "user_id").where("from_last > place").select(
            "user_id", "n_likes", F.array("product_id", "second").alias("key"), "later"))
    user = F.struct("n_likes", "user_id")
    a, b = (keys.select("key", user.alias(side), F.col("later").alias(f"{side}_later")) for side in ("fewer", "more"))
    common = F.array_size(F.array_intersect("fewer_later", "more_later"))  # null if a list is missing
    return (a.join(b, "key").where("fewer < more")
             .where(F.coalesce(common >= min_common - F.size("key"), F.lit(True)))
             .select(F.col("fewer.user_id").alias("fewer"), F.col("more.user_id").alias("more")).distinct())


def shared_products(pairs: DataFrame, liked: DataFrame, min_common: int = 3) -> DataFrame:
    """For candidate pairs, the sorted list of products both like, kept when it
    holds at least ``min_common`` products; ``user_a`` is the smaller id and ``fewer``
    the user with fewer likes."""
    short = liked.select(F.col("user_id").alias("fewer"), "product_id")
    long = liked.select(F.col("user_id").alias("more"), "product_id")
    return (pairs.join(short, "fewer").join(long, ["more", "product_id"])
                 .groupBy("fewer", "more").agg(F.array_sort(F.collect_list("product_id")).alias("products"))
                 .select(F.least("fewer", "more").alias("user_a"), F.greatest("fewer", "more").alias("user_b"),
                         "products", F.size("products").cast("int").alias("n_products"), "fewer")
                 .where(F.col("n_products") >= min_common))


def affine_pairs(liked: DataFrame, min_common: int = 3) -> DataFrame:
    """Every user pair sharing at least ``min_common`` liked products."""
    pruned = prune_likes(liked, min_common)
    return shared_products(candidate_pairs(pruned, min_common), pruned, min_common).drop("fewer")


def _with_two_users(sets: DataFrame, keys: list[str]) -> DataFrame:
    shared = _count_by(sets, keys, "n").where("n > 1")
    return sets.join(shared.drop("n"), keys, "left_semi")


def shared_pairs(liked: DataFrame, worth: str = "true") -> DataFrame:
    """(first, second, user_id): every two products that two or more users like, with all
    these users. ``first`` has fewer likers (ties by id). ``liked`` comes from :func:`prune_likes`.

    ``worth`` leaves pairs out before their users are drawn up. It is a condition on the
    columns of ``liked`` that describe a product, with ``_first`` or ``_second`` added.
    """
    about = [c for c in liked.columns if c not in ("user_id", "product_id", "n_likes")]
    busiest = liked.groupBy("product_id").agg(F.max(F.struct("n_likes", "user_id")).alias("busiest"))
    others = liked.join(busiest, "product_id").where("user_id <> busiest.user_id")
    first, second = (others.select("user_id", F.col("product_id").alias(c),
                                   *(F.col(a).alias(f"{a}_{c}") for a in ["busiest", *about]))
                     for c in ("first", "second"))
    rarer_first = "popularity_first < popularity_second or popularity_first = popularity_second and first < second"
    # Who sat out for one of the products may like the other one too. Of both products'
    # busiest likers only the lesser can: the greater would have sat out for both.
    drawn = materialize(first.join(second, "user_id").where(rarer_first).where(worth).select(
        "first", "second", "user_id", F.least("busiest_first", "busiest_second")["user_id"].alias("absent"),
        F.expr("busiest_first > busiest_second").alias("likes_second")))
    asked = drawn.select(F.col("absent").alias("user_id"), "likes_second",
                         F.expr("if(likes_second, first, second)").alias("product_id"),
                         F.expr("if(likes_second, second, first)").alias("liked"))
    sat_out = materialize(asked.join(liked, ["user_id", "product_id"], "left_semi").select(
        F.expr("if(likes_second, product_id, liked)").alias("first"),
        F.expr("if(likes_second, liked, product_id)").alias("second"), "user_id").distinct())
    return _with_two_users(drawn.select("first", "second", "user_id").union(sat_out), ["first", "second"])


def shared_sets(liked: DataFrame, min_size: int = 3, max_size: int | None = None) -> DataFrame:
    """(products, user_id) for every product set of at least ``min_size`` items that
    two or more users like, with all its likers. Sets of ``max_size`` may also have a
    single liker: :func:`group_users` drops them when it gathers a set's users.

    Sets grow by one product at a time: a set of k that two users like is extended,
    per user, by a product that forms a shared pair with its rarest one. That one stands
    first, the others follow by id, so every set comes up once per user. A set that
    only one user likes is dropped at once, so no pair of users is ever formed and
    no user's list is too long. Without ``max_size`` the result holds every subset
    of a shared list and grows as fast as their number.
    """
    pairs = materialize(shared_pairs(prune_likes(liked, min_size)))
    sets = pairs.select("user_id", F.array("first", "second").alias("products"))
    found, size = sets.where(F.lit(min_size <= 2)), 2
    while max_size is None or size < max_size:
        sets = (sets.withColumn("first", F.element_at("products", 1)).join(pairs, ["user_id", "first"])
                .where(F.col("second") > F.element_at("products", -1))
                .select("user_id", F.concat("products", F.array("second")).alias("products")))
        size += 1
        if size != max_size:  # the next size starts from these
            sets = materialize(_with_two_users(sets, ["products"]))
            if sets.isEmpty():
                break
        if size >= min_size:
            found = found.unionByName(sets)
    return found.select(F.array_sort("products").alias("products"), "user_id")


def group_users(sets: DataFrame, min_users: int = 2) -> DataFrame:
    """(products, user_id) rows to one row per product set with its users."""
    return (sets.groupBy("products")
                .agg(F.array_sort(F.collect_set("user_id")).alias("users"))
                .withColumn("n_users", F.size("users").cast("int"))
                .where(F.col("n_users") >= min_users))


def set_likers(sets: DataFrame, partners: DataFrame, min_size: int = 3) -> DataFrame:
    """(products, liker, user_id, common): for each product set, every user liking at
    least ``min_size`` of its products, with the sorted products of the set they like.

    ``liker`` is a user who likes the whole set. Whoever likes ``min_size`` of its products
    shares these with the liker, so only the liker's ``partners`` (liker, user_id, shared)
    are compared with the set, not all the users who like one of its products.
    """
    own = sets.select("products", "liker", F.col("liker").alias("user_id"), F.col("products").alias("common"))
    others = sets.join(partners, "liker").select(
        "products", "liker", "user_id", F.array_intersect("products", "shared").alias("common"))
    return own.unionByName(others.where(F.size("common") >= min_size))


def closed_sets(pairs: DataFrame, min_size: int = 3) -> DataFrame:
    """Every product set of ``min_size`` or more that is exactly what its
    likers (two or more) all like: the maximal shared sets, with their users.

    ``pairs`` comes from :func:`shared_products`. Such sets are intersections of the
    liked sets of two or more users. The pairs' shared lists are the intersections of
    two users; every further one is an intersection X ∩ L(w) of a known set X with the
    likes of a user w who likes some but not all of X. Each round finds, for the sets
    new in the last round, the users sharing at least ``min_size`` of their products,
    and keeps the intersections not seen before; rounds stop when none is new. Each
    round's sets are checkpointed to the shared folder.
    """
    pairs = materialize(pairs.select("user_a", "user_b", "products", "fewer"))
    known = materialize(pairs.groupBy("products").agg(F.min("fewer").alias("liker")))
    partners = pairs.select(F.col("products").alias("shared"), F.inline(F.array(*(
        F.struct(F.col(a).alias("liker"), F.col(b).alias("user_id"))
        for a, b in (("user_a", "user_b"), ("user_b", "user_a"))))))
    partners = materialize(partners.join(known, "liker", "left_semi"))
    frontier = known
    while True:
        hits = set_likers(frontier, partners, min_size)
        grown = (hits.where(F.size("common") < F.size("products"))
                 .groupBy(F.col("common").alias("products")).agg(F.min("liker").alias("liker")))
        fresh = materialize(grown.join(known, "products", "left_anti"))
        if fresh.limit(1).count() == 0:
            break
        known = materialize(known.unionByName(fresh))
        frontier = fresh
    members = (set_likers(known, partners, min_size)
               .where(F.size("common") == F.size("products")).select("products", "user_id"))
    return (group_users(members)
            .select("products", F.size("products").cast("int").alias("n_products"),
                    "users", "n_users"))
