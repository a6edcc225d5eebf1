"""Affinity pairs, groups, components and similar users, checked against
brute-force enumeration in plain Python."""

from __future__ import annotations

import datetime
import itertools
import os
import random
from collections import defaultdict

import pytest

from tastebud.operators.affinity import candidate_pairs, prune_likes, shared_pairs, shared_products, shared_sets
from tastebud.operators.affinity import likes as likes_of
from tastebud.plans import affinity
from tastebud.schema import FEED_SCHEMA, REVIEW_SCHEMA
from tastebud.sources.tables import read_reviews

from tests.plans import plan_text


def liked(spark, rows):
    """rows: (user_id, product_id, score)."""
    full = [(i, p, u, "n", 1, 1, s, 0, "s", "t") for i, (u, p, s) in enumerate(rows)]
    return spark.createDataFrame(full, REVIEW_SCHEMA)


def users_liking(groups):
    """[(n_users, products)] -> rows: each user likes the listed products."""
    rows, n = [], 0
    for count, prods in groups:
        for _ in range(count):
            n += 1
            rows += [(f"u{n:02d}", p, 4) for p in prods]
    return rows


# Dense affinity: 13 users over 8 products.
DENSE = users_liking([(1, "ABCD"), (1, "ABCE"), (5, "ABCDE"), (6, "ABCDEFGH")])


def test_dense_counts(spark):
    df = liked(spark, DENSE)
    assert affinity.affinity_pairs(df).count() == 78
    groups = affinity.affinity_groups(df)
    assert groups.count() == 56
    sizes = {tuple(r.products): r.n_users for r in groups.collect()}
    assert sizes[("A", "B", "C")] == 13 and sizes[("A", "B", "D")] == 12
    assert sizes[("A", "D", "E")] == 11 and sizes[("A", "B", "F")] == 6
    assert affinity.affinity_groups_all_sizes(df).count() == 219


def test_near_miss_counts(spark):
    rows = [(f"{i}", p, 4) for i, prods in enumerate(
        ["AC"] + ["ABC"] * 7 + ["ABCD"] * 3 + ["ABCDE"] * 3 + ["ABCDEF"] * 2, start=1)
        for p in prods]
    rows.append(("9", "C", 2))  # a low score on a product the user also liked
    df = liked(spark, rows)
    assert affinity.affinity_pairs(df).count() == 105
    groups = {tuple(r.products): r.n_users for r in affinity.affinity_groups(df).collect()}
    assert len(groups) == 20
    assert groups[("A", "B", "C")] == 15 and groups[("A", "B", "D")] == 8
    assert groups[("A", "B", "E")] == 5 and groups[("A", "B", "F")] == 2
    all_sizes = affinity.affinity_groups_all_sizes(df).collect()
    assert len(all_sizes) == 42
    assert all("1" not in r.users for r in all_sizes)


def test_low_scores_and_repeats(spark):
    low = liked(spark, [(u, p, 3) for u in "xy" for p in "PQR"])
    assert affinity.affinity_groups(low).count() == 0
    assert affinity.affinity_groups(low, min_score=None).count() == 1
    repeats = liked(spark, [(u, "P", 5) for u in "xy" for _ in range(3)])
    assert affinity.affinity_pairs(repeats).count() == 0


def test_order_and_four_shared_products(spark):
    df = liked(spark, [(u, p, 4) for u in ("y", "x") for p in "DCBA"])
    rows = affinity.affinity_groups(df).orderBy("position").collect()
    assert [tuple(r.products) for r in rows] == [
        ("A", "B", "C"), ("A", "B", "D"), ("A", "C", "D"), ("B", "C", "D")]
    assert all(r.users == ["x", "y"] for r in rows)
    assert affinity.affinity_groups_all_sizes(df).count() == 5
    maximal = affinity.maximal_affinity_groups(df).collect()
    assert [(tuple(r.products), r.users) for r in maximal] == [(("A", "B", "C", "D"), ["x", "y"])]


def test_hot_product_is_pruned_before_any_pairing(spark):
    rows = [(f"v{i:04d}", "HOT", 5) for i in range(2000)]
    rows += [(u, p, 5) for u in ("a", "b") for p in ("HOT", "P", "Q")]
    df = liked(spark, rows)
    pairs = affinity.affinity_pairs(df).collect()
    assert [(r.user_a, r.user_b, r.products) for r in pairs] == [("a", "b", ["HOT", "P", "Q"])]


def brute_force(rows, min_score=4):
    likes = defaultdict(set)
    for u, p, s in rows:
        if u is not None and p is not None and s is not None and s >= min_score:
            likes[u].add(p)
    return likes


def all_shared_sets(likes):
    """Every product set of 3+ liked by 2+ users, with all its likers."""
    sets = {}
    for a, b in itertools.combinations(sorted(likes), 2):
        common = sorted(likes[a] & likes[b])
        for k in range(3, len(common) + 1):
            for s in itertools.combinations(common, k):
                if s not in sets:
                    sets[s] = tuple(sorted(u for u in likes if set(s) <= likes[u]))
    return sets


@pytest.fixture(scope="module")
def sample(spark, data_root):
    path = os.path.join(data_root, "sf0.01", "food_reviews.parquet")
    df = read_reviews(spark, path)
    rows = [(r.user_id, r.product_id, r.score)
            for r in df.select("user_id", "product_id", "score").collect()]
    return df, brute_force(rows)


def test_all_sizes_and_maximal_match_enumeration(sample):
    df, likes = sample
    want = all_shared_sets(likes)
    got = {tuple(r.products): tuple(r.users)
           for r in affinity.affinity_groups_all_sizes(df).collect()}
    assert got == want
    maximal = {tuple(r.products) for r in affinity.maximal_affinity_groups(df).collect()}
    closed = {s for s, us in want.items()
              if len(s) == len(set.intersection(*(likes[u] for u in us)))}
    assert maximal == closed


def test_components_match_union_find(sample):
    df, likes = sample
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in itertools.combinations(sorted(likes), 2):
        if len(likes[a] & likes[b]) >= 3:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    want = {u: find(u) for u in parent}
    sizes = defaultdict(int)
    for c in want.values():
        sizes[c] += 1
    got = {r.user_id: (r.component_id, r.component_size)
           for r in affinity.affinity_components(df).collect()}
    assert got == {u: (c, sizes[c]) for u, c in want.items()}


def test_similar_users_recall_and_precision(sample):
    df, likes = sample
    eligible = sorted(u for u in likes if len(likes[u]) >= 3)
    truth = {}
    for a, b in itertools.combinations(eligible, 2):
        j = len(likes[a] & likes[b]) / len(likes[a] | likes[b])
        if j >= 0.5:
            truth[(a, b)] = j
    got = {(r.user_a, r.user_b): r.similarity
           for r in affinity.similar_users_approx(df).collect()}
    assert all(abs(truth[k] - v) < 1e-12 for k, v in got.items() if k in truth)
    assert all(k in truth for k in got)
    assert len(set(got) & set(truth)) >= 0.9 * len(truth)


def test_pair_plan_has_no_cartesian_product(spark, sample):
    df, _ = sample
    plan = plan_text(affinity.affinity_pairs(df))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_long_shared_lists_give_sets_up_to_a_size(spark):
    df = liked(spark, [(u, f"p{i:02d}", 5) for u in "xy" for i in range(21)])
    groups = affinity.affinity_groups_all_sizes(df, max_size=4)
    assert groups.count() == 1330 + 5985  # 21 choose 3, and 4


def test_maximal_sets_beyond_the_subset_limit(spark):
    # Two users share 30 products: far too many subsets to list, one maximal set.
    prods = [f"p{i:02d}" for i in range(30)]
    rows = [(u, p, 5) for u in "xy" for p in prods] + [("z", p, 5) for p in prods[:4]]
    got = {(tuple(r.products), tuple(r.users))
           for r in affinity.maximal_affinity_groups(liked(spark, rows)).collect()}
    assert got == {(tuple(prods), ("x", "y")), (tuple(prods[:4]), ("x", "y", "z"))}


@pytest.mark.parametrize("crowded", [0, 2, 1000])
def test_pairs_match_enumeration_whatever_counts_as_crowded(spark, crowded):
    draw = random.Random(crowded)
    rows = [(f"u{draw.randrange(60):02d}", f"p{min(draw.randrange(40), draw.randrange(40)):02d}", 5) for _ in range(700)]
    likes = brute_force(rows)
    pruned = prune_likes(likes_of(liked(spark, rows)))
    found = shared_products(candidate_pairs(pruned, crowded=crowded), pruned)
    want = {(a, b, tuple(sorted(likes[a] & likes[b]))) for a, b in itertools.combinations(sorted(likes), 2)
            if len(likes[a] & likes[b]) >= 3}
    assert {(r.user_a, r.user_b, tuple(r.products)) for r in found.collect()} == want
    groups = {tuple(r.products): tuple(r.users) for r in affinity.affinity_groups(liked(spark, rows)).collect()}
    assert groups == {s: u for s, u in all_shared_sets(likes).items() if len(s) == 3}


def test_users_sharing_one_popular_product_never_meet(spark):
    # 500 users like the popular product, and two products each that only one other user likes.
    rows = [(f"u{i:03d}", p, 5) for i in range(500) for p in ("HOT", f"p{i // 2}", f"q{(i + 1) // 2}")]
    rows += [(f"v{i:03d}", p, 5) for i in range(500) for p in ("HOT", "HOTTER", f"r{i // 2}", f"s{(i + 1) // 2}")]
    pairs = candidate_pairs(prune_likes(likes_of(liked(spark, rows))))
    assert pairs.count() <= 2 * 1000


def test_a_user_with_ten_thousand_likes(spark):
    rows = [("busy", f"p{i:05d}", 5) for i in range(10_000)]
    rows += [(f"u{i:04d}", f"p{5 * i + k:05d}", 5) for i in range(2000) for k in range(5)]
    pruned = prune_likes(likes_of(liked(spark, rows)))
    assert shared_pairs(pruned).count() == 2000 * 10 * 2  # not the 50 million pairs of one user's likes
    groups = affinity.affinity_groups(liked(spark, rows))
    assert groups.where("n_users = 2 and array_contains(users, 'busy')").count() == groups.count() == 2000 * 10
    assert affinity.affinity_pairs(liked(spark, rows)).count() == 2000


def test_also_liked_lists_skip_only_hopeless_pairs(spark):
    draw = random.Random(6)
    # A popular product, and others liked by a few users up to half of them.
    rows = [(f"u{u:03d}", f"p{p:02d}", 5) for p in range(60) for u in range(300) if draw.random() < 0.5 * 0.93 ** p]
    rows += [(f"u{u:03d}", "HOT", 5) for u in range(300)]
    likers = defaultdict(set)
    for u, p, _ in rows:
        likers[p].add(u)
    want = set()
    for p in likers:
        alike = [(-round(len(likers[p] & likers[q]) / (len(likers[p]) * len(likers[q])) ** 0.5, 9), q, len(likers[p] & likers[q]))
                 for q in likers if q != p and len(likers[p] & likers[q]) > 1]
        want |= {(p, rank, q, n) for rank, (_, q, n) in enumerate(sorted(alike)[:4], 1)}
    got = affinity.also_liked_products(liked(spark, rows), n=4)
    assert {(r.product_id, r.also_rank, r.also_product_id, r.common_users) for r in got.collect()} == want


def odd_reviews(seed):
    """Random reviews, with repeated ones, low scores, and nulls in every column."""
    draw = random.Random(seed)
    rows = [(f"u{draw.randrange(50):02d}", f"p{min(draw.randrange(30), draw.randrange(30)):02d}", draw.choice([2, 4, 5, 5]))
            for _ in range(700)]
    return rows + rows[:50] + [(None, p, s) for _, p, s in rows[:20]] + [(u, None, s) for u, _, s in rows[:20]] + [
        (u, p, None) for u, p, _ in rows[20:40]]


@pytest.mark.parametrize("compared", [1, 3, 64])
def test_users_who_meet_go_on_only_with_enough_in_common(spark, compared):
    rows = odd_reviews(1)
    likes = brute_force(rows)
    want = {frozenset(p) for p in itertools.combinations(likes, 2) if len(likes[p[0]] & likes[p[1]]) >= 3}
    pruned = prune_likes(likes_of(liked(spark, rows)))
    found = {frozenset(r) for r in candidate_pairs(pruned, compared=compared).collect()}
    assert found >= want
    assert found == want or compared < 64


def test_maximal_sets_of_odd_reviews(spark):
    rows = odd_reviews(2)
    likes = brute_force(rows)
    want = {(s, us) for s, us in all_shared_sets(likes).items() if len(s) == len(set.intersection(*(likes[u] for u in us)))}
    got = affinity.maximal_affinity_groups(liked(spark, rows)).collect()
    assert len(got) == len(want) and {(tuple(r.products), tuple(r.users)) for r in got} == want
    assert affinity.maximal_affinity_groups(liked(spark, rows[:2])).count() == 0


def test_shared_pairs_of_odd_reviews_name_the_rarer_product_first(spark):
    rows = odd_reviews(3)
    pruned = prune_likes(likes_of(liked(spark, rows)))
    likers = defaultdict(set)
    for r in pruned.collect():
        likers[r.product_id].add(r.user_id)
    want = [(a, b, u) for a, b in itertools.permutations(likers, 2) if (len(likers[a]), a) < (len(likers[b]), b)
            for u in likers[a] & likers[b] if len(likers[a] & likers[b]) > 1]
    assert sorted(tuple(r) for r in shared_pairs(pruned).select("first", "second", "user_id").collect()) == sorted(want)


def test_unfiltered_groups_of_odd_reviews(spark):
    rows = odd_reviews(4)
    links = brute_force([(u, p, 5) for u, p, _ in rows])
    got = affinity.affinity_groups_unfiltered(liked(spark, rows)).collect()
    want = sorted((us[0], s, us) for s, us in all_shared_sets(links).items() if len(s) == 3)
    assert [(r.users[0], tuple(r.products), tuple(r.users)) for r in sorted(got, key=lambda r: r.position)] == want
    assert sorted(r.position for r in got) == list(range(1, len(want) + 1))


def test_a_popular_product_does_not_bring_unrelated_ones_together(spark):
    # Every user shares each product with someone, but no two of them share "a..." and "z...".
    rows = [(f"u{i:02d}", p, 5) for i in range(40) for p in (f"a{i // 2:02d}", "m", f"z{(i + 1) // 2:02d}")]
    assert shared_sets(likes_of(liked(spark, rows)), 3, 3).count() == 0


def test_group_changes_of_odd_reviews_look_up_groups_not_single_likers(spark):
    rows, extra = odd_reviews(5), odd_reviews(6)[::4]
    # Of each feed review an earlier version, of another product, doesn't count.
    feed = [(i, p, u, "n", 1, 1, s, 0, "s", "t", datetime.datetime(2024, 1, day)) for i, (u, p, s) in enumerate(extra)
            for day, p in ((1, "p00"), (2, p))]
    old, both = brute_force(rows), brute_force(rows + extra)
    want = set()
    for s, users in all_shared_sets(both).items():
        new = tuple(u for u in users if not set(s) <= old.get(u, set()))
        if len(s) == 3 and new:
            want.add((s, users, new, len(users) - len(new) < 2))
    changes = affinity.affinity_group_changes(liked(spark, rows), spark.createDataFrame(feed, FEED_SCHEMA))
    # One join with the likes of the feed, and one to put the new users beside the groups.
    assert plan_text(changes).split("\n\n\n")[0].count("Join") <= 2
    got = changes.collect()
    assert {(tuple(r.products), tuple(r.users), tuple(r.new_users), r.formed) for r in got} == want and len(got) == len(want)
