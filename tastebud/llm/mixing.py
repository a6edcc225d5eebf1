"""Mixing sources to target weights over a tree of domains, languages and sources.

A token budget flows down the tree by the weights of the nodes. A node that
cannot fill its share (its texts may be repeated only so often) passes the
shortage to its siblings; only what they cannot take either reaches the parent's
siblings. Each leaf then takes a prefix of an endless stream of epochs: every
epoch is the leaf's documents in a fresh seeded order, and the last one is cut
where the leaf's tokens run out.

An order is a hash of seed, epoch and document id, so a leaf's cut is one number:
documents hashed below it are in. Selecting is then a filter; texts are never
shuffled or ranked, even if one source holds most of the corpus.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastebud.llm.tables import keep, read_table

LEVELS = ("domain", "lang", "source")
# Weights among siblings; nodes not named weigh 1.
WEIGHTS: dict[tuple[str, ...], float] = {
    ("crawl",): 2, ("curated",): 3,
    ("crawl", "en"): 3, ("curated", "en"): 3,
}
MAX_EPOCHS = 4
_BUCKET_BITS = 12


def leaf_budgets(tokens: Mapping[tuple, int], budget: float,
                 weights: Mapping[tuple, float], max_epochs: int) -> dict[tuple, float]:
    """Tokens for each leaf (a path through the tree) out of ``budget``.

    ``tokens`` holds what each leaf has in one epoch. A leaf never gets more than
    ``max_epochs`` times that; what nobody can take stays unspent. Nodes of weight 0
    get nothing, and what lies below them counts as no room.
    """
    def open_leaf(leaf: tuple) -> bool:
        return all(weights.get(leaf[:k], 1) > 0 for k in range(1, len(leaf) + 1))

    result: dict[tuple, float] = {}

    def share(path: tuple, leaves: list[tuple], amount: float) -> None:
        if len(leaves) == 1 and leaves[0] == path:
            result[path] = amount
            return
        children: dict[tuple, list[tuple]] = {}
        for leaf in leaves:
            children.setdefault(leaf[:len(path) + 1], []).append(leaf)
        room = {c: max_epochs * sum(tokens[x] for x in own if open_leaf(x)) for c, own in children.items()}
        amount, given = min(amount, sum(room.values())), {}
        open_ = {c for c in children if room[c] > 0}
        while open_:
            total = sum(weights.get(c, 1) for c in open_)
            full = {c for c in open_ if room[c] <= amount * weights.get(c, 1) / total}
            if not full:
                given |= {c: amount * weights.get(c, 1) / total for c in open_}
                break
            given |= {c: room[c] for c in full}
            amount -= sum(room[c] for c in full)
            open_ -= full
        for child, own in children.items():
            share(child, own, given.get(child, 0))

    if tokens:
        share((), list(tokens), budget)
    return result


def _order(seed: int, epoch: Column) -> Column:
    """A document's place in an epoch, a number of 63 bits."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, F.col("doc_id")), 1)


def mix(docs: DataFrame, levels: Sequence[str] = LEVELS,
        weights: Mapping[tuple, float] = WEIGHTS, budget_share: float = 1.0,
        max_epochs: int = MAX_EPOCHS, seed: int = 17) -> DataFrame:
    """The mixed corpus: rows of ``docs`` with ``epoch`` and ``n_tokens``.

    ``budget_share`` sets the token budget as a share of the tokens in ``docs``. A
    document comes once for every epoch that reaches it, whole: the document in
    which a leaf's tokens run out is still taken. A null level value is a node of
    its own; null texts and texts without words hold no tokens but travel with
    their leaf. Rows with equal ids stay together. Input columns named ``epoch``
    or ``n_tokens`` are replaced.
    """
    words = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), r"[ \t-\r]+"), lambda w: w != ""))
    counted = docs.withColumn("n_tokens", words.cast("long"))
    path = [F.col(c).cast("string").alias(f"l{i}") for i, c in enumerate(levels)]
    names = [f"l{i}" for i in range(len(levels))]
    narrow = keep(counted.select(*path, "doc_id", "n_tokens"))
    # One row per leaf of the tree.
    leaves = {tuple(r)[:-1]: r["n"] for r in
              narrow.groupBy(*names).agg(F.sum("n_tokens").alias("n")).collect()}
    budgets = leaf_budgets(leaves, budget_share * sum(leaves.values()), weights, max_epochs)
    plan = [(*leaf, int(budgets[leaf] // n) if n else 1,
             float(budgets[leaf] % n) if n else 0.0) for leaf, n in leaves.items()]
    schema = ", ".join(f"{n} string" for n in names) + ", full int, rest double"
    plan = docs.sparkSession.createDataFrame(plan, schema)

    def with_plan(df: DataFrame, plan: DataFrame, columns: Sequence[Column]) -> DataFrame:
        renamed = plan.select(*(F.col(n).alias(f"__{n}") for n in plan.columns))
        same = [c.eqNullSafe(F.col(f"__{n}")) for c, n in zip(columns, names)]
        return df.join(F.broadcast(renamed), same, "inner")

    # The cut of each leaf's last epoch: first the bucket of hashes it falls in, from
    # sums per bucket; then the document, from the rows of that bucket alone.
    ordered = (with_plan(narrow, plan.where("rest > 0"), [F.col(n) for n in names])
               .withColumn("at", _order(seed, F.col("__full") + 1))
               .withColumn("bucket", F.shiftright("at", 63 - _BUCKET_BITS)))
    leaf = Window.partitionBy(*names)
    sums = ordered.groupBy(*names, "bucket", "__rest").agg(F.sum("n_tokens").alias("n"))
    before = F.coalesce(F.sum("n").over(leaf.orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    cut_bucket = (sums.withColumn("before", before).where(F.col("before") < F.col("__rest"))
                  .groupBy(*names).agg(F.max_by(F.struct("bucket", "before"), "bucket").alias("cut")))
    last = with_plan(ordered.drop(*(f"__{n}" for n in plan.columns if n != "rest")),
                     cut_bucket, [F.col(n) for n in names]).where(F.col("bucket") == F.col("__cut.bucket"))
    ahead = F.coalesce(F.sum("n_tokens").over(leaf.orderBy("at").rangeBetween(
        Window.unboundedPreceding, -1)), F.lit(0)) + F.col("__cut.before")
    cuts = (last.withColumn("ahead", ahead).where(F.col("ahead") < F.col("__rest"))
            .groupBy(*names).agg(F.max("at").alias("cut")))
    cuts = {tuple(r)[:-1]: r["cut"] for r in cuts.collect()}
    final = docs.sparkSession.createDataFrame(
        [(*tuple(r), cuts.get(tuple(r)[:len(names)], -1)) for r in plan.collect()],
        schema + ", cut long")
    partly = (_order(seed, F.col("__full") + 1) <= F.col("__cut")).cast("int")
    chosen = (with_plan(counted, final, [F.col(c).cast("string") for c in levels])
              .withColumn("__epochs", F.col("__full") + partly).where("__epochs > 0"))
    return (chosen.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("__epochs"))))
            .drop("__epochs", *(f"__{n}" for n in final.columns)))


def with_domain(docs: DataFrame, crawl_sources: Sequence[str] = ("src0",)) -> DataFrame:
    """``docs`` with ``domain``: ``crawl`` for the named sources, else ``curated``."""
    crawled = F.coalesce(F.col("source").isin(*crawl_sources), F.lit(False))
    return docs.withColumn("domain", F.when(crawled, "crawl").otherwise("curated"))


def mixed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the mixed corpus takes, in which epochs, with their tokens."""
    docs = with_domain(read_table(spark, folder, "documents"))
    return mix(docs).select("doc_id", "domain", "lang", "source", "epoch", "n_tokens")
