"""MinHash signatures and banded locality-sensitive hashing for set similarity.

Each user's liked set is summarized by ``bands * rows`` MinHash values: for hash
function h, the smallest h(product) over the set. Two sets agree on one value
with probability equal to their Jaccard similarity, so they share a whole band
(``rows`` values) with probability J^rows and are paired as candidates with
probability 1 - (1 - J^rows)^bands. Only candidates are verified exactly, so no
step compares all pairs.

Hash values come from Spark's xxhash64 with the function index mixed in, so
signatures are reproducible and independent of partitioning. The per-key
minimums are ordinary partial aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def minhash_bands(sets: DataFrame, key: str, item: str, bands: int, rows: int) -> DataFrame:
    """(key, band, signature): one band signature per key and band.

    All ``bands * rows`` minimums are computed in one grouped aggregation (one
    ``min`` per hash function), which Spark combines on the map side, so each
    task sends one row per key it saw rather than one row per hash function.
    """
    n_hashes = bands * rows
    mins = sets.groupBy(key).agg(*[F.min(F.xxhash64(F.lit(h), F.col(item))).alias(f"m{h}")
                                   for h in range(n_hashes)])
    signatures = F.array(*[F.xxhash64(*[F.col(f"m{b * rows + r}") for r in range(rows)])
                           for b in range(bands)])
    return (mins.select(key, F.posexplode(signatures).alias("band", "signature"))
                .select(key, F.col("band").cast("int"), "signature"))


def lsh_candidates(signatures: DataFrame, key: str) -> DataFrame:
    """Distinct key pairs (a < b) that share at least one band signature."""
    a = signatures.select(F.col(key).alias("a"), "band", "signature")
    b = signatures.select(F.col(key).alias("b"), "band", "signature")
    return (a.join(b, ["band", "signature"]).where(F.col("a") < F.col("b"))
             .select("a", "b").distinct())
