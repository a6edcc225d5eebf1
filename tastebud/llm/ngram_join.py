"""Near-duplicate documents: a Jaccard join on word shingles, prefix by group.

All shingles get one global order, rare ones first. Two sets similar enough must
share a shingle among the first few of each (the prefix). Documents with equal
sets count as one node; nodes of one size with one prefix form a group, and only
groups are joined on prefix shingles. Pairs of groups that pass the size and
position filters are then expanded to their members and verified exactly.

Large clusters of near copies would still give a pair for any two members, so
pairs come in rounds. First every node is compared with one leader per group and
per shared shingle, which connects most of a cluster in linear work. Then only
members of different components are compared, and all of those are.

Before whole sets are compared, a sketch of a few bytes per set bounds their overlap.
It rules out most of the pairs that are not similar, and never one that is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebud.llm.filters import bit_filter, passes
from tastebud.llm.tables import keep, read_table, release
from tastebud.llm.words import mix, sequence_hashes, word_hashes
from tastebud.operators.graph import connected_components

SHINGLE_WORDS = 5
MIN_PERCENT = 80

# Shingle frequencies are counted in 2^20 buckets (8 MB), at any corpus size.
_BUCKET_BITS = 20
_REST_BITS = np.uint64(64 - _BUCKET_BITS)
_BLOCKS = 64
# 64-bit words in a set's sketch.
_SKETCH = 16


def _shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text."""
    for _, words, bounds in word_hashes(column):
        hashes = sequence_hashes(words, size)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= size:
                yield np.unique(hashes[a:b - size + 1])
            elif b > a:
                whole = sequence_hashes(words[a:b], int(b - a))
                yield mix(whole + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)


def _count_buckets(size: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _BUCKET_BITS, np.int64)
        for batch in batches:
            sets = list(_shingle_sets(batch.column(0), size))
            if sets:
                bucket = np.concatenate(sets) >> _REST_BITS
                counts += np.bincount(bucket.astype(np.int64), minlength=len(counts))
        yield _as_blocks(counts.reshape(_BLOCKS, -1), range(_BLOCKS))
    return count


def _as_blocks(counts: np.ndarray, blocks) -> pa.RecordBatch:
    """Rows of counts in the narrowest integers that hold them."""
    narrow = [c.astype(np.min_scalar_type(c.max())) for c in counts]
    return pa.RecordBatch.from_arrays(
        [pa.array(list(blocks), pa.int32()), pa.array([c.itemsize for c in narrow], pa.int32()),
         pa.array([c.tobytes() for c in narrow], pa.binary())], ["block", "width", "counts"])


def _from_block(width: int, counts: bytes) -> np.ndarray:
    return np.frombuffer(counts, f"u{width}").astype(np.int64)


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, width, counts in zip(*(column.to_pylist() for column in batch.columns)):
            sums[block] = sums.get(block, 0) + _from_block(width, counts)
    yield _as_blocks(np.array(list(sums.values())), sums)


def frequency_ranks(docs: DataFrame, size: int) -> np.ndarray:
    """The place of each bucket of shingle hashes when the rarest come first, over all texts."""
    schema = "block int, width int, counts binary"
    summed = (docs.select("text").mapInArrow(_count_buckets(size), schema)
              .repartition(_BLOCKS, "block").mapInArrow(_sum_blocks, schema))
    counts = np.zeros((_BLOCKS, (1 << _BUCKET_BITS) // _BLOCKS), np.int64)
    for row in summed.collect():  # a fixed number of rows
        counts[row["block"]] = _from_block(row["width"], row["counts"])
    ranks = np.empty(counts.size, np.uint32)
    ranks[np.argsort(counts, axis=None, kind="stable")] = np.arange(counts.size, dtype=np.uint32)
    return ranks


def _ordered(hashes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Shingles as numbers that sort by their bucket's frequency first."""
    rank = ranks[(hashes >> _REST_BITS).astype(np.int64)].astype(np.uint64)
    return np.sort((rank << _REST_BITS) | (hashes & ((np.uint64(1) << _REST_BITS) - np.uint64(1))))


def _sketch(tokens: np.ndarray) -> np.ndarray:
    """For each of some slots, whether it holds an odd number of the tokens.

    Tokens that two sets share cancel out, so the slots in which their sketches differ
    are no more than the tokens that only one of them has.
    """
    slots = (tokens & np.uint64(64 * _SKETCH - 1)).astype(np.int64)
    return np.packbits(np.bincount(slots, minlength=64 * _SKETCH) & 1 == 1).view(np.int64)


def _prefixes(size: int, percent: int, ranks: np.ndarray):
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for hashes in _shingle_sets(batch.column(1), size):
                tokens = _ordered(hashes, ranks)
                n = len(tokens)
                prefix = tokens[:n + (-percent * n // 100) + 1 if n else 0]
                rows.append((n, *(hashlib.blake2b(x.tobytes(), digest_size=16).digest()
                                  for x in (tokens, prefix)), prefix.view(np.int64), _sketch(tokens)))
            n, whole, start, prefix, sketch = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(whole, pa.binary()),
                 pa.array(start, pa.binary()), pa.array(prefix, pa.list_(pa.int64())),
                 pa.array(sketch, pa.list_(pa.int64()))],
                ["doc_id", "n", "whole", "start", "prefix", "sketch"])
    return prefixes


def _shared_tokens(bits: np.ndarray):
    """Prefix shingles that may occur in another prefix, with their places."""
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix = batch.column("prefix")
            bounds, token = prefix.offsets.to_numpy(), prefix.values.to_numpy()
            token = token[:bounds[-1]] if len(bounds) else token
            row = np.repeat(np.arange(len(prefix)), np.diff(bounds))
            at = np.flatnonzero(passes(bits, token[bounds[0]:]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row[at])), batch.column("n").take(pa.array(row[at])),
                 pa.array((at + bounds[0] - bounds[row[at]]).astype(np.int32)), pa.array(token[at + bounds[0]])],
                ["leader", "n", "at", "token"])
    return tokens


def _token_sets(size: int, bits: np.ndarray):
    """Shingle sets of the documents whose id is in ``bits``."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(passes(bits, batch.column(0).to_numpy())))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s.tobytes() for s in _shingle_sets(batch.column(1), size)],
                                           pa.binary())], ["node", "tokens"])
    return sets


def _similar(percent: int):
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch.column(name).to_pylist() for name in ("tokens_a", "tokens_b"))
            linked = []
            for x, y in zip(a, b):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                merged = np.sort(np.concatenate([x, y]))
                common = int(np.count_nonzero(merged[1:] == merged[:-1]))
                linked.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return similar


def _indexed(texts: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What the rounds of comparisons need, without the prefixes that it is made from.

    (doc_id, n, node) of every document; (node, n, leader, sketch) of every node; and
    (token, leader, n, at) of every prefix shingle that several groups share.
    """
    ranks = frequency_ranks(texts, size)
    sets = keep(texts.mapInArrow(
        _prefixes(size, percent, ranks),
        "doc_id long, n long, whole binary, start binary, prefix array<long>, sketch array<long>"))
    filled = sets.where("n > 0")
    nodes = filled.groupBy("n", "whole").agg(F.min("doc_id").alias("node"),
                                           *(F.first(c).alias(c) for c in ("start", "sketch")))
    groups = nodes.groupBy("n", "start").agg(F.min("node").alias("leader"))
    members = keep(nodes.join(groups, ["n", "start"]).select("node", "n", "leader", "sketch"))
    leaders = members.where("node = leader").select("leader", "n")
    rows = keep(sets.select("doc_id", "n", "whole")
                .join(nodes.select("n", "whole", "node"), ["n", "whole"], "left").select("doc_id", "n", "node"))
    release(rows)

    def common(tokens: DataFrame) -> DataFrame:
        return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("df")).where("df > 1").select("token")

    # Most shingles occur once; a filter drops them before their rows are shuffled.
    seen = bit_filter(common(filled.select(F.explode("prefix").alias("token"))))
    release(rows)
    tokens = (filled.select("doc_id", "n", "prefix")
              .mapInArrow(_shared_tokens(seen), "leader long, n long, at int, token long")
              .join(leaders, ["leader", "n"]))
    return rows, members, keep(tokens.join(common(tokens), "token"))


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS,
                    percent: int = MIN_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document with an id.

    Two documents link when their sets of distinct ``size``-word shingles overlap
    by ``percent`` of their union or more; ``component_id`` is the smallest id
    reachable by links. A text with fewer words is one shingle. Null texts and
    texts without words have none and link with nothing. Rows without an id are
    left out; rows that share an id are one document.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    rows, members, entries = _indexed(texts, size, percent)
    release(entries)

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs that are similar. Only their documents' texts are read again."""
        for s in "ab":
            pairs = pairs.join(members.select(F.col("node").alias(s), F.col("n").alias(f"size_{s}"),
                                              F.col("sketch").alias(f"sketch_{s}")), s)
        differ = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                             F.lit(0), lambda total, n: total + n)
        both = F.col("size_a") + F.col("size_b")
        pairs = keep(pairs.where((100 + percent) * (both - differ) >= 2 * percent * both).select("a", "b"))
        release(pairs)
        wanted = bit_filter(pairs.select("a").union(pairs.select("b")))
        sets = texts.mapInArrow(_token_sets(size, wanted), "node long, tokens binary")
        sides = [sets.select(F.col("node").alias(s), F.col("tokens").alias(f"tokens_{s}")) for s in "ab"]
        linked = keep(pairs.join(sides[0], "a").join(sides[1], "b")
                      .mapInArrow(_similar(percent), "a long, b long"))
        release(linked)
        return linked

    def possible(n_a, at_a, n_b, at_b):
        """Whether sets whose first common shingle has these places can be similar."""
        rest = F.least(F.col(n_a) - F.col(at_a), F.col(n_b) - F.col(at_b))
        return (100 + percent) * rest >= percent * (F.col(n_a) + F.col(n_b))

    def components(links: list[DataFrame]) -> DataFrame:
        edges = reduce(DataFrame.union, links)
        found = connected_components(edges, "a", "b")
        return (members.drop("sketch").join(found, "node", "left")
                .withColumn("component", F.coalesce("component", "node")))

    # Linear rounds: members with their group's leader, groups with one group for
    # each shared shingle, of which every group takes the likeliest.
    links = [verified(members.where("node <> leader").select(F.col("leader").alias("a"), F.col("node").alias("b")))]
    for pick in (F.min, F.max):
        heads = entries.groupBy("token").agg(pick(F.struct("leader", "n", "at")).alias("head"))
        tried = (entries.join(heads, "token").select("leader", "n", "at", "head.leader", "head.n", "head.at")
                 .toDF("b", "n_b", "at_b", "a", "n_a", "at_a")
                 .where((F.col("a") != F.col("b")) & possible("n_a", "at_a", "n_b", "at_b"))
                 .groupBy("a", "b").count()
                 .groupBy("b").agg(F.max_by("a", F.struct("count", "a")).alias("a")))
        links.append(verified(tried.select("a", "b")))
    placed = keep(components(links))

    # Everything left: members that share a prefix shingle, or a group, but no component.
    # The largest component of a shingle is not compared with itself.
    held = entries.drop("n").join(placed, "leader").select("token", "at", "node", "n", "component")
    by_component = held.groupBy("token", "component").agg(F.count(F.lit(1)).alias("size"))
    mixed = (by_component.groupBy("token")
             .agg(F.count(F.lit(1)).alias("parts"), F.max_by("component", F.struct("size", "component")).alias("main"))
             .where("parts > 1").select("token", "main"))
    open_ = keep(held.join(mixed, "token"))
    in_groups = placed.join(placed.groupBy("leader").agg(
        F.min("component").alias("low"), F.max("component").alias("main")).where("low <> main"), "leader")
    lists = [open_, in_groups.select(F.col("leader").alias("token"), F.lit(0).alias("at"), "node", "n", "component", "main")]
    rest = []
    for entry in lists:
        minor = entry.where("component <> main").select(
            "token", *(F.col(c).alias(f"{c}_a") for c in ("node", "n", "at", "component")))
        other = entry.select("token", "main", *(F.col(c).alias(f"{c}_b") for c in ("node", "n", "at", "component")))
        rest.append(minor.join(other, "token").where(
            (F.col("component_a") != F.col("component_b"))
            & ((F.col("component_b") == F.col("main")) | (F.col("node_a") < F.col("node_b")))
            & possible("n_a", "at_a", "n_b", "at_b"))
            .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")))
    links.append(verified(rest[0].union(rest[1]).distinct()))

    # A document belongs to its node's component.
    labelled = rows.join(components(links).select("node", "component"), "node", "left")
    return (labelled.groupBy("doc_id")
            .agg(F.max("n").alias("n_shingles"), F.coalesce(F.min("component"), F.first("doc_id")).alias("component_id")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size of its shingle set and its near-duplicate class."""
    return near_duplicates(read_table(spark, folder, "documents"))
