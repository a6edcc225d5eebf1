"""Hard negatives: rows of another label that score nearly as high as a positive.

Every anchor is scored against all rows, in blocks of rows and anchors that each fit a
task. The anchors of a block form a spanning tree with short edges. A row's score at an
anchor differs from that at the anchor's parent by at most the edge's length times the
row's norm. So a row is scored again only where these bounds meet the wanted window of
scores; for the others, the bounds are handed on to the next anchors of the tree.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastebud.llm.tables import keep, read_table

# Most vector components and anchors in a block, and rows that are scored at a time.
_BLOCK_VALUES = 1 << 23
_BLOCK_ANCHORS = 1 << 13
_ROWS = 1 << 12
_LIMIT = 1e150


def _matrix(column: pa.ChunkedArray, scale: int) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones end in zeros."""
    lists = column.combine_chunks()
    bounds = lists.offsets.to_numpy()
    values = lists.values.to_numpy(zero_copy_only=False)[bounds[0]:bounds[-1]]
    lengths = np.diff(bounds)
    rows = np.zeros((len(lengths), lengths.max(initial=0)))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = values
    return np.clip(np.floor(scale * rows), -_LIMIT, _LIMIT)


def _same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = min(a.shape[1], b.shape[1])  # what one side lacks is zero
    return a[:, :width], b[:, :width]


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A minimum spanning tree: the order to visit points in, and for each of these places
    the place of its parent (-1: none) and the length of the edge to it.

    Parents come before children, and the largest branch of a point comes last, so only
    about log2(n) points wait for a child at any time.
    """
    n = len(points)
    squares = (points ** 2).sum(1)
    near, gap, open_ = np.full(n, -1), np.full(n, np.inf), np.ones(n, bool)
    added, at = [], 0
    for _ in range(n):
        open_[at] = False
        added.append(at)
        to_all = squares + squares[at] - 2 * points @ points[at]
        closer = open_ & (to_all < gap)
        gap[closer], near[closer] = to_all[closer], at
        at = int(np.argmin(np.where(open_, gap, np.inf)))
    size, children = np.ones(n, int), [[] for _ in range(n)]
    for at in reversed(added[1:]):
        size[near[at]] += size[at]
        children[near[at]].append(at)
    order, waiting = [], [0] if n else []
    while waiting:
        order.append(waiting.pop())
        waiting += sorted(children[order[-1]], key=lambda c: -size[c])
    order = np.array(order, int)
    place = np.empty(n, int)
    place[order] = np.arange(n)
    parent = np.where(near[order] < 0, -1, place[near[order]])
    edge = np.where(parent < 0, 0, np.sqrt(((points[order] - points[near[order]]) ** 2).sum(1)))
    return order, parent, edge


class _Best:
    """The highest scores inside a window, ties by smaller id."""

    def __init__(self, low: float, high: float, take: int):
        self.low, self.high, self.take = low, high, take
        self.scores, self.ids = np.zeros(0), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        inside = np.flatnonzero((scores >= self.low) & (scores <= self.high))
        if not len(inside):
            return
        scores = np.concatenate([self.scores, scores[inside]])
        ids = np.concatenate([self.ids, ids[inside]])
        first = np.lexsort((ids, -scores))[:self.take]
        self.scores, self.ids = scores[first], ids[first]
        if len(first) == self.take:
            self.low = self.scores[-1]  # lower scores can't enter any more


def _search(ids, labels, rows, tree, windows: list[list[_Best]], same_label: bool) -> None:
    """Score ``rows`` at every anchor of ``tree``, as far as its ``windows`` ask for it."""
    anchor_ids, anchor_labels, anchors, parents, edges = tree
    children = np.bincount(parents[parents >= 0], minlength=len(parents))
    norms = np.sqrt((rows ** 2).sum(1))
    waiting: dict[int, list] = {}
    for k, (parent, anchor) in enumerate(zip(parents, anchors)):
        if parent < 0:
            score, reach = np.zeros(len(rows)), np.full(len(rows), np.inf)
        else:
            score, reach, left = waiting.pop(parent)
            if left > 1:
                waiting[parent] = [score, reach, left - 1]
                score = score.copy()
            reach = reach + edges[k] * (1 + 1e-9)
        slack = reach * norms if parent >= 0 else reach
        near = np.zeros(len(rows), bool)
        for best in windows[k]:
            near |= (score + slack >= best.low) & (score - slack <= best.high)
        near &= ((labels == anchor_labels[k]) == same_label) & (ids != anchor_ids[k])
        if parent < 0:
            near[:] = True  # every bound starts from a score
        at = np.flatnonzero(near)
        found = (rows @ anchor)[at] if 4 * len(at) > len(rows) else rows[at] @ anchor
        score[at], reach[at] = found, 0
        if parent < 0:
            wanted = ((labels == anchor_labels[k]) == same_label) & (ids != anchor_ids[k])
            at, found = at[wanted], found[wanted]
        for best in windows[k]:
            best.add(found, ids[at])
        if children[k]:
            waiting[k] = [score, reach, int(children[k])]


def _scored(rows: DataFrame, anchors: DataFrame, chunks: int, blocks: int, scale: int,
            take: int, same_label: bool, low: int, high: int) -> DataFrame:
    """(anchor_id, positive_id, positive_score, found_id, score): for each anchor and each of
    its ``targets``, the ``take`` best rows inside the target's window of scores."""
    schema = "anchor_id long, positive_id long, positive_score long, found_id long, score long"

    def search(held: pa.Table, tree: pa.Table) -> pa.Table:
        tree = tree.sort_by("place")
        points = _matrix(tree.column("vector"), scale)
        targets = tree.column("targets").to_pylist()
        windows = [[_Best(-math.inf, math.inf, take) if t["score"] is None else
                    _Best(-(-low * t["score"] // 100), high * t["score"] // 100, take) for t in own]
                   for own in targets]
        numbers = [tree.column(c).to_numpy() for c in ("vec_id", "label", "parent", "edge")]
        for start in range(0, held.num_rows if len(points) else 0, _ROWS):
            part = held.slice(start, _ROWS)
            vectors, anchors = _same_width(_matrix(part.column("vector"), scale), points)
            _search(part.column("vec_id").to_numpy(), part.column("label").to_numpy(), vectors,
                    (numbers[0], numbers[1], anchors, *numbers[2:]), windows, same_label)
        found = [(a, t["id"], t["score"], int(i), int(np.clip(s, -2.0 ** 63, 2.0 ** 63 - 1024)))
                 for a, own, bests in zip(numbers[0].tolist(), targets, windows)
                 for t, best in zip(own, bests) for i, s in zip(best.ids, best.scores)]
        names = ("anchor_id", "positive_id", "positive_score", "found_id", "score")
        columns = zip(*found) if found else [[]] * len(names)
        return pa.table([pa.array(c, pa.int64()) for c in columns], names)

    def every(n: int, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)

    held = rows.select("*", every(blocks, "block"))
    trees = anchors.select("*", every(chunks, "chunk"))
    found = (held.groupBy("chunk", "block").cogroup(trees.groupBy("chunk", "block"))
             .applyInArrow(search, schema))
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= take)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` holds (vec_id, vector, label); ``anchors`` says which rows are anchors.
    A score is the inner product of two vectors whose components are whole numbers of
    1/``scale``, rounded down. An anchor's positives are its ``positives`` best rows of the
    same label. For each, the ``negatives`` best rows of other labels are returned that
    score ``low`` to ``high`` percent of it. Ties go to the smaller id.

    Rows with a null id or label, without a vector, or with a component that is null or not
    finite take no part. Rows that share an id are one row, the greatest by label and
    vector. Missing last components are zero. Scores are exact up to 2**53.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    given = vectors.where("vec_id is not null and label is not null and vector is not null")
    valid = (given.where(finite)
             .select(F.col("vec_id").cast("long"), F.struct(
                 F.col("label").cast("long").alias("label"), "vector", anchors.alias("anchor")).alias("row"))
             .groupBy("vec_id").agg(F.max("row").alias("row")).select("vec_id", "row.*"))
    rows = keep(valid)
    n, width, n_anchors = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(1)),
                                   F.count_if("anchor")).first()
    # Blocks never exceed their size; small tables are cut finer, so that all cores have work.
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    chunks = max(-(-n * max(width, 1) // _BLOCK_VALUES), min(cores, -(-n // _ROWS)), 1)
    blocks = max(-(-n_anchors // _BLOCK_ANCHORS), 1)

    def tree(points: pa.Table) -> pa.Table:
        order, parent, edge = spanning_tree(_matrix(points.column("vector"), scale))
        return (points.take(pa.array(order)).append_column("place", pa.array(np.arange(len(order))))
                .append_column("parent", pa.array(parent)).append_column("edge", pa.array(edge)))

    def part(n: int, seed: int, name: str) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int").alias(name)

    kind = rows.schema["vector"].dataType.simpleString()
    trees = keep(rows.where("anchor").select("vec_id", "label", "vector", part(blocks, 1, "block"))
                 .groupBy("block").applyInArrow(tree, f"vec_id long, label long, vector {kind}, block int, "
                                                      "place long, parent long, edge double"))
    held = rows.select("vec_id", "label", "vector", part(chunks, 2, "chunk"))
    settings = (chunks, blocks, scale)
    target = "array<struct<id: long, score: long>>"
    anyone = F.array(F.struct(F.lit(None).alias("id"), F.lit(None).alias("score"))).cast(target)
    first = trees.withColumn("targets", anyone)
    found = _scored(held, first, *settings, positives, True, low, high)
    targets = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("found_id").alias("id"), "score")).alias("targets"))
    second = trees.join(targets, "vec_id", "left").withColumn(
        "targets", F.coalesce("targets", F.array().cast(target)))
    return _scored(held, second, *settings, negatives, False, low, high).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every 50th embedding, among all; every 7th gets the next label."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", F.col("embedding").alias("vector"), moved.alias("label"))
    return hard_negatives(vectors, F.col("vec_id") % 50 == 0)
