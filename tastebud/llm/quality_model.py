"""A learned quality score: a Gaussian kernel over statistics of each text.

Random Fourier features stand in for the kernel, so fitting is ridge regression.
Its normal equations are sums over rows: every partition adds up its own, and only
those sums, whose size is fixed, are gathered. Isotonic regression on labelled rows
kept out of the ridge turns raw scores into chances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebud.llm.tables import fold, keep, read_table
from tastebud.llm.words import token_runs

FEATURES = 256
RIDGE = 1.0
WIDTH = 3.0
_BINS = 1000
_PARTS = 16
# Bytes by kind: a-z, A-Z, digits, white space, marks of prose, other ASCII; the rest is beyond ASCII.
_KINDS = (range(97, 123), range(65, 91), range(48, 58), (9, 10, 11, 12, 13, 32), b".,;:'\"()-", None)


def _kind_of_byte() -> np.ndarray:
    kinds = np.full(256, len(_KINDS), np.int64)
    kinds[:128] = len(_KINDS) - 1
    for k, members in enumerate(_KINDS[:-1]):
        kinds[list(members)] = k
    return kinds


def text_statistics(column: pa.Array) -> np.ndarray:
    """A row of numbers per text: shares of characters by kind, word lengths, repetition."""
    kinds = _kind_of_byte()
    rows = []
    for run in token_runs(column):
        size, words = np.diff(run.texts), np.diff(run.bounds)
        text = np.repeat(np.arange(len(size)), size)
        shares = np.bincount(text * 7 + kinds[run.data], minlength=7 * len(size)).reshape(-1, 7)
        hashes = run.hashes()
        owner = np.repeat(np.arange(len(words)), words)
        again = np.bincount(owner[1:][(hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])],
                            minlength=len(words)) if len(owner) else np.zeros(len(words))
        distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(run.bounds[:-1], run.bounds[1:])])
        lines = np.bincount(text[run.data == 10], minlength=len(size)) + 1
        n = np.maximum(words, 1)
        rows.append(np.column_stack([
            np.sqrt(shares / np.maximum(size, 1)[:, None]), np.log1p(words), size / n / 10,
            again / n, distinct / n ** 0.9, np.log1p(n / lines)]))
    return np.concatenate(rows) if rows else np.zeros((0, 12))


@dataclass
class Model:
    """Everything a score needs; without labelled rows every score is one half."""

    mean: np.ndarray = field(default_factory=lambda: np.zeros(12))
    spread: np.ndarray = field(default_factory=lambda: np.ones(12))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES))
    raw: np.ndarray = field(default_factory=lambda: np.zeros(1))
    chance: np.ndarray = field(default_factory=lambda: np.full(1, 0.5))

    def fourier(self, x: np.ndarray) -> np.ndarray:
        draw = np.random.default_rng(11)
        w = draw.normal(0, 1 / WIDTH, (x.shape[1], FEATURES - 1))
        z = np.sqrt(2 / FEATURES) * np.cos((x - self.mean) / self.spread @ w
                                           + draw.uniform(0, 2 * np.pi, FEATURES - 1))
        return np.column_stack([z, np.ones(len(x))])

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.fourier(x) @ self.weights, self.raw, self.chance)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), float).reshape(len(column), -1)


def _partition_sums(df: DataFrame, terms) -> np.ndarray | None:
    """The sum of ``terms(batch)`` over all rows: per partition, then in few rows."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(terms(b) for b in batches if b.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(v, float) for b in batches for v in b.column(0).to_pylist())
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    sums = df.mapInArrow(add, "sums binary").repartition(_PARTS).mapInArrow(merge, "sums binary")
    rows = [np.frombuffer(r["sums"], float) for r in sums.collect()]  # _PARTS rows at most
    return sum(rows) if rows else None


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The nondecreasing sequence nearest to ``values`` (pool adjacent violators)."""
    pools: list[list[float]] = []
    for v, w in zip(values, weights):
        pools.append([v, w, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            (a, wa, na), (b, wb, nb) = pools.pop(-2), pools.pop()
            pools.append([(a * wa + b * wb) / (wa + wb), wa + wb, na + nb])
    return np.repeat([p[0] for p in pools], [p[2] for p in pools])


def fit(labelled: DataFrame) -> Model:
    """Fit to rows of (doc_id, stats, label); a quarter of them calibrates."""
    model = Model()
    calibrates = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    ridge = labelled.where(~calibrates)

    def moments(b: pa.RecordBatch) -> np.ndarray:
        x = _matrix(b.column("stats"))
        return np.concatenate([[len(x)], x.sum(0), (x ** 2).sum(0)])

    def normal(b: pa.RecordBatch) -> np.ndarray:
        z = model.fourier(_matrix(b.column("stats")))
        return np.concatenate([(z.T @ z).ravel(), z.T @ b.column("label").to_numpy()])

    sums = _partition_sums(ridge, moments)
    if sums is None:
        return model
    n, (total, squares) = sums[0], sums[1:].reshape(2, -1)
    model.mean = total / n
    model.spread = np.sqrt(np.maximum(squares / n - model.mean ** 2, 1e-6))
    sums = _partition_sums(ridge, normal)
    gram, right = sums[:FEATURES ** 2].reshape(FEATURES, FEATURES), sums[FEATURES ** 2:]
    model.weights = np.linalg.solve(gram + RIDGE * np.eye(FEATURES), right)

    def bins(b: pa.RecordBatch) -> np.ndarray:
        raw = model.fourier(_matrix(b.column("stats"))) @ model.weights
        at = np.clip((raw + 0.5) / 2 * _BINS, 0, _BINS - 1).astype(int)
        return np.concatenate([np.bincount(at, minlength=_BINS),
                               np.bincount(at, b.column("label").to_numpy(), _BINS)]).astype(float)

    counts = _partition_sums(labelled.where(calibrates), bins)
    if counts is None:
        model.raw, model.chance = np.array([0.0, 1.0]), np.array([0.0, 1.0])
        return model
    rows, good = counts.reshape(2, -1)
    used = np.flatnonzero(rows)
    model.raw = (used + 0.5) / _BINS * 2 - 0.5
    model.chance = isotonic(good[used] / rows[used], rows[used])
    return model


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) for every row of ``docs``: the chance that its label is 1.

    ``labels`` holds (doc_id, label) of the rows to learn from; rows with a null
    label do not count. Only the text decides a score; null texts score as empty.
    """
    def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(list(text_statistics(b.column(1))), pa.list_(pa.float64()))],
                ["doc_id", "stats"])

    rows = keep(docs.select(F.col("doc_id").cast("long"), "text")
                .mapInArrow(statistics, "doc_id long, stats array<double>"))
    known = labels.where("label is not null").select("doc_id", F.col("label").cast("double"))
    model = fit(rows.join(known, "doc_id"))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            value = model.score(_matrix(b.column("stats"))) if b.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(value)], ["doc_id", "score"])

    return rows.mapInArrow(scores, "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's learned quality; a third of the labels is held out."""
    labels = (read_table(spark, folder, "labels").where(fold("doc_id", 3) != 1)
              .select("doc_id", F.col("quality").alias("label")))
    scored = quality_scores(read_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
