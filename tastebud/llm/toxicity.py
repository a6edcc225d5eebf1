"""Toxic spans by a linear-chain conditional random field over words.

Labels mark whole documents, so training words are labelled first: words, or word
beginnings, far more frequent in toxic than in clean documents mark the toxic words
of toxic documents. The field (two states per word, sequences within a line) is
fitted to them on a bounded sample of labelled documents. Forward-backward then
gives every word of every document its chance of being toxic; the document's score
comes from their sum, and runs of likely words are returned as spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebud.llm.tables import fold, read_table
from tastebud.llm.words import TokenRun, token_runs

# Labelled documents of each class that the field is fitted to, at most.
SAMPLE_PER_CLASS = 1500
PREFIXES = (4, 6, 7)
# A longer line is several sequences. States a few words apart hardly depend on each other.
SEQUENCE_WORDS = 64
_SLOTS = 1 << 20
_ROUNDS = 40


def _between_words() -> np.ndarray:
    """Bytes that separate words here: all of ASCII but letters."""
    between = np.arange(256) < 128
    between[65:91] = between[97:123] = False
    return between


@dataclass
class Field:
    """A fitted field and the map from a document's evidence to its score."""

    weights: np.ndarray     # of the toxic state, per feature slot
    transitions: np.ndarray  # from state, to state
    scale: np.ndarray       # of (1, log evidence, log evidence per word)


def _features(run: TokenRun) -> np.ndarray:
    columns = [run.hashes(), *(run.hashes(k) for k in PREFIXES)]
    return np.stack([(h + np.uint64(i)) % np.uint64(_SLOTS) for i, h in enumerate(columns)], 1).astype(np.int64)


def _sequences(run: TokenRun) -> np.ndarray:
    """Where the run's sequences begin: at every text and every line with a word, and
    inside long lines after every ``SEQUENCE_WORDS`` words."""
    breaks = np.concatenate([run.texts[:-1], np.flatnonzero(run.data == 10)])
    lines = np.unique(np.concatenate([np.searchsorted(run.starts, breaks), run.bounds[:-1]]))
    word = np.arange(len(run.starts))
    place = word - lines[np.searchsorted(lines, word, "right") - 1]
    return np.flatnonzero(place % SEQUENCE_WORDS == 0)


def marginals(toxic: np.ndarray, begins: np.ndarray, transitions: np.ndarray):
    """Forward-backward over many sequences at once.

    ``toxic`` is each word's weight in the toxic state, ``begins`` where sequences
    start. Returns each word's chance of the toxic state and the expected number of
    each transition.
    """
    n = len(toxic)
    chance, pairs = np.zeros(n), np.zeros((2, 2))
    begins = begins[begins < n]
    if not n:
        return chance, pairs
    lengths = np.diff(begins, append=n)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = begins[order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
    odds = np.exp(np.clip(toxic, -30, 30))
    (t00, t01), (t10, t11) = np.exp(transitions)
    forward = np.empty(n)  # chance of the toxic state given the words so far
    p = odds[begins] / (1 + odds[begins])
    forward[begins] = p
    for step in range(1, len(active)):
        at, p = begins[:active[step]] + step, p[:active[step]]
        clean, bad = (1 - p) * t00 + p * t10, ((1 - p) * t01 + p * t11) * odds[at]
        p = bad / (clean + bad)
        forward[at] = p
    later = np.full(n, 0.5)  # the toxic state's share of the backward message
    for step in range(len(active) - 1, 0, -1):
        at = begins[:active[step]] + step
        b1, b0 = later[at] * odds[at], 1 - later[at]
        clean, bad = t00 * b0 + t01 * b1, t10 * b0 + t11 * b1
        later[at - 1] = bad / (clean + bad)
        f1, f0 = forward[at - 1], 1 - forward[at - 1]
        joint = np.array([[f0 * t00 * b0, f0 * t01 * b1], [f1 * t10 * b0, f1 * t11 * b1]])
        pairs += (joint / joint.sum((0, 1))).sum(2)
    up, down = forward * later, (1 - forward) * (1 - later)
    return up / (up + down), pairs


def _evidence(chance: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text: 1, and logs of its expected toxic words in all and per hundred."""
    total = np.concatenate([[0.0], np.cumsum(chance)])
    expected, n = total[bounds[1:]] - total[bounds[:-1]], np.diff(bounds)
    return np.stack([np.ones(len(n)), np.log(expected + 1e-3),
                     np.log(100 * expected / np.maximum(n, 1) + 1e-3)], 1)


def fit(texts: pa.Array, toxic: np.ndarray, totals: tuple[int, int]) -> Field:
    """Fit a field to whole texts and their labels (1 toxic, 0 clean).

    ``totals`` are the numbers of clean and toxic texts that these were drawn from.
    Scores are chances among all of those, however many of each class were drawn.
    Without examples of both classes the field finds nothing toxic.
    """
    field = Field(np.zeros(_SLOTS), np.zeros((2, 2)), np.array([-10.0, 0.0, 0.0]))
    if not 0 < toxic.sum() < len(toxic):
        return field
    runs = list(token_runs(texts, _between_words()))
    first = np.cumsum([0] + [len(r.starts) for r in runs])
    slots = np.concatenate([_features(r).reshape(-1, 1 + len(PREFIXES)) for r in runs])
    begins = np.concatenate([_sequences(r) + at for r, at in zip(runs, first)])
    bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(r.bounds) for r in runs]))])
    # Documents of each class that hold a feature.
    held = np.zeros((2, _SLOTS))
    for label, a, b in zip(toxic, bounds[:-1], bounds[1:]):
        held[int(label), np.unique(slots[a:b])] += 1
    share = (held + [[0.5], [0.0]]) / np.array([[np.sum(toxic == 0)], [toxic.sum()]])
    marks = (held[1] >= 4) & (share[1] > 20 * share[0]) & (share[1] > 0.01)
    y = marks[slots].any(1) & np.repeat(toxic == 1, np.diff(bounds))
    inner = np.ones(len(y), bool)
    inner[begins] = False
    seen = np.bincount(2 * y[:-1][inner[1:]] + y[1:][inner[1:]], minlength=4).reshape(2, 2)
    step = np.zeros(_SLOTS)
    bias = -3.0
    for _ in range(_ROUNDS):
        chance, pairs = marginals(bias + field.weights[slots].sum(1), begins, field.transitions)
        miss = y - chance
        gradient = -0.01 * field.weights
        for column in slots.T:
            gradient += np.bincount(column, miss, _SLOTS)
        step += gradient ** 2
        field.weights += 0.5 * gradient / np.sqrt(step + 1e-6)
        bias += np.clip(miss.sum() / max(1, len(y)) * 10, -0.5, 0.5)
        field.transitions += 0.5 * (seen - pairs) / (seen + pairs + 10)
    # A constant goes into the weights of the first feature, which every word has.
    field.transitions -= field.transitions[0, 0]
    field.weights[:] += bias / slots.shape[1]
    evidence = _evidence(marginals(field.weights[slots].sum(1), begins, field.transitions)[0], bounds)
    # A text counts for all of its class that it stands for; the mean weight is 1.
    weight = (np.array(totals) / np.bincount(toxic, minlength=2))[toxic]
    weight /= weight.mean()
    field.scale = np.zeros(3)  # from far away, the steps may never settle
    for _ in range(25):  # Newton steps of a logistic regression
        p = 1 / (1 + np.exp(-np.clip(evidence @ field.scale, -30, 30)))
        hessian = (evidence * (weight * p * (1 - p))[:, None]).T @ evidence + 0.1 * np.eye(3)
        change = np.linalg.solve(hessian, evidence.T @ (weight * (toxic - p)) - 0.1 * field.scale)
        field.scale = field.scale + np.clip(change, -2, 2)
    return field


def _tagged(field: Field, threshold: float):
    between = _between_words()

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, spans = [], []
            for run in token_runs(batch.column("text"), between):
                chance = marginals(field.weights[_features(run)].sum(1), _sequences(run), field.transitions)[0]
                values = _evidence(chance, run.bounds) @ field.scale
                scores.append(1 / (1 + np.exp(-np.clip(values, -30, 30))))
                likely = np.flatnonzero(chance >= threshold)
                text = np.searchsorted(run.bounds, likely, "right") - 1
                places = run.starts[likely] - run.texts[text]
                cuts = np.searchsorted(text, np.arange(1, len(run.bounds) - 1))
                spans += np.split(places, cuts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate(scores) if scores else [], pa.float64()),
                 pa.array([s.tolist() for s in spans], pa.list_(pa.int64()))], ["doc_id", "score", "offsets"])
    return tag


def toxic_words(docs: DataFrame, labelled: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS,
                threshold: float = 0.5) -> DataFrame:
    """(doc_id, score, offsets) for every row of ``docs``.

    ``labelled`` holds (doc_id, text, toxic); at most ``sample_per_class`` rows of
    each class, chosen by a hash of the id, are used. ``score`` is the chance that
    the document is toxic, given the classes' shares in all of ``labelled``;
    ``offsets`` are the byte places of words whose own chance reaches ``threshold``. Null and empty texts score as texts without a toxic word.
    """
    labelled = labelled.where("toxic in (0, 1) and text is not null").select("doc_id", "text", "toxic")
    totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    samples = []
    for k in (0, 1):
        # Ids are picked first, so that no other texts are moved.
        own = labelled.where(F.col("toxic") == k)
        picked = own.select(F.col("doc_id").alias("picked")).orderBy(F.xxhash64("picked"), "picked").limit(sample_per_class)
        samples.append(own.join(F.broadcast(picked), F.col("doc_id").eqNullSafe(F.col("picked")), "left_semi")
                       .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_per_class))
    found = [s.toArrow() for s in samples]
    table = pa.concat_tables(found)
    texts = table.column("text").cast(pa.large_string()).combine_chunks()
    field = fit(texts, table.column("toxic").to_numpy().astype(int),
                (totals.get(0, 0), totals.get(1, 0)))
    return docs.select("doc_id", "text").mapInArrow(
        _tagged(field, threshold), "doc_id long, score double, offsets array<long>")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance of being toxic and where its toxic words are."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").where(fold("doc_id", 4) != 2)
    scored = toxic_words(docs, docs.join(labels, "doc_id"))
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"), "offsets")
