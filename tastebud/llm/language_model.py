"""Scoring texts by prediction by partial matching over bytes.

Training texts give counts of every byte after every context of up to ``ORDER``
bytes. A byte is predicted from the longest context known; if that context never
saw it, an escape leads to the next shorter one, where the bytes just ruled out are
excluded. A text's score is the log10 probability of its words in order, lower-cased
and separated by single blanks, and of its end.

Counts cover all contexts of all training texts. They grow with the corpus, so no task
holds them all. Texts are dealt into blocks, and a block lists its different byte sequences.
Sequences whose contexts end in the same bytes meet in one part, which scores them by a
model of these contexts alone and answers every block with the chances of its own list.
Only the counts of the shortest sequences are shared by all parts. Lists travel packed, one
row for each block and part.

For comparison every text also gets the score of a smoothed word-frequency model,
with exact counts of all words, which travel in the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebud.llm.tables import fold, read_table
from tastebud.llm.words import TokenRun, mix, token_runs

ORDER = 6
# Text that one task scores at once.
BLOCK_BYTES = 16 << 20
# Bytes of the sequences whose counts every part holds: at most 2^24 numbers, far fewer in real text.
SHARED = 3
# Beyond so many parts a block's lists would get too short to pack well.
MOST_PARTS = 1 << 14

_END = np.uint64(0x9D5C1E2B7F4A6D31)  # stands for the end of a text among word hashes
_NEWLINE, _BLANK = 10, 32


def _symbols(run: TokenRun) -> tuple[np.ndarray, np.ndarray]:
    """The bytes to predict, each with its context, and each text's bounds in them.

    A number holds the byte in its lowest 8 bits and the bytes before it above.
    A text starts after newlines and ends with one.
    """
    letters, begins = run.letters()
    tokens = np.diff(run.bounds)
    edges = np.append(begins, len(letters))[run.bounds]
    sizes = np.diff(edges) + np.maximum(tokens, 1)
    starts = np.concatenate([[0], np.cumsum(sizes + ORDER)])
    stream = np.full(starts[-1], _BLANK, np.uint8)
    token = np.repeat(np.arange(len(begins)), np.diff(begins, append=len(letters)))
    text = np.repeat(np.arange(len(tokens)), np.diff(edges))
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    stream[(starts[:-1] + ORDER - edges[:-1] - run.bounds[:-1])[text]
           + np.arange(len(letters)) + token] = lower[letters]
    stream[starts[1:] - 1] = _NEWLINE
    padding = (starts[:-1, None] + np.arange(ORDER)).ravel()
    stream[padding] = _NEWLINE
    wide = stream.astype(np.uint64)
    grams = wide.copy()
    for k in range(1, ORDER + 1):
        grams[k:] |= wide[:-k] << np.uint64(8 * k)
    real = np.ones(len(stream), bool)
    real[padding] = False
    return grams[real], np.concatenate([[0], np.cumsum(sizes)])


class _Tally:
    """Sums of counts by key. Merging waits until as much is new as is there."""

    def __init__(self):
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.waiting, self.size = [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.size += len(keys)
        if self.size > max(1 << 20, len(self.keys)):
            self.total()

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        if self.waiting:
            keys, counts = zip((self.keys, self.counts), *self.waiting)
            self.keys, self.counts = _merged(np.concatenate(keys), np.concatenate(counts))
            self.waiting, self.size = [], 0
        return self.keys, self.counts


def _mask(n_bytes: int) -> np.uint64:
    return np.uint64((1 << (8 * n_bytes)) - 1)


def _sorted(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    return keys[order], values[order]


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = _sorted(keys, counts)
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
    return keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def orders(grams: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """From counts of bytes after their longest contexts, sorted counts for every order."""
    found = [_merged(grams, counts)]
    for order in range(ORDER - 1, -1, -1):
        grams, counts = found[-1]
        found.append(_merged(grams & _mask(order + 1), counts))
    return found[::-1]


class ByteModel:
    """Logarithms for every context and byte of each order, looked up by binary search.

    ``counts`` holds, per order, sorted numbers (context and byte) and their counts;
    an entry of one order must also be there, shortened, in the next lower one.
    """

    def __init__(self, counts: list[tuple[np.ndarray, np.ndarray]]):
        self.orders = []
        for k, (grams, n) in enumerate(counts):
            contexts, starts = np.unique(grams >> np.uint64(8), return_index=True)
            seen = np.add.reduceat(n, starts) if len(starts) else n
            kinds = np.diff(starts, append=len(grams))
            level = {"grams": grams, "log_n": np.log10(n), "contexts": contexts, "seen": seen, "kinds": kinds}
            level |= self._logs("first", seen, kinds + 1)
            if k:
                # The same for the shorter context, without the bytes this one has seen.
                below, (shorter, n_shorter) = self.orders[k - 1], counts[k - 1]
                parent = np.searchsorted(below["contexts"], contexts & _mask(k - 1))
                excluded = np.add.reduceat(n_shorter[np.searchsorted(shorter, grams & _mask(k))],
                                           starts) if len(starts) else n
                level |= self._logs("next", below["seen"][parent] - excluded, below["kinds"][parent] - kinds + 1)
            self.orders.append(level)
        self.log_unknown = -np.log10(max(1, 256 - len(counts[0][0])))

    @staticmethod
    def _logs(name: str, seen: np.ndarray, escape: np.ndarray) -> dict[str, np.ndarray]:
        return {f"{name}_total": np.log10(seen + escape), f"{name}_escape": np.log10(escape / (seen + escape))}

    def log_probability(self, grams: np.ndarray) -> np.ndarray:
        """log10 of the chance of each byte after its context."""
        result = np.zeros(len(grams))
        left = np.arange(len(grams))
        longer = np.full(len(grams), -1)  # place of the context escaped from
        for k in range(len(self.orders) - 1, -1, -1):
            level, wanted = self.orders[k], grams[left] & _mask(k + 1)
            if not len(level["grams"]):
                continue
            place = np.minimum(np.searchsorted(level["contexts"], wanted >> np.uint64(8)), len(level["contexts"]) - 1)
            known = level["contexts"][place] == wanted >> np.uint64(8)
            came = longer[left] >= 0
            total, escape = level["first_total"][place], level["first_escape"][place]
            if came.any():
                above = self.orders[k + 1]
                total = np.where(came, above["next_total"][longer[left]], total)
                escape = np.where(came, above["next_escape"][longer[left]], escape)
            at = np.minimum(np.searchsorted(level["grams"], wanted), len(level["grams"]) - 1)
            hit = level["grams"][at] == wanted
            result[left] += np.where(hit, level["log_n"][at] - total, np.where(known, escape, 0))
            longer[left] = np.where(known, place, -1)
            left = left[~hit]
        result[left] += self.log_unknown
        return result


def _block_words(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All word hashes of a table's texts, ends included, and each text's bounds."""
    parts, sizes = [], []
    for run in token_runs(table.column("text").combine_chunks()):
        parts.append(np.insert(run.hashes(), run.bounds[1:], _END))
        sizes.append(np.diff(run.bounds) + 1)
    none = np.zeros(0, np.uint64), np.zeros(1, np.int64)
    return (np.concatenate(parts), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])) if parts else none


def _pack(values: np.ndarray) -> bytes:
    """64-bit numbers with their bytes grouped by place, which compresses well."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    n = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], 8 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(kind).ravel()


def _short_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each sequence of ``SHARED`` bytes occurs."""
    tally = _Tally()
    for batch in batches:
        for run in token_runs(batch.column(0)):
            grams, n = np.unique((_symbols(run)[0] & _mask(SHARED)).astype(np.uint32), return_counts=True)
            tally.add(grams.astype(np.uint64), n)
    grams, n = tally.total()
    yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n)], ["gram", "n"])


def _lists(parts: int):
    """A block's different words and byte sequences by part, each with its number in training texts."""
    def split(keys: np.ndarray, n: np.ndarray, owner: np.ndarray) -> list[list[bytes]]:
        part = (mix(owner) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        bounds = np.searchsorted(part[order], np.arange(parts + 1))
        return [[_pack(column[order[a:b]]) for a, b in zip(bounds[:-1], bounds[1:])] for column in (keys, n)]

    def lists(table: pa.Table) -> pa.Table:
        trains = table.column("trains").to_numpy().astype(np.int64)
        words, bounds = _block_words(table)
        words, n_words = _merged(words, np.repeat(trains, np.diff(bounds)))
        tally = _Tally()
        for run in token_runs(table.column("text").combine_chunks()):
            grams, edges = _symbols(run)
            tally.add(*_merged(grams, np.repeat(trains[run.first:run.first + len(edges) - 1], np.diff(edges))))
        grams, n_grams = tally.total()
        columns = split(words, n_words, words) + split(grams, n_grams, grams >> np.uint64(8) & _mask(SHARED))
        return pa.table([pa.array(np.full(parts, table.column("block")[0].as_py(), np.int64)),
                         pa.array(np.arange(parts)), *(pa.array(c, pa.binary()) for c in columns)],
                        ["block", "part", "words", "n_words", "grams", "n_grams"])
    return lists


def _answers(short: list[tuple[np.ndarray, np.ndarray]]):
    """For a part's lists: each word's count and each byte sequence's chance (log10) in training texts."""
    def summed(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
        tally = _Tally()
        for keys, n in zip(table.column(name), table.column(f"n_{name}")):
            tally.add(_unpack(keys.as_py(), np.uint64), _unpack(n.as_py(), np.int64))
        return tally.total()

    def looked_up(table: pa.Table, name: str, keys: np.ndarray, values: np.ndarray) -> pa.Array:
        return pa.array([_pack(values[np.searchsorted(keys, _unpack(own.as_py(), np.uint64))])
                         for own in table.column(name)], pa.binary())

    def answers(table: pa.Table) -> pa.Table:
        words, n_words = summed(table, "words")
        grams, n = summed(table, "grams")
        model = ByteModel([*short, *orders(grams[n > 0], n[n > 0])[SHARED:]])
        rows = table.num_rows
        return pa.table({
            "block": table.column("block"), "words": table.column("words"),
            "counts": looked_up(table, "words", words, n_words), "grams": table.column("grams"),
            "chances": looked_up(table, "grams", grams, model.log_probability(grams)),
            "n_train": np.full(rows, n_words.sum()), "n_kinds": np.full(rows, np.count_nonzero(n_words))})
    return answers


def score_texts(docs: DataFrame, trains) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row.

    ``trains`` is a condition on the rows to learn from. Tokens are the words of a
    text, A-Z lower-cased, and its end. ``n_known`` of them occur in training texts,
    which have ``train_tokens`` in all. ``base_score`` is the text's log10 probability
    by word frequency with 0.1 added to every count, ``score`` that by the byte model.
    Null and empty texts consist of their end. Repeated rows are scored, and counted,
    each for itself; a row whose condition is null does not train.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce(trains, F.lit(False)).alias("trains"))
    length = F.octet_length("text").cast("long")
    n_blocks = (texts.agg(F.sum(length)).first()[0] or 0) // BLOCK_BYTES + 1
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(n_blocks)))
    n_parts = min(n_blocks, MOST_PARTS)
    short = (texts.where("trains").select("text").mapInArrow(_short_counts, "gram long, n long")
             .groupBy("gram").agg(F.sum("n").alias("n")).toArrow())
    short = orders(short.column("gram").to_numpy().view(np.uint64), short.column("n").to_numpy())[:SHARED]
    lists = blocks.groupBy("block").applyInArrow(
        _lists(n_parts), "block long, part long, words binary, n_words binary, grams binary, n_grams binary")
    answers = lists.groupBy("part").applyInArrow(
        _answers(short), "block long, words binary, counts binary, grams binary, chances binary, "
                         "n_train long, n_kinds long")

    def score(table: pa.Table, known: pa.Table) -> pa.Table:
        words, bounds = _block_words(table)
        (keys, values), (grams, chances) = (
            _sorted(*(np.concatenate([_unpack(x.as_py(), kind) for x in known.column(name)])
                      for name, kind in columns))
            for columns in ((("words", np.uint64), ("counts", np.int64)), (("grams", np.uint64), ("chances", np.float64))))
        found = values[np.searchsorted(keys, words)]
        # Every part answers every block, so their totals are those of all training texts.
        n_train, n_kinds = (int(np.sum(known.column(c).to_numpy())) for c in ("n_train", "n_kinds"))
        base = np.log10(found + 0.1) - np.log10(n_train + 0.1 * (n_kinds + 1))
        scores = []
        for run in token_runs(table.column("text").combine_chunks()):
            own, edges = _symbols(run)
            distinct, which = np.unique(own, return_inverse=True)
            scores.append(np.add.reduceat(chances[np.searchsorted(grams, distinct)][which], edges[:-1]))
        return pa.table({
            "doc_id": table.column("doc_id"), "n_tokens": np.diff(bounds),
            "n_known": np.add.reduceat((found > 0).astype(np.int64), bounds[:-1]),
            "train_tokens": np.full(len(bounds) - 1, n_train, np.int64),
            "base_score": np.add.reduceat(base, bounds[:-1]), "score": np.concatenate(scores)})

    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"

    def score_block(table: pa.Table, known: pa.Table) -> pa.Table:
        if table.num_rows:
            return score(table, known)
        return pa.table({c: pa.array([], pa.float64() if "score" in c else pa.int64())
                         for c in ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score")})

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score_block, schema)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability, by a model that learns from nine in ten of them."""
    docs = read_table(spark, folder, "documents")
    held_out = fold("doc_id", 10) == 0
    return score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
