"""Language of a text, from which languages know its n-grams.

An n-gram belongs to a language when it is more frequent there than in an average
language. All languages share one Bloom filter whose slots hold a bit per language
instead of a single bit, so one look-up returns every language that an n-gram
belongs to. A text's n-grams are counted per language, the filter's expected false
answers are taken off, and the language with the highest count wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebud.llm.tables import fold, keep, read_table
from tastebud.llm.words import mix, text_runs

# Bytes in an n-gram.
SIZE = 4
# The least share of a language's n-grams for one of them to count as its own. So a
# language has at most 1 / MIN_SHARE n-grams of its own, however many texts it has.
MIN_SHARE = 1e-5
UNKNOWN = "und"

# Slots in the filter (8 MB for every 64 languages) and slots per n-gram.
_SLOT_BITS = 20
_HASHES = 2


def _byte_table() -> np.ndarray:
    """Lower-case letters and everything beyond ASCII as they are, all else as a space."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = 32
    table[97:123] = range(97, 123)
    return table


def _grams(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The first text of each run of texts, their n-grams as numbers, and each text's bounds in these.

    Texts are lower-cased, and every stretch without letters counts as one space.
    """
    table = _byte_table()
    lowered = pc.utf8_lower(column.cast(pa.large_string()).fill_null(""))
    end, space = (pa.scalar(c, pa.large_string()) for c in ("", " "))
    framed = pc.binary_join_element_wise(end, lowered, end, space)
    for first, _, data, bounds in text_runs(framed):
        data = table[data]
        used = np.ones(len(data), bool)
        used[1:] = (data[1:] != 32) | (data[:-1] != 32)
        used[bounds[:-1]] = True
        bounds = np.concatenate([[0], np.cumsum(used)])[bounds]
        letters = data[used].astype(np.uint64)
        n = max(0, len(letters) - SIZE + 1)
        grams = np.zeros(n, np.uint64)
        for k in range(SIZE):
            grams = grams << np.uint64(8) | letters[k:k + n]
        inside = np.ones(n, bool)
        across = (bounds[1:-1, None] - np.arange(1, SIZE)).ravel()  # these reach into the next text
        inside[across[(across >= 0) & (across < n)]] = False
        yield first, grams[inside], np.concatenate([[0], np.cumsum(inside)])[np.minimum(bounds, n)]


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    """The filter slots of each n-gram."""
    hashes = mix(grams)
    return [(hashes >> np.uint64(_SLOT_BITS * k) & np.uint64((1 << _SLOT_BITS) - 1)).astype(np.int64)
            for k in range(_HASHES)]


@dataclass
class Languages:
    """The filter: ``bits`` has a row of slots for every 64 of ``names``.

    ``names`` are in order of their numbers of texts, whose shares are ``shares``.
    """

    names: list[str]
    shares: np.ndarray
    bits: np.ndarray

    def counts(self, grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each text and language, how many n-grams belong to the language."""
        slots = _slots(grams)
        total = np.diff(bounds)
        found = np.zeros((len(total), len(self.names)))
        for word, row in enumerate(self.bits):
            masks = row[slots[0]]
            for at in slots[1:]:
                masks &= row[at]
            for k in range(min(64, len(self.names) - 64 * word)):
                bit = np.uint64(1 << k)
                hits = np.concatenate([[0], np.cumsum(masks & bit != 0)])[bounds]
                wrong = np.count_nonzero(row & bit) / len(row)
                wrong **= _HASHES
                found[:, 64 * word + k] = (np.diff(hits) - total * wrong) / max(1 - wrong, 1e-9)
        return np.maximum(found, 0)

    def decide(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each text's language and its part in the counts of all languages.

        Without any n-gram to go by, that is the commonest language with its share of texts.
        """
        best, total = counts.argmax(1), counts.sum(1)
        blank = total == 0
        score = counts[np.arange(len(best)), best] / np.where(blank, 1, total)
        return best, np.where(blank, self.shares[0], score)


def learn_languages(labelled: DataFrame) -> Languages:
    """Learn from all rows of ``labelled`` (text, lang) that have a language.

    One row per language and at most one per filter slot and 64 languages reach the caller.
    """
    rows = labelled.where("lang is not null").select(F.col("lang").cast("string"), "text")
    texts = sorted((-r["count"], r["lang"]) for r in rows.groupBy("lang").count().collect())
    names = [name for _, name in texts]
    known = pa.array(names, pa.string())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language = pc.index_in(batch.column(0), known).to_numpy(zero_copy_only=False).astype(np.uint64)
            for first, grams, bounds in _grams(batch.column(1)):
                own = np.repeat(language[first:first + len(bounds) - 1], np.diff(bounds))
                keys, n = np.unique(own << np.uint64(8 * SIZE) | grams, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((keys >> np.uint64(8 * SIZE)).astype(np.int32)),
                     pa.array((keys & np.uint64((1 << 8 * SIZE) - 1)).astype(np.int64)), pa.array(n)],
                    ["language", "gram", "n"])

    counts = keep(rows.mapInArrow(count, "language int, gram long, n long")
                  .groupBy("language", "gram").agg(F.sum("n").alias("n")))
    share = F.col("n") / F.col("total")
    shares = (counts.join(F.broadcast(counts.groupBy("language").agg(F.sum("n").alias("total"))), "language")
              .select("gram", F.struct(share.alias("share"), "language").alias("own")))
    members = (shares.groupBy("gram").agg(F.collect_list("own").alias("own"), F.sum("own.share").alias("sum"))
               .select("gram", "sum", F.explode("own").alias("own"))
               .where((F.col("own.share") >= MIN_SHARE) & (F.col("own.share") * len(names) >= F.col("sum")))
               .select("gram", "own.language"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language = batch.column(1).to_numpy().astype(np.uint64)
            bits = (np.uint64(1) << (language & np.uint64(63))).view(np.int64)
            for at in _slots(batch.column(0).to_numpy().view(np.uint64)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array((language >> np.uint64(6)).astype(np.int32)), pa.array(at), pa.array(bits)],
                    ["word", "slot", "bits"])

    slots = (members.mapInArrow(place, "word int, slot long, bits long")
             .groupBy("word", "slot").agg(F.bit_or("bits").alias("bits"))).toArrow()
    bits = np.zeros((-(-len(names) // 64), 1 << _SLOT_BITS), np.uint64)
    word, slot, found = (slots.column(c).to_numpy() for c in ("word", "slot", "bits"))
    bits[word, slot] = found.view(np.uint64)
    texts = np.array([-n for n, _ in texts], float)
    return Languages(names, texts / max(texts.sum(), 1), bits)


def detect_languages(docs: DataFrame, languages: Languages) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs``, by its text alone.

    ``score`` runs from 0 to 1. Null texts, texts without a letter, and all texts if no
    language was learned, get ``und`` and 0. Equal texts get equal answers.
    """
    model = docs.sparkSession.sparkContext.broadcast(languages)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = model.value
        names = np.array([*learned.names, UNKNOWN], object)
        for batch in batches:
            text = batch.column(1)
            best, score = np.full(len(text), -1), np.zeros(len(text))
            if learned.names:
                for first, grams, bounds in _grams(text):
                    rows = slice(first, first + len(bounds) - 1)
                    best[rows], score[rows] = learned.decide(learned.counts(grams, bounds))
            silent = ~pc.match_substring_regex(text.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
            best[silent], score[silent] = -1, 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[best], pa.string()), pa.array(score)],
                ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; a quarter of the documents is held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    learned = learn_languages(docs.where(~held_out).select("text", "lang"))
    return detect_languages(docs, learned).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
