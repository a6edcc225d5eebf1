"""Finding benchmark texts in a corpus, word substitutions included.

Fixed masks pick some of every few consecutive words; the others may differ. The
masked hashes of benchmark and documents are joined, and around each hit the two
texts are compared word by word: a match is the stretch of one alignment in which
enough words are equal.

A bit filter of fixed size, made from the benchmark's hashes, keeps all but
a sliver of the documents' hashes out of the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebud.llm.filters import bit_filter, passes
from tastebud.llm.tables import keep, read_table
from tastebud.llm.words import sequence_hashes, word_hashes

# 1: the word counts; 0: it may be any word. Wherever the differing words are, one of
# these fits into every stretch of MIN_WORDS words or more with MIN_EQUAL of them equal.
MASKS = ("1111011", "1110100011", "10011111", "111101001")
MIN_WORDS = 13
MIN_EQUAL = 0.8

_SEEDS = "id long, seed long, at int"


def _seeds(masks: tuple[str, ...], bits: np.ndarray | None = None):
    """Masked hashes of (id, text) rows with their word positions, those in ``bits`` only."""
    places = [tuple(i for i, c in enumerate(m) if c == "1") for m in masks]

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, words, bounds in word_hashes(batch.column(1)):
                text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                for k, (mask, picked) in enumerate(zip(masks, places)):
                    found = sequence_hashes(words + np.uint64(k), len(mask), picked)
                    hit = text[:len(found)] == text[len(mask) - 1:]
                    if bits is not None:
                        hit &= passes(bits, found)
                    at = np.flatnonzero(hit)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[first + text[at]], pa.int64()),
                         pa.array(found[at].view(np.int64)),
                         pa.array((at - bounds[text[at]]).astype(np.int32))], ["id", "seed", "at"])
    return seeds


def _best_stretch(equal: np.ndarray, min_words: int, min_equal: float) -> tuple[int, int] | None:
    """The highest-scoring stretch of ``min_words`` words or more with ``min_equal`` of them equal.

    Equal words add to a stretch's score and others take from it, so that the score is
    negative just when too few are equal.
    """
    if len(equal) < min_words:
        return None
    share = Fraction(str(min_equal))
    score = np.concatenate([[0], np.cumsum(equal * share.denominator - share.numerator)])
    begins = score[:len(score) - min_words]
    gain = score[min_words:] - np.minimum.accumulate(begins)
    last = int(np.argmax(gain))
    return (int(np.argmin(begins[:last + 1])), last + min_words) if gain[last] >= 0 else None


def _verified(min_words: int, min_equal: float):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            sides = []
            for name in ("text", "item_text"):
                hashes = [None] * batch.num_rows
                for first, words, bounds in word_hashes(batch.column(name)):
                    for i in range(len(bounds) - 1):
                        hashes[first + i] = words[bounds[i]:bounds[i + 1]]
                sides.append(hashes)
            for doc, item, shifts, words, asked in zip(
                    batch.column("doc_id").to_pylist(), batch.column("item_id").to_pylist(),
                    batch.column("shifts").to_pylist(), *sides):
                best = None
                for shift in shifts:
                    low, high = max(0, -shift), min(len(asked), len(words) - shift)
                    equal = asked[low:high] == words[low + shift:high + shift]
                    found = _best_stretch(equal, min(min_words, len(asked)), min_equal)
                    if found:
                        a, b = found
                        best = max(best or (0,), (int(equal[a:b].sum()), -(low + a + shift), b - a))
                if best:
                    rows.append((doc, item, -best[1], best[2], best[0]))
            yield pa.RecordBatch.from_pandas(pd.DataFrame(
                rows, columns=["doc_id", "item_id", "start", "n_words", "n_equal"]).astype("int64"),
                preserve_index=False)
    return verify


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, masks: tuple[str, ...] = MASKS,
                       min_words: int = MIN_WORDS, min_equal: float = MIN_EQUAL) -> DataFrame:
    """(doc_id, item_id, start, n_words, n_equal): benchmark texts found in documents.

    One row per document and item that share a stretch of at least ``min_words``
    words (the whole item, if shorter) of which ``min_equal`` are equal; ``start``
    counts words from 0. Case of A-Z does not matter. Rows without an id, null and
    empty texts match nothing, nor do items shorter than a mask. Repeated rows give
    one result.
    """
    items = (benchmark.where("item_id is not null and text is not null")
             .select("item_id", F.col("text").alias("item_text")).distinct())
    known = keep(items.mapInArrow(_seeds(masks), _SEEDS))
    bits = bit_filter(known.select("seed"))
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    hits = texts.mapInArrow(_seeds(masks, bits), _SEEDS)
    pairs = (hits.withColumnRenamed("id", "doc_id")
             .join(known.select(F.col("id").alias("item_id"), "seed", F.col("at").alias("item_at")), "seed")
             .groupBy("doc_id", "item_id")
             .agg(F.collect_set(F.col("at") - F.col("item_at")).alias("shifts")))
    return (texts.join(keep(pairs), "doc_id").join(items, "item_id")
            .mapInArrow(_verified(min_words, min_equal),
                        "doc_id long, item_id long, start long, n_words long, n_equal long")
            .groupBy("doc_id", "item_id")
            .agg(F.max_by(F.struct("start", "n_words", "n_equal"), "n_equal").alias("best"))
            .select("doc_id", "item_id", "best.*"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark text found in the documents, with its place and extent."""
    return benchmark_overlaps(read_table(spark, folder, "documents"),
                              read_table(spark, folder, "benchmark"))
