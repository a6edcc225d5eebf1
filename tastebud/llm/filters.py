"""Bit filters of one fixed size, to keep rows out of a join before a shuffle.

A filter has a bit for every key, folded to ``2**BITS`` bits (8 MB) whatever the
number of keys. It never loses a key; some others pass, more as it fills up, and the
join that follows removes them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastebud.llm.tables import keep

BITS = 26


def _word(key: Column) -> Column:
    return F.shiftright(key.bitwiseAND((1 << BITS) - 1), 6)


def _bit(key: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), key.bitwiseAND(63).cast("int"))


def _words(keys: DataFrame) -> DataFrame:
    """The filter's words that have bits, at most ``2**(BITS - 6)`` rows."""
    key = F.col(keys.columns[0])
    return keys.groupBy(_word(key).alias("word")).agg(F.bit_or(_bit(key)).alias("bits"))


def bit_filter(keys: DataFrame) -> np.ndarray:
    """The filter of the single column of ``keys``, 64-bit hashes or ids."""
    rows = _words(keys).toArrow()
    bits = np.zeros(1 << (BITS - 6), np.uint64)
    bits[rows.column("word").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return bits


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of ``keys`` (64-bit integers) may be in the filter."""
    place = keys.view(np.uint64) & np.uint64((1 << BITS) - 1)
    return (bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def split_by_filter(rows: DataFrame, column: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``column`` may be among ``keys``, and those where it surely isn't.

    No row is shuffled for it. A null is never among the keys.
    """
    words = F.broadcast(keep(_words(keys).toDF("__word", "__bits")))
    key = F.col(column).cast("long")
    marked = rows.join(words, _word(key) == F.col("__word"), "left")
    held = F.coalesce(F.col("__bits").bitwiseAND(_bit(key)) != 0, F.lit(False))
    return tuple(marked.where(side).select(*rows.columns) for side in (held, ~held))
