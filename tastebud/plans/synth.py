"""Scale-up: a larger review set made of the original plus perturbed copies.

Copy 0 is the input unchanged. Copies 1..factor-1 keep each row's review id,
profile name, time and summary, and draw fresh product and user ids, votes and
a score; their text is a random-length prefix of the same row's text in the
previous copy, replaced by a fixed phrase unless it is non-empty and wholly
letters and digits.

Every draw is a hash of (seed, copy, row key, field), so results do not depend
on partitioning or on the order rows are processed, and the job is a single
map-side stage: ``explode`` over copy numbers, then column expressions. Rows
sharing a review id and every field draw alike; the output still has one row
per input row and copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastebud.schema import REVIEW_COLUMNS

FALLBACK_TEXT = "I like it"
_WORDLIKE = r"\A[\p{L}\p{N}]+\z"


def draw(seed: int, copy_no: Column, row_key: Column, field: str) -> Column:
    """A reproducible non-negative 32-bit draw for one field of one row copy."""
    key = F.concat_ws(":", F.lit(str(seed)), copy_no.cast("string"), row_key, F.lit(field))
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")


def _between(d: Column, lo: Column | int, hi: Column | int) -> Column:
    lo_c = F.lit(lo) if isinstance(lo, int) else lo
    hi_c = F.lit(hi) if isinstance(hi, int) else hi
    return (lo_c + F.pmod(d, hi_c - lo_c + 1)).cast("int")


def _random_id(seed: int, copy_no: Column, row_key: Column, field: str,
               length: int) -> Column:
    """``length`` characters from A-Z0-9: one 128-bit draw, read as two 64-bit
    numbers written in base 36 (up to 12 digits from each)."""
    if length > 24:
        raise ValueError("ids longer than 24 characters need more draws")
    key = F.concat_ws(":", F.lit(str(seed)), copy_no.cast("string"), row_key, F.lit(field))
    digest = F.md5(key)
    left, right = (length + 1) // 2, length // 2
    parts = []
    for offset, width in ((1, left), (17, right)):
        if width:
            base36 = F.conv(F.substring(digest, offset, 16), 16, 36)
            parts.append(F.substring(F.lpad(base36, 13, "0"), 14 - width, width))
    return F.concat(*parts)


def _text_after(seed: int, text: Column, upto: Column, row_key: Column) -> Column:
    """The text after copies 1..upto, each a random prefix of the one before."""
    def step(acc: Column, k: Column) -> Column:
        n = F.length(acc)
        cut = F.substring(acc, 1, _between(draw(seed, k, row_key, "text"), 0,
                                            F.greatest(n, F.lit(0))))
        return F.when(acc.isNotNull() & cut.rlike(_WORDLIKE), cut).otherwise(F.lit(FALLBACK_TEXT))

    steps = F.sequence(F.lit(1), F.greatest(upto, F.lit(1)))
    folded = F.aggregate(steps, text, step)
    return F.when(upto == 0, text).otherwise(folded)


def scale_up_reviews(reviews: DataFrame, factor: int = 5, seed: int = 42,
                     product_length: int = 10, user_length: int = 14) -> DataFrame:
    """The input plus ``factor - 1`` perturbed copies, with ``copy_no`` 0..factor-1."""
    if factor < 1:
        raise ValueError("factor must be at least 1")
    digest = F.struct(F.xxhash64(*REVIEW_COLUMNS).alias("a"), F.hash(*REVIEW_COLUMNS).alias("b"))
    # Equal rows are numbered, so that each draws for itself.
    repeat = F.row_number().over(Window.partitionBy("digest").orderBy("digest"))
    row_key = F.concat_ws("-", *(c.cast("string") for c in (
        F.col("digest.a"), F.col("digest.b"), repeat)))
    copies = reviews.withColumn("digest", digest).select(*REVIEW_COLUMNS, row_key.alias("row_key")).select("*",
                            F.explode(F.sequence(F.lit(0), F.lit(factor - 1))).alias("copy_no"))
    c, k = F.col("copy_no"), F.col("row_key")
    original = c == 0
    den = _between(draw(seed, c, k, "den"), 0, 100)
    out = {
        "product_id": _random_id(seed, c, k, "product", product_length),
        "user_id": _random_id(seed, c, k, "user", user_length),
        "helpful_den": den,
        "helpful_num": _between(draw(seed, c, k, "num"), 0, den),
        "score": _between(draw(seed, c, k, "score"), 1, 5),
    }
    cols = []
    for name in REVIEW_COLUMNS:
        if name in out:
            cols.append(F.when(original, F.col(name)).otherwise(out[name]).alias(name))
        elif name == "text":
            cols.append(_text_after(seed, F.col("text"), c, k).alias("text"))
        else:
            cols.append(F.col(name))
    return copies.select(*cols, c.cast("int").alias("copy_no"))


# Reference SQL (DuckDB dialect) for what every copy must keep: per copy, the
# multiset of (review_id, profile_name, unix_time, summary) equals the input's.
SCALE_UP_KEPT_FIELDS_SQL = """
SELECT c.copy_no, review_id, profile_name, unix_time, summary
FROM food_reviews, (SELECT unnest(range(5)) AS copy_no) c
"""
