"""Review text cleaning and tokenizing.

The jobs know three tokenizers:

``spaced``
    delete HTML-like tags, turn ASCII punctuation into spaces, lower-case and
    split on runs of white space. ``don't`` gives ``don`` and ``t``.
``stripped``
    delete tags and ASCII punctuation outright, lower-case and split on single
    spaces, so contractions and joined words stay one token (``dont``).
``raw``
    lower-case and split on single spaces with no cleaning at all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A tag: from "<" to the nearest ">" on the same line.
TAG_PATTERN = r"<[^>\n]*>"
# The 32 ASCII punctuation characters: !"#$%&'()*+,-./ :;<=>?@ [\]^_` {|}~
PUNCT_PATTERN = r"[!-/:-@\[-`{-~]"
# One run of white space as Python's str.split() sees it: the ASCII controls
# \t..\r, the separators \x1c..\x1f, NEL and every Unicode space separator.
SPACE_RUN_PATTERN = r"[\t-\r\x1c-\x1f\x85\p{Z}]+"
OUTER_SPACE_PATTERN = r"^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$"

TOKENIZERS = ("spaced", "stripped", "raw")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_tags(text: Column | str) -> Column:
    """Delete every tag; ``a<br>b`` becomes ``ab``. Entities stay as they are."""
    return F.regexp_replace(_col(text), TAG_PATTERN, "")


def punctuation_to_space(text: Column | str) -> Column:
    """Replace each ASCII punctuation character with a space."""
    return F.regexp_replace(_col(text), PUNCT_PATTERN, " ")


def strip_punctuation(text: Column | str) -> Column:
    """Delete each ASCII punctuation character."""
    return F.regexp_replace(_col(text), PUNCT_PATTERN, "")


def strip_markup(text: Column | str) -> Column:
    """Delete tags, then punctuation, keeping case: the cleaning job's text."""
    return strip_punctuation(strip_tags(text))


def trim_space(text: Column | str) -> Column:
    """Remove outer white space of any kind (``trim`` removes only spaces)."""
    return F.regexp_replace(_col(text), OUTER_SPACE_PATTERN, "")


def collapse_space(text: Column | str) -> Column:
    """Reduce every white-space run to one space and trim both ends."""
    return trim_space(F.regexp_replace(_col(text), SPACE_RUN_PATTERN, " "))


def spaced_text(text: Column | str) -> Column:
    """Lower-cased text with tags deleted and punctuation spaced out."""
    return collapse_space(F.lower(punctuation_to_space(strip_tags(text))))


def stripped_text(text: Column | str) -> Column:
    """Lower-cased text with tags and punctuation deleted; spacing untouched."""
    return F.lower(strip_markup(text))


def _non_empty(tokens: Column) -> Column:
    return F.filter(tokens, lambda t: F.length(t) > 0)


def tokenize(text: Column | str, tokenizer: str = "spaced") -> Column:
    """An array of the text's tokens, empty pieces dropped; null for null text."""
    if tokenizer == "spaced":
        cleaned = F.lower(punctuation_to_space(strip_tags(text)))
        return _non_empty(F.split(cleaned, SPACE_RUN_PATTERN))
    if tokenizer == "stripped":
        return _non_empty(F.split(stripped_text(text), " "))
    if tokenizer == "raw":
        return _non_empty(F.split(F.lower(_col(text)), " "))
    raise ValueError(f"unknown tokenizer {tokenizer!r}; use one of {TOKENIZERS}")


def long_words(tokens: Column, min_len: int = 4) -> Column:
    """Tokens of at least ``min_len`` characters (code points)."""
    return F.filter(tokens, lambda t: F.length(t) >= min_len)
