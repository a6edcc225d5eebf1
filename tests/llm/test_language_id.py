"""Languages told apart on held-out texts, and counts against plain sets."""

import random
import re

import pyarrow as pa
import pytest

from tastebud.llm.language_id import _grams, detect_languages, learn_languages

# Invented languages: each has its own letters besides some shared ones.
LETTERS = {f"l{k:02d}": "aeinrst" + "".join(chr(98 + (3 * k + j) % 24) for j in range(4)) + chr(0x430 + k)
           for k in range(70)}


def _text(lang, n, draw):
    return " ".join("".join(draw.choices(LETTERS[lang], k=draw.randint(2, 8))) for _ in range(n))


def test_ngrams_of_single_texts():
    texts = ["Ab, cd!", "", None, "é--É", "x", "a" * 9, "...", "漢字 ok"]
    want = []
    for text in texts:
        data = re.sub("[^a-z\x80-\U0010ffff]+", " ", f" {(text or '').lower()} ").encode()
        want.append([int.from_bytes(data[k:k + 4], "big") for k in range(len(data) - 3)])
    got = [grams[a:b].tolist() for _, grams, bounds in _grams(pa.array(texts, pa.string()))
           for a, b in zip(bounds[:-1], bounds[1:])]
    assert got == want


@pytest.mark.parametrize("names", [["l00", "l05", "l11"], sorted(LETTERS)])
def test_held_out_texts(spark, names):
    draw = random.Random(4)
    rows = [(lang, _text(lang, 60, draw)) for lang in names for _ in range(12)]
    rows += [(names[0], "more of this")] * 3 + [(None, "no language"), (names[1], None), (names[1], "")]
    learned = learn_languages(spark.createDataFrame(rows, "lang string, text string"))
    assert learned.names[0] == names[0] and len(learned.names) == len(names)
    held_out = [(i, lang, _text(lang, 40, draw).upper()) for i, lang in enumerate(names)] * 2
    docs = spark.createDataFrame(held_out, "doc_id long, score string, text string").repartition(3)
    got = {(r["doc_id"], r["lang_pred"]) for r in detect_languages(docs, learned).collect()}
    assert got == {(i, lang) for i, lang, _ in held_out}


def test_texts_without_letters_and_empty_tables(spark):
    learned = learn_languages(spark.createDataFrame([("en", "the cat sat")] * 3 + [("de", "die Katze")], "lang string, text string"))
    odd = [(1, None), (2, ""), (3, "123 !?"), (None, "the cat"), (5, "漢"), (6, "the cat " * 200_000)]
    docs = spark.createDataFrame(odd, "doc_id long, text string")
    got = {r["doc_id"]: (r["lang_pred"], round(r["score"], 2)) for r in detect_languages(docs, learned).collect()}
    assert got == {1: ("und", 0), 2: ("und", 0), 3: ("und", 0), None: ("en", 1), 5: ("en", 0.75), 6: ("en", 1)}
    nothing = learn_languages(spark.createDataFrame([], "lang string, text string"))
    assert {(r["lang_pred"], r["score"]) for r in detect_languages(docs, nothing).collect()} == {("und", 0)}
    assert detect_languages(docs.limit(0), learned).count() == 0
