"""Rearranged texts against a plain construction, one text at a time."""

import hashlib

import pytest

from tastebud.llm.fill_in_middle import rearrange, restore
from tests.llm.rows import SCHEMA, documents

# Marks in texts, texts that end or begin with part of a mark, characters of 1 to 4 bytes.
ODD = ["a<P>b", "<S>", "x<", "P>", "<P", "><M", "é", "漢字かな", "😀" * 7, "\n", "á<M", "<<<>>>"]


def _expected(doc_id, text):
    text = text or ""
    h = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[k:k + 8], 16) for k in (0, 8, 16, 24))
    n = len(text)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return text, "plain", n, None, None
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", n, a, b - a
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", n, a, b - a


@pytest.mark.parametrize("parts", [1, 7])
def test_outputs_and_restored_texts(spark, parts):
    rows = documents() + [(1000 + i, t * k, "en", "s", 1, 2) for i in range(40) for k, t in enumerate(ODD)]
    rows.append((None, "no id at all", None, None, None, None))
    made = restore(rearrange(spark.createDataFrame(rows, SCHEMA).repartition(parts)))
    got = sorted((str(r["doc_id"]), r["text"] or "", r["output"], r["form"], r["n_chars"], r["prefix_chars"],
                  r["middle_chars"]) for r in made.collect())
    assert got == sorted((str(i), t or "", *_expected(i, t)) for i, t, *_ in rows)
    assert made.where("restored <> coalesce(text, '')").isEmpty()
    assert {form for _, _, _, form, *_ in got} == {"plain", "psm", "spm"}


def test_empty_tables_and_clashing_names(spark):
    schema = "doc_id long, text string, form int, output int"
    assert restore(rearrange(spark.createDataFrame([], schema))).count() == 0
    made = restore(rearrange(spark.createDataFrame([(1, "some text", 5, 6)] * 2, schema)))
    assert made.columns == ["doc_id", "text", "output", "form", "n_chars", "prefix_chars", "middle_chars", "restored"]
    assert {r["restored"] for r in made.collect()} == {"some text"}


def test_texts_longer_than_one_run(spark):
    rows = [(i, chr(97 + i) * 5_000_000 + "é") for i in range(3)]
    made = restore(rearrange(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)))
    assert made.where("restored = text and n_chars = 5000001").count() == 3
