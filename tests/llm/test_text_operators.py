"""Each operator against a plain enumeration over small built documents."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tastebud.llm import (decontamination, filters, language_model, line_dedup, mixing, ngram_join,
                          quality_rules, substring_dedup)
from tastebud.llm.suffixes import suffix_array
from tests.llm.rows import LONG_LINE, SCHEMA, documents, words

ROWS = documents()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_suffix_array_sorts_suffixes():
    draw = random.Random(3)
    for _ in range(300):
        text = [draw.randrange(draw.choice([1, 2, 5])) for _ in range(draw.randint(0, 40))] * draw.choice([1, 3])
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_lines_stay_in_the_last_document_that_holds_them(docs, empty):
    holders = defaultdict(set)
    for i, text, *_ in ROWS:
        for line in (text or "").encode().lower().split(b"\n"):
            holders[line.strip().decode()].add(i)
    want = {}
    for i, text, *_ in ROWS:
        kept = []
        for line in (text or "").split("\n"):
            key = line.encode().lower().strip().decode()
            if len(key) < 40 or len(holders[key]) < 5 or max(holders[key]) == i:
                kept.append(line)
        want[i] = None if text is None else "\n".join(kept)
    got = line_dedup.apply_bitmaps(docs, line_dedup.line_bitmaps(docs))
    assert {r["doc_id"]: r["text"] for r in got.collect()} == want
    assert line_dedup.line_bitmaps(empty).count() == 0


def test_a_line_spread_over_partitions_is_counted_once(spark):
    rows = [(i, f"{LONG_LINE}\nown {i}\n{LONG_LINE}") for i in range(400)]
    got = line_dedup.line_bitmaps(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["n_dropped"] for r in got} == {i: 2 for i in range(399)}


def test_near_duplicate_classes(docs, empty):
    sets = {}
    for i, text, *_ in ROWS:
        w = words(text)
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    links = [(a, b) for a in sets for b in sets if a < b
             and 100 * (common := len(sets[a] & sets[b])) >= 80 * (len(sets[a]) + len(sets[b]) - common) > 0]
    label = {i: i for i in sets}
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), label[i]) for i in sets}
    assert ngram_join.near_duplicates(empty).count() == 0


def test_repeated_strings_are_cut(docs, empty):
    seen, want = set(), {}
    for i, text, *_ in sorted(ROWS, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = [True] * 100
            seen.add(data[k:k + 100])
        want[i] = bytes(c for c, g in zip(data, gone) if not g)
    spans = {r["doc_id"]: (r["starts"], r["stops"]) for r in substring_dedup.repeated_spans(docs).collect()}
    got = {i: substring_dedup.without_spans((t or "").encode(), *spans.get(i, ((), ()))) for i, t, *_ in ROWS}
    assert got == want
    assert substring_dedup.repeated_spans(empty).count() == 0


def test_benchmark_texts_are_found_despite_substitutions(spark, docs, empty):
    draw = random.Random(9)
    item = [f"word{draw.randrange(10**6)}" for _ in range(30)]
    changed = [w if k % 11 != 5 else "other" for k, w in enumerate(item)]
    rows = [(1, "before " * 9 + " ".join(item).upper() + " after"), (2, " ".join(changed)),
            (3, " ".join(item[:6])), (4, " ".join(reversed(item))), (5, None), (None, " ".join(item))]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (7, " ".join(item)), (8, ""), (9, None)],
                                      "item_id long, text string")
    found = decontamination.benchmark_overlaps(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    got = {(r["doc_id"], r["item_id"]): (r["start"], r["n_words"], r["n_equal"]) for r in found.collect()}
    assert got == {(1, 7): (9, 30, 30), (2, 7): (0, 27, 25)}
    assert decontamination.benchmark_overlaps(docs, benchmark).count() == 0
    assert decontamination.benchmark_overlaps(empty, benchmark).count() == 0


def test_benchmark_texts_are_found_wherever_words_differ(spark):
    item = [f"word{k}" for k in range(13)]
    places = [(a, b) for a in range(13) for b in range(a, 13)]
    rows = [(i, " ".join("other" if k in gone else w for k, w in enumerate(item))) for i, gone in enumerate(places)]
    rows.append((900, " ".join("other" if k in (2, 6, 10) else w for k, w in enumerate(item))))
    found = decontamination.benchmark_overlaps(spark.createDataFrame(rows, "doc_id long, text string"),
                                               spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    got = {r["doc_id"]: (r["start"], r["n_words"], r["n_equal"]) for r in found.collect()}
    assert got == {i: (0, 13, 13 - len(set(gone))) for i, gone in enumerate(places)}


def test_word_frequency_scores_and_proper_probabilities(docs, empty):
    trains = F.col("doc_id") % 2 == 0
    tokens = {i: [*words(t), None] for i, t, *_ in ROWS}
    count = Counter(w for i, own in tokens.items() if i % 2 == 0 for w in own)
    total = sum(count.values())
    below = math.log10(total + 0.1 * (len(count) + 1))
    for r in language_model.score_texts(docs, trains).collect():
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            len(own), sum(count[w] > 0 for w in own), total)
        assert r["base_score"] == pytest.approx(sum(math.log10(count[w] + 0.1) - below for w in own))
        assert r["score"] < 0
    assert language_model.score_texts(empty, trains).count() == 0


def _byte_model(texts):
    """Chances by plain counting: a function of the bytes before and the byte."""
    order, counts = language_model.ORDER, defaultdict(Counter)
    for text in texts:
        data = b"\n" * order + b" ".join(words(text)) + b"\n"
        for at in range(order, len(data)):
            for k in range(order + 1):
                counts[data[at - k:at]][data[at]] += 1

    def chance(before, byte):
        result, excluded = 1.0, set()
        for k in range(order, -1, -1):
            seen = counts.get(before[len(before) - k:])
            if not seen:
                continue
            open_ = {b: n for b, n in seen.items() if b not in excluded}
            total = sum(open_.values()) + len(open_) + 1
            if byte in open_:
                return result * open_[byte] / total
            result *= (len(open_) + 1) / total
            excluded = set(seen)
        return result / max(1, 256 - len(counts.get(b"", ())))
    return chance


@pytest.mark.parametrize("block_bytes", [16 << 20, 5_000])
def test_byte_scores_count_every_context(docs, monkeypatch, block_bytes):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
    chance = _byte_model([t for i, t, *_ in ROWS if i % 2 == 0])
    for before in (b"\n" * 6, b"abcabc", b"zzzzzz", b"line o"):
        assert sum(chance(before, b) for b in range(256)) == pytest.approx(1)
    got = {r["doc_id"]: r["score"] for r in language_model.score_texts(docs, F.col("doc_id") % 2 == 0).collect()}
    for i, text, *_ in ROWS:
        data = b"\n" * 6 + b" ".join(words(text)) + b"\n"
        assert got[i] == pytest.approx(sum(math.log10(chance(data[at - 6:at], data[at])) for at in range(6, len(data))))


def test_quality_counts_and_verdicts(docs, empty):
    def counts(text):
        own = (text or "").encode().split()
        windows = Counter(tuple(own[k:k + 8]) for k in range(len(own) - 7))
        held = {j for k in range(len(own) - 7) if windows[tuple(own[k:k + 8])] > 1 for j in range(k, k + 8)}
        lines = [x for x in (text or "").split("\n") if x.encode().split()]
        return (len(own), sum(len(w.decode()) for w in own), sum((text or "").count(c) for c in "#*$%&|<>"),
                len(lines) - len(set(lines)), len(held),
                len(own) < 20 or 100 * len(held) > 30 * len(own))

    judged = quality_rules.judge(docs, quality_rules.language_references(docs))
    assert judged.columns == [*docs.columns, "rules"]
    for r in judged.collect():
        x = r["rules"]
        assert tuple(x)[:6] == counts(r["text"])
        assert not (x["kept"] and x["base_failed"])
    assert quality_rules.language_references(empty) == {}
    assert quality_rules.judge(docs, {}).where("rules.kept = rules.base_failed").count() == 0


def test_unusual_characters_are_rejected(spark):
    prose = " ".join(["the cat sat on a mat and it was warm in the sun of may"] * 1) + " "
    draw = random.Random(2)
    rows = [(i, " ".join(draw.sample(prose.split() * 9, 100)), "en") for i in range(20)]
    rows.append((99, " ".join(w + "%%%" for w in rows[0][1].upper().split()), "en"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = quality_rules.judge(docs, quality_rules.language_references(docs)).where("rules.class_distance < 0.2")
    assert {r["doc_id"] for r in kept.collect()} == set(range(20))


def test_shortages_go_to_siblings_first():
    tokens = {("a", "x"): 10, ("a", "y"): 1000, ("b", "z"): 1000}
    got = mixing.leaf_budgets(tokens, 400, {}, max_epochs=2)
    assert got == {("a", "x"): 20, ("a", "y"): 180, ("b", "z"): 200}
    got = mixing.leaf_budgets({("a", "x"): 10, ("b", "z"): 1000}, 400, {}, max_epochs=2)
    assert got == {("a", "x"): 20, ("b", "z"): 380}
    # Nothing fits below a node of weight 0, so its share goes to those beside it.
    tokens = {("a", "x"): 1000, ("a", "y"): 10, ("b", "z"): 1000}
    assert mixing.leaf_budgets(tokens, 1000, {("a", "x"): 0}, 2) == {("a", "x"): 0, ("a", "y"): 20, ("b", "z"): 980}


def test_mixture_meets_its_budgets(docs, empty):
    mixed = mixing.mix(docs, levels=("lang", "source"), weights={("en",): 4}, budget_share=0.8)
    assert set(mixed.columns) == {*docs.columns, "n_tokens"}
    rows = mixed.collect()
    size = {i: len(words(t)) for i, t, *_ in ROWS}
    tokens = Counter()
    for i, _, lang, source, *_ in ROWS:
        tokens[lang, source] += size[i]
    budgets = mixing.leaf_budgets(tokens, 0.8 * sum(tokens.values()), {("en",): 4}, mixing.MAX_EPOCHS)
    taken = Counter()
    for r in rows:
        taken[r["lang"], r["source"]] += size[r["doc_id"]]
    for leaf, budget in budgets.items():
        assert budget - 1e-6 <= taken[leaf] <= budget + max(size.values())
    assert len({(r["doc_id"], r["epoch"]) for r in rows}) == len(rows)
    assert mixing.mix(empty, levels=("lang",)).count() == 0


def test_only_one_copy_of_a_segment_is_fetched():
    # Made-up text, the same in every document.
    text = "".join(chr(97 + i * i % 23) for i in range(400))
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(50)), "text": [text] * 50})
    every = np.full(1 << (filters.BITS - 6), ~np.uint64(0))
    segments = pa.Table.from_batches(substring_dedup._filed(every, False)([batch])).to_pandas()
    wanted = segments[segments.doc == 7]
    bits = np.zeros_like(every)
    places = (wanted.content ^ wanted.doc ^ (wanted.start.to_numpy() << 13)).to_numpy() & ((1 << filters.BITS) - 1)
    np.bitwise_or.at(bits, places >> 6, np.uint64(1) << (places & 63).astype(np.uint64))
    fetched = pa.Table.from_batches(substring_dedup._filed(bits, True)([batch])).to_pandas()
    assert set(fetched.doc) == {7} and len(fetched) == len(wanted)
