"""Learned scores on held-out rows, revisit resolution, and the whole pipeline."""

import datetime
import random

from pyspark.sql import functions as F

import corpus_pipeline
from tastebud.llm import quality_model, toxicity
from tastebud.llm.revisits import canonical_url, resolve_revisits

BAD = ["vileword", "nastyterm", "foulname"]  # made up for the test


def _texts(n, spoil, seed=1):
    draw = random.Random(seed)
    plain = ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 8))) for _ in range(200)]
    for i in range(n):
        own = draw.choices(plain, k=draw.randint(20, 80))
        yield i, " ".join(spoil(own, draw) if i % 3 == 0 else own), int(i % 3 == 0)


def test_toxic_documents_and_their_words(spark):
    def spoil(own, draw):
        for _ in range(3):
            own[draw.randrange(len(own))] = draw.choice(BAD)
        return own

    rows = list(_texts(300, spoil))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, ""), (902, "?!")],
                                 "doc_id long, text string")
    labelled = spark.createDataFrame([r for r in rows if r[0] < 200], "doc_id long, text string, toxic int")
    got = {r["doc_id"]: r for r in toxicity.toxic_words(docs, labelled).collect()}
    held_out = [r for r in rows if r[0] >= 200]
    assert sum((got[i]["score"] >= 0.5) == bool(y) for i, _, y in held_out) >= 0.95 * len(held_out)
    for i, text, y in held_out:
        assert all(any(text[o:].startswith(b) for b in BAD) for o in got[i]["offsets"]) or not y
    assert all(got[i]["score"] < 0.3 and not got[i]["offsets"] for i in (900, 901, 902))
    nothing = toxicity.toxic_words(docs, labelled.limit(0)).collect()
    assert len(nothing) == len(got) and all(r["score"] < 0.3 for r in nothing)


def test_toxicity_scores_follow_the_share_of_toxic_documents(spark):
    rows = [(i, t, int(i % 10 == 0)) for i, t, _ in _texts(600, lambda own, draw: own)]
    # Half of the toxic texts hold a bad word; the others look like clean ones.
    for some in (rows, [(i, f"{t} {BAD[0]}" if i % 20 == 0 else t, y) for i, t, y in rows]):
        labelled = spark.createDataFrame(some, "doc_id long, text string, toxic int")
        scores = [r["score"] for r in toxicity.toxic_words(labelled, labelled, sample_per_class=60).collect()]
        assert 0.07 < sum(scores) / len(scores) < 0.13


def test_quality_scores_on_held_out_rows(spark):
    rows = list(_texts(600, lambda own, draw: [w.upper() + "!!" for w in own]))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - y) for i, _, y in rows if i < 400] + [(5000, None)], "doc_id long, label int")
    got = {r["doc_id"]: r["score"] for r in quality_model.quality_scores(docs, labels).collect()}
    assert len(got) == 602 and all(0 <= s <= 1 for s in got.values())
    held_out = [r for r in rows if r[0] >= 400]
    assert sum((got[i] >= 0.5) == (y == 0) for i, _, y in held_out) >= 0.95 * len(held_out)
    assert {r["score"] for r in quality_model.quality_scores(docs, labels.limit(0)).collect()} == {0.5}


def test_isotonic_fit():
    assert quality_model.isotonic([1, 3, 2, 4], [1, 1, 1, 1]).tolist() == [1, 2.5, 2.5, 4]


def test_canonical_addresses(spark):
    same = ["http://www.Example.com:80/a/?b=2&a=1#x", "https://example.com/a?a=1&b=2", "example.com/a?a=1&b=2"]
    found = spark.createDataFrame([(u,) for u in same], "u string").select(canonical_url(F.col("u"))).distinct()
    assert found.count() == 1


def test_revisits_stand_for_the_latest_earlier_response(spark):
    def at(hour):
        return datetime.datetime(2024, 1, 1) + datetime.timedelta(hours=hour)

    page = "http://example.com/p"
    rows = [
        (1, "response", page, at(0), 200, "d1", {"ETag": "e1", "Content-Length": "9", "Age": "1"}),
        (2, "response", page, at(5), 200, "d2", {"ETag": "e2", "Content-Length": "8"}),
        (3, "response", page, at(6), 404, "d9", None),
        (4, "revisit", page + "/", at(3), 304, None, {"etag": "e1", "content-length": "0", "Date": "now"}),
        (5, "revisit", page, at(7), 304, "d1", {"ETag": "e2"}),
        (6, "revisit", page, at(0), 304, "d1", None),
        (7, "revisit", page, at(8), 304, None, None),
        (8, "revisit", None, at(8), 304, "d2", None),
        (9, "revisit", page, None, 304, "d2", None),
    ]
    schema = ("record_id long, record_type string, url string, date timestamp, status int, "
              "payload_digest string, headers map<string,string>")
    got = {r["record_id"]: r for r in resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    assert {i: (r["outcome"], r["response_id"]) for i, r in got.items()} == {
        4: ("resolved", 1), 5: ("changed", None), 6: ("no response", None), 7: ("unverified", None),
        8: ("no response", None), 9: ("no response", None)}
    assert got[4]["headers"] == {"etag": "e1", "content-length": "9", "age": "1", "date": "now"}


def test_pipeline_keeps_the_columns_of_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= docs.count(), name
    assert corpus_pipeline.run(spark, sf0001).count() > 0
