"""The pipeline's stages on odd rows: each is given all kinds, and keeps what it should."""

import pytest

import corpus_pipeline
from tests.llm.rows import SCHEMA, documents


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, "no document holds this text of a benchmark, which has thirteen words or more")],
                          "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows_and_empty_tables(spark, folder, name, stage):
    rows = documents()
    odd = [*rows, rows[30], rows[30], (None, *rows[19][1:])]
    docs = spark.createDataFrame(odd, SCHEMA).repartition(3)
    kept = stage(spark, docs, folder)
    assert set(docs.columns) <= set(kept.columns)
    ids = [r["doc_id"] for r in kept.collect()]
    assert ids.count(None) >= 1 and set(ids) <= {r[0] for r in odd}
    if name == "near duplicates":
        assert len(ids) == len(set(ids))
    assert stage(spark, docs.limit(0), folder).count() == 0
