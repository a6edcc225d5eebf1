"""Telling rows apart by a bit filter, without moving them between executors."""

from tastebud.llm.filters import BITS, split_by_filter
from tests.plans import plan_text


def test_rows_are_split_where_they_lie_and_no_key_is_lost(spark):
    ids = [None, *range(-70, 200), 1 << 40, (1 << BITS) + 5, 7, 7]
    rows = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string")
    keys = spark.createDataFrame([(i,) for i in (-64, -1, 0, 5, 7, 63, 64, 1 << 40)], "id long")
    unsure, single = split_by_filter(rows, "doc_id", keys)
    assert unsure.columns == single.columns == rows.columns
    for side in (unsure, single):
        assert "hashpartitioning" not in plan_text(side)
    # Two ids that differ by a multiple of 2**BITS share a bit.
    held = sorted(r["doc_id"] for r in unsure.collect())
    assert held == [-64, -1, 0, 5, 7, 7, 7, 63, 64, (1 << BITS) + 5, 1 << 40]
    assert len(held) + single.count() == len(ids)
