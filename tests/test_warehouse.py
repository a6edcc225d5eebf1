"""The affinity job over named tables, and the unified review table, run twice."""

from __future__ import annotations

import datetime

from tastebud.__main__ import main
from tastebud.plans import quality
from tastebud.schema import FEED_SCHEMA, LINES_SCHEMA, REVIEW_SCHEMA
from tastebud.sources import catalog, writers

from tests.plans import plan_text

# Made-up ids with every character that delimited text treats specially.
USERS = ['a,b', 'c "d"', " e ", "[f]", "g\\"]


def _reviews(spark, rows):
    return spark.createDataFrame([(i, p, u, "n", 1, 1, s, 0, "s", "t") for i, (u, p, s) in enumerate(rows)], REVIEW_SCHEMA)


def test_affinity_run_stores_exports_and_reads_back(spark, tmp_path):
    rows = [(u, p, 5) for u in USERS for p in ("P,1", 'P"2"', " P3")] + [("low", "P,1", 2), ("one", "P,1", 5), (None, "P,1", 5)]
    folder, out = str(tmp_path / "csv"), str(tmp_path / "groups")
    writers.write_delimited(_reviews(spark, rows).repartition(3), folder, header=True)
    for options in ([], ["--drop-tables"]):
        assert main(["warehouse-affinity", "--input", folder, "--tables", "run", "--output", out, *options]) == 0
        got = catalog.read_exported_groups(spark, out).collect()
        assert [(r.users, r.product1, r.product2, r.product3) for r in got] == [(sorted(USERS), " P3", 'P"2"', "P,1")]
        if not options:
            assert spark.table("run_pairs").count() == 10 and spark.table("run_reviews").count() == len(rows)
            likes = spark.table("run_likes")
            assert likes.count() == 16
            per_user = likes.groupBy("user_id").count()
            assert "Exchange" not in plan_text(per_user)
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("run_")]


def test_unified_reviews_take_current_complete_rows_once(spark, tmp_path):
    export = _reviews(spark, [("u", "p", 5), ("u", "p", None)])
    day = datetime.datetime(2012, 11, 1)
    arrivals = spark.createDataFrame([(7, "p", "u", "n", k, 2, 5, 0, "s", "t", day + datetime.timedelta(k)) for k in (0, 1, 1)],
                                     FEED_SCHEMA)
    lines = spark.createDataFrame([("f", i, x) for i, x in enumerate(
        ["header", "0,p,u,n,1,1,5,0,s,t", '8,p,u,n,1,1,5,0,"two', 'lines",t', "9,p,u,n,x,1,5,0,s,t", "10,p"], 1)], LINES_SCHEMA)
    path = str(tmp_path / "unified")
    for _ in range(2):
        quality.unify_reviews(export.union(export), lines, arrivals, path)
        kept = {(r.review_id, r.helpful_num, r.summary) for r in quality.read_unified(spark, path).collect()}
        assert kept == {(0, 1, "s"), (7, 1, "s"), (8, 1, "two\nlines")} and quality.read_unified(spark, path).count() == 3
        aside = quality.read_unified(spark, path, complete=False)
        assert sorted(r.review_id for r in aside.collect()) == [1, 9, 10]
