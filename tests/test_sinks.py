"""Writers, warehouse steps and the command line, as round trips through a
fresh folder."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from tastebud.__main__ import main
from tastebud.sources import catalog, writers

# Made-up rows with every awkward CSV character the writers must preserve.
AWKWARD = [
    (1, "P1", "U1", 'Doe, "JJ"', 1, 2, 5, 100, "  padded  ", "a;b\\"),
    (2, "P2", "U2", "line\nbreak", None, 0, None, None, "", None),
    (3, "P3", "U3", ",", 3, 4, 1, 300, '"', "tab\there"),
]


def test_arrays_are_joined_and_text_lines_keep_fields(spark, tmp_path):
    df = spark.createDataFrame([("a", ["x", "y"], None)], "k string, v array<string>, n int")
    out = str(tmp_path / "lines")
    writers.write_text_lines(df, out)
    assert [r.value for r in spark.read.text(out).collect()] == ["a\tx,y\t"]


def test_tables_export_and_drop(spark, tmp_path):
    df = spark.createDataFrame([("a", "b", ["p", "q"], 2)],
                               "user_a string, user_b string, products array<string>, n int")
    catalog.save_table(df, "pairs_test")
    out = str(tmp_path / "export")
    catalog.export_directory(spark, "pairs_test", out)
    back = spark.read.csv(out, schema="user_a string, user_b string, products string, n int")
    assert [tuple(r) for r in back.collect()] == [("a", "b", "p,q", 2)]
    catalog.drop_tables(spark, ["pairs_test"])
    assert "pairs_test" not in [t.name for t in spark.catalog.listTables()]


def test_command_line_writes_delimited_output(spark, sf0001, tmp_path):
    out = str(tmp_path / "cli")
    assert main(["top-product-words", "--input",
                 os.path.join(sf0001, "food_reviews.parquet"), "--output", out]) == 0
    rows = spark.read.csv(out, schema="year int, product_rank int, product_id string, "
                          "review_count long, word_rank int, word string, word_count long")
    assert rows.count() > 0 and rows.where(F.col("word_rank") > 5).count() == 0


def test_command_line_merges_the_feed_into_stored_sums(spark, sf001, tmp_path):
    from tastebud.plans import users
    from tastebud.sources.tables import read_feed, read_reviews

    sums = str(tmp_path / "sums")
    out = str(tmp_path / "merged")
    reviews = os.path.join(sf001, "food_reviews.parquet")
    feed_path = os.path.join(sf001, "review_stream.parquet")
    assert main(["appreciation-sums", "--input", reviews, "--output", sums]) == 0
    assert main(["merge-feed", "--input", feed_path, "--sums", sums, "--output", out]) == 0
    got = spark.read.csv(f"{out}/appreciation", schema="user_id string, appreciation double")
    want = users.user_appreciation_merged(read_reviews(spark, reviews),
                                          read_feed(spark, feed_path))
    g = {r.user_id: r.appreciation for r in got.collect()}
    w = {r.user_id: r.appreciation for r in want.collect()}
    assert g.keys() == w.keys() and all(abs(g[k] - w[k]) < 1e-12 for k in w)


def test_command_line_tokenizer_variant(spark, sf0001, tmp_path):
    out = str(tmp_path / "stripped")
    assert main(["top-product-words", "--tokenizer", "stripped", "--input",
                 os.path.join(sf0001, "food_reviews.parquet"), "--output", out]) == 0
    assert spark.read.csv(out).count() > 0


def test_command_line_groups_write_json_and_text(spark, sf0001, tmp_path):
    out = str(tmp_path / "groups")
    assert main(["affinity-groups", "--input", os.path.join(sf0001, "food_reviews.parquet"),
                 "--output", out]) == 0
    as_json = spark.read.json(f"{out}/json")
    assert as_json.count() > 0
    assert dict(as_json.dtypes)["users"] == "array<string>"
    text = spark.read.csv(f"{out}/text",
                          schema="position long, products string, users string, n_users int")
    first = text.first()
    assert first.users.count(",") == first.n_users - 1


def test_command_line_ingests_a_folder_of_csv_files(spark, tmp_path):
    folder = tmp_path / "incoming" / "2012-11"
    folder.mkdir(parents=True)
    # Made-up delivery: a header, a good record, a cut-short one and a bad time.
    (folder / "a.csv").write_text(
        "Id,ProductId,UserId,ProfileName,HelpfulnessNumerator,HelpfulnessDenominator,"
        "Score,Time,Summary,Text\n"
        '1,P1,U1,"Doe, J",1,2,5,1325376000,ok,"two\nlines"\n'
        "2,P2,U2,n,1\n"
        "3,P3,U3,n,1,2,5,abc,s,t\n", encoding="utf-8")
    out = str(tmp_path / "tables")
    assert main(["ingest-csv", "--input", str(tmp_path / "incoming"), "--output", out]) == 0
    reviews = {r.line_no: r for r in spark.read.parquet(f"{out}/reviews").collect()}
    assert reviews[2].text == "two\nlines" and reviews[2].file_name == "2012-11/a.csv"
    rejects = {r.line_no: r.reason for r in spark.read.parquet(f"{out}/rejects").collect()}
    assert rejects == {4: "short_record", 5: "bad_unix_time"}
