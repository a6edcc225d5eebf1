"""Edge cases of single jobs that were once wrong: each row set is built here."""

from tastebud.functions.calendar import epoch_year
from tastebud.plans import products, synth
from tastebud.schema import REVIEW_SCHEMA


def _review(i, unix_time=1_000_000_000, **changes):
    row = {"review_id": i, "product_id": "P1", "user_id": "U1", "profile_name": None, "helpful_num": 1,
           "helpful_den": 2, "score": 5, "unix_time": unix_time, "summary": "s", "text": "some words here"}
    return tuple((row | changes)[f.name] for f in REVIEW_SCHEMA.fields)


def test_times_beyond_any_date_have_no_year(spark):
    df = spark.createDataFrame([_review(1), _review(2, 10 ** 15)], REVIEW_SCHEMA)
    assert {r[0] for r in df.select(epoch_year("unix_time")).collect()} == {2001, None}
    assert [r["year"] for r in products.product_year_review_counts(df).collect()] == [2001]


def test_repeated_rows_draw_ids_of_their_own(spark):
    df = spark.createDataFrame([_review(1)] * 20, REVIEW_SCHEMA)
    copies = synth.scale_up_reviews(df, factor=2).where("copy_no = 1")
    assert copies.select("user_id").distinct().count() == 20
