"""Feed jobs over several micro-batches, stopped and restarted midway.

The test replays the feed table as files in arrival order (one file per slice
of arrivals), runs each job over the first files, stops it, delivers the rest
and restarts it from its checkpoint; the final table must equal the job's
reference SQL over the whole feed.
"""

from __future__ import annotations

import datetime
import os
import tempfile
from collections import defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest

from tastebud.streaming import feed

from tests.oracle import assert_same, duck

N_FILES = 6

JOBS = {
    "landing": (feed.start_landing, feed.read_landing, feed.STREAM_INGEST_REVIEWS_SQL),
    "latest": (feed.start_latest, feed.read_latest, feed.STREAM_LATEST_REVIEWS_SQL),
    "product_year_counts": (feed.start_product_year_counts, feed.read_product_year_counts,
                            feed.STREAM_PRODUCT_YEAR_COUNTS_SQL),
    "user_appreciation": (feed.start_user_appreciation, feed.read_user_appreciation,
                          feed.STREAM_USER_APPRECIATION_SQL),
    "quarantine": (feed.start_quarantine, feed.read_quarantine, feed.STREAM_QUARANTINE_SQL),
    "trending": (feed.start_trending_products, feed.read_trending_products,
                 feed.STREAM_TRENDING_PRODUCTS_SQL),
    "top_product_words": (feed.start_top_product_words, feed.read_top_product_words,
                          feed.STREAM_TOP_PRODUCT_WORDS_SQL),
}


@pytest.fixture(scope="module")
def feed_files(data_root):
    """The sf0.01 feed cut into N_FILES arrival-ordered Parquet files."""
    source = os.path.join(data_root, "sf0.01", "review_stream.parquet")
    table = pq.read_table(source).sort_by("arrived_at")
    n = table.num_rows
    cuts = [round(i * n / N_FILES) for i in range(N_FILES + 1)]
    folder = tempfile.mkdtemp(prefix="feed-files-")
    slices = [table.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(N_FILES)]
    return source, folder, slices


def deliver(folder, slices, upto):
    for i, part in enumerate(slices[:upto]):
        path = os.path.join(folder, f"{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(part, path)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_restart_resumes_without_loss_or_double_counting(spark, feed_files, name):
    source, _, slices = feed_files
    start, read, sql = JOBS[name]
    landing = tempfile.mkdtemp(prefix=f"landing-{name}-")
    work = tempfile.mkdtemp(prefix=f"job-{name}-")
    out, checkpoint = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    for upto in (N_FILES // 2, N_FILES):
        deliver(landing, slices, upto)
        query = start(feed.feed_stream(spark, landing, max_files_per_trigger=1), out, checkpoint)
        query.awaitTermination()
        assert query.exception() is None
    batches = {int(d.split("=")[1])
               for root in (out, os.path.join(out, "firsts"), os.path.join(out, "events"),
                            os.path.join(out, "results"))
               if os.path.isdir(root) for d in os.listdir(root) if d.startswith("batch_id=")}
    assert len(batches) >= N_FILES
    assert_same(read(spark, out), duck(os.path.dirname(source)), sql)


def test_daily_counts_stay_within_the_late_row_bounds(spark, feed_files):
    source, _, slices = feed_files
    landing = tempfile.mkdtemp(prefix="landing-daily-")
    work = tempfile.mkdtemp(prefix="job-daily-")
    deliver(landing, slices, N_FILES)
    query = feed.start_daily_review_counts(
        feed.feed_stream(spark, landing, max_files_per_trigger=1),
        os.path.join(work, "out"), os.path.join(work, "checkpoint"))
    query.awaitTermination()
    got = {r.day: r.reviews for r in feed.read_daily_review_counts(
        spark, os.path.join(work, "out")).collect()}
    rows = duckdb.sql(f"SELECT review_id, unix_time, arrived_at FROM '{source}' "
                      "ORDER BY arrived_at").fetchall()
    on_time, everything = defaultdict(set), defaultdict(set)
    latest, seen_before = None, None
    by_instant = defaultdict(list)
    for rid, t, at in rows:
        by_instant[at].append((rid, t))
    for at in sorted(by_instant):
        for rid, t in by_instant[at]:
            if t is None:
                continue
            day = datetime.date(1970, 1, 1) + datetime.timedelta(days=t // 86400)
            everything[day].add(rid)
            if seen_before is None or t >= seen_before - 2 * 86400:
                on_time[day].add(rid)
        times = [t for _, t in by_instant[at] if t is not None]
        if times:
            latest = max(times) if latest is None else max(latest, *times)
        seen_before = latest
    for day, ids in everything.items():
        low, high = len(on_time.get(day, ())), len(ids)
        if low == 0 and day not in got:
            continue
        assert low <= got[day] <= high, (day, low, got[day], high)
    assert set(got) <= set(everything)


def test_trending_hours_are_emitted_once_when_closed(spark, feed_files):
    source, _, slices = feed_files
    landing = tempfile.mkdtemp(prefix="landing-trend-")
    work = tempfile.mkdtemp(prefix="job-trend-")
    out, checkpoint = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    for upto in (2, N_FILES):
        deliver(landing, slices, upto)
        q = feed.start_trending_products(feed.feed_stream(spark, landing, 1), out, checkpoint)
        q.awaitTermination()
    emitted = feed.read_trending_emitted(spark, out)
    full = feed.read_trending_products(spark, out)
    last_hour = full.agg({"hour_start": "max"}).first()[0]
    assert emitted.where(emitted.hour_start == last_hour).count() == 0
    expected = full.where(full.hour_start < last_hour)
    assert emitted.exceptAll(expected).count() == 0 and expected.exceptAll(emitted).count() == 0


def test_top_words_from_snapshots_after_restart(spark, feed_files):
    from functools import partial

    source, _, slices = feed_files
    start = partial(feed.start_top_product_words, snapshot_every=2)
    landing = tempfile.mkdtemp(prefix="landing-snap-")
    work = tempfile.mkdtemp(prefix="job-snap-")
    out, checkpoint = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    for upto in (3, N_FILES):
        deliver(landing, slices, upto)
        q = start(feed.feed_stream(spark, landing, max_files_per_trigger=1), out, checkpoint)
        q.awaitTermination()
        assert q.exception() is None
    assert os.path.isdir(os.path.join(out, "review_counts", "snapshots"))
    assert_same(feed.read_top_product_words(spark, out), duck(os.path.dirname(source)),
                feed.STREAM_TOP_PRODUCT_WORDS_SQL)


def test_a_changed_review_text_is_retracted(spark):
    import pyarrow as pa

    from tastebud.schema import FEED_SCHEMA

    landing = tempfile.mkdtemp(prefix="landing-change-")
    work = tempfile.mkdtemp(prefix="job-change-")
    out, checkpoint = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    t0 = datetime.datetime(2013, 1, 1, 12, 0, 0)
    # Made-up feed rows: review 1 first says "alpha", then its text and product change.
    versions = [
        [(1, "P1", "U1", "n", 1, 2, 5, 1356998400, "s", "alpha alpha", t0),
         (2, "P2", "U2", "n", 1, 2, 5, 1356998400, "s", "omega", t0)],
        [(1, "P2", "U1", "n", 1, 2, 5, 1356998400, "s", "gamma", t0 + datetime.timedelta(1))],
    ]
    for i, rows in enumerate(versions):
        table = pa.Table.from_pylist([dict(zip(FEED_SCHEMA.fieldNames(), r)) for r in rows])
        pq.write_table(table, os.path.join(landing, f"{i:03d}.parquet"))
        q = feed.start_top_product_words(feed.feed_stream(spark, landing, 1), out, checkpoint)
        q.awaitTermination()
    got = {(r.product_id, r.review_count, r.word, r.word_count)
           for r in feed.read_top_product_words(spark, out).collect()}
    assert got == {("P2", 2, "gamma", 1), ("P2", 2, "omega", 1)}


@pytest.mark.parametrize("start", [feed.start_top_product_words, feed.start_user_appreciation])
def test_current_versions_need_no_python_call_per_review(spark, feed_files, tmp_path, start):
    landing = tmp_path / "landing"
    landing.mkdir()
    deliver(str(landing), feed_files[2], 1)
    q = start(feed.feed_stream(spark, str(landing)), str(tmp_path / "out"), str(tmp_path / "progress"))
    q.awaitTermination()
    assert q.exception() is None and "Pandas" not in q._jsq.explainInternal(False)


def test_version_changes_replace_only_what_differs(spark, tmp_path):
    def changes(batch_id, *rows):
        batch = spark.createDataFrame([(i, datetime.datetime(2013, 1, day), v) for i, day, v in rows],
                                      "review_id long, arrived_at timestamp, v string")
        return sorted(map(tuple, feed._version_changes(batch, str(tmp_path / "versions"), batch_id).collect()))

    assert changes(0, (1, 2, "a"), (1, 1, "z"), (2, 2, "b"), (None, 2, "n")) == [("a", 1), ("b", 1), ("n", 1)]
    # An older version, one of the same time and an unchanged one replace nothing.
    assert changes(1, (1, 1, "y"), (2, 2, "c"), (None, 3, "n")) == []
    for _ in range(2):  # a batch that runs again gives the same changes
        assert changes(2, (1, 3, "d"), (2, 3, "e"), (3, 3, "f")) == [
            ("a", -1), ("b", -1), ("d", 1), ("e", 1), ("f", 1)]
