"""Jobs over the live review feed.

The feed delivers review rows with an ``arrived_at`` time, at least once: some
rows arrive again unchanged, some reviews arrive again days later with updated
helpfulness votes, and some describe reviews written long ago. Each job below
is a ``start_*`` function that starts a streaming query (returning the
:class:`StreamingQuery`) and a ``read_*`` function that reads the job's table.

State that must outlive a batch lives either in Spark's state store (seen
review ids, recent keys for the daily counts) or in the job's batch log (the
versions of each review, for retractions).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tastebud.functions.calendar import epoch_day, epoch_year
from tastebud.operators.ranking import top_n_per_group
from tastebud.functions.text import long_words, tokenize
from tastebud.functions.votes import helpfulness_ratio, valid_votes
from tastebud.plans.products import top_product_words_sql, top_products, top_words
from tastebud.plans.users import EXACT, appreciation_from_sums, latest_versions, rank_users
from tastebud.schema import FEED_SCHEMA, REVIEW_COLUMNS
from tastebud.streaming.log import (
    batch_path, before_batch, latest_per_key, read_log, write_batch)

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_KEY = "spark.sql.streaming.stateStore.providerClass"


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream source accepts: folders as they are, and a single
    file as a glob pattern that matches only that file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """The feed as an unbounded source over a folder (or file) of Parquet.

    New files are picked up as they land; ``max_files_per_trigger`` bounds
    the size of a micro-batch.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))


def _use_rocksdb(spark: SparkSession) -> None:
    """Keep large operator state on disk (RocksDB) unless the session chose."""
    try:
        current = spark.conf.get(_STATE_KEY, None)
    except Exception:  # the key is unknown before any stream starts
        current = None
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_STATE_KEY, ROCKSDB_PROVIDER)


def _start(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool = True, output_mode: str = "append") -> StreamingQuery:
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


# Landing: one row per event, with its earliest arrival.
def start_landing(feed: DataFrame, out: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Append each new event (rows equal in all ten review columns) once.

    Within a batch, copies collapse to their earliest arrival. Copies landed by any
    earlier batch are found by a null-safe anti join on review id and the other
    columns, however long ago they came.
    """
    spark = feed.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        events = batch.groupBy(*REVIEW_COLUMNS).agg(F.min("arrived_at").alias("arrived_at"))
        landed = before_batch(read_log(spark, f"{out}/events", FEED_SCHEMA), batch_id)
        same = [events[c].eqNullSafe(landed[c]) for c in REVIEW_COLUMNS]
        write_batch(events.join(landed, same, "left_anti"), f"{out}/events", batch_id)

    return _start(feed, handle, checkpoint, available_now)


def read_landing(spark: SparkSession, out: str) -> DataFrame:
    return read_log(spark, f"{out}/events", FEED_SCHEMA).select(*REVIEW_COLUMNS, "arrived_at")


# Current version of every review (an upserted table).
def start_latest(feed: DataFrame, out: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Log each batch's newest row per review id; reading keeps the newest overall."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest_versions(batch), out, batch_id)

    return _start(feed, handle, checkpoint, available_now)


def read_latest(spark: SparkSession, out: str) -> DataFrame:
    """One row per review id: the row with the latest arrival, whatever the
    order batches were processed in."""
    log = read_log(spark, out, FEED_SCHEMA)
    return latest_per_key(log, ["review_id"], "arrived_at").select(*REVIEW_COLUMNS, "arrived_at")


# Running review counts per (year, product), each review counted once.
_COUNTS = T.StructType([T.StructField("year", T.IntegerType()),
                        T.StructField("product_id", T.StringType()),
                        T.StructField("reviews", T.LongType())])


def start_product_year_counts(feed: DataFrame, out: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Count each review once per (year, product) it is delivered under.

    Seen (review, year, product) keys are kept in the state store (RocksDB),
    so redeliveries and vote updates are dropped before counting; each batch
    logs its increments.
    """
    _use_rocksdb(feed.sparkSession)
    keyed = (feed.where(F.col("unix_time").isNotNull() & F.col("product_id").isNotNull())
             .select("review_id", epoch_year("unix_time").alias("year"), "product_id")
             .dropDuplicates(["review_id", "year", "product_id"]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        inc = batch.groupBy("year", "product_id").agg(F.count(F.lit(1)).alias("reviews"))
        write_batch(inc, out, batch_id)

    return _start(keyed, handle, checkpoint, available_now)


def read_product_year_counts(spark: SparkSession, out: str) -> DataFrame:
    return (read_log(spark, out, _COUNTS).groupBy("year", "product_id")
            .agg(F.sum("reviews").cast("bigint").alias("reviews")))


def _version_changes(batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """What a batch changes in totals over the current version of every review.

    ``batch`` holds review_id, arrived_at and the fields that the totals depend on. A row
    with ``sign`` 1 brings a review's new fields, one with ``sign`` -1 the fields they
    replace; a review that arrives again with the same fields gives no row. Each batch's
    versions are logged at ``path``, so a batch that runs again gives the same changes.
    """
    spark = batch.sparkSession
    fields = [c for c in batch.columns if c not in ("review_id", "arrived_at")]
    write_batch(latest_versions(batch), path, batch_id)
    log = read_log(spark, path, batch.schema)
    new = log.where(F.col("batch_id") == batch_id).select(
        "review_id", "arrived_at", F.struct(*fields).alias("new"))
    ids = new.select(F.col("review_id").alias("again"))
    # Of versions with one arrival time, the first to be logged is the counted one.
    held = (before_batch(log, batch_id).join(ids, F.col("review_id").eqNullSafe(F.col("again")), "left_semi")
            .groupBy(F.col("review_id").alias("held_id"))
            .agg(F.max("arrived_at").alias("held_at"),
                 F.max_by(F.struct(*fields), F.struct(F.col("arrived_at"), -F.col("batch_id"))).alias("old")))
    changed = new.join(held, F.col("review_id").eqNullSafe(F.col("held_id")), "left").where(
        F.col("held_at").isNull() | ((F.col("arrived_at") > F.col("held_at")) & ~F.col("new").eqNullSafe(F.col("old"))))
    return (changed.select(F.inline(F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("version")),
                                            F.struct(F.lit(-1).alias("sign"), F.col("old").alias("version")))))
            .where(F.col("version").isNotNull()).select("version.*", "sign"))


# Running user appreciation with retraction of replaced votes.
_DELTA = T.StructType([T.StructField("user_id", T.StringType()),
                       T.StructField("d_sum", T.DecimalType(38, 18)),
                       T.StructField("d_count", T.LongType())])


def start_user_appreciation(feed: DataFrame, out: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Keep per-user sums of current ratios: an update retracts the review's
    old ratio (known from the log of versions) and adds the new one."""
    ratio = F.when(valid_votes(), helpfulness_ratio()).alias("ratio")
    votes = feed.select("review_id", "arrived_at", "user_id", ratio)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Spark leaves folders whose names start with "_" out when it reads ``out``.
        changes = _version_changes(batch, f"{out}/_versions", batch_id)
        inc = (changes.where(F.col("user_id").isNotNull() & F.col("ratio").isNotNull()).groupBy("user_id")
               .agg(F.sum((F.col("sign") * F.col("ratio")).cast(EXACT)).alias("d_sum"),
                    F.sum("sign").alias("d_count")))
        write_batch(inc, out, batch_id)

    return _start(votes, handle, checkpoint, available_now)


def read_user_appreciation(spark: SparkSession, out: str) -> DataFrame:
    sums = (read_log(spark, out, _DELTA).groupBy("user_id")
            .agg(F.sum(F.col("d_sum").cast(EXACT)).alias("ratio_sum"),
                 F.sum("d_count").alias("valid_reviews")))
    return rank_users(appreciation_from_sums(sums))


# Reviews per day of writing, with an allowance for late rows.
_DAILY = T.StructType([T.StructField("day", T.DateType()),
                       T.StructField("reviews", T.LongType())])


def start_daily_review_counts(feed: DataFrame, out: str, checkpoint: str,
                              allowance: str = "2 days 1 second",
                              available_now: bool = True) -> StreamingQuery:
    """Count distinct reviews per UTC day of writing.

    The watermark trails the latest review time by ``allowance``; rows at it or
    older are dropped as late (so reviews exactly two days back still count), and the de-duplication state of a day is
    evicted once the watermark passes it, so state stays bounded.
    """
    _use_rocksdb(feed.sparkSession)
    keyed = (feed.where(F.col("unix_time").isNotNull())
             .withColumn("event_time", F.timestamp_seconds("unix_time"))
             .withColumn("day", epoch_day("unix_time"))
             .withWatermark("event_time", allowance)
             .dropDuplicatesWithinWatermark(["review_id", "day"]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy("day").agg(F.count(F.lit(1)).alias("reviews")), out, batch_id)

    return _start(keyed, handle, checkpoint, available_now)


def read_daily_review_counts(spark: SparkSession, out: str) -> DataFrame:
    return (read_log(spark, out, _DAILY).groupBy("day")
            .agg(F.sum("reviews").cast("bigint").alias("reviews")))


# Yearly top products and words over the current versions, rewritten per batch.
_PRODUCT_COUNTS = T.StructType([T.StructField("year", T.IntegerType()),
                                T.StructField("product_id", T.StringType()),
                                T.StructField("n", T.LongType())])
_WORD_COUNTS = T.StructType([T.StructField("year", T.IntegerType()),
                             T.StructField("product_id", T.StringType()),
                             T.StructField("word", T.StringType()),
                             T.StructField("n", T.LongType())])


def _counts_upto(spark: SparkSession, path: str, schema: T.StructType, keys: list[str],
                 batch_id: int, every: int) -> DataFrame:
    """Totals of an increment log up to ``batch_id``: the last snapshot plus the
    increments after it; every ``every`` batches a new snapshot is written."""
    snapshots = f"{path}/snapshots"
    base_id = (batch_id // every) * every
    log = read_log(spark, f"{path}/increments", schema)
    if base_id > 0 and _has_snapshot(spark, snapshots, base_id - 1):
        start = base_id
        base = spark.read.schema(schema).parquet(batch_path(snapshots, base_id - 1))
        inc = log.where((F.col("batch_id") >= start) & (F.col("batch_id") <= batch_id))
        parts = base.unionByName(inc.drop("batch_id"))
    else:
        parts = log.where(F.col("batch_id") <= batch_id).drop("batch_id")
    totals = parts.groupBy(*keys).agg(F.sum("n").alias("n")).where(F.col("n") != 0)
    if (batch_id + 1) % every == 0:
        write_batch(totals, snapshots, batch_id)
        totals = spark.read.schema(schema).parquet(batch_path(snapshots, batch_id))
    return totals


def _has_snapshot(spark: SparkSession, snapshots: str, batch_id: int) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(batch_path(snapshots, batch_id))
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def start_top_product_words(feed: DataFrame, out: str, checkpoint: str, n_products: int = 10,
                            n_words: int = 5, min_len: int = 4, snapshot_every: int = 20,
                            available_now: bool = True) -> StreamingQuery:
    """Keep the yearly top products and words current, rewriting the result
    after each batch.

    The counted version (year, product, text) of every review is logged; a batch
    gives a retraction and an addition only for reviews whose counted fields
    changed, so only those texts are tokenized. Review and word
    counts are logged as per-batch increments, summed from the last snapshot
    (written every ``snapshot_every`` batches) when the result is rewritten.
    """
    spark = feed.sparkSession
    reviews_path, words_path = f"{out}/review_counts", f"{out}/word_counts"
    texts = feed.select("review_id", "arrived_at", epoch_year("unix_time").alias("year"), "product_id",
                        "text")

    def handle(batch: DataFrame, batch_id: int) -> None:
        changes = _version_changes(batch, f"{out}/versions", batch_id).where(
            F.col("year").isNotNull() & F.col("product_id").isNotNull())
        reviews = changes.groupBy("year", "product_id").agg(F.sum("sign").cast("bigint").alias("n"))
        words = (changes.select("year", "product_id", "sign",
                              F.explode(long_words(tokenize("text"), min_len)).alias("word"))
                 .groupBy("year", "product_id", "word")
                 .agg(F.sum("sign").cast("bigint").alias("n")))
        write_batch(reviews, f"{reviews_path}/increments", batch_id)
        write_batch(words, f"{words_path}/increments", batch_id)
        review_totals = _counts_upto(spark, reviews_path, _PRODUCT_COUNTS,
                                     ["year", "product_id"], batch_id, snapshot_every)
        word_totals = _counts_upto(spark, words_path, _WORD_COUNTS,
                                   ["year", "product_id", "word"], batch_id, snapshot_every)
        top = top_products(review_totals.withColumnRenamed("n", "review_count"), n_products)
        kept = word_totals.join(top.select("year", "product_id"), ["year", "product_id"],
                                "left_semi")
        ranked = top_words(kept.withColumnRenamed("n", "word_count"), n_words)
        result = (top.join(ranked, ["year", "product_id"])
                  .select("year", "product_rank", "product_id", "review_count", "word_rank",
                          "word", "word_count"))
        write_batch(result, f"{out}/results", batch_id)

    return _start(texts, handle, checkpoint, available_now)


_TOP_WORDS = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("product_rank", T.IntegerType()),
    T.StructField("product_id", T.StringType()), T.StructField("review_count", T.LongType()),
    T.StructField("word_rank", T.IntegerType()), T.StructField("word", T.StringType()),
    T.StructField("word_count", T.LongType())])


def read_top_product_words(spark: SparkSession, out: str) -> DataFrame:
    """The result written after the latest batch."""
    log = read_log(spark, f"{out}/results", _TOP_WORDS)
    last = log.agg(F.max("batch_id")).first()[0]
    return log.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


# Quarantine of reviews lacking a time, score or votes.
_QUARANTINE = T.StructType([T.StructField("review_id", T.LongType()),
                            T.StructField("arrived_at", T.TimestampType()),
                            T.StructField("reason", T.StringType())])


def missing_field_reason() -> F.Column:
    return (F.when(F.col("unix_time").isNull(), F.lit("missing_time"))
            .when(F.col("score").isNull(), F.lit("missing_score"))
            .when(F.col("helpful_num").isNull() | F.col("helpful_den").isNull(),
                  F.lit("missing_votes")))


def start_quarantine(feed: DataFrame, out: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Log each batch's newest version per review with its reason (or none)."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        current = latest_versions(batch).select(
            "review_id", "arrived_at", missing_field_reason().alias("reason"))
        write_batch(current, out, batch_id)

    return _start(feed, handle, checkpoint, available_now)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Reviews whose current version lacks a required field."""
    current = latest_per_key(read_log(spark, out, _QUARANTINE), ["review_id"], "arrived_at")
    return current.where(F.col("reason").isNotNull()).select("review_id", "arrived_at", "reason")


# Trending products per arrival hour.
_FIRSTS = T.StructType([T.StructField("review_id", T.LongType()),
                        T.StructField("product_id", T.StringType()),
                        T.StructField("arrived_at", T.TimestampType())])


_HOURS = T.StructType([T.StructField(c, T.TimestampType()) for c in ("hour_start", "first", "last")])


def start_trending_products(feed: DataFrame, out: str, checkpoint: str, n: int = 3,
                            available_now: bool = True) -> StreamingQuery:
    """Log each batch's earliest arrival per review id, and emit the top
    products of every hour the feed has moved past since the previous batch.

    The feed arrives in order, so an hour whose end lies before the latest
    arrival can no longer change; each such hour is written once, to
    ``out/emitted``, by the batch that closes it.
    """
    spark = feed.sparkSession
    firsts_log, hours_log, emitted = f"{out}/firsts", f"{out}/hours", f"{out}/emitted"

    def handle(batch: DataFrame, batch_id: int) -> None:
        firsts = (batch.where(F.col("product_id").isNotNull()).groupBy("review_id")
                  .agg(F.min_by("product_id", "arrived_at").alias("product_id"),
                       F.min("arrived_at").alias("arrived_at")))
        write_batch(firsts, firsts_log, batch_id)
        write_batch(batch.groupBy(hour_start("arrived_at").alias("hour_start")).agg(
            F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last")), hours_log, batch_id)
        log = read_log(spark, firsts_log, _FIRSTS).where(F.col("batch_id") <= batch_id)
        hours = read_log(spark, hours_log, _HOURS).where(F.col("batch_id") <= batch_id)
        bounds = hours.agg(F.max(F.when(F.col("batch_id") < batch_id, F.col("last"))).alias("before"),
                           F.max("last").alias("now")).first()
        if bounds.now is None:
            return
        end = hour_start("arrived_at") + F.expr("INTERVAL 1 HOUR")
        closing = end <= F.lit(bounds.now)
        if bounds.before is not None:
            closing = closing & (end > F.lit(bounds.before))
        earliest = (log.groupBy("review_id")
                    .agg(F.min_by("product_id", "arrived_at").alias("product_id"),
                         F.min("arrived_at").alias("arrived_at")))
        write_batch(trending(earliest.where(closing), n), emitted, batch_id)

    return _start(feed, handle, checkpoint, available_now)


def hour_start(ts: str) -> F.Column:
    """The UTC clock hour holding ``ts``, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / 3600) * 3600)


def trending(firsts: DataFrame, n: int = 3) -> DataFrame:
    """Per arrival hour, the ``n`` products with most first arrivals."""
    counts = (firsts.groupBy(hour_start("arrived_at").alias("hour_start"), "product_id")
              .agg(F.count(F.lit(1)).alias("reviews")))
    ranked = top_n_per_group(counts, ["hour_start"], [F.desc("reviews"), F.asc("product_id")],
                             n, "product_rank")
    return ranked.select("hour_start", F.col("product_rank").cast("int"), "product_id",
                         "reviews")


_TRENDING = T.StructType([T.StructField("hour_start", T.TimestampType()),
                          T.StructField("product_rank", T.IntegerType()),
                          T.StructField("product_id", T.StringType()),
                          T.StructField("reviews", T.LongType())])


def read_trending_products(spark: SparkSession, out: str, n: int = 3) -> DataFrame:
    """Every hour with arrivals so far, the still-open last hour included."""
    log = read_log(spark, f"{out}/firsts", _FIRSTS)
    firsts = (log.groupBy("review_id")
              .agg(F.min_by("product_id", "arrived_at").alias("product_id"),
                   F.min("arrived_at").alias("arrived_at")))
    return trending(firsts, n)


def read_trending_closed(spark: SparkSession, out: str, n: int = 3) -> DataFrame:
    """Every hour's top products with ``closed_at``, the arrival that moved the feed past
    the hour; it is null while the hour is open. There is one row per hour to look through."""
    hours = read_log(spark, f"{out}/hours", _HOURS).groupBy("hour_start").agg(F.min("first").alias("first"))
    closed = hours.select("hour_start", F.lead("first").over(Window.orderBy("hour_start")).alias("closed_at"))
    return read_trending_products(spark, out, n).join(closed, "hour_start", "left")


def read_trending_emitted(spark: SparkSession, out: str) -> DataFrame:
    """The closed hours, as the stream emitted them."""
    return read_log(spark, f"{out}/emitted", _TRENDING).drop("batch_id")


# Reference SQL (DuckDB dialect, tables as views): what each job's table holds
# once the whole feed has been processed, stated over the feed as a table.
_SQL_LATEST = """
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY arrived_at DESC) AS rn
    FROM review_stream) WHERE rn = 1
"""
_SQL_YEAR = ("CAST(year(DATE '1970-01-01' + CAST(floor(unix_time / 86400.0) AS INTEGER))"
             " AS INTEGER)")

STREAM_INGEST_REVIEWS_SQL = """
SELECT review_id, product_id, user_id, profile_name, helpful_num, helpful_den, score,
       unix_time, summary, text, min(arrived_at) AS arrived_at
FROM review_stream GROUP BY ALL
"""

STREAM_LATEST_REVIEWS_SQL = _SQL_LATEST

STREAM_PRODUCT_YEAR_COUNTS_SQL = f"""
SELECT {_SQL_YEAR} AS year, product_id, count(DISTINCT review_id) AS reviews
FROM review_stream WHERE unix_time IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
"""

STREAM_USER_APPRECIATION_SQL = f"""
SELECT row_number() OVER (ORDER BY round(appreciation, 9) DESC, user_id) AS position,
       user_id, appreciation
FROM (SELECT user_id, avg(CAST(helpful_num AS DOUBLE) / helpful_den) AS appreciation
      FROM ({_SQL_LATEST})
      WHERE user_id IS NOT NULL AND helpful_num IS NOT NULL AND helpful_den IS NOT NULL
        AND helpful_num >= 0 AND helpful_den > 0 AND helpful_num <= helpful_den
      GROUP BY user_id)
"""

STREAM_QUARANTINE_SQL = f"""
SELECT review_id, arrived_at, reason FROM (
  SELECT review_id, arrived_at,
    CASE WHEN unix_time IS NULL THEN 'missing_time'
         WHEN score IS NULL THEN 'missing_score'
         WHEN helpful_num IS NULL OR helpful_den IS NULL THEN 'missing_votes' END AS reason
  FROM ({_SQL_LATEST}))
WHERE reason IS NOT NULL
"""

STREAM_TRENDING_PRODUCTS_SQL = """
WITH firsts AS (
  SELECT review_id, arg_min(product_id, arrived_at) AS product_id,
         min(arrived_at) AS arrived_at
  FROM review_stream WHERE product_id IS NOT NULL GROUP BY review_id
), counts AS (
  SELECT to_timestamp(floor(epoch(arrived_at) / 3600) * 3600) AS hour_start, product_id,
         count(*) AS reviews
  FROM firsts GROUP BY ALL
)
SELECT hour_start, CAST(product_rank AS INTEGER) AS product_rank, product_id, reviews FROM (
  SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY reviews DESC, product_id)
    AS product_rank FROM counts) WHERE product_rank <= 3
"""

STREAM_TRENDING_PRODUCTS_CLOSED_SQL = f"""
SELECT t.*, (SELECT min(arrived_at) FROM review_stream
             WHERE epoch(arrived_at) >= epoch(hour_start) + 3600) AS closed_at
FROM ({STREAM_TRENDING_PRODUCTS_SQL}) t
"""

STREAM_TOP_PRODUCT_WORDS_SQL = top_product_words_sql(source=f"({_SQL_LATEST})")
