"""Yearly top products and their most frequent words.

For each calendar year, rank products by how many reviews they received and
keep the top ``n_products``; for each kept product, count the words of at
least ``min_len`` characters in that year's review texts and keep the top
``n_words``. Ties break by product id, then by word, so results are
deterministic.

Plan shape: one aggregation of (year, product) counts, a per-year top-k
(``WindowGroupLimit``), then tokenizing only the kept products' texts (a left
semi join against at most ``n_products`` rows per year), an aggregation of
(year, product, word) counts with map-side partial aggregation, and a per
product top-k. The hot product's texts are tokenized in parallel across all
scan tasks and pre-aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastebud.functions.calendar import epoch_year
from tastebud.functions.text import long_words, spaced_text, stripped_text, tokenize
from tastebud.operators.ranking import top_n_per_group, with_position

KEYS = ["year", "product_id"]


def dated_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with a usable time and product, tagged with their UTC year."""
    return (reviews.where(epoch_year("unix_time").isNotNull() & F.col("product_id").isNotNull())
                   .withColumn("year", epoch_year("unix_time")))


def product_year_review_counts(reviews: DataFrame) -> DataFrame:
    """Rows per (year, product): repeats and empty texts count."""
    return (dated_reviews(reviews).groupBy(*KEYS)
            .agg(F.count(F.lit(1)).alias("review_count")))


def top_products(counts: DataFrame, n_products: int = 10) -> DataFrame:
    """The ``n_products`` most-reviewed products of each year, ranked 1..n."""
    ranked = top_n_per_group(counts, ["year"],
                             [F.desc("review_count"), F.asc("product_id")],
                             n_products, "product_rank")
    return ranked.select("year", F.col("product_rank").cast("int"), "product_id",
                         "review_count")


def top_products_per_year(reviews: DataFrame, n_products: int = 10) -> DataFrame:
    """The yearly top products with their review counts."""
    return top_products(product_year_review_counts(reviews), n_products)


def reviews_of_top_products(reviews: DataFrame, n_products: int = 10,
                            dated: DataFrame | None = None) -> DataFrame:
    """The reviews of each year's top products: the only text the ranking needs."""
    dated = dated if dated is not None else dated_reviews(reviews)
    top = top_products(dated.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("review_count")),
                       n_products)
    return dated.join(top.select(*KEYS), KEYS, "left_semi")


def top_product_reviews(reviews: DataFrame, n_products: int = 10) -> DataFrame:
    """review_id, year, product_id and text of the top products' reviews."""
    return reviews_of_top_products(reviews, n_products).select(
        "review_id", "year", "product_id", "text")


def count_words(dated: DataFrame, tokenizer: str = "spaced", min_len: int = 4,
                tasks: int | None = None) -> DataFrame:
    """Occurrences of each long word per (year, product), counted in ``tasks`` tasks if given."""
    words = dated.select(*KEYS, F.explode(long_words(tokenize("text", tokenizer), min_len))
                         .alias("word"))
    if tasks:
        words = words.repartition(tasks, *KEYS, "word")
    return words.groupBy(*KEYS, "word").agg(F.count(F.lit(1)).alias("word_count"))


def top_words(word_counts: DataFrame, n_words: int = 5) -> DataFrame:
    """The ``n_words`` most frequent words of each (year, product), ranked 1..n."""
    ranked = top_n_per_group(word_counts, KEYS, [F.desc("word_count"), F.asc("word")],
                             n_words, "word_rank")
    return ranked.select(*KEYS, F.col("word_rank").cast("int"), "word", "word_count")


def product_year_word_counts(reviews: DataFrame, tokenizer: str = "spaced",
                             min_len: int = 4, reviews_per_task: int = 1 << 15) -> DataFrame:
    """Word counts for every product and year.

    Nearly every review brings new (year, product, word) keys, so counting before the
    shuffle saves little and holds a whole input split's keys in memory. Words are dealt
    out first instead, to more tasks when there are more reviews.
    """
    tasks = -(-reviews.count() // reviews_per_task)
    return count_words(dated_reviews(reviews), tokenizer, min_len, tasks)


def top_words_per_product_year(reviews: DataFrame, n_words: int = 5,
                               min_len: int = 4) -> DataFrame:
    """The top words of every product in every year, not only the top products."""
    return top_words(product_year_word_counts(reviews, "spaced", min_len), n_words)


def top_product_words(reviews: DataFrame, n_products: int = 10, n_words: int = 5,
                      min_len: int = 4, tokenizer: str = "spaced",
                      require_tokens: bool = False) -> DataFrame:
    """The yearly top products, each with its top words: one row per kept word.

    ``tokenizer`` picks the text cleaning (see :mod:`tastebud.functions.text`).
    With ``require_tokens`` a review whose text yields no token at all is
    dropped before anything is counted, as line-oriented pipelines do.
    A kept product without long words keeps its rank and gives no row.
    """
    dated = dated_reviews(reviews)
    if require_tokens:
        dated = dated.where(F.size(tokenize("text", tokenizer)) > 0)
    counts = dated.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("review_count"))
    top = top_products(counts, n_products)
    kept_text = dated.join(top.select(*KEYS), KEYS, "left_semi")
    words = top_words(count_words(kept_text, tokenizer, min_len), n_words)
    return (top.join(words, KEYS)
               .select("year", "product_rank", "product_id", "review_count",
                       "word_rank", "word", "word_count"))


def top_product_words_nested(reviews: DataFrame, n_products: int = 10, n_words: int = 5,
                             min_len: int = 4, tokenizer: str = "spaced") -> DataFrame:
    """As :func:`top_product_words`, one row per kept product with its word list."""
    flat = top_product_words(reviews, n_products, n_words, min_len, tokenizer)
    ranked = F.array_sort(F.collect_list(F.struct("word_rank", "word", "word_count")))
    return (flat.groupBy("year", "product_rank", "product_id", "review_count")
                .agg(ranked.alias("ranked"))
                .select("year", "product_rank", "product_id", "review_count",
                        F.transform("ranked", lambda s: F.struct(
                            s["word"].alias("word"), s["word_count"].alias("word_count")))
                        .alias("top_words")))


def top_products_preview(reviews: DataFrame, n_rows: int = 10) -> DataFrame:
    """The first rows of the top products and words result, in display order."""
    return (top_product_words(reviews)
            .orderBy("year", "product_rank", "word_rank").limit(n_rows))


def reviews_with_product_count(reviews: DataFrame) -> DataFrame:
    """Each dated review with the number of reviews its product got that year.

    The count comes from an aggregation joined back on (year, product) rather
    than a window, so the hot product's rows are never gathered in one task;
    adaptive execution splits the skewed join partition.
    """
    dated = dated_reviews(reviews).select("review_id", *KEYS)
    counts = dated.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("product_year_count"))
    return dated.join(counts, KEYS).select("review_id", "year", "product_id",
                                           "product_year_count")


def product_year_text(reviews: DataFrame) -> DataFrame:
    """All texts of each (year, product) joined by spaces, ordered by review id.

    This is the document form line-oriented word counters consume. A very
    popular product yields one very large value, so the jobs above never use
    it; it exists for exports to such tools.
    """
    dated = dated_reviews(reviews)
    ordered = F.array_sort(F.collect_list(
        F.when(F.col("text").isNotNull(), F.struct("review_id", "text"))))
    return (dated.groupBy(*KEYS)
                 .agg(F.count(F.lit(1)).alias("n_reviews"), ordered.alias("docs"))
                 .select(*KEYS, "n_reviews",
                         F.array_join(F.transform("docs", lambda d: d["text"]), " ")
                         .alias("all_text")))


def review_tokens(reviews: DataFrame, tokenizer: str = "spaced") -> DataFrame:
    """One row per token occurrence, with its 0-based position in the text."""
    return (dated_reviews(reviews)
            .select("review_id", "year", "product_id",
                    F.posexplode(tokenize("text", tokenizer)).alias("position", "token"))
            .select("review_id", "year", "product_id",
                    F.col("position").cast("int"), "token"))


def reviews_per_year(reviews: DataFrame) -> DataFrame:
    """Rows, distinct products and distinct reviewers per year."""
    return (reviews.where(epoch_year("unix_time").isNotNull())
            .withColumn("year", epoch_year("unix_time"))
            .groupBy("year")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count_distinct("product_id").alias("products"),
                 F.count_distinct("user_id").alias("users")))


def score_distribution_per_year(reviews: DataFrame) -> DataFrame:
    """Reviews per (year, score), scores outside 1..5 included."""
    return (reviews.where(epoch_year("unix_time").isNotNull() & F.col("score").isNotNull())
            .withColumn("year", epoch_year("unix_time"))
            .groupBy("year", "score").agg(F.count(F.lit(1)).alias("reviews")))



def top_reviewers_per_year(reviews: DataFrame, n_users: int = 10) -> DataFrame:
    """The ``n_users`` users who wrote the most reviews each year, ranked 1..n
    (ties by user id); repeats count."""
    counts = (reviews.where(epoch_year("unix_time").isNotNull() & F.col("user_id").isNotNull())
              .groupBy(epoch_year("unix_time").alias("year"), "user_id")
              .agg(F.count(F.lit(1)).alias("reviews")))
    ranked = top_n_per_group(counts, ["year"], [F.desc("reviews"), F.asc("user_id")],
                             n_users, "reviewer_rank")
    return ranked.select("year", F.col("reviewer_rank").cast("int"), "user_id", "reviews")


def product_score_summary(reviews: DataFrame, min_score: int = 4) -> DataFrame:
    """Per (year, product): reviews, reviews with a score, their mean score and
    how many liked the product (score of ``min_score`` or more)."""
    return (dated_reviews(reviews).groupBy(*KEYS)
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count("score").alias("scored"),
                 F.avg("score").alias("mean_score"),
                 F.count_if(F.col("score") >= min_score).alias("liked")))

def liked_review_words(reviews: DataFrame, min_score: int = 4, min_len: int = 4) -> DataFrame:
    """Words ranked by how much more often liked reviews hold them than the others do.

    A review counts once for each different word of ``min_len`` characters or more. Reviews
    without a score or text are left out.
    """
    rated = reviews.where("score is not null and text is not null").select(
        (F.col("score") >= min_score).alias("liked"), "text")
    totals = rated.agg(F.count_if("liked"), F.count_if(~F.col("liked"))).first()
    words = rated.select("liked", F.explode(F.array_distinct(long_words(tokenize("text"), min_len))).alias("word"))
    counts = words.groupBy("word").agg(F.count_if("liked").alias("liked_reviews"),
                                       F.count_if(~F.col("liked")).alias("other_reviews"))
    shares = counts.withColumns({f"{kind}_share": F.col(f"{kind}_reviews") / F.lit(float(max(total, 1)))
                                 for kind, total in zip(("liked", "other"), totals)})
    lead = F.round(F.col("liked_share") - F.col("other_share"), 9)
    return with_position(shares, [lead.desc(), F.asc("word")])


# Reference SQL (DuckDB dialect, tables as views) stating what the jobs above
# return; the test suite runs it beside the Spark jobs. DuckDB's lower() maps
# only single characters, so the full mappings Spark applies (dotted capital I
# to "i" plus a combining dot, a word-final sigma to "ς") are spelled out.
_SQL_YEAR = ("CAST(year(DATE '1970-01-01' + CAST(floor(unix_time / 86400.0) AS INTEGER))"
             " AS INTEGER)")
_SQL_TAG = r"'<[^>\n]*>'"
_SQL_PUNCT = r"'[!-/:-@\[-`{-~]'"
_SQL_SPACE = r"'[\t-\r\x1c-\x1f\x85\p{Z}]+'"


def _sql_lower(x: str) -> str:
    return (r"lower(regexp_replace(replace(" + x + r", 'İ', 'i' || chr(775)),"
            r" '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))")


def _sql_tokens(tokenizer: str) -> str:
    if tokenizer == "spaced":
        cleaned = _sql_lower(f"regexp_replace(regexp_replace(text, {_SQL_TAG}, '', 'g'),"
                             f" {_SQL_PUNCT}, ' ', 'g')")
        split = f"string_split_regex({cleaned}, {_SQL_SPACE})"
    elif tokenizer == "stripped":
        cleaned = _sql_lower(f"regexp_replace(regexp_replace(text, {_SQL_TAG}, '', 'g'),"
                             f" {_SQL_PUNCT}, '', 'g')")
        split = f"string_split({cleaned}, ' ')"
    else:
        split = f"string_split({_sql_lower('text')}, ' ')"
    return f"list_filter({split}, lambda x: x <> '')"


def top_product_words_sql(tokenizer: str = "spaced", require_tokens: bool = False,
                          source: str = "food_reviews") -> str:
    """The yearly top products and words as DuckDB SQL over table ``source``."""
    keep = f" AND len({_sql_tokens(tokenizer)}) > 0" if require_tokens else ""
    return f"""
WITH dated AS (
  SELECT {_SQL_YEAR} AS year, product_id, text FROM {source}
  WHERE unix_time IS NOT NULL AND product_id IS NOT NULL{keep}
), counts AS (
  SELECT year, product_id, count(*) AS review_count FROM dated GROUP BY year, product_id
), top AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY review_count DESC, product_id)
      AS product_rank FROM counts) WHERE product_rank <= 10
), words AS (
  SELECT year, product_id, unnest({_sql_tokens(tokenizer)}) AS word FROM dated
  WHERE (year, product_id) IN (SELECT (year, product_id) FROM top)
), word_counts AS (
  SELECT year, product_id, word, count(*) AS word_count FROM words
  WHERE length(word) >= 4 GROUP BY year, product_id, word
), ranked AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY year, product_id
                                 ORDER BY word_count DESC, word) AS word_rank
    FROM word_counts) WHERE word_rank <= 5
)
SELECT t.year, CAST(t.product_rank AS INTEGER) AS product_rank, t.product_id, t.review_count,
       CAST(r.word_rank AS INTEGER) AS word_rank, r.word, r.word_count
FROM top t JOIN ranked r ON t.year = r.year AND t.product_id = r.product_id
"""


TOP_PRODUCT_WORDS_SQL = top_product_words_sql("spaced")
TOP_PRODUCT_WORDS_STRIPPED_SQL = top_product_words_sql("stripped")
TOP_PRODUCT_WORDS_RAW_SQL = top_product_words_sql("raw")
TOP_PRODUCT_WORDS_NONEMPTY_SQL = top_product_words_sql("spaced", require_tokens=True)

PRODUCT_YEAR_REVIEW_COUNTS_SQL = f"""
SELECT {_SQL_YEAR} AS year, product_id, count(*) AS review_count FROM food_reviews
WHERE unix_time IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
"""

TOP_PRODUCTS_PER_YEAR_SQL = f"""
SELECT year, CAST(product_rank AS INTEGER) AS product_rank, product_id, review_count FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY review_count DESC, product_id)
    AS product_rank
  FROM ({PRODUCT_YEAR_REVIEW_COUNTS_SQL})) WHERE product_rank <= 10
"""

PRODUCT_YEAR_WORD_COUNTS_SQL = f"""
SELECT year, product_id, word, count(*) AS word_count FROM (
  SELECT {_SQL_YEAR} AS year, product_id, unnest({_sql_tokens("spaced")}) AS word
  FROM food_reviews WHERE unix_time IS NOT NULL AND product_id IS NOT NULL)
WHERE length(word) >= 4 GROUP BY ALL
"""

TOP_WORDS_PER_PRODUCT_YEAR_SQL = f"""
SELECT year, product_id, CAST(word_rank AS INTEGER) AS word_rank, word, word_count FROM (
  SELECT *, row_number() OVER (PARTITION BY year, product_id ORDER BY word_count DESC, word)
    AS word_rank
  FROM ({PRODUCT_YEAR_WORD_COUNTS_SQL})) WHERE word_rank <= 5
"""

REVIEW_TOKENS_SQL = f"""
SELECT review_id, year, product_id, CAST(pos - 1 AS INTEGER) AS position, token FROM (
  SELECT review_id, {_SQL_YEAR} AS year, product_id,
         unnest({_sql_tokens("spaced")}) AS token,
         unnest(generate_series(1, len({_sql_tokens("spaced")}))) AS pos
  FROM food_reviews WHERE unix_time IS NOT NULL AND product_id IS NOT NULL)
"""

REVIEWS_WITH_PRODUCT_COUNT_SQL = f"""
SELECT review_id, year, product_id,
       count(*) OVER (PARTITION BY year, product_id) AS product_year_count
FROM (SELECT review_id, {_SQL_YEAR} AS year, product_id FROM food_reviews
      WHERE unix_time IS NOT NULL AND product_id IS NOT NULL)
"""

TOP_PRODUCT_REVIEWS_SQL = f"""
SELECT review_id, year, product_id, text FROM (
  SELECT review_id, {_SQL_YEAR} AS year, product_id, text FROM food_reviews
  WHERE unix_time IS NOT NULL AND product_id IS NOT NULL)
WHERE (year, product_id) IN (SELECT (year, product_id) FROM ({TOP_PRODUCTS_PER_YEAR_SQL}))
"""

PRODUCT_YEAR_TEXT_SQL = f"""
SELECT year, product_id, count(*) AS n_reviews,
       coalesce(string_agg(text, ' ' ORDER BY review_id, text), '') AS all_text
FROM (SELECT {_SQL_YEAR} AS year, product_id, review_id, text FROM food_reviews
      WHERE unix_time IS NOT NULL AND product_id IS NOT NULL)
GROUP BY ALL
"""

REVIEWS_PER_YEAR_SQL = f"""
SELECT {_SQL_YEAR} AS year, count(*) AS reviews, count(DISTINCT product_id) AS products,
       count(DISTINCT user_id) AS users
FROM food_reviews WHERE unix_time IS NOT NULL GROUP BY ALL
"""

SCORE_DISTRIBUTION_PER_YEAR_SQL = f"""
SELECT {_SQL_YEAR} AS year, score, count(*) AS reviews FROM food_reviews
WHERE unix_time IS NOT NULL AND score IS NOT NULL GROUP BY ALL
"""

TOP_PRODUCTS_PREVIEW_SQL = f"""
SELECT * FROM ({TOP_PRODUCT_WORDS_SQL}) ORDER BY year, product_rank, word_rank LIMIT 10
"""

REVIEW_TEXT_CLEANED_SQL = f"""
SELECT review_id, product_id,
  trim(regexp_replace({_sql_lower(f"regexp_replace(regexp_replace(text, {_SQL_TAG}, '', 'g'), {_SQL_PUNCT}, ' ', 'g')")},
       {_SQL_SPACE}, ' ', 'g'), ' ') AS text_spaced,
  {_sql_lower(f"regexp_replace(regexp_replace(text, {_SQL_TAG}, '', 'g'), {_SQL_PUNCT}, '', 'g')")}
    AS text_stripped
FROM food_reviews
"""


def review_text_cleaned(reviews: DataFrame) -> DataFrame:
    """Each review's text in the spaced and the stripped cleaned forms."""
    return reviews.select("review_id", "product_id",
                          spaced_text("text").alias("text_spaced"),
                          stripped_text("text").alias("text_stripped"))

TOP_REVIEWERS_PER_YEAR_SQL = f"""
SELECT year, CAST(reviewer_rank AS INTEGER) AS reviewer_rank, user_id, reviews FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY reviews DESC, user_id)
    AS reviewer_rank
  FROM (SELECT {_SQL_YEAR} AS year, user_id, count(*) AS reviews FROM food_reviews
        WHERE unix_time IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL))
WHERE reviewer_rank <= 10
"""

PRODUCT_SCORE_SUMMARY_SQL = f"""
SELECT {_SQL_YEAR} AS year, product_id, count(*) AS reviews, count(score) AS scored,
       avg(score) AS mean_score, count(*) FILTER (WHERE score >= 4) AS liked
FROM food_reviews WHERE unix_time IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
"""

LIKED_REVIEW_WORDS_SQL = f"""
WITH rated AS (
  SELECT score >= 4 AS liked, list_distinct({_sql_tokens("spaced")}) AS words
  FROM food_reviews WHERE score IS NOT NULL AND text IS NOT NULL
), totals AS (
  SELECT greatest(count(*) FILTER (WHERE liked), 1) AS n_liked,
         greatest(count(*) FILTER (WHERE NOT liked), 1) AS n_other FROM rated
), counts AS (
  SELECT word, count(*) FILTER (WHERE liked) AS liked_reviews,
         count(*) FILTER (WHERE NOT liked) AS other_reviews
  FROM (SELECT liked, unnest(words) AS word FROM rated) WHERE length(word) >= 4 GROUP BY word
), shares AS (
  SELECT word, liked_reviews, other_reviews, liked_reviews / n_liked AS liked_share,
         other_reviews / n_other AS other_share FROM counts, totals
)
SELECT row_number() OVER (ORDER BY round(liked_share - other_share, 9) DESC, word) AS position, *
FROM shares
"""
