"""The review record: column names, types and the delivered CSV header."""

from __future__ import annotations

from pyspark.sql import types as T

REVIEW_COLUMNS = [
    "review_id", "product_id", "user_id", "profile_name", "helpful_num",
    "helpful_den", "score", "unix_time", "summary", "text",
]

REVIEW_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("profile_name", T.StringType()),
    T.StructField("helpful_num", T.IntegerType()),
    T.StructField("helpful_den", T.IntegerType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("unix_time", T.LongType()),
    T.StructField("summary", T.StringType()),
    T.StructField("text", T.StringType()),
])

FEED_SCHEMA = T.StructType(
    REVIEW_SCHEMA.fields + [T.StructField("arrived_at", T.TimestampType())])

LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# The header line of every delivered CSV file, field names in column order.
CSV_HEADER = ("Id,ProductId,UserId,ProfileName,HelpfulnessNumerator,"
              "HelpfulnessDenominator,Score,Time,Summary,Text")

# Numeric columns of a delivered record and their Spark types.
NUMERIC_COLUMNS = {
    "review_id": "bigint", "helpful_num": "int", "helpful_den": "int",
    "score": "int", "unix_time": "bigint",
}
