"""Readers for the review tables.

Readers only declare columns and types; Spark prunes unread columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebud.schema import FEED_SCHEMA, LINES_SCHEMA, REVIEW_SCHEMA


def _typed(df: DataFrame, schema) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """The review export (Parquet) with the ten declared columns."""
    return _typed(spark.read.parquet(path), REVIEW_SCHEMA)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The live review feed as a bounded table (ten columns plus ``arrived_at``)."""
    return _typed(spark.read.parquet(path), FEED_SCHEMA)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Delivered CSV files as a table of physical lines."""
    return _typed(spark.read.parquet(path), LINES_SCHEMA)


def table_path(folder: str, name: str) -> str:
    """The Parquet file or folder of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
