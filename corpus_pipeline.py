"""From raw documents to a training corpus, stage by stage.

``STAGES`` lists the stages in order. Each takes (spark, docs, folder), where
``docs`` is what the stage before it kept and ``folder`` holds the other tables,
and returns the documents it keeps. ``run`` applies them all.

Null and empty texts fail the quality rules. Rows without an id pass the later stages by
their text and source alone; line dedup leaves them unchanged. Empty tables stay empty, and
columns that a stage doesn't need travel along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebud.llm import decontamination, line_dedup, mixing, ngram_join, quality_rules
from tastebud.llm.filters import split_by_filter
from tastebud.llm.tables import keep, read_table, release
from tastebud.session import run_folder


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return quality_rules.accepted(docs)


def repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that a later document also holds."""
    return line_dedup.apply_bitmaps(docs, line_dedup.line_bitmaps(docs)).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate class: the one with the smallest id.

    Rows without an id stay as they are. Of rows that are equal in all columns one stays.
    Texts are shuffled only where the id occurs twice or may be that of a later copy.
    """
    classes = keep(ngram_join.near_duplicates(docs).select("doc_id", "component_id"))
    release(classes)
    twice = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    later = classes.where("doc_id <> component_id")
    unsure, single = split_by_filter(docs, "doc_id", later.select("doc_id").union(
        twice.select(F.col("doc_id").cast("long"))))
    first = unsure.join(classes.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
    once = first.withColumn("__row", F.xxhash64(*docs.columns)).dropDuplicates(["doc_id", "__row"])
    return once.select(*docs.columns).union(single)


def benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark text."""
    found = decontamination.benchmark_overlaps(docs, read_table(spark, folder, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti")


def mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents mixed to target weights, once per epoch that takes them."""
    return mixing.mix(mixing.with_domain(docs)).drop("domain")


STAGES = [
    ("quality rules", quality),
    ("line dedup", repeated_lines),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_texts),
    ("source mixing", mixture),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training corpus made from the documents in ``folder``.

    Every stage's result is written to the cluster's shared folder and read again.
    """
    root = run_folder(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{root}/{i}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
