"""Warehouse-style steps: named tables, parameterized statements, exports.

Table and folder names are bound as statement parameters (``IDENTIFIER(:name)``
and ``:path``), so one script serves any dataset chosen at run time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebud.operators.affinity import affine_pairs, group_users, likes, shared_sets
from tastebud.sources.files import load_reviews_table
from tastebud.sources.writers import CSV_OPTIONS, flatten_arrays, write_delimited


def save_table(df: DataFrame, name: str, mode: str = "overwrite", key: str | None = None) -> DataFrame:
    """Store a result as a managed Parquet table and return the table.

    With ``key``, rows are bucketed by it, one bucket for each of the session's shuffle
    partitions. Joining or grouping the table by its key then needs no shuffle.
    """
    writer = df.write
    if key:
        buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        writer = df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    writer.mode(mode).format("parquet").saveAsTable(name)
    return df.sparkSession.table(name)


def drop_tables(spark: SparkSession, names: Iterable[str]) -> None:
    """Drop a job's tables; files behind external tables stay."""
    for name in names:
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": name})


def export_directory(spark: SparkSession, table: str, path: str, sep: str = ",") -> None:
    """Replace folder ``path`` with the table's rows as delimited text.

    Array columns are joined with commas first, since CSV has no array type.
    """
    flat = flatten_arrays(spark.table(table))
    view = f"__export_{abs(hash((table, path)))}"
    flat.createOrReplaceTempView(view)
    if sep in ("'", "\\"):
        raise ValueError("choose another separator")
    spark.sql("INSERT OVERWRITE DIRECTORY :path USING csv "
              f"OPTIONS (sep '{sep}', quote '\"', escape '\"', "
              "ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false') "
              "SELECT * FROM IDENTIFIER(:view)", args={"path": path, "view": view})
    spark.catalog.dropTempView(view)


def affinity_run(spark: SparkSession, folder: str, prefix: str, output: str, min_score: int = 4,
                 drop: bool = False) -> DataFrame:
    """The affinity job as a warehouse runs it: from a folder of CSV files to an export.

    Stores the tables ``<prefix>_reviews``, ``<prefix>_likes`` and ``<prefix>_pairs`` (users
    who like three or more common products), exports the product triples with their users
    to ``output`` as delimited text, and returns them as read back. All of it replaces
    what an earlier run left; ``drop`` removes the tables at the end.
    """
    names = [f"{prefix}_{kind}" for kind in ("reviews", "likes", "pairs")]
    reviews = load_reviews_table(spark, folder, names[0])
    liked = save_table(likes(reviews, min_score), names[1], key="user_id")
    save_table(affine_pairs(liked), names[2], key="user_a")
    groups = group_users(shared_sets(liked, 3, 3))
    # A list becomes one JSON text, so that ids may hold any character.
    write_delimited(groups.select(F.to_json("users").alias("users"),
                                  *(F.col("products")[i].alias(f"product{i + 1}") for i in range(3))), output)
    if drop:
        drop_tables(spark, names)
    return read_exported_groups(spark, output)


def read_exported_groups(spark: SparkSession, path: str) -> DataFrame:
    """The groups that :func:`affinity_run` exported, their users as an array again."""
    text = spark.read.options(**CSV_OPTIONS, multiLine=True).csv(
        path, schema="users string, product1 string, product2 string, product3 string")
    return text.withColumn("users", F.from_json("users", "array<string>"))
