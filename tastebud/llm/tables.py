"""Reading corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebud.session import run_folder, work_root

# Code points that separate words and are stripped from line ends.
SPACE = " \t\n\x0b\f\r"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` inside ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def keep(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    The rows go to the shared folder in ``spark.checkpoint.dir``, so a lost
    executor costs nothing; Spark removes them once nothing refers to them.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder of ``job`` on the shared storage, and read from there.

    Parquet packs long tables far tighter than a checkpoint does.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def release(df: DataFrame) -> None:
    """Have Spark delete shuffle and checkpoint files that nothing refers to any more.

    It does so only when the driver collects garbage, which can take half an hour. A job
    in rounds calls this after each, so that its rounds don't add up on disk.
    """
    gc.collect()
    df.sparkSession.sparkContext._jvm.System.gc()


def fold(id_column: str, folds: int):
    """The fold of a row: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds
