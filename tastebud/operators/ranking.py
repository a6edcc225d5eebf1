"""Per-group top-k and global positions.

``top_n_per_group`` filters on ``row_number`` directly, which Spark plans as a
``WindowGroupLimit``: each map task keeps only its local top ``n`` per group
before the shuffle, so a group holding a third of all rows still sends at most
``n`` rows per task.

``with_position`` numbers rows 1..N in a global order without pulling them into
one task: a range-partitioned sort, per-partition row counts, and a running
offset over the (few) partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_ID = "__row_id"
_PART = "__part"
# monotonically_increasing_id puts the partition index above bit 33.
_PART_SHIFT = 33


def top_n_per_group(df: DataFrame, group_cols: Sequence[str],
                    order_cols: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order_cols`` order.

    Ties are broken only by ``order_cols``; they never extend the list. The
    rank (1..n) is kept as ``rank_col``.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= n))


def with_position(df: DataFrame, order_cols: Sequence[Column],
                  name: str = "position") -> DataFrame:
    """Add ``name``: the row's 1-based place in ``order_cols`` order.

    ``order_cols`` must order rows totally (end with a unique key), so the
    numbering does not depend on partitioning. The sorted, tagged rows are
    checkpointed to the shared folder so that the row counts and the rows come
    from the same materialized partitions, even if executors are lost.
    """
    from tastebud.session import work_root

    work_root(df.sparkSession)
    tagged = (df.orderBy(*order_cols)
                .withColumn(_ROW_ID, F.monotonically_increasing_id())
                .checkpoint(eager=True))
    part = F.shiftright(F.col(_ROW_ID), _PART_SHIFT)
    # One row per partition of the sorted data: a bounded, broadcastable table.
    sizes = tagged.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("__n"))
    running = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        _PART, F.coalesce(F.sum("__n").over(running), F.lit(0)).alias("__offset"))
    in_part = F.col(_ROW_ID) - F.shiftleft(F.col(_PART), _PART_SHIFT)
    columns = [c for c in df.columns]
    return (tagged.join(F.broadcast(offsets), part == F.col(_PART))
                  .select((F.col("__offset") + in_part + 1).alias(name), *columns))


def shuffle_rows(df: DataFrame, seed: int, key_cols: Sequence[str]) -> DataFrame:
    """Rows in a seeded random order that does not depend on partitioning:
    sorted by a hash of the seed and each row's key columns."""
    return df.orderBy(F.xxhash64(F.lit(seed), *key_cols), *key_cols)
