"""Connected components of an undirected graph given as an edge DataFrame.

Minimum-label propagation with pointer jumping: every node starts labelled by
its own id; each round a node takes the smallest label among itself and its
neighbours, then the label of its label. Labels only decrease and always name
a node of the same component, so at the fixed point every node carries its
component's smallest id. Pointer jumping shortens long chains, so the number of
rounds grows with the logarithm of the diameter in practice rather than with
the diameter.

Each round is two joins and an aggregation. The labels are checkpointed to the
shared folder every round, which cuts the lineage and lets a lost executor
recompute only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastebud.session import work_root


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component): the smallest node id reachable from each node."""
    work_root(edges.sparkSession)
    both = (edges.select(F.col(src).alias("node"), F.col(dst).alias("nbr"))
            .unionByName(edges.select(F.col(dst).alias("node"), F.col(src).alias("nbr")))
            .where(F.col("node") != F.col("nbr"))
            .distinct()
            .checkpoint(eager=True))
    labels = both.select("node").distinct().withColumn("label", F.col("node")).checkpoint(eager=True)
    while True:
        nbr_min = (both.join(labels.select(F.col("node").alias("nbr"), F.col("label").alias("l")), "nbr")
                   .groupBy("node").agg(F.min("l").alias("l")))
        step = (labels.join(nbr_min, "node", "left")
                .select("node", F.least("label", F.coalesce("l", "label")).alias("label")))
        hop = step.select(F.col("node").alias("label"), F.col("label").alias("l2"))
        jumped = (step.join(hop, "label", "left")
                  .select("node", F.least("label", F.coalesce("l2", "label")).alias("label"))
                  .checkpoint(eager=True))
        changed = (jumped.join(labels.select("node", F.col("label").alias("old")), "node")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))
