"""Connected components of a link table, by alternating star contractions.

Each round ties every node to the smallest node it can see, first among its
larger neighbours, then among its smaller ones. The links become one star per
component after a few rounds. All steps are aggregates and equi-joins, so a
component may hold any share of the nodes. Each round is written to the shared
folder, which keeps plans short and survives lost executors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.sinks.workspace import materialize


def connected_components(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every linked node.

    ``links`` has two columns of integers, in either direction, repeats allowed.
    Nodes without a link to another node do not appear.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    stars = materialize(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct(), "links"
    )
    of_node = Window.partitionBy("node")
    for _ in range(max_rounds):
        both = stars.union(stars.select("to", "node")).withColumn("least", F.least("node", F.min("to").over(of_node)))
        large = both.where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        # Dealt by node, so that neither removing repeats nor the next minimum moves rows again.
        large = large.repartition("node").distinct().withColumn("least", F.min("to").over(of_node))
        ties = F.array(F.struct("node", F.col("least").alias("to")), F.struct(F.col("to").alias("node"), F.col("least").alias("to")))
        small = large.select(F.inline(ties)).where("node != to")
        stars = materialize(small.repartition("node").distinct(), "links")
        # Done when no centre is tied to another node and no node has two centres.
        ends = stars.select("node", F.lit(1).alias("ties"), F.lit(0).alias("centre")).union(stars.select("to", F.lit(0), F.lit(1)))
        ends = ends.groupBy("node").agg(F.sum("ties").alias("ties"), F.max("centre").alias("centre"))
        if ends.where("ties > 1 or ties = 1 and centre = 1").isEmpty():
            centres = stars.select(F.col("to").alias("node")).distinct()
            return stars.withColumnRenamed("to", "component").union(centres.select("node", F.col("node").alias("component")))
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 linked by the pairs ``a, b``: the smallest node of
    each one's component."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        np.minimum.at(after, label[a], low)
        np.minimum.at(after, label[b], low)
        after = after[after]
        if np.array_equal(after, label):
            return label
        label = after
