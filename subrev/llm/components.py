"""Connected components of a link table.

Up to ``ONE_TASK_LINKS`` links are solved in the memory of one task. More are
solved by repeated joins: every node hands its larger neighbours to the smallest
one it knows, then its smaller ones, until nothing changes; the number of passes
grows with the logarithm of the longest chain, and each is written to the
checkpoint folder. Both ways give the same result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subrev.session import work_dir

ONE_TASK_LINKS = 2_000_000  # 32 MB


def _moved(links: DataFrame, larger: bool) -> DataFrame:
    """``links`` has ``a > b``; each node hands its neighbours its smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    near = both.join(least, "a")
    if larger:
        return near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b").distinct()
    return near.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
        least.select("a", F.col("least").alias("b"))).where("a > b").distinct()


def _solved(batches):
    """Every node takes the smallest label across its links until none changes."""
    parts = [batch.to_numpy() for batch in batches if len(batch)]
    if not parts:
        return
    nodes, ends = np.unique(np.concatenate(parts), return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    label = np.arange(len(nodes))
    while len(a):
        np.minimum.at(label, label[a], label[b])
        np.minimum.at(label, label[b], label[a])
        while (label[label] != label).any():
            label = label[label]
        open_ = label[a] != label[b]
        a, b = a[open_], b[open_]
    for low in range(0, len(nodes), 100_000):
        part = slice(low, low + 100_000)
        yield pd.DataFrame({"node": nodes[part], "component": nodes[label[part]]})


def connected_components(links: DataFrame, one_task_links: int = ONE_TASK_LINKS) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes of ``links`` (a, b).

    Nodes without a link to another node are left out. Direction, repeated links
    and links of a node to itself make no difference; NULLs are ignored.
    """
    spark = links.sparkSession
    folder = work_dir(spark, "components")
    step, before = 0, None
    now = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        now.write.parquet(f"{folder}/{step}")
        now = spark.read.schema("a bigint, b bigint").parquet(f"{folder}/{step}")
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state[0] <= one_task_links:
            return now.coalesce(1).mapInPandas(_solved, "node bigint, component bigint")
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before, step = state, step + 1
        now = _moved(_moved(now, True), False)
