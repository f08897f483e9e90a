"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarcast.plans.run import Run


def connected_components(edges: DataFrame, run: Run) -> DataFrame:
    """The smallest node reachable from each node: columns ``node`` and ``root``.

    ``edges`` has the long columns ``a`` and ``b``; only nodes of an edge
    between different nodes are returned. Alternating star contraction: every
    node's larger neighbours are moved to its smallest neighbour, then every
    node's smaller neighbours to the smallest of them, until each component is
    one star. The number of passes grows with the logarithm of the largest
    component, each pass is a grouped minimum and a join, and each is written
    to the run's folder, from which a lost task restarts.
    """
    down = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current = run.save(down, "edges-0")
    before, step = None, 0
    while True:
        state = tuple(current.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).collect()[0])
        if state == before or state[0] == 0:
            break
        before, step = state, step + 1
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (
            large.join(low, "a")
            .select(F.explode(F.array(F.struct("a", "least"), F.struct(F.col("b").alias("a"), "least"))).alias("e"))
            .select(F.col("e.a").alias("a"), F.col("e.least").alias("b"))
            .filter("a <> b")
            .distinct()
        )
        current = run.save(small, f"edges-{step}")
    roots = current.select(F.col("b").alias("node")).distinct().withColumn("root", F.col("node"))
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
