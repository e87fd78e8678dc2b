"""Connected components of a graph given as an edge table.

The classic alternation of "large star" and "small star" steps: each step
reconnects a node's neighbours to the smallest one, until every component is a
star around its smallest node. The number of steps grows with the logarithm of
the longest path, every step is an aggregation and a join on the node, and the
edge table never grows. A node with very many edges is split by adaptive
execution, because the edges meet their minimum in an ordinary join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.union(pairs.select("low", "high")).toDF("node", "other")
    lowest = both.groupBy("node").agg(F.min("other").alias("lowest"))
    return (
        both.join(lowest, "node")
        .where("other > node")
        .select(F.col("other").alias("high"), F.least("node", "lowest").alias("low"))
        .where("high <> low")
        .distinct()
    )


def _small_star(pairs: DataFrame) -> DataFrame:
    lowest = pairs.groupBy("high").agg(F.min("low").alias("lowest"))
    moved = pairs.join(lowest, "high").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
    return moved.union(lowest.toDF("high", "low")).where("high <> low").distinct()


def connected_components(
    edges: DataFrame, left: str, right: str, save: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """The smallest reachable node of every node that has one smaller than itself.

    ``edges`` links ``left`` to ``right``; direction, repeats, self-links and links
    with a null end have no effect. ``save(df, name)`` writes a DataFrame and
    returns one that reads it back. Returns ``node`` and ``component``; a node
    that is missing there is the smallest of its own component.
    """
    pairs = save(
        edges.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
        .distinct(),
        "edges-0",
    )
    state = None
    step = 0
    while True:
        now = pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
        if now == state or now[0] == 0:
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = now
        step += 1
        pairs = save(_small_star(_large_star(pairs)), f"edges-{step}")
