"""Connected components of a link table, as alternating star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.stored import stored


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node of a link, ``component`` being its smallest reachable node.

    Each round points the larger neighbours of every node at its smallest one, then does the same
    among the smaller neighbours; links stay linear in number and the rounds logarithmic in the
    longest path. Nodes may be of any sortable type. Links with a null end are ignored, and so are
    links of a node to itself; a node without links has no row.
    """
    edges = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                   .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") != F.col("low")))
                   .distinct(), "components")
    before = _state(edges)
    while before[0]:
        edges = stored(_small_stars(_large_stars(edges)), "components")
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def _state(edges: DataFrame) -> tuple[int, int | None]:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
    return row[0], row[1]


def _large_stars(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("near")).union(
        edges.select(F.col("low").alias("node"), F.col("high").alias("near")))
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    return (both.join(least, "node").where(F.col("near") > F.col("node"))
            .select(F.col("near").alias("high"), F.least("node", "least").alias("low")).distinct())


def _small_stars(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = (edges.join(least, "high").where(F.col("low") != F.col("least"))
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()
