"""Connected components of a link table, as repeated joins and minimum aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vocalis.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``links(a long, b long)`` -> ``(node, root)``; the root is the smallest node it is linked to.

    Alternates two steps until nothing changes: every node points its larger neighbours at its
    smallest neighbour, then its smaller neighbours at the smallest of them. Both are one
    aggregate and one join, so a node with very many links is pre-aggregated and its join can be
    split. The joins are merges, so that no round brings links into the driver's memory. Nodes
    without links to other nodes are not returned.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        outward = both.join(smallest.hint("merge"), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = outward.groupBy("u").agg(F.min("v").alias("m"))
        joined = outward.join(smallest.hint("merge"), "u")
        inward = joined.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(inward.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
