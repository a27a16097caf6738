"""Connected components of a link table, as repeated DataFrame joins.

Alternates two steps until nothing changes: every node hands its larger
neighbours, then its smaller ones, to the smallest node it knows. Links turn
into stars around the smallest id of each component in a logarithmic number of
rounds. A node with very many links is aggregated before its rows are shuffled,
and joins split its rows, so no task ever holds all links of one node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.sources.storage import cut_lineage


def _hand_over(links: DataFrame) -> DataFrame:
    """Replace (node, neighbour) by (neighbour, smallest id known to node)."""
    least = links.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return links.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every id that has a link; component is the smallest id reachable.

    Null ends and links of an id with itself are ignored; repeated links do no
    harm; without links the result is empty.
    """
    links = cut_lineage(
        links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("other"))
        .where("node > other")
        .distinct()
    )
    before = _state(links)
    while before[0]:
        turned = links.select(F.col("other").alias("node"), F.col("node").alias("other"))
        large = _hand_over(links.union(turned)).where("node > other").distinct()
        least = large.groupBy("node").agg(F.min("other").alias("least"))
        small = large.join(least, "node").select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
        links = cut_lineage(small.where("node > other").distinct())
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select("node", F.col("other").alias("component"))
