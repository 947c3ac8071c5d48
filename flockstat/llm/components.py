"""Distributed union-find: connected components of a table of links.

Alternates two steps until nothing changes: every node hands its larger neighbours to
its smallest one, then its smaller neighbours.  Each is a minimum per node and a join, so a
node with very many links is pre-aggregated and its join can be split; no component is ever
gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockstat.llm.common import discard, stored


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
    return tuple(row)


def _hand_over(links: DataFrame, larger: bool) -> DataFrame:
    """Link each neighbour on one side of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root"))) if larger else links
    lowest = both.groupBy("node").agg(F.min("root").alias("lowest"))
    moved = both.join(lowest, "node")
    if larger:
        moved = moved.where("root > node").select(F.col("root").alias("node"), F.least("node", "lowest").alias("root"))
    else:
        moved = moved.select(F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(F.col("root")).alias("node"),
                             F.col("lowest").alias("root"))
    return moved.distinct()


def components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for every linked node but the roots; a root is its component's smallest node.

    ``links`` has two columns of ids, in any order, with repeats and self-links allowed.
    """
    a, b = (F.col(name) for name in links.columns)
    links = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node <> root").distinct(), "links")
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        last, links = links, stored(_hand_over(_hand_over(links, larger=True), larger=False), "links")
        discard(last)
    return links
