"""Connected components of a graph given as an edge table, on Spark.

Stars are merged in alternating steps: first every node passes its larger
neighbours to the smallest node it knows, then its smaller ones.  Each step
keeps components as they are and shortens paths, so a chain of n links needs
about log(n) rounds.  Rounds repeat until the edges stop changing; there is no
limit on their number.  Edges are checkpointed each round, which keeps plans
small and lets a lost executor recompute from the last round.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.workspace import shared_dir

log = logging.getLogger(__name__)


def star_edges(memberships: DataFrame, node: str, group: str) -> DataFrame:
    """Edges linking every member of a group to the group's smallest member.

    Links all members of a group into one component with one edge per
    member, never emitting all pairs of a group.  The hubs are checkpointed, so
    that adaptive execution can split the join of a group with very many members.
    """
    shared_dir(memberships.sparkSession)
    pairs = memberships.select(F.col(node).alias("node"), F.col(group).alias("group")) \
        .filter(F.col("node").isNotNull() & F.col("group").isNotNull()).distinct()
    hubs = pairs.groupBy("group").agg(F.min("node").alias("hub")).checkpoint()
    members = memberships.select(F.col(node).alias("node"), F.col(group).alias("group"))
    return (members.join(hubs, "group").filter(F.col("node") != F.col("hub"))
            .select(F.col("node").alias("src"), F.col("hub").alias("dst")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbours and itself."""
    smallest = edges.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("least"))
    return (edges.join(smallest, "low", "left")
            .select("high", F.coalesce("least", "low").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = (edges.join(smallest, "high").filter(F.col("low") != F.col("least"))
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.unionByName(smallest.withColumnRenamed("least", "low")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label of every node: the smallest node id of its connected component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst``
    (undirected; null ends and loops are ignored).
    """
    shared_dir(edges.sparkSession)
    stars = (edges.filter(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
             .distinct().checkpoint())
    before, rounds = None, 0
    while True:
        now = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == before or now[0] == 0:
            break
        before, rounds = now, rounds + 1
        stars = _small_star(_large_star(stars)).checkpoint()
        log.info("components: round %d, %d edges", rounds, now[0])
    return (nodes.select("node").distinct()
            .join(stars.select(F.col("high").alias("node"), F.col("low").alias("label")), "node", "left")
            .select("node", F.coalesce("label", "node").alias("label")))
