"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.session import join_keys, save_step


def _state(links: DataFrame) -> tuple:
    """A size and checksum of a link table, to see whether a step changed it."""
    return tuple(links.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node reachable from every linked node.

    ``links`` has columns ``a`` and ``b`` of one orderable type. Alternates the
    large-star and small-star steps of Kiveris et al. until the links no longer
    change; every node then points at its component's smallest node, which
    itself is included. A node with very many links is only ever aggregated by
    a partial minimum and joined on, so no task holds its whole neighbourhood.
    Self-links and null ends are ignored; an empty table gives an empty result.
    """
    forward = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current = save_step(forward, "links")
    state = _state(current)
    while state[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        large = (join_keys(both.filter("b > a"), nearest, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (join_keys(large, lowest, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
        current = save_step(small, "links")
        previous, state = state, _state(current)
        if state == previous:
            break
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
