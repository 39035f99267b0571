"""Connected components of a graph held as a table of links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.settings import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Gives every linked node the smallest node it can reach.

    ``links`` has two columns of one orderable type, a link per row in either direction;
    repeated links, links of a node to itself and links with a null end are fine. Returns
    ``node`` and ``component`` for every node that has a link to another one.

    Large-star and small-star steps alternate until the links stop changing. Each hangs
    a node's neighbours on the smallest of them, so the number of rounds grows with the
    logarithm of the longest chain. A node with very many links is only ever aggregated
    and joined, never collected into a group. Rounds are cut by checkpoints.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns)
    stars = (links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
             .distinct().checkpoint())
    before = None
    while (now := _summary(stars)) != before:
        before = now
        both = stars.unionByName(stars.select(F.col("to").alias("node"), F.col("node").alias("to")))
        hung = _hang(both, F.col("to") > F.col("node"))
        stars = _hang(hung, F.lit(True)).distinct().checkpoint()
    roots = stars.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return stars.withColumnRenamed("to", "component").unionByName(roots)


def _hang(links: DataFrame, chosen) -> DataFrame:
    """Links the chosen neighbours of every node, and the node itself, to its smallest neighbour or itself."""
    smallest = links.groupBy("node").agg(F.min("to").alias("least"))
    smallest = smallest.withColumn("least", F.least("least", "node"))
    moved = links.where(chosen).join(smallest, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
    own = smallest.select("node", F.col("least").alias("to"))
    return moved.unionByName(own).where(F.col("node") != F.col("to"))


def _summary(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first())
