"""Connected components of links between nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlink.session import shared_dir


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour or only larger ones."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    ties = ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return ties.where("below + above > 1").isEmpty()


def link_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two columns ``a, b`` of one type, in any
    order, repeats and self-links allowed); ``component`` is the smallest node it can reach.

    Stars are contracted in turns: every node's larger neighbours are tied to its smallest
    neighbour, then every node and its smaller neighbours are. The depth of the graph at least
    halves in practice, so a few rounds do, and a round holds no more links than the one before.
    Minima are combined before the shuffle, and the joins leave large stars for Spark to split.
    Each round is checkpointed to the shared folder.
    """
    shared_dir(links.sparkSession)
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).where("node IS NOT NULL").distinct()
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.distinct().checkpoint()
    while not _all_stars(edges):
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        tied = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        smallest = tied.groupBy("a").agg(F.min("b").alias("m"))
        ties = F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b"))
        edges = (
            tied.join(smallest, "a")
            .select(ties.alias("x"), F.col("a"), F.col("m"))
            .select(F.explode(F.array("x", "a")).alias("a"), F.col("m").alias("b"))
            .distinct().checkpoint()
        )
    roots = edges.withColumnRenamed("a", "node").withColumnRenamed("b", "component")
    return nodes.join(roots, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
