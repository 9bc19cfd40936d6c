"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.session import scratch_root


def durable(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(scratch_root(df.sparkSession))
    return df.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (its component's smallest node) for every end of a link.

    ``links`` has two columns of one orderable type; direction, repeats and
    loops do not matter, rows with a null end are ignored.  Each round maps
    every node to its smallest neighbour and replaces both ends of the links by
    what they map to, so the graph shrinks until no link is left.  The smallest
    neighbour is a plain aggregate, combined before the shuffle, so a node with
    very many links is no burden.
    """
    a, b = links.columns
    edges = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    edges = durable(edges)
    labels = None
    while True:
        both = edges.union(edges.select("b", "a"))
        nearest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        nearest = durable(nearest.select("node", F.least("node", "low").alias("low")))
        if labels is None:
            labels = nearest.select("node", F.col("low").alias("root"))
        else:
            step = nearest.select(F.col("node").alias("root"), "low")
            labels = labels.join(step, "root", "left").select("node", F.coalesce("low", "root").alias("root"))
        labels = durable(labels)
        edges = (
            edges.join(nearest.select(F.col("node").alias("a"), F.col("low").alias("low_a")), "a")
            .join(nearest.select(F.col("node").alias("b"), F.col("low").alias("low_b")), "b")
            .where("low_a <> low_b")
            .select(F.least("low_a", "low_b").alias("a"), F.greatest("low_a", "low_b").alias("b"))
            .distinct()
        )
        edges = durable(edges)
        if edges.isEmpty():
            return labels
