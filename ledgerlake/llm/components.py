"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import fresh_dir


def _lowest(edges: DataFrame) -> DataFrame:
    """Replace each edge (a, b) by (b, lowest neighbour of a); the minimum is combined before the shuffle."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    return edges.join(lowest, "a")


#: Edges in a file that a round writes, about; a small graph would else be hundreds of tiny files a round.
FILE_ROWS = 200_000


def _saved(edges: DataFrame, most: int | None = None) -> tuple[DataFrame, tuple]:
    """Write the edges, ``most`` at most if known, to the shared folder, which cuts the lineage; return them with a fingerprint."""
    spark = edges.sparkSession
    path = fresh_dir(spark, "components")
    edges = edges.distinct()
    if most is not None:
        edges = edges.coalesce(1 + most // FILE_ROWS)
    edges.write.parquet(path)
    edges = spark.read.parquet(path)
    return edges, tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``); the component is its smallest node.

    Alternates between hanging each node's larger neighbours and its smaller neighbours below the
    smallest one, until the graph is a set of stars.  That takes a number of rounds logarithmic in the
    longest chain.  Links may repeat, point either way or join a node to itself; nodes are 64-bit ids.
    """
    edges, mark = _saved(links.select(F.least("a", "b").alias("b"), F.greatest("a", "b").alias("a")).where("a > b"))
    while True:
        both = edges.unionByName(edges.select(F.col("a").alias("b"), F.col("b").alias("a")))
        large = _lowest(both).where("b > a").select(F.col("b").alias("a"), F.least("low", "a").alias("b"))
        small = _lowest(large.distinct())
        small = (small.select("a", F.col("low").alias("b"))
                 .unionByName(small.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))))
        edges, new = _saved(small, 2 * mark[0])
        if new == mark:
            break
        mark = new
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
