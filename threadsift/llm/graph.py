"""Connected components of a large, distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadsift.llm.common import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours of every node at the smallest node it knows.

    With ``larger`` only the neighbours above the node move, otherwise those
    below it and the node itself.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger:
        both = links.select("a", "b")  # a > b holds for every stored link
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    moved = both.join(least, "a")
    if larger:
        moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return moved.where(F.col("a") > F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node with a link; root is the component's smallest node.

    ``links`` has two columns of one orderable type.  Links are turned into stars
    around ever smaller nodes until nothing changes, which takes about log(n)
    passes; each pass works on links only and aggregates before it joins, so a
    node with very many links is spread over tasks.  Links are never gathered.
    """
    a, b = links.columns
    pair = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    current = stored(pair, "links")
    state = None
    while True:
        current = stored(_star(stored(_star(current, larger=True), "links"), larger=False), "links")
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        state = seen
