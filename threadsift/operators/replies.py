"""Trees of replies, of any depth and size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadsift import workspace

_COMMENT_PREFIX = "t1_"


def reply_trees(comments: DataFrame) -> DataFrame:
    """Every comment's place among the replies.

    ``comments`` has id and parent_id, each id once.  A comment replies to the comment
    that its parent_id names behind ``t1_``; without such a comment it starts a tree.
    Columns: id, parent, root, depth (0 at the root), replies (direct ones) and
    descendants.  Where parents lead in a circle, root, depth and descendants are null.

    Every round doubles the steps that comments look up and down: from 2**k to 2**(k+1)
    by asking the comment 2**k above, and by adding what those 2**k below have counted.
    So the rounds grow with the logarithm of the depth, and rows only pass on sums.
    """
    named = comments.select("id", F.when(
        F.col("parent_id").startswith(_COMMENT_PREFIX), F.substr("parent_id", F.lit(len(_COMMENT_PREFIX) + 1))
    ).alias("parent"))
    ids = comments.select(F.col("id").alias("parent"), F.lit(True).alias("_known"))
    links = workspace.kept(
        named.join(ids, "parent", "left").select("id", F.when(F.col("_known"), F.col("parent")).alias("parent")), "reply-links"
    )
    replies = links.where(F.col("parent").isNotNull()).groupBy("parent").agg(F.count("*").alias("replies"))
    # above: the comment 2**k up, if any; top and depth: how far fewer than 2**k steps lead; below: comments
    # fewer than 2**k steps down, the comment itself included.
    one = F.lit(1).cast("long")
    state = links.select("id", F.col("parent").alias("above"), F.col("id").alias("top"), F.lit(0).alias("depth"), one.alias("below"))
    steps, climbing = 1, links.where(F.col("parent").isNotNull()).count()
    while climbing:
        ahead = state.select(
            F.col("id").alias("above"), F.col("above").alias("_above"), F.col("top").alias("_top"), F.col("depth").alias("_depth")
        )
        counted = state.where(F.col("above").isNotNull()).groupBy(F.col("above").alias("id")).agg(F.sum("below").alias("_below"))
        state = workspace.kept(
            state.join(ahead, "above", "left").join(counted, "id", "left").select(
                "id", F.col("_above").alias("above"), F.coalesce("_top", "top").alias("top"),
                F.coalesce(F.col("_depth") + steps, "depth").alias("depth"),
                (F.col("below") + F.coalesce("_below", F.lit(0))).alias("below"),
            ),
            "reply-steps",
        )
        steps *= 2
        left = state.where(F.col("above").isNotNull()).count()
        if left == climbing:  # no tree ends at this depth, so none is deeper: the rest go in circles
            break
        climbing = left
    ends = F.col("above").isNull()
    placed = state.select(
        "id", F.when(ends, F.col("top")).alias("root"), F.when(ends, F.col("depth")).alias("depth"),
        F.when(ends, F.col("below") - 1).alias("descendants"),
    )
    counts = replies.withColumnRenamed("parent", "id")
    return links.join(placed, "id").join(counts, "id", "left").select(
        "id", "parent", "root", "depth", F.coalesce("replies", F.lit(0).cast("long")).alias("replies"), "descendants"
    )
