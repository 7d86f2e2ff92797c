"""Views of communities and threads: who shares authors, what is discussed, the weekly digest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadsift.functions import timefuncs as T
from threadsift.operators import analytics as A
from threadsift.operators import records as R
from threadsift.plans.comments import INDEXED_COMMENTS_SQL_CTE
from threadsift.plans.posts import INDEXED_POSTS_SQL_CTE

# The author name that stands for a removed account.
REMOVED_AUTHOR = "[deleted]"


#: An author's communities are paired in blocks of about this many.
PAIR_BLOCK = 200


def _pairs_by_author(active: DataFrame, block: int) -> DataFrame:
    """one, other (one < other) for every two communities of an author.

    An author of many communities would make all pairs in one task.  Such an author's
    communities are dealt over blocks, and every two blocks meet under a key of their own.
    """
    spread = active.groupBy("author").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(
        "author", F.ceil(F.col("_n") / block).cast("int").alias("_blocks")
    )
    dealt = active.join(spread, on="author").withColumn("_own", F.pmod(F.xxhash64("subreddit"), F.col("_blocks")).cast("int"))
    each = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    one = each.select("author", F.col("_own").alias("_a"), F.col("_other").alias("_b"), F.col("subreddit").alias("one"))
    other = each.select("author", F.col("_other").alias("_a"), F.col("_own").alias("_b"), F.col("subreddit").alias("other"))
    return one.join(other, on=["author", "_a", "_b"]).where(F.col("one") < F.col("other")).select("one", "other")


def related_communities(comments: DataFrame, k: int = 10, block: int = PAIR_BLOCK) -> DataFrame:
    """The ``k`` communities most like each community, by the comment authors they share.

    Similarity is the authors active in both over those active in either.
    Communities are joined on authors only after each (author, community) is
    down to one row, and pairs are counted where they arise; authors of a
    single community, usually most, take no part in the join.  Columns:
    subreddit, rank, related, shared, similarity.
    """
    active = comments.select("author", "subreddit").where(
        (F.col("author") != REMOVED_AUTHOR) & F.col("subreddit").isNotNull()
    ).distinct()
    sizes = active.groupBy("subreddit").agg(F.count(F.lit(1)).alias("authors"))
    pairs = _pairs_by_author(active, block).groupBy("one", "other").agg(F.count(F.lit(1)).alias("shared"))
    both_ways = pairs.select(
        "shared", F.inline(F.array(
            F.struct(F.col("one").alias("subreddit"), F.col("other").alias("related")),
            F.struct(F.col("other").alias("subreddit"), F.col("one").alias("related")),
        ))
    )
    scored = (
        both_ways.join(sizes, on="subreddit")
        .join(sizes.select(F.col("subreddit").alias("related"), F.col("authors").alias("_others")), on="related")
        .withColumn("similarity", F.col("shared") / (F.col("authors") + F.col("_others") - F.col("shared")))
    )
    ranked = A.top_k_per_group(scored, ["subreddit"], [F.col("similarity").desc(), F.col("related").asc()], k)
    return ranked.select("subreddit", "rank", "related", "shared", "similarity")


def thread_activity(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """One summary row per thread that is an indexed post or has a comment.

    ``comments`` needs link_id and parent_id.  Columns: post_id, title,
    subreddit, posted_at, comments, top_level, authors, first_comment,
    last_comment.
    """
    in_threads = comments.where(F.col("link_id").startswith("t3_") & (F.length("link_id") > 3)).select(
        F.expr("substring(link_id, 4)").alias("post_id"),
        (F.col("parent_id") == F.col("link_id")).alias("_top"),
        F.when(F.col("author") != REMOVED_AUTHOR, F.col("author")).alias("author"),
        "created_utc",
    )
    threads = in_threads.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if("_top").alias("top_level"),
        F.count_distinct("author").alias("authors"),
        F.min("created_utc").alias("first_comment"),
        F.max("created_utc").alias("last_comment"),
    )
    heads = posts.select(F.col("id").alias("post_id"), "title", "subreddit", F.col("created_utc").alias("posted_at"))
    zero = F.lit(0).cast("bigint")
    return heads.join(threads, on="post_id", how="full").select(
        "post_id", "title", "subreddit", "posted_at",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("comments", "top_level", "authors")],
        "first_comment", "last_comment",
    )


def weekly_digest(comments: DataFrame, posts: DataFrame, terms: int = 5) -> DataFrame:
    """Per week (from Monday, UTC) and community: activity, its change, authors, topics, mean prediction.

    ``comments`` and ``posts`` are rows of the stored indexes.  Totals, last
    week's totals and top terms are stacked and folded by (week, community),
    so a null community is a group like any other.  Columns: week_start,
    subreddit, comments, posts, comment_change, authors, top_terms,
    mean_prediction.
    """
    day = T.utc_day(T.timestamp_to_epoch(F.col("created_utc")))
    week = F.date_sub(day, F.weekday(day)).alias("week_start")
    dated = comments.where(F.col("created_utc").isNotNull()).select(week, "subreddit", "author", "body", "prediction")
    items = dated.select(
        "week_start", "subreddit", F.lit(True).alias("_comment"), "prediction",
        F.when(F.col("author") != REMOVED_AUTHOR, F.col("author")).alias("author"),
    ).unionByName(
        posts.where(F.col("created_utc").isNotNull()).select(week, "subreddit", F.lit(False).alias("_comment")),
        allowMissingColumns=True,
    )
    totals = items.groupBy("week_start", "subreddit").agg(
        F.count_if("_comment").alias("comments"),
        F.count_if(~F.col("_comment")).alias("posts"),
        F.count_distinct("author").alias("authors"),
        F.avg("prediction").alias("mean_prediction"),
    )
    before = dated.groupBy(F.date_add("week_start", 7).alias("week_start"), "subreddit").agg(
        F.count(F.lit(1)).alias("_before")
    )
    topics = (
        A.top_terms(dated, "body", ["week_start", "subreddit"], k=terms)
        .groupBy("week_start", "subreddit")
        .agg(F.array_sort(F.collect_list(F.struct("rank", "term"))).alias("_ranked"))
        .select("week_start", "subreddit", F.col("_ranked.term").alias("top_terms"))
    )
    stacked = totals.unionByName(before, allowMissingColumns=True).unionByName(topics, allowMissingColumns=True)
    columns = ("comments", "posts", "authors", "mean_prediction", "_before", "top_terms")
    folded = stacked.groupBy("week_start", "subreddit").agg(*[F.max(c).alias(c) for c in columns])
    return folded.where(F.col("comments").isNotNull()).select(
        "week_start", "subreddit", "comments", "posts",
        (F.col("comments") - F.coalesce(F.col("_before"), F.lit(0))).alias("comment_change"),
        "authors",
        F.coalesce(F.col("top_terms"), F.array().cast("array<string>")).alias("top_terms"),
        "mean_prediction",
    )


# DuckDB: the ten communities that share most comment authors with each community.
RELATED_COMMUNITIES_SQL = f"""
WITH {INDEXED_COMMENTS_SQL_CTE},
    active AS (SELECT DISTINCT author, subreddit FROM docs
               WHERE author <> '{REMOVED_AUTHOR}' AND subreddit IS NOT NULL),
    sizes AS (SELECT subreddit, count(*) AS n FROM active GROUP BY subreddit),
    pairs AS (SELECT a.subreddit, b.subreddit AS related, count(*) AS shared
              FROM active a JOIN active b ON a.author = b.author AND a.subreddit <> b.subreddit GROUP BY ALL),
    scored AS (SELECT p.*, shared / (s.n + r.n - shared) AS similarity
               FROM pairs p JOIN sizes s ON s.subreddit = p.subreddit JOIN sizes r ON r.subreddit = p.related)
SELECT subreddit, CAST(row_number() OVER (PARTITION BY subreddit ORDER BY similarity DESC, related) AS INTEGER) AS rank,
       related, shared, similarity
FROM scored QUALIFY rank <= 10
"""

# DuckDB: one summary row per thread.
THREAD_ACTIVITY_SQL = f"""
WITH {R.DECODED_COMMENTS_SQL_CTE},{INDEXED_POSTS_SQL_CTE},
    newest AS (
      SELECT v->>'body' AS body, v->>'author' AS author,
             make_timestamp(CAST(json_extract(v, '$.created_utc') AS BIGINT) * 1000000) AS created,
             CASE WHEN json_type(v, '$.link_id') = 'VARCHAR' THEN v->>'link_id' END AS link_id,
             CASE WHEN json_type(v, '$.parent_id') = 'VARCHAR' THEN v->>'parent_id' END AS parent_id
      FROM chk WHERE reason IS NULL
      QUALIFY row_number() OVER (PARTITION BY v->>'id' ORDER BY "timestamp" DESC, "offset" DESC, "partition" DESC) = 1),
    threads AS (
      SELECT link_id[4:] AS post_id, count(*) AS comments, count_if(parent_id = link_id) AS top_level,
             count(DISTINCT author) FILTER (author <> '{REMOVED_AUTHOR}') AS authors,
             min(created) AS first_comment, max(created) AS last_comment
      FROM newest WHERE body IS NOT NULL AND link_id LIKE 't3\\_%_' ESCAPE '\\' GROUP BY 1)
SELECT coalesce(p.id, t.post_id) AS post_id, title, subreddit, make_timestamp(created_epoch * 1000000) AS posted_at,
       coalesce(comments, 0) AS comments, coalesce(top_level, 0) AS top_level, coalesce(authors, 0) AS authors,
       first_comment, last_comment
FROM pdocs p FULL JOIN threads t ON t.post_id = p.id
"""
