"""Analytical views over the indexes: top terms, activity, trends, summaries.

All ranking is "aggregate first, rank second": counts are computed with
map-side partial aggregation (so a hot community or a hot term collapses to one
row per task before the shuffle), and top-k per group is a ``row_number``
filter that Catalyst turns into a partial ``WindowGroupLimit`` before the
exchange, so a hot group never ships more than k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadsift.functions import text as X
from threadsift.functions import timefuncs as T


def top_k_per_group(
    counts: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order``, numbered from 1.

    Per group this is a ``row_number`` filter, which Spark runs with a partial
    window group limit before the shuffle.  Without groups it is a global
    ``orderBy().limit(k)``: a top-k per partition merged into one top-k, so no
    task ever holds more than k rows of another's; only those k rows are
    then numbered.
    """
    if group_cols:
        w = Window.partitionBy(*group_cols).orderBy(*order)
        return counts.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
    top = counts.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def document_terms(docs: DataFrame, text_col: str, keep: Sequence[str]) -> DataFrame:
    """One row per (document, distinct content term): ``keep`` columns plus term."""
    return docs.select(*keep, F.explode(X.content_terms(F.col(text_col))).alias("term"))


def top_terms(
    docs: DataFrame,
    text_col: str,
    group_cols: Sequence[str] = (),
    k: int = 10,
    count_col: str = "documents",
) -> DataFrame:
    """The k content terms held by most documents, per group; ties by term.

    Columns: group columns, rank, term, ``count_col``.
    """
    counts = (
        document_terms(docs, text_col, group_cols)
        .groupBy(*group_cols, "term")
        .agg(F.count(F.lit(1)).alias(count_col))
    )
    ranked = top_k_per_group(counts, group_cols, [F.col(count_col).desc(), F.col("term").asc()], k)
    return ranked.select(*group_cols, "rank", "term", count_col)


def top_values(
    rows: DataFrame,
    value_col: str,
    group_cols: Sequence[str] = (),
    k: int = 10,
    count_col: str = "items",
) -> DataFrame:
    """The k most frequent whole values per group; ties by value."""
    counts = rows.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias(count_col))
    ranked = top_k_per_group(counts, group_cols, [F.col(count_col).desc(), F.col(value_col).asc()], k)
    return ranked.select(*group_cols, "rank", value_col, count_col)


def kinded(comments: DataFrame, posts: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Comments and posts as one frame with a ``kind`` column."""
    return comments.select(F.lit("comment").alias("kind"), *cols).unionByName(
        posts.select(F.lit("post").alias("kind"), *cols)
    )


def hourly_activity(items: DataFrame) -> DataFrame:
    """Items per kind and UTC hour of creation: kind, hour_start, items."""
    return (
        items.where(F.col("created_epoch").isNotNull())
        .groupBy("kind", T.utc_hour_start(F.col("created_epoch")).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("items"))
    )


def daily_local_activity(items: DataFrame, zone: str = T.DISPLAY_ZONE) -> DataFrame:
    """Items per kind, community and local calendar day: kind, subreddit, day, items."""
    return (
        items.where(F.col("created_epoch").isNotNull() & F.col("subreddit").isNotNull())
        .groupBy("kind", "subreddit", F.to_date(T.local_wall_clock(F.col("created_epoch"), zone)).alias("day"))
        .agg(F.count(F.lit(1)).alias("items"))
    )


def local_hour_profile(docs: DataFrame) -> DataFrame:
    """Comments per community and local hour of day: subreddit, hour, comments."""
    return (
        docs.where(F.col("created_epoch").isNotNull() & F.col("subreddit").isNotNull())
        .groupBy("subreddit", F.hour(F.col("local_time")).cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("comments"))
    )


def rise_over_previous_day(
    daily: DataFrame, key_col: str, count_col: str, k: int = 10
) -> DataFrame:
    """Rank each day's keys by count minus the previous calendar day's count.

    ``daily`` has one row per (day, key) with ``count_col``.  The previous
    count is joined from exactly the day before (0 when absent there), so a gap
    day resets it.  Order: rise desc, count desc, key asc; ranks 1..k.
    """
    previous = daily.select(
        F.date_add(F.col("day"), 1).alias("day"), key_col, F.col(count_col).alias("previous")
    )
    joined = daily.join(previous, on=["day", key_col], how="left").withColumn(
        "previous", F.coalesce(F.col("previous"), F.lit(0)).cast("bigint")
    )
    ranked = top_k_per_group(
        joined,
        ["day"],
        [(F.col(count_col) - F.col("previous")).desc(), F.col(count_col).desc(), F.col(key_col).asc()],
        k,
    )
    return ranked.select("day", "rank", key_col, count_col, "previous")


def trending_terms(docs: DataFrame, text_col: str, k: int = 10) -> DataFrame:
    """Per UTC day, the content terms whose document count rose most."""
    dated = docs.where(F.col("created_epoch").isNotNull()).withColumn("day", T.utc_day(F.col("created_epoch")))
    daily = document_terms(dated, text_col, ["day"]).groupBy("day", "term").agg(
        F.count(F.lit(1)).alias("documents")
    )
    return rise_over_previous_day(daily, "term", "documents", k)


def trending_communities(docs: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day, the communities whose comment count rose most."""
    daily = (
        docs.where(F.col("created_epoch").isNotNull() & F.col("subreddit").isNotNull())
        .groupBy(T.utc_day(F.col("created_epoch")).alias("day"), "subreddit")
        .agg(F.count(F.lit(1)).alias("comments"))
    )
    return rise_over_previous_day(daily, "subreddit", "comments", k)


def community_overview(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """One row per community: comments, posts, authors, first_seen, last_seen."""
    c = comments.where(F.col("subreddit").isNotNull()).groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_distinct(F.when(F.col("author") != "[deleted]", F.col("author"))).alias("authors"),
        F.min("created_utc").alias("c_first"),
        F.max("created_utc").alias("c_last"),
    )
    p = posts.where(F.col("subreddit").isNotNull()).groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("posts"),
        F.min("created_utc").alias("p_first"),
        F.max("created_utc").alias("p_last"),
    )
    return c.join(p, on="subreddit", how="full").select(
        "subreddit",
        F.coalesce(F.col("comments"), F.lit(0)).alias("comments"),
        F.coalesce(F.col("posts"), F.lit(0)).alias("posts"),
        F.coalesce(F.col("authors"), F.lit(0)).alias("authors"),
        F.least(F.col("c_first"), F.col("p_first")).alias("first_seen"),
        F.greatest(F.col("c_last"), F.col("p_last")).alias("last_seen"),
    )


def sequence_within_group(
    rows: DataFrame, group_col: str, time_col: str, id_col: str, bucket_seconds: int = 3600
) -> DataFrame:
    """Number rows 1.. within each group in (time, id) order, without one task per group.

    A plain ``row_number`` over the group would sort a hot group's rows in one
    task.  Instead rows are numbered within (group, time bucket), bucket sizes
    are summed into per-bucket start offsets on the small (group, bucket) count
    table, and the two are added.  ``time_col`` holds epoch seconds.
    """
    bucketed = rows.withColumn("_bucket", F.floor(F.col(time_col) / F.lit(bucket_seconds)))
    local = bucketed.withColumn(
        "_local",
        F.row_number().over(
            Window.partitionBy(group_col, "_bucket").orderBy(F.col(time_col).asc(), F.col(id_col).asc())
        ),
    )
    sizes = bucketed.groupBy(group_col, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.withColumn(
        "_start",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(group_col).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select(group_col, "_bucket", "_start")
    return local.join(starts, on=[group_col, "_bucket"]).withColumn(
        "seq", (F.col("_start") + F.col("_local")).cast("bigint")
    ).drop("_bucket", "_local", "_start")


def newest(docs: DataFrame, n: int = 20) -> DataFrame:
    """The n newest rows by created_utc (nulls last), ties by greater id; rank 1 newest."""
    return top_k_per_group(docs, [], [F.col("created_utc").desc_nulls_last(), F.col("id").desc()], n)


def in_time_range(docs: DataFrame, lo: str, hi: str) -> DataFrame:
    """Rows with lo <= created_utc < hi (UTC instants as 'yyyy-MM-dd HH:mm:ss')."""
    lo_ts = T.parse_index_date(F.lit(lo))
    hi_ts = T.parse_index_date(F.lit(hi))
    return docs.where((F.col("created_utc") >= lo_ts) & (F.col("created_utc") < hi_ts))


def prediction_stats(scored: DataFrame) -> DataFrame:
    """Per community: comments, mean/min/max prediction, mean probability."""
    return scored.groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("comments"),
        F.avg(F.col("prediction").cast("double")).alias("mean_prediction"),
        F.min("prediction").alias("min_prediction"),
        F.max("prediction").alias("max_prediction"),
        F.avg("probability").alias("mean_probability"),
    )


def daily_prediction_stats(scored: DataFrame, top_label: float) -> DataFrame:
    """Per community and UTC day: comments, mean prediction, share of the top label."""
    return (
        scored.where(F.col("created_epoch").isNotNull())
        .groupBy("subreddit", T.utc_day(F.col("created_epoch")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("comments"),
            F.avg(F.col("prediction").cast("double")).alias("mean_prediction"),
            F.avg(F.when(F.col("prediction") == F.lit(top_label), 1.0).otherwise(0.0)).alias("share_top"),
        )
    )


def top_entities(tagged: DataFrame, k: int = 10) -> DataFrame:
    """Per community, the k entities named by most comments (once per comment)."""
    per_doc = tagged.select("subreddit", F.explode(F.array_distinct(F.col("entities"))).alias("entity"))
    counts = per_doc.groupBy("subreddit", "entity").agg(F.count(F.lit(1)).alias("comments"))
    ranked = top_k_per_group(counts, ["subreddit"], [F.col("comments").desc(), F.col("entity").asc()], k)
    return ranked.select("subreddit", "rank", "entity", "comments")


def _stop_list_sql() -> str:
    return "[" + ", ".join(f"'{w}'" for w in X.ENGLISH_STOP_WORDS) + "]"


def _content_terms_sql(col: str) -> str:
    _sql_pattern = X.STANDARD_TOKEN_PATTERN.replace("'", "''")
    return (
        f"list_distinct(list_filter(regexp_extract_all(lower({col}), '{_sql_pattern}'), "
        f"lambda t: NOT list_contains({_stop_list_sql()}, t)))"
    )


def _top_terms_sql(group: str, k: int) -> str:
    from threadsift.plans.comments import INDEXED_COMMENTS_SQL_CTE

    g = f"{group}, " if group else ""
    part = f"PARTITION BY {group} " if group else ""
    return f"""
WITH {INDEXED_COMMENTS_SQL_CTE},
    terms AS (SELECT {g}unnest({_content_terms_sql('body')}) AS term FROM docs),
    counts AS (SELECT {g}term, count(*) AS documents FROM terms GROUP BY ALL),
    ranked AS (SELECT *, row_number() OVER ({part}ORDER BY documents DESC, term) AS rank FROM counts)
SELECT {g}CAST(rank AS INTEGER) AS rank, term, documents FROM ranked WHERE rank <= {k}
"""


# DuckDB: each community's five most widespread content terms.
TOP_TERMS_PER_COMMUNITY_SQL = _top_terms_sql("subreddit", 5)

# DuckDB: the ten most widespread content terms overall.
TOP_TERMS_OVERALL_SQL = _top_terms_sql("", 10)


def _indexed_sql() -> str:
    from threadsift.plans.comments import INDEXED_COMMENTS_SQL_CTE

    return INDEXED_COMMENTS_SQL_CTE


# DuckDB: the ten most active comment authors per community.
TOP_AUTHORS_SQL = f"""
WITH {_indexed_sql()},
    counts AS (SELECT subreddit, author, count(*) AS comments FROM docs WHERE author IS NOT NULL GROUP BY ALL),
    ranked AS (SELECT *, row_number() OVER (PARTITION BY subreddit ORDER BY comments DESC, author) AS rank FROM counts)
SELECT subreddit, CAST(rank AS INTEGER) AS rank, author, comments FROM ranked WHERE rank <= 10
"""

# DuckDB: comments per community and local (Europe/Rome) hour of day.
LOCAL_HOUR_PROFILE_SQL = f"""
WITH {_indexed_sql()}
SELECT subreddit,
       CAST(hour(timezone('Europe/Rome', to_timestamp(created_epoch))) AS INTEGER) AS hour,
       count(*) AS comments
FROM docs WHERE created_epoch IS NOT NULL AND subreddit IS NOT NULL GROUP BY ALL
"""

# DuckDB: per UTC day, the communities whose comment count rose most.
TRENDING_COMMUNITIES_DAILY_SQL = f"""
WITH {_indexed_sql()},
    daily AS (SELECT CAST(to_timestamp(created_epoch) AT TIME ZONE 'UTC' AS DATE) AS day, subreddit, count(*) AS comments
              FROM docs WHERE created_epoch IS NOT NULL AND subreddit IS NOT NULL GROUP BY ALL),
    joined AS (SELECT d.day, d.subreddit, d.comments, coalesce(p.comments, 0) AS previous
               FROM daily d LEFT JOIN daily p ON p.subreddit = d.subreddit AND p.day = d.day - INTERVAL 1 DAY),
    ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY comments - previous DESC, comments DESC, subreddit) AS rank
               FROM joined)
SELECT day, CAST(rank AS INTEGER) AS rank, subreddit, comments, previous FROM ranked WHERE rank <= 10
"""


def _both_indexes_sql() -> str:
    from threadsift.plans.posts import INDEXED_POSTS_SQL_CTE

    return _indexed_sql() + "," + INDEXED_POSTS_SQL_CTE + """,
    items AS (SELECT 'comment' AS kind, id, created_epoch, subreddit FROM docs
              UNION ALL SELECT 'post' AS kind, id, created_epoch, subreddit FROM pdocs)"""


_UTC_DAY_SQL = "CAST(make_timestamp(created_epoch * 1000000) AS DATE)"

# DuckDB: indexed comments and posts per UTC hour of creation.
HOURLY_ACTIVITY_SQL = f"""
WITH {_both_indexes_sql()}
SELECT kind, make_timestamp(CAST(floor(created_epoch / 3600) * 3600 AS BIGINT) * 1000000) AS hour_start,
       count(*) AS items
FROM items WHERE created_epoch IS NOT NULL GROUP BY ALL
"""

# DuckDB: indexed items per kind, community and Europe/Rome calendar day.
DAILY_LOCAL_ACTIVITY_SQL = f"""
WITH {_both_indexes_sql()}
SELECT kind, subreddit, CAST(timezone('Europe/Rome', to_timestamp(created_epoch)) AS DATE) AS day, count(*) AS items
FROM items WHERE created_epoch IS NOT NULL AND subreddit IS NOT NULL GROUP BY ALL
"""

# DuckDB: the ten busiest communities per kind.
TOP_COMMUNITIES_SQL = f"""
WITH {_both_indexes_sql()},
    counts AS (SELECT kind, subreddit, count(*) AS items FROM items WHERE subreddit IS NOT NULL GROUP BY ALL),
    ranked AS (SELECT *, row_number() OVER (PARTITION BY kind ORDER BY items DESC, subreddit) AS rank FROM counts)
SELECT kind, CAST(rank AS INTEGER) AS rank, subreddit, items FROM ranked WHERE rank <= 10
"""

# DuckDB: one summary row per community over both indexes.
COMMUNITY_OVERVIEW_SQL = f"""
WITH {_both_indexes_sql()},
    names AS (SELECT DISTINCT subreddit FROM items WHERE subreddit IS NOT NULL)
SELECT n.subreddit,
       (SELECT count(*) FROM docs d WHERE d.subreddit = n.subreddit) AS comments,
       (SELECT count(*) FROM pdocs p WHERE p.subreddit = n.subreddit) AS posts,
       (SELECT count(DISTINCT author) FROM docs d WHERE d.subreddit = n.subreddit AND author <> '[deleted]') AS authors,
       (SELECT make_timestamp(min(created_epoch) * 1000000) FROM items i WHERE i.subreddit = n.subreddit) AS first_seen,
       (SELECT make_timestamp(max(created_epoch) * 1000000) FROM items i WHERE i.subreddit = n.subreddit) AS last_seen
FROM names n
"""


def _trending_terms_sql(source_cte: str, table: str, col: str, extra_where: str) -> str:
    return f"""
WITH {source_cte},
    dated AS (SELECT CAST(make_timestamp(created_epoch * 1000000) AS DATE) AS day, {col} AS t
              FROM {table} WHERE created_epoch IS NOT NULL {extra_where}),
    terms AS (SELECT day, unnest({_content_terms_sql('t')}) AS term FROM dated),
    daily AS (SELECT day, term, count(*) AS documents FROM terms GROUP BY ALL),
    joined AS (SELECT d.day, d.term, d.documents, coalesce(p.documents, 0) AS previous
               FROM daily d LEFT JOIN daily p ON p.term = d.term AND p.day = d.day - INTERVAL 1 DAY),
    ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY documents - previous DESC, documents DESC, term)
               AS rank FROM joined)
SELECT day, CAST(rank AS INTEGER) AS rank, term, documents, previous FROM ranked WHERE rank <= 10
"""


def _posts_sql() -> str:
    from threadsift.plans.posts import INDEXED_POSTS_SQL_CTE

    return INDEXED_POSTS_SQL_CTE


# DuckDB: per UTC day, the comment terms that rose most against the day before.
TRENDING_TERMS_DAILY_SQL = _trending_terms_sql(_indexed_sql(), "docs", "body", "")

# DuckDB: per UTC day, the title terms that rose most against the day before.
TRENDING_TITLE_TERMS_DAILY_SQL = _trending_terms_sql(_posts_sql(), "pdocs", "title", "AND title IS NOT NULL")

# DuckDB: each community's ten most widespread title terms.
TOP_TITLE_TERMS_SQL = f"""
WITH {_posts_sql()},
    terms AS (SELECT subreddit, unnest({_content_terms_sql('title')}) AS term FROM pdocs WHERE title IS NOT NULL),
    counts AS (SELECT subreddit, term, count(*) AS documents FROM terms GROUP BY ALL),
    ranked AS (SELECT *, row_number() OVER (PARTITION BY subreddit ORDER BY documents DESC, term) AS rank FROM counts)
SELECT subreddit, CAST(rank AS INTEGER) AS rank, term, documents FROM ranked WHERE rank <= 10
"""

# DuckDB: each indexed comment's place in its community's creation order.
SEQUENCE_WITHIN_COMMUNITY_SQL = f"""
WITH {_indexed_sql()}
SELECT id, subreddit, make_timestamp(created_epoch * 1000000) AS created_utc,
       row_number() OVER (PARTITION BY subreddit ORDER BY created_epoch, id) AS seq
FROM docs WHERE subreddit IS NOT NULL AND created_epoch IS NOT NULL
"""

# DuckDB: the twenty newest indexed comments.
NEWEST_COMMENTS_SQL = f"""
WITH {_indexed_sql()},
    ranked AS (SELECT *, row_number() OVER (ORDER BY created_epoch DESC NULLS LAST, id DESC) AS rank FROM docs)
SELECT CAST(rank AS INTEGER) AS rank, id, make_timestamp(created_epoch * 1000000) AS created_utc, subreddit, author, body
FROM ranked WHERE rank <= 20
"""

# DuckDB: indexed comments created in [2026-06-01, 2026-06-08) UTC.
COMMENTS_IN_WINDOW_SQL = f"""
WITH {_indexed_sql()}
SELECT id, make_timestamp(created_epoch * 1000000) AS created_utc, subreddit, author, body
FROM docs WHERE created_epoch >= epoch(TIMESTAMP '2026-06-01 00:00:00') AND created_epoch < epoch(TIMESTAMP '2026-06-08 00:00:00')
"""
