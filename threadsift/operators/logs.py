"""Views of the two keyed logs themselves: compaction, offsets, redelivery, lag.

These read the log records (not the indexes) to answer operational questions:
what a compacted topic retains, which offsets and times each partition holds,
which items were published more than once, how late items land, and where a
resuming reader should start.  Rows equal in (topic, partition, offset) are
copies of one record and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadsift.functions import json_fields as J
from threadsift.functions import timefuncs as T
from threadsift.operators import records as R
from threadsift.operators.feed import ITEM_KINDS, merge_offsets, newest_milliseconds

LATE_SECONDS = 3600


def compact_topic(log: DataFrame) -> DataFrame:
    """What log compaction keeps: the last record of each key in each partition.

    A key whose last record is a tombstone (null value) is deleted.  Keys are
    compared as bytes.  One aggregation on (partition, key) with a map-side
    partial step, so a hot key collapses before the shuffle.
    """
    last = (
        log.where(F.col("key").isNotNull())
        .groupBy("partition", "key")
        .agg(F.max(F.struct("offset", "timestamp", "value")).alias("_last"))
    )
    return last.where(F.col("_last.value").isNotNull()).select(
        "partition",
        J.bytes_as_text(F.col("key")).alias("key"),
        F.col("_last.offset").alias("offset"),
        J.bytes_as_text(F.col("_last.value")).alias("value"),
        F.col("_last.timestamp").alias("timestamp"),
    )


def offset_ranges(log: DataFrame, kind: str) -> DataFrame:
    """Per (topic, partition): records, offset and time ranges, tombstones, invalid.

    Records are first collapsed per (topic, partition, offset), which spreads
    evenly, and only then summed per partition with a map-side partial step,
    so the handful of log partitions never concentrate raw rows in one task.
    """
    per_record = (
        R.decode_records(log, kind)
        .groupBy("topic", "partition", "offset")
        .agg(
            F.min("timestamp").alias("timestamp"),
            F.max(F.col("tombstone").cast("int")).alias("tombstone"),
            F.max(F.col("reason").isNotNull().cast("int")).alias("invalid"),
        )
    )
    return per_record.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.sum("tombstone").cast("bigint").alias("tombstones"),
        F.sum("invalid").cast("bigint").alias("invalid"),
    )


def valid_records(log: DataFrame, kind: str) -> DataFrame:
    """Valid records with log metadata: kind, partition, offset, timestamp, value and fields.

    Decoding is narrow, so copies are dropped after it and only valid records are shuffled.
    """
    valid = R.decode_records(log, kind).where(F.col("reason").isNull())
    return R.distinct_records(valid).withColumn("kind", F.lit(kind))


def duplicate_ids(comment_log: DataFrame, post_log: DataFrame) -> DataFrame:
    """Items held by two or more records: records, distinct values, first and last time.

    Values are compared by their SHA-256 digest rather than shipped whole,
    and only valid records are shuffled.  No step clusters rows by id alone
    before aggregating: copies fold map-side in the copy drop, and the
    per-id counts pre-aggregate per (id, digest), so an item with a very
    large number of copies or versions never lands whole in one task.
    """
    def decoded(log: DataFrame, kind: str) -> DataFrame:
        valid = R.decode_records(log, kind).where(F.col("reason").isNull())
        return valid.select(
            F.lit(kind).alias("kind"), "id", "topic", "partition", "offset", "timestamp",
            F.sha2(F.col("value"), 256).alias("digest"),
        )

    records = (
        decoded(comment_log, R.COMMENT).unionByName(decoded(post_log, R.POST))
        .dropDuplicates(["kind", "id", "topic", "partition", "offset"])
    )
    per_id = records.groupBy("kind", "id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("digest").alias("versions"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return per_id.where(F.col("records") >= 2)


def ingest_lag(comment_log: DataFrame, post_log: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per kind and UTC creation day: records, late records, max and median lag (s).

    The median is exact: lags are counted per distinct value (small per day)
    and the first value whose running count reaches half the day is taken.
    Every figure comes from that per-value histogram, so the decoded records
    are read once and shuffled once, pre-aggregated.
    """
    cols = ["kind", "created_utc", (T.timestamp_to_epoch(F.col("timestamp")) - F.col("created_utc")).alias("lag")]
    lags = (
        valid_records(comment_log, R.COMMENT).where(F.col("created_utc").isNotNull()).select(*cols)
        .unionByName(valid_records(post_log, R.POST).where(F.col("created_utc").isNotNull()).select(*cols))
        .withColumn("day", T.utc_day(F.col("created_utc")))
    )
    histogram = lags.groupBy("kind", "day", "lag").agg(F.count(F.lit(1)).alias("n"))
    per_day = Window.partitionBy("kind", "day")
    running = histogram.select(
        "kind", "day", "lag", "n",
        F.sum("n").over(per_day.orderBy("lag").rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.sum("n").over(per_day).alias("day_records"),
    )
    return running.groupBy("kind", "day").agg(
        F.max("day_records").cast("bigint").alias("records"),
        F.sum(F.when(F.col("lag") > late_seconds, F.col("n")).otherwise(0)).cast("bigint").alias("late"),
        F.max("lag").alias("max_lag"),
        F.min(F.when(F.col("cum") * 2 >= F.col("day_records"), F.col("lag"))).alias("p50_lag"),
    )


def merge_feeds(comment_log: DataFrame, post_log: DataFrame) -> DataFrame:
    """Posts and comments as one feed with a kind column; every record kept."""
    comments = R.parse_records(comment_log, R.COMMENT).select(
        F.lit(R.COMMENT).alias("kind"), "partition", "offset", "id", "created_utc", "subreddit",
        F.col("body").alias("text"),
    )
    posts = R.parse_records(post_log, R.POST).select(
        F.lit(R.POST).alias("kind"), "partition", "offset", "id", "created_utc", "subreddit",
        F.col("title").alias("text"),
    )
    return comments.unionByName(posts)


def source_offsets(comment_log: DataFrame, post_log: DataFrame, stored: DataFrame) -> DataFrame:
    """Last consumed creation time (ms) per kind and community, merged with stored offsets."""
    parts = []
    for kind, log in ((R.COMMENT, comment_log), (R.POST, post_log)):
        parts.append(
            R.parse_records(log, kind)
            .where(F.col("created_utc").isNotNull() & F.col("subreddit").isNotNull())
            .select(F.lit(ITEM_KINDS[kind]["offset_field"]).alias("partition_field"), "subreddit", "created_utc")
        )
    seen = (
        parts[0].unionByName(parts[1])
        .groupBy("partition_field", "subreddit")
        .agg(newest_milliseconds(F.col("created_utc")).alias("seen"))
    )
    return merge_offsets(stored, seen)


# DuckDB: what compaction keeps of the comments topic.
COMPACTED_COMMENTS_SQL = """
WITH raw AS (SELECT DISTINCT "partition", "key", "offset", "timestamp", "value" FROM comment_topic WHERE "key" IS NOT NULL),
    last AS (SELECT *, row_number() OVER (PARTITION BY "partition", "key" ORDER BY "offset" DESC) AS rn FROM raw)
SELECT "partition", decode("key") AS "key", "offset", decode("value") AS "value", "timestamp"
FROM last WHERE rn = 1 AND "value" IS NOT NULL
"""


_BOTH_LOGS_SQL_CTE = R.DECODED_COMMENTS_SQL_CTE + "," + R.DECODED_POSTS_SQL_CTE_P + """,
    valid AS (
      SELECT 'comment' AS kind, "partition", "offset", "timestamp", v, v->>'id' AS id,
             CAST(json_extract(v, '$.created_utc') AS BIGINT) AS created_utc, v->>'subreddit' AS subreddit,
             v->>'body' AS text FROM chk WHERE reason IS NULL
      UNION ALL
      SELECT 'post', "partition", "offset", "timestamp", v, v->>'id', CAST(json_extract(v, '$.created_utc') AS BIGINT),
             v->>'subreddit', v->>'title' FROM p_chk WHERE reason IS NULL)"""

# DuckDB: comments and posts as one feed of valid records.
MERGED_FEED_SQL = f"""
WITH {_BOTH_LOGS_SQL_CTE}
SELECT kind, "partition", "offset", id, created_utc, subreddit, text FROM valid
"""

# DuckDB: resume offsets per kind and community merged with the stored offsets.
SOURCE_OFFSETS_SQL = f"""
WITH {_BOTH_LOGS_SQL_CTE},
    seen AS (SELECT CASE kind WHEN 'comment' THEN 'comments-subreddit' ELSE 'posts-subreddit' END AS partition_field,
                    subreddit, max(created_utc) * 1000 AS seen
             FROM valid WHERE created_utc IS NOT NULL AND subreddit IS NOT NULL GROUP BY ALL)
SELECT coalesce(o.partition_field, s.partition_field) AS partition_field, coalesce(o.subreddit, s.subreddit) AS subreddit,
       CAST(greatest(coalesce(o.created, s.seen), coalesce(s.seen, o.created)) AS BIGINT) AS created
FROM connector_offsets o FULL JOIN seen s ON o.partition_field = s.partition_field AND o.subreddit = s.subreddit
"""

# DuckDB: creation-to-log lag per kind and UTC day.
INGEST_LAG_SQL = f"""
WITH {_BOTH_LOGS_SQL_CTE},
    lags AS (SELECT kind, CAST(make_timestamp(created_utc * 1000000) AS DATE) AS day,
                    CAST(floor(epoch("timestamp")) AS BIGINT) - created_utc AS lag
             FROM valid WHERE created_utc IS NOT NULL)
SELECT kind, day, count(*) AS records, count(lag > 3600 OR NULL) AS late, max(lag) AS max_lag,
       quantile_disc(lag, 0.5) AS p50_lag
FROM lags GROUP BY ALL
"""

# DuckDB: items held by two or more records.
DUPLICATE_IDS_SQL = f"""
WITH {_BOTH_LOGS_SQL_CTE}
SELECT kind, id, count(*) AS records, count(DISTINCT v) AS versions, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM valid GROUP BY kind, id HAVING count(*) >= 2
"""

# DuckDB: offsets, times, tombstones and invalid records per log partition.
TOPIC_OFFSET_RANGES_SQL = f"""
WITH {R.DECODED_COMMENTS_SQL_CTE},{R.DECODED_POSTS_SQL_CTE_P},
    recs AS (
      SELECT DISTINCT 'forum-comments' AS topic, "partition", "offset", "timestamp", reason IS NOT NULL AS invalid FROM chk
      UNION ALL
      SELECT DISTINCT 'forum-posts', "partition", "offset", "timestamp", reason IS NOT NULL FROM p_chk),
    raw_all AS (SELECT 'forum-comments' AS topic, "partition", "offset", "value" IS NULL AS tomb FROM comment_topic
                UNION ALL SELECT 'forum-posts', "partition", "offset", "value" IS NULL FROM post_topic),
    tombs AS (SELECT topic, "partition", "offset", bool_or(tomb) AS tomb FROM raw_all GROUP BY ALL)
SELECT r.topic, r."partition", count(*) AS records, min(r."offset") AS min_offset, max(r."offset") AS max_offset,
       min(r."timestamp") AS first_ts, max(r."timestamp") AS last_ts,
       count(t.tomb OR NULL) AS tombstones, count(r.invalid OR NULL) AS invalid
FROM recs r JOIN tombs t USING (topic, "partition", "offset")
GROUP BY r.topic, r."partition"
"""
