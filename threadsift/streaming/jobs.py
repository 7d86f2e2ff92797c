"""Streaming jobs: keep the indexes, offsets and live views current.

Every job reads its source as a stream, processes micro-batches with
``foreachBatch`` and keeps its progress in a checkpoint, so it can stop and
restart between any two batches; batches write idempotently, so a replayed
batch changes nothing.  The ``(spark, base_dir)`` functions run a job over the
landed tables with an ``availableNow`` trigger and return what it left behind.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from threadsift import jobs as batch_jobs
from threadsift.functions import entities as E
from threadsift.functions import timefuncs as T
from threadsift.operators import analytics as A
from threadsift.operators import feed as FD
from threadsift.operators import records as R
from threadsift.operators.model import CommentModel
from threadsift.plans import comments as PC
from threadsift.plans import ingest as PI
from threadsift.plans import posts as PP
from threadsift.plans import versions
from threadsift.sources import tables as S
from threadsift.streaming import dedup as D
from threadsift.streaming import sources as SS
from threadsift.streaming import upsert as U

#: How often a running stream takes a batch, unless its caller says otherwise.
COMMENT_INTERVAL, POST_INTERVAL = "3 seconds", "5 seconds"

COMMENT_PAYLOAD = StructType([f for f in PC.INDEX_SCHEMA.fields if f.name != "day"])
POST_PAYLOAD = StructType([f for f in PP.INDEX_SCHEMA.fields if f.name != "day"])
COMMENT_TABLE = U.table_schema(COMMENT_PAYLOAD)
POST_TABLE = U.table_schema(POST_PAYLOAD)

TERM_COUNTS_SCHEMA = StructType(
    [StructField("subreddit", StringType()), StructField("term", StringType()), StructField("documents", LongType())]
)
TERM_CHANGES_TABLE = StructType(TERM_COUNTS_SCHEMA.fields + [StructField("bucket", IntegerType())])

HOUR_COUNTS = StructType([StructField("hour_start", TimestampType()), StructField("comments", LongType())])
PASSED_ITEMS = StructType([
    StructField("poll_id", LongType()), StructField("position", IntegerType()), StructField("kind", StringType()),
    StructField("polled_at", TimestampType()), StructField("id", StringType()), StructField("subreddit", StringType()),
    StructField("created_utc", LongType()), StructField("score", LongType()),
])


#: Documents shown of each interval.
SHOWN = 20
PREVIEW_TABLE = StructType([
    StructField("batch_start", TimestampType()), StructField("timestamp", TimestampType()),
    StructField("partition", IntegerType()), StructField("offset", LongType()), StructField("id", StringType()),
    StructField("created_utc", TimestampType()),
    *[StructField(name, StringType()) for name in ("subreddit", "author", "body", "title", "url")],
    StructField("prediction", FloatType()), StructField("words", StringType()),
])


def _batch_versions(batch: DataFrame, kind: str) -> DataFrame:
    """A batch's newest valid version per id, as stored-row columns plus deleted."""
    latest = R.latest_versions(R.decode_records(batch, kind), kind)
    fields = [c for c in R.FIELDS[kind] if c not in ("id", "created_utc")]
    deleted = F.col("body").isNull() if kind == R.COMMENT else F.lit(False)
    return latest.select(
        "id",
        F.col("created_utc").alias("created_epoch"),
        T.epoch_to_timestamp(F.col("created_utc")).alias("created_utc"),
        T.local_wall_clock(F.col("created_utc")).alias("local_time"),
        *fields,
        F.col("timestamp").alias("version_ts"),
        F.col("offset").alias("version_offset"),
        F.col("partition").alias("version_partition"),
        deleted.alias("deleted"),
    )


def _quarantine(batch: DataFrame, kind: str, path: str, batch_id: int) -> None:
    rejected = R.quarantine_records(batch, kind).withColumn("batch_id", F.lit(batch_id))
    rejected.write.mode("overwrite").parquet(f"{path}/kind={kind}/batch_id={batch_id}")


def _start(writer, checkpoint: str, available_now: bool, interval: str):
    """Run a stream over what has landed, or go on with a batch every ``interval``."""
    writer = writer.option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()
    if available_now:
        query.awaitTermination()
    return query


def _run(query_df: DataFrame, handler, checkpoint: str, available_now: bool = True, interval: str = COMMENT_INTERVAL):
    return _start(query_df.writeStream.foreachBatch(handler), checkpoint, available_now, interval)


def comment_index_stream(
    spark: SparkSession,
    log_stream: DataFrame,
    model: CommentModel,
    state_root: str,
    buckets: int = U.DEFAULT_BUCKETS,
    available_now: bool = True,
    lexicon: E.Lexicon | None = None,
    interval: str = COMMENT_INTERVAL,
):
    """Keep the comment index current from a comments-log stream (upsert by id)."""
    table = f"{state_root}/index"

    def enrich(rows: DataFrame) -> DataFrame:
        return PC.enrich_comments(rows, model, lexicon=lexicon)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        _quarantine(batch, R.COMMENT, f"{state_root}/quarantine", batch_id)
        U.append_versions(
            _batch_versions(batch, R.COMMENT), table, batch_id, COMMENT_TABLE, enrich=enrich, buckets=buckets
        )

    return _run(log_stream, handle, f"{state_root}/checkpoint", available_now, interval)


def read_stream_comment_index(spark: SparkSession, state_root: str) -> DataFrame:
    """The live comment index: stored rows that are not deletions."""
    stored = U.read_latest(spark, f"{state_root}/index", COMMENT_TABLE)
    return stored.where(~F.col("deleted")).select(*PC.INDEX_COLUMNS)


def post_index_stream(
    spark: SparkSession, log_stream: DataFrame, state_root: str, buckets: int = U.DEFAULT_BUCKETS,
    available_now: bool = True, interval: str = POST_INTERVAL,
):
    """Keep the post index current from a posts-log stream (upsert by id)."""
    table = f"{state_root}/index"

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        _quarantine(batch, R.POST, f"{state_root}/quarantine", batch_id)
        U.append_versions(_batch_versions(batch, R.POST), table, batch_id, POST_TABLE, buckets=buckets)

    return _run(log_stream, handle, f"{state_root}/checkpoint", available_now, interval)


def read_stream_post_index(spark: SparkSession, state_root: str) -> DataFrame:
    stored = U.read_latest(spark, f"{state_root}/index", POST_TABLE)
    return stored.where(~F.col("deleted")).select(*PP.INDEX_COLUMNS)


def compact_index(spark: SparkSession, state_root: str, kind: str) -> None:
    """Merge the batches that an index stream has written into one, while it and its readers go on."""
    U.merge_batches(spark, f"{state_root}/index", {R.COMMENT: COMMENT_TABLE, R.POST: POST_TABLE}[kind])
    U.remove_merged_batches(spark, f"{state_root}/index")


def read_both_indexes(spark: SparkSession, comments_root: str, posts_root: str) -> DataFrame:
    """The documents of both live indexes, with their kind; fields that a kind lacks are null."""
    comments = read_stream_comment_index(spark, comments_root).select(F.lit(R.COMMENT).alias("kind"), "*")
    posts = read_stream_post_index(spark, posts_root).select(F.lit(R.POST).alias("kind"), "*")
    return comments.unionByName(posts, allowMissingColumns=True).select(
        "kind", "id", "created_utc", "local_time", "subreddit", "author", "body", "title", "url", "prediction",
        "probability", "words",
    )


def preview_stream(
    spark: SparkSession, log_stream: DataFrame, kind: str, state_root: str, interval_seconds: int,
    enrich: Callable[[DataFrame], DataFrame] | None = None, available_now: bool = True,
):
    """Keep the first documents of every interval of log time, at most twenty.

    ``interval_seconds`` is also how often a running stream takes a batch.  How it is cut
    changes nothing: what two batches bring for one interval is put together when read.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = R.decode_records(batch, kind).where(F.col("reason").isNull())
        if kind == R.COMMENT:
            valid = valid.where(F.col("body").isNotNull())
        start = F.floor(F.unix_seconds("timestamp") / interval_seconds) * interval_seconds
        documents = valid.withColumn("batch_start", F.timestamp_seconds(start))
        # Copies of a record share their rank, so they take no other record's place.
        rank = F.dense_rank().over(Window.partitionBy("batch_start").orderBy("timestamp", "partition", "offset"))
        first = documents.withColumn("rank", rank).where(F.col("rank") <= SHOWN).dropDuplicates(["partition", "offset"])
        shown = first.select(
            "batch_start", "timestamp", "partition", "offset", *[c for c in R.FIELDS[kind] if c != "created_utc"],
            T.epoch_to_timestamp(F.col("created_utc")).alias("created_utc"),
        )
        shown = enrich(shown) if enrich else shown
        have = set(shown.columns)
        U.write_batch(shown.select(
            *[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in PREVIEW_TABLE.fields]
        ), f"{state_root}/previews", batch_id, [])

    return _run(log_stream, handle, f"{state_root}/checkpoint", available_now, f"{interval_seconds} seconds")


def read_previews(spark: SparkSession, state_root: str, kind: str) -> DataFrame:
    """The documents shown of each interval, by rank."""
    stored = U.read_batches(spark, f"{state_root}/previews", PREVIEW_TABLE).dropDuplicates(["partition", "offset"])
    rank = F.row_number().over(Window.partitionBy("batch_start").orderBy("timestamp", "partition", "offset"))
    return stored.withColumn("rank", rank).where(F.col("rank") <= SHOWN).select(
        F.lit(kind).alias("kind"), "batch_start", "rank", "id", "created_utc", "subreddit", "author", "body", "title",
        "url", "prediction", "words",
    )


def community_terms_stream(
    spark: SparkSession, log_stream: DataFrame, state_root: str, buckets: int = U.DEFAULT_BUCKETS,
    available_now: bool = True,
):
    """Keep per-community document counts of content terms current.

    Each batch stores its newest version of every comment, and how they change
    the counts: minus the terms of the version that was newest before the batch,
    plus those of the new one.  Both depend only on earlier batches and the
    batch itself, so a replay after a crash at any point writes the same again.
    Counts are summed and ranked when read.
    """
    table, changes = f"{state_root}/documents", f"{state_root}/term_changes"

    def terms(rows: DataFrame, sign: int) -> DataFrame:
        live = rows.where(~F.col("deleted"))
        return A.document_terms(live, "body", ["subreddit"]).withColumn("documents", F.lit(sign))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        U.append_versions(_batch_versions(batch, R.COMMENT), table, batch_id, COMMENT_TABLE, buckets=buckets)
        fresh = U.read_batches(spark, table, COMMENT_TABLE).where(F.col("batch_id") == batch_id)
        old = U.read_latest(spark, table, COMMENT_TABLE, before=batch_id, ids=fresh)
        version = F.struct(*U.VERSION_COLUMNS)
        before = old.select("id", version.alias("_before"))
        newer = fresh.join(before, "id", "left").where(F.col("_before").isNull() | (version > F.col("_before")))
        replaced = old.join(newer.select("id"), "id", "left_semi")
        change = (
            terms(replaced, -1).unionByName(terms(newer, 1))
            .groupBy("subreddit", "term")
            .agg(F.sum("documents").alias("documents"))
            .where(F.col("documents") != 0)
            .withColumn("bucket", U.bucket_of(F.col("term"), buckets))
        )
        U.write_batch(change.hint("rebalance", "bucket"), changes, batch_id, ["bucket"])

    return _run(log_stream, handle, f"{state_root}/checkpoint", available_now)


def read_community_terms(spark: SparkSession, state_root: str, k: int = 5) -> DataFrame:
    """Top-k terms per community from the stream's counts."""
    changes = U.read_batches(spark, f"{state_root}/term_changes", TERM_CHANGES_TABLE)
    counts = changes.groupBy("subreddit", "term").agg(F.sum("documents").alias("documents"))
    ranked = A.top_k_per_group(
        counts.where(F.col("documents") > 0), ["subreddit"], [F.col("documents").desc(), F.col("term").asc()], k
    )
    return ranked.select("subreddit", "rank", "term", "documents")


def hourly_activity_stream(
    spark: SparkSession, log_stream: DataFrame, state_root: str, max_late_seconds: int = D.WEEK_SECONDS,
    available_now: bool = True, log_partitions: int = D.LOG_PARTITIONS,
):
    """Running distinct-comment counts per UTC hour of creation.

    Each batch stores how many comments it adds to each hour; a replay replaces that.
    """
    counts = f"{state_root}/hour-counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        U.write_batch(batch.groupBy("hour_start").agg(F.count("*").alias("comments")).repartition(1), counts, batch_id, [])

    found = D.new_comments_by_hour(log_stream, max_late_seconds, log_partitions)
    return _run(found, handle, f"{state_root}/checkpoint", available_now)


def read_hourly_activity(spark: SparkSession, state_root: str) -> DataFrame:
    """Distinct comments per hour from all batches of the stream."""
    added = U.read_batches(spark, f"{state_root}/hour-counts", HOUR_COUNTS)
    return added.groupBy("hour_start").agg(F.sum("comments").alias("comments"))


def dedup_feed_stream(
    spark: SparkSession, feed_stream: DataFrame, state_root: str, forget_seconds: int = D.WEEK_SECONDS,
    available_now: bool = True, interval: str = COMMENT_INTERVAL,
):
    """Pass each polled item on once, into the folder ``items``."""
    items = D.new_feed_items(feed_stream, forget_seconds)
    writer = items.writeStream.format("parquet").outputMode("append").option("path", f"{state_root}/items")
    return _start(writer, f"{state_root}/checkpoint", available_now, interval)


def ingest_stream(
    spark: SparkSession,
    feed_stream: DataFrame,
    subscriptions: DataFrame,
    initial_offsets: DataFrame,
    state_root: str,
    available_now: bool = True,
):
    """Run the ingest job continuously over a landed-feed stream.

    The offsets snapshot is taken once, when the stream first starts, and
    kept in the state folder; restarts reuse it.  Each batch appends only
    records whose id their topic lacks, then writes a new
    version of the stored offsets.
    """
    snapshot = f"{state_root}/offsets-snapshot"
    versions.write(spark, snapshot, PI.read_offsets(spark, f"{state_root}/offsets", initial_offsets), 1)
    pinned = versions.read(spark, snapshot, PI.OFFSETS_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        parsed = FD.parse_feed_items(batch)
        parsed.where(F.col("reason").isNotNull()).select(
            "poll_id", F.col("position").cast("bigint").alias("position"), "kind", "line", "reason"
        ).write.mode("overwrite").parquet(f"{state_root}/quarantine/batch_id={batch_id}")
        records = FD.ingest_records(parsed, subscriptions, pinned)
        PI.publish_all(spark, records, state_root)
        stored = PI.read_offsets(spark, f"{state_root}/offsets", pinned)
        # All of the batch's records count, also those that an interrupted run had appended before.
        PI.write_offsets(spark, f"{state_root}/offsets", FD.advance_offsets(stored, records))

    return _run(feed_stream, handle, f"{state_root}/checkpoint", available_now)


# ---------------------------------------------------------------- jobs over landed tables


def _state(spark: SparkSession, base_dir: str, name: str) -> str:
    return batch_jobs.job_path(spark, base_dir, "streams", name)


def stream_index_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the comments log into the upserted comment index; return the index."""
    state = _state(spark, base_dir, "comments")
    model = batch_jobs.comment_model(spark, base_dir)
    lexicon = batch_jobs.entity_lexicon(spark, base_dir)
    comment_index_stream(
        spark, SS.read_log_table(spark, base_dir, S.COMMENT_TOPIC), model, state, lexicon=lexicon
    )
    return read_stream_comment_index(spark, state)


def stream_index_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the posts log into the upserted post index; return the index."""
    state = _state(spark, base_dir, "posts")
    post_index_stream(spark, SS.read_log_table(spark, base_dir, S.POST_TOPIC), state)
    return read_stream_post_index(spark, state)


def stream_community_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the comments log into per-community term counts; return the top five per community."""
    state = _state(spark, base_dir, "community-terms")
    community_terms_stream(spark, SS.read_log_table(spark, base_dir, S.COMMENT_TOPIC), state)
    return read_community_terms(spark, state)


def stream_hourly_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the comments log into hourly distinct-comment counts; return them."""
    state = _state(spark, base_dir, "hourly")
    hourly_activity_stream(spark, SS.read_log_table(spark, base_dir, S.COMMENT_TOPIC), state)
    return read_hourly_activity(spark, state)


def stream_batch_previews(
    spark: SparkSession, base_dir: str, comment_seconds: int = 3, post_seconds: int = 5
) -> DataFrame:
    """Stream both logs and show the first twenty documents of each interval."""
    model, lexicon = batch_jobs.comment_model(spark, base_dir), batch_jobs.entity_lexicon(spark, base_dir)

    def enrich(rows: DataFrame) -> DataFrame:
        return PC.enrich_comments(rows, model, lexicon=lexicon)

    comments = _state(spark, base_dir, f"comment-previews-{comment_seconds}")
    posts = _state(spark, base_dir, f"post-previews-{post_seconds}")
    preview_stream(spark, SS.read_log_table(spark, base_dir, S.COMMENT_TOPIC), R.COMMENT, comments, comment_seconds, enrich)
    preview_stream(spark, SS.read_log_table(spark, base_dir, S.POST_TOPIC), R.POST, posts, post_seconds)
    return read_previews(spark, comments, R.COMMENT).unionByName(read_previews(spark, posts, R.POST))


def stream_dedup_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the landed feed and pass on each item once; return the copies passed on."""
    state = _state(spark, base_dir, "dedup-feed")
    dedup_feed_stream(spark, SS.read_feed_table(spark, base_dir, S.FEED_ITEMS), state)
    return spark.read.schema(PASSED_ITEMS).parquet(f"{state}/items")


def stream_ingest_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the landed feed through ingest; return the topic records."""
    state = _state(spark, base_dir, "ingest")
    ingest_stream(
        spark,
        SS.read_feed_table(spark, base_dir, S.FEED_ITEMS),
        S.subscriptions(spark, base_dir),
        S.connector_offsets(spark, base_dir),
        state,
    )
    return PI.published_records(spark, state).select(
        "topic", "kind", "id", "subreddit", "created_utc", "key", "value"
    )


# DuckDB: distinct comment ids per UTC creation hour among valid records landed within seven days.
HOURLY_DISTINCT_COMMENTS_SQL = f"""
WITH {R.DECODED_COMMENTS_SQL_CTE},
    counted AS (
      SELECT v->>'id' AS id, CAST(json_extract(v, '$.created_utc') AS BIGINT) AS created, "timestamp"
      FROM chk WHERE reason IS NULL)
SELECT make_timestamp(CAST(floor(created / 3600) * 3600 AS BIGINT) * 1000000) AS hour_start,
       count(DISTINCT id) AS comments
FROM counted
WHERE created IS NOT NULL AND epoch("timestamp") - created <= {D.WEEK_SECONDS}
GROUP BY 1
"""
