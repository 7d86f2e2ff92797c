"""The ingest job: landed poller output -> topic folders, with stored offsets.

Offsets are read once, when the job starts, and pinned; every batch is judged
against that snapshot, never against offsets this run has written (as a
restarted connector does).  Records are appended to their topic's log
(:mod:`threadsift.plans.publish`) unless it holds their id already, so a rerun or a
retry after a crash adds nothing twice.  Only once records are committed are the
stored offsets advanced, by writing a complete new version of the offsets
table; readers take the newest complete version, so they never see a
half-written table.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from threadsift.operators import feed as FD
from threadsift.operators import records as R
from threadsift.plans import publish, versions

OFFSETS_SCHEMA = StructType(
    [
        StructField("partition_field", StringType()),
        StructField("subreddit", StringType()),
        StructField("created", LongType()),
    ]
)

FEED_QUARANTINE_SCHEMA = StructType(
    [
        StructField("poll_id", LongType()),
        StructField("position", LongType()),
        StructField("kind", StringType()),
        StructField("line", StringType()),
        StructField("reason", StringType()),
    ]
)


def read_offsets(spark: SparkSession, offsets_root: str, initial: DataFrame | None = None) -> DataFrame:
    """The newest version of the stored offsets, or ``initial`` when none exists."""
    stored = versions.read(spark, offsets_root, OFFSETS_SCHEMA)
    if stored is not None:
        return stored
    if initial is None:
        return spark.createDataFrame([], OFFSETS_SCHEMA)
    return initial.select("partition_field", "subreddit", F.col("created").cast("bigint").alias("created"))


def write_offsets(spark: SparkSession, offsets_root: str, offsets: DataFrame) -> None:
    """Replace the stored offsets as a whole, by a new version."""
    versions.write(spark, offsets_root, offsets.select("partition_field", "subreddit", "created"))


def snapshot(spark: SparkSession, offsets: DataFrame, run_dir: str) -> DataFrame:
    """Pin a table as it is now, in the shared folder (lineage cut, survives executor loss)."""
    offsets.write.mode("overwrite").parquet(run_dir)
    return spark.read.schema(OFFSETS_SCHEMA).parquet(run_dir)


def publish_all(
    spark: SparkSession, records: DataFrame, state_root: str, logs: Mapping[str, DataFrame] | None = None
) -> None:
    """Append records to their topics' logs; ``logs`` are what the topics held before the first run."""
    for topic in R.TOPIC_NAMES.values():
        publish.publish(spark, records, f"{state_root}/topics", topic, (logs or {}).get(topic))


def published_records(spark: SparkSession, state_root: str) -> DataFrame:
    """Everything published to both topics, with its place in the log."""
    comments, posts = (publish.published(spark, f"{state_root}/topics", topic) for topic in R.TOPIC_NAMES.values())
    return comments.unionByName(posts)


def write_topic_kafka(records: DataFrame, bootstrap_servers: str) -> None:
    """Publish keyed records to their Kafka topics (needs the Kafka connector).

    ``records`` carries topic, key and value as produced by the ingest
    operators; Kafka's producer partitions by key, keeping each community's
    records in order in one partition.
    """
    (
        records.select("topic", F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .save()
    )


def run_ingest(
    spark: SparkSession,
    feed: DataFrame,
    subscriptions: DataFrame,
    initial_offsets: DataFrame,
    state_root: str,
    inclusive: bool = False,
    logs: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """One ingest run over a landed feed; returns all published records with their places.

    ``state_root`` holds ``topics/`` (one folder per topic), ``offsets/``
    (versioned stored offsets), ``quarantine/`` and run snapshots.
    """
    offsets_root = f"{state_root}/offsets"
    run_id = uuid.uuid4().hex[:12]
    pinned = snapshot(spark, read_offsets(spark, offsets_root, initial_offsets), f"{state_root}/runs/{run_id}/offsets")
    parsed = FD.parse_feed_items(feed)
    rejected = parsed.where(F.col("reason").isNotNull()).select(
        "poll_id", F.col("position").cast("bigint").alias("position"), "kind", "line", "reason"
    )
    rejected.write.mode("overwrite").parquet(f"{state_root}/quarantine")
    records = FD.ingest_records(parsed, subscriptions, pinned, inclusive)
    publish_all(spark, records, state_root, logs)
    # All of the run's records count, also those that an interrupted run had appended before.
    write_offsets(spark, offsets_root, FD.advance_offsets(pinned, records))
    return published_records(spark, state_root)
