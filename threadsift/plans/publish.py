"""Appending keyed records to topic logs, at places that last.

A topic's records lie in one table, in a batch for each run and in buckets by a hash
of their id, so that a run reads only the buckets that its own ids fall into to learn
which it has published before.  Batches are merged as those of stream indexes are
(:mod:`threadsift.streaming.upsert`).

All records of a community go to one log partition, in order of creation, and take
offsets beyond all that the partition held.  Where each community and each partition
stands is kept in a small table, written after the batch; batches it does not know
yet, because a run was stopped in between, are read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from threadsift import workspace
from threadsift.operators import analytics as A
from threadsift.plans import versions
from threadsift.streaming import upsert as U

LOG_PARTITIONS = 3

RECORD_FIELDS = ("topic", "kind", "id", "subreddit", "created_utc", "key", "value")
_RECORD = StructType(
    [StructField(name, LongType() if name == "created_utc" else StringType()) for name in RECORD_FIELDS]
    + [
        StructField("version_ts", TimestampType()),
        StructField("version_offset", LongType()),
        StructField("version_partition", IntegerType()),
    ]
)
TABLE = U.table_schema(_RECORD)
#: A community's log partition; without a community, the partition's last offset.
PLACES = StructType(
    [StructField("subreddit", StringType()), StructField("partition", IntegerType()), StructField("last_offset", LongType())]
)


def places_of(log: DataFrame, partitions: int = LOG_PARTITIONS) -> DataFrame:
    """Which partition each community of a log is in (the lowest, if several), and where the partitions end."""
    records = log.where(F.col("partition").between(0, partitions - 1)).select(
        F.get_json_object(F.col("key").cast("string"), "$.subreddit").alias("subreddit"), "partition", "offset"
    )
    return _places(records)


def _places(records: DataFrame) -> DataFrame:
    ends = records.groupBy("partition").agg(F.max("offset").alias("last_offset"))
    named = records.where(F.col("subreddit").isNotNull()).groupBy("subreddit").agg(F.min("partition").alias("partition"))
    return ends.unionByName(named, allowMissingColumns=True).select(*PLACES.names)


def _known_places(spark: SparkSession, table: str, log: DataFrame | None) -> DataFrame:
    """Places after all batches, also those that a stopped run left without."""
    root = f"{table}-places"
    stored = versions.read(spark, root, PLACES)
    if stored is None:
        stored = spark.createDataFrame([], PLACES) if log is None else places_of(log)
        versions.write(spark, root, stored, number=0)
        stored = versions.read(spark, root, PLACES)
    counted = versions.numbers(spark, root)[-1]  # version n + 1 follows batch n
    merged = U.last_merged(spark, table)
    later = (
        U.read_all(spark, table, TABLE) if merged is not None and merged >= counted
        else U.read_batches(spark, table, TABLE).where(F.col("batch_id") >= counted)
    )
    return _join_places(stored, later.select("subreddit", F.col("version_partition").alias("partition"), F.col("version_offset").alias("offset")))


def _join_places(places: DataFrame, records: DataFrame) -> DataFrame:
    both = places.unionByName(_places(records))
    ends = both.where(F.col("subreddit").isNull()).groupBy("subreddit", "partition").agg(F.max("last_offset").alias("last_offset"))
    named = both.where(F.col("subreddit").isNotNull()).groupBy("subreddit").agg(F.min("partition").alias("partition"))
    return ends.unionByName(named, allowMissingColumns=True).select(*PLACES.names)


def publish(
    spark: SparkSession, records: DataFrame, root: str, topic: str, log: DataFrame | None = None,
    partitions: int = LOG_PARTITIONS, buckets: int = U.DEFAULT_BUCKETS,
) -> None:
    """Append a topic's records whose id it has not published yet.

    ``records`` has the fields of keyed records, each id once.  ``log`` is what the topic
    held before the first run; it is read once.
    """
    table = f"{root}/{topic}"
    incoming = records.where(F.col("topic") == topic).withColumn("bucket", U.bucket_of(F.col("id"), buckets))
    incoming = workspace.kept(incoming, "publish")
    known = U.known_ids(spark, table, TABLE, incoming)
    new = workspace.kept(incoming.join(known, "id", "left_anti"), "publish")
    if new.isEmpty():
        return
    places = workspace.kept(_known_places(spark, table, log), "places")
    homes = places.where(F.col("subreddit").isNotNull()).select("subreddit", F.col("partition").alias("home"))
    ends = places.where(F.col("subreddit").isNull()).select(F.col("partition").alias("version_partition"), "last_offset")
    fallback = F.pmod(F.xxhash64("subreddit"), F.lit(partitions)).cast("int")
    placed = new.join(homes, "subreddit", "left").withColumn("version_partition", F.coalesce("home", fallback))
    numbered = A.sequence_within_group(placed, "version_partition", "created_utc", "id").join(ends, "version_partition", "left")
    rows = numbered.select(
        *RECORD_FIELDS, F.current_timestamp().alias("version_ts"),
        (F.coalesce("last_offset", F.lit(-1)) + F.col("seq")).alias("version_offset"), "version_partition",
        F.lit(False).alias("deleted"), "bucket",
    )
    number = U.next_batch(spark, table)
    U.write_batch(rows.hint("rebalance", "bucket"), table, number, ["bucket"])
    written = spark.read.schema(TABLE).parquet(f"{table}/batch_id={number}").select(
        "subreddit", F.col("version_partition").alias("partition"), F.col("version_offset").alias("offset")
    )
    versions.write(spark, f"{table}-places", _join_places(places, written), number=number + 1)


def published(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """A topic's published records: their fields, partition, offset and time of publishing."""
    return U.read_all(spark, f"{root}/{topic}", TABLE).select(
        *RECORD_FIELDS, F.col("version_partition").alias("partition"), F.col("version_offset").alias("offset"),
        F.col("version_ts").alias("timestamp"),
    )


def as_log(records: DataFrame) -> DataFrame:
    """Published records with the columns of a log, as the index builds read it."""
    return records.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), "topic", "partition",
        "offset", "timestamp",
    )
