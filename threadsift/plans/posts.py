"""The post pipeline: posts log -> validated, versioned index and JSON documents.

Same shape as the comment pipeline without the model: decode and validate,
keep each post's newest valid version, add UTC and display-zone times, and
write documents partitioned by UTC day.  Posts stay even with a null title or
url.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from threadsift.functions import timefuncs as T
from threadsift.operators import records as R
from threadsift.plans import sinks, versions
from threadsift.plans.comments import QUARANTINE_SCHEMA, quarantine_rows

INDEX_COLUMNS = ("id", "created_utc", "local_time", "title", "url", "subreddit")

INDEX_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("created_utc", TimestampType()),
        StructField("local_time", TimestampNTZType()),
        StructField("title", StringType()),
        StructField("url", StringType()),
        StructField("subreddit", StringType()),
        StructField("version_ts", TimestampType()),
        StructField("version_offset", LongType()),
        StructField("version_partition", IntegerType()),
        StructField("day", DateType()),
    ]
)


def post_documents(
    log: DataFrame, zone: str = T.DISPLAY_ZONE, fields: Sequence[str] = ("title", "url", "subreddit")
) -> DataFrame:
    """Newest valid version of each post, with times.

    Columns: id, created_epoch, created_utc, local_time, ``fields`` (only these
    text columns are shuffled), version_ts, version_offset, version_partition.
    """
    latest = R.latest_versions(R.decode_records(log, R.POST), R.POST, ["created_utc", *fields])
    return latest.select(
        "id",
        F.col("created_utc").alias("created_epoch"),
        T.epoch_to_timestamp(F.col("created_utc")).alias("created_utc"),
        T.local_wall_clock(F.col("created_utc"), zone).alias("local_time"),
        *fields,
        F.col("timestamp").alias("version_ts"),
        F.col("offset").alias("version_offset"),
        F.col("partition").alias("version_partition"),
    )


def post_index(log: DataFrame, zone: str = T.DISPLAY_ZONE) -> DataFrame:
    return post_documents(log, zone).select(*INDEX_COLUMNS)


def index_rows(docs: DataFrame) -> DataFrame:
    return docs.select(
        *INDEX_COLUMNS, "version_ts", "version_offset", "version_partition",
        T.utc_day(F.col("created_epoch")).alias("day"),
    )


def json_documents(docs: DataFrame) -> DataFrame:
    """Each post as the JSON document the index stores: id, document.

    Keys created_utc (UTC, yyyy-MM-dd HH:mm:ss), title, url, subreddit, id;
    nulls are written as JSON null.
    """
    return docs.select(
        "id",
        sinks.json_document(
            {
                "created_utc": sinks.document_time(T.utc_wall_clock(F.col("created_epoch"))),
                "title": F.col("title"),
                "url": F.col("url"),
                "subreddit": F.col("subreddit"),
                "id": F.col("id"),
            }
        ).alias("document"),
    )


def build_post_index(
    spark: SparkSession,
    log: DataFrame,
    index_path: str,
    quarantine_path: str,
    strict: bool = False,
    zone: str = T.DISPLAY_ZONE,
) -> None:
    """Rebuild the post index and its quarantine table from the whole log."""
    sinks.ensure_table(spark, quarantine_path, QUARANTINE_SCHEMA, ["kind"])
    rejected = quarantine_rows(log, R.POST)
    if strict:
        R.ensure_no_rejects(rejected)
    sinks.overwrite_partitions(rejected, quarantine_path, ["kind"])
    rows = sinks.clustered(index_rows(post_documents(log, zone)), ["day"], ["id"])
    versions.write(spark, index_path, rows, partition_by=["day"])


def read_post_index(spark: SparkSession, index_path: str) -> DataFrame | None:
    """The stored post index without its version columns; None if it was never built."""
    stored = versions.read(spark, index_path, INDEX_SCHEMA)
    return None if stored is None else stored.select(*INDEX_COLUMNS)


# DuckDB CTE: the post index's rows (newest valid version per id), as ``pdocs``.
INDEXED_POSTS_SQL_CTE = R.DECODED_POSTS_SQL_CTE_P + """,
    pdocs AS (
      SELECT v->>'id' AS id, CAST(json_extract(v, '$.created_utc') AS BIGINT) AS created_epoch,
             v->>'title' AS title, v->>'url' AS url, v->>'subreddit' AS subreddit
      FROM p_chk WHERE reason IS NULL
      QUALIFY row_number() OVER (PARTITION BY v->>'id' ORDER BY "timestamp" DESC, "offset" DESC, "partition" DESC) = 1)"""

# DuckDB: the post index (times as UTC instants and Europe/Rome wall clock).
INDEX_POSTS_SQL = f"""
WITH {INDEXED_POSTS_SQL_CTE}
SELECT id, make_timestamp(created_epoch * 1000000) AS created_utc,
       timezone('Europe/Rome', to_timestamp(created_epoch)) AS local_time, title, url, subreddit
FROM pdocs
"""
