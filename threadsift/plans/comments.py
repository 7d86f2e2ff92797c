"""The comment pipeline: comments log -> validated, versioned, enriched index.

One lazy plan per run: decode and validate each record, keep each comment's
newest valid version (one shuffle on ``id``), drop comments whose newest body
is null, add the UTC instant and the display-zone wall clock, score the body
with the saved classifier, tag entities, and write documents partitioned by UTC
day.  Rejected records go to a quarantine table with their reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from threadsift.functions import entities as E
from threadsift.functions import timefuncs as T
from threadsift.operators import records as R
from threadsift.operators.model import CommentModel
from threadsift.plans import sinks, versions

INDEX_COLUMNS = (
    "id", "created_utc", "local_time", "subreddit", "author", "body", "prediction", "probability", "words",
)

INDEX_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("created_utc", TimestampType()),
        StructField("local_time", TimestampNTZType()),
        StructField("subreddit", StringType()),
        StructField("author", StringType()),
        StructField("body", StringType()),
        StructField("prediction", FloatType()),
        StructField("probability", DoubleType()),
        StructField("words", StringType()),
        StructField("version_ts", TimestampType()),
        StructField("version_offset", LongType()),
        StructField("version_partition", IntegerType()),
        StructField("day", DateType()),
    ]
)

QUARANTINE_SCHEMA = StructType(
    [
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("value", StringType()),
        StructField("reason", StringType()),
        StructField("kind", StringType()),
    ]
)


def comment_documents(
    log: DataFrame, zone: str = T.DISPLAY_ZONE, fields: Sequence[str] = ("subreddit", "author", "body")
) -> DataFrame:
    """Newest valid version of each comment with a non-null body, with times.

    Columns: id, created_epoch (seconds), created_utc, local_time, ``fields``,
    version_ts, version_offset, version_partition.  These are exactly the
    comment index's rows; analytics that need no model read this.  Only the
    text columns in ``fields`` are shuffled; any string key of the comment may
    be named.
    """
    decoded = R.decode_records(log, R.COMMENT, [f for f in fields if f not in R.COMMENT_FIELDS])
    judged = decoded.withColumn("_has_body", F.col("body").isNotNull())
    latest = R.latest_versions(judged, R.COMMENT, ["created_utc", "_has_body", *fields])
    return latest.where("_has_body").select(
        "id",
        F.col("created_utc").alias("created_epoch"),
        T.epoch_to_timestamp(F.col("created_utc")).alias("created_utc"),
        T.local_wall_clock(F.col("created_utc"), zone).alias("local_time"),
        *fields,
        F.col("timestamp").alias("version_ts"),
        F.col("offset").alias("version_offset"),
        F.col("partition").alias("version_partition"),
    )


def add_entities(docs: DataFrame, tagger=None, lexicon: E.Lexicon | None = None) -> DataFrame:
    """Add ``entities`` (spans in text order) and ``words`` (their rendering).

    With ``tagger`` a caller's model tags the bodies; with ``lexicon`` its
    names and ordinary words guide the rules; with neither, capitals alone do, and
    sentence openers are always dropped.
    """
    if tagger is not None:
        tagged = E.model_entities(docs, "body", tagger)
    elif lexicon is not None:
        tagged = docs.withColumn("entities", lexicon.tag(F.col("body")))
    else:
        tagged = docs.withColumn("entities", E.rule_entities(F.col("body")))
    return tagged.withColumn("words", E.render_entities(F.col("entities")))


def enrich_comments(docs: DataFrame, model: CommentModel, tagger=None, lexicon: E.Lexicon | None = None) -> DataFrame:
    """Score and tag comment documents; keeps every input column."""
    return add_entities(model.score(docs, "body"), tagger, lexicon)


def comment_index(
    log: DataFrame, model: CommentModel, zone: str = T.DISPLAY_ZONE, tagger=None, lexicon: E.Lexicon | None = None
) -> DataFrame:
    """The comment index rows (contract columns only)."""
    return enrich_comments(comment_documents(log, zone), model, tagger, lexicon).select(*INDEX_COLUMNS)


def load_or_build_lexicon(spark: SparkSession, path: str, log: DataFrame) -> E.Lexicon:
    """The saved entity lexicon at ``path``; learned from a log's comments and saved first when absent."""
    if not sinks.path_exists(spark, f"{path}/_SUCCESS"):
        bodies = comment_documents(log, fields=["body"]).select("body")
        E.learn_lexicon(bodies).write.mode("overwrite").parquet(path)
    return E.lexicon_from(spark.read.parquet(path))


def index_rows(enriched: DataFrame) -> DataFrame:
    """Enriched documents in the stored index layout (with version and day)."""
    return enriched.select(
        *INDEX_COLUMNS,
        "version_ts",
        "version_offset",
        "version_partition",
        T.utc_day(F.col("created_epoch")).alias("day"),
    )


def quarantine_rows(log: DataFrame, kind: str) -> DataFrame:
    return R.quarantine_records(log, kind).withColumn("kind", F.lit(kind))


def build_comment_index(
    spark: SparkSession,
    log: DataFrame,
    model: CommentModel,
    index_path: str,
    quarantine_path: str,
    strict: bool = False,
    zone: str = T.DISPLAY_ZONE,
    tagger=None,
    lexicon: E.Lexicon | None = None,
) -> None:
    """Rebuild the comment index and its quarantine table from the whole log.

    The index is a new complete version, so readers keep the one before until it is stored.
    """
    sinks.ensure_table(spark, quarantine_path, QUARANTINE_SCHEMA, ["kind"])
    rejected = quarantine_rows(log, R.COMMENT)
    if strict:
        R.ensure_no_rejects(rejected)
    sinks.overwrite_partitions(rejected, quarantine_path, ["kind"])
    rows = index_rows(enrich_comments(comment_documents(log, zone), model, tagger, lexicon))
    versions.write(spark, index_path, sinks.clustered(rows, ["day"], ["id"]), partition_by=["day"])


def json_documents(enriched: DataFrame) -> DataFrame:
    """Each indexed comment as the JSON document the index stores: id, document.

    Keys created_utc (UTC, yyyy-MM-dd HH:mm:ss), subreddit, author, body,
    prediction and words; nulls are written as JSON null, never omitted.
    """
    return enriched.select(
        "id",
        sinks.json_document(
            {
                "created_utc": sinks.document_time(T.utc_wall_clock(F.col("created_epoch"))),
                "subreddit": F.col("subreddit"),
                "author": F.col("author"),
                "body": F.col("body"),
                "prediction": F.col("prediction"),
                "words": F.col("words"),
            }
        ).alias("document"),
    )


def read_comment_index(spark: SparkSession, index_path: str) -> DataFrame | None:
    """The stored comment index without its version columns; None if it was never built."""
    stored = versions.read(spark, index_path, INDEX_SCHEMA)
    return None if stored is None else stored.select(*INDEX_COLUMNS)


def read_comment_index_between(spark: SparkSession, index_path: str, lo: str, hi: str) -> DataFrame:
    """Stored comments created in [lo, hi) (UTC 'yyyy-MM-dd HH:mm:ss').

    The UTC-day bounds prune whole day folders before any file is opened;
    the exact instant bounds then filter within the edge days.
    """
    lo_ts, hi_ts = T.parse_index_date(F.lit(lo)), T.parse_index_date(F.lit(hi))
    stored = versions.read(spark, index_path, INDEX_SCHEMA)
    first, last = T.utc_day(T.timestamp_to_epoch(lo_ts)), T.utc_day(T.timestamp_to_epoch(hi_ts))
    days = F.col("day").between(first, last)
    return stored.where(days & (F.col("created_utc") >= lo_ts) & (F.col("created_utc") < hi_ts)).select(*INDEX_COLUMNS)


# DuckDB CTEs: the comment index's rows (newest valid version, non-null body).
INDEXED_COMMENTS_SQL_CTE = R.DECODED_COMMENTS_SQL_CTE + """,
    latest AS (
      SELECT "partition", "offset", "timestamp", v->>'id' AS id,
             CAST(json_extract(v, '$.created_utc') AS BIGINT) AS created_epoch,
             v->>'subreddit' AS subreddit, v->>'author' AS author, v->>'body' AS body
      FROM chk WHERE reason IS NULL
      QUALIFY row_number() OVER (PARTITION BY v->>'id' ORDER BY "timestamp" DESC, "offset" DESC, "partition" DESC) = 1),
    docs AS (SELECT * FROM latest WHERE body IS NOT NULL)"""
