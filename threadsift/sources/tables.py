"""Readers for the landed tables the jobs start from.

Each table is one Parquet dataset under a base folder: the two keyed logs
(``comment_topic``, ``post_topic``, with Kafka's record columns), the poller's
``feed_items``, the training files by record, the connector's subscriptions and
stored offsets, and the batch of search requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

COMMENT_TOPIC = "comment_topic"
POST_TOPIC = "post_topic"
FEED_ITEMS = "feed_items"
TRAINING_TEXTS = "training_texts"
TRAINING_SCORES = "training_scores"
SUBSCRIPTIONS = "subscriptions"
CONNECTOR_OFFSETS = "connector_offsets"
SEARCH_REQUESTS = "search_requests"
ENTITY_LABELS = "entity_labels"


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t) for n, t in fields])


# Declared layouts of the landed tables, so reads skip schema inference.
LOG_SCHEMA = _schema(
    ("key", BinaryType()), ("value", BinaryType()), ("topic", StringType()), ("partition", IntegerType()),
    ("offset", LongType()), ("timestamp", TimestampType()),
)
FEED_SCHEMA = _schema(
    ("poll_id", LongType()), ("listing", StringType()), ("kind", StringType()), ("polled_at", TimestampType()),
    ("position", IntegerType()), ("line", StringType()),
)
SCHEMAS = {
    COMMENT_TOPIC: LOG_SCHEMA,
    POST_TOPIC: LOG_SCHEMA,
    FEED_ITEMS: FEED_SCHEMA,
    TRAINING_TEXTS: _schema(("line_no", LongType()), ("text", StringType())),
    TRAINING_SCORES: _schema(("line_no", LongType()), ("score", StringType())),
    SUBSCRIPTIONS: _schema(("kind", StringType()), ("position", IntegerType()), ("entry", StringType())),
    CONNECTOR_OFFSETS: _schema(("partition_field", StringType()), ("subreddit", StringType()), ("created", LongType())),
    SEARCH_REQUESTS: _schema(
        ("request_id", LongType()), ("target", StringType()), ("field", StringType()), ("query", StringType()),
        ("match_mode", StringType()), ("top_k", IntegerType()), ("date_from", StringType()), ("date_to", StringType()),
    ),
    ENTITY_LABELS: _schema(
        ("label_id", LongType()), ("comment_id", StringType()), ("body", StringType()),
        ("entities", ArrayType(StringType())),
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One landed table as a DataFrame (Parquet, declared schema, columns pruned by Catalyst)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def comment_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, COMMENT_TOPIC)


def post_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, POST_TOPIC)


def feed_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, FEED_ITEMS)


def training_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TRAINING_TEXTS)


def training_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TRAINING_SCORES)


def subscriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SUBSCRIPTIONS)


def connector_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CONNECTOR_OFFSETS)


def search_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SEARCH_REQUESTS)


def entity_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ENTITY_LABELS)
