"""Delivering index rows as documents to a place and in a format of the caller's choice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, StringType, StructField, StructType

from threadsift.functions import timefuncs as T
from threadsift.plans import sinks, versions

# The keys of a document, in order, per target.
DOCUMENT_KEYS = {
    "comments": ("id", "created_utc", "subreddit", "author", "body", "prediction", "words"),
    "posts": ("id", "created_utc", "title", "url", "subreddit"),
}


def document_schema(target: str) -> StructType:
    """All keys are text but for the prediction."""
    return StructType(
        [StructField(key, FloatType() if key == "prediction" else StringType()) for key in DOCUMENT_KEYS[target]]
    )


def deliver(
    spark: SparkSession, index: DataFrame, target: str, place: str, file_format: str = "json", **options: str
) -> None:
    """Write one document per index row under ``place``, replacing the earlier delivery once complete.

    JSON lines by default, with nulls written as JSON null; any file format
    of Spark and its options may be given instead.
    """
    created = sinks.document_time(T.utc_wall_clock(T.timestamp_to_epoch(F.col("created_utc"))))
    documents = index.withColumn("created_utc", created).select(*DOCUMENT_KEYS[target])
    if file_format == "json":
        options = {"ignoreNullFields": "false"} | options
    versions.write(spark, f"{place}/{target}", documents, file_format=file_format, **options)


def delivered(
    spark: SparkSession, target: str, place: str, file_format: str = "json", **options: str
) -> DataFrame | None:
    """The documents last delivered for ``target``, or None."""
    return versions.read(spark, f"{place}/{target}", document_schema(target), file_format=file_format, **options)
