"""Streaming readers for the keyed logs and the landed feed.

A log is read either from Kafka (``format("kafka")``, which yields the same
columns) or, where logs are landed as files, as a Parquet file stream with
the record schema declared up front.  Micro-batch size is bounded by
``maxOffsetsPerTrigger`` or ``maxFilesPerTrigger``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadsift.plans.sinks import is_folder
from threadsift.sources import tables

LOG_SCHEMA = tables.LOG_SCHEMA
FEED_SCHEMA = tables.FEED_SCHEMA


def read_log_files(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, file_glob: str | None = None
) -> DataFrame:
    """A landed log (Parquet files with Kafka's record columns) in folder ``path`` as a stream.

    ``file_glob`` keeps only matching file names, for folders that hold more.
    """
    reader = spark.readStream.schema(LOG_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _landed(spark: SparkSession, base_dir: str, name: str) -> dict[str, str | None]:
    """Where a table's files lie: a folder of part files, or one file beside other tables."""
    path = tables.table_path(base_dir, name)
    if is_folder(spark, path):
        return {"path": path, "file_glob": None}
    folder, _, file = path.rpartition("/")
    return {"path": folder, "file_glob": file}


def read_log_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed log table of ``base_dir`` as a stream, in all its files."""
    return read_log_files(spark, max_files_per_trigger=max_files_per_trigger, **_landed(spark, base_dir, name))


def read_feed_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed feed table of ``base_dir`` as a stream, in all its files."""
    return read_feed_files(spark, max_files_per_trigger=max_files_per_trigger, **_landed(spark, base_dir, name))


def read_log_kafka(
    spark: SparkSession, servers: str, topic: str, max_offsets_per_trigger: int | None = None
) -> DataFrame:
    """A log topic from Kafka (needs the Kafka connector on the classpath)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(*[f.name for f in LOG_SCHEMA.fields])


def read_feed_files(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, file_glob: str | None = None
) -> DataFrame:
    """Landed poller output in folder ``path`` as a stream."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
