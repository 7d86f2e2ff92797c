"""Sinks: typed index tables, quarantine tables and JSON documents.

Index tables are Parquet, partitioned by UTC day so date-range reads prune
whole folders.  A table is created with its declared schema when absent and
refused when an existing one disagrees.  A batch rebuild stores a new complete
version (:mod:`threadsift.plans.versions`); incremental writers overwrite only
the partitions they touch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DOCUMENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    return _exists(spark, path)


def mark_done(spark: SparkSession, path: str) -> None:
    """Leave an empty file at ``path``."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p).close()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def ensure_table(spark: SparkSession, path: str, schema: StructType, partition_by: list[str]) -> None:
    """Create an empty Parquet table at ``path`` with ``schema`` unless one exists.

    An existing table must carry the same columns and types.
    """
    if _exists(spark, path):
        try:
            found = spark.read.parquet(path).schema
        except AnalysisException as e:
            if e.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return  # created empty: no data files to read a schema from yet
        want = {f.name: f.dataType.simpleString() for f in schema.fields}
        have = {f.name: f.dataType.simpleString() for f in found.fields}
        if want != have:
            raise ValueError(f"table at {path} has schema {have}, expected {want}")
        return
    spark.createDataFrame([], schema).write.mode("append").partitionBy(*partition_by).parquet(path)


def clustered(df: DataFrame, partition_by: list[str], sort_by: list[str]) -> DataFrame:
    """``df`` laid out for a partitioned write.

    Rows are rebalanced on the partition columns: hashed on them, so each task
    writes files for few partition values, with adaptive execution splitting a
    busy value over several tasks and merging small ones.  Unlike range
    partitioning this needs no sampling pass, which would run the whole
    upstream plan twice.  Within each task rows are sorted by ``sort_by``, so
    each file's row groups cover narrow key ranges.
    """
    return df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by, *sort_by)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def json_document(columns: dict[str, Column]) -> Column:
    """A JSON object of ``columns`` that writes nulls as JSON null."""
    return F.to_json(F.struct(*[c.alias(k) for k, c in columns.items()]), {"ignoreNullFields": "false"})


def document_time(wall_clock_ntz: Column) -> Column:
    """A TIMESTAMP_NTZ wall-clock time as document text (yyyy-MM-dd HH:mm:ss)."""
    return F.date_format(wall_clock_ntz, DOCUMENT_TIME_FORMAT)
