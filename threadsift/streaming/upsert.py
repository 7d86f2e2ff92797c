"""An id-keyed table maintained from micro-batches.

Each stored row is one version of a document: its version key (log timestamp,
offset, partition), a ``deleted`` flag for versions that remove the document (a
null comment body), and the payload.  A batch writes its newest version per id
to a folder of its own, ``batch_id=<n>/bucket=<hash of id>``, and touches nothing
else; the newest version of each id is chosen when the table is read.  Its cost
follows the batch, not the history, and a replayed batch replaces only what it
wrote before.

Over time, batches are merged: ``<table>-merged/v=<n>`` holds the newest version of
each id from all batches up to number n.  Readers take the newest such version and
the batches after it, so they find the same rows at any moment.  Merged batches are
removed only when no reader holds them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType

from threadsift import workspace
from threadsift.plans import sinks, versions as stored_versions

DEFAULT_BUCKETS = 64
#: A reader that has held a table longer than this is taken for lost.
LONGEST_READ_SECONDS = 24 * 3600
VERSION_COLUMNS = ("version_ts", "version_offset", "version_partition")


def table_schema(payload: StructType) -> StructType:
    """Stored layout: payload (with id and version columns), deleted flag, bucket."""
    return StructType(
        payload.fields
        + [StructField("deleted", BooleanType()), StructField("bucket", IntegerType())]
    )


def bucket_of(id_col: F.Column, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(id_col), F.lit(buckets)).cast("int")


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str]) -> None:
    """Store what one batch adds to a table; a replay replaces it."""
    folder = f"{path}/batch_id={batch_id}"
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(folder)
    workspace.note_written(folder)


def read_batches(spark: SparkSession, path: str, schema: StructType, before: int | None = None) -> DataFrame:
    """What all batches (those numbered below ``before``, if given) have stored."""
    full = StructType(schema.fields + [StructField("batch_id", LongType())])
    if not sinks.path_exists(spark, path):
        return spark.createDataFrame([], full)
    stored = spark.read.schema(full).parquet(path)
    return stored if before is None else stored.where(F.col("batch_id") < before)


def append_versions(
    versions: DataFrame,
    table_path: str,
    batch_id: int,
    schema: StructType,
    enrich: Callable[[DataFrame], DataFrame] | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Store one batch's newest versions per id.

    ``versions`` has the payload's raw columns, the version columns and
    ``deleted``.  ``enrich`` adds derived payload columns, which stay null for
    deletions.  All versions go through it, so that they are found only once.
    """
    incoming = versions.withColumn("bucket", bucket_of(F.col("id"), buckets))
    if enrich is None:
        rows = incoming
    else:
        enriched = enrich(incoming)
        derived = [c for c in enriched.columns if c not in incoming.columns]
        rows = enriched.withColumns({c: F.when(~F.col("deleted"), F.col(c)) for c in derived})
    have = set(rows.columns)
    rows = rows.select(
        *[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]
    )
    write_batch(rows.hint("rebalance", "bucket"), table_path, batch_id, ["bucket"])


def _newest(stored: DataFrame, schema: StructType) -> DataFrame:
    """The newest of the stored versions of each id."""
    version = F.struct(*[F.col(c) for c in VERSION_COLUMNS])
    rest = F.struct(*[F.col(f.name) for f in schema.fields if f.name != "id"])
    return stored.groupBy("id").agg(F.max_by(rest, version).alias("_row")).select("id", "_row.*")


def _all_versions(spark: SparkSession, table_path: str, schema: StructType, before: int | None = None) -> DataFrame:
    """Merged rows and those of later batches, each version at least once."""
    merged = [n for n in stored_versions.numbers(spark, _merged(table_path)) if before is None or n < before]
    stored = read_batches(spark, table_path, schema, before)
    names = [f.name for f in schema.fields]
    if not merged:
        return stored.select(*names)
    later = stored.where(F.col("batch_id") > merged[-1]).select(*names)
    return later.unionByName(spark.read.schema(schema).parquet(f"{_merged(table_path)}/v={merged[-1]}"))


def read_latest(
    spark: SparkSession, table_path: str, schema: StructType, before: int | None = None, ids: DataFrame | None = None
) -> DataFrame:
    """The newest stored version of each id (deletions included), or of the given ``ids`` only.

    Given ids restrict the read to the buckets that hold them.
    """
    stored = _all_versions(spark, table_path, schema, before)
    if ids is not None:
        stored = _in_buckets_of(stored, ids).join(ids.select("id").distinct(), "id", "left_semi")
    return _newest(stored, schema)


def _in_buckets_of(stored: DataFrame, ids: DataFrame) -> DataFrame:
    """The part of a table that can hold the given ids; other buckets are not read."""
    held = [r[0] for r in ids.select("bucket").distinct().collect()]  # at most one small integer per bucket
    return stored.where(F.col("bucket").isin(held))


def read_all(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """All rows of a table whose ids are written once only, so no versions need comparing."""
    return _all_versions(spark, table_path, schema)


def known_ids(spark: SparkSession, table_path: str, schema: StructType, ids: DataFrame) -> DataFrame:
    """Ids in the buckets of the given ones, for a table whose ids are written once only."""
    return _in_buckets_of(_all_versions(spark, table_path, schema), ids).select("id")


def last_merged(spark: SparkSession, table_path: str) -> int | None:
    """The last batch that the merged table holds; None before the first merge."""
    known = stored_versions.numbers(spark, _merged(table_path))
    return known[-1] if known else None


def next_batch(spark: SparkSession, table_path: str) -> int:
    """The number after all batches that were ever written."""
    return max([-1, *stored_versions.numbers(spark, _merged(table_path)), *batch_numbers(spark, table_path)]) + 1


# ---------------------------------------------------------------- merging


def _merged(table_path: str) -> str:
    return f"{table_path}-merged"


def _children(spark: SparkSession, path: str) -> list:
    """File statuses in a folder; none if it does not exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return list(fs.listStatus(folder)) if fs.exists(folder) else []


def batch_numbers(spark: SparkSession, table_path: str) -> list[int]:
    """The batches that lie beside the merged table, oldest first."""
    names = [status.getPath().getName() for status in _children(spark, table_path)]
    return sorted(int(name.partition("=")[2]) for name in names if name.startswith("batch_id="))


def merge_batches(spark: SparkSession, table_path: str, schema: StructType) -> int | None:
    """Store the newest version of each id from all complete batches as one table; return its last batch.

    Deletions stay marked, so an older version that arrives late does not bring a
    document back.  A merge that is stopped leaves the table before as it was, and one
    that finds nothing new stores nothing.  A batch still being written, and all after
    it, are left for the next merge.
    """
    known = stored_versions.numbers(spark, _merged(table_path))
    last = known[-1] if known else -1
    upto = last
    for number in batch_numbers(spark, table_path):
        if number > last and not sinks.path_exists(spark, f"{table_path}/batch_id={number}/_SUCCESS"):
            break
        upto = max(upto, number)
    if upto > last:
        rows = _newest(_all_versions(spark, table_path, schema, before=upto + 1), schema).select(*schema.names)
        clustered = rows.hint("rebalance").sortWithinPartitions("bucket", "id")
        stored_versions.write(spark, _merged(table_path), clustered, number=upto)
    return upto if upto >= 0 else None


@contextmanager
def reading(spark: SparkSession, table_path: str) -> Iterator[None]:
    """Hold a table while reading it over some time: nothing it consists of is removed meanwhile."""
    path = f"{table_path}-readers/{uuid.uuid4().hex}"
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(place).close()
    workspace.note_written(path)
    try:
        yield
    finally:
        workspace.remove_written(spark, path)


def remove_merged_batches(spark: SparkSession, table_path: str) -> list[int]:
    """Remove batches that the merged table replaces, unless a reader holds the table.

    Only what this process wrote is removed.  Returns the replaced batches that remain;
    they are no longer read and can be deleted by whoever owns the folder.
    """
    known = stored_versions.numbers(spark, _merged(table_path))
    replaced = [n for n in batch_numbers(spark, table_path) if known and n <= known[-1]]
    oldest = (time.time() - LONGEST_READ_SECONDS) * 1000
    if any(status.getModificationTime() > oldest for status in _children(spark, f"{table_path}-readers")):
        return replaced
    stored_versions.retire(spark, _merged(table_path))
    return [n for n in replaced if not workspace.remove_written(spark, f"{table_path}/batch_id={n}")]
