"""Tables kept as numbered complete versions.

A version is written under a name of its own and only then renamed to ``v=<n>``,
so readers either see all of it or none, and a crash leaves the version before.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from threadsift import workspace


def _folder(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folder = hadoop_path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder, hadoop_path


def numbers(spark: SparkSession, root: str) -> list[int]:
    """The complete versions under ``root``, oldest first."""
    fs, folder, _ = _folder(spark, root)
    if not fs.exists(folder):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return sorted(int(name[2:]) for name in names if name.startswith("v="))


def read(
    spark: SparkSession, root: str, schema: StructType, before: int | None = None, file_format: str = "parquet",
    **options: str,
) -> DataFrame | None:
    """The newest version (numbered below ``before``, if given), or None."""
    known = [n for n in numbers(spark, root) if before is None or n < before]
    if not known:
        return None
    return spark.read.schema(schema).format(file_format).options(**options).load(f"{root}/v={known[-1]}")


def write(
    spark: SparkSession, root: str, table: DataFrame, number: int | None = None, partition_by: Sequence[str] = (),
    file_format: str = "parquet", **options: str,
) -> None:
    """Store ``table`` as version ``number`` (the next one by default); a version that exists is kept."""
    known = numbers(spark, root)
    number = number if number is not None else (known[-1] + 1 if known else 1)
    if number in known:
        return
    written = f"{root}/_writing-{uuid.uuid4().hex[:12]}"
    table.write.partitionBy(*partition_by).format(file_format).options(**options).save(written)
    adopt(spark, root, written, number)


def adopt(spark: SparkSession, root: str, written: str, number: int | None = None) -> str:
    """Make a completely written folder version ``number`` (the next one by default); return its place."""
    known = numbers(spark, root)
    number = number if number is not None else (known[-1] + 1 if known else 1)
    fs, source, path = _folder(spark, written)
    if not fs.rename(source, path(f"{root}/v={number}")):
        raise OSError(f"could not store version {number} under {root}")
    workspace.note_written(f"{root}/v={number}")
    return f"{root}/v={number}"


def retire(spark: SparkSession, root: str, keep: int = 1) -> list[int]:
    """Remove all but the newest ``keep`` versions, as far as this process wrote them; return what is left.

    Call it once nothing reads the older ones any more.
    """
    for number in numbers(spark, root)[:-keep]:
        workspace.remove_written(spark, f"{root}/v={number}")
    return numbers(spark, root)
