"""Reading the classifier's training files: two headered CSVs paired by record.

Record i of the texts file pairs with record i of the scores file, so each
record must be numbered in file order *before* anything is dropped.  Either CSV
may be a folder of part files, which follow each other by name.  A multi-line
CSV file cannot be split, so one task reads it whole; records are numbered
within each file, and the files' start numbers come from a table of their sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def number_records(df: DataFrame, col_name: str = "line_no", piece: Column | None = None) -> DataFrame:
    """Add a 0-based record number without gaps, in scan order within each ``piece``.

    Pieces (by default the scan's partitions) must each be read in one stretch
    by one task; they follow each other in their own order.
    """
    tagged = df.withColumn("_piece", F.spark_partition_id() if piece is None else piece).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    sizes = tagged.groupBy("_piece").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    earlier = Window.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_piece", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    # One row per file or partition, which the driver lists anyway: a bounded side, broadcast.
    numbered = tagged.join(F.broadcast(starts), on="_piece")
    place = F.col("_start") + F.col("_mid") - F.col("_first")
    return numbered.withColumn(col_name, place.cast("bigint")).drop("_piece", "_mid", "_first", "_start")


def read_training_csv(spark: SparkSession, path: str, column: str) -> DataFrame:
    """One training CSV (header row, quoted fields, multi-line records) as (column, line_no).

    ``path`` is a file or a folder of files, each with the header.
    """
    raw = (
        spark.read.schema(f"`{column}` string")
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        # Counting records must parse them as reading them does.
        .option("columnPruning", False)
        .csv(path)
    )
    return number_records(raw.select(column, F.col("_metadata.file_path").alias("_file")), piece=F.col("_file")).drop("_file")


def write_training_csv(records: DataFrame, column: str, path: str) -> None:
    """Write one column of ordered records as a folder of CSV files, each with the header.

    Every value is quoted, so that it is read back exactly.
    """
    (
        records.select(column).write.option("header", True).option("quoteAll", True).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    )
