"""Training CSV reading, index date-range reads with pruning, and table creation."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from threadsift import jobs
from threadsift.operators import model as M
from threadsift.plans import comments as PC
from threadsift.plans import sinks
from threadsift.sources import training


def test_training_csv_pairs_by_record(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    texts = os.path.join(folder, "texts.csv")
    scores = os.path.join(folder, "scores.csv")
    # Made-up training records: quotes, commas, a multi-line text, an empty field and NA.
    with open(texts, "w", encoding="utf-8") as f:
        f.write('text\n"Hello, world"\n\n"He said ""hi""\nthen left"\nNA\nplain\n')
    with open(scores, "w", encoding="utf-8") as f:
        f.write("score\n1\n0\n-1\n2\n")
    t = training.read_training_csv(spark, texts, "text")
    s = training.read_training_csv(spark, scores, "score")
    assert sorted(tuple(r) for r in t.select("line_no", "text").collect()) == [
        (0, "Hello, world"), (1, 'He said "hi"\nthen left'), (2, "NA"), (3, "plain"),
    ]
    pairs = sorted(tuple(r) for r in M.training_pairs(t, s).collect())
    assert pairs == [(0, "Hello, world", 1), (1, 'He said "hi"\nthen left', 0), (3, "plain", 2)]


def test_record_numbering_has_no_gaps(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumn("v", F.col("id") * 2)
    numbered = training.number_records(df).collect()
    assert sorted(r["line_no"] for r in numbered) == list(range(1000))
    assert all(r["line_no"] == r["id"] for r in numbered)


def test_index_range_read_prunes_days(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    jobs.index_comments(spark, base)
    path = jobs.job_path(spark, base, "index", "comments")
    ranged = PC.read_comment_index_between(spark, path, "2026-06-01 00:00:00", "2026-06-08 00:00:00")
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    got = sorted(r["id"] for r in ranged.collect())
    want = sorted(r["id"] for r in jobs.comments_in_window(spark, base).collect())
    assert got == want


def test_ensure_table_refuses_other_schema(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tbl-"), "t")
    df = spark.createDataFrame([(1, "a")], "k int, day string")
    df.write.partitionBy("day").parquet(path)
    try:
        sinks.ensure_table(spark, path, PC.INDEX_SCHEMA, ["day"])
    except ValueError:
        return
    raise AssertionError("a table with another schema was accepted")
