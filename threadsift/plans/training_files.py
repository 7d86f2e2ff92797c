"""Training files for the comment classifier, made from the log's own comments."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadsift import workspace
from threadsift.operators import model as M
from threadsift.operators import records as R
from threadsift.plans import versions
from threadsift.sources import training

TEXTS, SCORES = "texts", "scores"


def scored_comments(log: DataFrame) -> DataFrame:
    """id, text and score of every indexed comment that can be trained on.

    The score is that of the record the comment's newest version came in.  Comments
    whose score is no integer or whose body the training job reads as missing are left out.
    """
    decoded = R.decode_records(log, R.COMMENT, numbers=["score"])
    latest = R.latest_versions(decoded, R.COMMENT, ["body", "score"])
    return latest.where(~M.is_missing(F.col("body")) & F.col("score").isNotNull()).select("id", F.col("body").alias("text"), "score")


def write_training_files(spark: SparkSession, log: DataFrame, root: str) -> str:
    """Write both files in order of the comments' ids; return the folder that holds them.

    The folder gets its name when both are complete, so readers never see one alone.
    """
    # However the files are cut, their parts follow each other in order of the ids.
    pairs = workspace.kept(scored_comments(log), "training-pairs").repartitionByRange("id").sortWithinPartitions("id")
    written = f"{root}/_writing-{uuid.uuid4().hex[:12]}"
    training.write_training_csv(pairs, "text", f"{written}/{TEXTS}")
    training.write_training_csv(pairs, "score", f"{written}/{SCORES}")
    return versions.adopt(spark, root, written)


def read_training_files(spark: SparkSession, folder: str) -> DataFrame:
    """record (from 0), text and score of each pair."""
    texts = training.read_training_csv(spark, f"{folder}/{TEXTS}", "text")
    scores = training.read_training_csv(spark, f"{folder}/{SCORES}", "score")
    return texts.join(scores, "line_no").select(F.col("line_no").alias("record"), "text", F.col("score").cast("long").alias("score"))
