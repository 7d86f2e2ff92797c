"""From raw documents to packed training sequences.

Stages run in order; each gets what its predecessor kept, written as Parquet and
read again, so a lost executor never costs more than one stage.

    from corpus_pipeline import run
    sequences = run(spark, "/data/corpus")   # reads /data/corpus/documents.parquet
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadsift.llm import mixing, packing, passages, quality, simhash
from threadsift.llm.common import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return quality.filter_quality(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=4, max_bits=4)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages out of a text that an earlier document holds."""
    return passages.drop_repeats(docs, length=50).withColumn("n_chars", F.length("text").cast("long"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents until each source has its share of the words."""
    return mixing.sample_mix(docs, mixing.cyclic_weights(5, 2, 1), max_epochs=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1,024 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(docs, vocabulary, end_id=2, capacity=packing.Capacity(tokens=1024))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", remove_repeated_passages),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
