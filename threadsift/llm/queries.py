"""The corpus operators applied to the tables of a data folder.

Every function takes (spark, base_dir), reads whole tables and returns one row
per document, page or hit, with digests of the operator's output where that is
text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadsift.llm import (
    hnsw,
    html_text,
    lm_scoring,
    mixing,
    packing,
    passages,
    quality,
    simhash,
    token_counts,
    toxicity,
    url_filter,
    vector_codes,
)

from threadsift.llm.common import stored


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts and the rules' verdict for every document."""
    judged = quality.measure_quality(_table(spark, base_dir, "documents"))
    n_words, repeated = F.col("counts.n_words"), F.col("counts.n_repeat_words")
    failed = (n_words < 20) | (100 * repeated > 30 * n_words)
    return judged.select(
        "doc.doc_id",
        n_words,
        "counts.word_chars",
        "counts.n_symbols",
        "counts.n_dup_lines",
        repeated,
        failed.alias("base_failed"),
        (F.col("kept") & ~failed).alias("kept"),
        "counts.n_stop_words",
        "counts.n_lines",
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes of each document, for weights 5, 2, 1 over the sources."""
    mixed = mixing.mix_sources(_table(spark, base_dir, "documents"), mixing.cyclic_weights(5, 2, 1), max_epochs=3)
    return mixed.select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "repeats"
    )


def _vocabulary(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens, each ended by token 2."""
    packed = packing.pack_documents(
        _table(spark, base_dir, "documents"), _vocabulary("byte_bpe_50k.json"), end_id=2, capacity=packing.Capacity(tokens=1024)
    )
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    counted = token_counts.count_tokens(_table(spark, base_dir, "documents"), _vocabulary("piece_bpe_32k.model"))
    return counted.select("doc.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(_table(spark, base_dir, "documents"), shingle=4, max_bits=4)
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def page_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    extracted = html_text.extract_text(_table(spark, base_dir, "pages"))
    return extracted.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of them."""
    docs, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.train_toxicity(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(docs["text"], model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all."""
    return hnsw.nearest_neighbours(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def document_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's log10 probability under models learned from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = lm_scoring.score_documents(_table(spark, base_dir, "documents"), train=~held_out)
    return scored.select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What remains of every document without passages of 50 bytes that an earlier one holds."""
    cleaned = passages.remove_repeats(_table(spark, base_dir, "documents"), length=50)
    return cleaned.select(
        "doc.doc_id",
        F.col("n_bytes").cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """A code of 16 parts for every embedding, its error and that of its whole label."""
    vectors = _table(spark, base_dir, "embeddings").select("vec_id", "label", "embedding")
    codes, books = vector_codes.compress_vectors(vectors, "embedding", order_by=F.col("vec_id"))
    codes = stored(codes.select("item.*", "code", "error"), "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.try_sum("error").alias("label_error"))
    return codes.join(by_label, codes["label"].eqNullSafe(by_label["of_label"]), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256")
    )


#: Parts of the web that are known to be wanted or unwanted.
URL_RULES = {
    "org/": url_filter.ALLOW,
    "example.org/es/": url_filter.BLOCK,
    "example.org/en/1": url_filter.BLOCK,
    "com/fr/": url_filter.ALLOW,
    "com/de/": url_filter.BLOCK,
}


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each web page's address is allowed, by rule or by its host's path templates."""
    judged = url_filter.judge_urls(_table(spark, base_dir, "pages").select("page_id", "url"), "url", URL_RULES)
    return judged.select("page.page_id", "host", "path", "rule", "verdict", "template", "purity")
