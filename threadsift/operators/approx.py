"""Approximate views with a fixed memory budget per group.

* distinct authors per community and day: HyperLogLog++ (``approx_count_distinct``)
  at 1% relative standard deviation, a few kilobytes per group;
* body-length quantiles: Greenwald-Khanna summaries (``percentile_approx``) at
  accuracy 10,000, i.e. rank error at most 0.01% of the group;
* heavy terms: a hashed counter array of fixed width finds candidate terms,
  and only candidates are counted exactly, so memory is bounded by the width
  and the heavy set, never by the vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadsift.functions import timefuncs as T
from threadsift.operators.analytics import document_terms

AUTHORS_RSD = 0.01
QUANTILE_ACCURACY = 10_000
HEAVY_BUCKETS = 1 << 20


def unique_authors(docs: DataFrame, rsd: float = AUTHORS_RSD) -> DataFrame:
    """Estimated distinct authors per community and UTC day: subreddit, day, authors_est."""
    rows = docs.where(
        F.col("subreddit").isNotNull() & F.col("created_epoch").isNotNull() & F.col("author").isNotNull()
    )
    return rows.groupBy("subreddit", T.utc_day(F.col("created_epoch")).alias("day")).agg(
        F.approx_count_distinct("author", rsd).alias("authors_est")
    )


def body_length_quantiles(docs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per community: exact comment count and approximate p50, p90, p99 of body length."""
    rows = docs.where(F.col("subreddit").isNotNull()).select("subreddit", F.length("body").alias("len"))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("subreddit").agg(F.count(F.lit(1)).alias("comments"), q.alias("_q")).select(
        "subreddit",
        "comments",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def heavy_terms(
    docs: DataFrame,
    text_col: str = "body",
    report_share: float = 0.001,
    buckets: int = HEAVY_BUCKETS,
) -> DataFrame:
    """Content terms held by at least ``report_share`` of documents: term, documents_est.

    Pass 1 counts documents per hash bucket of the term (at most ``buckets``
    groups); a bucket's count bounds the count of every term in it, so only
    terms in buckets at or above the threshold can qualify.  Pass 2 counts
    those candidates exactly.  Reported counts are therefore exact, and the
    reported set is exactly the terms at or above the threshold.
    """
    terms = document_terms(docs, text_col, []).withColumn(
        "_bucket", F.pmod(F.xxhash64(F.col("term")), F.lit(buckets))
    )
    # The document count stays inside the plan as a scalar subquery, so the
    # documents are not recomputed for it and nothing waits on the driver.
    threshold = F.lit(report_share) * docs.select(F.count(F.lit(1))).scalar()
    heavy_buckets = (
        terms.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= threshold)
    ).select("_bucket")
    candidates = terms.join(F.broadcast(heavy_buckets), on="_bucket", how="left_semi")
    return (
        candidates.groupBy("term")
        .agg(F.count(F.lit(1)).alias("documents_est"))
        .where(F.col("documents_est") >= threshold)
    )
