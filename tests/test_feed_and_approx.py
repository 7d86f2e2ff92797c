"""Feed operators on hand-built rows, and the error laws of the approximate views."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

from pyspark.sql import functions as F

from threadsift import jobs


def test_approximate_views_meet_their_error_laws(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    docs = jobs.comment_documents(spark, base).cache()

    exact_authors = {
        (r["subreddit"], r["day"]): r["n"]
        for r in docs.where(F.col("subreddit").isNotNull() & F.col("created_epoch").isNotNull() & F.col("author").isNotNull())
        .groupBy("subreddit", F.date_from_unix_date(F.floor(F.col("created_epoch") / 86400).cast("int")).alias("day"))
        .agg(F.count_distinct("author").alias("n"))
        .collect()
    }
    est = {(r["subreddit"], r["day"]): r["authors_est"] for r in jobs.approx_unique_authors(spark, base).collect()}
    assert set(est) == set(exact_authors)
    for k, n in exact_authors.items():
        assert abs(est[k] - n) <= (2 if n < 40 else 0.05 * n)

    lengths = {}
    for r in docs.where(F.col("subreddit").isNotNull()).select("subreddit", F.length("body").alias("l")).collect():
        lengths.setdefault(r["subreddit"], []).append(r["l"])
    for r in jobs.approx_body_length_quantiles(spark, base).collect():
        vals = sorted(lengths[r["subreddit"]])
        n = len(vals)
        assert r["comments"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = max(1, math.floor((q - 0.01) * n))
            hi = min(n, math.ceil((q + 0.01) * n))
            assert any(vals[i - 1] == v for i in range(lo, hi + 1))

    from threadsift.operators.analytics import document_terms

    n_docs = docs.count()
    exact = {r["term"]: r["c"] for r in document_terms(docs, "body", []).groupBy("term").agg(F.count(F.lit(1)).alias("c")).collect()}
    heavy = {r["term"]: r["documents_est"] for r in jobs.approx_top_terms(spark, base).collect()}
    assert all(t in heavy for t, c in exact.items() if c >= 0.002 * n_docs)
    assert all(exact[t] >= 0.0005 * n_docs and abs(heavy[t] - exact[t]) <= 0.0005 * n_docs for t in heavy)
    docs.unpersist()
