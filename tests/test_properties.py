"""Invariants checked on generated inputs."""

from __future__ import annotations

import datetime as dt
import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from threadsift.operators import analytics as A
from threadsift.operators import model as M

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

words = st.sampled_from(["apple", "Apple's", "the", "bay", "u.s.a", "3.14", "café", "ναι", "dog", "run", "it"])
texts = st.lists(words, min_size=0, max_size=8).map(" ".join)
communities = st.sampled_from(["cats", "Cats", "dogs", None])


@SETTINGS
@given(st.lists(st.tuples(communities, texts), min_size=1, max_size=25), st.integers(1, 7))
def test_top_terms_do_not_depend_on_partitioning(spark, docs, parts):
    rows = [(str(i), sub, body) for i, (sub, body) in enumerate(docs)]
    df = spark.createDataFrame(rows, "id string, subreddit string, body string")
    one = A.top_terms(df.repartition(1), "body", ["subreddit"], k=3).collect()
    many = A.top_terms(df.repartition(parts), "body", ["subreddit"], k=3).collect()
    assert sorted(map(tuple, one), key=str) == sorted(map(tuple, many), key=str)


items = st.lists(
    st.tuples(st.sampled_from(["comment", "post"]), st.sampled_from(["cats", "dogs", "fish"]),
              st.integers(1_600_000_000, 1_800_000_000), st.text(min_size=0, max_size=12)),
    min_size=1, max_size=20,
)


def _feed(spark, generated):
    data = []
    for i, (kind, sub, created, text) in enumerate(generated):
        item = {"id": f"i{i}", "subreddit": sub, "created_utc": created, "author": "a",
                ("body" if kind == "comment" else "title"): text, "url": None, "score": i}
        data.append((i // 5, "all", kind, dt.datetime(2026, 1, 1) + dt.timedelta(minutes=i), i % 5, json.dumps(item)))
    return spark.createDataFrame(
        data, "poll_id bigint, listing string, kind string, polled_at timestamp, position int, line string"
    )


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=15))
def test_tfidf_rows_have_unit_norm(spark, generated):
    texts_df = spark.createDataFrame([(i, t) for i, t in enumerate(generated)], "line_no bigint, text string")
    scores_df = spark.createDataFrame([(i, str(i % 3)) for i in range(len(generated))], "line_no bigint, score string")
    pairs = M.training_pairs(texts_df, scores_df)
    norms = M.tfidf_weights(pairs).groupBy("line_no").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("n")).collect()
    assert all(math.isclose(r["n"], 1.0, rel_tol=1e-9) for r in norms)
