"""Postings are made where the documents lie: nothing is gathered per task or sent between tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from threadsift.operators import search as SE
from threadsift.operators import textindex as TI


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _documents(spark):
    rows = [("1", "b a b c a b", "ann"), ("2", "", "bob"), ("3", None, None), ("4", "a", "ann")]
    return spark.createDataFrame(rows, "id string, body string, author string").withColumn(
        "created_utc", F.lit(None).cast("timestamp")
    )


def test_postings_count_each_document_in_its_row(spark):
    found = TI.postings(_documents(spark), "body")
    assert "Aggregate" not in _plan(found) and "Exchange" not in _plan(found)
    assert sorted(tuple(r) for r in found.collect()) == [("a", "1", 2, 6), ("a", "4", 1, 1), ("b", "1", 3, 6), ("c", "1", 1, 6)]


def test_stored_ranges_do_not_follow_the_number_of_cores(spark, tmp_path):
    rows = spark.range(4000).select(
        F.concat(F.lit("t"), F.col("id")).alias("term"), F.col("id").cast("string").alias("id"),
        F.lit(1).alias("tf"), F.lit(1).alias("doc_len"),
    )
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        TI.write_postings(rows, f"{tmp_path}/postings")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len(list((tmp_path / "postings").glob("*.parquet"))) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_search_leaves_postings_in_place(spark):
    fields = SE._field_values(_documents(spark), "comments", ("body", "author"))
    counted = SE.postings_with_lengths(fields)
    assert "Aggregate" not in _plan(counted) and "Exchange" not in _plan(counted)
    marked = counted.where("is_doc").groupBy("field").agg(F.count("*").alias("n"), F.sum("doc_len").alias("length"))
    assert sorted(tuple(r) for r in marked.collect()) == [("author", 3, 3), ("body", 3, 7)]


def test_searches_exchange_only_rows_that_can_be_hits(spark, tmp_path):
    comments = _documents(spark).withColumns({"subreddit": F.lit("cats"), "words": F.col("author")})
    posts = spark.createDataFrame([], "id string, title string, url string, subreddit string, created_utc timestamp")
    SE.store_postings(spark, comments, posts, str(tmp_path), buckets=2)
    for k in (2, 5000):
        requests = spark.createDataFrame(
            [(1, "comments", "body", "a b", "or", k, None, None)],
            "request_id long, target string, field string, query string, match_mode string, top_k int, date_from string, date_to string",
        )
        searches = [
            SE.search(requests, comments, posts), SE.search_stored(spark, requests, str(tmp_path), buckets=2),
            SE.search_all_fields(requests, comments, posts),
        ]
        for found in searches:
            assert ("WindowGroupLimit" in _plan(found)) == (k <= SE.EARLY_LIMIT)
            assert [r["id"] for r in found.orderBy("rank").collect()] == ["1", "4"]
