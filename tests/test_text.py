"""Analyzers, stemming, entity rendering and BM25 search on small hand-built texts."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from threadsift.functions import entities as E
from threadsift.functions import text as X
from threadsift.functions.porter import porter_stem
from threadsift.operators import search as SE
from threadsift.operators import textindex as TI


def _tokens(spark, texts):
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "id string, body string")
    return df, TI.standard_tokens(df)


def test_standard_tokens(spark):
    _, toks = _tokens(spark, ["The dog's running, u.s.a 3.14 1,000 café’s x_y 😀 fin.", ""])
    got = [r["token"] for r in toks.orderBy("id", "position").collect()]
    assert got == ["the", "dog's", "running", "u.s.a", "3.14", "1", "000", "café’s", "x_y", "fin"]


@pytest.mark.parametrize(
    "text,terms",
    [("The dog's running", ["dog", "run"]), ("example examples", ["example", "exampl"]),
     ("caresses ponies hopping", ["caress", "poni", "hop"]), ("JOHN’S Books", ["john", "book"])],
)
def test_english_terms(spark, text, terms):
    _, toks = _tokens(spark, [text])
    got = [r["term"] for r in TI.english_terms(toks).orderBy("position").collect()]
    assert got == terms


def test_porter_examples_from_the_paper():
    pairs = {"caresses": "caress", "ponies": "poni", "agreed": "agre", "feed": "feed", "motoring": "motor",
             "hopping": "hop", "filing": "file", "happy": "happi", "relational": "relat", "triplicate": "triplic",
             "adjustment": "adjust", "adoption": "adopt", "controll": "control", "generalizations": "gener"}
    assert {w: porter_stem(w) for w in pairs} == pairs


def test_model_terms_keep_unicode_words(spark):
    df = spark.createDataFrame([("I like café, don't you? 42",)], "t string")
    assert df.select(X.model_terms(F.col("t"))).first()[0] == ["like", "café", "don", "you", "42"]


@pytest.mark.parametrize(
    "text,words",
    [("We flew from New York to Rome.", "(New York, Rome)"), ("They like Rome.", "(Rome,)"),
     ("Nothing here.", "()"), ("", "()")],
)
def test_entity_rendering(spark, text, words):
    df = spark.createDataFrame([(text,)], "body string").select(E.rule_entities(F.col("body")).alias("e"))
    df = df.select("e", E.render_entities(F.col("e")).alias("w"))
    row = df.first()
    assert row["w"] == words
    assert all(span in text for span in row["e"])


def _bm25(docs, query, mode="or"):
    import re

    pat = re.compile(r"[\w]+(?:['’.][\w]+)*")
    toks = {i: pat.findall(t.lower()) for i, t in docs.items()}
    n = len(toks)
    avgdl = sum(len(v) for v in toks.values()) / n
    q = list(dict.fromkeys(pat.findall(query.lower())))
    out = {}
    for i, ts in toks.items():
        matched = [t for t in q if t in ts]
        if not matched or (mode == "and" and len(matched) < len(q)):
            continue
        s = 0.0
        for t in matched:
            df = sum(1 for v in toks.values() if t in v)
            tf = ts.count(t)
            s += math.log(1 + (n - df + 0.5) / (df + 0.5)) * tf / (tf + 1.2 * (0.25 + 0.75 * len(ts) / avgdl))
        out[i] = s
    return sorted(out.items(), key=lambda kv: (-kv[1], kv[0]))


def test_search_matches_brute_force(spark):
    texts = {"a": "red fox jumps", "b": "red red dog", "c": "blue fox fox fox", "d": "nothing here", "e": "fox red"}
    comments = spark.createDataFrame(
        [(k, v, "author_" + k, None) for k, v in texts.items()], "id string, body string, author string, created_utc timestamp"
    )
    posts = spark.createDataFrame([], "id string, title string, url string, created_utc timestamp")
    requests = spark.createDataFrame(
        [(1, "comments", "body", "Red FOX", "or", 10, None, None), (2, "comments", "body", "red fox", "AND", 2, None, None),
         (3, "comments", "body", "the", None, None, None, None), (4, "comments", "body", "fox", "or", 10, "01/01/2024", None)],
        "request_id bigint, target string, field string, query string, match_mode string, top_k int, date_from string, date_to string",
    )
    got = {}
    for r in SE.search(requests, comments, posts).collect():
        got.setdefault(r["request_id"], []).append((r["rank"], r["id"], round(r["score"], 9)))
    want1 = _bm25(texts, "Red FOX")
    want2 = _bm25(texts, "red fox", "and")[:2]
    assert got[1] == [(i + 1, k, round(s, 9)) for i, (k, s) in enumerate(want1)]
    assert got[2] == [(i + 1, k, round(s, 9)) for i, (k, s) in enumerate(want2)]
    assert 3 not in got and 4 not in got


def test_search_top_k_is_exact_for_a_request_matching_most_documents(spark):
    # Many documents share one term and tie in score, so the top k spans every
    # salt bucket and is decided by the lower id; a few score higher.
    texts = {f"d{i:04d}": "common word" for i in range(600)}
    texts.update({f"x{i}": "common common rare" for i in range(5)})
    texts["empty"] = ""
    comments = spark.createDataFrame(
        [(k, v, None, None) for k, v in texts.items()], "id string, body string, author string, created_utc timestamp"
    )
    posts = spark.createDataFrame([], "id string, title string, url string, created_utc timestamp")
    requests = spark.createDataFrame(
        [(1, "comments", "body", "common", "or", 150, None, None), (2, "comments", "body", "common rare", "or", 3, None, None)],
        "request_id bigint, target string, field string, query string, match_mode string, top_k int, date_from string, date_to string",
    )
    got = {}
    for r in SE.search(requests, comments, posts).orderBy("request_id", "rank").collect():
        got.setdefault(r["request_id"], []).append((r["rank"], r["id"], round(r["score"], 9)))
    for rid, query, k in ((1, "common", 150), (2, "common rare", 3)):
        want = _bm25(texts, query)[:k]
        assert got[rid] == [(i + 1, d, round(s, 9)) for i, (d, s) in enumerate(want)]


def test_caller_entity_model_runs_batchwise(spark):
    def tagger(texts):
        # A stand-in model: every word of four or more letters that starts upper-case.
        return [[w for w in t.split() if w[:1].isupper() and len(w) >= 4] for t in texts]

    df = spark.createDataFrame([("1", "Hello from Paris and Rome"), ("2", None)], "id string, body string")
    out = {r["id"]: list(r["entities"]) for r in E.model_entities(df, "body", tagger).collect()}
    assert out == {"1": ["Hello", "Paris", "Rome"], "2": []}


def test_one_extreme_comment_does_not_end_a_job(spark):
    """Made-up comments: a very long dotted token, a very long word of y, and a creation time in microseconds."""
    import json

    from threadsift.functions import porter
    from threadsift.operators import textindex
    from threadsift.plans import comments as PC

    def value(cid, body, created=1704067200):
        return json.dumps({"id": cid, "created_utc": created, "subreddit": "s", "author": "a", "body": body}).encode()

    bodies = [("c1", "a." * 50_000 + "a", 1704067200), ("c2", "y" * 5_000, 1704067200), ("c3", "late", 1704067200000000)]
    rows = [(b"{}", value(*b), "forum-comments", 0, i, None) for i, b in enumerate(bodies)]
    log = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    docs = PC.comment_documents(log)
    assert docs.count() == 3
    assert docs.where("id = 'c3'").first()["created_utc"] is None
    assert textindex.standard_tokens(docs).count() == 3
    assert porter.porter_stem("y" * 5_000).startswith("yyyy")


def test_lower_case_is_by_character(spark):
    row = spark.range(1).select(X.standard_tokens(F.lit("İstanbul ΟΔΟΣ")).alias("t")).first()
    assert row["t"] == ["istanbul", "οδοσ"]


def test_lexicon_tags_names_within_runs():
    lexicon = E.Lexicon(
        {"Rome": 5, "Ankel Council": 90, "Ankel": 4, "Council": 5, "Jor Valley": 90, "Jor Valley Ankel Council": 3, "The": 9}, ["when", "the", "very", "bay", "council"]
    )
    cases = {
        "When I moved to Rome. " + " " * 12 + "The Tiber was high": ["Rome", "Tiber"],
        "we saw Jor Valley Ankel Council": ["Jor Valley", "Ankel Council"],
        "it is VERY nice in Fen Bay VERY": ["Fen Bay"],
        "&gt; Rome's walls\nRareword then. Rare Name too": ["Rome", "Rare Name"],
        "I said I": [],
        "": [],
    }
    assert {text: lexicon.entities(text) for text in cases} == cases


def test_lexicon_learns_from_comments(spark):
    texts = ["they saw Rome", "we like Rome", "the old Rome", "so they VERY saw", "it is very old", "very old", "very", "the", "the", None]
    docs = spark.createDataFrame([(t,) for t in texts], "body string")
    entries = {(r["entry"], r["is_name"]) for r in E.learn_lexicon(docs).collect()}
    lower = "they saw we like the old so it is very".split()
    assert entries == {("Rome", True)} | {(word, False) for word in lower}
    tagged = docs.select(E.lexicon_from(E.learn_lexicon(docs)).tag(F.col("body")).alias("e"))
    assert [r["e"] for r in tagged.collect()] == [["Rome"]] * 3 + [[]] * 7
    plan = tagged._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
