"""Views that follow from a learned model, recomputed in Python from the scored or tagged comments."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pytest

from threadsift import jobs
from threadsift.sources import tables as S


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def comments(spark, base):
    """Indexed comments by id, with prediction, entities and stemmed terms."""
    found = {r["id"]: r.asDict() | {"terms": set()} for r in jobs.comment_documents(spark, base).collect()}
    for r in jobs.score_comments(spark, base).collect():
        found[r["id"]] |= {"prediction": r["prediction"], "probability": r["probability"]}
    for r in jobs.extract_entities(spark, base).collect():
        found[r["id"]] |= {"entities": r["entities"], "words": r["words"]}
    for r in jobs.english_terms(spark, base).collect():
        found[r["id"]]["terms"].add(r["term"])
    return found


def _day(comment):
    return (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=comment["created_epoch"])).date()


def _grouped(comments, key):
    groups = defaultdict(list)
    for c in comments.values():
        groups[key(c)].append(c)
    return groups


def test_prediction_views(spark, base, comments):
    got = {r["subreddit"]: r for r in jobs.prediction_stats(spark, base).collect()}
    wanted = _grouped(comments, lambda c: c["subreddit"])
    assert got.keys() == wanted.keys()
    for name, found in wanted.items():
        predictions = [c["prediction"] for c in found]
        row = got[name]
        assert (row["comments"], row["min_prediction"], row["max_prediction"]) == (len(found), min(predictions), max(predictions))
        assert row["mean_prediction"] == pytest.approx(sum(predictions) / len(found))
        assert row["mean_probability"] == pytest.approx(sum(c["probability"] for c in found) / len(found))
    top = max(jobs.comment_model(spark, base).labels)
    daily = {(r["subreddit"], r["day"]): r for r in jobs.daily_prediction_stats(spark, base).collect()}
    dated = {i: c for i, c in comments.items() if c["created_epoch"] is not None}
    wanted = _grouped(dated, lambda c: (c["subreddit"], _day(c)))
    assert {k: r["comments"] for k, r in daily.items()} == {k: len(v) for k, v in wanted.items()}
    for key, found in wanted.items():
        assert daily[key]["share_top"] == pytest.approx(sum(c["prediction"] == top for c in found) / len(found))


@pytest.mark.parametrize("job, field, name", [(jobs.top_entities, "entities", "entity"), (jobs.top_stems_per_community, "terms", "term")])
def test_top_lists(spark, base, comments, job, field, name):
    wanted = set()
    for community, found in _grouped(comments, lambda c: c["subreddit"]).items():
        counts = Counter(e for c in found for e in set(c[field]))
        ranked = sorted(counts.items(), key=lambda e: (-e[1], e[0]))[:10]
        wanted |= {(community, rank, *entry) for rank, entry in enumerate(ranked, 1)}
    columns = job(spark, base).columns
    assert columns[:3] == ["subreddit", "rank", name]
    assert {tuple(r) for r in job(spark, base).collect()} == wanted


def test_comment_documents(spark, base, comments):
    documents = {r["id"]: json.loads(r["document"]) for r in jobs.comment_documents_json(spark, base).collect()}
    assert documents.keys() == comments.keys()
    for i, found in documents.items():
        c = comments[i]
        assert list(found) == ["created_utc", "subreddit", "author", "body", "prediction", "words"]
        assert all(found[k] == c[k] for k in ("subreddit", "author", "body", "prediction", "words"))
        if c["created_epoch"] is not None:
            assert found["created_utc"] == str(dt.datetime(1970, 1, 1) + dt.timedelta(seconds=c["created_epoch"]))


def test_weekly_digest(spark, base, comments):
    def week(day):
        return day - dt.timedelta(days=day.weekday())

    dated = {i: c for i, c in comments.items() if c["created_epoch"] is not None}
    posts = Counter()
    for r in jobs.post_documents_frame(spark, base).where("created_epoch is not null").collect():
        posts[week(_day(r)), r["subreddit"]] += 1
    wanted = _grouped(dated, lambda c: (week(_day(c)), c["subreddit"]))
    got = {(r["week_start"], r["subreddit"]): r for r in jobs.weekly_digest(spark, base).collect()}
    assert got.keys() == wanted.keys() | posts.keys()
    for (start, name), row in got.items():
        found = wanted.get((start, name), [])
        before = len(wanted.get((start - dt.timedelta(days=7), name), []))
        authors = {c["author"] for c in found} - {None, "[deleted]"}
        assert (row["comments"], row["posts"], row["comment_change"], row["authors"]) == (len(found), posts[start, name], len(found) - before, len(authors))
        assert len(row["top_terms"]) <= 5 and (row["mean_prediction"] is None) == (not found)


def test_entity_quality(spark, base, comments):
    marked = found = matched = rows = 0
    for r in S.entity_labels(spark, base).collect():
        c = comments.get(r["comment_id"])
        if r["entities"] is not None and c and c["body"] == r["body"]:
            a, b = Counter(e for e in r["entities"] if e is not None), Counter(c["entities"])
            rows, marked, found, matched = rows + 1, marked + a.total(), found + b.total(), matched + (a & b).total()
    row = jobs.entity_quality(spark, base).first()
    assert tuple(row)[:4] == (rows, marked, found, matched) and row["precision"] > 0.8


def test_feed_to_index_holds_what_was_ingested(spark, base):
    ingested = {(r["kind"], r["id"]): json.loads(r["value"]) for r in jobs.ingest_feed(spark, base).collect()}
    indexed = {(r["kind"], r["id"]): r for r in jobs.feed_to_index(spark, base).collect()}
    assert indexed.keys() == {k for k, v in ingested.items() if k[0] == "post" or v["body"] is not None}
    for (kind, i), row in indexed.items():
        text = "body" if kind == "comment" else "title"
        assert row[text] == ingested[kind, i][text] and row["subreddit"] == ingested[kind, i]["subreddit"]


def test_model_accuracy(spark, base):
    pairs = jobs.training_pairs(spark, base).collect()
    held_out = sum(r["line_no"] % 5 == 0 for r in pairs)
    rows = jobs.model_accuracy(spark, base).collect()
    assert sorted(r["c"] for r in rows) == [0.1, 1.0, 10.0]
    for r in rows:
        assert (r["fit_rows"], r["test_rows"]) == (len(pairs) - held_out, held_out)
        assert r["accuracy"] == pytest.approx(r["correct"] / held_out)


def test_one_search_box(spark, base):
    hits = jobs.search_all_fields(spark, base)
    by_request = defaultdict(list)
    for r in hits.collect():
        by_request[r["request_id"]].append(r)
    requests = {r["request_id"]: r for r in S.search_requests(spark, base).collect()}
    assert by_request
    for number, found in by_request.items():
        found.sort(key=lambda r: r["rank"])
        order = [(-r["score"], r["target"], r["id"]) for r in found]
        assert order == sorted(order) and [r["rank"] for r in found] == list(range(1, len(found) + 1))
        assert len({(r["target"], r["id"]) for r in found}) == len(found) <= (requests[number]["top_k"] or 10)


def test_one_search_box_leaves_postings_with_their_comments(spark, base, capsys):
    jobs.search_all_fields(spark, base).explain("formatted")
    by_id = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(id#", capsys.readouterr().out)
    assert by_id and not any("tf#" in columns for columns in by_id)
