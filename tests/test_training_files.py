"""Training files made from the log are read back exactly, and replaced together."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from threadsift import jobs
from threadsift.operators import model as M
from threadsift.plans import training_files as PT
from threadsift.sources import tables as S


def _log(spark, comments):
    rows = [
        (None, json.dumps({"created_utc": 1, "subreddit": "s", "author": "a"} | c).encode(), "t", 0, i, dt.datetime(2026, 1, 1, 0, 0, i))
        for i, c in enumerate(comments)
    ]
    return spark.createDataFrame(rows, S.LOG_SCHEMA)


def test_texts_survive_exactly(spark, tmp_path):
    # Made-up comment texts that CSV files often break.
    texts = ['a,"b"', "back\\slash\\", 'two\nlines\r\nand\rmore', "  outer  ", "\t", '"', "é 中文 🎉  ", "#x", "[removed]", "same", "same", "'", ",", '\\"']
    comments = [{"id": f"k{i:02}", "body": t, "score": i - 3} for i, t in enumerate(texts)]
    left_out = [
        {"id": "m1", "body": "NA", "score": 1}, {"id": "m2", "body": "", "score": 1}, {"id": "m3", "body": None, "score": 1},
        {"id": "m4", "body": "x", "score": "5"}, {"id": "m5", "body": "x", "score": 1.5}, {"id": "m6", "body": "x"},
        {"id": "m7", "body": "x", "score": 1}, {"id": "m7", "body": "edited", "score": None},
    ]
    log = _log(spark, [{"id": "k00", "body": "old version", "score": 99}, *reversed(comments), *left_out])
    folder = PT.write_training_files(spark, log, str(tmp_path))
    got = sorted(map(tuple, PT.read_training_files(spark, folder).collect()))
    assert got == [(i, t, i - 3) for i, t in enumerate(texts)]


def test_files_over_the_log(spark, data_root, monkeypatch):
    base = f"{data_root}/sf0.001"
    rows = jobs.make_training_files(spark, base).orderBy("record").collect()
    bodies = {r["id"]: r["body"] for r in jobs.comment_documents(spark, base).collect() if r["body"] not in M.MISSING_VALUE_TOKENS}
    assert [r["record"] for r in rows] == list(range(len(rows))) and 0 < len(rows) <= len(bodies)
    kept = {r["id"] for r in PT.scored_comments(S.comment_topic(spark, base)).collect()}
    assert [r["text"] for r in rows] == [bodies[i] for i in sorted(kept)]
    # A run that stops between the two files leaves the earlier ones in use.
    root = jobs.job_path(spark, base, "training-files")
    before = PT.versions.numbers(spark, root)
    write = PT.training.write_training_csv
    monkeypatch.setattr(PT.training, "write_training_csv", lambda df, column, path: write(df, column, path) if column == "text" else 1 / 0)
    with pytest.raises(ZeroDivisionError):
        jobs.make_training_files(spark, base)
    assert PT.versions.numbers(spark, root) == before
