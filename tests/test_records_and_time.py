"""Record validation, times and JSON documents on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from threadsift.functions import timefuncs as T
from threadsift.operators import records as R
from threadsift.plans import comments as PC
from threadsift.plans import posts as PP

BASE = {"id": "c1", "created_utc": 1704067200, "subreddit": "cats", "author": "u1", "body": "Hello"}


def _log(spark, values):
    rows = []
    for i, v in enumerate(values):
        raw = None if v is None else (v if isinstance(v, bytes) else json.dumps(v).encode())
        rows.append((b'{"subreddit": "cats"}', raw, "forum-comments", 0, i, dt.datetime(2024, 1, 1, 0, 0, i)))
    return spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    )


def _without(key):
    return {k: v for k, v in BASE.items() if k != key}


def test_record_cases(spark):
    cases = [
        (BASE, None),
        ({**BASE, "extra": [1, {"a": 2}]}, None),
        ({**BASE, "body": None}, None),
        ({**BASE, "body": ""}, None),
        ({**BASE, "author": None}, None),
        ({**BASE, "created_utc": 2147483648}, None),
        ({**BASE, "created_utc": None}, None),
        (_without("body"), "missing_field"),
        (b'{"id": "c1", "created_utc": 17', "bad_json"),
        (None, "bad_json"),
        (b"[1, 2]", "bad_json"),
        (b"\xc3\x28", "bad_json"),
        ({**BASE, "created_utc": "soon"}, "bad_type"),
        ({**BASE, "created_utc": 1704067200.0}, "bad_type"),
        ({**BASE, "created_utc": "1704067200"}, "bad_type"),
        ({**BASE, "body": 7}, "bad_type"),
        ({**BASE, "id": None}, "bad_type"),
        (b"\n\t " + json.dumps(BASE).encode() + b"\r\n", None),
        (b'{"x": 1, "x": 2, ' + json.dumps(BASE).encode()[1:], None),
        (json.dumps(BASE).encode() + b" trailing", "bad_json"),
        (json.dumps(BASE).encode() + b"]", "bad_json"),
        (json.dumps(BASE).encode() + b'], "}', "bad_json"),
        (json.dumps(BASE).encode() + b", 1", "bad_json"),
        (b" ", "bad_json"),
    ]
    decoded = R.decode_records(_log(spark, [c[0] for c in cases]), R.COMMENT).orderBy("offset").collect()
    assert [r["reason"] for r in decoded] == [c[1] for c in cases]
    assert decoded[5]["created_utc"] == 2147483648
    assert decoded[3]["body"] == ""
    valid = R.parse_records(_log(spark, [c[0] for c in cases]), R.COMMENT).count()
    rejected = R.quarantine_records(_log(spark, [c[0] for c in cases]), R.COMMENT).count()
    assert valid + rejected == len(cases)


def test_latest_version_and_null_body(spark):
    values = [BASE, {**BASE, "body": "Hello again"}, {**BASE, "id": "c2"}, {**BASE, "id": "c2", "body": None}]
    docs = PC.comment_documents(_log(spark, values)).collect()
    assert [(r["id"], r["body"]) for r in docs] == [("c1", "Hello again")]


def test_time_conversions_do_not_depend_on_session_zone(spark):
    cases = [
        (1704067200, "2024-01-01 00:00:00", "2024-01-01 01:00:00"),
        (1711846799, "2024-03-31 00:59:59", "2024-03-31 01:59:59"),
        (1711846800, "2024-03-31 01:00:00", "2024-03-31 03:00:00"),
        (1729989000, "2024-10-27 00:30:00", "2024-10-27 02:30:00"),
        (1729992600, "2024-10-27 01:30:00", "2024-10-27 02:30:00"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "s bigint").select(
        F.date_format(T.utc_wall_clock(F.col("s")), "yyyy-MM-dd HH:mm:ss").alias("utc"),
        F.date_format(T.local_wall_clock(F.col("s")), "yyyy-MM-dd HH:mm:ss").alias("rome"),
        F.unix_seconds(T.epoch_to_timestamp(F.col("s"))).alias("back"),
    )
    got = [tuple(r) for r in df.collect()]
    assert got == [(c[1], c[2], c[0]) for c in cases]


def test_index_date_formats(spark):
    texts = ["2024-01-01T01:00:00+0100", "2024-01-01T01:00:00+01:00", "2024-01-01 00:00:00",
             "2024-01-01T00:00:00Z", "01/01/2024", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(F.unix_seconds(T.parse_index_date(F.col("t"))))
    assert [r[0] for r in df.collect()] == [1704067200, 1704067200, 1704067200, 1704067200, None, None]


def test_post_documents_keep_nulls(spark):
    values = [{"id": "p1", "created_utc": 1704067200, "title": None, "url": "https://x.test/&amp;", "subreddit": "cats"},
              {"id": "p2", "created_utc": None, "title": "T", "url": None, "subreddit": None}]
    docs = {r["id"]: json.loads(r["document"]) for r in PP.json_documents(PP.post_documents(_log(spark, values))).collect()}
    assert docs["p1"] == {"created_utc": "2024-01-01 00:00:00", "title": None, "url": "https://x.test/&amp;",
                          "subreddit": "cats", "id": "p1"}
    assert docs["p2"]["created_utc"] is None and set(docs["p2"]) == {"created_utc", "title", "url", "subreddit", "id"}


def _strict_reason(raw, rules):
    if raw is None:
        return "bad_json"
    try:
        doc = json.loads(raw.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "bad_json"
    if not isinstance(doc, dict):
        return "bad_json"
    if any(k not in doc for k in rules):
        return "missing_field"
    for k, rule in rules.items():
        v = doc[k]
        is_int = isinstance(v, int) and not isinstance(v, bool)
        ok = {
            "string": v is None or isinstance(v, str),
            "string!": isinstance(v, str),
            "integer": v is None or is_int,
            "integer!": is_int,
        }[rule]
        if not ok:
            return "bad_type"
    return None


def test_validation_matches_a_strict_parser(spark, data_root):
    import pyarrow.parquet as pq

    for scale in ("sf0.01", "odd"):
        base = os.path.join(data_root, scale)
        for kind, table in ((R.COMMENT, "comment_topic"), (R.POST, "post_topic")):
            rows = pq.read_table(os.path.join(base, f"{table}.parquet")).to_pylist()
            want = {(r["partition"], r["offset"]): _strict_reason(r["value"], R.RULES[kind]) for r in rows}
            log = spark.read.parquet(os.path.join(base, f"{table}.parquet"))
            got = {(r["partition"], r["offset"]): r["reason"] for r in R.decode_records(log, kind).collect()}
            assert got == want


def test_strict_mode_fails_on_first_reject(spark, tmp_path):
    import pytest

    log = _log(spark, [BASE, {**BASE, "created_utc": "soon"}])
    with pytest.raises(R.RejectedRecordError):
        R.ensure_no_rejects(R.quarantine_records(log, R.COMMENT))
    R.ensure_no_rejects(R.quarantine_records(_log(spark, [BASE]), R.COMMENT))


def test_post_index_build_writes_day_partitions_and_quarantine(spark, tmp_path):
    values = [{"id": "p1", "created_utc": 1711846799, "title": "a", "url": None, "subreddit": "s"},
              {"id": "p2", "created_utc": None, "title": None, "url": "u", "subreddit": None},
              b'{"id": "p3"']
    index = str(tmp_path / "index")
    quarantine = str(tmp_path / "quarantine")
    for _ in range(2):  # a rerun replaces its own output
        PP.build_post_index(spark, _log(spark, values), index, quarantine)
    rows = PP.read_post_index(spark, index).collect()
    assert sorted(r["id"] for r in rows) == ["p1", "p2"]
    days = sorted(p.name for p in (tmp_path / "index" / "v=2").iterdir() if p.name.startswith("day="))
    assert days == ["day=2024-03-31", "day=__HIVE_DEFAULT_PARTITION__"]
    assert [r["reason"] for r in spark.read.parquet(quarantine).collect()] == ["bad_json"]
