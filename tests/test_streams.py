"""Streams over several landed files equal the batch result, across restarts and replays."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from threadsift.operators import analytics as A
from threadsift.plans import posts as PP
from threadsift.streaming import jobs as SJ
from threadsift.streaming import sources as SS

from .conftest import norm_rows

LOG_SCHEMA = pa.schema(
    [
        ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
        ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")),
    ]
)


def _rec(partition, offset, ts, value):
    raw = None if value is None else (value if isinstance(value, bytes) else json.dumps(value).encode())
    return {
        "key": b'{"subreddit": "x"}', "value": raw, "topic": "forum-posts", "partition": partition,
        "offset": offset, "timestamp": ts,
    }


def _write(folder, name, rows):
    import datetime as dt

    for r in rows:
        r["timestamp"] = dt.datetime.fromtimestamp(r["timestamp"], tz=dt.timezone.utc)
    pq.write_table(pa.Table.from_pylist(rows, schema=LOG_SCHEMA), os.path.join(folder, name))


def _post(pid, created, title, sub="cats"):
    return {"id": pid, "created_utc": created, "title": title, "url": f"https://x.test/{pid}", "subreddit": sub}


def _post_batches():
    # Made-up posts: a repeated id, an edit arriving in a later file, an out-of-order
    # older version, a batch of only invalid records, and an empty-title post.
    return [
        [_rec(0, 0, 1000, _post("p1", 1711846799, "First post")), _rec(0, 1, 1001, _post("p2", 1711846800, "Second"))],
        [_rec(0, 2, 2000, _post("p1", 1711846799, "First post, edited")), _rec(1, 0, 1500, _post("p3", None, None))],
        [_rec(0, 3, 2500, b'{"id": "p4", "created_utc": '), _rec(0, 4, 2600, None)],
        [_rec(1, 1, 1200, _post("p1", 1711846799, "Older copy arriving late")), _rec(1, 2, 3000, _post("p5", 1729992600, "Rome"))],
    ]


def test_post_stream_equals_batch_across_restart_and_replay(spark):
    src = tempfile.mkdtemp(prefix="posts-src-")
    state = tempfile.mkdtemp(prefix="posts-state-")
    batches = _post_batches()
    for i, rows in enumerate(batches[:2]):
        _write(src, f"part-{i}.parquet", [dict(r) for r in rows])
    SJ.post_index_stream(spark, SS.read_log_files(spark, src, max_files_per_trigger=1), state)
    # Restart from the checkpoint with more files landed.
    for i, rows in enumerate(batches[2:], start=2):
        _write(src, f"part-{i}.parquet", [dict(r) for r in rows])
    SJ.post_index_stream(spark, SS.read_log_files(spark, src, max_files_per_trigger=1), state)
    streamed = norm_rows(SJ.read_stream_post_index(spark, state).collect())

    whole = spark.read.parquet(src)
    batch = norm_rows(PP.post_index(whole).collect())
    assert streamed == batch
    assert {r[0] for r in streamed} == {"p1", "p2", "p3", "p5"}
    titles = {r[0]: r[3] for r in streamed}
    assert titles["p1"] == "First post, edited"

    # Replaying a batch into a fresh checkpoint over the same index changes nothing.
    replay_src = tempfile.mkdtemp(prefix="posts-replay-")
    _write(replay_src, "part-0.parquet", [dict(r) for r in batches[0]])
    state_copy_checkpoint = tempfile.mkdtemp(prefix="posts-ckpt-")
    stream = SS.read_log_files(spark, replay_src)
    SJ._run(
        stream,
        lambda df, bid: SJ.U.append_versions(SJ._batch_versions(df, "post"), f"{state}/index", 100 + bid, SJ.POST_TABLE),
        state_copy_checkpoint,
    )
    assert norm_rows(SJ.read_stream_post_index(spark, state).collect()) == batch


def test_hourly_stream_counts_distinct_ids(spark):
    src = tempfile.mkdtemp(prefix="hourly-src-")
    state = tempfile.mkdtemp(prefix="hourly-state-")

    def c(cid, created, body="hi"):
        return {"id": cid, "created_utc": created, "subreddit": "s", "author": "a", "body": body}

    # Made-up comments: a copy, an edit and a record landing eight days late.
    _write(src, "a.parquet", [_rec(0, 0, 3600 * 100 + 5, c("c1", 3600 * 100)), _rec(0, 1, 3600 * 100 + 9, c("c2", 3600 * 100 + 60))])
    _write(src, "b.parquet", [_rec(0, 2, 3600 * 101, c("c1", 3600 * 100, "hi, edited")), _rec(0, 3, 3600 * 101 + 1, c("c3", 3600 * 101))])
    _write(src, "c.parquet", [_rec(0, 4, 3600 * 101 + 8 * 86400, c("c4", 3600 * 101))])
    SJ.hourly_activity_stream(spark, SS.read_log_files(spark, src, max_files_per_trigger=1), state)
    rows = SJ.read_hourly_activity(spark, state).select(F.unix_seconds("hour_start").alias("h"), "comments").collect()
    got = {r["h"]: r["comments"] for r in rows}
    assert got == {3600 * 100: 2, 3600 * 101: 1}


def test_hourly_counts_are_summed_before_one_task_writes_them(spark, monkeypatch):
    src, state, plans = tempfile.mkdtemp(prefix="hourly-src-"), tempfile.mkdtemp(prefix="hourly-state-"), []
    comment = {"id": "c1", "created_utc": 3600, "subreddit": "s", "author": "a", "body": "made up"}
    _write(src, "a.parquet", [_rec(0, 0, 3605, comment)])
    write = SJ.U.write_batch

    def seen(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, *args)

    monkeypatch.setattr(SJ.U, "write_batch", seen)
    SJ.hourly_activity_stream(spark, SS.read_log_files(spark, src), state)
    # Otherwise that task would hold the memory of every sum at once.
    assert plans and all("Coalesce" not in plan and "SinglePartition" in plan for plan in plans)
    assert [r["comments"] for r in SJ.read_hourly_activity(spark, state).collect()] == [1]


def test_hourly_stream_knows_ids_of_partitions_read_last(spark):
    src, state = tempfile.mkdtemp(prefix="hours-src-"), tempfile.mkdtemp(prefix="hours-state-")
    day = 86400

    def c(cid, created):
        return {"id": cid, "created_utc": created, "subreddit": "s", "author": "a", "body": "hi"}  # made up

    # Partition 0 is read a month ahead before partition 1 brings the same comment.
    for i, d in enumerate([100, 101, 120, 130]):
        _write(src, f"{i}.parquet", [_rec(0, i, d * day, c(f"c{i}", d * day))])
    _write(src, "7.parquet", [_rec(1, 0, 102 * day, c("c0", 100 * day)), _rec(1, 1, 103 * day, c("new", 100 * day))])
    _write(src, "8.parquet", [_rec(2, 0, 104 * day, c("c1", 101 * day))])
    SJ.hourly_activity_stream(spark, SS.read_log_files(spark, src, max_files_per_trigger=1), state)
    got = {r["h"]: r["comments"] for r in SJ.read_hourly_activity(spark, state).select((F.unix_seconds("hour_start") / day).alias("h"), "comments").collect()}
    assert got == {100: 2, 101: 1, 120: 1, 130: 1}


def _polls(draw, n):
    """Made-up polls of a few items that come and go, in time order."""
    rows, now = [], 0
    for poll in range(n):
        now += draw.choice([3600, 7 * 86400 - 1, 7 * 86400, 7 * 86400 + 1, 86400, 0])
        for position, item in enumerate(draw.sample("abcdef", draw.randint(1, 3))):
            kind = draw.choice(["comment", "post"])
            line = {"id": item, "subreddit": "s", "created_utc": 5, "score": draw.choice([None, 2**60 + poll]), "body": "x", "title": None}
            broken = draw.random() < 0.1
            rows.append((poll, "all", kind, dt.datetime.fromtimestamp(1_700_000_000 + now, dt.timezone.utc), position, "{" if broken else json.dumps(line)))
    return rows


def test_feed_items_pass_once(spark):
    rows = _polls(random.Random(4), 60)
    wanted, last = [], {}
    for poll, _, kind, at, position, line in rows:
        if line != "{":
            key = kind, json.loads(line)["id"]
            if key not in last or (at - last[key]).total_seconds() > 7 * 86400:
                wanted.append((poll, position, *key, json.loads(line)["score"]))
            last[key] = at
    src, state = tempfile.mkdtemp(prefix="feed-src-"), tempfile.mkdtemp(prefix="feed-state-")
    names = [f.name for f in SS.FEED_SCHEMA.fields]
    cuts = [0, 1, 2, 30, 31, 70, len(rows)]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        table = pa.Table.from_pylist([dict(zip(names, r)) for r in rows[a:b]])
        table = table.set_column(4, "position", table["position"].cast(pa.int32()))
        path = f"{src}/part-{i}.parquet"
        pq.write_table(table, path)
        os.utime(path, (1000 + i, 1000 + i))
        if i in (2, 5):  # the job stops and starts again
            SJ.dedup_feed_stream(spark, SS.read_feed_files(spark, src, max_files_per_trigger=1), state)
    got = spark.read.schema(SJ.PASSED_ITEMS).parquet(f"{state}/items")
    assert sorted((r["poll_id"], r["position"], r["kind"], r["id"], r["score"]) for r in got.collect()) == sorted(wanted)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_feed_stream_keeps_the_copies_that_the_batch_job_keeps(spark, data_root, scale):
    from threadsift import jobs

    base, keys = os.path.join(data_root, scale), ["kind", "id", "poll_id", "position"]
    streamed = SJ.stream_dedup_feed(spark, base).select(*keys)
    again = {tuple(r) for r in streamed.dropDuplicates(["kind", "id"]).select("kind", "id").collect()}
    batch = {tuple(r) for r in jobs.dedup_feed(spark, base).select(*keys).collect()}
    assert batch <= {tuple(r) for r in streamed.collect()} and again == {r[:2] for r in batch}


def test_merging_goes_unnoticed(spark, monkeypatch):
    src, state = tempfile.mkdtemp(prefix="merge-src-"), tempfile.mkdtemp(prefix="merge-state-")
    table, batches = f"{state}/index", _post_batches()

    def land(i):
        _write(src, f"part-{i}.parquet", [dict(r) for r in batches[i]])
        SJ.post_index_stream(spark, SS.read_log_files(spark, src, max_files_per_trigger=1), state, buckets=4)

    def rows():
        return norm_rows(SJ.read_stream_post_index(spark, state).collect())

    for i in range(3):
        land(i)
    before = rows()
    # A merge that is stopped before its table is in place changes nothing.
    with monkeypatch.context() as stopped:
        stopped.setattr(SJ.U.stored_versions, "write", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            SJ.compact_index(spark, state, "post")
    assert rows() == before
    with SJ.U.reading(spark, table):
        early = SJ.read_stream_post_index(spark, state)  # planned over the separate batches
        SJ.compact_index(spark, state, "post")
        assert SJ.U.batch_numbers(spark, table) == [0, 1, 2]
        assert norm_rows(early.collect()) == rows() == before
    SJ.compact_index(spark, state, "post")
    assert SJ.U.batch_numbers(spark, table) == [] and rows() == before
    files = [f for _, _, names in os.walk(f"{table}-merged") for f in names if f.endswith(".parquet")]
    assert len(files) == 1
    land(3)  # the stream goes on from its checkpoint
    assert rows() == norm_rows(PP.post_index(spark.read.parquet(src)).collect())
    SJ.compact_index(spark, state, "post")
    assert rows() == norm_rows(PP.post_index(spark.read.parquet(src)).collect())
    assert len(SJ.U.stored_versions.numbers(spark, f"{table}-merged")) == 1


def test_forgotten_items_leave_the_state(spark):
    src, state = tempfile.mkdtemp(prefix="old-src-"), tempfile.mkdtemp(prefix="old-state-")
    names = [f.name for f in SS.FEED_SCHEMA.fields]
    for i in range(6):  # made-up polls, ten days apart, of a new item each
        line = json.dumps({"id": f"i{i}", "subreddit": "s", "created_utc": 5, "body": "x"})
        row = (i, "all", "comment", dt.datetime.fromtimestamp(1_700_000_000 + i * 864_000, dt.timezone.utc), 0, line)
        table = pa.Table.from_pylist([dict(zip(names, row))])
        path = f"{src}/part-{i}.parquet"
        pq.write_table(table.set_column(4, "position", table["position"].cast(pa.int32())), path)
        os.utime(path, (1000 + i, 1000 + i))
    query = SJ.dedup_feed_stream(spark, SS.read_feed_files(spark, src, max_files_per_trigger=1), state)
    held = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
    assert held and max(held) <= 3
    assert spark.read.schema(SJ.PASSED_ITEMS).parquet(f"{state}/items").count() == 6


def test_community_terms_stream_matches_batch(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    state = tempfile.mkdtemp(prefix="terms-state-")
    SJ.community_terms_stream(spark, SS.read_log_files(spark, base, file_glob="comment_topic.parquet"), state)
    streamed = norm_rows(SJ.read_community_terms(spark, state).collect())
    from threadsift import jobs

    batch = norm_rows(jobs.top_terms_per_community(spark, base).collect())
    assert streamed == batch


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_ingest_stream_equals_batch(spark, data_root, scale):
    from threadsift import jobs

    base = os.path.join(data_root, scale)
    streamed = norm_rows(SJ.stream_ingest_feed(spark, base).collect())
    batch = norm_rows(jobs.ingest_feed(spark, base).collect())
    assert streamed == batch
    # Rerunning the batch job adds nothing.
    assert norm_rows(jobs.ingest_feed(spark, base).collect()) == batch


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hourly_stream_matches_sql(spark, data_root, scale):
    from .conftest import duck

    base = os.path.join(data_root, scale)
    got = norm_rows(SJ.stream_hourly_activity(spark, base).collect())
    want = norm_rows(duck(base).sql(SJ.HOURLY_DISTINCT_COMMENTS_SQL).fetchall())
    assert got == want


def test_comment_index_stream_equals_batch(spark, data_root):
    from threadsift import jobs

    base = os.path.join(data_root, "sf0.001")
    streamed = norm_rows(SJ.stream_index_comments(spark, base).collect())
    batch = norm_rows(jobs.index_comments(spark, base).collect())
    assert streamed == batch
    assert len(batch) > 0


def test_community_terms_stream_follows_edits(spark):
    from threadsift.plans import comments as PC

    src = tempfile.mkdtemp(prefix="terms-src-")
    state = tempfile.mkdtemp(prefix="terms-state2-")

    def c(cid, body, sub="cats"):
        return {"id": cid, "created_utc": 1711846799, "subreddit": sub, "author": "a", "body": body}

    # Made-up comments: an edit that changes terms, a deletion by null body, an older
    # version arriving late, a comment with no community and a replayed record.
    files = [
        [_rec(0, 0, 100, c("c1", "red fox red")), _rec(0, 1, 101, c("c2", "blue fox")), _rec(0, 2, 102, c("c3", "fox", None))],
        [_rec(0, 3, 200, c("c1", "green owl")), _rec(0, 4, 201, c("c2", None))],
        [_rec(1, 0, 150, c("c1", "stale old version")), _rec(0, 3, 200, c("c1", "green owl")), _rec(0, 5, 300, c("c4", "owl fox", "dogs"))],
    ]
    for i, rows in enumerate(files):
        _write(src, f"part-{i}.parquet", [dict(r) for r in rows])
    SJ.community_terms_stream(spark, SS.read_log_files(spark, src, max_files_per_trigger=1), state)
    streamed = norm_rows(SJ.read_community_terms(spark, state).collect())
    batch = norm_rows(A.top_terms(PC.comment_documents(spark.read.parquet(src)), "body", ["subreddit"], k=5).collect())
    assert streamed == batch
    assert ("cats", 1, "green", 1) in streamed and not any(r[2] == "red" for r in streamed)


def _as_folders(spark, base, names, folder, parts, by=None):
    """Rewrite tables as folders of part files; with ``by``, each file holds the next rows in that order."""
    for name in names:
        rows = pq.read_table(f"{base}/{name}.parquet")
        if by:
            rows = rows.sort_by([(c, "ascending") for c in by])
        os.makedirs(f"{folder}/{name}.parquet")
        step = -(-rows.num_rows // parts)
        for i in range(parts):
            pq.write_table(rows.slice(i * step, step), f"{folder}/{name}.parquet/part-{i:05d}.parquet")


def test_streams_read_tables_stored_as_folders(spark, data_root):
    from threadsift import jobs

    base = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="folders-")
    _as_folders(spark, base, ["post_topic", "comment_topic", "feed_items", "subscriptions", "connector_offsets"], folder, 3)
    assert norm_rows(SJ.stream_index_posts(spark, folder).collect()) == norm_rows(jobs.index_posts(spark, base).collect())
    terms = norm_rows(jobs.top_terms_per_community(spark, base).collect())
    assert norm_rows(SJ.stream_community_terms(spark, folder).collect()) == terms
    ingested = norm_rows(jobs.ingest_feed(spark, base).collect())
    assert norm_rows(SJ.stream_ingest_feed(spark, folder).collect()) == ingested


@pytest.mark.parametrize("parts", [1, 6])
def test_hourly_counts_do_not_depend_on_batches(spark, data_root, parts):
    base = os.path.join(data_root, "sf0.001")
    folder, state = tempfile.mkdtemp(prefix="hours-"), tempfile.mkdtemp(prefix="hours-state-")
    _as_folders(spark, base, ["comment_topic"], folder, parts, by=["offset"])
    SJ.hourly_activity_stream(spark, SS.read_log_table(spark, folder, "comment_topic", max_files_per_trigger=1), state)
    whole = norm_rows(SJ.stream_hourly_activity(spark, base).collect())
    assert norm_rows(SJ.read_hourly_activity(spark, state).collect()) == whole and whole


def test_term_counts_survive_a_crash_between_writes(spark, monkeypatch):
    src, state = tempfile.mkdtemp(prefix="crash-src-"), tempfile.mkdtemp(prefix="crash-state-")
    comment = {"id": "c1", "created_utc": 1711846799, "subreddit": "cats", "author": "a", "body": "red fox"}  # made up
    _write(src, "part-0.parquet", [_rec(0, 0, 100, comment)])
    _write(src, "part-1.parquet", [_rec(0, 1, 200, comment | {"body": "green fox"})])
    write, calls = SJ.U.write_batch, []

    def failing(df, path, batch_id, partition_by):
        calls.append(path)
        if len(calls) in (2, 5):  # after the documents of a batch, before its counts
            raise RuntimeError("stopped between two writes")
        write(df, path, batch_id, partition_by)

    monkeypatch.setattr(SJ.U, "write_batch", failing)
    for _ in range(3):
        try:
            SJ.community_terms_stream(spark, SS.read_log_files(spark, src, max_files_per_trigger=1), state)
        except Exception as e:
            assert "stopped between two writes" in str(e)
    assert len(calls) > 5
    assert norm_rows(SJ.read_community_terms(spark, state).collect()) == [("cats", 1, "fox", 1), ("cats", 2, "green", 1)]


def test_offsets_advance_after_a_crash_before_they_are_stored(spark, data_root, monkeypatch):
    from threadsift.plans import ingest as PI
    from threadsift.sources import tables as S

    base = os.path.join(data_root, "sf0.001")
    inputs = (S.feed_items(spark, base), S.subscriptions(spark, base), S.connector_offsets(spark, base))
    whole, broken = tempfile.mkdtemp(prefix="ingest-a-"), tempfile.mkdtemp(prefix="ingest-b-")
    PI.run_ingest(spark, *inputs, whole)
    with monkeypatch.context() as patched:
        patched.setattr(PI, "write_offsets", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            PI.run_ingest(spark, *inputs, broken)
    PI.run_ingest(spark, *inputs, broken)
    stored = [norm_rows(PI.read_offsets(spark, f"{d}/offsets").collect()) for d in (whole, broken)]
    assert stored[0] == stored[1] and stored[0] != norm_rows(PI.read_offsets(spark, "/none", inputs[2]).collect())


def test_versions_are_enriched_in_one_pass(spark, tmp_path, monkeypatch):
    # Made-up comments, the second one deleted.
    rows = [("c1", "hello", False), ("c2", None, True)]
    versions = spark.createDataFrame(rows, "id string, body string, deleted boolean")
    plans, write = [], SJ.U.write_batch

    def noted(df, *args):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        write(df, *args)

    monkeypatch.setattr(SJ.U, "write_batch", noted)
    SJ.U.append_versions(
        versions, f"{tmp_path}/t", 0, SJ.COMMENT_TABLE, enrich=lambda df: df.withColumn("words", F.lit("w")), buckets=2
    )
    assert len(plans) == 1 and "Union" not in plans[0]
    stored = spark.read.parquet(f"{tmp_path}/t").select("id", "words", "deleted").collect()
    assert sorted(tuple(r) for r in stored) == [("c1", "w", False), ("c2", None, True)]
