"""Published records keep their places: one partition a community, growing offsets, nothing twice."""

from __future__ import annotations

import json
import os
import tempfile
from collections import defaultdict

import pytest

from threadsift import jobs
from threadsift.plans import publish as PB
from threadsift.sources import tables as S
from threadsift.streaming import upsert as U

from .conftest import norm_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_places_in_the_logs(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    rows = jobs.publish_feed(spark, base).collect()
    ingested = jobs.ingest_feed(spark, base).select("topic", "kind", "id", "subreddit", "created_utc", "key", "value")
    assert norm_rows(r[:7] for r in rows) == norm_rows(ingested.collect())
    ends, homes = defaultdict(lambda: -1), defaultdict(set)
    for log in (S.comment_topic(spark, base), S.post_topic(spark, base)):
        for r in log.select("topic", "partition", "offset", "key").collect():
            ends[r["topic"], r["partition"]] = max(ends[r["topic"], r["partition"]], r["offset"])
            if r["key"] is not None:
                homes[r["topic"], json.loads(r["key"])["subreddit"]].add(r["partition"])
    places = [(r["topic"], r["partition"], r["offset"]) for r in rows]
    assert len(set(places)) == len(places) and {p[1] for p in places} <= {0, 1, 2}
    assert all(offset > ends[topic, partition] for topic, partition, offset in places)
    communities = defaultdict(list)
    for r in rows:
        communities[r["topic"], r["subreddit"]].append((r["offset"], r["created_utc"], r["partition"]))
    for name, found in communities.items():
        created = [c for _, c, _ in sorted(found)]
        assert created == sorted(created) and len({p for _, _, p in found}) == 1
        assert not homes[name] or found[0][2] in homes[name]
    assert norm_rows(jobs.publish_feed(spark, base).collect()) == norm_rows(rows)


def _records(spark, rows):
    data = [("t", "comment", i, sub, at, json.dumps({"subreddit": sub}), "{}") for i, sub, at in rows]
    return spark.createDataFrame(data, "topic string, kind string, id string, subreddit string, created_utc long, key string, value string")


def test_a_stopped_run_leaves_no_offset_to_be_used_twice(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="publish-")
    first, second = [("a", "cats", 5), ("b", "dogs", 6)], [("b", "dogs", 6), ("c", "cats", 7), ("d", "dogs", 1), ("e", "owls", 9)]
    PB.publish(spark, _records(spark, []), root, "t")
    with monkeypatch.context() as stopped:
        write = PB.versions.write
        stopped.setattr(PB.versions, "write", lambda *a, number: write(*a, number=number) if number == 0 else 1 / 0)
        with pytest.raises(ZeroDivisionError):
            PB.publish(spark, _records(spark, first), root, "t")
    PB.publish(spark, _records(spark, second), root, "t")
    U.merge_batches(spark, f"{root}/t", PB.TABLE)
    PB.publish(spark, _records(spark, second + [("f", "cats", 20)]), root, "t")
    found = PB.published(spark, root, "t").collect()
    assert sorted(r["id"] for r in found) == list("abcdef")
    assert len({(r["partition"], r["offset"]) for r in found}) == 6
    cats = sorted((r["offset"], r["id"]) for r in found if r["subreddit"] == "cats")
    assert [i for _, i in cats] == ["a", "c", "f"] and len({r["partition"] for r in found if r["subreddit"] == "cats"}) == 1


def test_only_touched_buckets_are_read(spark):
    root = tempfile.mkdtemp(prefix="publish-")
    PB.publish(spark, _records(spark, [(f"i{i}", "cats", i) for i in range(200)]), root, "t", buckets=16)
    one = _records(spark, [("i7", "cats", 7)]).withColumn("bucket", U.bucket_of(PB.F.col("id"), 16))
    known = U.known_ids(spark, f"{root}/t", PB.TABLE, one)
    assert {os.path.basename(os.path.dirname(f)) for f in known.inputFiles()} >= {"bucket=0"}
    plan = known._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "bucket" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]
