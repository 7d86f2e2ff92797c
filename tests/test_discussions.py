"""Reply trees, related communities and previews against plain versions."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from collections import Counter, defaultdict
from itertools import combinations

from threadsift import jobs
from threadsift.operators import communities as CO
from threadsift.operators import records as R
from threadsift.operators import replies as RT
from threadsift.sources import tables as S
from threadsift.streaming import jobs as SJ
from threadsift.streaming import sources as SS

from .conftest import norm_rows


def plain_trees(rows):
    ids = {i for i, _ in rows}
    parent = {i: p[3:] if p and p.startswith("t1_") and p[3:] in ids else None for i, p in rows}
    below, places = Counter(), {}
    for i in ids:
        seen, at = [i], i
        while parent[at] is not None and len(seen) <= len(ids):
            at = parent[at]
            seen.append(at)
        places[i] = (at, len(seen) - 1) if parent[at] is None else (None, None)
        if parent[at] is None:
            below.update(seen[1:])
    direct = Counter(parent.values())
    return sorted((i, parent[i], *places[i], direct[i], below[i] if places[i][0] else None) for i in ids)


def test_reply_trees(spark, data_root):
    draw = random.Random(6)
    rows = [(f"c{i}", f"t1_c{draw.randrange(i)}" if i % 9 else "t3_post") for i in range(1, 200)]
    rows += [(f"d{i}", f"t1_d{i - 1}") for i in range(1, 150)] + [("d0", None)]  # a deep one
    rows += [("self", "t1_self"), ("x", "t1_y"), ("y", "t1_z"), ("z", "t1_x"), ("hang", "t1_x"), ("hang2", "t1_hang"), ("lost", "t1_none"), ("C1", "t1_")]
    table = spark.createDataFrame(rows, "id string, parent_id string")
    assert sorted(map(tuple, RT.reply_trees(table).collect())) == plain_trees(rows)
    assert RT.reply_trees(table.where("false")).count() == 0
    base = f"{data_root}/odd"
    rows = [tuple(r) for r in jobs.comment_documents(spark, base, ["parent_id"]).select("id", "parent_id").collect()]
    assert sorted(map(tuple, jobs.reply_trees(spark, base).collect())) == plain_trees(rows)


def test_authors_of_many_communities(spark):
    draw = random.Random(7)
    members = {f"a{i}": draw.sample(range(60), draw.choice([1, 2, 5, 50])) for i in range(25)}
    rows = [(a, f"s{c}") for a, found in members.items() for c in found for _ in range(draw.randint(1, 2))]
    table = spark.createDataFrame(rows, "author string, subreddit string")
    shared, size = Counter(), Counter(c for found in members.values() for c in found)
    for found in members.values():
        shared.update(combinations(sorted(found), 2))
    near = defaultdict(list)
    for (a, b), n in shared.items():
        for one, other in ((a, b), (b, a)):
            near[f"s{one}"].append((-n / (size[a] + size[b] - n), f"s{other}", n))
    wanted = sorted((s, rank, other, n) for s, found in near.items() for rank, (_, other, n) in enumerate(sorted(found)[:10], 1))
    for block in (4, 1000):
        got = CO.related_communities(table, block=block).select("subreddit", "rank", "related", "shared").collect()
        assert sorted(map(tuple, got)) == wanted


def test_previews_do_not_depend_on_batches(spark, data_root):
    base, interval = os.path.join(data_root, "sf0.001"), 6 * 3600
    log = S.comment_topic(spark, base)
    parts = tempfile.mkdtemp(prefix="preview-src-")
    log.repartition(3).write.mode("overwrite").parquet(parts)  # copies and intervals spread over batches
    state = tempfile.mkdtemp(prefix="preview-")
    SJ.preview_stream(spark, SS.read_log_files(spark, parts, 1), R.COMMENT, state, interval)
    records = R.decode_records(log, R.COMMENT).where("reason is null and body is not null").collect()
    places = {(r["partition"], r["offset"]): r for r in records}
    found = defaultdict(list)
    for r in places.values():
        found[int(r["timestamp"].timestamp()) // interval].append((r["timestamp"], r["partition"], r["offset"], r["id"]))
    wanted = {(dt.datetime.fromtimestamp(s * interval), rank, row[3]) for s, rows in found.items() for rank, row in enumerate(sorted(rows)[:20], 1)}
    got = SJ.read_previews(spark, state, R.COMMENT).collect()
    assert {(r["batch_start"], r["rank"], r["id"]) for r in got} == wanted and len(got) == len(wanted)
    shown = SJ.stream_batch_previews(spark, base)
    assert norm_rows(shown.select("kind", "id").distinct().collect()) and shown.where("kind = 'comment' and prediction is null").isEmpty()
