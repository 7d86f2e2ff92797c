"""Duplicate removal on streams, with state that stays bounded.

Both streams keep what they have seen in Spark's state store, so a batch costs
what it brings, and a restart goes on from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from threadsift.functions import timefuncs as T
from threadsift.operators import feed as FD
from threadsift.operators import records as R
from threadsift.workspace import ship_code

WEEK_SECONDS = 7 * 24 * 3600
#: How much older than the newest poll a poll may arrive.
FEED_DELAY = "1 day"
LOG_PARTITIONS = 3

_ORDER = ["seen", "poll_id", "position"]
_SEEN = "kind string, id string, poll_id long, position int, seen long, last_seen long, subreddit string, created_utc long, score string"
_PASSED = "kind string, id string, poll_id long, position int, seen long, subreddit string, created_utc long, score string"
_DAY = 86_400_000_000


def _first_of_each_day(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """An item's first copy of each day and when it was last seen that day, before rows are exchanged."""
    for frame in frames:
        frame = frame.sort_values(_ORDER)
        copies = frame.groupby([frame["kind"], frame["id"], frame["seen"] // _DAY], sort=False)
        frame["last_seen"] = copies["seen"].transform("max")
        yield frame[copies.cumcount() == 0]


def new_feed_items(feed_stream: DataFrame, forget_seconds: int = WEEK_SECONDS) -> DataFrame:
    """Each valid polled item once, however often overlapping polls return it.

    A copy is passed on if it is the item's first, or if the item was not seen for more
    than ``forget_seconds`` (a day at least) before it.  Only the time an item was last
    seen is kept, and only that long.  Polls must arrive in time order, give or take a day;
    how they are cut into batches changes nothing.
    """
    if forget_seconds * 1_000_000 < _DAY:
        raise ValueError("items must be remembered for a day at least")
    ship_code(feed_stream.sparkSession)
    forget = forget_seconds * 1_000_000

    def pass_on(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        parts = list(frames)
        copies = parts[0] if len(parts) == 1 else pd.concat(parts)
        if len(copies) > 1:  # most items come alone, and there are very many of them
            copies = copies.sort_values(_ORDER)
        last = state.get[0] if state.exists else None
        passed = []
        for seen, last_seen in zip(copies["seen"], copies["last_seen"]):
            passed.append(last is None or seen - last > forget)
            last = int(last_seen if last is None else max(last, last_seen))
        state.update((last,))
        state.setTimeoutTimestamp(max((last + forget) // 1000, state.getCurrentWatermarkMs()) + 1)
        if any(passed):
            yield copies.loc[passed, ["kind", "id", "poll_id", "position", "seen", "subreddit", "created_utc", "score"]]

    items = FD.valid_items(FD.parse_feed_items(feed_stream)).select(
        "kind", "id", "poll_id", "position", F.unix_micros("polled_at").alias("seen"), F.lit(None).cast("long").alias("last_seen"),
        "subreddit", "created_utc", F.col("score").cast("string").alias("score"),
    )
    copies = items.mapInPandas(_first_of_each_day, _SEEN).withColumn("polled_at", F.timestamp_micros("seen"))
    passed = copies.withWatermark("polled_at", FEED_DELAY).groupBy("kind", "id").applyInPandasWithState(
        pass_on, _PASSED, "last_seen long", "append", GroupStateTimeout.EventTimeTimeout
    )
    return passed.select(
        "poll_id", "position", "kind", F.timestamp_micros("seen").alias("polled_at"), "id", "subreddit", "created_utc",
        F.col("score").cast("long").alias("score"),
    )


def new_comments_by_hour(
    log_stream: DataFrame, max_late_seconds: int = WEEK_SECONDS, log_partitions: int = LOG_PARTITIONS
) -> DataFrame:
    """hour_start and id of each comment, once per UTC hour of creation.

    Records that landed more than ``max_late_seconds`` after creation are left out, so an
    id can be forgotten once every log partition has come that much further.  Partitions
    may be read at different speeds: each has a watermark of its own, and the slowest
    counts.  A partition not read yet holds everything back.
    """
    parts = []
    for number in range(log_partitions):
        own = R.decode_records(log_stream.where(F.pmod("partition", F.lit(log_partitions)) == number), R.COMMENT)
        valid = own.where(F.col("reason").isNull() & F.col("created_utc").isNotNull())
        delay = F.try_subtract(T.timestamp_to_epoch(F.col("timestamp")), F.col("created_utc"))
        counted = valid.where(delay <= max_late_seconds).select(
            "timestamp", T.utc_hour_start(F.col("created_utc")).alias("hour_start"), "id"
        )
        parts.append(counted.withWatermark("timestamp", f"{max_late_seconds} seconds"))
    return reduce(DataFrame.union, parts).dropDuplicatesWithinWatermark(["hour_start", "id"]).select("hour_start", "id")
