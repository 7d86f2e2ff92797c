"""Decode, validate and version the records of the two keyed logs.

A log row carries Kafka's columns (``key, value, topic, partition, offset,
timestamp``); ``(partition, offset)`` names one record and repeated rows are
copies.  Each value is one JSON item.  Decoding checks the keys the enrichment
needs and sorts records into valid rows and quarantined rows with a reason, so
one bad record never fails a batch.  ``latest_versions`` keeps each item's
newest valid record, by log timestamp then offset, which is what the indexes
store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadsift.functions import json_fields as J

COMMENT = "comment"
POST = "post"

# Keys a record value must have, and what each may hold.
COMMENT_RULES = {
    "id": J.STRING_NOT_NULL,
    "created_utc": J.INTEGER,
    "subreddit": J.STRING,
    "author": J.STRING,
    "body": J.STRING,
}
POST_RULES = {
    "id": J.STRING_NOT_NULL,
    "created_utc": J.INTEGER,
    "title": J.STRING,
    "url": J.STRING,
    "subreddit": J.STRING,
}
RULES = {COMMENT: COMMENT_RULES, POST: POST_RULES}

# Projected columns per kind, in output order.
COMMENT_FIELDS = ("id", "created_utc", "subreddit", "author", "body")
POST_FIELDS = ("id", "created_utc", "title", "url", "subreddit")
FIELDS = {COMMENT: COMMENT_FIELDS, POST: POST_FIELDS}

TOPIC_NAMES = {COMMENT: "forum-comments", POST: "forum-posts"}


class RejectedRecordError(ValueError):
    """Raised in strict mode when a log record cannot be indexed."""


def decode_records(log: DataFrame, kind: str, extra: Sequence[str] = (), numbers: Sequence[str] = ()) -> DataFrame:
    """Every log row with its text value, reject reason and projected fields.

    Columns: topic, partition, offset, timestamp, value (text), tombstone (the raw
    value is null), reason, then the
    kind's fields (null when the record is rejected) and the ``extra`` keys (null
    unless they hold a string) and ``numbers`` (null unless an integer); neither
    rejects a record.  Rows are not
    deduplicated here; callers decide how copies collapse.
    """
    rules = RULES[kind]
    names = [*rules, *extra, *numbers]
    topic = [F.col("topic")] if "topic" in log.columns else [F.lit(None).cast("string").alias("topic")]
    text = J.bytes_as_text(F.col("value"))
    parsed = log.select(
        *topic,
        "partition",
        "offset",
        "timestamp",
        text.alias("value"),
        F.col("value").isNull().alias("tombstone"),
    )
    fields = J.extract_fields(J.with_document(parsed, "value", "_doc"), "value", "_doc", names)
    keep = ["topic", "partition", "offset", "timestamp", "value", "tombstone"]
    judged = fields.select(
        *keep, *[f"_f_{n}" for n in names], *[f"_k_{n}" for n in names], J.reason_from_fields(rules).alias("reason")
    )
    cols = []
    for name in FIELDS[kind]:
        read = J.long_field(name) if rules[name] in (J.INTEGER, J.INTEGER_NOT_NULL) else J.string_field(name)
        cols.append(F.when(F.col("reason").isNull(), read).alias(name))
    cols += [F.when(F.col("reason").isNull(), J.string_field(name)).alias(name) for name in extra]
    cols += [F.when(F.col("reason").isNull(), J.long_field(name)).alias(name) for name in numbers]
    return J.fence(judged.select(*keep, "reason", *cols))


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per log record: rows equal in (topic, partition, offset) are copies."""
    key = ["topic", "partition", "offset"] if "topic" in log.columns else ["partition", "offset"]
    return log.dropDuplicates(key)


def parse_records(log: DataFrame, kind: str) -> DataFrame:
    """Valid records, one row per distinct (partition, offset), projected.

    Copies are identical rows, so decoding (a narrow step) comes first and
    copies are dropped after projection: the shuffle carries the typed
    fields, not the raw log.
    """
    valid = decode_records(log, kind).where(F.col("reason").isNull())
    projected = valid.select("topic", "partition", "offset", *FIELDS[kind])
    return distinct_records(projected).select("partition", "offset", *FIELDS[kind])


def quarantine_records(log: DataFrame, kind: str) -> DataFrame:
    """Rejected records, one row per distinct (partition, offset), with the reason.

    Copies are dropped after the filter, so only rejected records are shuffled.
    """
    rejected = decode_records(log, kind).where(F.col("reason").isNotNull())
    projected = rejected.select("topic", "partition", "offset", "value", "reason")
    return distinct_records(projected).select("partition", "offset", "value", "reason")


def ensure_no_rejects(quarantined: DataFrame) -> None:
    """Strict mode: fail on the first rejected record."""
    first = quarantined.select("partition", "offset", "reason").limit(1).collect()
    if first:
        row = first[0]
        raise RejectedRecordError(
            f"record partition={row['partition']} offset={row['offset']} rejected: {row['reason']}"
        )


def latest_versions(decoded: DataFrame, kind: str, payload: Sequence[str] | None = None) -> DataFrame:
    """Each id's newest valid record: greatest timestamp, then offset, then partition.

    A single hash-partitioned aggregation on ``id`` with a map-side partial
    step; copies of one record collapse for free, so no separate distinct pass
    is needed.  Columns: id, timestamp, offset, partition and ``payload``, by
    default the kind's fields; a view that names only the columns it needs
    shuffles only those.
    """
    payload = [c for c in FIELDS[kind] if c != "id"] if payload is None else payload
    version = F.struct(
        F.col("timestamp").alias("timestamp"),
        F.col("offset").alias("offset"),
        F.col("partition").alias("partition"),
        *[F.col(c).alias(c) for c in payload],
    )
    return (
        decoded.where(F.col("reason").isNull())
        .groupBy("id")
        .agg(F.max(version).alias("_v"))
        .select("id", "_v.*")
    )


def _decoded_records_sql(table: str, rules: dict[str, str], prefix: str = "") -> str:
    """DuckDB SQL (CTE bodies ``{prefix}raw``, ``{prefix}dec``, ``{prefix}chk``) that decodes one log table."""
    json_types = {
        "string": "('NULL', 'VARCHAR')",
        "string!": "('VARCHAR')",
        "integer": "('NULL', 'BIGINT', 'UBIGINT')",
        "integer!": "('BIGINT', 'UBIGINT')",
    }
    present = " AND ".join(f"json_exists(v, '$.{k}')" for k in rules)
    typed = " AND ".join(f"json_type(v, '$.{k}') IN {json_types[r]}" for k, r in rules.items())
    return f"""
    {prefix}raw AS (SELECT DISTINCT "partition", "offset", "timestamp", "value" FROM {table}),
    {prefix}dec AS (SELECT *, CASE WHEN "value" IS NOT NULL THEN try(decode("value")) END AS v FROM {prefix}raw),
    {prefix}chk AS (
      SELECT "partition", "offset", "timestamp", v,
        CASE
          WHEN v IS NULL THEN 'bad_json'
          WHEN NOT json_valid(v) THEN 'bad_json'
          WHEN json_type(v) <> 'OBJECT' THEN 'bad_json'
          WHEN NOT ({present}) THEN 'missing_field'
          WHEN NOT ({typed}) THEN 'bad_type'
        END AS reason
      FROM {prefix}dec)"""


DECODED_COMMENTS_SQL_CTE = _decoded_records_sql("comment_topic", COMMENT_RULES)
DECODED_POSTS_SQL_CTE = _decoded_records_sql("post_topic", POST_RULES)
DECODED_POSTS_SQL_CTE_P = _decoded_records_sql("post_topic", POST_RULES, prefix="p_")

# Valid comment records, one per (partition, offset).
VALID_COMMENT_RECORDS_SQL = f"""
WITH {DECODED_COMMENTS_SQL_CTE}
SELECT "partition", "offset", v->>'id' AS id, CAST(json_extract(v, '$.created_utc') AS BIGINT) AS created_utc,
       v->>'subreddit' AS subreddit, v->>'author' AS author, v->>'body' AS body
FROM chk WHERE reason IS NULL
"""

# Rejected comment records with their reason.
REJECTED_COMMENT_RECORDS_SQL = f"""
WITH {DECODED_COMMENTS_SQL_CTE}
SELECT "partition", "offset", v AS value, reason FROM chk WHERE reason IS NOT NULL
"""

# Valid post records, one per (partition, offset).
VALID_POST_RECORDS_SQL = f"""
WITH {DECODED_POSTS_SQL_CTE}
SELECT "partition", "offset", v->>'id' AS id, CAST(json_extract(v, '$.created_utc') AS BIGINT) AS created_utc,
       v->>'title' AS title, v->>'url' AS url, v->>'subreddit' AS subreddit
FROM chk WHERE reason IS NULL
"""

# Rejected post records with their reason.
REJECTED_POST_RECORDS_SQL = f"""
WITH {DECODED_POSTS_SQL_CTE}
SELECT "partition", "offset", v AS value, reason FROM chk WHERE reason IS NOT NULL
"""
