"""Full-text search over the comment and post indexes, ranked by BM25.

A request names a target index, a field, free-text query, a match mode (or /
and), how many hits it wants and optional creation-time bounds.  Query and
field values share the standard analysis.  Requests are answered from postings
with document lengths, which are either made on the fly, where the documents
lie, or read from a store built beforehand
(:func:`store_postings`), of which only the folders of the requested terms are
opened.

score = sum over matched terms of
        ln(1 + (N - df + 0.5) / (df + 0.5)) * tf / (tf + k1 * (1 - b + b * dl / avgdl))
with k1 = 1.2 and b = 0.75; N, df and avgdl over all documents with the field.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from threadsift.functions import json_fields as J
from threadsift.functions import text as X
from threadsift.functions import timefuncs as T
from threadsift.operators import textindex as TI
from threadsift.plans import sinks, versions

K1 = 1.2
B = 0.75
DEFAULT_TOP_K = 10

# Fields a request can name, per target index.
SEARCH_FIELDS = {"comments": ("body", "author"), "posts": ("title", "url")}
# Every text field, in the order that decides between equal scores.
ALL_FIELDS = {"comments": ("body", "author", "subreddit", "words"), "posts": ("title", "url", "subreddit", "id")}


def parse_request_dates(requests: DataFrame) -> DataFrame:
    """request_id, date_from, date_to (instants), bad_from, bad_to."""
    out = requests.select("request_id", "date_from", "date_to")
    for side in ("from", "to"):
        raw = F.col(f"date_{side}")
        parsed = T.parse_index_date(raw)
        out = out.withColumn(f"_p_{side}", parsed).withColumn(
            f"bad_{side}", raw.isNotNull() & F.col(f"_p_{side}").isNull()
        )
    return out.select(
        "request_id",
        F.col("_p_from").alias("date_from"),
        F.col("_p_to").alias("date_to"),
        "bad_from",
        "bad_to",
    )


def request_terms(requests: DataFrame) -> DataFrame:
    """Distinct analysed query terms per request, with what the request needs.

    Requests with an unreadable date bound or without a term have no rows.
    """
    bounds = {side: T.parse_index_date(F.col(f"date_{side}")) for side in ("from", "to")}
    base = requests.select(
        "request_id",
        F.lower(F.col("target")).alias("target"),
        F.lower(F.col("field")).alias("field"),
        F.coalesce(F.lower(F.col("match_mode")), F.lit("or")).alias("mode"),
        F.coalesce(F.col("top_k"), F.lit(DEFAULT_TOP_K)).cast("int").alias("top_k"),
        F.array_distinct(X.standard_tokens(F.col("query"))).alias("terms"),
        *[parsed.alias(f"date_{side}") for side, parsed in bounds.items()],
        *[(F.col(f"date_{side}").isNotNull() & parsed.isNull()).alias(f"bad_{side}") for side, parsed in bounds.items()],
    )
    usable = base.where(~F.col("bad_from") & ~F.col("bad_to") & (F.size("terms") > 0))
    return usable.select(
        "request_id", "target", "field", "mode", "top_k", "date_from", "date_to",
        F.size("terms").alias("n_terms"), F.explode("terms").alias("term"),
    )


def _field_values(documents: DataFrame, target: str, fields: Sequence[str]) -> DataFrame:
    """The non-null field values of one index: target, field, id, created_utc, text.

    The index is read once: its fields are exploded into (field, text) rows in one
    projection rather than one scan per field.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in fields])
    return (
        documents.select(F.lit(target).alias("target"), "id", "created_utc", F.explode(pairs).alias("_fv"))
        .select("target", "_fv.field", "id", "created_utc", "_fv.text")
        .where(F.col("text").isNotNull())
    )


def field_documents(
    comments: DataFrame, posts: DataFrame, fields: Mapping[str, Sequence[str]] = SEARCH_FIELDS
) -> DataFrame:
    """Every searchable field value: target, field, id, created_utc, text (non-null)."""
    indexes = {"comments": comments, "posts": posts}
    return reduce(DataFrame.unionByName, [_field_values(indexes[target], target, names) for target, names in fields.items()])


# Standard tokens are never empty, so the empty string can mark a document's own row.
_DOC_MARK = ""

# Spark drops rows before their exchange if a window keeps no more than this many of each group.
EARLY_LIMIT = 1000
# Salt buckets for the first step of a larger top-k.
TOP_K_SALTS = 64


def _needed_terms(wanted: DataFrame) -> DataFrame:
    """The distinct (target, field, term) of the requests, with each field's length rows."""
    terms = wanted.select("target", "field", "term")
    return terms.unionByName(terms.withColumn("term", F.lit(_DOC_MARK))).distinct()


def postings_with_lengths(fields: DataFrame) -> DataFrame:
    """Term frequencies and document lengths of field values, in one pass without a shuffle.

    Each field value is tokenised once and gives a posting for each of its terms and one
    marker row, which tells its length.  ``fields`` has one row per target, field and id.
    Columns: target, field, term, id, created_utc, doc_len, tf (for a marker row: 1), is_doc.
    """
    tokens = fields.select("target", "field", "id", "created_utc", X.standard_tokens(F.col("text")).alias("_tokens"))
    marker = F.array(F.struct(F.lit(_DOC_MARK).alias("term"), F.lit(1).alias("tf")))
    return tokens.select(
        "target", "field", "id", "created_utc", F.size("_tokens").alias("doc_len"),
        F.inline(F.concat(marker, F.coalesce(TI.term_frequencies(F.col("_tokens")), F.array_remove(marker, marker[0])))),
    ).select(
        "target", "field", "term", "id", "created_utc", "doc_len", F.col("tf").cast("bigint").alias("tf"),
        (F.col("term") == _DOC_MARK).alias("is_doc"),
    )


def _document_scores(wanted: DataFrame, counted: Mapping[str, DataFrame], scattered: Collection[str] = ()) -> list[DataFrame]:
    """BM25 score of each matching document per request and field, for each table of ``counted``.

    These are tables of postings with lengths, each document in one of them.  They
    are gone through twice: for the frequency of each requested term, and for the scores.
    What the requests ask for is broadcast, so postings stay where they are.  Only tables
    named in ``scattered``, where Spark does not know a document's postings to be together,
    are exchanged, once for all requests.
    Columns: request_id, top_k, target, field, id, score.  A document's term
    weights are added in ascending order, so equal documents score equally.
    """
    keys = ["target", "field", "term"]
    needed = F.broadcast(_needed_terms(wanted))
    # The fence keeps the filters below above the aggregation, which both uses then share.
    facts = J.fence(reduce(DataFrame.unionByName, [
        part.join(needed, on=keys, how="left_semi").groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("df"), F.sum("doc_len").alias("length"))
        for part in counted.values()
    ]))
    stats = facts.where(F.col("term") == _DOC_MARK).select(
        "target", "field", F.col("df").alias("n_docs"), (F.col("length") / F.col("df")).alias("avgdl")
    )
    asked = F.broadcast(wanted.join(facts.select(*keys, "df"), on=keys).join(stats, on=["target", "field"]))
    weight = (
        F.log(F.lit(1.0) + (F.col("n_docs") - F.col("df") + F.lit(0.5)) / (F.col("df") + F.lit(0.5)))
        * F.col("tf")
        / (F.col("tf") + F.lit(K1) * (F.lit(1.0 - B) + F.lit(B) * F.col("doc_len") / F.col("avgdl")))
    )
    in_time = (F.col("date_from").isNull() | (F.col("created_utc") >= F.col("date_from"))) & (
        F.col("date_to").isNull() | (F.col("created_utc") <= F.col("date_to"))
    )
    scores = []
    for name, part in counted.items():
        matches = part.where(~F.col("is_doc"))
        if name in scattered:
            matches = matches.join(needed, on=keys, how="left_semi").repartition("id")
        per_doc = (
            matches.join(asked, on=keys).where(in_time).withColumn("w", weight)
            .groupBy("request_id", "top_k", "target", "field", "id", "mode", "n_terms")
            .agg(F.array_sort(F.collect_list("w")).alias("_weights"))
        )
        scores.append(per_doc.where((F.col("mode") != "and") | (F.size("_weights") == F.col("n_terms"))).select(
            "request_id", "top_k", "target", "field", "id",
            F.aggregate("_weights", F.lit(0.0), lambda total, w: total + w).alias("score"),
        ))
    return scores


def _top_k(wanted: DataFrame, candidates: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The top_k rows per request under ``order``, with their rank from 1.

    Each task keeps as many rows of a request as any request wants, and only those are
    exchanged.  If that is too many for Spark to do so, there is a step before:
    the top_k within each (request, salt) bucket.  So one request matching a large share
    of the documents is never sorted whole in one task.
    """
    most = wanted.agg(F.max("top_k")).first()[0] or 0
    if most > EARLY_LIMIT:
        first = Window.partitionBy("request_id", F.pmod(F.xxhash64("id"), F.lit(TOP_K_SALTS))).orderBy(*order)
        candidates = candidates.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= F.col("top_k"))
    final = Window.partitionBy("request_id").orderBy(*order)
    ranked = candidates.withColumn("rank", F.row_number().over(final))
    return ranked.where((F.col("rank") <= most) & (F.col("rank") <= F.col("top_k")))


def _best_hits(wanted: DataFrame, counted: Mapping[str, DataFrame], scattered: Collection[str] = ()) -> DataFrame:
    order = [F.col("score").desc(), F.col("id").asc()]
    scores = reduce(DataFrame.unionByName, _document_scores(wanted, counted, scattered))
    return _top_k(wanted, scores, order).select("request_id", "rank", "id", "score")


def _counted(comments: DataFrame, posts: DataFrame, fields: Mapping[str, Sequence[str]]) -> dict[str, DataFrame]:
    """The postings of each index on its own, where a document's rows stay together."""
    indexes = {"comments": comments, "posts": posts}
    return {target: postings_with_lengths(_field_values(indexes[target], target, names)) for target, names in fields.items()}


def search(requests: DataFrame, comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Top-k BM25 hits per request: request_id, rank, id, score."""
    wanted = request_terms(requests)
    return _best_hits(wanted, _counted(comments, posts, SEARCH_FIELDS))


def search_all_fields(requests: DataFrame, comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Top-k hits per request over every text field of both indexes, in one list.

    Each field is matched and scored alone; a document counts with its best
    field.  ``comments`` needs the ``words`` column; where Spark knows the documents
    to be partitioned by id, their postings are not exchanged.  Columns: request_id,
    rank, target, id, field, score.
    """
    places = F.array(*[
        F.struct(F.lit(target).alias("target"), F.lit(field).alias("field"))
        for target, names in ALL_FIELDS.items() for field in names
    ])
    wanted = request_terms(requests.drop("target", "field").select("*", F.inline(places)))
    counted = _counted(comments, posts, ALL_FIELDS)
    # One order of names that agrees with both indexes' field orders.
    names = F.array(*[F.lit(name) for name in ("body", "author", "title", "url", "subreddit", "words", "id")])
    # A document's fields are compared where it lies, before the indexes meet.
    best = reduce(DataFrame.unionByName, [
        scores.groupBy("request_id", "top_k", "target", "id")
        .agg(F.max(F.struct("score", (-F.array_position(names, F.col("field"))).alias("_place"), "field")).alias("_best"))
        .select("request_id", "top_k", "target", "id", "_best.score", "_best.field")
        for scores in _document_scores(wanted, counted)
    ])
    order = [F.col("score").desc(), F.col("target").asc(), F.col("id").asc()]
    return _top_k(wanted, best, order).select("request_id", "rank", "target", "id", "field", "score")


# ---------------------------------------------------------------- stored postings

POSTINGS_SCHEMA = StructType(
    [
        StructField("target", StringType()),
        StructField("field", StringType()),
        StructField("term", StringType()),
        StructField("id", StringType()),
        StructField("created_utc", TimestampType()),
        StructField("doc_len", IntegerType()),
        StructField("tf", LongType()),
        StructField("is_doc", BooleanType()),
        StructField("term_bucket", IntegerType()),
    ]
)


def _term_bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("term"), F.lit(buckets)).cast("int")


def store_postings(spark: SparkSession, comments: DataFrame, posts: DataFrame, root: str, buckets: int = 64) -> None:
    """Store the postings and document lengths of every field a request can name.

    Terms are dealt over ``buckets`` folders and sorted within them; choose so
    many that one folder is quick to read.  A new complete version replaces
    the store, so searches go on while it is rebuilt.
    """
    table = postings_with_lengths(field_documents(comments, posts)).withColumn("term_bucket", _term_bucket(buckets))
    laid_out = sinks.clustered(table, ["term_bucket"], ["target", "field", "term", "id"])
    versions.write(spark, f"{root}/buckets={buckets}", laid_out, partition_by=["term_bucket"])


def search_stored(spark: SparkSession, requests: DataFrame, root: str, buckets: int = 64) -> DataFrame | None:
    """Answer requests from the store alone, as :func:`search` would; None if there is no store.

    The requested terms prune the store's folders while the query runs.
    """
    store = versions.read(spark, f"{root}/buckets={buckets}", POSTINGS_SCHEMA)
    if store is None:
        return None
    wanted = request_terms(requests)
    needed = _needed_terms(wanted).withColumn("term_bucket", _term_bucket(buckets))
    found = store.join(needed, on=["term_bucket", "target", "field", "term"], how="left_semi").drop("term_bucket")
    return _best_hits(wanted, {"store": found}, scattered=["store"])  # it is laid out by term


def _date_sql(col: str) -> str:
    return (
        f"coalesce(timezone('UTC', try_strptime(regexp_replace({col}, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')), "
        f"try_strptime({col}, '%Y-%m-%d %H:%M:%S'))"
    )


# DuckDB: request date bounds as UTC timestamps, with unreadable ones flagged.
REQUEST_DATES_SQL = f"""
WITH d AS (SELECT request_id, date_from, date_to, {_date_sql('date_from')} AS f, {_date_sql('date_to')} AS t
           FROM search_requests)
SELECT request_id, f AS date_from, t AS date_to,
       date_from IS NOT NULL AND f IS NULL AS bad_from, date_to IS NOT NULL AND t IS NULL AS bad_to
FROM d
"""


def _search_sql() -> str:
    from threadsift.plans.comments import INDEXED_COMMENTS_SQL_CTE
    from threadsift.plans.posts import INDEXED_POSTS_SQL_CTE

    pat = X.STANDARD_TOKEN_PATTERN.replace("'", "''")
    return f"""
WITH {INDEXED_COMMENTS_SQL_CTE},{INDEXED_POSTS_SQL_CTE},
    req AS (
      SELECT request_id, lower(target) AS target, lower(field) AS field, coalesce(lower(match_mode), 'or') AS mode,
             coalesce(top_k, {DEFAULT_TOP_K}) AS top_k, list_distinct(regexp_extract_all(lower(query), '{pat}')) AS terms,
             date_from, date_to, {_date_sql('date_from')} AS f, {_date_sql('date_to')} AS t
      FROM search_requests),
    rq AS (SELECT request_id, target, field, mode, top_k, f, t, len(terms) AS n_terms, unnest(terms) AS term FROM req
           WHERE NOT (date_from IS NOT NULL AND f IS NULL) AND NOT (date_to IS NOT NULL AND t IS NULL) AND len(terms) > 0),
    fielddocs AS (
      SELECT 'comments' AS target, 'body' AS field, id, created_epoch, body AS v FROM docs WHERE body IS NOT NULL
      UNION ALL SELECT 'comments', 'author', id, created_epoch, author FROM docs WHERE author IS NOT NULL
      UNION ALL SELECT 'posts', 'title', id, created_epoch, title FROM pdocs WHERE title IS NOT NULL
      UNION ALL SELECT 'posts', 'url', id, created_epoch, url FROM pdocs WHERE url IS NOT NULL),
    toks AS (SELECT target, field, id, make_timestamp(created_epoch * 1000000) AS created,
                    regexp_extract_all(lower(v), '{pat}') AS tk FROM fielddocs),
    stats AS (SELECT target, field, count(*) AS n, avg(len(tk)) AS avgdl FROM toks GROUP BY ALL),
    flat AS (SELECT target, field, id, created, len(tk) AS dl, unnest(tk) AS term FROM toks),
    tf AS (SELECT target, field, id, created, dl, term, count(*) AS tf FROM flat GROUP BY ALL),
    df AS (SELECT target, field, term, count(*) AS df FROM tf GROUP BY ALL),
    m AS (
      SELECT rq.request_id, rq.mode, rq.n_terms, rq.top_k, tf.id,
             ln(1 + (s.n - df.df + 0.5) / (df.df + 0.5)) * tf.tf / (tf.tf + {K1} * ({1 - B} + {B} * tf.dl / s.avgdl)) AS w
      FROM rq JOIN tf USING (target, field, term) JOIN df USING (target, field, term) JOIN stats s USING (target, field)
      WHERE (rq.f IS NULL OR tf.created >= rq.f) AND (rq.t IS NULL OR tf.created <= rq.t)),
    agg AS (SELECT request_id, id, mode, n_terms, top_k, sum(w) AS score, count(*) AS matched FROM m GROUP BY ALL),
    ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, id) AS rank
               FROM agg WHERE mode <> 'and' OR matched = n_terms)
SELECT request_id, CAST(rank AS INTEGER) AS rank, id, score FROM ranked WHERE rank <= top_k
"""


# DuckDB: top BM25 hits per search request.
SEARCH_HITS_SQL = _search_sql()
