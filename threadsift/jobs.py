"""Named jobs: each takes a session and the folder of landed tables.

These are the entry points a scheduler or a notebook calls.  Each reads the
tables it needs from ``base_dir`` (one Parquet dataset per table), runs its
plan and returns a DataFrame; jobs that must leave something behind (an
index, a model, a topic folder, stored offsets) write it under the session's
shared work folder and return what they wrote, read back.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadsift import __version__, workspace
from threadsift.functions import entities as E
from threadsift.operators import analytics as A
from threadsift.operators import approx as AP
from threadsift.operators import communities as CO
from threadsift.operators import feed as FD
from threadsift.operators import logs as L
from threadsift.operators import model as M
from threadsift.operators import records as R
from threadsift.operators import replies as RT
from threadsift.operators import search as SE
from threadsift.operators import textindex as TI
from threadsift.plans import comments as PC
from threadsift.plans import delivery as PD
from threadsift.plans import ingest as PI
from threadsift.plans import posts as PP
from threadsift.plans import publish as PB
from threadsift.plans import sinks
from threadsift.plans import training_files as PT
from threadsift.plans import versions
from threadsift.sources import tables as S


def _key(base_dir: str) -> str:
    return M.model_fingerprint(os.path.abspath(base_dir) if "://" not in base_dir else base_dir, __version__)


def job_path(spark: SparkSession, base_dir: str, *parts: str) -> str:
    """Where a job over ``base_dir`` keeps its output, under the session's work folder."""
    return workspace.job_dir(spark, "jobs", _key(base_dir), *parts)


# ---------------------------------------------------------------- records


def parse_comment_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid comment log records, projected and typed, one per (partition, offset)."""
    return R.parse_records(S.comment_topic(spark, base_dir), R.COMMENT)


def parse_post_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid post log records, projected and typed, one per (partition, offset)."""
    return R.parse_records(S.post_topic(spark, base_dir), R.POST)


def _quarantined(spark: SparkSession, base_dir: str, log: DataFrame, kind: str) -> DataFrame:
    """Write a log's rejected records as the newest version of its quarantine table, and return them."""
    rejected = R.quarantine_records(log, kind)
    root = job_path(spark, base_dir, "rejected-records", kind)
    versions.write(spark, root, rejected)
    return versions.read(spark, root, rejected.schema)


def quarantine_comment_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comment log records that cannot be indexed, with the reason; also written to the quarantine table."""
    return _quarantined(spark, base_dir, S.comment_topic(spark, base_dir), R.COMMENT)


def quarantine_post_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post log records that cannot be indexed, with the reason; also written to the quarantine table."""
    return _quarantined(spark, base_dir, S.post_topic(spark, base_dir), R.POST)


# ---------------------------------------------------------------- model


def training_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training texts paired with scores by record number, incomplete pairs dropped."""
    return M.training_pairs(S.training_texts(spark, base_dir), S.training_scores(spark, base_dir))


def term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classifier term counts per training text."""
    return M.term_counts(training_pairs(spark, base_dir))


def idf_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smoothed IDF of each training term."""
    return M.idf_weights(training_pairs(spark, base_dir))


def tfidf_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit-length TF-IDF weights of each training text."""
    return M.tfidf_weights(training_pairs(spark, base_dir))


def _follows(spark: SparkSession, base_dir: str, name: str, *tables: str) -> str:
    """Where a stored result of whole tables lies; tables that have changed lead to a new place."""
    mark = workspace.content_mark(spark, *(S.table_path(base_dir, t) for t in tables))
    return job_path(spark, base_dir, name, mark)


def comment_model(spark: SparkSession, base_dir: str) -> M.CommentModel:
    """The saved comment classifier for these training files, fitted once if absent."""
    path = _follows(spark, base_dir, "comment-model", S.TRAINING_TEXTS, S.TRAINING_SCORES)
    return M.load_or_fit(spark, path, lambda: training_pairs(spark, base_dir))


def entity_lexicon(spark: SparkSession, base_dir: str) -> E.Lexicon:
    """Names and ordinary words of the comments, learned once; guides entity tagging."""
    path = _follows(spark, base_dir, "entity-lexicon", S.COMMENT_TOPIC)
    return PC.load_or_build_lexicon(spark, path, S.comment_topic(spark, base_dir))


def train_comment_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit (or load) and save the classifier; return its weights per (label, term)."""
    return comment_model(spark, base_dir).weights(spark)


def make_training_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write new training files from the log's comments and their vote scores; return the pairs as read back."""
    folder = PT.write_training_files(spark, S.comment_topic(spark, base_dir), job_path(spark, base_dir, "training-files"))
    return PT.read_training_files(spark, folder)


def model_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out accuracy of the classifier for three regularisation settings; the saved model stays as it is."""
    return M.holdout_accuracy(training_pairs(spark, base_dir))


# ---------------------------------------------------------------- indexes


def comment_documents(
    spark: SparkSession, base_dir: str, fields: Sequence[str] = ("subreddit", "author", "body")
) -> DataFrame:
    """The comment index's rows before enrichment (no model needed), with the text columns in ``fields``."""
    return PC.comment_documents(S.comment_topic(spark, base_dir), fields=fields)


def post_documents_frame(
    spark: SparkSession, base_dir: str, fields: Sequence[str] = ("title", "url", "subreddit")
) -> DataFrame:
    """The post index's rows, with the text columns in ``fields``."""
    return PP.post_documents(S.post_topic(spark, base_dir), fields=fields)


def index_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the comment index (and quarantine) under the work folder; return it."""
    index_path = job_path(spark, base_dir, "index", "comments")
    quarantine_path = job_path(spark, base_dir, "quarantine")
    PC.build_comment_index(
        spark, S.comment_topic(spark, base_dir), comment_model(spark, base_dir), index_path, quarantine_path,
        lexicon=entity_lexicon(spark, base_dir),
    )
    return PC.read_comment_index(spark, index_path)


def index_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the post index (and quarantine) under the work folder; return it."""
    index_path = job_path(spark, base_dir, "index", "posts")
    quarantine_path = job_path(spark, base_dir, "quarantine")
    PP.build_post_index(spark, S.post_topic(spark, base_dir), index_path, quarantine_path)
    return PP.read_post_index(spark, index_path)


def stored_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored comment index; built first if it is absent or what it was built from has changed."""
    built = _follows(spark, base_dir, "comments-indexed", S.COMMENT_TOPIC, S.TRAINING_TEXTS, S.TRAINING_SCORES)
    if not sinks.path_exists(spark, built):
        index_comments(spark, base_dir)
        sinks.mark_done(spark, built)
    return PC.read_comment_index(spark, job_path(spark, base_dir, "index", "comments"))


def stored_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored post index; built first if it is absent or its log has changed."""
    built = _follows(spark, base_dir, "posts-indexed", S.POST_TOPIC)
    if not sinks.path_exists(spark, built):
        index_posts(spark, base_dir)
        sinks.mark_done(spark, built)
    return PP.read_post_index(spark, job_path(spark, base_dir, "index", "posts"))


def post_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each indexed post as its JSON document."""
    return PP.json_documents(post_documents_frame(spark, base_dir))


def comment_documents_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each indexed comment as its JSON document (times as UTC text, nulls kept)."""
    docs = comment_documents(spark, base_dir)
    enriched = PC.enrich_comments(docs, comment_model(spark, base_dir), lexicon=entity_lexicon(spark, base_dir))
    return PC.json_documents(enriched)


def score_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted class and its probability for each indexed comment."""
    docs = comment_documents(spark, base_dir, ["body"]).select("id", "body")
    return comment_model(spark, base_dir).score(docs).select("id", "prediction", "probability")


def extract_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entity spans of each indexed comment body and their rendering."""
    docs = comment_documents(spark, base_dir, ["body"]).select("id", "body")
    return PC.add_entities(docs, lexicon=entity_lexicon(spark, base_dir)).select("id", "entities", "words")


def entity_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision and recall of the entity tagger against labelled comment bodies."""
    labels = S.entity_labels(spark, base_dir)
    labelled = comment_documents(spark, base_dir, ["body"]).join(
        labels.select(F.col("comment_id").alias("id")), on="id", how="left_semi"
    )
    return E.tagging_quality(labels, PC.add_entities(labelled, lexicon=entity_lexicon(spark, base_dir)))


def _scored(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = comment_documents(spark, base_dir, ["subreddit", "body"]).select("id", "subreddit", "created_epoch", "body")
    return comment_model(spark, base_dir).score(docs)


def prediction_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted-class metrics per community."""
    return A.prediction_stats(_scored(spark, base_dir))


def daily_prediction_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted-class metrics per community and UTC day."""
    model = comment_model(spark, base_dir)
    docs = comment_documents(spark, base_dir, ["subreddit", "body"]).select("id", "subreddit", "created_epoch", "body")
    return A.daily_prediction_stats(model.score(docs), float(max(model.labels)))


def top_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most mentioned entities per community."""
    docs = comment_documents(spark, base_dir, ["subreddit", "body"]).select("id", "subreddit", "body")
    return A.top_entities(PC.add_entities(docs, lexicon=entity_lexicon(spark, base_dir)))


def top_entity_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most widespread terms of the index's words field, analysed as the index analyses it.

    The field holds each comment's rendered entity list; like every text field
    it is cut into standard tokens, so a term cloud over it counts "new" and
    "york" for New York.
    """
    docs = comment_documents(spark, base_dir, ["body"]).select("id", "body")
    tagged = PC.add_entities(docs, lexicon=entity_lexicon(spark, base_dir))
    return A.top_terms(tagged, "words", [], k=10)


# ---------------------------------------------------------------- analytics


def top_terms_per_community(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each community's five most widespread content terms in comment bodies."""
    docs = comment_documents(spark, base_dir, ["subreddit", "body"])
    return A.top_terms(docs, "body", ["subreddit"], k=5)


def top_terms_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most widespread content terms across all comment bodies."""
    return A.top_terms(comment_documents(spark, base_dir, ["body"]), "body", [], k=10)


def top_title_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each community's ten most widespread content terms in post titles."""
    posts = post_documents_frame(spark, base_dir, ["title", "subreddit"]).where(F.col("title").isNotNull())
    return A.top_terms(posts, "title", ["subreddit"], k=10)


def top_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most active comment authors per community."""
    docs = comment_documents(spark, base_dir, ["subreddit", "author"]).where(F.col("author").isNotNull())
    return A.top_values(docs, "author", ["subreddit"], k=10, count_col="comments")


def _items(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = ["id", "created_epoch", "created_utc", "subreddit"]
    return A.kinded(comment_documents(spark, base_dir, ["subreddit"]), post_documents_frame(spark, base_dir, ["subreddit"]), cols)


def top_communities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten busiest communities per kind (comments, posts)."""
    items = _items(spark, base_dir).where(F.col("subreddit").isNotNull())
    return A.top_values(items, "subreddit", ["kind"], k=10, count_col="items")


def hourly_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indexed comments and posts per UTC hour of creation."""
    return A.hourly_activity(_items(spark, base_dir))


def daily_local_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indexed comments and posts per community per Europe/Rome calendar day."""
    return A.daily_local_activity(_items(spark, base_dir))


def local_hour_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indexed comments per community by Europe/Rome hour of day."""
    return A.local_hour_profile(comment_documents(spark, base_dir, ["subreddit"]))


def trending_terms_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day, the comment terms that rose most against the day before."""
    return A.trending_terms(comment_documents(spark, base_dir, ["body"]), "body")


def trending_title_terms_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day, the post-title terms that rose most against the day before."""
    posts = post_documents_frame(spark, base_dir, ["title"]).where(F.col("title").isNotNull())
    return A.trending_terms(posts, "title")


def trending_communities_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day, the communities whose comment count rose most."""
    return A.trending_communities(comment_documents(spark, base_dir, ["subreddit"]))


def community_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary row per community."""
    return A.community_overview(comment_documents(spark, base_dir, ["subreddit", "author"]), post_documents_frame(spark, base_dir, ["subreddit"]))


def comments_in_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indexed comments created in the week from 2026-06-01 (UTC)."""
    docs = comment_documents(spark, base_dir)
    return A.in_time_range(docs, "2026-06-01 00:00:00", "2026-06-08 00:00:00").select(
        "id", "created_utc", "subreddit", "author", "body"
    )


def sequence_within_community(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each indexed comment's 1-based place in its community's creation order."""
    docs = comment_documents(spark, base_dir, ["subreddit"]).where(
        F.col("subreddit").isNotNull() & F.col("created_epoch").isNotNull()
    )
    return A.sequence_within_group(docs, "subreddit", "created_epoch", "id").select(
        "id", "subreddit", "created_utc", "seq"
    )


def preview_newest_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty newest indexed comments."""
    return A.newest(comment_documents(spark, base_dir), 20).select(
        "rank", "id", "created_utc", "subreddit", "author", "body"
    )


def weekly_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each community's week, from the stored indexes: activity, its change, authors, topics, importance."""
    return CO.weekly_digest(stored_comments(spark, base_dir), stored_posts(spark, base_dir))


def thread_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary row per thread: comments, authors, first and last comment."""
    comments = comment_documents(spark, base_dir, ["link_id", "parent_id", "author"])
    return CO.thread_activity(comments, post_documents_frame(spark, base_dir, ["title", "subreddit"]))


def reply_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every comment's place in its tree of replies: parent, root, depth, and the comments below it."""
    return RT.reply_trees(comment_documents(spark, base_dir, ["parent_id"]))


def related_communities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten communities that share most comment authors with each community."""
    return CO.related_communities(comment_documents(spark, base_dir, ["subreddit", "author"]))


# ---------------------------------------------------------------- feed and ingest


def parse_feed_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed poller lines as typed rows, with the reason a line cannot be read."""
    return FD.parse_feed_items(S.feed_items(spark, base_dir)).select(
        "poll_id", "position", "kind", "polled_at", "id", "subreddit", "author", "created_utc", "score", "text",
        "reason",
    )


def _valid_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return FD.valid_items(FD.parse_feed_items(S.feed_items(spark, base_dir)))


def select_subscribed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed items whose community their kind's subscription list admits."""
    return FD.select_subscribed(_valid_feed(spark, base_dir), S.subscriptions(spark, base_dir)).select(
        "poll_id", "position", "kind", "id", "subreddit"
    )


def resume_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed items not yet consumed according to the stored offsets."""
    return FD.resume_filter(_valid_feed(spark, base_dir), S.connector_offsets(spark, base_dir)).select(
        "poll_id", "position", "kind", "id", "created_utc"
    )


def dedup_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per feed item, the copy seen first, with its number of copies."""
    return FD.dedup_feed(_valid_feed(spark, base_dir))


def missing_communities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscribed communities that never appear in the feed."""
    return FD.missing_communities(S.subscriptions(spark, base_dir), _valid_feed(spark, base_dir))


def newest_per_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest 100 items of each listing and kind."""
    return FD.newest_per_listing(_valid_feed(spark, base_dir))


def feed_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consecutive full polls of a listing that did not overlap."""
    return FD.feed_gaps(FD.parse_feed_items(S.feed_items(spark, base_dir)))


def ingest_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the ingest job into the work folder; return the topic records it holds."""
    state = job_path(spark, base_dir, "ingest")
    out = PI.run_ingest(
        spark,
        S.feed_items(spark, base_dir),
        S.subscriptions(spark, base_dir),
        S.connector_offsets(spark, base_dir),
        state,
    )
    return out.select("topic", "kind", "id", "subreddit", "created_utc", "key", "value")


def publish_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append newly polled items to both logs; return what was appended, with its partition and offset."""
    logs = {R.TOPIC_NAMES[R.COMMENT]: S.comment_topic(spark, base_dir), R.TOPIC_NAMES[R.POST]: S.post_topic(spark, base_dir)}
    appended = PI.run_ingest(
        spark, S.feed_items(spark, base_dir), S.subscriptions(spark, base_dir), S.connector_offsets(spark, base_dir),
        job_path(spark, base_dir, "publish"), logs=logs,
    )
    return appended.select(*PB.RECORD_FIELDS, "partition", "offset")


def feed_to_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take landed polls to searchable documents: ingest, publish to the logs, index both kinds.

    Logs, indexes, quarantine and offsets are this job's own; a rerun completes
    what an interrupted run left and adds nothing twice.
    """
    state = job_path(spark, base_dir, "feed-to-index")
    published = PI.run_ingest(
        spark, S.feed_items(spark, base_dir), S.subscriptions(spark, base_dir), S.connector_offsets(spark, base_dir), state
    )
    quarantine = f"{state}/rejected-records"
    comment_log = PB.as_log(published.where(F.col("kind") == R.COMMENT))
    lexicon = PC.load_or_build_lexicon(spark, f"{state}/entity-lexicon", comment_log)
    PC.build_comment_index(
        spark, comment_log, comment_model(spark, base_dir), f"{state}/index/comments", quarantine, lexicon=lexicon
    )
    PP.build_post_index(spark, PB.as_log(published.where(F.col("kind") == R.POST)), f"{state}/index/posts", quarantine)
    comments = PC.read_comment_index(spark, f"{state}/index/comments").withColumn("kind", F.lit(R.COMMENT))
    posts = PP.read_post_index(spark, f"{state}/index/posts").withColumn("kind", F.lit(R.POST))
    return comments.unionByName(posts, allowMissingColumns=True).select(
        "kind", "id", "created_utc", "local_time", "subreddit", "author", "body", "title", "url", "prediction", "words"
    )


def export_documents(
    spark: SparkSession, base_dir: str, place: str | None = None, file_format: str = "json", **options: str
) -> DataFrame:
    """Deliver both stored indexes as documents, JSON lines unless told otherwise; return what was delivered."""
    place = place or job_path(spark, base_dir, "delivered", file_format)
    PD.deliver(spark, stored_comments(spark, base_dir), "comments", place, file_format, **options)
    PD.deliver(spark, stored_posts(spark, base_dir), "posts", place, file_format, **options)
    comments, posts = (
        PD.delivered(spark, target, place, file_format, **options).withColumn("target", F.lit(target))
        for target in ("comments", "posts")
    )
    return comments.unionByName(posts, allowMissingColumns=True).select(
        "target", "id", "created_utc", "subreddit", "author", "body", "title", "url", "prediction", "words"
    )


# ---------------------------------------------------------------- logs


def compact_comment_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """What log compaction keeps of the comments topic."""
    return L.compact_topic(S.comment_topic(spark, base_dir))


def topic_offset_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offsets, times, tombstones and invalid records per log partition."""
    return L.offset_ranges(S.comment_topic(spark, base_dir), R.COMMENT).unionByName(
        L.offset_ranges(S.post_topic(spark, base_dir), R.POST)
    )


def duplicate_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items published more than once, with copies and versions."""
    return L.duplicate_ids(S.comment_topic(spark, base_dir), S.post_topic(spark, base_dir))


def ingest_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Creation-to-log lag per kind and UTC day."""
    return L.ingest_lag(S.comment_topic(spark, base_dir), S.post_topic(spark, base_dir))


def merge_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comments and posts as one feed of valid records."""
    return L.merge_feeds(S.comment_topic(spark, base_dir), S.post_topic(spark, base_dir))


def source_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resume offsets per kind and community from both logs and the stored offsets, which they replace."""
    offsets = L.source_offsets(
        S.comment_topic(spark, base_dir), S.post_topic(spark, base_dir), S.connector_offsets(spark, base_dir)
    )
    root = job_path(spark, base_dir, "source-offsets")
    versions.write(spark, root, offsets)
    return versions.read(spark, root, offsets.schema)


# ---------------------------------------------------------------- text and search


def standard_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-case standard tokens of each indexed comment body."""
    return TI.standard_tokens(comment_documents(spark, base_dir, ["body"]))


def english_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """English-analysed terms of each indexed comment body."""
    return TI.english_terms(TI.standard_tokens(comment_documents(spark, base_dir, ["body"])))


def stem_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct analysed word of the comment index and its stem."""
    return TI.stem_vocabulary(TI.standard_tokens(comment_documents(spark, base_dir, ["body"])))


def top_stems_per_community(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each community's ten most widespread stemmed terms."""
    docs = comment_documents(spark, base_dir, ["subreddit", "body"]).select("id", "subreddit", "body")
    return TI.top_stems(TI.english_terms(TI.standard_tokens(docs)), docs)


def comment_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inverted index of comment bodies, stored sorted by term; returned read back."""
    path = job_path(spark, base_dir, "postings", "comments")
    TI.write_postings(TI.postings(comment_documents(spark, base_dir, ["body"]), "body"), path)
    return spark.read.parquet(path).select("term", "id", "tf", "doc_len")


def post_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inverted index of posts over title, url and id."""
    return TI.post_postings(post_documents_frame(spark, base_dir))


def parse_request_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date bounds of search requests, read in the index's date formats."""
    return SE.parse_request_dates(S.search_requests(spark, base_dir))


def search_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top BM25 hits for each search request."""
    return SE.search(
        S.search_requests(spark, base_dir), comment_documents(spark, base_dir, ["body", "author"]), post_documents_frame(spark, base_dir, ["title", "url"])
    )


def search_stored_postings(spark: SparkSession, base_dir: str, rebuild: bool = False) -> DataFrame:
    """Answer the search requests from stored postings, which are built if absent or if ``rebuild`` is set."""
    store = job_path(spark, base_dir, "search-postings")
    requests = S.search_requests(spark, base_dir)
    hits = None if rebuild else SE.search_stored(spark, requests, store)
    if hits is None:
        comments = comment_documents(spark, base_dir, ["body", "author"])
        SE.store_postings(spark, comments, post_documents_frame(spark, base_dir, ["title", "url"]), store)
        hits = SE.search_stored(spark, requests, store)
    return hits


def search_all_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top hits for each request over every text field of both indexes, in one ranked list."""
    comments = comment_documents(spark, base_dir)
    # Tagged once and joined by id, entities leave Spark aware that comments lie by id.
    words = PC.add_entities(comments.select("id", "body"), lexicon=entity_lexicon(spark, base_dir)).select("id", "words")
    return SE.search_all_fields(
        S.search_requests(spark, base_dir), comments.join(words.repartition("id"), on="id"), post_documents_frame(spark, base_dir)
    )


def text_field_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents and occurrences of every term in the fields that views count terms on."""
    fields = {"comments": ("body", "author", "subreddit"), "posts": ("title", "subreddit")}
    posts = post_documents_frame(spark, base_dir, ["title", "subreddit"])
    return TI.field_terms(SE.field_documents(comment_documents(spark, base_dir), posts, fields))


# ---------------------------------------------------------------- approximate views


def approx_unique_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct comment authors per community per UTC day."""
    return AP.unique_authors(comment_documents(spark, base_dir, ["subreddit", "author"]))


def approx_body_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of comment body length per community."""
    return AP.body_length_quantiles(comment_documents(spark, base_dir, ["subreddit", "body"]))


def approx_top_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heavy content terms of all comment bodies with exact counts, in bounded memory."""
    return AP.heavy_terms(comment_documents(spark, base_dir, ["body"]))
