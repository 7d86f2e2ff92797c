"""threadsift: Spark jobs for a forum feed of communities, posts and comments.

The library turns landed poller output into keyed log records, validates and
enriches the comment and post logs into day-partitioned indexes (UTC and local
times, a TF-IDF + logistic-regression class, named entities), and answers the
analytical questions those indexes exist for: top terms, activity over time,
trends, per-community statistics, inverted indexes and BM25 search.

Every operator is a ``DataFrame -> DataFrame`` function built on Spark SQL,
MLlib and Structured Streaming, so the same code serves batch and stream jobs.
"""

__version__ = "0.2.1"
