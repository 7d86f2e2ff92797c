"""Text analysis tables and inverted indexes over the indexed documents.

The standard analysis (lower case, standard tokens) is what every text field
of the index receives; the English analysis adds possessive removal, stop
words, keyword protection and Porter stemming.  Postings record, per term and
document, the term frequency and the document's token count: what BM25 needs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadsift.functions import porter
from threadsift.functions import text as X


def standard_tokens(docs: DataFrame, text_col: str = "body", id_col: str = "id") -> DataFrame:
    """One row per token: id, position (0-based), token."""
    return docs.select(
        F.col(id_col).alias("id"),
        F.posexplode(X.standard_tokens(F.col(text_col))).alias("position", "token"),
    ).select("id", F.col("position").cast("int").alias("position"), "token")


def english_stem(token: F.Column) -> F.Column:
    """The English analyzer's term for a possessive-free, non-stop token."""
    return F.when(X.is_protected(token), token).otherwise(porter.stem_column(token))


def _bare_tokens(tokens: DataFrame) -> DataFrame:
    bare = tokens.select("id", "position", X.strip_possessive(F.col("token")).alias("token"))
    return bare.where(~X.is_stop_word(F.col("token")) & (F.col("token") != ""))


def english_terms(tokens: DataFrame) -> DataFrame:
    """English analysis of standard tokens: id, position, term.

    Possessives off, stop words out, protected words kept, the rest stemmed.
    Stemming runs in one pass in an Arrow-batched UDF that stems each distinct
    word of a batch once and memoises words across batches; a join with a
    separately built vocabulary would compute the documents twice.
    """
    bare = _bare_tokens(tokens)
    return bare.select("id", "position", english_stem(F.col("token")).alias("term"))


def stem_vocabulary_of(bare: DataFrame) -> DataFrame:
    """Distinct possessive-free, non-stop tokens with their English stems: token, stem."""
    words = bare.select("token").distinct()
    return words.select("token", english_stem(F.col("token")).alias("stem"))


def stem_vocabulary(tokens: DataFrame) -> DataFrame:
    """Every distinct possessive-free, non-stop token and its English stem."""
    return stem_vocabulary_of(_bare_tokens(tokens))


def top_stems(terms: DataFrame, docs: DataFrame, group_cols: Sequence[str] = ("subreddit",), k: int = 10) -> DataFrame:
    """Per group, the k stemmed terms held by most documents."""
    from threadsift.operators.analytics import top_k_per_group

    per_doc = terms.select("id", "term").distinct()
    counts = (
        per_doc.join(docs.select("id", *group_cols), on="id")
        .groupBy(*group_cols, "term")
        .agg(F.count(F.lit(1)).alias("documents"))
    )
    ranked = top_k_per_group(counts, list(group_cols), [F.col("documents").desc(), F.col("term").asc()], k)
    return ranked.select(*group_cols, "rank", "term", "documents")


def _with(value: F.Column, use: Callable[[F.Column], F.Column]) -> F.Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def term_frequencies(tokens: F.Column) -> F.Column:
    """Each distinct token of an array and its number of occurrences, as an array of (term, tf).

    Sorting puts repeats side by side, so a document is counted within its own row.
    """

    def runs(in_order: F.Column) -> F.Column:
        places = F.sequence(F.lit(0), F.size(in_order))
        edges = F.filter(places, lambda i: ~F.get(in_order, i).eqNullSafe(F.get(in_order, i - 1)))
        return _with(edges, lambda at: F.transform(
            F.slice(at, 1, F.size(at) - 1),
            lambda begin, n: F.struct(F.get(in_order, begin).alias("term"), (F.get(at, n + 1) - begin).alias("tf")),
        ))

    return F.when(F.size(tokens) > 0, _with(F.array_sort(tokens), runs))


def postings(docs: DataFrame, text_col: str, id_col: str = "id", extra: Sequence[str] = ()) -> DataFrame:
    """Inverted index of one text field: term, id, tf, doc_len (plus ``extra`` columns).

    ``docs`` has one row per id and ``extra``.  Each is counted by itself, so memory does
    not grow with their number, and only finished postings are shuffled.
    """
    tokens = docs.select(F.col(id_col).alias("id"), *extra, X.standard_tokens(F.col(text_col)).alias("_tokens"))
    return tokens.select(
        "id", *extra, F.size("_tokens").cast("int").alias("doc_len"), F.inline(term_frequencies(F.col("_tokens")))
    ).select("term", "id", F.col("tf").cast("int").alias("tf"), "doc_len", *extra)


def post_postings(posts: DataFrame) -> DataFrame:
    """Inverted index of posts over title, url and id: field, term, id, tf, doc_len."""
    fields = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("field"), F.col(name).alias("value"))
                for name in ("title", "url", "id")
            ]
        )
    ).alias("_f")
    values = posts.select(F.col("id").alias("_doc_id"), fields).select(
        F.col("_doc_id").alias("id"), F.col("_f.field").alias("field"), F.col("_f.value").alias("value")
    ).where(F.col("value").isNotNull())
    return postings(values, "value", extra=["field"]).select("field", "term", "id", "tf", "doc_len")


def field_terms(fields: DataFrame) -> DataFrame:
    """Documents and occurrences per term of each field: target, field, term, documents, occurrences.

    ``fields`` has one row per document and field (target, field, text).  Sorting
    a value's tokens puts repeats side by side, so a document's first occurrence
    of a term is known in its own row and one aggregation gives both counts.
    """
    tokens = fields.select("target", "field", F.array_sort(X.standard_tokens(F.col("text"))).alias("_tokens"))
    marked = F.transform(
        F.col("_tokens"),
        lambda t, i: F.struct(t.alias("term"), (~t.eqNullSafe(F.get(F.col("_tokens"), i - 1))).alias("first")),
    )
    return (
        tokens.select("target", "field", F.inline(marked))
        .groupBy("target", "field", "term")
        .agg(F.count_if("first").alias("documents"), F.count(F.lit(1)).alias("occurrences"))
    )


def write_postings(postings_df: DataFrame, path: str, partitions: int | None = None) -> None:
    """Store postings range-partitioned and sorted by (term, id).

    Each file then covers a term range and Parquet row-group statistics let a
    reader of one term skip everything else.  Ranging on (term, id) rather than
    term alone splits a very common term across files instead of one.  Unless told
    otherwise, there are as many ranges as the session has shuffle partitions, small ones
    merged, so that none outgrows a task's memory.
    """
    ranges = [partitions] if partitions else []
    (
        postings_df.repartitionByRange(*ranges, "term", "id")
        .sortWithinPartitions("term", "id")
        .write.mode("overwrite")
        .parquet(path)
    )


def _tokens_sql(col: str) -> str:
    pattern = X.STANDARD_TOKEN_PATTERN.replace("'", "''")
    return f"regexp_extract_all(lower({col}), '{pattern}')"


def _comments_cte() -> str:
    from threadsift.plans.comments import INDEXED_COMMENTS_SQL_CTE

    return INDEXED_COMMENTS_SQL_CTE


def _posts_cte() -> str:
    from threadsift.plans.posts import INDEXED_POSTS_SQL_CTE

    return INDEXED_POSTS_SQL_CTE


# DuckDB: lower-case standard tokens of each indexed comment body, with positions.
STANDARD_TOKENS_SQL = f"""
WITH {_comments_cte()},
    toks AS (SELECT id, {_tokens_sql('body')} AS t FROM docs)
SELECT id, CAST(g.i - 1 AS INTEGER) AS position, t[g.i] AS token
FROM toks, LATERAL (SELECT unnest(range(1, len(t) + 1)) AS i) g
"""

# DuckDB: the inverted index of comment bodies.
COMMENT_POSTINGS_SQL = f"""
WITH {_comments_cte()},
    toks AS (SELECT id, {_tokens_sql('body')} AS t FROM docs),
    flat AS (SELECT id, len(t) AS doc_len, unnest(t) AS term FROM toks)
SELECT term, id, CAST(count(*) AS INTEGER) AS tf, CAST(doc_len AS INTEGER) AS doc_len FROM flat GROUP BY term, id, doc_len
"""

# DuckDB: the inverted index of posts over title, url and id.
POST_POSTINGS_SQL = f"""
WITH {_posts_cte()},
    vals AS (SELECT id, 'title' AS field, title AS v FROM pdocs WHERE title IS NOT NULL
             UNION ALL SELECT id, 'url', url FROM pdocs WHERE url IS NOT NULL
             UNION ALL SELECT id, 'id', id FROM pdocs),
    toks AS (SELECT id, field, {_tokens_sql('v')} AS t FROM vals),
    flat AS (SELECT id, field, len(t) AS doc_len, unnest(t) AS term FROM toks)
SELECT field, term, id, CAST(count(*) AS INTEGER) AS tf, CAST(doc_len AS INTEGER) AS doc_len
FROM flat GROUP BY field, term, id, doc_len
"""

# DuckDB: documents and occurrences per term of the fields that views count terms on.
FIELD_TERMS_SQL = f"""
WITH {_comments_cte()},{_posts_cte()},
    vals AS (SELECT 'comments' AS target, 'body' AS field, id, body AS v FROM docs
             UNION ALL SELECT 'comments', 'author', id, author FROM docs
             UNION ALL SELECT 'comments', 'subreddit', id, subreddit FROM docs
             UNION ALL SELECT 'posts', 'title', id, title FROM pdocs
             UNION ALL SELECT 'posts', 'subreddit', id, subreddit FROM pdocs),
    flat AS (SELECT target, field, id, unnest({_tokens_sql('v')}) AS term FROM vals WHERE v IS NOT NULL)
SELECT target, field, term, count(DISTINCT id) AS documents, count(*) AS occurrences FROM flat GROUP BY ALL
"""
