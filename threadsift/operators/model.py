"""The comment classifier: training pairs, TF-IDF features and a logistic regression.

Training data comes as two files read by record number: texts and scores.
Record i of one pairs with record i of the other *before* incomplete pairs are
dropped, so a dropped text never shifts later labels.

Features: lower-cased runs of two or more word characters are counted over a
vocabulary of every training term; each count is weighted by the smoothed
inverse document frequency ``ln((1 + n) / (1 + df)) + 1`` and each row is
scaled to unit Euclidean length.  The classifier minimises
``0.5 * |W|^2 + C * sum(-ln p(score | text))`` with unpenalised intercepts:
softmax over all classes above two classes, one logistic weight vector below.

The long-form operators (term counts, IDF, TF-IDF, weights) are plain Spark
SQL; features and scoring use MLlib, whose model is saved as one pipeline
(tokenizer, vocabulary, IDF scaling, normalizer, regression, label decoding),
so a scoring job loads it once and never refits.
"""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    CountVectorizer,
    ElementwiseProduct,
    IDF,
    IndexToString,
    Normalizer,
    RegexTokenizer,
    StringIndexerModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from threadsift.functions.text import MODEL_TERM_PATTERN, model_terms
from threadsift.operators import softmax
from threadsift.plans import sinks

# Text a CSV reader takes as a missing value (case-sensitive, untrimmed).
MISSING_VALUE_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

REGULARISATION_C = 1.0

_WEIGHTS_SCHEMA = StructType(
    [
        StructField("label", IntegerType(), False),
        StructField("term", StringType(), False),
        StructField("weight", DoubleType(), False),
    ]
)


def is_missing(c: Column) -> Column:
    """Whether reading a training file gives no value for this text."""
    return c.isNull() | c.isin(*MISSING_VALUE_TOKENS)


def training_pairs(texts: DataFrame, scores: DataFrame) -> DataFrame:
    """Pair texts and scores by record number, then drop incomplete pairs.

    Columns: line_no BIGINT, text STRING, score INT.
    """
    paired = texts.select("line_no", "text").join(
        scores.select("line_no", F.col("score").alias("_score")), on="line_no", how="left"
    )
    return (
        paired.where(~is_missing(F.col("text")) & ~is_missing(F.col("_score")))
        .select(
            F.col("line_no").cast("bigint").alias("line_no"),
            "text",
            F.col("_score").try_cast("int").alias("score"),
        )
        .where(F.col("score").isNotNull())
    )


def term_counts(pairs: DataFrame) -> DataFrame:
    """Occurrences of each classifier term per training text: line_no, term, count."""
    return (
        pairs.select("line_no", F.explode(model_terms(F.col("text"))).alias("term"))
        .groupBy("line_no", "term")
        .agg(F.count(F.lit(1)).cast("int").alias("count"))
    )


def idf_weights(pairs: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Smoothed inverse document frequency per term: term, df, idf.

    ``n`` counts every training row, including rows without terms.
    """
    counts = term_counts(pairs) if counts is None else counts
    n = pairs.select(F.count(F.lit(1))).scalar()
    return (
        counts.groupBy("term")
        .agg(F.count(F.lit(1)).alias("df"))
        .select(
            "term",
            "df",
            (F.log((F.lit(1.0) + n) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)).alias("idf"),
        )
    )


def tfidf_weights(pairs: DataFrame) -> DataFrame:
    """Unit-length TF-IDF weights per training text: line_no, term, weight."""
    counts = term_counts(pairs)
    idf = idf_weights(pairs, counts)
    raw = counts.join(idf.select("term", "idf"), on="term").select(
        "line_no", "term", (F.col("count") * F.col("idf")).alias("raw")
    )
    norms = raw.groupBy("line_no").agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("norm"))
    return raw.join(norms, on="line_no").select(
        "line_no", "term", (F.col("raw") / F.col("norm")).alias("weight")
    )


class CommentModel:
    """A fitted comment classifier: an MLlib pipeline plus its class labels."""

    def __init__(self, pipeline: PipelineModel):
        self.pipeline = pipeline
        decoder = pipeline.stages[-1]
        self.labels = [int(x) for x in decoder.getLabels()]

    @property
    def vocabulary(self) -> list[str]:
        return list(self.pipeline.stages[1].vocabulary)

    @property
    def regression(self):
        return self.pipeline.stages[4]

    def save(self, path: str) -> None:
        self.pipeline.write().overwrite().save(path)

    @classmethod
    def load(cls, path: str) -> "CommentModel":
        return cls(PipelineModel.load(path))

    def score(self, docs: DataFrame, text_col: str = "body") -> DataFrame:
        """Add prediction (FLOAT label) and probability (DOUBLE) to ``docs``."""
        keep = docs.columns
        scored = self.pipeline.transform(docs.withColumn("_model_text", F.coalesce(F.col(text_col), F.lit(""))))
        return scored.select(
            *[F.col(c) for c in keep],
            F.col("_predicted_label").cast("float").alias("prediction"),
            F.array_max(vector_to_array(F.col("_probability"))).alias("probability"),
        )

    def weights(self, spark: SparkSession) -> DataFrame:
        """The fitted weights: one row per (label, term), intercepts under term ''.

        The model's arrays are broadcast once (the same data every scoring task
        receives) and the rows are generated on the executors from a
        distributed range of vocabulary positions, so the table is never
        assembled in the driver.
        """
        lr = self.regression
        coef = lr.coefficientMatrix.toArray()
        intercepts = lr.interceptVector.toArray()
        labels = self.labels if coef.shape[0] == len(self.labels) else self.labels[-coef.shape[0]:]
        model_arrays = spark.sparkContext.broadcast(
            {"vocab": np.array(self.vocabulary, dtype=object), "coef": coef, "intercepts": intercepts, "labels": labels}
        )

        def rows(batches):
            import pandas as pd

            m = model_arrays.value
            for batch in batches:
                pos = batch["id"].to_numpy()
                for k, label in enumerate(m["labels"]):
                    terms = m["vocab"][pos[pos >= 0]]
                    out = pd.DataFrame(
                        {"label": np.int32(label), "term": terms, "weight": m["coef"][k][pos[pos >= 0]]}
                    )
                    if (pos < 0).any():
                        out = pd.concat(
                            [out, pd.DataFrame({"label": [np.int32(label)], "term": [""],
                                                "weight": [float(m["intercepts"][k])]})],
                            ignore_index=True,
                        )
                    yield out

        from threadsift.workspace import ship_code

        ship_code(spark)
        # Position -1 stands for the intercepts.
        positions = spark.range(-1, len(self.vocabulary))
        return positions.mapInPandas(rows, _WEIGHTS_SCHEMA)


def fit_comment_model(
    pairs: DataFrame,
    c: float = REGULARISATION_C,
    max_iter: int = 1000,
    tol: float = 1e-7,
) -> CommentModel:
    """Fit the classifier on ``training_pairs`` rows (text, score).

    ``tol`` bounds the objective's gradient, as a share of that at all-zero weights.
    """
    train = pairs.select("text", "score").withColumn("_model_text", F.col("text")).cache()
    try:
        labels = sorted(int(r[0]) for r in train.select("score").distinct().collect())
        label_strings = [str(x) for x in labels]
        indexer = StringIndexerModel.from_labels(
            label_strings, inputCol="_score_text", outputCol="_label_index", handleInvalid="error"
        )
        labelled = indexer.transform(train.withColumn("_score_text", F.col("score").cast("string")))

        tokenizer = RegexTokenizer(
            inputCol="_model_text", outputCol="_terms", pattern=MODEL_TERM_PATTERN, gaps=False, toLowercase=True
        )
        vectorizer = CountVectorizer(inputCol="_terms", outputCol="_tf", vocabSize=(1 << 31) - 1, minDF=1.0)
        featurize = Pipeline(stages=[tokenizer, vectorizer]).fit(labelled)
        tf = featurize.transform(labelled).select("_tf", "_label_index").cache()
        idf_model = IDF(inputCol="_tf", outputCol="_idf_unused").fit(tf)
        scaling = Vectors.dense(idf_model.idf.toArray() + 1.0)
        scale = ElementwiseProduct(scalingVec=scaling, inputCol="_tf", outputCol="_tfidf")
        normalize = Normalizer(inputCol="_tfidf", outputCol="_features", p=2.0)
        features = normalize.transform(scale.transform(tf))

        columns = {"featuresCol": "_features", "predictionCol": "_prediction", "probabilityCol": "_probability", "rawPredictionCol": "_raw"}
        if len(labels) > 1:
            weights, intercepts = softmax.fit(features, "_features", "_label_index", len(labels), c, max_iter, tol)
            regression = softmax.as_mllib_model(weights, intercepts, len(labels))
            regression._set(**columns)
        else:  # nothing to learn: the one class is always predicted
            regression = LogisticRegression(labelCol="_label_index", **columns).fit(features)
        tf.unpersist()
        decode = IndexToString(inputCol="_prediction", outputCol="_predicted_label", labels=label_strings)
        stages = [featurize.stages[0], featurize.stages[1], scale, normalize, regression, decode]
        return CommentModel(PipelineModel(stages))
    finally:
        train.unpersist()


def holdout_accuracy(pairs: DataFrame, settings: Sequence[float] = (0.1, 1.0, 10.0), every: int = 5) -> DataFrame:
    """Accuracy of each regularisation setting on pairs held out from fitting.

    Pairs whose line_no is divisible by ``every`` are held out.  Nothing is
    saved.  Columns: c, fit_rows, test_rows, correct, accuracy.
    """
    held_out = F.pmod("line_no", F.lit(every)) == 0
    fitting, testing = pairs.where(~held_out), pairs.where(held_out)
    n = fitting.count()
    results = []
    for c in settings:
        if n:
            # Labels, unlike saved weights, do not need the optimum to the last digit.
            scored = fit_comment_model(fitting, c, tol=1e-5).score(testing, "text")
        else:
            scored = testing.withColumn("prediction", F.lit(None).cast("float"))
        results.append(
            scored.agg(F.count(F.lit(1)).alias("test_rows"), F.count_if(F.col("prediction") == F.col("score")).alias("correct"))
            .select(F.lit(float(c)).alias("c"), F.lit(n).cast("bigint").alias("fit_rows"), "test_rows", "correct")
        )
    table = reduce(DataFrame.unionByName, results)
    return table.withColumn("accuracy", F.try_divide("correct", "test_rows"))


_cache: dict[str, CommentModel] = {}
_lock = threading.Lock()


def load_or_fit(spark: SparkSession, path: str, pairs_factory) -> CommentModel:
    """Load the saved model at ``path``; fit and save it first when absent.

    A model is marked once all of it is written, so one that a stopped run left half
    written is fitted again, while any other trouble with reading it is reported.
    """
    with _lock:
        if path not in _cache:
            if not sinks.path_exists(spark, f"{path}-complete"):
                fit_comment_model(pairs_factory()).save(path)
                sinks.mark_done(spark, f"{path}-complete")
            _cache[path] = CommentModel.load(path)
        return _cache[path]


def model_fingerprint(*parts: str) -> str:
    return hashlib.sha1("\x00".join(parts).encode()).hexdigest()[:16]


# DuckDB: training pairs by record number, incomplete pairs dropped.
TRAINING_PAIRS_SQL = """
SELECT t.line_no, t.text, CAST(s.score AS INTEGER) AS score
FROM training_texts t LEFT JOIN training_scores s ON s.line_no = t.line_no
WHERE t.text IS NOT NULL AND s.score IS NOT NULL
  AND t.text NOT IN ({tokens}) AND s.score NOT IN ({tokens})
  AND TRY_CAST(s.score AS INTEGER) IS NOT NULL
""".format(tokens=", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_VALUE_TOKENS))

_TERMS_SQL_CTE = f"""
    pairs AS ({TRAINING_PAIRS_SQL}),
    toks AS (SELECT line_no, unnest(regexp_extract_all(lower(text), '{MODEL_TERM_PATTERN}')) AS term FROM pairs)"""

# DuckDB: classifier term counts per training text.
TERM_COUNTS_SQL = f"""
WITH {_TERMS_SQL_CTE}
SELECT line_no, term, CAST(count(*) AS INTEGER) AS count FROM toks GROUP BY line_no, term
"""

# DuckDB: smoothed IDF per training term.
IDF_WEIGHTS_SQL = f"""
WITH {_TERMS_SQL_CTE},
    n AS (SELECT count(*) AS n FROM pairs)
SELECT term, count(DISTINCT line_no) AS df, ln((1 + n.n) / (1 + count(DISTINCT line_no))) + 1 AS idf
FROM toks, n GROUP BY term, n.n
"""

# DuckDB: unit-length TF-IDF weights per training text.
TFIDF_WEIGHTS_SQL = f"""
WITH {_TERMS_SQL_CTE},
    n AS (SELECT count(*) AS n FROM pairs),
    tc AS (SELECT line_no, term, count(*) AS c FROM toks GROUP BY line_no, term),
    idf AS (SELECT term, ln((1 + n.n) / (1 + count(*))) + 1 AS idf FROM tc, n GROUP BY term, n.n),
    raw AS (SELECT tc.line_no, tc.term, tc.c * idf.idf AS w FROM tc JOIN idf USING (term))
SELECT line_no, term, w / sqrt(sum(w * w) OVER (PARTITION BY line_no)) AS weight FROM raw
"""
