"""The comment classifier: TF-IDF on a worked example, the optimality law, reload parity."""

from __future__ import annotations

import os
import pickle
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from threadsift import jobs
from threadsift.operators import model as M

EXAMPLE = [
    (1, "good good dog", "1"), (2, "good cat", "1"), (3, "bad dog", "0"),
    (4, "bad bad cat I", "0"), (5, "meh dog", "2"), (6, "meh meh", "2"),
]


@pytest.fixture(scope="module")
def example_pairs(spark):
    texts = spark.createDataFrame([(i, t) for i, t, _ in EXAMPLE], "line_no bigint, text string")
    scores = spark.createDataFrame([(i, s) for i, _, s in EXAMPLE], "line_no bigint, score string")
    return M.training_pairs(texts, scores)


def test_positional_pairing_drops_incomplete(spark):
    texts = spark.createDataFrame([(0, "a"), (1, None), (2, "c"), (3, "d"), (4, "NA")], "line_no bigint, text string")
    scores = spark.createDataFrame([(0, "1"), (1, "0"), (2, "-1"), (4, "2"), (5, "1")], "line_no bigint, score string")
    got = sorted(tuple(r) for r in M.training_pairs(texts, scores).collect())
    assert got == [(0, "a", 1), (2, "c", -1)]


def test_idf_and_tfidf_example(spark, example_pairs):
    idf = {r["term"]: r["idf"] for r in M.idf_weights(example_pairs).collect()}
    assert sorted(idf) == ["bad", "cat", "dog", "good", "meh"]
    assert idf["dog"] == pytest.approx(1.559616, abs=1e-6)
    assert idf["good"] == pytest.approx(1.847298, abs=1e-6)
    w = {(r["line_no"], r["term"]): r["weight"] for r in M.tfidf_weights(example_pairs).collect()}
    assert w[(1, "good")] == pytest.approx(0.921279, abs=1e-6)
    assert w[(1, "dog")] == pytest.approx(0.388903, abs=1e-6)


def _features(pairs_rows, vocab, idf):
    import re

    index = {t: i for i, t in enumerate(vocab)}
    x = np.zeros((len(pairs_rows), len(vocab)))
    for r, text in enumerate(pairs_rows):
        for t in re.findall(r"[^\W]{2,}", text.lower()):
            if t in index:
                x[r, index[t]] += 1
    x *= idf
    norms = np.linalg.norm(x, axis=1, keepdims=True)
    return np.divide(x, norms, out=np.zeros_like(x), where=norms > 0)


def _gradient(x, y, w, b, c=1.0):
    z = x @ w.T + b
    z -= z.max(axis=1, keepdims=True)
    p = np.exp(z)
    p /= p.sum(axis=1, keepdims=True)
    onehot = np.eye(w.shape[0])[y]
    gw = w + c * (p - onehot).T @ x
    gb = c * (p - onehot).sum(axis=0)
    return np.concatenate([gw.ravel(), gb])


def test_fit_satisfies_optimality_law(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    pairs = jobs.training_pairs(spark, base)
    model = M.fit_comment_model(pairs)
    rows = pairs.select("text", "score").collect()
    vocab = model.vocabulary
    idf_map = {r["term"]: r["idf"] for r in M.idf_weights(pairs).collect()}
    assert set(vocab) == set(idf_map)
    x = _features([r["text"] for r in rows], vocab, np.array([idf_map[t] for t in vocab]))
    labels = model.labels
    y = np.array([labels.index(r["score"]) for r in rows])
    lr = model.regression
    w = lr.coefficientMatrix.toArray()
    b = lr.interceptVector.toArray()
    if len(labels) == 2:
        # One weight vector for the greater label: the softmax over (0, w) is the logistic model.
        w = np.vstack([np.zeros_like(w[0]), w[0]])
        b = np.array([0.0, b[0]])
    g = _gradient(x, y, w, b)
    g0 = _gradient(x, y, np.zeros_like(w), np.zeros_like(b))
    if len(labels) == 2:
        g = np.concatenate([g[w.shape[1]:2 * w.shape[1]], g[-1:]])
        g0 = np.concatenate([g0[w.shape[1]:2 * w.shape[1]], g0[-1:]])
    assert np.linalg.norm(g) <= 1e-3 * np.linalg.norm(g0)


def test_saved_model_predicts_like_fitted(spark, example_pairs):
    model = M.fit_comment_model(example_pairs)
    path = os.path.join(tempfile.mkdtemp(prefix="model-"), "m")
    model.save(path)
    again = M.CommentModel.load(path)
    docs = example_pairs.select(F.col("line_no").cast("string").alias("id"), F.col("text").alias("body"))
    a = sorted((r["id"], r["prediction"], round(r["probability"], 9)) for r in model.score(docs).collect())
    b = sorted((r["id"], r["prediction"], round(r["probability"], 9)) for r in again.score(docs).collect())
    assert a == b
    assert [p for _, p, _ in a] == [1.0, 1.0, 0.0, 0.0, 2.0, 2.0]
    assert all(1 / 3 <= pr <= 1 for _, _, pr in a)
    weights = model.weights(spark)
    assert weights.where(F.col("term") == "").count() == 3


def test_fit_converges_in_few_steps_of_one_gradient_each(spark, monkeypatch):
    rng = np.random.default_rng(5)
    # Texts made up for this test: few frequent words, many rare ones, and a score that some words sway.
    rows = [
        (i, " ".join(f"w{w}" for w in words), int(np.clip(words[0] % 3 + (rng.random() < 0.2), 0, 3)))
        for i, words in enumerate(np.minimum(rng.zipf(1.3, (4500, 30)), 50_000))
    ]
    pairs = spark.createDataFrame(rows, "line_no long, text string, score int")
    gradients = []
    evaluated = M.softmax._evaluated

    def noted(*args, **kwargs):
        point = evaluated(*args, **kwargs)
        gradients.append(point.length)
        return point

    monkeypatch.setattr(M.softmax, "_evaluated", noted)
    M.fit_comment_model(pairs)
    assert gradients[-1] <= 1e-6 * gradients[0]
    assert len(gradients) <= 120


def test_fit_sends_the_driver_no_gradients(spark, monkeypatch):
    rng = np.random.default_rng(6)
    # Texts made up for this test, with some ten thousand different words.
    rows = [(i, " ".join(f"w{w}" for w in rng.integers(0, 10_000, 12)), i % 3) for i in range(4500)]
    pairs = spark.createDataFrame(rows, "line_no long, text string, score int")
    sizes = []
    collect = M.softmax.RDD.collect

    def noted(rdd):
        found = collect(rdd)
        sizes.append(len(pickle.dumps(found)))
        return found

    monkeypatch.setattr(M.softmax.RDD, "collect", noted)
    M.fit_comment_model(pairs)
    assert len(sizes) > 5
    assert sum(size > 20_000 for size in sizes) == 1  # the weights that were found


def test_two_classes_reach_the_optimum(spark):
    pairs = spark.createDataFrame([(i, t, int(s == "1")) for i, t, s in EXAMPLE], "line_no bigint, text string, score int")
    model = M.fit_comment_model(pairs)
    found = model.regression
    assert found.coefficientMatrix.toArray().shape == (1, 5) and found.numClasses == 2
    features = model.pipeline.transform(pairs.withColumn("_model_text", F.col("text"))).select("_features", "score")
    exact = M.LogisticRegression(
        featuresCol="_features", labelCol="score", regParam=1 / len(EXAMPLE), standardization=False, tol=1e-12
    ).fit(features)
    assert np.allclose(exact.coefficientMatrix.toArray(), found.coefficientMatrix.toArray(), atol=1e-5)
    assert exact.intercept == pytest.approx(found.intercept, abs=1e-5)
