"""Jobs without an SQL statement of their result, checked against plain-Python versions."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import regex

from threadsift import jobs
from threadsift.functions.porter import porter_stem
from threadsift.functions.text import ENGLISH_STOP_WORDS, MODEL_TERM_PATTERN, STANDARD_TOKEN_PATTERN

STOP = set(ENGLISH_STOP_WORDS)
TOKEN = regex.compile(STANDARD_TOKEN_PATTERN)
TERM = regex.compile(MODEL_TERM_PATTERN)
POSSESSIVE = regex.compile(r"['’][sS]$")


def _english(token: str) -> str | None:
    bare = POSSESSIVE.sub("", token)
    if not bare or bare in STOP:
        return None
    return bare if bare == "example" else porter_stem(bare)


def test_english_terms_and_vocabulary(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    docs = {r["id"]: r["body"] for r in jobs.comment_documents(spark, base).select("id", "body").collect()}
    want_terms, want_vocab = set(), {}
    for i, body in docs.items():
        for pos, tok in enumerate(TOKEN.findall(body.lower())):
            term = _english(tok)
            if term is not None:
                want_terms.add((i, pos, term))
                want_vocab[POSSESSIVE.sub("", tok)] = term
    got_terms = {tuple(r) for r in jobs.english_terms(spark, base).collect()}
    assert got_terms == want_terms
    got_vocab = {r["token"]: r["stem"] for r in jobs.stem_vocabulary(spark, base).collect()}
    assert got_vocab == want_vocab


def test_entities_follow_their_laws(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    bodies = {r["id"]: r["body"] for r in jobs.comment_documents(spark, base).select("id", "body").collect()}
    rows = jobs.extract_entities(spark, base).collect()
    assert {r["id"] for r in rows} == set(bodies)
    for r in rows:
        ents = list(r["entities"])
        assert all(e and e in bodies[r["id"]] for e in ents)
        rendered = "()" if not ents else "(" + ", ".join(ents) + ("," if len(ents) == 1 else "") + ")"
        assert r["words"] == rendered
        if bodies[r["id"]] == "":
            assert r["words"] == "()"


def test_scores_match_the_weights(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    model = jobs.comment_model(spark, base)
    vocab = {t: i for i, t in enumerate(model.vocabulary)}
    scale = model.pipeline.stages[2].getScalingVec().toArray()
    lr = model.regression
    w, b = lr.coefficientMatrix.toArray(), lr.interceptVector.toArray()
    labels = model.labels
    docs = {r["id"]: r["body"] for r in jobs.comment_documents(spark, base).select("id", "body").collect()}
    got = {r["id"]: (r["prediction"], r["probability"]) for r in jobs.score_comments(spark, base).collect()}
    assert set(got) == set(docs)
    for i, body in docs.items():
        x = np.zeros(len(vocab))
        for term, c in Counter(TERM.findall(body.lower())).items():
            if term in vocab:
                x[vocab[term]] = c
        x *= scale
        norm = np.linalg.norm(x)
        if norm > 0:
            x /= norm
        z = w @ x + b
        if len(labels) == 2:
            p1 = 1 / (1 + np.exp(-z[0]))
            probs = np.array([1 - p1, p1])
        else:
            e = np.exp(z - z.max())
            probs = e / e.sum()
        k = int(np.argmax(probs))
        assert got[i][0] == float(labels[k])
        assert abs(got[i][1] - probs[k]) < 1e-9
        assert 1 / len(labels) - 1e-12 <= got[i][1] <= 1


def test_top_entity_terms(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    counts = Counter()
    for r in jobs.extract_entities(spark, base).collect():
        counts.update({t for t in TOKEN.findall(r["words"].lower()) if t not in STOP})
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r["term"], r["documents"]) for r in jobs.top_entity_terms(spark, base).orderBy("rank").collect()]
    assert got == want
