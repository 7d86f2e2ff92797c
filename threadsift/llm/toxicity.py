"""Toxicity scores from a fuzzy lexicon and the context of its hits.

The lexicon is learned from labelled documents: word beginnings that toxic
documents hold far more often than others.  It is kept as a trie and intersected
with Levenshtein automata, so one walk over a word finds every term that it
spells within the allowed number of edits.  Each hit is then weighed by its
context: inside quotation marks it is reported speech, next to further hits it
is abuse.  A logistic model over these counts gives the score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadsift.llm.common import WORD_GAP, let
from threadsift.workspace import ship_code

SHORTEST, LONGEST = 4, 16
#: Words before and after a hit that count as its context.
CONTEXT = 8
#: How unlikely (as a negative natural logarithm) a term's documents have to be all toxic by chance.
MIN_EVIDENCE = 12.0
_OPENING, _CLOSING = "\"“„«‹‘'", "\"”“»›’'"
_MARKS = ".,;:!?…()[]{}<>-–—*_~|/\\" + _OPENING + _CLOSING
FEATURES = ("any", "abuse", "quoted", "density", "clustered")


def allowed_edits(term: str) -> int:
    return 0 if len(term) < 5 else 1 if len(term) < 10 else 2


class FuzzyLexicon:
    """Lexicon trie and Levenshtein automata as one automaton, built as words are walked.

    A state is the set of (trie node, edits so far) that a word's letters can
    reach.  A term counts as found when a beginning of the word spells it; the
    first letter has to be right.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[bool] = [False]
        self.room: list[int] = [0]  # most edits that a term below the node allows
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append(False)
                    self.room.append(0)
                node = self.children[node][letter]
                self.room[node] = max(self.room[node], allowed_edits(term))
            self.ends[node] = True
        self.moves: dict[tuple[int, str], int] = {}
        self.states: list[dict[int, int]] = [{0: 0}]
        self.found: list[int] = [-1]  # fewest edits of a term that a state completes, or -1
        self.known = {((0, 0),): 0}

    def _step(self, state: int, letter: str) -> int:
        reached: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            if edits <= self.room[node] and edits < reached.get(node, 99):
                reached[node] = edits
                for child in self.children[node].values():  # a letter of the term is missing
                    reach(child, edits + 1)

        for node, edits in self.states[state].items():
            for expected, child in self.children[node].items():
                if expected == letter:
                    reach(child, edits)
                elif node:
                    reach(child, edits + 1)
            if node:
                reach(node, edits + 1)  # a letter too many
        key = tuple(sorted(reached.items()))
        if key not in self.known:
            self.known[key] = len(self.states)
            self.states.append(reached)
            self.found.append(min((e for n, e in reached.items() if self.ends[n]), default=-1))
        self.moves[state, letter] = self.known[key]
        return self.known[key]

    def edits(self, word: str) -> int:
        """Fewest edits by which the word begins with a term, or -1."""
        state, best = 0, -1
        for letter in word:
            state = self.moves.get((state, letter), -1) if (state, letter) in self.moves else self._step(state, letter)
            if not self.states[state]:
                break
            found = self.found[state]
            if found == 0:
                return 0
            if found > 0 and (best < 0 or found < best):
                best = found
        return best


@dataclass
class ToxicityModel:
    """Learned terms, and the weights of the context features (intercept last)."""

    terms: list[str]
    weights: list[float]

    def __post_init__(self) -> None:
        self._reset()

    def _reset(self) -> None:
        self._lexicon = FuzzyLexicon(self.terms)
        self._hits: dict[str, int] = {}
        self._seen: set[str] = set()

    def __getstate__(self) -> dict:
        return {"terms": self.terms, "weights": self.weights}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._reset()

    def features(self, text: str) -> list[float]:
        """The context features of a whole text."""
        words = text.lower().split()
        distinct = set(words)
        fresh = distinct - self._seen
        if fresh:
            if len(self._seen) > 1_000_000:  # only a memory of walks already made
                self._reset()
                fresh = distinct
            self._seen |= fresh
            for word in fresh:
                edits = self._lexicon.edits(word.strip(_MARKS))
                if edits >= 0:
                    self._hits[word] = edits
        if distinct.isdisjoint(self._hits):
            return [0.0] * len(FEATURES)
        at = [i for i, w in enumerate(words) if w in self._hits]
        abuse = quoted = misspelled = clustered = 0
        for k, i in enumerate(at):
            before, after = words[max(0, i - CONTEXT) : i + 1], words[i : i + CONTEXT + 1]
            opened = max((j for j, w in enumerate(before) if w[0] in _OPENING), default=-1)
            closed = max((j for j, w in enumerate(before[:-1]) if w.rstrip(".,;:!?")[-1:] in tuple(_CLOSING)), default=-1)
            reported = opened >= 0 and closed < opened and any(w.rstrip(".,;:!?")[-1:] in tuple(_CLOSING) for w in after)
            if self._hits[words[i]]:
                misspelled += 1
            elif reported:
                quoted += 1
            else:
                abuse += 1
            clustered += k > 0 and i - at[k - 1] <= CONTEXT
        abuse += 0.5 * misspelled  # a near miss is half a hit
        return [
            float(len(at) > misspelled),
            math.log1p(abuse),
            math.log1p(quoted),
            100 * (abuse + quoted) / (len(words) + 20),
            math.log1p(clustered),
        ]

    def score(self, text: str) -> float:
        z = float(np.dot(self.features(text), self.weights[:-1]) + self.weights[-1])
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def _copy_signature(text: Column) -> Column:
    """Least hash over all runs of three words, which copies of a text nearly always share."""

    def least(words: Column) -> Column:
        starts = F.when(F.size(words) > 2, F.sequence(F.lit(1), F.size(words) - 2))
        return F.array_min(F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, 3))))

    return F.coalesce(let(F.split(text, WORD_GAP), least), F.xxhash64(text))


def _beginnings(text: str) -> set[str]:
    """Beginnings of the words of a text, of all lengths a term may have."""
    words = {w.strip(_MARKS) for w in text.lower().split()}
    return {w[:n] for w in words for n in range(SHORTEST, min(LONGEST, len(w)) + 1)}


def _learn_terms(labelled: DataFrame, max_terms: int, min_odds: float) -> list[str]:
    """Word beginnings that mark toxic documents, as long as they can be without losing documents."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        toxic, clean = Counter(), Counter()
        for frame in frames:
            for text, label in zip(frame["text"], frame["label"]):
                (toxic if label else clean).update(_beginnings(text))
        terms = list(toxic | clean)
        if terms:
            yield pd.DataFrame({"term": terms, "toxic": [toxic[t] for t in terms], "clean": [clean[t] for t in terms]})

    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    # Among so many beginnings, some are found in a few toxic documents only by chance.
    by_chance = MIN_EVIDENCE / math.log((n_toxic + n_clean + 1) / (n_toxic + 0.5))
    counts = labelled.select("text", "label").mapInPandas(count, "term string, toxic long, clean long")
    odds = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_clean + 1))
    found = (
        counts.groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") >= by_chance)
        .withColumn("odds", odds)
        .where(F.col("odds") >= min_odds)
        .orderBy(F.desc("toxic"), F.desc("odds"), "term")
        .limit(20 * max_terms)
        .collect()
    )
    support = {r["term"]: r["toxic"] for r in found}
    longer = Counter()
    for term, toxic in support.items():
        longer[term[:-1]] = max(longer[term[:-1]], toxic)
    closed = [t for t in support if longer[t] < 0.9 * support[t]]
    terms: list[str] = []
    for term in sorted(closed, key=lambda t: (len(t), t)):  # a kept beginning covers what starts with it
        if not any(term.startswith(kept) for kept in terms):
            terms.append(term)
    return sorted(terms, key=lambda t: (-support[t], t))[:max_terms]


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps; the intercept comes last."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    penalty = np.diag([ridge] * (len(w) - 1) + [1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    text_col: str = "text",
    id_col: str = "doc_id",
    label_col: str = "toxic",
    max_documents: int = 20_000,
    max_terms: int = 500,
    min_odds: float = 3.0,
) -> ToxicityModel:
    """Learn lexicon and weights from at most ``max_documents`` labelled documents, drawn by hash.

    Copies of a text count once, or their rare words would pass for terms.  A
    term has to occur in more toxic documents than would hold it by chance.
    Labels other than 0 and 1 are ignored.  Without labels of both kinds the
    lexicon is empty and every text gets the share of toxic labels as its score.
    """
    ship_code(docs.sparkSession)
    marked = labels.where(labels[label_col].isin(0, 1)).select(
        labels[id_col].alias("_id"), labels[label_col].cast("int").alias("label")
    )
    known = docs.select(docs[id_col].alias("_id"))
    drawn = marked.join(known, "_id", "left_semi").orderBy(F.xxhash64("_id"), "_id", "label").limit(max_documents)
    texts = docs.select(docs[id_col].alias("_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    # At most max_documents rows of two numbers.
    drawn_texts = texts.join(F.broadcast(drawn), "_id").withColumn("signature", _copy_signature(F.col("text")))
    once = drawn_texts.groupBy("signature").agg(F.min(F.struct("_id", "label", "text")).alias("one"))
    labelled = once.select("one.text", "one.label").persist()
    try:
        terms = _learn_terms(labelled, max_terms, min_odds)
        blank = ToxicityModel(terms, [0.0] * (len(FEATURES) + 1))

        def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                values = np.array([blank.features(t) for t in frame["text"]]).reshape(-1, len(FEATURES))
                yield pd.DataFrame(values, columns=list(FEATURES)).assign(label=frame["label"].to_numpy())

        columns = ", ".join(f"`{name}` double" for name in FEATURES)
        rows = labelled.mapInPandas(measure, f"{columns}, label int").toPandas()
    finally:
        labelled.unpersist()
    if rows["label"].nunique() < 2:
        share = (rows["label"].sum() + 0.5) / (len(rows) + 1)
        return ToxicityModel([], [0.0] * len(FEATURES) + [math.log(share / (1 - share))])
    weights = _fit(rows[list(FEATURES)].to_numpy(), rows["label"].to_numpy(dtype=np.float64))
    return ToxicityModel(terms, weights.tolist())


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score between 0 and 1 of a whole text; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(F.coalesce(text, F.lit("")))
