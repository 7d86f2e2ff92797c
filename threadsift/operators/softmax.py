"""Softmax regression over many sparse features, with few and small messages to the driver.

Minimises ``0.5 * |W|^2 + C * sum(-ln p(class | x))`` with unpenalised intercepts: softmax
over all classes above two, one logistic weight vector for the second of two.

Rare terms curve the objective far less than frequent ones, which makes plain gradient
methods take thousands of steps.  Here every weight is scaled by the curvature expected
of it, so that some tens of steps find the optimum.  Each step is one Spark job.
Weights, gradients and earlier steps lie on the executors, cut into slices of features:
tasks get the weights, add up the gradient of their rows and return it to the slices.
The driver gets inner products only, whatever the number of features, and the weights once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from threadsift.workspace import ship_code

#: Non-zero features that a task handles at a time.
_BLOCK = 1 << 16
#: Rows worth a task of their own.
_TASK_ROWS = 2000
#: Earlier steps that shape the next one.
_MEMORY = 50

Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _blocks(rows: Iterator[tuple]) -> Iterator[Block]:
    """Rows of (features, class) as arrays: row starts, feature numbers, values, classes."""
    indices, values, classes, held = [], [], [], 0
    for features, label in rows:
        indices.append(features.indices)
        values.append(features.values)
        classes.append(int(label))
        held += len(features.indices)
        if held >= _BLOCK:
            yield _joined(indices, values, classes)
            indices, values, classes, held = [], [], [], 0
    if classes:
        yield _joined(indices, values, classes)


def _joined(indices: list[np.ndarray], values: list[np.ndarray], classes: list[int]) -> Block:
    sizes = np.array([len(i) for i in indices], dtype=np.int64)
    return np.repeat(np.arange(len(sizes)), sizes), np.concatenate(indices), np.concatenate(values), np.array(classes)


def _loss_and_gradient(blocks: Iterator[Block], weights: np.ndarray, classes: int) -> tuple[float, np.ndarray]:
    """The rows' loss and its gradient for all classes but the first; the last column is the intercepts'."""
    loss, gradient = 0.0, np.zeros((classes - 1, weights.shape[1]))
    for row, index, value, label in blocks:
        n = len(label)
        margins = np.zeros((classes, n))
        for k, own in enumerate(weights, start=classes - len(weights)):
            margins[k] = np.bincount(row, weights=own[index] * value, minlength=n) + own[-1]
        margins -= margins.max(axis=0)
        shares = np.exp(margins)
        total = shares.sum(axis=0)
        loss += float((np.log(total) - margins[label, np.arange(n)]).sum())
        shares /= total
        shares[label, np.arange(n)] -= 1.0
        for k in range(1, classes):
            gradient[k - 1, :-1] += np.bincount(index, weights=value * shares[k][row], minlength=weights.shape[1] - 1)
            gradient[k - 1, -1] += shares[k].sum()
    return loss, gradient


class _Slice(NamedTuple):
    """What the search for the minimum keeps of a range of features, with a row per weight vector.

    ``known`` has rows in scaled weights: earlier steps, the gradient's change over each, the gradient.
    Weights are single precision, which sets the optimum right to one part in ten million.
    """

    scale: np.ndarray
    penalty: np.ndarray
    weights: np.ndarray
    known: np.ndarray
    facts: np.ndarray | None = None

    def moved(self, toward: np.ndarray, length: float) -> np.ndarray:
        """The weights after a step along a combination of the known vectors."""
        step = length * (toward @ self.known).reshape(self.scale.shape)
        return (self.weights + step * self.scale).astype(np.float32)


class _Point(NamedTuple):
    """A point of the search: its slices stay on executors, the rest are a few numbers."""

    slices: RDD
    value: float
    length: float
    products: np.ndarray


def _kept(pairs: int) -> range:
    """Which of the earlier steps are still known after one more."""
    return range(max(0, pairs + 1 - _MEMORY), pairs)


def _arrived(old: _Slice, weights: np.ndarray, gradient: np.ndarray, value: float, first: bool) -> _Slice:
    """The slice at new weights, and as its facts: value, squared gradient, products of new and known vectors."""
    flat, pairs = (gradient * old.scale).ravel(), len(old.known) // 2
    step, change = ((weights.astype(np.float64) - old.weights) / old.scale).ravel(), flat - old.known[-1]
    kept = [] if first else _kept(pairs)
    steps, changes = [old.known[i] for i in kept], [old.known[pairs + i] for i in kept]
    known = np.array([flat] if first else [*steps, step, *changes, change, flat])
    products = known @ np.array([step, change, flat]).T
    facts = np.concatenate([[value, (gradient**2).sum()], products.ravel()])
    return _Slice(old.scale, old.penalty, weights, known, facts)


def _evaluated(
    blocks: RDD, slices: RDD, tasks: int, classes: int, c: float, toward: np.ndarray, length: float, first: bool = False
) -> _Point:
    """Step along ``toward`` and evaluate the objective there.

    Each task gets all slices of the weights and gives a gradient for each slice.
    With ``first``, nothing is learnt from the step itself.
    """

    def sent(own: tuple[int, _Slice]) -> Iterator[tuple[int, tuple[int, np.ndarray]]]:
        weights = own[1].moved(toward, length)
        return ((task, (own[0], weights)) for task in range(tasks))

    def gradients(own: Iterator[tuple]) -> Iterator[tuple[int, tuple[np.ndarray, float]]]:
        received = dict(part for _, part in islice(own, tasks))  # the weights come before the blocks
        if received:
            weights = np.concatenate([received[i] for i in range(tasks)], axis=1).astype(np.float64)
            loss, gradient = _loss_and_gradient((block for _, block in own), weights, classes)
            for i, part in enumerate(np.array_split(gradient.astype(np.float32), tasks, axis=1)):
                yield i, (part, 0.0 if i else loss)

    def arrived(own: Iterator[tuple]) -> Iterator[tuple[int, _Slice]]:
        for number, old in islice(own, 1):
            weights, gradient, loss = old.moved(toward, length), 0.0, 0.0
            for _, (part, part_loss) in own:
                gradient, loss = gradient + part.astype(np.float64), loss + part_loss
            if classes > 2:  # the classes' gradients cancel out
                gradient = np.vstack([-gradient.sum(axis=0), gradient])
            value = c * loss + 0.5 * float((old.penalty * weights.astype(np.float64) ** 2).sum())
            yield number, _arrived(old, weights, c * gradient + old.penalty * weights, value, first)

    # All are partitioned alike, so only weights and gradients move.
    found = slices.flatMap(sent).partitionBy(tasks, int).union(blocks).mapPartitions(gradients).partitionBy(tasks, int)
    there = slices.union(found).mapPartitions(arrived, preservesPartitioning=True)
    # Each point follows from the one before; without a checkpoint Spark would keep the whole chain.
    alone = blocks.context.master.startswith("local") and not blocks.context.master.startswith("local-cluster")
    there.persist(StorageLevel.MEMORY_AND_DISK if alone else StorageLevel.MEMORY_AND_DISK_2).localCheckpoint()
    value, squared, *products = np.sum(there.map(lambda own: own[1].facts).collect(), axis=0)
    return _Point(there, float(value), float(np.sqrt(squared)), np.reshape(products, (-1, 3)))


def _direction(gram: np.ndarray) -> np.ndarray:
    """The L-BFGS direction as a combination of the known vectors, from their inner products."""
    pairs = len(gram) // 2
    curved = [i for i in range(pairs) if gram[i, pairs + i] > 0]
    toward, back = np.zeros(len(gram)), []
    toward[-1] = -1.0
    for i in reversed(curved):
        back.append(gram[i] @ toward / gram[i, pairs + i])
        toward[pairs + i] -= back[-1]
    if curved:
        last = curved[-1]
        toward *= gram[last, pairs + last] / gram[pairs + last, pairs + last]
    for i, a in zip(curved, reversed(back)):
        toward[i] += a - gram[pairs + i] @ toward / gram[i, pairs + i]
    return toward


def _next_gram(gram: np.ndarray, products: np.ndarray) -> np.ndarray:
    """Inner products of the known vectors after a step; ``products`` are those of the three new ones."""
    pairs, kept = len(gram) // 2, _kept(len(gram) // 2)
    old = [*kept, *(pairs + i for i in kept)]
    new = [len(kept), len(products) - 2, len(products) - 1]
    rest = [i for i in range(len(products)) if i not in new]
    found = np.empty((len(products), len(products)))
    found[np.ix_(rest, rest)] = gram[np.ix_(old, old)]
    found[:, new] = products
    found[new] = products.T
    return found


def _minimum(blocks: RDD, slices: RDD, tasks: int, classes: int, c: float, max_iter: int, tol: float) -> RDD:
    """The slices at the minimum, by L-BFGS.

    ``slices`` are at zero weights, and their known vector leads away from where to start.
    """
    away = np.array([-1.0])
    origin = _evaluated(blocks, slices, tasks, classes, c, away, 0.0, first=True)
    origin.slices.unpersist()
    here = _evaluated(blocks, slices, tasks, classes, c, away, 1.0, first=True)
    gram = here.products[:, 2:]
    for _ in range(max_iter):
        if here.length <= tol * origin.length:
            break
        toward, length = _direction(gram), 1.0
        slope = gram[-1] @ toward
        while True:
            there = _evaluated(blocks, here.slices, tasks, classes, c, toward, length)
            # Near the minimum values differ by less than their rounding; slopes still tell.
            lower = there.value <= here.value + 1e-4 * length * slope
            if lower or abs(there.products[-1, 0]) <= 0.9 * length * abs(slope):
                break
            there.slices.unpersist()
            length /= 2
            if length < 1e-10:
                return here.slices
        here.slices.unpersist()
        here, gram = there, _next_gram(gram, there.products)
    return here.slices


def fit(
    rows: DataFrame, features: str, label: str, classes: int, c: float, max_iter: int, tol: float
) -> tuple[np.ndarray, np.ndarray]:
    """Weights (a row per class, or one row for the second of two classes) and intercepts.

    ``label`` holds class numbers from 0, each of which occurs.  The gradient at the
    result is at most ``tol`` times as long as at all-zero weights.
    """
    spark = rows.sparkSession
    ship_code(spark)
    counts = np.zeros(classes)
    for number, n in rows.groupBy(label).count().collect():  # one row per class
        counts[int(number)] = n
    squares = rows.select(Summarizer.normL2(rows[features])).first()[0].toArray() ** 2
    n, own = counts.sum(), slice(0 if classes > 2 else 1, None)
    share = (counts / n)[own, None]
    curvature = c * share * (1 - share) * np.append(squares, n)
    curvature[:, :-1] += 1.0
    scale = 1.0 / np.sqrt(curvature)
    start = np.zeros(scale.shape)
    start[:, -1] = np.log(counts)[own] - (np.log(counts).mean() if classes > 2 else np.log(counts[0]))
    penalty = np.append(np.ones(len(squares)), 0.0)

    tasks = int(max(1, min(spark.sparkContext.defaultParallelism, n // _TASK_ROWS)))
    parts = zip(*(np.array_split(whole, tasks, axis=-1) for whole in (scale, penalty, start)))
    slices = spark.sparkContext.parallelize([
        (i, _Slice(s, p, np.zeros(s.shape, np.float32), -(b / s).reshape(1, -1))) for i, (s, p, b) in enumerate(parts)
    ], tasks).partitionBy(tasks, int)

    def dealt(partition: int, own: Iterator[tuple]) -> Iterator[tuple[int, Block]]:
        return (((partition + i) % tasks, block) for i, block in enumerate(_blocks(own)))

    dealt_rows = rows.select(features, label).rdd.mapPartitionsWithIndex(dealt)
    blocks = dealt_rows.partitionBy(tasks, int).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = _minimum(blocks, slices, tasks, classes, c, max_iter, tol)
        by_number = dict(found.mapValues(lambda own: own.weights).collect())
        found.unpersist()
    finally:
        blocks.unpersist()
    weights = np.concatenate([by_number[i] for i in range(tasks)], axis=1).astype(np.float64)
    intercepts = weights[:, -1] - (weights[:, -1].mean() if classes > 2 else 0.0)
    return weights[:, :-1], intercepts


def as_mllib_model(weights: np.ndarray, intercepts: np.ndarray, classes: int) -> LogisticRegressionModel:
    """The fitted weights as an MLlib model, which scores and is saved like any other."""
    from pyspark import SparkContext

    sc = SparkContext._active_spark_context
    matrix = DenseMatrix(*weights.shape, weights.ravel(order="F"))
    make = sc._jvm.org.apache.spark.ml.classification.LogisticRegressionModel
    uid = sc._jvm.org.apache.spark.ml.util.Identifiable.randomUID("logreg")
    return LogisticRegressionModel(
        make(uid, _py2java(sc, matrix), _py2java(sc, DenseVector(intercepts)), classes, classes > 2)
    )
