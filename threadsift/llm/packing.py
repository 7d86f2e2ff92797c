"""Best-fit packing of documents into training sequences under several capacities.

A sequence has three capacities: tokens, documents, and attention cost (the sum
of squared piece lengths, which is what attention within documents costs).  Each
piece goes to an open sequence that can take it under every capacity; among
those, the one with the best weighted score is chosen.  Documents are dealt at
random to windows that are packed alone, so every window holds the corpus's own
mix of lengths however the documents are stored, and a task holds one window of
token ids at most.  Each window leaves at most a few sequences part-filled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from threadsift.llm.tokenize import tokenizer
from threadsift.workspace import ship_code


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds, and how much each residual counts when choosing a sequence."""

    tokens: int = 1024
    documents: int = 1024
    attention: float = 1024.0**2
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    #: "norm": smallest weighted norm of what stays free; "dot": largest weighted dot product of piece and free room.
    score: str = "norm"

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents, self.attention], dtype=np.float64)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Assign pieces to sequences; returns each piece's sequence number and offset in it.

    Longest pieces first.  A piece too costly for any shared sequence gets its own.
    """
    n = len(lengths)
    limits = capacity.limits()
    demand = np.column_stack([lengths, np.ones(n), lengths.astype(np.float64) ** 2]) / limits
    weights = np.asarray(capacity.weights)
    sequence, offset = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    free = np.empty((n, 3))  # room of the open sequences, as shares of the limits
    names = np.empty(n, dtype=np.int64)
    used = np.zeros(n, dtype=np.int64)  # tokens placed, by sequence number
    n_open = made = 0
    order = np.argsort(-lengths, kind="stable")
    smallest = demand.min(axis=0) if n else None
    for step, i in enumerate(order):
        need = demand[i]
        best = -1
        if n_open:
            left = free[:n_open] - need
            fits = (left >= -1e-12).all(axis=1)
            if fits.any():
                score = (left * left) @ weights if capacity.score == "norm" else -(free[:n_open] @ (weights * need))
                best = int(np.argmin(np.where(fits, score, np.inf)))
        if best < 0:
            best, n_open = n_open, n_open + 1
            free[best], names[best] = 1.0, made
            made += 1
        free[best] -= need
        at = names[best]
        sequence[i], offset[i] = at, used[at]
        used[at] += lengths[i]
        if (free[best] < smallest - 1e-12).any():  # full: no piece fits any more
            n_open -= 1
            free[best], names[best] = free[n_open], names[n_open]
    return sequence, offset


def _pack_window(window: pa.Table, vocabulary: str, end_id: int, capacity: Capacity, schema: pa.Schema) -> pa.Table:
    encode = tokenizer(vocabulary)
    end = int(end_id).to_bytes(4, "little")
    size = 4 * capacity.tokens
    window = window.sort_by("position")  # so that reruns agree
    rows: list[tuple] = []
    for doc_id, text in zip(window["doc_id"].to_pylist(), window["text"]):
        tokens = encode.ids(text.as_py() or "") + end
        cut = len(tokens) % size or min(size, len(tokens))  # only the first piece may be short
        bounds = [0, *range(cut, len(tokens) + 1, size)]
        for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
            rows.append((doc_id, piece, a // 4, tokens[a:b]))
    ids, pieces, starts, parts = zip(*rows)
    lengths = np.fromiter((len(p) // 4 for p in parts), dtype=np.int64, count=len(parts))
    sequence, offset = best_fit(lengths, capacity)
    base = window["window"][0].as_py() << 33
    columns = [ids, pieces, starts, lengths, parts, base + sequence, offset]
    return pa.table([pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    capacity: Capacity = Capacity(),
    text_col: str = "text",
    id_col: str = "doc_id",
    window_tokens: int = 4_000_000,
) -> DataFrame:
    """Tokenise documents, end each with ``end_id`` and pack them into sequences.

    Returns one row per piece: the document's id, ``piece`` (from 0), ``start``
    (tokens of the document before it), ``length``, ``ids`` (little-endian
    unsigned 32-bit token ids), ``sequence_id`` and ``offset`` in the sequence.
    Only documents longer than a sequence are cut.  A null or empty text is one
    end token; repeated rows are packed as often as they occur.

    The windows follow the rows' positions, so the documents have to come from
    storage (or a checkpoint), where every read gives the same order.
    """
    ship_code(docs.sparkSession)
    picked = docs.select(docs[id_col].alias("doc_id"), docs[text_col].cast("string").alias("text"))
    # A text has no more tokens than bytes, and its end token.
    most = picked.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(1).cast("long"))).first()[0] or 0
    windows = -(-most // window_tokens) or 1
    dealt = picked.withColumn("position", F.monotonically_increasing_id()).withColumn(
        "window", F.pmod(F.xxhash64("position"), F.lit(windows))
    )
    out = StructType(
        [
            StructField("doc_id", picked.schema["doc_id"].dataType),
            StructField("piece", IntegerType()),
            StructField("start", LongType()),
            StructField("length", LongType()),
            StructField("ids", BinaryType()),
            StructField("sequence_id", LongType()),
            StructField("offset", LongType()),
        ]
    )
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(out)

    def run(window: pa.Table) -> pa.Table:
        return _pack_window(window, vocabulary, end_id, capacity, arrow)

    return dealt.groupBy("window").applyInArrow(run, out).withColumnRenamed("doc_id", id_col)
