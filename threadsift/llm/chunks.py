"""Questions from chunks of a corpus to a distributed index, and back.

Some operators need facts about the whole corpus for the words or strings of
each document.  Instead of a shuffled row per occurrence, documents form chunks
of neighbouring rows; a chunk asks once for each distinct key it holds, the
shard that owns the key answers, and the answers meet the chunk's documents.  A
key that every document holds is asked once per chunk, so no shard gets more
than one row of it from any chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Rows per chunk, as a power of two.
CHUNK_BITS = 11


def chunk_number() -> Column:
    """The chunk of a row: neighbours in a partition share it.

    It follows the rows' positions, so the documents have to come from storage
    (or a checkpoint), where every read gives the same order.
    """
    return F.shiftright(F.monotonically_increasing_id(), CHUNK_BITS)


def shard_count(spark: SparkSession) -> int:
    """One shard for each shuffle partition of the session."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Begin and end of every run of equal values."""
    cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return zip([0, *cuts.tolist()], [*cuts.tolist(), len(values)]) if len(values) else iter(())


def by_shard(keys: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of the keys that each shard owns."""
    shard = ((keys >> np.uint64(20)) % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    for begin, end in runs(shard[order]):
        yield int(shard[order[begin]]), order[begin:end]


def unpacked(column: pa.ChunkedArray, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """The values packed in all cells of a binary column, and where each cell's begin (plus the end)."""
    parts = [np.frombuffer(cell.as_py(), dtype=dtype) for cell in column]
    bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
    return (np.concatenate(parts) if parts else np.empty(0, dtype=dtype)), bounds


def meet(chunked: DataFrame, answers: DataFrame, run: Callable[[pa.Table, pa.Table], pa.Table], schema: StructType | str) -> DataFrame:
    """Apply ``run(documents, answers)`` to each chunk's documents and the answers to it."""
    return chunked.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(run, schema)
