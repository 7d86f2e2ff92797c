"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

Components become integers, so every result is exact and does not depend on how
the rows are spread.  Vectors are kept in chunks.  For each part position a
chunk holds its points in Hilbert order, cut into blocks of neighbours, with
every block's bounding box and sums.  A round compares the boxes with the
codebook first: entries farther from the whole box than another entry is from
its farthest corner cannot win.  A block that only one entry can win is assigned
by its sums alone; the points of the others are compared with their short list.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from threadsift.llm.common import stored
from threadsift.workspace import ship_code

BLOCK = 64
CHUNK_ROWS = 1 << 15
CHUNK_BYTES = 1 << 24
CURVE_BITS = 10


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Places of integer points (rows) along a Hilbert curve through their bounding box."""
    points = points[:, :63]
    dims = points.shape[1]
    if not len(points) or not dims:
        return np.zeros(len(points), np.uint64)
    bits = max(1, min(CURVE_BITS, 63 // dims))
    low = points.min(0)
    shift = max(0, int((points.max(0) - low).max()).bit_length() - bits)
    axes = [((points[:, i] - low[i]) >> shift).astype(np.uint64) for i in range(dims)]
    for bit in range(bits - 1, 0, -1):
        below = np.uint64((1 << bit) - 1)
        for i in range(dims):
            upper = (axes[i] >> np.uint64(bit)) & np.uint64(1) == 1
            swap = np.where(upper, np.uint64(0), (axes[0] ^ axes[i]) & below)
            axes[i] = axes[i] ^ swap
            axes[0] = axes[0] ^ np.where(upper, below, swap)
    for i in range(1, dims):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(len(points), np.uint64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> np.uint64(bit)) & np.uint64(1) == 1, np.uint64((1 << bit) - 1), np.uint64(0))
    keys = np.zeros(len(points), np.uint64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << np.uint64(1)) | (((axis ^ turn) >> np.uint64(bit)) & np.uint64(1))
    return keys


def largest_component(width: int) -> int:
    """Integers beyond this are set to it, so that squared distances of whole vectors fit 63 bits."""
    return 1 << (60 - max(1, width).bit_length()) // 2


def as_integers(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """floor(scale * x) of list rows, filled up with zeros to ``width`` components."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    limit = largest_component(width)
    with np.errstate(over="ignore"):
        whole = np.clip(np.floor(values * scale), -limit, limit).astype(np.int64)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = whole
    return out


def block_chunk(points: np.ndarray, parts: int) -> dict[str, bytes]:
    """The flat blocks of one chunk's vectors: order, sorted points, and boxes with sums, by part."""
    n, width = points.shape
    size = width // parts
    starts = np.arange(0, n, BLOCK)
    kind = next(t for t in (np.int16, np.int32, np.int64) if np.abs(points).max(initial=0) <= np.iinfo(t).max)
    orders, flat, boxes = [], [], []
    for part in range(parts):
        own = points[:, part * size : (part + 1) * size]
        order = np.argsort(hilbert_keys(own), kind="stable")
        own = own[order]
        orders.append(order.astype(np.uint16))
        flat.append(own.astype(kind))
        boxes.append(np.stack([f.reduceat(own, starts) for f in (np.minimum, np.maximum, np.add)]))
    return {
        "order": np.concatenate(orders).tobytes(), "points": np.concatenate(flat).tobytes(),
        "boxes": np.concatenate(boxes).tobytes(), "n": n, "item_bytes": np.dtype(kind).itemsize,
    }


def assign(points: np.ndarray, boxes: np.ndarray, entries: np.ndarray, want_sums: bool):
    """Nearest entry of every point (ties: the lower index).

    ``points`` are one part's sorted points, ``boxes`` its blocks' minima, maxima and
    sums.  Returns counts and sums per entry, or each point's entry and distance.
    """
    (n, size), known = points.shape, len(entries)
    low, high, total = boxes
    sizes = np.diff(np.append(np.arange(0, n, BLOCK), n))
    near, far = np.zeros((2, len(low), known), np.int64)
    for i in range(size):
        below, above = low[:, i, None] - entries[:, i], entries[:, i] - high[:, i, None]
        near += np.maximum(np.maximum(below, above), 0) ** 2
        far += np.maximum(np.abs(below), np.abs(above)) ** 2
    possible = near <= far.min(1, keepdims=True)
    listed = possible.sum(1)
    first = possible.argmax(1)
    choice = np.repeat(first, sizes)
    alone = listed == 1
    open_blocks = np.flatnonzero(~alone)
    # Short lists in ascending order, filled up with entries that cannot win.
    lists = np.argsort(~possible[open_blocks], axis=1, kind="stable")
    for length in sorted({1 << int(k - 1).bit_length() for k in listed[open_blocks]}):
        length = min(length, known)
        now = np.flatnonzero((listed[open_blocks] <= length) & (listed[open_blocks] > length // 2))
        for at in range(0, len(now), 256):
            group = now[at : at + 256]
            blocks, short = open_blocks[group], lists[group, :length]
            rows = np.minimum(blocks[:, None] * BLOCK + np.arange(BLOCK), n - 1)
            distance = np.zeros((len(group), BLOCK, length), np.int64)
            for i in range(size):
                distance += (points[rows, i][:, :, None] - entries[short, i][:, None, :]) ** 2
            distance[np.broadcast_to((np.arange(length) >= listed[blocks][:, None])[:, None], distance.shape)] = np.iinfo(np.int64).max
            choice[rows] = np.take_along_axis(short, distance.argmin(2), 1)
    if not want_sums:
        return choice, ((points - entries[choice]) ** 2).sum(1)
    counts, sums = np.zeros(known, np.int64), np.zeros((known, size), np.int64)
    np.add.at(counts, first[alone], sizes[alone])
    np.add.at(sums, first[alone], total[alone])
    rest = np.repeat(~alone, sizes)
    np.add.at(counts, choice[rest], 1)
    np.add.at(sums, choice[rest], points[rest])
    return counts, sums


def _chunk_parts(chunk: dict, parts: int, width: int):
    """(points, boxes) of each part of a stored chunk."""
    n, size = chunk["n"], width // parts
    points = np.frombuffer(chunk["points"], f"i{chunk['item_bytes']}").reshape(parts, n, size)
    boxes = np.frombuffer(chunk["boxes"], np.int64).reshape(parts, 3, -(-n // BLOCK), size)
    return ((points[p].astype(np.int64), boxes[p]) for p in range(parts))


def _chunks(kept: DataFrame, vector: str, width: int, parts: int, scale: int) -> DataFrame:
    """The table of chunks; ``items`` holds the vectors' other columns."""
    others = [c for c in kept.columns if c != vector]
    rows = kept.select(F.struct(*[kept[c] for c in others]).alias("item"), kept[vector].alias("vector"))
    schema = StructType([
        StructField("items", ArrayType(rows.schema["item"].dataType)),
        *[StructField(name, BinaryType()) for name in ("order", "points", "boxes")],
        StructField("n", LongType()), StructField("item_bytes", LongType()),
    ])
    size = max(1, min(CHUNK_ROWS, CHUNK_BYTES // (8 * max(1, width))))

    def pack(waiting: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(waiting).combine_chunks()
        vectors = table["vector"].combine_chunks()
        items = table["item"].combine_chunks()
        built = block_chunk(as_integers(vectors, width, scale), parts)
        columns = [pa.ListArray.from_arrays(pa.array([0, len(items)], pa.int32()), items)]
        return pa.RecordBatch.from_arrays(columns + [pa.array([v]) for v in built.values()], ["items", *built])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            while batch.num_rows:
                taken = batch.slice(0, size - held)
                waiting.append(taken)
                held += taken.num_rows
                batch = batch.slice(taken.num_rows)
                if held == size:
                    yield pack(waiting)
                    waiting, held = [], 0
        if held:
            yield pack(waiting)

    return rows.mapInArrow(build, schema)


def _totals(chunks: DataFrame, books: np.ndarray, width: int) -> dict[tuple[int, int, int], int]:
    """Sums by (part, entry, component); component -1 holds the number of points."""
    parts, known, size = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, known, size + 1), np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                chunk = batch.slice(i, 1).to_pylist()[0]
                for part, (points, boxes) in enumerate(_chunk_parts(chunk, parts, width)):
                    counts, sums = assign(points, boxes, books[part], want_sums=True)
                    totals[part] += np.column_stack([sums, counts])
        part, entry, component = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(a.astype(np.int64)) for a in (part, entry, component, totals[part, entry, component])],
            ["part", "entry", "component", "total"],
        )

    partial = chunks.select("points", "boxes", "n", "item_bytes").mapInArrow(
        add, "part long, entry long, component long, total long"
    )
    exact = partial.groupBy("part", "entry", "component").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    # One row for each number in the codebooks, whatever the number of vectors.
    return {(r["part"], r["entry"], r["component"]): int(r["total"]) for r in exact.collect()}


def compress_vectors(
    table: DataFrame, vector: str, order_by: Column, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks: integers by part, entry and component.

    The codebooks start as the ``entries`` first vectors by ``order_by`` and are
    refined in ``rounds`` rounds: every part goes to its nearest entry, and an entry
    moves to the floor of its parts' mean; entries without parts stay.

    Columns: ``item`` (the input's other columns, under their own names), ``code``
    (an index below 256 for each part, as two hexadecimal digits) and ``error``
    (squared distance between the integers and their entries).  Null vectors and
    those with a null, NaN or infinite component are left out; repeated rows are
    kept.  Vectors shorter than the longest count as filled up with zeros, as does
    the longest up to a multiple of ``parts``.  Components too large for exact
    64-bit distances (about 2**26 at 64 components, after scaling) are set to the
    largest that fits.  Equal ``order_by`` values are ordered by their vectors.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has room for 1 to 256 entries")
    spark = table.sparkSession
    ship_code(spark)
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    kept = table.where(F.col(vector).isNotNull() & finite)
    longest = kept.agg(F.max(F.size(vector))).first()[0] or 0
    width = -(-longest // parts) * parts
    seeds = kept.orderBy(order_by.asc_nulls_last(), vector).limit(entries).select(vector).collect()
    start = as_integers(pa.array([r[0] for r in seeds], pa.list_(pa.float64())), width, scale)
    books = start.reshape(len(seeds), parts, width // parts).transpose(1, 0, 2).copy()
    chunks = stored(_chunks(kept, vector, width, parts, scale), "vector-chunks")
    for _ in range(rounds if len(seeds) else 0):
        totals = _totals(chunks, books, width)
        for part, entry, component in totals:
            if component < books.shape[2]:
                continue
            n = totals[part, entry, component]
            books[part, entry] = [totals.get((part, entry, i), 0) // n for i in range(books.shape[2])]
    return _codes(chunks, books, width), books


def _codes(chunks: DataFrame, books: np.ndarray, width: int) -> DataFrame:
    parts = len(books)
    item = chunks.schema["items"].dataType.elementType
    schema = StructType([StructField("item", item), StructField("code", StringType()), StructField("error", LongType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                chunk = row.select(["order", "points", "boxes", "n", "item_bytes"]).to_pylist()[0]
                n = chunk["n"]
                order = np.frombuffer(chunk["order"], np.uint16).reshape(parts, n)
                codes, errors = np.zeros((n, parts), np.uint8), np.zeros(n, np.int64)
                for part, (points, boxes) in enumerate(_chunk_parts(chunk, parts, width)):
                    choice, distance = assign(points, boxes, books[part], want_sums=False)
                    codes[order[part], part] = choice
                    errors[order[part]] += distance
                digits = pa.py_buffer(codes.tobytes().hex().encode())
                ends = pa.py_buffer(np.arange(0, 2 * parts * n + 1, 2 * parts, dtype=np.int32).tobytes())
                text = pa.StringArray.from_buffers(n, ends, digits)
                yield pa.RecordBatch.from_arrays([row["items"].flatten(), text, pa.array(errors)], ["item", "code", "error"])

    return chunks.mapInArrow(encode, schema)


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of the codebooks' decimal integers by part, entry and component, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
