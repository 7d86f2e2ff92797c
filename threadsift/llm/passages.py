"""Removal of long passages that an earlier document already holds.

A byte goes if some string of ``length`` bytes that covers it also starts in a
document with a smaller id.  Three steps find these strings without comparing
documents with each other:

1. Every string of ``length`` bytes has an anchor, the 16 bytes in it with the
   least hash, so equal strings have equal anchors.  Anchors that occur in one
   document only are put aside.
2. The text around the remaining anchors is sent to the shard that owns the
   anchor.  The shard keeps each distinct text once, builds run-length
   compressed indexes over them (see ``run_index``) and streams the texts
   through, which tells the first owner of every string.
3. The answers meet the documents again, and what an earlier document owns goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from threadsift.llm.chunks import by_shard, chunk_number, meet, runs, shard_count, unpacked
from threadsift.llm.run_index import RunIndex
from threadsift.workspace import ship_code

GRAM = 16  # bytes of an anchor
LENGTH = 50
#: Documents are looked through, and texts indexed, this many bytes at a time.
BLOCK, INDEX_BLOCK = 1 << 22, 1 << 18
_NOBODY = np.iinfo(np.int64).max
_MIX, _MIX_TOO = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(29)
#: Anchors are chosen for this many windows at a time, which fit a processor's cache.
_PIECE, _LOW = 1 << 15, np.uint64(0xFFFFFFFF)


def _mix(x: np.ndarray) -> np.ndarray:
    x = x * _MIX
    x ^= x >> _SHIFT
    return x


def _words(data: bytes) -> np.ndarray:
    """The eight bytes from each place on as one integer, without a copy."""
    return np.ndarray(max(len(data) - 7, 0), dtype="<u8", buffer=data, strides=1)


class Stretches:
    """Runs of neighbouring windows with the same anchor, in some documents joined to ``data``.

    ``first`` and ``last`` are the places of a run's first and last window;
    ``anchor`` is the anchor's hash and ``document`` the number of its document.
    """

    def __init__(self, texts: list[bytes], length: int):
        self.data = b"".join(texts)
        self.bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        windows = len(self.data) - length + 1
        # Runs also end with a document, and where its windows begin to reach into the next one.
        breaks = np.sort(np.append(self.bounds[:-1], np.maximum(self.bounds[1:] - length + 1, self.bounds[:-1])))
        words, before = _words(self.data), -1
        firsts, anchors = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.uint64)]
        for begin in range(0, windows, _PIECE):
            here = min(_PIECE, windows - begin)
            own = words[begin : begin + here + length - 8].copy()
            grams = own[:-8] * _MIX
            grams += own[8:] * _MIX_TOO
            # The upper half orders the grams; the place in the low half picks the leftmost of equal ones.
            least = grams & np.uint64(0xFFFFFFFF00000000)
            least |= np.arange(len(grams), dtype=np.uint64)
            span, reach = length - GRAM + 1, 1
            while 2 * reach <= span:
                least = np.minimum(least[:-reach], least[reach:])
                reach *= 2
            if span > reach:
                least = np.minimum(least[: reach - span], least[span - reach :])
            new = np.empty(here, dtype=bool)
            new[0] = begin + int(least[0] & _LOW) != before
            np.not_equal(least[1:], least[:-1], out=new[1:])
            low, high = np.searchsorted(breaks, [begin, begin + here])
            new[breaks[low:high] - begin] = True
            before = begin + int(least[-1] & _LOW)
            first = np.flatnonzero(new)
            firsts.append(first + begin)
            anchors.append(grams[(least[first] & _LOW).astype(np.int64)])
        first = np.concatenate(firsts)
        last = np.append(first[1:], windows) - 1 if len(first) else first
        document = np.searchsorted(self.bounds, first, "right") - 1
        whole = first + length <= self.bounds[document + 1]
        self.first, self.last, self.document = first[whole], last[whole], document[whole]
        self.anchor = np.concatenate(anchors)[whole]

    def names(self, chosen: np.ndarray, length: int) -> np.ndarray:
        """A hash of the whole text of each chosen stretch."""
        first, last = self.first[chosen], self.last[chosen]
        name = _mix((last - first).astype(np.uint64) + np.uint64(1))
        if not len(name):
            return name
        end, words = last + length, _words(self.data).copy()
        for at in range(0, length - 7, 8):
            name = _mix(name ^ words[first + at])
            name = _mix(name ^ words[end - 8 - at])
        return name


def _blocks(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    begin, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > BLOCK:
            yield begin, i
            begin, size = i, 0
        size += len(text)
    if texts:
        yield begin, len(texts)


def _record(columns: dict[str, list], schema: pa.Schema) -> pa.Table:
    return pa.table([pa.array(columns[f.name], f.type) for f in schema], schema=schema)


_ASKED_ANCHORS = pa.schema([("shard", pa.int32()), ("chunk", pa.int64()), ("anchors", pa.binary())])
_ASKED_TEXTS = pa.schema(
    [("shard", pa.int32()), ("chunk", pa.int64())]
    + [(name, pa.binary()) for name in ("anchors", "names", "owners", "sizes", "texts")]
)
_OWNED = pa.schema([("chunk", pa.int64())] + [(name, pa.binary()) for name in ("names", "begins", "ends", "owners")])
_FLAG = np.uint64(1)


def _packed(keys: np.ndarray) -> bytes:
    """Ascending keys in few bytes: their count, then their differences, compressed byte position by byte position."""
    steps = np.diff(keys, prepend=np.uint64(0))
    planes = steps.view("u1").reshape(-1, 8).T.tobytes()
    return len(keys).to_bytes(4, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked_keys(cell: bytes) -> np.ndarray:
    n = int.from_bytes(cell[:4], "little")
    planes = np.frombuffer(pa.decompress(cell[4:], 8 * n, "zstd"), dtype="u1").reshape(8, n)
    return np.cumsum(np.ascontiguousarray(planes.T).view("u8").ravel(), dtype="u8")


def _ask_anchors(batches: Iterator[pa.RecordBatch], shards: int, length: int) -> Iterator[pa.RecordBatch]:
    """Each chunk's distinct anchors; the lowest bit tells that two of its documents hold one."""
    for batch in batches:
        chunks, owners = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        for begin, end in runs(chunks):
            texts = [t.as_py().encode() for t in batch.column(2)[begin:end]]
            found, owner = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for a, b in _blocks(texts):
                s = Stretches(texts[a:b], length)
                found.append(s.anchor)
                owner.append(owners[begin + a : begin + b][s.document])
            anchors, held = np.concatenate(found) & ~_FLAG, np.concatenate(owner)
            order = np.argsort(anchors)
            anchors, held = anchors[order], held[order]
            start = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]])) if len(anchors) else []
            if not len(start):
                continue
            shared = np.maximum.reduceat(held, start) != np.minimum.reduceat(held, start)
            keys = anchors[start] | shared.astype(np.uint64)
            rows: dict[str, list] = {"shard": [], "chunk": [], "anchors": []}
            for shard, at in by_shard(keys, shards):
                rows["shard"].append(shard)
                rows["chunk"].append(int(chunks[begin]))
                rows["anchors"].append(_packed(keys[at]))
            yield from _record(rows, _ASKED_ANCHORS).to_batches()


def _answer_anchors(asked: pa.Table) -> pa.Table:
    """To each chunk, those of its anchors that several documents hold."""
    cells = [_unpacked_keys(cell.as_py()) for cell in asked["anchors"]]
    keys, bounds = np.concatenate(cells), np.cumsum([0, *map(len, cells)])
    anchors = np.sort(keys & ~_FLAG)
    twice = anchors[1:][anchors[1:] == anchors[:-1]]
    shared = np.unique(np.concatenate([twice, keys[keys & _FLAG > 0] & ~_FLAG]))
    keys = keys & ~_FLAG
    at = np.searchsorted(shared, keys)
    held = shared[np.minimum(at, len(shared) - 1)] == keys if len(shared) else np.zeros(len(keys), dtype=bool)
    answers = [keys[a:b][held[a:b]].tobytes() for a, b in zip(bounds, bounds[1:])]
    return pa.table({"chunk": asked["chunk"], "anchors": pa.array(answers, pa.binary())})


def _places(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of many stretches, one after the other."""
    return np.repeat(begins - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))


def _cut(data: bytes, begins: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """The bytes of many stretches."""
    return [data[a:b] for a, b in zip(begins.tolist(), (begins + sizes).tolist())]


def _ask_texts(documents: pa.Table, answered: pa.Table, shards: int, length: int) -> pa.Table:
    """The distinct texts around a chunk's shared anchors, each with its first owner in the chunk."""
    shared = np.sort(unpacked(answered["anchors"], "u8")[0])
    owners = documents["owner"].to_numpy()
    texts = [t.as_py().encode() for t in documents["text"]]
    rows: dict[str, list] = {f.name: [] for f in _ASKED_TEXTS}
    for begin, end in _blocks(texts) if len(shared) else ():
        s = Stretches(texts[begin:end], length)
        anchor = s.anchor & ~_FLAG
        chosen = np.flatnonzero(shared[np.minimum(np.searchsorted(shared, anchor), len(shared) - 1)] == anchor)
        names = s.names(chosen, length)
        order = np.lexsort((owners[begin:end][s.document[chosen]], names))
        names, chosen = names[order], chosen[order]
        once = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]])) if len(names) else []
        names, chosen = names[once], chosen[once]
        for shard, at in by_shard(anchor[chosen], shards):
            part = chosen[at]
            sizes = s.last[part] - s.first[part] + length
            rows["shard"].append(shard)
            rows["chunk"].append(documents["chunk"][0].as_py())
            rows["anchors"].append(anchor[part].tobytes())
            rows["names"].append(names[at].tobytes())
            rows["owners"].append(owners[begin:end][s.document[part]].tobytes())
            rows["sizes"].append(sizes.astype(np.uint32).tobytes())
            rows["texts"].append(pa.compress(b"".join(_cut(s.data, s.first[part], sizes)), "zstd", asbytes=True))
    return _record(rows, _ASKED_TEXTS)


def _answer_texts(asked: pa.Table, length: int) -> pa.Table:
    """For every text a chunk asked about: stretches of windows and who owned them first."""
    names, bounds = unpacked(asked["names"], "u8")
    anchors, owners, sizes = (unpacked(asked[c], t)[0] for c, t in (("anchors", "u8"), ("owners", "i8"), ("sizes", "u4")))
    sizes = sizes.astype(np.int64)
    cells = np.diff(np.concatenate([[0], np.cumsum(sizes)])[bounds]).tolist()
    texts = b"".join([pa.decompress(cell.as_py(), size, "zstd", asbytes=True) for cell, size in zip(asked["texts"], cells)])
    distinct, first, inverse = np.unique(names, return_index=True, return_inverse=True)
    owner = np.full(len(distinct), _NOBODY)
    np.minimum.at(owner, inverse, owners)
    begins, sizes = (np.cumsum(sizes) - sizes)[first], sizes[first]
    order = np.argsort(anchors[first], kind="stable")  # equal windows have equal anchors, so they stay together
    anchors = anchors[first][order]
    new = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]])) if len(anchors) else np.empty(0, np.int64)
    block = np.cumsum(sizes[order] + 1)[np.append(new[1:], len(anchors)) - 1] // INDEX_BLOCK if len(anchors) else new
    parts: list[tuple[np.ndarray, ...]] = []
    for a, b in runs(block):
        inside = order[new[a] : new[b] if b < len(new) else len(order)]
        ends = np.cumsum(sizes[inside] + 1) - 1
        joined = np.frombuffer(bytes(1).join([*_cut(texts, begins[inside], sizes[inside]), b""]), dtype=np.uint8)
        string, window, held = RunIndex(joined, ends, owner[inside], length).first_owners()
        cut = np.flatnonzero(np.concatenate([[True], (string[1:] != string[:-1]) | (held[1:] != held[:-1])]))
        stop = window[np.append(cut[1:], len(window)) - 1] + 1
        parts.append((inside[string[cut]], window[cut], stop, held[cut]))
    rows: dict[str, list] = {f.name: [] for f in _OWNED}
    if parts:
        string, begin, end, held = (np.concatenate(p) for p in zip(*parts))
        sort = np.argsort(string, kind="stable")
        string, begin, end, held = string[sort], begin[sort], end[sort], held[sort]
        high = np.cumsum(np.bincount(string, minlength=len(distinct)))
        low = np.append(0, high[:-1])
        for chunk, a, b in zip(asked["chunk"].to_pylist(), bounds, bounds[1:]):
            wanted = inverse[a:b]
            entries = _places(low[wanted], (high - low)[wanted])
            rows["chunk"].append(chunk)
            rows["names"].append(distinct[string[entries]].tobytes())
            rows["begins"].append(begin[entries].astype(np.uint32).tobytes())
            rows["ends"].append(end[entries].astype(np.uint32).tobytes())
            rows["owners"].append(held[entries].tobytes())
    return _record(rows, _OWNED)


def _remove(documents: pa.Table, answered: pa.Table, length: int) -> Iterator[tuple[bytes, int, int]]:
    """Per document: the bytes that stay, how many go, and in how many pieces."""
    names, begins, ends, held = (
        unpacked(answered[c], t)[0] for c, t in (("names", "u8"), ("begins", "u4"), ("ends", "u4"), ("owners", "i8"))
    )
    order = np.argsort(names, kind="stable")
    names, begins, ends, held = names[order], begins[order].astype(np.int64), ends[order].astype(np.int64), held[order]
    distinct, start, counts = np.unique(names, return_index=True, return_counts=True)
    owners = documents["owner"].to_numpy()
    texts = [t.as_py().encode() for t in documents["text"]]
    for first, last in _blocks(texts):
        s = Stretches(texts[first:last], length)
        own = s.names(np.arange(len(s.first)), length)
        at = np.searchsorted(distinct, own)
        known = np.flatnonzero(at < len(distinct))
        known = known[distinct[at[known]] == own[known]]
        entries = _places(start[at[known]], counts[at[known]])
        stretch = np.repeat(known, counts[at[known]])
        earlier = held[entries] < owners[first:last][s.document[stretch]]
        entries, stretch = entries[earlier], stretch[earlier]
        change = np.zeros(len(s.data) + 1, dtype=np.int32)
        np.add.at(change, s.first[stretch] + begins[entries], 1)
        np.add.at(change, s.first[stretch] + ends[entries] - 1 + length, -1)
        gone = np.cumsum(change[:-1]) > 0
        data = np.frombuffer(s.data, dtype=np.uint8)
        for a, b in zip(s.bounds, s.bounds[1:]):
            part = gone[a:b]
            if not part.any():
                yield s.data[a:b], 0, 0
            else:
                yield data[a:b][~part].tobytes(), int(part.sum()), int(part[0]) + int(np.count_nonzero(part[1:] & ~part[:-1]))


def remove_repeats(docs: DataFrame, length: int = LENGTH, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Take out of every text what a document with a smaller id holds in ``length`` bytes or more.

    Returns one row per document: ``doc`` (its columns but the text), ``kept``
    (the remaining UTF-8 bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.
    Strings are judged on the input, so of several copies the first stays whole.
    Null counts as empty.  Rows with equal ids do not affect each other; rows
    without an id come after all others.
    """
    if length < GRAM + 8:
        raise ValueError(f"length has to be at least {GRAM + 8}")
    spark = docs.sparkSession
    ship_code(spark)
    shards = shard_count(spark)
    rest = [docs[c] for c in docs.columns if c != text_col]
    chunked = docs.select(
        chunk_number().alias("chunk"),
        F.coalesce(docs[id_col].cast("long"), F.lit(_NOBODY)).alias("owner"),
        F.coalesce(docs[text_col], F.lit("")).alias("text"),
        F.struct(*rest).alias("doc"),
    )

    def ask_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _ask_anchors(batches, shards, length)

    def ask_texts(documents: pa.Table, answered: pa.Table) -> pa.Table:
        return _ask_texts(documents, answered, shards, length)

    def answer_texts(asked: pa.Table) -> pa.Table:
        return _answer_texts(asked, length)

    def remove(documents: pa.Table, answered: pa.Table) -> pa.Table:
        kept, removed, spans = zip(*_remove(documents, answered, length)) if len(documents) else ((), (), ())
        return pa.table(
            {
                "doc": documents["doc"],
                "kept": pa.array(kept, pa.binary()),
                "n_removed": pa.array(removed, pa.int64()),
                "n_spans": pa.array(spans, pa.int64()),
            }
        )

    anchors = chunked.select("chunk", "owner", "text").mapInArrow(ask_anchors, "shard int, chunk long, anchors binary")
    shared = anchors.groupBy("shard").applyInArrow(_answer_anchors, "chunk long, anchors binary")
    asked = meet(
        chunked,
        shared,
        ask_texts,
        "shard int, chunk long, anchors binary, names binary, owners binary, sizes binary, texts binary",
    )
    owned = asked.groupBy("shard").applyInArrow(
        answer_texts, "chunk long, names binary, begins binary, ends binary, owners binary"
    )
    schema = StructType(
        [
            chunked.schema["doc"],
            StructField("kept", BinaryType()),
            StructField("n_removed", LongType()),
            StructField("n_spans", LongType()),
        ]
    )
    result = meet(chunked, owned, remove, schema)
    return result.withColumn("n_bytes", F.length("kept") + F.col("n_removed"))


def drop_repeats(docs: DataFrame, length: int = LENGTH, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The documents with repeated passages taken out of their text, columns unchanged.

    Characters of which only some bytes remain are dropped.  A null text stays null.
    """
    marked = docs.withColumn("_null_text", docs[text_col].isNull())
    cleaned = remove_repeats(marked, length, text_col, id_col)
    # Bytes of cut characters become replacement characters and go; those of the text itself are kept aside.
    broken, aside = F.lit("\N{REPLACEMENT CHARACTER}"), F.lit("\uffff\ufffe\uffff")
    bytes_left = F.col("kept").cast("string")
    mended = F.replace(F.replace(F.make_valid_utf8(F.replace(bytes_left, broken, aside)), broken), aside, broken)
    text = F.when(~F.col("doc._null_text"), F.when(F.col("n_removed") == 0, bytes_left).otherwise(mended))
    return cleaned.select(*[(text.alias(c) if c == text_col else F.col(f"doc.`{c}`")) for c in docs.columns])
