"""Language-model scores by prediction by partial matching over bytes.

The model is a trie of byte contexts, trained on a corpus.  A symbol is
predicted by the longest context that the trie holds; if that context has never
seen it, an escape is paid and the next shorter context predicts it, without the
symbols that the longer one would have predicted (symbol exclusion).  A
document's score is the sum of these code lengths.

A text is coded as its lower-cased words with single spaces between them and an
end symbol, so scores are comparable with those of a model over words.

The trie of a large corpus is held in shards.  A shard owns all contexts that
end in the same few bytes, so it predicts on its own whatever follows them; only
the shortest contexts, of which there are few, are known to every shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadsift.llm.chunks import by_shard, unpacked
from threadsift.llm.common import stored
from threadsift.workspace import ship_code

#: Bytes of context, and the end symbol (white space, so no word holds it).
ORDER = 5
END = b"\n"
#: What each seen symbol gives up of its count, to estimate the escape.
DISCOUNT = 0.5
#: Contexts of up to this many bytes are known to every shard; a longer one is owned by its last bytes, one more.
SHARED = 2


def normal_form(text: str) -> bytes:
    return b" ".join(text.encode().lower().split()) + END


def _codes(data: bytes, order: int = ORDER) -> np.ndarray:
    """For every byte after the first ``order``: context and symbol as one integer, the symbol on top."""
    n = len(data) - order
    padded = data + bytes(8)
    codes = np.empty(-(-n // 8) * 8, dtype="<u8")
    for i in range(8):
        part = codes[i::8]
        part[:] = np.frombuffer(padded + bytes(64), dtype="<u8", count=len(part), offset=i)
    return codes[:n] & np.uint64((1 << 8 * (order + 1)) - 1)


class _Table:
    """Finds integers among a fixed set: a list by hash, with the start of each hash value."""

    MIX = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, keys: np.ndarray):
        bits = max(4, int(len(keys)).bit_length() + 1)
        self.shift = np.uint64(64 - bits)
        place = (keys * self.MIX) >> self.shift
        self.order = np.argsort(place, kind="stable")
        self.keys = np.append(keys[self.order], np.uint64(0))
        self.starts = np.searchsorted(place[self.order], np.arange((1 << bits) + 1, dtype=np.uint64)).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's position in ``self.order``, or -1."""
        place = ((keys * self.MIX) >> self.shift).astype(np.int64)
        at, end = self.starts[place], self.starts[place + 1]
        found = np.where((self.keys[at] == keys) & (at < end), at, -1)
        open_ = np.flatnonzero((found < 0) & (at + 1 < end))
        while len(open_):
            at[open_] += 1
            here = at[open_]
            hit = self.keys[here] == keys[open_]
            found[open_[hit]] = here[hit]
            open_ = open_[~hit & (here + 1 < end[open_])]
        return found


class ContextTrie:
    """A trained model.

    ``grams`` are codes of some context bytes and a symbol, ``lengths`` how many
    bytes of context each has, ``counts`` how often each occurs.
    """

    def __init__(self, grams: np.ndarray, lengths: np.ndarray, counts: np.ndarray, order: int = ORDER):
        self.order = order
        self.symbols: list[_Table] = []  # by context length: the symbols seen after each context
        self.contexts: list[_Table] = []
        self.log_count: list[np.ndarray] = []
        self.direct: list[np.ndarray] = []  # log probability without exclusion
        self.total: list[np.ndarray] = []  # of each context: log count, and log escape
        self.escape: list[np.ndarray] = []
        self.total_below: list[np.ndarray] = []  # the same for its shorter context, without what it has seen
        self.escape_below: list[np.ndarray] = []
        shorter = None
        for length in range(order + 1):
            # A shorter context counts in how many longer ones a symbol follows it, not how often:
            # it is asked only where those fail.
            own = lengths == length
            longer = np.unique(grams[lengths > length] >> (8 * (lengths[lengths > length] - length - 1)).astype(np.uint64))
            every = np.concatenate([grams[own], longer >> np.uint64(8)])
            codes, inverse = np.unique(every, return_inverse=True)
            weights = np.concatenate([counts[own], np.ones(len(longer), dtype=np.int64)])
            n = np.bincount(inverse, weights=weights, minlength=len(codes))
            context = codes & np.uint64((1 << 8 * length) - 1)
            names, inverse = np.unique(context, return_inverse=True)
            total, kinds = np.bincount(inverse, weights=n, minlength=len(names)), np.bincount(inverse, minlength=len(names))
            table, holders = _Table(codes), _Table(names)
            with np.errstate(divide="ignore"):
                direct = np.log10(n - DISCOUNT) - np.log10(total)[inverse]
                if shorter is not None:
                    # What the shorter context still predicts once this one's symbols are excluded.
                    below_table, below_names, below_n, below_total, below_kinds = shorter
                    seen = np.bincount(inverse, weights=below_n[below_table.order[below_table.find(codes >> np.uint64(8))]], minlength=len(names))
                    up = below_names.order[below_names.find(names >> np.uint64(8))]
                    left, left_kinds = below_total[up] - seen, below_kinds[up] - kinds
                    self.total_below.append(np.log10(np.maximum(left, 1))[holders.order])
                    self.escape_below.append(
                        np.where(left > 0, np.log10(DISCOUNT * np.maximum(left_kinds, 1) / np.maximum(left, 1)), 0.0)[holders.order]
                    )
                else:
                    self.total_below.append(np.zeros(len(names)))
                    self.escape_below.append(np.zeros(len(names)))
                self.total.append(np.log10(total)[holders.order])
                self.escape.append((np.log10(DISCOUNT * kinds) - np.log10(total))[holders.order])
            self.symbols.append(table)
            self.contexts.append(holders)
            self.log_count.append(np.log10(n - DISCOUNT)[table.order])
            self.direct.append(direct[table.order].astype(np.float32))
            shorter = (table, holders, n, total, kinds)
        for table in self.symbols + self.contexts:
            del table.order  # needed to build only
        for logs in (self.log_count, self.total, self.escape, self.total_below, self.escape_below):
            logs[:] = [values.astype(np.float32) for values in logs]
        self.kinds = int(shorter is not None and len(self.symbols[0].keys) - 1)

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """log10 of the probability of each symbol after its context."""
        result = np.zeros(len(codes))
        at = self.symbols[self.order].find(codes)
        hit = at >= 0
        result[hit] = self.direct[self.order][at[hit]]
        rest = np.flatnonzero(~hit)
        codes = codes[rest]
        value = np.zeros(len(rest))
        below = np.full(len(rest), -1)  # the longer context just escaped from, if any
        for length in range(self.order, -1, -1):
            if not len(rest):
                break
            code = codes >> np.uint64(8 * (self.order - length))
            holder = self.contexts[length].find(code & np.uint64((1 << 8 * length) - 1))
            at = self.symbols[length].find(code)
            first = (below < 0) & (holder >= 0)
            after = below >= 0
            total, escape = np.zeros(len(rest)), np.zeros(len(rest))
            total[first], escape[first] = self.total[length][holder[first]], self.escape[length][holder[first]]
            if length < self.order:
                total[after] = self.total_below[length + 1][below[after]]
                escape[after] = self.escape_below[length + 1][below[after]]
            hit = at >= 0
            result[rest[hit]] = value[hit] + self.log_count[length][at[hit]] - total[hit]
            miss = ~hit
            value = (value + escape)[miss]
            rest, codes, below = rest[miss], codes[miss], holder[miss]
        if len(rest):  # never seen at all: any of the remaining bytes
            result[rest] = value - np.log10(max(1, 256 - self.kinds))
        return result


class KnownCodes:
    """Log probabilities of a fixed set of codes."""

    def __init__(self, codes: np.ndarray, logs: np.ndarray):
        self.table = _Table(codes)
        self.logs = np.append(logs[self.table.order], 0.0)  # the last is for codes between texts

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        return self.logs[self.table.find(codes)]


def text_scores(model: ContextTrie | KnownCodes, texts: list[bytes], order: int = ORDER, block: int = 1 << 19) -> np.ndarray:
    """log10 probability of each coded text."""
    out = np.zeros(len(texts))
    begin = 0
    while begin < len(texts):  # several short texts at a time, long ones in blocks
        end, size = begin, 0
        while end < len(texts) and (end == begin or size + len(texts[end]) <= block):
            size += len(texts[end])
            end += 1
        joined = END * order + (END * order).join(texts[begin:end])
        logs = np.concatenate(
            [model.log_probabilities(_codes(joined[i : i + block + order], order)) for i in range(0, len(joined) - order, block)]
        )
        lengths = np.array([len(t) for t in texts[begin:end]])
        starts = np.concatenate([[0], np.cumsum(lengths[:-1] + order)])
        sums = np.concatenate([[0.0], np.cumsum(logs)])
        out[begin:end] = sums[starts + lengths] - sums[starts]
        begin = end
    return out


def count_grams(texts: list[bytes], order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in some coded texts, and their counts."""
    codes = _codes(END * order + (END * order).join(texts), order)
    # Joined texts are apart by end symbols only; what predicts those between texts is left out.
    lengths = np.array([len(t) for t in texts])
    inner = np.ones(len(codes), dtype=bool)
    gaps = np.cumsum(lengths + order)[:-1] - order
    inner[(gaps[:, None] + np.arange(order)).ravel()] = False
    return np.unique(codes[inner], return_counts=True)


def distinct(codes: np.ndarray) -> np.ndarray:
    """The distinct codes in ascending order; for these, sorting is much faster than ``np.unique`` alone."""
    codes = np.sort(codes)
    return codes[np.concatenate([[True], codes[1:] != codes[:-1]])] if len(codes) else codes


def distinct_grams(texts: list[bytes], order: int = ORDER, block: int = 1 << 20) -> np.ndarray:
    """All distinct codes in some coded texts, in ascending order."""
    found = []
    begin = size = 0
    for end, text in enumerate(texts, 1):
        size += len(text)
        if size > block or end == len(texts):
            found.append(count_grams(texts[begin:end], order)[0])
            begin, size = end, 0
    return distinct(np.concatenate(found)) if found else np.empty(0, dtype=np.uint64)


def grams_by_shard(codes: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of the codes whose contexts each shard owns."""
    ending = (codes >> np.uint64(8 * (ORDER - SHARED - 1))) & np.uint64((1 << 8 * (SHARED + 1)) - 1)
    return by_shard(ending * _Table.MIX, shards)


def _summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes, inverse = np.unique(codes, return_inverse=True)
    return codes, np.bincount(inverse, weights=counts, minlength=len(codes)).astype(np.int64)


def _follows(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the longest shared contexts, and in how many contexts one byte longer each occurs."""
    return np.unique(distinct(grams >> np.uint64(8 * (ORDER - SHARED - 1))) >> np.uint64(8), return_counts=True)


def count_contexts(docs: DataFrame, shards: int, text_col: str = "text") -> DataFrame:
    """Count the contexts of all texts: one row per shard, with its codes and their counts packed."""
    ship_code(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts: list[bytes] = []
        size = held = 0
        parts: list[tuple[np.ndarray, np.ndarray]] = []  # counts of a few texts each

        def dealt() -> pa.RecordBatch:
            codes, n = _summed(*map(np.concatenate, zip(*parts)))
            rows = [(shard, codes[at].tobytes(), n[at].tobytes()) for shard, at in grams_by_shard(codes, shards)]
            shard, codes, n = zip(*rows)
            return pa.record_batch([pa.array(shard, pa.int32()), pa.array(codes), pa.array(n)], names=["shard", "codes", "n"])

        for batch in batches:
            for text in batch.column(0):
                texts.append(normal_form(text.as_py()))
                size += len(texts[-1])
                if size > 1_000_000:
                    parts.append(count_grams(texts))
                    held += len(parts[-1][0])
                    texts, size = [], 0
                if held > 2_000_000:
                    parts = [_summed(*map(np.concatenate, zip(*parts)))]
                    held = len(parts[0][0])
                    if held > 1_000_000:
                        yield dealt()
                        parts, held = [], 0
        if texts:
            parts.append(count_grams(texts))
        if parts:
            yield dealt()

    def total(counted: pa.Table) -> pa.Table:
        codes, n = _summed(unpacked(counted["codes"], "u8")[0], unpacked(counted["n"], "i8")[0])
        return pa.table({"shard": counted["shard"][:1], "codes": [codes.tobytes()], "n": [n.tobytes()]})

    texts = docs.select(F.coalesce(docs[text_col], F.lit("")).alias("text"))
    row = "shard int, codes binary, n binary"
    return stored(texts.mapInArrow(count, row).groupBy("shard").applyInArrow(total, row), "contexts")


def shared_contexts(contexts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """What every shard has to know of the others: codes of the longest shared contexts, and their counts."""

    def follows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell in batch.column(0):
                codes, n = _follows(np.frombuffer(cell.as_py(), dtype="u8"))
                yield pa.record_batch([pa.array(codes.view(np.int64)), pa.array(n)], names=["code", "n"])

    counted = contexts.select("codes").mapInArrow(follows, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    table = counted.toArrow().sort_by("code")
    return table["code"].to_numpy().astype(np.uint64), table["n"].to_numpy().astype(np.int64)


def shard_trie(grams: np.ndarray, counts: np.ndarray, shared: tuple[np.ndarray, np.ndarray]) -> ContextTrie:
    """The model for the contexts of one shard; it predicts as the trie of the whole corpus does."""
    codes, elsewhere = shared[0], shared[1].copy()
    own, here = _follows(grams)
    elsewhere[np.searchsorted(codes, own)] -= here  # the trie counts the shard's own again
    lengths = np.repeat([ORDER, SHARED], [len(grams), len(codes)])
    return ContextTrie(np.concatenate([grams, codes]), lengths, np.concatenate([counts, elsewhere]))
