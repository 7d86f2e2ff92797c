"""A run-length compressed index over many short strings.

The strings are sorted by all their suffixes; the bytes that precede the sorted
suffixes (the Burrows-Wheeler transform) form long runs where strings repeat.
Only the runs are kept, with one sample at each end of a stretch of suffixes that
share their first ``length`` bytes: the smallest owner of a string that holds
them.  Walking a string backwards through the runs then tells, for each of its
windows of ``length`` bytes, who owned that window first.
"""

from __future__ import annotations

import numpy as np

#: Up to this many bits of a position, two ranks and a position fit one integer.
_SMALL = 21


def _begins(values: np.ndarray) -> np.ndarray:
    """Marks where a value differs from the one before."""
    new = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return new


def _order(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions ordered by (high, low), and a mark where a new pair begins."""
    n = len(high)
    if n and max(int(high.max()), int(low.max()), n) < 1 << _SMALL:
        packed = np.sort((((high << _SMALL) | low) << _SMALL) | np.arange(n))
        return packed & ((1 << _SMALL) - 1), _begins(packed >> _SMALL)
    order = np.lexsort((low, high))
    return order, _begins(high[order]) | _begins(low[order])


def _first_letters(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Positions ordered by the letters from there on, as many as fit one integer with the position; also their number."""
    n = len(text)
    used = np.bincount(text) > 0
    letters = np.cumsum(used)[text].astype(np.uint64)  # zero is left for places behind the end
    bits, place = int(used.sum()).bit_length(), n.bit_length()
    step = min((64 - place) // bits, length)
    letters = np.append(letters, np.zeros(step, dtype=np.uint64))
    keys = letters[:n].copy()
    for i in range(1, step):
        keys <<= np.uint64(bits)
        keys |= letters[i : n + i]
    keys <<= np.uint64(place)
    keys |= np.arange(n, dtype=np.uint64)
    keys.sort()
    return (keys & np.uint64((1 << place) - 1)).astype(np.int64), _begins(keys >> np.uint64(place)), step


def sort_suffixes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, int, np.ndarray]:
    """All suffixes in order, by comparing twice as many bytes each round.

    Returns the positions in order, each position's row, and for the most bytes
    compared that are no more than ``length``: their number and the row at which
    the suffixes equal in them begin, by position.
    """
    n = len(text)
    order, new, step = _first_letters(text, length)
    start = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank = np.empty(n, dtype=np.int64)  # the first row of the suffixes not yet told apart
    rank[order] = start
    width, shared = 0, np.zeros(n, dtype=np.int64)
    tied = np.flatnonzero(~(new & np.append(new[1:], True)))
    while True:
        if step <= length:
            width, shared = step, rank.copy()
        if not len(tied):
            return order, rank, width, shared
        places = order[tied]
        after = np.where(places + step < n, rank[np.minimum(places + step, n - 1)] + 1, 0)
        sort, new = _order(start[tied], after)  # groups keep their rows, only their insides move
        places = places[sort]
        order[tied] = places
        start[tied] = np.maximum.accumulate(np.where(new, tied, 0))
        rank[places] = start[tied]
        tied = tied[~(new & np.append(new[1:], True))]
        step *= 2


class _Stretches:
    """Rows cut into stretches: one bit a row, and the number of stretches begun before every 64 rows."""

    def __init__(self, starts: np.ndarray, n: int):
        marks = np.zeros(n // 64 * 64 + 64, dtype=np.uint8)
        marks[starts] = 1
        self.bits = np.packbits(marks, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)[:-1]])

    def of(self, rows: np.ndarray) -> np.ndarray:
        """The number of the stretch that each row is in."""
        word = rows >> 6
        upto = self.bits[word] << (63 - (rows & 63)).astype(np.uint64)
        return self.before[word] + np.bitwise_count(upto) - 1


class RunIndex:
    """``text`` holds the strings, each closed by one more byte; ``ends`` are the places of those."""

    def __init__(self, text: np.ndarray, ends: np.ndarray, owners: np.ndarray, length: int):
        if length < 4:
            raise ValueError("windows have at least 4 bytes")
        n = len(text)
        self.length, self.ends = length, ends
        text = text.astype(np.int16) + 2  # one marks ends alone, whatever bytes the strings hold
        text[ends] = 1
        order, row, width, shared = sort_suffixes(text, length)
        before = text[order - 1]
        edge = np.concatenate([[0], np.flatnonzero(before[1:] != before[:-1]) + 1])
        self.runs = _Stretches(edge, n)
        heads, sizes = before[edge], np.diff(np.append(edge, n))
        by_byte = np.argsort(heads, kind="stable")
        # How far a run's rows are from those of the suffixes that are one byte longer.
        self.step = np.empty(len(edge), dtype=np.int64)
        self.step[by_byte] = np.concatenate([[0], np.cumsum(sizes[by_byte])[:-1]])
        self.step -= edge
        self.end_rows = row[ends]

        # Neighbours share ``length`` bytes if their first and their last ``width`` of these are equal.
        string = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=-1))[order]
        whole = order + length <= ends[string]
        early, late = shared[order], shared[np.minimum(order + length - width, n - 1)]
        same = (early[1:] == early[:-1]) & (late[1:] == late[:-1]) & whole[1:] & whole[:-1]
        sampled = np.concatenate([[0], np.flatnonzero(~same) + 1])
        self.samples = _Stretches(sampled, n)
        self.sample_owner = np.minimum.reduceat(owners[string], sampled)

    def first_owners(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(string, window start, first owner) of every window in order, by streaming all strings backwards."""
        sizes = np.diff(self.ends, prepend=-1) - 1
        longest = np.argsort(-sizes)
        rows, ends = self.end_rows[longest], self.ends[longest]
        live = len(sizes) - np.cumsum(np.bincount(sizes))  # strings longer than so many bytes
        owners = np.empty(int(self.ends[-1]) + 1, dtype=self.sample_owner.dtype)
        for back, left in enumerate(live[:-1].tolist(), start=1):
            rows = rows[:left]
            rows = rows + self.step[self.runs.of(rows)]
            if back >= self.length:
                owners[ends[:left] - back] = self.sample_owner[self.samples.of(rows)]
        windows = np.maximum(sizes - self.length + 1, 0)
        string = np.repeat(np.arange(len(sizes)), windows)
        window = np.arange(len(string)) - np.repeat(np.cumsum(windows) - windows, windows)
        return string, window, owners[(self.ends - sizes)[string] + window]
