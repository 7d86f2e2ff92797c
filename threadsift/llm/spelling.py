"""Groups of spelling variants: rare words that are one edit away from a much more frequent one.

Two words of which one edit makes the other share all that lies before the edit
and all that lies behind it.  So words are first brought together by half of
their letters, from the front and from the back; a group that is still large is
halved again in the same way, until at most one letter is open.  Within a group
the sorted words are scanned with a banded edit matrix: rows for a prefix are kept
for all words that share it, and a range is skipped once its prefix is more than
one edit from every other word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadsift.llm.common import stored
from threadsift.workspace import ship_code

#: Groups with more open letters than this are split again.
GROUP_LETTERS = 1 << 15
GROUP = ["longest", "prefix", "suffix"]
LETTERS = r"[A-Za-zÀ-ÿ]+"
_UPPER = "".join(map(chr, range(65, 91)))


def letter_runs(text: Column, letters: str = LETTERS) -> Column:
    """All runs of ``letters`` in a text, A to Z in lower case; null for a null text."""
    return F.regexp_extract_all(F.translate(text, _UPPER, _UPPER.lower()), F.lit(letters), F.lit(0))


def _shared(a: str, b: str) -> int:
    """Length of the common prefix."""
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return i
    return min(len(a), len(b))


def one_edit_apart(words: list[str]) -> Iterator[tuple[int, int]]:
    """Ordered pairs of places in a sorted list of distinct words that one edit makes equal."""
    letters = np.zeros((len(words), max(map(len, words)) + 2), np.uint32)
    for i, word in enumerate(words):
        letters[i, : len(word)] = np.frombuffer(word.encode("utf-32-le"), np.uint32)
    lengths = np.array([len(w) for w in words])
    # A row holds, for the words still within reach, the edits between the scanned
    # prefix and their own prefixes of one letter less, as many, and one letter more.
    start = np.zeros((3, len(words)), np.int8)
    start[0], start[2] = 2, 1
    rows = [(np.arange(len(words)), start)]
    previous, hopeless = "", None
    for place, word in enumerate(words):
        shared = _shared(previous, word)
        previous = word
        if hopeless is not None and shared >= hopeless:
            continue
        hopeless = None
        del rows[shared + 1 :]
        for depth in range(shared, len(word)):
            near, (less, same, more) = rows[-1]
            differs = letters[near, depth - 1 : depth + 2].T if depth else letters[near][:, [-1, 0, 1]].T
            differs = differs != ord(word[depth])
            less = np.minimum(less + differs[0], same + 1)
            same = np.minimum(np.minimum(same + differs[1], more + 1), less + 1)
            more = np.minimum(more + differs[2], same + 1)
            cells = np.stack([less, same, more])
            reach = cells.min(0) <= 1
            if reach.sum() < 2:  # only the word itself
                hopeless = depth + 1
                break
            rows.append((near[reach], cells[:, reach]))
        else:
            near, cells = rows[-1]
            offset = lengths[near] - len(word) + 1
            fits = (offset >= 0) & (offset <= 2)
            near, cells, offset = near[fits], cells[:, fits], offset[fits]
            for other in near[cells[offset, np.arange(len(near))] == 1].tolist():
                yield place, other


def _near_in_group(longest: int, prefix: str, suffix: str, rows: list[tuple[str, int]]):
    """(word, number of near words, best near word, its count) for a group's words that have any.

    A pair belongs to the group in which its first differing letter is open and whose
    longest word is the longer one, so it is found once.
    """
    room = longest - len(prefix) - len(suffix)
    if len(rows) < 2 or all(len(middle) < room for middle, _ in rows):
        return
    found: dict[int, tuple[int, int, str]] = {}
    for a, b in one_edit_apart([middle for middle, _ in rows]):
        short, long = sorted((rows[a][0], rows[b][0]), key=len)
        runs_on = len(short) < len(long) and long.startswith(short) and suffix[:1] == long[-1]
        if len(long) < room or runs_on:
            continue
        middle, n = rows[b]
        count, *best = found.get(a, (0, 1, ""))
        found[a] = (count + 1, *min(best, [-n, prefix + middle + suffix]))
    for place, (count, n, form) in found.items():
        yield prefix + rows[place][0] + suffix, count, form, -n


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [*GROUP, "middle", "n"]

    def rows() -> Iterable[tuple]:
        for batch in batches:
            yield from zip(*(batch[name].to_pylist() for name in names))

    def batch(found: list[tuple]) -> pa.RecordBatch:
        types = [pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = [pa.array(c, t) for c, t in zip(zip(*found), types)]
        return pa.RecordBatch.from_arrays(columns, ["word", "n_near", "form", "form_n"])

    found: list[tuple] = []
    for group, members in groupby(rows(), key=lambda row: row[:3]):
        found += _near_in_group(*group, [row[3:] for row in members])
        if len(found) > 10_000:
            yield batch(found)
            found = []
    if found:
        yield batch(found)


def _halve(rows: DataFrame) -> DataFrame:
    """Every row twice: with the first half of its open letters fixed, and with the second."""
    room = F.col("longest") - F.length("prefix") - F.length("suffix")
    half = F.floor(room / 2).cast("int")
    behind = (room - half).cast("int")
    middle = F.col("middle")
    front = F.struct(
        F.concat("prefix", F.left(middle, half)).alias("prefix"), F.col("suffix"), F.substr(middle, half + 1).alias("middle")
    )
    back = F.struct(
        F.col("prefix"), F.concat(F.right(middle, behind), "suffix").alias("suffix"),
        F.left(middle, F.length(middle) - behind).alias("middle"),
    )
    return rows.select("longest", "n", F.explode(F.array(front, back)).alias("_half")).select("longest", "_half.*", "n")


def _near_words(words: DataFrame) -> DataFrame:
    """word, n_near, and its near word of largest count, for words that have near words."""
    # Each word meets words of its own length, and longer ones by one letter.
    sizes = F.array(F.length("word"), F.length("word") + 1)
    whole = words.select(
        F.explode(sizes).alias("longest"), F.lit("").alias("prefix"), F.lit("").alias("suffix"), F.col("word").alias("middle"), "n"
    )
    groups, open_rows = [], stored(_halve(whole), "word-groups")
    while True:
        letters = F.sum(F.length("middle") + 1).alias("letters")
        large = open_rows.where(F.col("longest") - F.length("prefix") - F.length("suffix") > 1).groupBy(*GROUP).agg(letters)
        large = stored(large.where(F.col("letters") > GROUP_LETTERS), "large-word-groups")
        if large.isEmpty():
            groups.append(open_rows)
            break
        groups.append(open_rows.join(large, GROUP, "left_anti"))
        open_rows = stored(_halve(open_rows.join(large, GROUP, "left_semi")), "word-groups")
    rows = groups[0]
    for more in groups[1:]:
        rows = rows.unionByName(more)
    ordered = rows.repartition(*GROUP).sortWithinPartitions(*GROUP, "middle")
    found = ordered.mapInArrow(_search, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("form"))).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """word, root: the end of the chain of forms; every pass doubles the steps taken."""
    known = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = known.select(F.col("word").alias("_root"), F.col("root").alias("_next"))
        moved = known.join(ahead, known["root"] == ahead["_root"], "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")
        )
        moved = stored(moved, "word-roots")
        known = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return known


def group_spellings(words: DataFrame, word: str, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Every frequent enough word with the more common spelling it seems to stand for.

    ``words`` has a row for every occurrence.  Words of at least ``min_length`` code
    points that occur ``min_count`` times take part.  Two are near if one inserted,
    deleted or replaced code point makes them equal.  A word's form is its near word
    with most occurrences, if it has ``ratio`` times as many; equal counts go to the
    smaller word in code-point order.

    Columns: word, form (null: none), root (the last form that forms lead to; the word
    itself without one), n (occurrences), n_near, form_n (the form's n).  Null and short
    words are left out; other columns of the input do not matter.
    """
    if ratio < 2:
        raise ValueError("forms must be more frequent than their words, or they could lead in circles")
    ship_code(words.sparkSession)
    long_enough = words.select(F.col(word).alias("word")).where(F.length("word") >= min_length)
    counted = stored(long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count), "words")
    near = stored(_near_words(counted), "near-words")
    ranked = counted.join(near, "word", "left")
    follows = F.col("form_n") >= ratio * F.col("n")
    named = ranked.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(follows, F.col("form")).alias("form"), F.when(follows, F.col("form_n")).alias("form_n"),
    )
    roots = _roots(named.where(F.col("form").isNotNull()))
    return named.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
