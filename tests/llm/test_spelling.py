"""Spelling variants against a version that compares every two words."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from threadsift.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_groups(occurrences, min_length=5, min_count=3):
    n = {w: c for w, c in Counter(occurrences).items() if w and len(w) >= min_length and c >= min_count}
    near = {w: [o for o in n if one_edit(w, o)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda o: (-n[o], o), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    out = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return sorted(out)


@pytest.mark.parametrize("limit", [spelling.GROUP_LETTERS, 40])
def test_groups_equal_the_plain_version(spark, monkeypatch, limit):
    monkeypatch.setattr(spelling, "GROUP_LETTERS", limit)
    draw = random.Random(5)
    base = ["".join(draw.choices("abé", k=draw.randint(5, 9))) for _ in range(150)] + ["aaaaa", "aaaaaa", "a" * 300, "a" * 299 + "b"]
    words = [w for w in base for _ in range(draw.choice([1, 3, 4, 9, 20, 50]))] + ["shor"] * 5 + [None] * 4
    table = spark.createDataFrame([(w, 1, "x") for w in words], "run string, n int, word string")
    assert sorted(map(tuple, spelling.group_spellings(table, "run").collect()), key=lambda r: r[0]) == plain_groups(words)


def test_long_chains_and_no_words(spark):
    chain = [("abcdefghij"[:i] + "zzzzz" + "abcdefghij"[i:], 3 * 2**i) for i in range(0, 9)]
    steps = ["mmmmm" + "n" * i for i in range(9)]
    words = [w for i, w in enumerate(steps) for _ in range(3 * 2**i)] + [w for w, n in chain for _ in range(n)]
    table = spark.createDataFrame([(w,) for w in words], "w string")
    got = sorted(map(tuple, spelling.group_spellings(table, "w").collect()))
    assert got == plain_groups(words) and {r[2] for r in got if r[0] in steps} == {steps[-1]}
    assert spelling.group_spellings(table.where(F.lit(False)), "w").count() == 0


def test_letter_runs(spark):
    texts = spark.createDataFrame([("Été—MÊME x_y 3Z",), ("",), (None,)], "t string")
    assert [r[0] for r in texts.select(spelling.letter_runs(F.col("t"))).collect()] == [["Été", "mÊme", "x", "y", "z"], [], None]
