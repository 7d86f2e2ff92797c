"""Porter's suffix-stripping stemmer, as published in 1980.

M.F. Porter, "An algorithm for suffix stripping", Program 14(3), 130-137.
The steps below follow the paper's rule tables.  Letters other than a, e, i, o
and u are consonants, and y is a consonant when it starts the word or follows a
vowel.  Within a step the longest matching suffix decides, and if its condition
fails the step changes nothing.

:func:`stem_column` applies it to a Spark column as an Arrow-batched pandas UDF
that stems each distinct word of a batch once and memoises words across
batches, so the Python cost follows the vocabulary, not the token count.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_VOWELS = frozenset("aeiou")


def _consonants(word: str) -> list[bool]:
    """For every letter, whether it is a consonant."""
    flags: list[bool] = []
    for letter in word:
        flags.append(letter not in _VOWELS and (letter != "y" or not flags or not flags[-1]))
    return flags


def _measure(stem: str) -> int:
    """m in [C](VC)^m[V]: how often a consonant follows a vowel."""
    flags = _consonants(stem)
    return sum(after and not before for before, after in zip(flags, flags[1:]))


def _has_vowel(stem: str) -> bool:
    return not all(_consonants(stem))


def _ends_double_consonant(stem: str) -> bool:
    return len(stem) >= 2 and stem[-1] == stem[-2] and _consonants(stem)[-1]


def _ends_cvc(stem: str) -> bool:
    """*o: consonant-vowel-consonant, the last not w, x or y."""
    return _consonants(stem)[-3:] == [True, False, True] and stem[-1] not in "wxy"


def _apply_rules(word: str, rules, min_measure: int) -> str:
    """Replace the longest matching suffix when the stem's measure exceeds min_measure."""
    for suffix, replacement in rules:
        if word.endswith(suffix):
            stem = word[: len(word) - len(suffix)]
            if _measure(stem) > min_measure:
                return stem + replacement
            return word
    return word


# Step 2 rules (m > 0), longest first where suffixes overlap.
_STEP2 = sorted(
    [
        ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
        ("izer", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"),
        ("eli", "e"), ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"),
        ("ator", "ate"), ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"),
        ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
    ],
    key=lambda r: -len(r[0]),
)

# Step 3 rules (m > 0).
_STEP3 = sorted(
    [
        ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"),
        ("ical", "ic"), ("ful", ""), ("ness", ""),
    ],
    key=lambda r: -len(r[0]),
)

# Step 4 suffixes (m > 1); "ion" also needs the stem to end in s or t.
_STEP4 = sorted(
    [
        "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment",
        "ent", "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
    ],
    key=len,
    reverse=True,
)


def _step1a(w: str) -> str:
    if w.endswith("sses"):
        return w[:-2]
    if w.endswith("ies"):
        return w[:-2]
    if w.endswith("ss"):
        return w
    if w.endswith("s"):
        return w[:-1]
    return w


def _step1b(w: str) -> str:
    if w.endswith("eed"):
        return w[:-1] if _measure(w[:-3]) > 0 else w
    for suffix in ("ed", "ing"):
        if w.endswith(suffix):
            stem = w[: -len(suffix)]
            if not _has_vowel(stem):
                return w
            if stem.endswith(("at", "bl", "iz")):
                return stem + "e"
            if _ends_double_consonant(stem) and stem[-1] not in "lsz":
                return stem[:-1]
            if _measure(stem) == 1 and _ends_cvc(stem):
                return stem + "e"
            return stem
    return w


def _step1c(w: str) -> str:
    if w.endswith("y") and _has_vowel(w[:-1]):
        return w[:-1] + "i"
    return w


def _step4(w: str) -> str:
    for suffix in _STEP4:
        if w.endswith(suffix):
            stem = w[: -len(suffix)]
            if _measure(stem) <= 1:
                return w
            if suffix == "ion" and not stem.endswith(("s", "t")):
                return w
            return stem
    return w


def _step5(w: str) -> str:
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _ends_cvc(stem)):
            w = stem
    if _measure(w) > 1 and _ends_double_consonant(w) and w.endswith("l"):
        w = w[:-1]
    return w


@lru_cache(maxsize=1 << 20)
def porter_stem(word: str) -> str:
    """The 1980 Porter stem of one lower-case word."""
    w = _step1a(word)
    w = _step1b(w)
    w = _step1c(w)
    w = _apply_rules(w, _STEP2, 0)
    w = _apply_rules(w, _STEP3, 0)
    w = _step4(w)
    w = _step5(w)
    return w


def _stem_series(words: pd.Series) -> pd.Series:
    uniques = pd.unique(words.dropna())
    stems = {w: porter_stem(w) for w in uniques}
    return words.map(stems)


def stem_column(word: Column) -> Column:
    """Porter stem of each value of a string column (Arrow-batched)."""
    from pyspark.sql import SparkSession

    from threadsift.workspace import ship_code

    spark = SparkSession.getActiveSession()
    if spark is not None:
        ship_code(spark)
    return F.pandas_udf(_stem_series, StringType())(word)
