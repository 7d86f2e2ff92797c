"""Quality rules: a threshold table compiled into one Spark projection.

Every rule bounds one count by a share of another (symbols per word, stop words
per word, repeated lines per line, ...).  The counts of a text and the verdict
are plain Spark expressions, so a corpus is filtered in one scan without
shuffles or user functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadsift.llm.common import WORD_GAP, let

#: Words per window when looking for text that repeats within a document.
REPEAT_WINDOW = 8
SYMBOLS = r"[#*$%&|<>]"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that for it was on are with as be by this from or an at not "
    "der die das und den von zu im ist des mit auf für dem nicht ein eine sich auch als "
    "de la le les et des en un une du est que pour dans par sur pas au plus ne "
    "el los las y del se por con una su para es al lo como más o pero sus no"
).split()


@dataclass(frozen=True)
class Rule:
    """``low * per <= measure <= high * per``; an open side is None, ``per`` may be "1"."""

    measure: str
    per: str
    low: float | None = None
    high: float | None = None
    languages: frozenset[str] | None = None  # None: texts of every language


#: The languages of the stop words.
LISTED = frozenset(("en", "de", "fr", "es"))

RULES: tuple[Rule, ...] = (
    Rule("n_words", "1", low=20),
    Rule("n_repeat_words", "n_words", high=0.3),
    Rule("word_chars", "n_words", low=2.5, high=14),
    Rule("n_symbols", "n_words", high=0.1),
    Rule("n_stop_words", "n_words", low=0.04, languages=LISTED),
    Rule("n_dup_lines", "n_lines", high=0.5),
)


def _repeat_words(hashes: Column, window: int) -> Column:
    """Words inside windows whose hash occurs at least twice in ``hashes`` (one per position)."""

    def covered(ordered: Column) -> Column:
        at = F.filter(
            F.transform(
                ordered,
                lambda x, k: F.when(
                    (F.get(ordered, k - 1)["h"] == x["h"]) | (F.get(ordered, k + 1)["h"] == x["h"]), x["i"]
                ),
            ),
            lambda i: i.isNotNull(),
        )
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(
            F.array_sort(at),
            start,
            lambda acc, i: F.struct(
                (acc["n"] + i + window - F.greatest(i, acc["end"])).alias("n"), (i + window).alias("end")
            ),
            lambda acc: acc["n"],
        )

    positions = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
        let(F.array_sort(positions), covered)
    )


def measures(text: Column, window: int = REPEAT_WINDOW) -> Column:
    """A struct of the counts that rules refer to; a null text counts as empty.

    ``word_chars`` are the code points in words, ``n_dup_lines`` the lines equal
    to an earlier one (lines without a word are ignored), ``n_repeat_words`` the
    words inside windows of ``window`` words found twice or more in the text.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, WORD_GAP), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def window_hashes(w: Column) -> Column:
        starts = F.when(F.size(w) >= window, F.sequence(F.lit(1), F.size(w) - (window - 1))).otherwise(
            F.array().cast("array<int>")
        )
        return F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, window)))

    return let(
        F.struct(words.alias("words"), lines.alias("lines")),
        lambda x: F.struct(
            F.size(x["words"]).cast("long").alias("n_words"),
            F.length(F.array_join(x["words"], "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            F.size(F.filter(x["words"], lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            F.size(x["lines"]).cast("long").alias("n_lines"),
            (F.size(x["lines"]) - F.size(F.array_distinct(x["lines"]))).cast("long").alias("n_dup_lines"),
            let(window_hashes(x["words"]), lambda h: _repeat_words(h, window)).cast("long").alias("n_repeat_words"),
        ),
    )


def verdict(counts: Column, rules: Sequence[Rule] = RULES, language: Column | None = None) -> Column:
    """True where every rule holds for a ``measures`` struct.

    A rule for certain languages passes texts whose ``language`` is known to be another.
    """
    kept = F.lit(True)
    for r in rules:
        per = F.lit(1) if r.per == "1" else counts[r.per]
        holds = F.lit(True)
        if r.low is not None:
            holds = holds & (counts[r.measure] >= F.lit(r.low) * per)
        if r.high is not None:
            holds = holds & (counts[r.measure] <= F.lit(r.high) * per)
        if r.languages is not None and language is not None:
            holds = holds | F.coalesce(~F.lower(language).isin(*r.languages), F.lit(False))
        kept = kept & holds
    return kept


def measure_quality(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES, lang_col: str = "lang") -> DataFrame:
    """One row per document: ``doc`` (the whole input row), ``counts`` and ``kept``.

    A null or empty text has zero words and is not kept under the default rules.
    Repeated rows are judged alike.  The input's own columns stay inside ``doc``,
    so no column name can clash.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), measures(docs[text_col]).alias("counts"))
    language = F.col(f"doc.`{lang_col}`") if lang_col in docs.columns else None
    return rows.withColumn("kept", verdict(F.col("counts"), rules, language))


def filter_quality(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES, lang_col: str = "lang") -> DataFrame:
    """The documents that pass every rule, with their columns unchanged."""
    language = docs[lang_col] if lang_col in docs.columns else None
    return docs.where(let(measures(docs[text_col]), lambda counts: verdict(counts, rules, language)))
