"""Named-entity tagging and the index's rendering of entity lists.

The default tagger is a substitute for a pretrained statistical model, declared as
such.  An entity is a run of capitalised words on one line.  A :class:`Lexicon`
learned from the comments decides what capitals alone do not: it knows names, which it
finds within longer runs (the longest name wins), and ordinary words, which are no
names when they open a sentence or are written in capitals for emphasis.  A trailing
possessive stays outside the span.  Callers with a real model plug it in through
:func:`model_entities` instead.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

_CAP_WORD = r"\p{Lu}[\p{L}\p{M}]*"
_LEAD_WORD = r"\p{Lu}[\p{L}\p{M}]+"

# A run of capitalised words joined by single spaces, not starting inside a
# word and not at the start of a line or right after . ! or ? (a sentence start).
# Sentence starts are marked first, however much white space comes before them.
_SENTENCE_MARK = "\x01"
_SENTENCE_START = r"(?m)(^[ \t]*+|[.!?][\s\"”')]++)(?=\p{Lu})"
ENTITY_PATTERN = (
    r"(?<![\p{L}\p{M}\p{N}_'’" + _SENTENCE_MARK + "])" + _LEAD_WORD + r"(?:[ ]" + _CAP_WORD + r")*+"
)


def _mark_sentences(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(_SENTENCE_START), F.lit("$1" + _SENTENCE_MARK))


def rule_entities(text: Column) -> Column:
    """Entity spans of ``text`` in text order, repeats kept (empty for null)."""
    return F.coalesce(
        F.regexp_extract_all(_mark_sentences(text), F.lit(ENTITY_PATTERN), F.lit(0)),
        F.array().cast(ArrayType(StringType())),
    )


def render_entities(entities: Column) -> Column:
    """Render a list of spans as a tuple: (), (A,) or (A, B, ...)."""
    return F.concat(
        F.lit("("),
        F.array_join(entities, ", "),
        F.when(F.size(entities) == 1, F.lit(",)")).otherwise(F.lit(")")),
    )


def model_entities(
    df: DataFrame,
    text_col: str,
    tagger: Callable[[Iterable[str]], Iterable[list[str]]],
    out_col: str = "entities",
) -> DataFrame:
    """Tag ``text_col`` with a caller's entity model, batch by batch.

    ``tagger`` receives the texts of one Arrow batch and returns, per text, the
    entity spans in text order.  It runs in ``mapInPandas``, so a model loaded
    at module import is loaded once per Python worker, not per row.
    """
    from threadsift.workspace import ship_code

    ship_code(df.sparkSession)
    schema = StructType(df.schema.fields + [StructField(out_col, ArrayType(StringType()))])

    def tag(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts = pdf[text_col].fillna("").tolist()
            pdf[out_col] = [list(spans) for spans in tagger(texts)]
            yield pdf

    return df.mapInPandas(tag, schema)


# Words that start lower-case in running text.
_LOWER_WORD_PATTERN = r"(?<![\p{L}\p{M}\p{N}_])\p{Ll}[\p{L}\p{M}]*"

#: A word is ordinary, a run is a name, if this share of all comments has it in lower
#: case, or within a sentence.  As a comment holds a limited number of words, so does
#: the lexicon, however many comments there are.
ORDINARY_SHARE, NAME_SHARE = 1e-4, 1e-5
#: Among few comments, a name needs this many mentions as well.
MIN_MENTIONS = 3
#: A run of known names is a name if it has this share of its rarest part's mentions.
CHANCE_SHARE = 0.1

_UPPER = "".join(c for c in map(chr, range(0x10000)) if c.isupper())
_LETTER = "(?:[^\\W\\d_]|[\u0300-\u036f])"
_RUN = re.compile(f"(?<![\\w'’])[{re.escape(_UPPER)}]{_LETTER}*(?: [{re.escape(_UPPER)}]{_LETTER}*)*")
#: What may stand between a sentence's start and its first word: quotation marks, list signs, entities.
_OPENS = re.compile(r"(?:^|[.!?\n])(?:&\w+;|[^\w\n])*\Z")
_LOOK_BACK = 40


class Lexicon:
    """Known names and ordinary words, and the tagger that goes by them."""

    def __init__(self, names: Mapping[str, int], ordinary: Iterable[str]):
        """``names`` gives the number of comments that mention each name."""
        self.ordinary = frozenset(ordinary)
        #: Known names by first word, each as its list of words, longest first.
        self.names: dict[str, list[list[str]]] = {}
        for name in sorted(names, key=lambda n: (-n.count(" "), n)):
            words = name.split(" ")
            if not all(w.lower() in self.ordinary for w in words):
                self.names.setdefault(words[0], []).append(words)
        # Two names that happen to stand side by side are no name of their own.
        for known in self.names.values():
            known[:] = [words for words in known if not self._by_chance(words, names)]

    def _by_chance(self, words: list[str], mentions: Mapping[str, int]) -> bool:
        """Whether known names make up a run that is rare compared with each of them."""
        parts = self._cut(words, len(words) - 1) if len(words) > 1 else []
        return bool(parts) and CHANCE_SHARE * min(mentions[" ".join(p)] for p in parts) > mentions[" ".join(words)]

    def _name_at(self, words: list[str], at: int, longest: int) -> int:
        """Length of the longest known name that starts at a word; 0 if none does."""
        for name in self.names.get(words[at], ()):
            if len(name) <= longest and words[at : at + len(name)] == name:
                return len(name)
        return 0

    def _cut(self, words: list[str], longest: int) -> list[list[str]]:
        """Known names in a run of words; empty unless they make up all of it."""
        found, at = [], 0
        while at < len(words):
            size = self._name_at(words, at, longest)
            if not size:
                return []
            found.append(words[at : at + size])
            at += size
        return found

    def entities(self, text: str) -> list[str]:
        """Entity spans of a text in order, repeats kept."""
        found = []
        for run in _RUN.finditer(text):
            words, at, rest = run[0].split(" "), 0, []
            opens = _OPENS.search(text, max(0, run.start() - _LOOK_BACK), run.start()) is not None
            while at < len(words):
                size = self._name_at(words, at, len(words))
                if not size:
                    rest.append((at, words[at]))
                    at += 1
                    continue
                found += self._unknown(rest, opens)
                found.append(" ".join(words[at : at + size]))
                at, rest = at + size, []
            found += self._unknown(rest, opens)
        return found

    def _unknown(self, words: list[tuple[int, str]], opens: bool) -> list[str]:
        """What is left of a run between known names, without ordinary words at its ends."""

        def stressed(place: int, word: str) -> bool:
            return word == "I" or word.lower() in self.ordinary and (place == 0 or len(word) > 1 and word.isupper())

        while words and stressed(*words[0]):
            words = words[1:]
        while words and stressed(*words[-1]):
            words = words[:-1]
        # A lone unknown word that opens a sentence is more often a rare word than a new name.
        if not words or opens and len(words) == 1 and words[0][0] == 0:
            return []
        return [" ".join(w for _, w in words)]

    def tag(self, text: Column) -> Column:
        """Entity spans of a text column, in text order (empty for null)."""
        from threadsift.workspace import ship_code

        spark = SparkSession.active()
        ship_code(spark)
        shared = spark.sparkContext.broadcast(self)

        @F.pandas_udf(ArrayType(StringType()))
        def tagged(texts: pd.Series) -> pd.Series:
            lexicon = shared.value
            return texts.map(lambda t: lexicon.entities(t) if t else [])

        return tagged(text)


def learn_lexicon(texts: DataFrame, text_col: str = "body") -> DataFrame:
    """The lexicon's entries as learned from ``texts``: entry, is_name, n (texts with it).

    Each text counts once for a word or run, so a text that repeats itself adds no weight.
    """
    text = F.col(text_col)
    total = texts.select(F.count(F.lit(1))).scalar()

    def frequent(found: Column, share: float, least: int) -> DataFrame:
        each = texts.select(F.explode(F.array_distinct(found)).alias("entry")).groupBy("entry").agg(F.count("*").alias("n"))
        return each.where((F.col("n") >= least) & (F.col("n") >= share * total))

    ordinary = frequent(F.regexp_extract_all(text, F.lit(_LOWER_WORD_PATTERN), F.lit(0)), ORDINARY_SHARE, 1)
    names = frequent(rule_entities(text), NAME_SHARE, MIN_MENTIONS)
    return ordinary.withColumn("is_name", F.lit(False)).union(names.withColumn("is_name", F.lit(True)))


def lexicon_from(entries: DataFrame) -> Lexicon:
    """The tagger for learned entries, whose number does not grow with the comments."""
    rows = entries.collect()
    return Lexicon({r["entry"]: r["n"] for r in rows if r["is_name"]}, (r["entry"] for r in rows if not r["is_name"]))


def tagging_quality(labels: DataFrame, tagged: DataFrame) -> DataFrame:
    """How well found entities agree with marked ones, in one row.

    ``labels`` has comment_id, body and entities (marked by hand; null: not
    yet), ``tagged`` has id, body and entities (found).  Only bodies that are
    still as they were labelled count.  A text marked a times and found b times
    gives min(a, b) matches.  Columns: comments, marked, found, matched,
    precision, recall.
    """
    marked = labels.where(F.col("entities").isNotNull()).select(
        F.col("comment_id").alias("id"), "body", F.array_compact("entities").alias("_marked")
    )
    pairs = marked.join(tagged.select("id", "body", F.col("entities").alias("_found")), on=["id", "body"])

    def times(texts: str, text: Column) -> Column:
        return F.size(F.filter(F.col(texts), lambda other: other == text))

    matches = F.aggregate(
        F.array_distinct("_marked"), F.lit(0),
        lambda total, text: total + F.least(times("_marked", text), times("_found", text)),
    )
    zero = F.lit(0).cast("bigint")
    sums = pairs.agg(
        F.count(F.lit(1)).alias("comments"),
        F.coalesce(F.sum(F.size("_marked")), zero).alias("marked"),
        F.coalesce(F.sum(F.size("_found")), zero).alias("found"),
        F.coalesce(F.sum(matches), zero).alias("matched"),
    )
    return sums.select(
        "*", F.try_divide("matched", "found").alias("precision"), F.try_divide("matched", "marked").alias("recall")
    )
