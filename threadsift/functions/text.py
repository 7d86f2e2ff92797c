"""Text analysis expressions: the index's analyzers and the classifier's terms.

Two tokenizers exist on purpose.  The index analyses every text field with a
standard tokenizer (words joined by inner apostrophes or dots stay whole); the
classifier counts runs of two or more word characters.  Both are single
``regexp_extract_all`` calls over the lower-cased text, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters: letters of any script, digits and underscore.
_WORD = r"[\p{L}\p{N}_]"

# Standard tokens: word runs joined by single inner apostrophes (' or ’) or dots,
# so john's, u.s.a and 3.14 stay whole and 1,000 gives 1 and 000.
STANDARD_TOKEN_PATTERN = _WORD + r"+(?:['’.]" + _WORD + r"+)*"
# The same with possessive repeats, so that a long token needs no more stack than a short one.
_STACKLESS_TOKEN_PATTERN = _WORD + r"++(?:['’.]" + _WORD + r"++)*+"

# Classifier terms: maximal runs of two or more word characters.
MODEL_TERM_PATTERN = _WORD + "{2,}"

# The index's English stop words (the analyzer's _english_ list), 33 words.
ENGLISH_STOP_WORDS = (
    "a an and are as at be but by for if in into is it no not of on or such "
    "that the their then there these they this to was will with"
).split()

# Words the English analyzer marks as keywords, which are never stemmed.
PROTECTED_WORDS = ("example",)

# A trailing possessive: 's or ’s, any case.
_POSSESSIVE_PATTERN = r"['’][sS]$"


def lower(text: Column) -> Column:
    """Lower case, character by character: a final sigma and a dotted capital I are no exceptions."""
    return F.lower(F.translate(text, "Σİ", "σi"))


def standard_tokens(text: Column) -> Column:
    """Lower-cased standard tokens of ``text``, in order (null text gives null)."""
    return F.regexp_extract_all(lower(text), F.lit(_STACKLESS_TOKEN_PATTERN), F.lit(0))


def model_terms(text: Column) -> Column:
    """Lower-cased classifier terms of ``text``, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(MODEL_TERM_PATTERN), F.lit(0))


def drop_stop_words(tokens: Column) -> Column:
    """Tokens without the 33 English stop words; repeats are kept."""
    stop = F.array(*[F.lit(w) for w in ENGLISH_STOP_WORDS])
    return F.filter(tokens, lambda t: ~F.array_contains(stop, t))


def content_terms(text: Column) -> Column:
    """The distinct non-stop-word standard tokens of ``text``."""
    return F.array_distinct(drop_stop_words(standard_tokens(text)))


def strip_possessive(token: Column) -> Column:
    """Remove a trailing 's or ’s from one token."""
    return F.regexp_replace(token, F.lit(_POSSESSIVE_PATTERN), F.lit(""))


def is_stop_word(token: Column) -> Column:
    return token.isin(*ENGLISH_STOP_WORDS)


def is_protected(token: Column) -> Column:
    return token.isin(*PROTECTED_WORDS)
