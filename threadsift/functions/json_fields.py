"""Column expressions that validate and read schemaless JSON values.

Values arrive as UTF-8 bytes of one JSON document each.  They are parsed once
into Spark's VARIANT type, which keeps JSON types: an integer stays an integer,
``1.0`` becomes a decimal and ``1e3`` a double, a quoted number stays a string,
and a JSON ``null`` is told apart from an absent key.  That is what the record
rules need, and it all runs inside the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What a field may hold.
STRING = "string"                  # a JSON string or null
STRING_NOT_NULL = "string!"        # a JSON string, never null
INTEGER = "integer"                # a JSON integer or null
INTEGER_NOT_NULL = "integer!"      # a JSON integer, never null

BAD_JSON = "bad_json"
MISSING_FIELD = "missing_field"
BAD_TYPE = "bad_type"

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def bytes_as_text(value: Column) -> Column:
    """Binary value as text; null when the bytes are not valid UTF-8."""
    return F.when(F.call_function("is_valid_utf8", value), value.cast("string"))


def with_document(df: DataFrame, text_col: str, doc_col: str) -> DataFrame:
    """Add ``doc_col``: the parsed text as first item of an array, null where it is not JSON.

    Spark's parser stops at the end of the first value.  The text's own hash behind
    it shows whether the text was one value and nothing else.  Of repeated keys the
    last one counts, which Spark allows per session.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col(text_col)
    wrapped = F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]"))
    return df.withColumn(doc_col, F.call_function("try_parse_json", wrapped))


def field(doc: Column, name: str) -> Column:
    """The raw VARIANT of a top-level key; SQL null when the key is absent."""
    return F.call_function("variant_get", doc, F.lit(f"$[0].{name}"))


def is_object(text: Column, doc: Column) -> Column:
    """Whether the text that ``doc`` was parsed from is one JSON object."""
    behind = F.call_function("try_variant_get", doc, F.lit("$[1]"), F.lit("bigint"))
    whole = F.coalesce(behind == F.xxhash64(text), F.lit(False))
    return whole & F.ltrim(text, F.lit(" \t\r\n")).startswith("{")


def extract_fields(df, text_col: str, doc_col: str, names) -> DataFrame:
    """Add, per name, the field's raw VARIANT (``_f_<name>``) and JSON type (``_k_<name>``).

    Each is computed once, in its own projection, so the later checks and
    reads refer to columns instead of re-walking the document.  The type of
    an absent key is null; of a JSON null, VOID.
    """
    doc = F.col(doc_col)
    with_fields = df.select(
        "*",
        is_object(F.col(text_col), doc).alias("_is_object"),
        *[field(doc, n).alias(f"_f_{n}") for n in names],
    )
    return with_fields.select(
        "*", *[F.call_function("schema_of_variant", F.col(f"_f_{n}")).alias(f"_k_{n}") for n in names]
    )


def reason_from_fields(rules: Mapping[str, str]) -> Column:
    """bad_json, missing_field, bad_type or null, from :func:`extract_fields` columns."""
    present = F.lit(True)
    typed = F.lit(True)
    for name, rule in rules.items():
        kind = F.col(f"_k_{name}")
        present = present & F.col(f"_f_{name}").isNotNull()
        if rule == STRING:
            ok = kind.isin("VOID", "STRING")
        elif rule == STRING_NOT_NULL:
            ok = kind == "STRING"
        elif rule == INTEGER:
            ok = kind.isin("VOID", *_INTEGER_TYPES)
        elif rule == INTEGER_NOT_NULL:
            ok = kind.isin(*_INTEGER_TYPES)
        else:
            raise ValueError(f"unknown field rule {rule!r}")
        typed = typed & F.coalesce(ok, F.lit(False))
    return (
        F.when(~F.col("_is_object"), F.lit(BAD_JSON))
        .when(~present, F.lit(MISSING_FIELD))
        .when(~typed, F.lit(BAD_TYPE))
    )


def string_field(name: str) -> Column:
    """A field extracted by :func:`extract_fields`, read as a string when it is one."""
    return F.when(
        F.col(f"_k_{name}") == "STRING",
        F.call_function("variant_get", F.col(f"_f_{name}"), F.lit("$"), F.lit("string")),
    )


def long_field(name: str) -> Column:
    """A field extracted by :func:`extract_fields`, read as BIGINT when it is a JSON integer."""
    return F.when(
        F.col(f"_k_{name}").isin(*_INTEGER_TYPES),
        F.call_function("variant_get", F.col(f"_f_{name}"), F.lit("$"), F.lit("bigint")),
    )


def drop_extracted(df, names) -> DataFrame:
    return df.drop("_is_object", *[f"_f_{n}" for n in names], *[f"_k_{n}" for n in names])


def fence(df):
    """Re-emit every row through a one-element generator.

    Filters on decoded columns would otherwise be pushed below the decoding
    projections with the column expressions substituted in, re-parsing each
    JSON document once per referenced field.  A filter cannot move below a
    generator whose output it references, so the document is parsed once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
