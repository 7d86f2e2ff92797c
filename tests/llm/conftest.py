"""Made-up documents with odd rows: nulls, blanks, ties, repeated rows and clashing extra columns."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, source string, size long, kept boolean, doc string"


def made_up_text(seed: int, words: int = 60) -> str:
    draw = random.Random(seed)
    syllables = "the of an ti on re st er ing da lo mi que sch ber".split()
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows():
    passage = made_up_text(900, 20)
    rows = [(i, made_up_text(i), f"s{i % 3}") for i in range(12)]
    rows += [
        (20, made_up_text(1), "s1"),  # an exact copy of another document
        (21, made_up_text(21, 30) + " " + passage + " " + made_up_text(22, 30), None),
        (22, passage + "\n" + made_up_text(23, 30), "s0"),
        (23, None, "s0"),
        (24, "", None),
        (25, " \t\n ", "s2"),
        (26, "one word's enough — é 中文 \x00 <|endoftext|>", "s2"),
        (27, "x" * 30_000, "s1"),
        (28, made_up_text(28, 9000), "s1"),
        (3, made_up_text(3), "s0"),  # a repeated row
        (None, made_up_text(5), "s0"),
    ]
    return rows


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    spark.createDataFrame([(*r, 1, True, "x") for r in odd_rows], SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_documents(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("none") / "documents")
    spark.createDataFrame([], SCHEMA).write.parquet(path)
    return spark.read.parquet(path)
