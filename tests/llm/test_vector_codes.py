"""Vector codes against a plain version that compares every part with every entry."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from threadsift.llm import queries, vector_codes


def plain_codes(rows, parts, entries, rounds, scale=256):
    """(id, code, error) of each row and the codebooks, in Python integers."""
    width = -(-max(len(v) for _, v in rows) // parts) * parts
    whole = [(i, [math.floor(x * scale) for x in v] + [0] * (width - len(v))) for i, v in rows]
    size = width // parts
    whole.sort(key=lambda r: r[0])
    books = [[v[p * size : (p + 1) * size] for _, v in whole[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for turn in range(rounds + 1):
        found = [[nearest(v[p * size : (p + 1) * size], books[p]) for p in range(parts)] for _, v in whole]
        if turn == rounds:
            break
        for p in range(parts):
            for e in range(len(books[p])):
                own = [v[p * size : (p + 1) * size] for (_, v), f in zip(whole, found) if f[p][1] == e]
                if own:
                    books[p][e] = [sum(c) // len(own) for c in zip(*own)]
    codes = [(i, "".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f)) for (i, _), f in zip(whole, found)]
    return sorted(codes), books


def test_codes_equal_the_plain_version(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "CHUNK_ROWS", 150)
    draw = random.Random(3)
    centres = [[draw.gauss(0, 1) for _ in range(12)] for _ in range(9)]
    rows = [(i, [c + draw.gauss(0, 0.1) for c in draw.choice(centres)]) for i in range(900)]
    rows += [(1000 + i, rows[7][1]) for i in range(300)]  # many equal vectors
    rows += [(2000, [1.0, -1.0]), (2001, []), (2002, [-3000.0] * 12)]
    odd = [(3000, None), (3001, [None] * 12), (3002, [float("nan")] * 12), (3003, [float("inf")] * 12)]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows + odd], "vec_id long, v array<double>, item string, code int")
    codes, books = vector_codes.compress_vectors(table, "v", F.col("vec_id"), parts=4, entries=20, rounds=2)
    wanted, wanted_books = plain_codes(rows, 4, 20, 2)
    assert sorted((r["item"]["vec_id"], r["code"], r["error"]) for r in codes.collect()) == wanted
    assert books.tolist() == wanted_books and codes.select("item.*").columns == ["vec_id", "item", "code"]


def test_no_vectors_and_huge_components(spark):
    schema = "vec_id long, v array<double>"
    none, books = vector_codes.compress_vectors(spark.createDataFrame([(1, None)], schema), "v", F.col("vec_id"))
    assert none.count() == 0 and books.size == 0
    huge = spark.createDataFrame([(i, [1e300, -1e300, float(i)]) for i in range(5)], schema)
    codes, _ = vector_codes.compress_vectors(huge, "v", F.col("vec_id"), parts=1, entries=2, rounds=1)
    assert codes.count() == 5


def test_neighbours_on_the_curve_are_close():
    grid = np.stack(np.meshgrid(np.arange(16), np.arange(16)), -1).reshape(-1, 2)
    walk = grid[np.argsort(vector_codes.hilbert_keys(grid))]
    assert (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()


def test_query_over_the_embeddings(spark, data_root):
    for folder in ("odd", "sf0.001"):
        table = spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").collect()
        rows = [(r["vec_id"], r["embedding"]) for r in table if r["embedding"] and all(x is not None and math.isfinite(x) for x in r["embedding"])]
        got = queries.embedding_codes(spark, f"{data_root}/{folder}").collect()
        wanted, books = plain_codes(rows, 16, 64, 2)
        assert sorted((r["vec_id"], r["code"], r["error"]) for r in got) == wanted
        labels = {r["vec_id"]: r["label"] for r in table}
        errors = {}
        for i, _, error in wanted:
            errors[labels[i]] = errors.get(labels[i], 0) + error
        assert all(r["label_error"] == errors[labels[r["vec_id"]]] for r in got)
        assert {r["codebooks_sha256"] for r in got} == {vector_codes.codebooks_digest(np.array(books))}
