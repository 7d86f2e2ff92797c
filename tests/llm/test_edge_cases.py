"""Rows that are rare but have to come out right: zero bytes, repeated ids, special strings, odd pages."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
import zlib
from array import array

import numpy as np
from pyspark.sql import functions as F

from threadsift.llm import hnsw, html_text, passages, quality, queries
from threadsift.llm.run_index import RunIndex
from threadsift.llm.tokenize import tokenizer

from .conftest import made_up_text


def test_run_index_over_any_bytes():
    draw = random.Random(8)
    for _ in range(200):
        strings = [bytes(draw.choices([0, 1, 255], k=draw.randint(0, 30))) for _ in range(draw.randint(1, 8))]
        strings += [s[draw.randint(0, 5) :] for s in strings]
        text = np.frombuffer(b"".join(s + b"\0" for s in strings), dtype=np.uint8)
        ends = np.cumsum([len(s) + 1 for s in strings]) - 1
        owners = np.array(draw.sample(range(100), len(strings)))
        found = zip(*(c.tolist() for c in RunIndex(text, ends, owners, 6).first_owners()))
        first = {}
        for s, owner in zip(strings, owners.tolist()):
            for i in range(len(s) - 5):
                first[s[i : i + 6]] = min(owner, first.get(s[i : i + 6], owner))
        wanted = [(k, i, first[s[i : i + 6]]) for k, s in enumerate(strings) for i in range(len(s) - 5)]
        assert sorted(found) == sorted(wanted)


def test_anchors_of_long_texts_take_little_memory_and_do_not_depend_on_neighbours():
    draw = random.Random(5)
    texts = [draw.randbytes(n) for n in (70_000, 0, 49, 50, 32_700, 120_000, 64, 300_000)]
    tracemalloc.start()
    together = passages.Stretches(texts, 50)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 * sum(map(len, texts))
    found = list(zip(*(c.tolist() for c in (together.document, together.first, together.last, together.anchor))))
    alone = []
    for i, (text, begin) in enumerate(zip(texts, together.bounds.tolist())):
        s = passages.Stretches([text], 50)
        alone += [(i, begin + a, begin + b, h) for a, b, h in zip(s.first.tolist(), s.last.tolist(), s.anchor.tolist())]
    assert found == alone
    assert sum(b - a + 1 for _, a, b, _ in found) == sum(max(len(t) - 49, 0) for t in texts)


def test_passages_with_zero_bytes_and_replacement_characters(spark):
    shared = made_up_text(70, 12)[:60] + "\0" * 20
    rows = [(1, "one " + shared), (2, "� two " + shared + " end�"), (3, "� kept é")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r["doc_id"]: r["text"] for r in passages.drop_repeats(docs, length=50).collect()}
    assert kept == {1: rows[0][1], 2: "� two end�", 3: rows[2][1]}


def test_special_strings_are_cut_out_first():
    import tokenizers

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    special = next(iter(library.get_added_tokens_decoder().values())).content
    draw = random.Random(2)
    for _ in range(300):
        text = "".join(draw.choice(["One", ".", "\n\n", " ", special, special[:3], "é's", "  ", "\t", "12"]) for _ in range(12))
        assert array("I", tokenizer(path).ids(text)).tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_repeated_query_ids_leave_full_results(spark):
    draw = random.Random(3)
    rows = [(100 if i < 8 else 200 + i, [draw.gauss(0, 1) + (0 if i < 8 else 3) for _ in range(4)]) for i in range(67)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    hits = hnsw.nearest_neighbours(table, F.col("vec_id") == 100, k=10).collect()
    assert sorted(r["rank"] for r in hits) == list(range(1, 11)) and all(r["vec_id"] != 100 for r in hits)


def test_pages_in_unusual_markup():
    sentence = "This made-up sentence has a good many words, so that it counts as text. "
    cases = {
        f"<form><nav><a>Home</a></nav><div><p>{sentence * 3}</p><p>{sentence}</p></div></form>": [sentence * 3, sentence],
        f"<nav><ul><li><a>Home</a></ul><article><p>{sentence * 2}</p><p>Short.</p></article>": [sentence * 2, "Short."],
        f"<article><p>{sentence}<a class='search-link'>See</a> <span class=alert>this</span>.</p><a class=share>Share</a></article>": [sentence + "See this."],
        f"<article><p>{sentence}</p></article><article><p>{sentence}</p></article><div><p>Imprint of the people behind this site</p></div>": [sentence] * 2,
    }
    for html, lines in cases.items():
        assert html_text.main_text(f"<body>{html}</body>") == "\n".join(line.strip() for line in lines)
    assert html_text.main_text("") == ""


def test_stop_words_are_asked_of_listed_languages_only(spark):
    words = " ".join(f"slovo{i}" for i in range(40))  # made-up text without stop words
    docs = spark.createDataFrame([(1, words, "pl"), (2, words, "en"), (3, words, None)], "doc_id long, text string, lang string")
    assert [r["doc_id"] for r in quality.filter_quality(docs).collect()] == [1]


def test_digests_of_the_queries(spark, tmp_path):
    texts = [made_up_text(i, 80) for i in range(6)] + [None, "", made_up_text(1, 80)]
    docs = spark.createDataFrame([(i, t, "s", "en", 0) for i, t in enumerate(texts)], "doc_id long, text string, source string, lang string, n_chars int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    base = str(tmp_path)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for r in queries.packed_sequences(spark, base).collect():
        ids = array("I", tokenizer(path).ids(texts[r["doc_id"]] or "")).tolist() + [2]
        assert r["ids_crc32"] == zlib.crc32(np.array(ids[r["start"] : r["start"] + r["length"]], "<u4").tobytes())
    prints = {r["doc_id"]: r for r in queries.near_duplicate_documents(spark, base).collect()}
    assert prints[8]["fingerprint"] == prints[1]["fingerprint"] and prints[8]["component_id"] == 1
    assert prints[6]["fingerprint"] == "0" * 16 and all(len(r["fingerprint"]) == 16 for r in prints.values())
    for r in queries.repeated_passages(spark, base).collect():
        kept = "" if r["doc_id"] == 8 else texts[r["doc_id"]] or ""
        assert r["kept_sha256"] == hashlib.sha256(kept.encode()).hexdigest()
    counted = {r["doc_id"]: r for r in queries.document_quality(spark, base).collect()}
    assert counted[6]["base_failed"] and not counted[6]["kept"] and not counted[0]["base_failed"]
    assert not any(r["over_limit"] for r in queries.document_tokens(spark, base).collect())
