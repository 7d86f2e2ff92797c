"""Every operator against a plain, exhaustive version of itself on small odd tables."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from threadsift.llm import hnsw, html_text, lm_scoring, mixing, packing, passages, ppm, quality, simhash, token_counts, toxicity

from .conftest import made_up_text

WORD = re.compile("[^\x20\x09-\x0d]+")


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_quality_counts(odd_documents, no_documents):
    for row in quality.measure_quality(odd_documents).collect():
        text, got = row["doc"]["text"] or "", row["counts"]
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert got["n_words"] == len(words) and got["word_chars"] == sum(map(len, words))
        assert got["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert got["n_dup_lines"] == len(lines) - len(set(lines)) and got["n_repeat_words"] == len(repeated)
    assert quality.filter_quality(odd_documents).columns == odd_documents.columns
    assert quality.filter_quality(no_documents).count() == 0


def test_repeated_windows_are_counted_once(spark):
    words = made_up_text(1, 10).split()
    docs = spark.createDataFrame([(" ".join(words + words + ["end"]),), (" ".join(["la"] * 30),)], "text string")
    assert [r["counts"]["n_repeat_words"] for r in quality.measure_quality(docs).collect()] == [20, 30]


def fill(sizes, weights, epochs):
    """Clamp and reshare, step by step."""
    target, free = {}, dict(weights)
    while free:
        left = sum(sizes.values()) - sum(target.values())
        share = {s: left * w / sum(free.values()) for s, w in free.items()}
        over = [s for s in free if share[s] > epochs * sizes[s]]
        if not over:
            return target | share
        for s in over:
            target[s] = epochs * sizes[s]
            del free[s]
    return target


def test_mix_meets_capped_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 40)), "big" if i % 10 else f"small{i % 3}") for i in range(3000)] + [(9999, "w " * 10, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = {"big": 1.0, "small0": 5.0, "small1": 2.0, "small2": 0.0, None: 1.0}
    weight = F.when(F.col("source").isNull(), 1.0).otherwise(mixing.named_weights({k: v for k, v in weights.items() if k}))
    mixed = mixing.mix_sources(docs, weight, max_epochs=3).select("doc.doc_id", "doc.source", "size", "source_size", "target", "repeats")
    first, again = sorted(mixed.collect()), sorted(mixed.collect())
    assert first == again and len(first) == len(rows)
    sizes = {r["source"]: r["source_size"] for r in first}
    wanted = fill(sizes, weights, 3)
    for source, size in sizes.items():
        taken = sum(r["size"] * r["repeats"] for r in first if r["source"] == source)
        target = next(r["target"] for r in first if r["source"] == source)
        assert target == pytest.approx(wanted[source]) and abs(taken - target) <= 20, source
    assert max(r["repeats"] for r in first) <= 3


def test_mix_passes_over_documents_that_do_not_fit(spark):
    rows = [(i, "w " * (100 + i % 90), "a") for i in range(700)] + [(9000, "w " * 60_000, "a"), (9001, "w " * 30_000, "a")]
    docs = spark.createDataFrame([*rows, (9999, "w", "b")], "doc_id long, text string, source string")
    for seed in range(6):  # in some of these draws a long document comes early
        mixed = mixing.mix_sources(docs, mixing.cyclic_weights(1), total=40_000, seed=seed).where("doc.source = 'a'")
        taken, target = mixed.agg(F.sum(F.col("size") * F.col("repeats")), F.first("target")).first()
        assert abs(taken - target) <= 0.002 * target, seed


def test_mix_of_odd_and_empty_tables(odd_documents, no_documents):
    assert mixing.mix_sources(odd_documents, mixing.cyclic_weights(5, 2, 1)).count() == odd_documents.count()
    assert mixing.sample_mix(odd_documents, mixing.cyclic_weights(5, 2, 1)).columns == odd_documents.columns
    assert mixing.sample_mix(no_documents, mixing.cyclic_weights(1)).count() == 0


def test_packing_round_trip(odd_documents, no_documents):
    from tokenizers import Tokenizer

    path = vocabulary("byte_bpe_50k.json")
    encode = Tokenizer.from_file(path)
    pieces = packing.pack_documents(odd_documents, path, end_id=2, capacity=packing.Capacity(tokens=256)).collect()
    assert packing.pack_documents(no_documents, path, end_id=2).count() == 0
    documents, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (str(p["doc_id"]), p["piece"])):
        if p["doc_id"] != 3:  # the repeated row
            assert p["start"] == len(documents.get(p["doc_id"], b"")) // 4
            documents[p["doc_id"]] = documents.get(p["doc_id"], b"") + p["ids"]
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for row in odd_documents.where("doc_id is null or doc_id <> 3").collect():
        ids = encode.encode(row["text"] or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(documents[row["doc_id"]], dtype="<u4").tolist() == ids
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 256


def test_packing_joins_documents_stored_far_apart(spark, tmp_path):
    # Stored by length: first those of 600 tokens, then those of 400.
    rows = [(i, " a" * (599 if i < 400 else 399)) for i in range(800)]
    spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(4, "doc_id").write.parquet(str(tmp_path / "d"))
    packed = packing.pack_documents(spark.read.parquet(str(tmp_path / "d")), vocabulary("byte_bpe_50k.json"), end_id=2)
    assert packed.agg(F.sum("length")).first()[0] == 400 * 1000
    assert packed.select("sequence_id").distinct().count() <= 420


@pytest.mark.parametrize("score", ["norm", "dot"])
def test_packing_keeps_every_capacity(score):
    lengths = np.random.default_rng(5).integers(1, 200, 600)
    capacity = packing.Capacity(tokens=400, documents=5, attention=60_000, score=score)
    sequence, _ = packing.best_fit(lengths, capacity)
    for s in np.unique(sequence):
        inside = lengths[sequence == s]
        assert inside.sum() <= 400 and len(inside) <= 5 and (inside**2).sum() <= 60_000


def test_token_counts(odd_documents, no_documents):
    import sentencepiece

    path = vocabulary("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for chunk, overlap in ((20_000, 200), (300, 20)):
        for row in token_counts.count_tokens(odd_documents, path, chunk=chunk, overlap=overlap).collect():
            text = row["doc"]["text"] or ""
            assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), len(model.encode(text)))
    assert token_counts.count_tokens(no_documents, path).count() == 0


def brute_components(prints, ids, bits):
    label = {i: i for i in range(len(prints))}
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= bits:
                old, new = label[a], label[b]
                label = {k: new if v == old else v for k, v in label.items()}
    return [min((ids[j] for j in label if label[j] == label[i] and ids[j] is not None), default=None) for i in label]


def test_near_duplicates(odd_documents, no_documents):
    rows = simhash.near_duplicates(odd_documents).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in odd_documents.collect()}
    for r in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), texts[r["doc_id"]]))
        grams = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        assert r["fingerprint"] % 2**64 == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    wanted = brute_components([r["fingerprint"] % 2**64 for r in rows], [r["doc_id"] for r in rows], 4)
    assert [r["component_id"] for r in rows] == wanted
    kept = simhash.drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns and kept.count() == len({r["root"] for r in rows})
    assert simhash.drop_near_duplicates(no_documents).count() == 0


def test_links_span_large_groups():
    draw = np.random.default_rng(2)
    flips = np.uint64(1) << draw.integers(0, 64, (3000, 3), dtype=np.uint64)
    prints = np.unique(np.uint64(0x1234567890ABCDEF) ^ flips[:, 0] ^ flips[:, 1] ^ flips[:, 2])
    links = simhash.spanning_links(prints, 2**64 - 1, 4)
    parent = {int(p): int(p) for p in prints}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        assert (np.bitwise_count(a ^ b) <= 64).all()
        for x, y in zip(a.tolist(), b.tolist()):
            parent[root(x)] = root(y)
    assert len({root(int(p)) for p in prints}) == 1


def test_repeated_passages(odd_documents, no_documents):
    rows = odd_documents.select("doc_id", "text").collect()
    order = lambda i: 2**63 if i is None else i
    first = {}
    for r in sorted(rows, key=lambda r: order(r["doc_id"])):
        data = (r["text"] or "").encode()
        for k in range(len(data) - 49):
            first.setdefault(data[k : k + 50], order(r["doc_id"]))
    wanted = []
    for r in rows:
        data = (r["text"] or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for k in range(len(data) - 49):
            if first[data[k : k + 50]] < order(r["doc_id"]):
                gone[k : k + 50] = True
        edges = np.diff(np.concatenate([[0], gone.astype(int)]))
        wanted.append((order(r["doc_id"]), bytes(b for b, g in zip(data, gone) if not g), int(gone.sum()), int((edges == 1).sum())))
    got = [(order(r["doc"]["doc_id"]), bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in passages.remove_repeats(odd_documents).collect()]
    assert sorted(got) == sorted(wanted) and sum(w[2] for w in wanted) > 100
    assert passages.drop_repeats(odd_documents).columns == odd_documents.columns
    assert passages.drop_repeats(no_documents).count() == 0


def test_trie_probabilities_sum_to_one():
    texts = [ppm.normal_form(made_up_text(i)) for i in range(30)]
    codes, counts = ppm.count_grams(texts)
    trie = ppm.ContextTrie(codes, np.full(len(codes), ppm.ORDER), counts)
    for context in (texts[0][7:12], b"\n" * 5, b"zzzzz", b" the "):
        every = np.array([int.from_bytes(context + bytes([b]), "little") for b in range(256)], dtype="<u8")
        assert (10 ** trie.log_probabilities(every).astype(float)).sum() == pytest.approx(1, abs=1e-3)


def test_language_model_scores(odd_documents, no_documents, spark):
    scored = lm_scoring.score_documents(odd_documents, train=F.col("doc_id") < 10).collect()
    trained = [WORD.findall((r["text"] or "").lower()) for r in odd_documents.where("doc_id < 10").collect()]
    count = Counter(w for words in trained for w in words)
    total = sum(count.values()) + len(trained)
    texts = {r["doc_id"]: r["text"] or "" for r in odd_documents.collect()}
    for r in scored:
        words = WORD.findall(texts[r["doc_id"]].lower())
        seen = [count[w] for w in words] + [len(trained)]
        base = sum(np.log10((c + 0.5) / (total + 0.5 * (len(count) + 2))) for c in seen)
        assert r["base_score"] == pytest.approx(base) and r["train_tokens"] == total
        assert (r["n_tokens"], r["n_known"]) == (len(seen), sum(c > 0 for c in seen)) and r["score"] < 0
    assert lm_scoring.score_documents(no_documents, train=F.lit(True)).count() == 0
    assert lm_scoring.score_documents(odd_documents, train=F.lit(False)).count() == len(scored)


def test_language_model_keeps_rare_contexts(spark, tmp_path):
    # Random letters: nearly every context is new, two million of them.
    letters = np.random.default_rng(4).integers(97, 123, (20, 110_000), dtype=np.uint8)
    texts = [row.tobytes().decode() for row in letters]
    rows = [*enumerate(texts), (100, texts[3][500:900]), (101, made_up_text(1))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "d"))
    scored = lm_scoring.score_documents(spark.read.parquet(str(tmp_path / "d")), train=F.col("doc_id") < 100).collect()
    codes, counts = ppm.count_grams([ppm.normal_form(t) for t in texts])
    whole = ppm.ContextTrie(codes, np.full(len(codes), ppm.ORDER), counts)
    wanted = ppm.text_scores(whole, [ppm.normal_form(t) for _, t in rows])
    assert len(codes) > 2_000_000
    assert {r["doc_id"]: r["score"] for r in scored} == pytest.approx(dict(zip([i for i, _ in rows], wanted)), rel=1e-4)


def test_nearest_neighbours(spark, tmp_path):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(900, 8)).round(3)
    vectors[100:400] = vectors[7]  # one vector holds a third of the rows
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] + [1.0] * 7), (None, [1.0] * 8), (1100, [1.0, 2.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(str(tmp_path / "v"))
    table = spark.read.parquet(str(tmp_path / "v"))
    found = hnsw.nearest_neighbours(table, F.col("vec_id") % 100 == 0, k=10, shard_rows=300).collect()
    hits = 0
    for q in range(0, 900, 100):
        away = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        away[q] = np.inf
        nearest = np.lexsort((np.arange(900), away))[:10].tolist()
        got = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert [g[0] for g in got] == list(range(1, 11))
        assert all(score == pytest.approx(away[i]) for _, i, score in got)
        hits += len({g[1] for g in got} & set(nearest))
    assert hits >= 0.9 * 90 and not [r for r in found if r["query_id"] >= 1000]
    assert hnsw.nearest_neighbours(table.where("false"), F.lit(True)).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header>Site name</header>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies on this page, as all pages do.</div>
<main><article><h1>A &amp; B</h1><p>First   paragraph of the <b>article</b>,\n long enough to count.<p>Second one&nbsp;follows here, also long enough.
<script>var x = "</p>";</script><p>Short.</p></article></main><aside>Read more</aside>
<section id="comments"><p>A reader's comment that is rather long and says very little of interest.</p></section>
<form>Sign up<input></form><footer>Imprint</footer></body></html>"""


def test_main_text(spark):
    rows = [(1, PAGE), (2, None), (3, ""), (4, "<nav>Menu</nav>"), (5, "plain text"), (6, "<p>a<p>b</div></b>&lt;")]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    got = {r["page"]["page_id"]: r["text"] for r in html_text.extract_text(pages).collect()}
    article = "A & B\nFirst paragraph of the article, long enough to count.\nSecond one follows here, also long enough.\nShort."
    assert got == {1: article, 2: "", 3: "", 4: "", 5: "plain text", 6: "a\nb\n<"}


def test_main_text_of_nested_layouts():
    long = "This sentence is a part of the long text. " * 12
    inner = f"<div class='entry-content'><p>{long}</p><p>{long}</p></div>"
    text = "\n".join(["Heading", "An intro.", long.strip(), long.strip()])
    for tag in ("article", "main"):
        page = f"<body><div>Imprint</div><{tag}><h1>Heading</h1><p>An intro.</p>{inner}</{tag}></body>"
        assert html_text.main_text(page) == text
    quoted = f"<div><p>Before it.</p><blockquote><p>{long * 9}</p></blockquote><p>After it.</p></div>"
    assert html_text.main_text(quoted) == f"Before it.\n{(long * 9).strip()}\nAfter it."


def test_main_text_inside_named_wrappers():
    long = "This sentence is a part of the long text. " * 12
    side = "<div class='sidebar'><p>Other pages of this site.</p></div>"
    replies = f"<div id='comments'><article><p>{long * 3}</p></article></div>"
    for name in ("layout has-sidebar", "no-sidebar", "search"):
        assert html_text.main_text(f"<div class='{name}'><div><p>{long}</p></div>{side}</div>") == long.strip()
        assert html_text.main_text(f"<div class='{name}'><article><p>{long}</p></article>{side}{replies}</div>") == long.strip()


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_fuzzy_lexicon_equals_edit_distance():
    terms = ["grumble", "snarky", "bog", "disagreeable"]
    lexicon = toxicity.FuzzyLexicon(terms)
    words = ["grumble", "grumbling", "grmble", "grumbble", "gxumble", "snark", "bog", "bogs", "bxg", "disagreable", "disagrexblx", "kind", ""]
    for word in words:
        near = [
            min(edit_distance(t, word[:n]) for n in range(len(word) + 1)) for t in terms if word[:1] == t[0]
        ]
        allowed = [toxicity.allowed_edits(t) for t in terms if word[:1] == t[0]]
        fits = [d for d, most in zip(near, allowed) if d <= most]
        assert lexicon.edits(word) == min(fits, default=-1), word


def test_toxicity_on_held_out_documents(spark, no_documents):
    # Made-up insults stand in for abusive words.
    rows, labels = [], []
    for i in range(400):
        words = made_up_text(i).split()
        if i % 4 == 0:
            words[5], words[20] = ("grumblehead", "snarkface")[i % 8 == 0], "snarkface"
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, toxic int").where("doc_id % 5 <> 0")
    model = toxicity.train_toxicity(docs, known)
    scored = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity(docs["text"], model)).collect()}
    assert all((scored[i] >= 0.3) == (i % 4 == 0) for i in range(0, 400, 5)) and scored[900] == scored[901] < 0.3
    plain, quoted = "you are a snarkface and it shows", 'they wrote "you are a snarkface" and left'
    assert model.features(plain)[1] > 0 and model.features(quoted)[2] > 0
    assert model.features("what a snarkfase")[1] > 0
    assert 0 <= toxicity.train_toxicity(no_documents, known).score("anything") <= 1
