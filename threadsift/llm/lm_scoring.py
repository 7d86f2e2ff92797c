"""Scores of whole documents under a language model learned from the corpus.

Two models are trained on the same documents: a byte-context trie (prediction by
partial matching, see ``ppm``) and, as a yardstick, word frequencies.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadsift.llm import ppm
from threadsift.llm.chunks import by_shard, chunk_number, meet, runs, shard_count, unpacked
from threadsift.llm.common import stored
from threadsift.workspace import ship_code


def _keys(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def _ask_counts(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Every distinct word of a chunk, with its count in the chunk's training documents."""
    for batch in batches:
        texts, train = batch.column(1), batch.column(2).to_pylist()
        for begin, end in runs(batch.column(0).to_numpy()):
            counts: Counter[bytes] = Counter()
            other: set[bytes] = set()
            for i in range(begin, end):
                words = texts[i].as_py().encode().lower().split()
                counts.update(words) if train[i] else other.update(words)
            words = [*counts, *(other - counts.keys())]
            n = np.zeros(len(words), dtype=np.uint32)
            n[: len(counts)] = list(counts.values())
            keys = _keys(words)
            parts = [(shard, keys[at].tobytes(), n[at].tobytes()) for shard, at in by_shard(keys, shards)]
            if parts:
                shard, keys, n = zip(*parts)
                chunk = [batch.column(0)[begin].as_py()] * len(parts)
                yield pa.record_batch(
                    [pa.array(shard, pa.int32()), pa.array(chunk), pa.array(keys), pa.array(n)], names=["shard", "chunk", "keys", "n"]
                )


def _answer_counts(asked: pa.Table) -> pa.Table:
    """Corpus counts of the words that each chunk asked for; the shard's totals ride on its first row."""
    keys, bounds = unpacked(asked["keys"], "u8")
    n, _ = unpacked(asked["n"], "u4")
    distinct, inverse = np.unique(keys, return_inverse=True)
    total = np.bincount(inverse, weights=n, minlength=len(distinct)).astype(np.int64)
    answers = [total[inverse[a:b]].tobytes() for a, b in zip(bounds, bounds[1:])]
    rest = [0] * (len(answers) - 1)
    return pa.table(
        {
            "chunk": asked["chunk"],
            "keys": asked["keys"],
            "n": pa.array(answers, pa.binary()),
            "tokens": pa.array([int(total.sum()), *rest]),
            "kinds": pa.array([int(np.count_nonzero(total)), *rest]),
        }
    )


def _ask_scores(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Every distinct byte with its context in a chunk, in ascending order for each shard."""
    chunk, codes = None, np.empty(0, dtype=np.uint64)

    def asked() -> pa.RecordBatch:
        shard, keys = zip(*[(shard, codes[at].tobytes()) for shard, at in ppm.grams_by_shard(codes, shards)])
        return pa.record_batch(
            [pa.array(shard, pa.int32()), pa.array([chunk] * len(shard), pa.int64()), pa.array(keys)], names=["shard", "chunk", "codes"]
        )

    for batch in batches:
        for begin, end in runs(batch.column(0).to_numpy()):
            here = batch.column(0)[begin].as_py()
            if here != chunk:  # a chunk may go on in the next batch
                if chunk is not None:
                    yield asked()
                chunk, codes = here, codes[:0]
            texts = [ppm.normal_form(t.as_py()) for t in batch.column(1)[begin:end]]
            codes = ppm.distinct(np.concatenate([codes, ppm.distinct_grams(texts)]))
    if chunk is not None:
        yield asked()


def _answer_scores(contexts: pa.Table, asked: pa.Table, shared: tuple[np.ndarray, np.ndarray], block: int = 1 << 19) -> pa.Table:
    """log10 probabilities of what each chunk asked for, in the same order."""
    codes, bounds = unpacked(asked["codes"], "u8")
    if len(codes):
        trie = ppm.shard_trie(unpacked(contexts["codes"], "u8")[0], unpacked(contexts["n"], "i8")[0], shared)
        logs = np.concatenate([trie.log_probabilities(codes[i : i + block]).astype("f4") for i in range(0, len(codes), block)])
    answers = [logs[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
    return pa.table({"chunk": asked["chunk"], "shard": asked["shard"], "logs": pa.array(answers, pa.binary())})


def score_documents(docs: DataFrame, train: Column, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Score every document under models trained on the rows where ``train`` is true.

    Texts are lower-cased (A-Z) and split at ASCII white space; one end token
    follows the words.  Returns the id, ``trained`` (the flag), ``n_tokens``,
    ``n_known`` (tokens that occur in training), ``train_tokens``, ``base_score``
    (add-half word frequencies) and ``score`` (the byte-context trie), both as
    log10 of the text's probability.  Null counts as empty: an end token alone.
    Repeated rows are scored, and trained on, as often as they occur; with no
    training rows every byte is equally likely.
    """
    spark = docs.sparkSession
    ship_code(spark)
    shards = shard_count(spark)
    flag = F.coalesce(train, F.lit(False))
    chunked = docs.select(
        chunk_number().alias("chunk"), F.coalesce(docs[text_col], F.lit("")).alias("text"), flag.alias("trained"), docs[id_col].alias("id")
    )

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _ask_counts(batches, shards)

    asked = chunked.select("chunk", "text", "trained").mapInArrow(ask, "shard int, chunk long, keys binary, n binary")
    answers = asked.groupBy("shard").applyInArrow(
        _answer_counts, "chunk long, keys binary, n binary, tokens long, kinds long"
    )
    answers = stored(answers, "word-counts")
    sums = answers.agg(F.sum("tokens"), F.sum("kinds")).first()
    ends = docs.where(flag).count()
    tokens, kinds = (sums[0] or 0) + ends, (sums[1] or 0) + (ends > 0)

    contexts = ppm.count_contexts(docs.where(flag), shards, text_col)
    shared = spark.sparkContext.broadcast(ppm.shared_contexts(contexts))

    def ask_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _ask_scores(batches, shards)

    def answer_scores(contexts: pa.Table, asked: pa.Table) -> pa.Table:
        return _answer_scores(contexts, asked, shared.value)

    asked = chunked.select("chunk", "text").mapInArrow(ask_scores, "shard int, chunk long, codes binary")
    logs = contexts.groupBy("shard").cogroup(asked.groupBy("shard")).applyInArrow(answer_scores, "chunk long, shard int, logs binary")
    id_type = chunked.schema["id"].dataType.simpleString()

    def score(documents: pa.Table, answered: pa.Table) -> pa.Table:
        counted = answered.filter(pc.is_valid(answered["keys"]))
        keys, _ = unpacked(counted["keys"], "u8")
        found, _ = unpacked(counted["n"], "i8")
        order = np.argsort(keys)
        keys, found = keys[order], found[order]
        texts = [t.as_py().encode().lower().split() for t in documents["text"]]
        distinct = list(set().union(*texts))
        count = dict(zip(distinct, found[np.searchsorted(keys, _keys(distinct))].tolist() if distinct else ()))
        scale = np.log10(tokens + 0.5 * (kinds + 1))
        n_tokens, n_known, base = [], [], []
        for words in texts:
            c = np.fromiter(map(count.__getitem__, words), dtype=np.float64, count=len(words))
            n_tokens.append(len(words) + 1)
            n_known.append(int(np.count_nonzero(c)) + (ends > 0))
            base.append(float(np.log10(c + 0.5).sum() + np.log10(ends + 0.5) - (len(words) + 1) * scale))
        coded = [b" ".join(words) + ppm.END for words in texts]
        codes = ppm.distinct_grams(coded)
        logs = np.empty(len(codes))
        known = answered.filter(pc.is_valid(answered["logs"]))
        of_shard = dict(zip(known["shard"].to_pylist(), known["logs"]))
        for shard, at in ppm.grams_by_shard(codes, shards):
            logs[at] = np.frombuffer(of_shard[shard].as_py(), dtype="f4")
        return pa.table(
            {
                "id": documents["id"],
                "trained": documents["trained"],
                "n_tokens": pa.array(n_tokens, pa.int64()),
                "n_known": pa.array(n_known, pa.int64()),
                "train_tokens": pa.array([tokens] * len(texts), pa.int64()),
                "base_score": pa.array(base, pa.float64()),
                "score": pa.array(ppm.text_scores(ppm.KnownCodes(codes, logs), coded), pa.float64()),
            }
        )

    scored = meet(
        chunked,
        answers.select("chunk", "keys", "n").unionByName(logs, allowMissingColumns=True),
        score,
        f"id {id_type}, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
    return scored.withColumnRenamed("id", id_col)
