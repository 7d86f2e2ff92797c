"""SimHash near-duplicates: fingerprints linked within a few bits.

A document's 64-bit fingerprint takes each bit by majority over the hashes of
its word shingles.  To find all fingerprints within ``max_bits`` of each other,
the 64 bits are cut into blocks; two close fingerprints differ in at most
``max_bits`` blocks, so they agree on all the others.  Fingerprints are
therefore grouped by every choice of ``blocks - max_bits`` blocks, and verified
by Hamming distance within the groups.  A group yields links that span its
connected parts, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadsift.llm.common import stored
from threadsift.llm.graph import components
from threadsift.workspace import ship_code

#: Groups beyond this size are split by further blocks of the bits that may still differ.
SPLIT_GROUP = 2048


def simhash(text: str, shingle: int) -> int:
    """The fingerprint as an unsigned integer; 0 for a text without words."""
    words = text.encode().lower().split()  # bytes: lower-cases A-Z, splits at ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    last = min(shingle, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), (ends[last:] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in spans], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """The fingerprint as a long (two's complement); null counts as empty."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return of(F.coalesce(text, F.lit("")))


def _masks(free: int, blocks: int, max_bits: int) -> list[int]:
    """For every choice of blocks that must agree, the mask of their bits within ``free``."""
    bits = [i for i in range(64) if free >> i & 1]
    parts = [sum(1 << int(i) for i in part) for part in np.array_split(bits, blocks)]
    return [sum(c) for c in combinations(parts, blocks - max_bits)]


def spanning_links(prints: np.ndarray, free: int, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what lies within ``max_bits`` among distinct fingerprints.

    ``free`` masks the bits in which they may differ at all.
    """
    found = []
    if len(prints) > SPLIT_GROUP and free.bit_count() > 3 * max_bits:
        for mask in _masks(free, max_bits + 2, max_bits):
            part = prints & np.uint64(mask)
            order = np.argsort(part, kind="stable")
            cuts = np.flatnonzero(np.diff(part[order])) + 1
            for group in np.split(order, cuts):
                if len(group) > 1:
                    found += spanning_links(prints[group], free & ~mask, max_bits)
        return found
    while len(prints) > 1:  # walk through one connected part after the other
        root, queue, prints = prints[0], [prints[0]], prints[1:]
        while queue and len(prints):
            near = np.bitwise_count(prints ^ queue.pop()) <= max_bits
            if near.any():
                linked, prints = prints[near], prints[~near]
                found.append((linked, np.full(len(linked), root)))
                queue.extend(linked)
    return found


def _link_groups(batches: Iterator[pa.RecordBatch], masks: list[int], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Verify groups of equal (choice, part); rows arrive sorted by group, which may span batches."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    carried = tuple(np.empty(0, dtype=t) for t in (np.int32, np.int64, np.uint64))

    def links(choice: np.ndarray, part: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        edge = np.flatnonzero((choice[1:] != choice[:-1]) | (part[1:] != part[:-1])) + 1
        starts, ends = np.concatenate([[0], edge]), np.concatenate([edge, [len(choice)]])
        two = starts[ends - starts == 2]
        x, y = prints[two], prints[two + 1]
        near = np.bitwise_count(x ^ y) <= max_bits
        found = [(x[near], y[near])]
        for s, e in zip(starts[ends - starts > 2], ends[ends - starts > 2]):
            found += spanning_links(prints[s:e], ~masks[choice[s]] & (2**64 - 1), max_bits)
        a, b = (np.concatenate([f[i] for f in found]).astype(np.uint64).view(np.int64) for i in (0, 1))
        return pa.record_batch([pa.array(a), pa.array(b)], schema=schema)

    for batch in batches:
        fresh = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
        fresh[2] = fresh[2].view(np.uint64)
        choice, part, prints = (np.concatenate(c) for c in zip(carried, fresh))
        if not len(choice):
            continue
        open_group = (choice == choice[-1]) & (part == part[-1])
        keep = len(choice) - int(open_group.sum())
        carried = (choice[keep:], part[keep:], prints[keep:])
        if keep:
            yield links(choice[:keep], part[:keep], prints[:keep])
    if len(carried[0]) > 1:
        yield links(*carried)


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that span all fingerprints within ``max_bits``, given one long column of distinct ones.

    More blocks are used as the fingerprints grow in number, so that few
    unrelated ones share a group; the links' components are the same for any.
    """
    count = prints.count()
    blocks = max_bits + 1
    while count > 2 ** (64 * (blocks - max_bits) // blocks - 2) and blocks < 2 * max_bits + 4:
        blocks += 1
    masks = _masks(2**64 - 1, blocks, max_bits)
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    name = prints.columns[0]
    grouped = prints.select(
        F.posexplode(F.array(*[F.col(name).bitwiseAND(F.lit(m).cast("long")) for m in signed])).alias("choice", "part"),
        F.col(name).alias("print"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _link_groups(batches, masks, max_bits)

    together = grouped.repartition("choice", "part").sortWithinPartitions("choice", "part", "print")
    return together.mapInArrow(run, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, shingle: int = 4, max_bits: int = 4, text_col: str = "text", id_col: str = "doc_id"
) -> DataFrame:
    """Per document: ``doc_id``, ``text_hash``, ``fingerprint`` (long) and ``component_id``.

    The component holds every document reachable over links of at most
    ``max_bits`` bits; its id is the smallest document id in it (null if all are
    null).  Null, empty and blank texts have fingerprint 0 and are linked like
    any other; equal rows are in one component.
    """
    ship_code(docs.sparkSession)
    prints = stored(
        docs.select(
            docs[id_col].alias("doc_id"),
            F.xxhash64(docs[text_col]).alias("text_hash"),
            fingerprint(docs[text_col], shingle).alias("fingerprint"),
        ),
        "fingerprints",
    )
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = components(link_fingerprints(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(rooted.join(smallest, "root").select("fingerprint", "root", "component_id"), "near-duplicate-groups")
    return prints.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint", "root", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, max_bits: int = 4, text_col: str = "text", id_col: str = "doc_id"
) -> DataFrame:
    """One document of each component, that with the smallest id, with its columns unchanged."""
    found = near_duplicates(docs, shingle, max_bits, text_col, id_col)
    first = found.groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("keep")
    )
    keep = stored(first.select(F.col("keep.doc_id").alias("_id"), F.col("keep.text_hash").alias("_hash")), "kept-documents")
    rows = docs.withColumn("_text_hash", F.xxhash64(docs[text_col]))
    kept = rows.join(keep, F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")), "left_semi")
    return kept.dropDuplicates([id_col, "_text_hash"]).drop("_text_hash")
