"""Token counts of whole texts, huge ones included, by overlap resynchronisation.

A text beyond ``chunk`` characters is encoded as overlapping chunks with
character offsets.  Two neighbours are joined at a border that both encodings
have and that is proven stable: no piece of the vocabulary holds the two
characters beside it next to each other, so no merge can ever cross it and the
pieces on either side are those of the whole text.  Where an overlap holds no
such border, the chunk is widened until it does, up to the rest of the text.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadsift.workspace import ship_code

CHUNK = 20_000
OVERLAP = 200


class PieceCounter:
    """Counts the pieces of a ``sentencepiece`` BPE model."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.inside: set[str] = set()  # character pairs that some piece holds side by side
        byte_pieces = False
        for i in range(self.model.get_piece_size()):
            byte_pieces |= self.model.is_byte(i)
            if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i)):
                piece = self.model.id_to_piece(i).replace("▁", " ")
                self.inside.update(map("".join, zip(piece, piece[1:])))
        # Without byte pieces, unknown neighbours are fused into one piece, so nothing is proven.
        self.splices = byte_pieces

    def starts(self, text: str) -> list[int]:
        """The character at which each piece of ``text`` begins (the library tells the byte)."""
        begins = [p.begin for p in self.model.encode(text, return_type="proto").pieces]
        utf8 = np.frombuffer(text.encode(), dtype=np.uint8)
        return np.searchsorted(np.flatnonzero(utf8 & 0xC0 != 0x80), begins).tolist()

    def count(self, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
        if len(text) <= chunk or not self.splices:
            return len(self.model.encode(text))
        total, begin, joined = 0, 0, 0  # joined: the border up to which pieces are counted
        end = chunk
        left = self.starts(text[:end])
        while end < len(text):
            next_begin = end - overlap
            next_end = min(len(text), next_begin + chunk)
            right = self.starts(text[next_begin:next_end])
            ours = {begin + at for at in left}
            # The first character of a chunk and its last piece depend on the cut itself.
            border = next(
                (
                    next_begin + at
                    for at in right
                    if 0 < at < overlap
                    and next_begin + at > joined
                    and next_begin + at in ours
                    and text[next_begin + at - 1 : next_begin + at + 1] not in self.inside
                ),
                None,
            )
            if border is None:  # widen: take in more of the text before trying to join again
                end = min(len(text), end + max(overlap, end - begin))
                left = self.starts(text[begin:end])
                continue
            total += sum(joined <= begin + at < border for at in left)
            begin, end, left, joined = next_begin, next_end, right, border
        return total + sum(begin + at >= joined for at in left)


@lru_cache(maxsize=2)
def piece_counter(path: str) -> PieceCounter:
    return PieceCounter(path)


def token_count(text: Column, model: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> Column:
    """Tokens of a text under the model file, without begin or end tokens; null counts as empty."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = piece_counter(model)
        return pd.Series([counter.count(t, chunk, overlap) for t in texts], dtype="int64")

    return count(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, model: str, text_col: str = "text", **options: int) -> DataFrame:
    """One row per document: ``doc`` (the input row), ``n_bytes`` of UTF-8 and ``n_tokens``.

    Null and empty texts have 0 of both.  The input's columns stay inside ``doc``.
    """
    ship_code(docs.sparkSession)
    text = docs[text_col].cast("string")
    return docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
        F.octet_length(F.coalesce(text, F.lit(""))).cast("long").alias("n_bytes"),
        token_count(text, model, **options).alias("n_tokens"),
    )
