"""Token ids of whole texts under a public byte-level BPE vocabulary.

The vocabulary file is the ``tokenizers`` library's JSON.  Texts are cut where
the vocabulary's split pattern always cuts (before a space that is followed by
other characters, and between plain letters and sentence marks), so each word is
encoded once per worker and then looked up.  The ids equal the ``tokenizers``
library's own.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

#: Unicode white space, as the inside of a character class.
_SPACE = "\t-\r \x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)
#: Word-like units; every border between two units is also a border of the split pattern.
UNITS = re.compile(
    f" ?[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[.,;:!? \n]|$)| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
#: The published split pattern of byte-level BPE vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Units remembered per worker; texts with more distinct units are encoded all the same.
REMEMBERED = 1_000_000


def _byte_characters() -> dict[str, int]:
    """The characters that stand for the 256 bytes in such vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteTokenizer(dict):
    """Maps a unit to its ids (native unsigned 32-bit integers as bytes), encoding it on first use."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            described = json.load(f)
        model, splitter = described["model"], described.get("pre_tokenizer") or {}
        special = {t["content"]: t["id"] for t in described["added_tokens"]}
        plain = not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in described["added_tokens"])
        by_rank = all(
            model["vocab"]["".join(pair.split(" ") if isinstance(pair, str) else pair)] == 256 + i
            for i, pair in enumerate(model["merges"])
        )
        if splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"] or described["normalizer"] or not (by_rank and plain):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        byte_of = _byte_characters()
        ranks = {
            bytes(byte_of[c] for c in piece): i for piece, i in model["vocab"].items() if piece not in special
        }
        self._encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._special = {mark: array("I", [i]).tobytes() for mark, i in special.items()}
        marks = "|".join(map(re.escape, sorted(special, key=len, reverse=True)))
        self._marks = re.compile(f"({marks})" if marks else "(?!)")

    def __missing__(self, unit: str) -> bytes:
        packed = array("I", self._encoding.encode_ordinary(unit)).tobytes()
        if len(self) < REMEMBERED:
            self[unit] = packed
        return packed

    def ids(self, text: str) -> bytes:
        """The text's token ids, four bytes each.  Special strings are cut out first, as the library does."""
        if not self._marks.search(text):
            return b"".join(map(self.__getitem__, UNITS.findall(text)))
        parts = self._marks.split(text)
        return b"".join(self._special[part] if i % 2 else self.ids(part) for i, part in enumerate(parts) if part)


@lru_cache(maxsize=2)
def tokenizer(path: str) -> ByteTokenizer:
    """The worker's tokenizer for a vocabulary file, loaded once."""
    return ByteTokenizer(path)
