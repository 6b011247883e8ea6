"""Encode texts piece by piece with a cache, for byte-pair tokenizers.

Such tokenizers split a text by a pattern and encode each piece for itself, so
equal pieces need encoding once.  Texts are first cut before spaces and line
feeds, which is much cheaper than the pattern: the pattern never joins what
stands before white space with what follows, unless white space stands on both
sides of it or ends the text.  Texts with such runs go through the pattern whole.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable
from string import punctuation

# Splits text into contractions, words, numbers, other signs and white space;
# the pattern of the public byte-level tokenizers.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
LONG_SPACE = re.compile(r"\s\s(?:\s|\Z)")
CACHED = 200_000


# Most pieces have few ids; ready-made formats pack them quicker.
PACKERS = [struct.Struct(f"<{n}I").pack for n in range(32)]


def pack_ids(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    n = len(ids)
    return PACKERS[n](*ids) if n < len(PACKERS) else struct.pack(f"<{n}I", *ids)


class PieceCache(dict):
    """Packed ids by piece, filled by ``encode``.

    When half of the room is full, its pieces become the old ones.  Those that are
    used again come back without encoding, the others go at the next change.
    """

    def __init__(self, encode: Callable[[str], bytes], most: int = CACHED):
        super().__init__()
        self.encode, self.most = encode, most
        self.old: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.old.get(piece)
        if ids is None:
            ids = self.encode(piece)
        if len(self) >= self.most // 2:
            self.old = dict(self)
            self.clear()
        self[piece] = ids
        return ids


class PieceEncoder:
    """Encodes texts to packed ids, given a function that encodes one piece.

    ``cached`` is how many pieces, and how many parts of texts, it keeps at most.
    """

    def __init__(self, encode_piece: Callable[[str], bytes], pattern: str = PATTERN, cached: int = CACHED):
        import regex

        self.split = regex.compile(pattern).findall
        self.pieces = PieceCache(encode_piece, cached)
        # Parts as str.split(" ") leaves them: a space came before, unless a line feed leads.
        self.parts = PieceCache(self.encode_part, cached)
        self.quick = pattern == PATTERN

    def encode_part(self, part: str) -> bytes:
        # By the pattern, a word and the signs after it are a piece each.
        word = part.rstrip(punctuation)
        if word.isalpha():
            if word == part:  # held as a part already
                return self.pieces.encode(" " + part)
            return self.parts[word] + self.pieces[part[len(word) :]]
        return self.by_pattern(part if part[:1] == "\n" else " " + part)

    def by_pattern(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def __call__(self, text: str) -> bytes:
        if not self.quick or LONG_SPACE.search(text):
            return self.by_pattern(text)
        first, *rest = text.replace("\n", " \n").split(" ")
        return self.by_pattern(first) + b"".join(map(self.parts.__getitem__, rest))
