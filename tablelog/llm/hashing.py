"""Vectorised 64-bit hashes of words and byte strings, for use inside tasks."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
BLOCK = 1 << 20
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(BASE, BLOCK + 1), _powers(INVERSE, BLOCK + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sums(data: np.ndarray) -> np.ndarray:
    """Running sums of a block's bytes times powers of the base, from 0."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _UP[: len(data)], out=out[1:])
    return out


def between(totals: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the strings from ``starts`` to ``ends``, wherever they stand in the block."""
    return (totals[ends] - totals[starts]) * _DOWN[starts]


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each word between ASCII white space, in order."""
    data, out, at = np.frombuffer(text, np.uint8), [np.empty(0, np.uint64)], 0
    while at < len(data):
        block = data[at : at + BLOCK]
        edge = np.diff(_SPACE[block].astype(np.int8), prepend=1, append=1)
        starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        if len(starts) and at + BLOCK < len(data) and ends[-1] == len(block):
            # The last word may go on in the next block.
            if starts[-1] == 0:  # a word longer than a block
                stop = at + BLOCK
                while stop < len(data) and not _SPACE[data[stop]]:
                    stop += 1
                parts = [hash_bytes(data[i : min(i + BLOCK, stop)]) for i in range(at, stop, BLOCK)]
                out.append(np.array([hash_bytes(np.array(parts, np.uint64).view(np.uint8))], np.uint64))
                at = stop
                continue
            block, starts, ends = block[: starts[-1]], starts[:-1], ends[:-1]
        out.append(mix(between(sums(block), starts, ends) + (ends - starts).astype(np.uint64)))
        at += len(block)
    return np.concatenate(out)


def hash_bytes(data: np.ndarray) -> int:
    """Hash of at most one block of bytes."""
    return int(mix(sums(data)[-1:] + np.uint64(len(data)))[0])


def shingles(text: bytes, words: int) -> np.ndarray:
    """Distinct hashes of all runs of ``words`` words, ascending; A-Z count as a-z.

    A text with fewer words is one run, a text without words has none.
    """
    hashed = word_hashes(text.lower())
    if not len(hashed):
        return hashed
    run = min(words, len(hashed))
    total = np.full(len(hashed) - run + 1, len(hashed) < words, np.uint64)
    for i in range(run):
        total = mix(total * np.uint64(BASE) + hashed[i : len(hashed) - run + 1 + i])
    return np.unique(total)
