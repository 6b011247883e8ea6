"""Byte-level BPE encoding and decoding.

The merges compile into a finite-state transducer.  Its states are determinised
only when a text first reaches them.  A state holds every place where the last
token may have ended, with the bytes since then and the tokens that are not yet
certain; a token is emitted once all of these agree on it, at the latest after
as many bytes as the longest token has.  Tokens may follow each other if merging
their joint bytes gives back the same two tokens.

Ids travel packed: little-endian unsigned 32-bit integers.  Null texts count as
empty and have no ids.
"""

from __future__ import annotations

import base64
import codecs
import gc
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tablelog.llm.pieces import PATTERN, PieceEncoder, pack_ids
from tablelog.llm.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
MOST_STEPS = 400_000
DECODED_AT_ONCE = 65_536


def merged(text: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Merge bytes by rank, the lowest first and leftmost among equals."""
    parts = [text[i : i + 1] for i in range(len(text))]
    while len(parts) > 1:
        pairs = [ranks.get(a + b, 1 << 32) for a, b in zip(parts, parts[1:])]
        least = min(pairs)
        if least == 1 << 32:
            break
        i = pairs.index(least)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


class Transducer:
    """Encodes one piece at a time; ``ranks`` holds every token and every single byte."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.starts = {t[:n] for t in ranks for n in range(1, len(t))}
        self.follows: dict[tuple[bytes, bytes], bool] = {}
        self.halves: dict[bytes, tuple[bytes, bytes]] = {}
        self.reset()

    def reset(self) -> None:
        # A state: (bytes since a possible token end, that token, tokens not yet emitted).
        start = ((b"", b"", ()),)
        self.states, self.numbers = [start], {start: 0}
        self.steps: dict[int, tuple[int, tuple[int, ...]]] = {}

    def made_of(self, token: bytes) -> tuple[bytes, bytes]:
        """The two parts whose merge makes a token."""
        if token not in self.halves:
            earlier = {p: r for i in range(len(token)) for j in range(i + 2, len(token) + 1)
                       if (r := self.ranks.get(p := token[i:j], self.ranks[token])) < self.ranks[token]}
            first, *_, last = merged(token, earlier)
            self.halves[token] = first, last
        return self.halves[token]

    def may_follow(self, last: bytes, token: bytes) -> bool:
        """Whether merging the joint bytes of two tokens gives back the same two."""
        key = (last, token)
        found = self.follows.get(key)
        if found is None:
            if len(self.follows) >= MOST_STEPS:
                self.follows.clear()
            found = self.follows[key] = not last or self.stay_apart(last, token)
        return found

    def stay_apart(self, a: bytes, b: bytes) -> bool:
        """Undo merges on both sides of the border, the latest first.

        The two stay apart if nothing could merge across the border before the parts
        there went into their tokens.
        """
        never = 1 << 32
        made = lambda part: self.ranks[part] if len(part) > 1 else -1
        until, of_a, of_b = never, made(a), made(b)
        while self.ranks.get(a + b, never) >= until:
            if of_a < 0 and of_b < 0:
                return True
            if of_a > of_b:
                until, a = of_a, self.made_of(a)[1]
                of_a = made(a)
            else:
                # Of equal merges the left one comes first.
                until, b = of_b + 1, self.made_of(b)[0]
                of_b = made(b)
        return False

    def step(self, at: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """Determinise the transition from a state over one byte."""
        ends, b = [], bytes((byte,))
        for since, last, held in self.states[at]:
            since += b
            if since in self.starts:
                ends.append((since, last, held))
            rank = self.ranks.get(since)
            if rank is not None and self.may_follow(last, since):
                ends.append((b"", since, (*held, rank)))
        shared = ends[0][2]
        for _, _, held in ends[1:]:
            n = 0
            while n < len(shared) and n < len(held) and shared[n] == held[n]:
                n += 1
            shared = shared[:n]
        state = tuple([(since, last, held[len(shared) :]) for since, last, held in ends])
        number = self.numbers.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
        found = self.steps[at << 8 | byte] = number, shared
        return found

    def encode(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self.steps) >= MOST_STEPS:
            self.reset()
        at, out = 0, []
        for byte in piece:
            at, tokens = self.steps.get(at << 8 | byte) or self.step(at, byte)
            out += tokens
        return out + list(next(held for since, _, held in self.states[at] if not since))


@lru_cache(maxsize=2)
def load_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def encoder(path: str, pattern: str = PATTERN) -> PieceEncoder:
    """The encoder of a rank file, one for each process."""
    transducer = Transducer(load_ranks(path))
    return PieceEncoder(lambda piece: pack_ids(transducer.encode(piece.encode())), pattern)


def decode_stream(ids: Iterable[int], tokens: dict[int, bytes]) -> Iterator[str]:
    """Text of ids as they arrive.

    Characters whose bytes are split between tokens wait for the rest; bytes
    that are not UTF-8 become replacement characters.
    """
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for i in ids:
        if text := machine.decode(tokens[i]):
            yield text
    if text := machine.decode(b"", True):
        yield text


@lru_cache(maxsize=2)
def token_bytes(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in load_ranks(path).items()}


def decode_packed(ids: bytes, tokens: dict[int, bytes]) -> str:
    """Text of packed ids, fed to the UTF-8 machine in stretches of bounded length."""
    machine, out = codecs.getincrementaldecoder("utf-8")("replace"), []
    for at in range(0, len(ids), 4 * DECODED_AT_ONCE):
        part = np.frombuffer(ids, "<u4", min(DECODED_AT_ONCE, (len(ids) - at) // 4), at).tolist()
        out.append(machine.decode(b"".join(map(tokens.__getitem__, part))))
    return "".join(out) + machine.decode(b"", True)


def ranks_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def decoded(ids: Column, path: str) -> Column:
    """Text of a column of packed ids."""

    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        tokens = token_bytes(path)
        return pa.array((decode_packed(ids.as_py(), tokens) for ids in packed), pa.string())

    return decode(F.coalesce(ids, F.lit(b"")))


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """Ids of each text and the text they give back: (doc_id, token_ids, decoded).

    One task does both, and hands on few texts at a time.
    """

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, tokens = encoder(path), token_bytes(path)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = [encode(text.as_py()) for text in part["text"]]
                columns = [part["doc_id"], pa.array(ids, pa.binary()), pa.array([decode_packed(i, tokens) for i in ids], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "token_ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(both, f"doc_id {kind}, token_ids binary, decoded string")


def tokenize(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Documents with their packed ids (token_ids) and how many there are (n_tokens).

    Columns of ``docs`` with these names stay, as token_ids_before and n_tokens_before.
    """
    docs = docs.withColumnsRenamed({c: f"{c}_before" for c in ("token_ids", "n_tokens")})
    path = path or ranks_path()
    names = [*docs.columns, "token_ids", "n_tokens"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = encoder(path)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = [of(text.as_py() or "") for text in part["text"]]
                added = [pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64())]
                yield pa.RecordBatch.from_arrays([*part.columns, *added], names)
        # Python workers outlive a task, and other stages need their memory next.
        del of
        encoder.cache_clear()
        gc.collect()

    kinds = StructType([*docs.schema, StructField("token_ids", BinaryType()), StructField("n_tokens", LongType())])
    return docs.mapInArrow(encode, kinds)


def run_bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode all documents and decode them again: digests of ids and texts."""
    return round_trip(read_table(spark, base_dir, "documents"), ranks_path()).select(
        "doc_id",
        F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
