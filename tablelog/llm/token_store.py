"""Token ids in compact files that answer questions without being unpacked.

Each shard is one file of wavelet matrices, one for every stretch of tokens.  A
wavelet matrix keeps one plane of bits for each bit of an id, the highest first;
after each plane the tokens are ordered by that bit.  Counts of set bits at
regular steps make reading a token, counting an id in a range and finding its
next occurrence take one look at each plane.

File: the matrices one after another, then a compressed footer (tokens of each
matrix, its place in the file and its zeros by plane; ids and ends of the
documents), then the footer's place and length as two 64-bit integers.
"""

from __future__ import annotations

import io
import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelog.llm.pieces import PieceEncoder, pack_ids
from tablelog.llm.storage import create, open_at
from tablelog.llm.tables import id_key, id_of, read_table, stored
from tablelog.session import run_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
MATRIX_TOKENS = 1 << 19
# Room for the rare words of a text collection; encoding them again costs most.
CACHED = 1_000_000
RANK_STEP = 512


class WaveletMatrix:
    """Bit planes of one stretch of tokens."""

    def __init__(self, n: int, bits: int, zeros: list[int], data: bytes):
        self.n, self.bits, self.zeros = n, bits, zeros
        width, steps = -(-n // 8), n // RANK_STEP + 1
        planes = np.frombuffer(data, np.uint8)
        self.planes = [planes[k * width : (k + 1) * width] for k in range(bits)]
        ranks = np.frombuffer(data, "<u4", offset=bits * width)
        self.ranks = [ranks[k * steps : (k + 1) * steps] for k in range(bits)]

    @staticmethod
    def build(ids: np.ndarray, bits: int) -> tuple[list[int], bytes]:
        """Zeros of each plane, and the planes followed by their counts of set bits."""
        x, n = ids.astype(np.uint16 if bits <= 16 else np.uint32), len(ids)
        zeros, planes, ranks = [], [], []
        for bit in range(bits - 1, -1, -1):
            high = (x & x.dtype.type(1 << bit)).astype(bool)
            planes.append(np.packbits(high).tobytes())
            ones = np.flatnonzero(high)
            ranks.append(np.searchsorted(ones, np.arange(0, n + 1, RANK_STEP)).astype("<u4").tobytes())
            x = np.concatenate([x[np.flatnonzero(~high)], x[ones]])
            zeros.append(n - len(ones))
        return zeros, b"".join(planes + ranks)

    def ones_before(self, plane: int, i: int) -> int:
        step = i // RANK_STEP
        part = self.planes[plane][step * RANK_STEP // 8 : -(-i // 8)]
        bits = np.unpackbits(part, count=i - step * RANK_STEP)
        return int(self.ranks[plane][step]) + int(bits.sum())

    def token(self, i: int) -> int:
        out = 0
        for k in range(self.bits):
            bit = self.planes[k][i >> 3] >> (7 - (i & 7)) & 1
            ones = self.ones_before(k, i)
            i, out = (self.zeros[k] + ones if bit else i - ones), out << 1 | int(bit)
        return out

    def span(self, token: int, start: int, stop: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` in [start, stop) stand below the last plane."""
        for k in range(self.bits):
            a, b = self.ones_before(k, start), self.ones_before(k, stop)
            high = token >> (self.bits - 1 - k) & 1
            start, stop = (self.zeros[k] + a, self.zeros[k] + b) if high else (start - a, stop - b)
        return start, stop

    def count(self, token: int, start: int, stop: int) -> int:
        a, b = self.span(token, start, stop)
        return b - a

    def position(self, token: int, nth: int) -> int:
        """Place of the ``nth`` occurrence (from 0), followed back up through the planes."""
        i = self.span(token, 0, self.n)[0] + nth
        for k in range(self.bits - 1, -1, -1):
            high = token >> (self.bits - 1 - k) & 1
            want = i - self.zeros[k] if high else i
            at, until = 0, self.n
            while until - at > 1:  # the last place with at most ``want`` such bits before it
                mid = (at + until) // 2
                ones = self.ones_before(k, mid)
                at, until = (mid, until) if (ones if high else mid - ones) <= want else (at, mid)
            i = at
        return i

    def tokens(self) -> np.ndarray:
        """All tokens, read from the lowest plane up."""
        kind = np.uint16 if self.bits <= 16 else np.uint32
        below = np.zeros(self.n, kind)
        for k in range(self.bits - 1, -1, -1):
            high = np.unpackbits(self.planes[k], count=self.n).view(bool)
            ones, here = np.flatnonzero(high), np.empty(self.n, kind)
            here[np.flatnonzero(~high)] = below[: self.zeros[k]]
            here[ones] = below[self.zeros[k] :] | kind(1 << (self.bits - 1 - k))
            below = here
        return below


class ShardWriter:
    """Writes documents of tokens to one file, a matrix at a time."""

    def __init__(self, path: str, bits: int):
        self.file, self.bits, self.at = create(path), bits, 0
        self.held: list[np.ndarray] = []
        self.waiting = self.total = 0
        self.matrices: list[tuple[int, ...]] = []
        self.docs: list[tuple[int, int]] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.total += len(ids)
        self.docs.append((doc_id, self.total))
        self.held.append(ids)
        self.waiting += len(ids)
        if self.waiting >= MATRIX_TOKENS:
            self.flush()

    def flush(self) -> None:
        ids = np.concatenate([np.empty(0, np.uint32), *self.held])
        for start in range(0, len(ids), MATRIX_TOKENS):
            part = ids[start : start + MATRIX_TOKENS]
            zeros, data = WaveletMatrix.build(part, self.bits)
            self.file.write(data)
            self.matrices.append((len(part), self.at, len(data), *zeros))
            self.at += len(data)
        self.held, self.waiting = [], 0

    def close(self) -> None:
        self.flush()
        footer = io.BytesIO()
        np.savez_compressed(
            footer,
            bits=self.bits,
            matrices=np.array(self.matrices, "<i8").reshape(-1, 3 + self.bits),
            docs=np.array(self.docs, "<i8").reshape(-1, 2),
        )
        self.file.write(footer.getvalue() + struct.pack("<QQ", self.at, footer.tell()))
        self.file.close()


class TokenShard:
    """Reads one file; loads only the footer and the matrices asked for."""

    def __init__(self, path: str):
        self.file = open_at(path)
        size = self.file.size()
        at, length = struct.unpack("<QQ", self.file.read_at(16, size - 16))
        footer = np.load(io.BytesIO(self.file.read_at(length, at)))
        self.bits, self.matrices, self.docs = int(footer["bits"]), footer["matrices"], footer["docs"]
        self.starts = np.concatenate([[0], self.matrices[:, 0].cumsum()]).astype(np.int64)
        self.matrix = lru_cache(maxsize=2)(self._matrix)

    def __len__(self) -> int:
        return int(self.starts[-1])

    def _matrix(self, k: int) -> WaveletMatrix:
        n, at, length, *zeros = self.matrices[k].tolist()
        return WaveletMatrix(n, self.bits, zeros, self.file.read_at(length, at))

    def token(self, i: int) -> int:
        k = int(np.searchsorted(self.starts, i, side="right")) - 1
        return self.matrix(k).token(i - int(self.starts[k]))

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often ``token`` stands in [start, stop)."""
        stop, total = len(self) if stop is None else stop, 0
        for k, first in enumerate(self.starts[:-1].tolist()):
            a, b = max(start - first, 0), min(stop - first, int(self.matrices[k, 0]))
            total += self.matrix(k).count(token, a, b) if a < b else 0
        return total

    def positions(self, token: int) -> Iterator[int]:
        """Where ``token`` stands, ascending."""
        for k, first in enumerate(self.starts[:-1].tolist()):
            matrix = self.matrix(k)
            for nth in range(matrix.count(token, 0, matrix.n)):
                yield first + matrix.position(token, nth)

    def documents(self) -> Iterator[tuple[int, int, list[np.ndarray]]]:
        """(id, start, tokens in parts) of each document in turn."""
        k, part, used, begin = -1, np.empty(0, np.uint16), 0, 0
        for doc_id, end in self.docs.tolist():
            need, parts = end - begin, []
            while need:
                if used == len(part):
                    k, used = k + 1, 0
                    part = self._matrix(k).tokens()
                taken = part[used : used + need]
                parts.append(taken)
                used, need = used + len(taken), need - len(taken)
            yield doc_id, begin, parts
            begin = end


# Byte-level vocabularies write each byte as one character: printable Latin-1
# characters as they are, the others as the characters from 256 on, in order.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_HIDDEN = [b for b in range(256) if b not in _SHOWN]
BYTE_CHARS = {b: b for b in _SHOWN} | {b: 256 + i for i, b in enumerate(_HIDDEN)}


@lru_cache(maxsize=2)
def library_encoder(path: str) -> tuple[PieceEncoder, int]:
    """Encoder of a byte-level tokenizer file, and the bits that its ids need."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    model = tokenizer.model

    tokens, space = model.tokenize, chr(BYTE_CHARS[32])

    def encode(piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():  # only spaces are written otherwise
            text = piece.replace(" ", space)
        else:
            text = piece.encode().decode("latin-1").translate(BYTE_CHARS)
        return pack_ids([t.id for t in tokens(text)])

    return PieceEncoder(encode, cached=CACHED), int(tokenizer.get_vocab_size() - 1).bit_length()


def write_tokens(docs: DataFrame, folder: str, path: str, end_id: int = END_ID) -> DataFrame:
    """Write all documents' ids in ascending doc_id order, ``end_id`` after each.

    Returns one row for each file: its path, its place in the order and its
    tokens.  Null texts count as empty and a null doc_id comes first; rows that
    share a doc_id stand next to each other, by text.  A task that runs again
    writes a new file, and only files in the result belong to the table.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, bits = library_encoder(path)
        name, writer, part = f"{folder}/{uuid.uuid4().hex}.tokens", None, 0
        for batch in batches:
            writer = writer or ShardWriter(name, bits)
            for part, key, text in zip(batch["part"], batch["key"], batch["text"]):
                writer.add(key, np.append(np.frombuffer(encode(text), "<u4"), np.uint32(end_id)))
        if writer:
            writer.close()
            yield pd.DataFrame({"file": [name], "part": [part], "tokens": [writer.total]})

    rows = docs.select(id_key(F.col("doc_id")).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    ordered = ordered.select(F.spark_partition_id().alias("part"), "key", "text")
    return stored(ordered.mapInPandas(write, "file string, part int, tokens bigint"), "shards")


def read_tokens(shards: DataFrame) -> DataFrame:
    """Documents of the files in ``shards``: doc_id, start, n_tokens, crc32 of the packed ids."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, before in zip(batch["file"], batch["before"]):
                rows = []
                for key, start, parts in TokenShard(file).documents():
                    crc = 0
                    for ids in parts:
                        crc = zlib.crc32(ids.astype("<u4").tobytes(), crc)
                    rows.append((key, before + start, sum(map(len, parts)), crc))
                yield pd.DataFrame(rows, columns=["key", "start", "n_tokens", "ids_crc32"])

    # The window sees one row for each file.
    before = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    files = shards.withColumn("before", before).repartition(max(1, shards.count()))
    found = files.mapInPandas(read, "key bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    return found.select(id_of(F.col("key")).alias("doc_id"), "start", "n_tokens", "ids_crc32")


def run_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the ids of all documents to files and describe each from what they hold."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = read_table(spark, base_dir, "documents")
    return read_tokens(write_tokens(docs, run_folder(spark, "tokens"), path))
