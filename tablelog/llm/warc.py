"""Web archives (WARC) with a two-level index of captures.

Archives hold one gzip member for each record, so a record is read by its place
alone.  Index entries are sorted by URL key, the host reversed so that a site's
pages stand together, and packed into compressed blocks.  A sparse directory
keeps the first key of each block.  A lookup searches the directory, unpacks one
block, and then reads just the ranges of the records it wants.

Of pages with equal payloads of some length only one is stored; the others are
revisit records that refer to it.  Null payloads count as empty, and a null or
malformed URL is kept as it is, with its text as the key.
"""

from __future__ import annotations

import base64
import bisect
import hashlib
import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelog.llm.storage import create, open_at
from tablelog.llm.tables import read_table, stored
from tablelog.session import run_folder

LEAST_SHARED_BYTES = 1000
BLOCK_ENTRIES = 2000
DATE = "1970-01-01T00:00:00Z"
PLACE = "file string, offset bigint, length bigint"
RECORD = (
    "page_id bigint, url string, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, payload binary"
)


def url_key(url: str | None) -> str:
    """Sort key of a URL: net,example,www)/path?query."""
    found = re.match(r"(?i)^https?://(?:[^/?#@]*@)?([^/?#:]+)(:\d+)?([^#]*)", url or "")
    if not found:
        return url or ""
    host, port, rest = found.groups()
    return f"{','.join(reversed(host.lower().split('.')))}{port or ''}){rest or '/'}"


def _header(url: str | None) -> str:
    """A URL on one header line; control characters and % signs are escaped."""
    return re.sub(r"[%\x00-\x20\x7f-\U0010ffff]", lambda m: quote(m[0]), url or "")


def record_bytes(
    page_id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None
) -> bytes:
    """One gzip member: a response with its payload, or a revisit without."""
    name = lambda i: f"<urn:page:{i or ''}>"
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    body = http.encode() + (b"" if revisit else payload)
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": DATE,
        "WARC-Target-URI": None if url is None else _header(url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Refers-To": name(refers_to) if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(body),
    }
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in head.items() if v is not None), "", ""]
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress("\r\n".join(lines).encode() + body + b"\r\n\r\n") + packer.flush()


def parse_record(packed: bytes) -> dict:
    """Fields of one gzip member; checks a response's payload against its digest."""
    head, _, rest = zlib.decompress(packed, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda key: int(n) if (n := fields.get(key, "")[len("<urn:page:") : -1]) else None
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {
        "page_id": number("WARC-Record-ID"),
        "url": unquote(fields["WARC-Target-URI"]) if "WARC-Target-URI" in fields else None,
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": digest,
        "payload": None if revisit else payload,
    }


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each page; returns its URL key and place.

    Among equal payloads of ``LEAST_SHARED_BYTES`` or more the largest page_id
    is the response.  Rows that repeat that page are responses as well.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha1("html"))
    firsts = (
        pages.filter(F.octet_length("html") >= LEAST_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    # Ids travel as text: pandas would turn a column with nulls into floats.
    rows = pages.join(firsts, "digest", "left").select(
        F.col("page_id").cast("string").alias("page_id"),
        "url",
        "html",
        "digest",
        refers.cast("string").alias("refers_to"),
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, file, at = f"{folder}/{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            file, places = file or create(path), []
            for page_id, url, html, digest, refers_to in batch.astype(object).values.tolist():
                packed = record_bytes(page_id, url, html.encode(), digest, refers_to)
                file.write(packed)
                places.append((url_key(url), path, at, len(packed)))
                at += len(packed)
            yield pd.DataFrame(places, columns=["key", "file", "offset", "length"])
        if file:
            file.close()

    return stored(rows.mapInPandas(write, f"key string, {PLACE}"), "captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sort captures by key into index files; returns (first key, path), a row for each file."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, file, at, blocks, held = f"{folder}/{uuid.uuid4().hex}.idx", None, 0, [], []
        for batch in batches:
            file = file or create(path)
            held += batch[["key", "file", "offset", "length"]].values.tolist()
            while len(held) >= BLOCK_ENTRIES:
                at = _write_block(file, held[:BLOCK_ENTRIES], at, blocks)
                held = held[BLOCK_ENTRIES:]
        if file:
            if held:
                at = _write_block(file, held, at, blocks)
            directory = zlib.compress(json.dumps(blocks).encode())
            file.write(directory + struct.pack("<QQ", at, len(directory)))
            file.close()
            yield pd.DataFrame({"first": [blocks[0][0]], "path": [path]})

    ordered = captures.repartitionByRange("key", "file", "offset").sortWithinPartitions("key", "file", "offset")
    return stored(ordered.mapInPandas(write, "first string, path string"), "index")


def _write_block(file, entries: list, at: int, blocks: list) -> int:
    packed = zlib.compress(json.dumps(entries).encode())
    file.write(packed)
    blocks.append((entries[0][0], at, len(packed)))
    return at + len(packed)


class IndexFile:
    """One index file: its directory in memory, its blocks read on demand."""

    def __init__(self, path: str):
        self.file = open_at(path)
        size = self.file.size()
        at, length = struct.unpack("<QQ", self.file.read_at(16, size - 16))
        self.blocks = json.loads(zlib.decompress(self.file.read_at(length, at)))
        self.firsts = [b[0] for b in self.blocks]
        self.block = lru_cache(maxsize=4)(self._block)

    def _block(self, k: int) -> tuple[list[str], list]:
        _, at, length = self.blocks[k]
        entries = json.loads(zlib.decompress(self.file.read_at(length, at)))
        return [e[0] for e in entries], entries

    def find(self, key: str) -> Iterator[list]:
        """Entries of a key, which may run over several blocks."""
        for k in range(max(0, bisect.bisect_left(self.firsts, key) - 1), len(self.blocks)):
            if self.firsts[k] > key:
                return
            keys, entries = self.block(k)
            yield from entries[bisect.bisect_left(keys, key) : bisect.bisect_right(keys, key)]


def locate(index: DataFrame, urls: DataFrame) -> DataFrame:
    """Places of all captures of the column ``url``, each URL key counted once.

    The driver and tasks hold one row for each index file, not for each capture.
    A key is looked up in each file by itself, so that one with many captures
    spreads over the tasks.
    """
    files = sorted((r["first"], r["path"]) for r in index.collect())
    firsts = [f for f, _ in files]

    @F.pandas_udf("string")
    def keys(url: pd.Series) -> pd.Series:
        return url.map(url_key, na_action=None)

    @F.pandas_udf("array<int>")
    def holders(key: pd.Series) -> pd.Series:
        return key.map(lambda k: range(max(0, bisect.bisect_left(firsts, k) - 1), bisect.bisect_right(firsts, k))).map(list)

    columns = ["file", "offset", "length"]

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_index = lru_cache(maxsize=4)(IndexFile)
        for batch in batches:
            places = []
            for key, k in zip(batch["key"], batch["holder"]):
                for entry in open_index(files[k][1]).find(key):
                    places.append(entry[1:])
                    if len(places) == BLOCK_ENTRIES:
                        yield pd.DataFrame(places, columns=columns)
                        places = []
            yield pd.DataFrame(places, columns=columns)

    # In key order, so that neighbouring lookups share blocks.
    wanted = urls.select(keys("url").alias("key")).distinct()
    wanted = wanted.select("key", F.explode(holders("key")).alias("holder"))
    ranged = wanted.repartitionByRange(max(1, len(files)), "key", "holder")
    return ranged.sortWithinPartitions("key", "holder").mapInPandas(find, PLACE)


def read_records(places: DataFrame) -> DataFrame:
    """Records at the given places, read in file order."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, file = None, None
        for batch in batches:
            records = []
            for r in batch.itertuples():
                if r.file != path:
                    path, file = r.file, open_at(r.file)
                records.append(parse_record(file.read_at(r.length, r.offset)))
            yield pd.DataFrame(records, columns=[c.split()[0] for c in RECORD.split(", ")]).astype(
                {"page_id": "Int64", "refers_to": "Int64"}
            )

    ordered = places.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInPandas(read, RECORD)


def run_archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, look each URL up again and describe the records found."""
    pages = read_table(spark, base_dir, "pages")
    folder = run_folder(spark, "archive")
    index = write_index(write_archives(pages, f"{folder}/warc"), f"{folder}/index")
    found = read_records(locate(index, pages.select("url")))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
