"""Web archives in Zstandard-compressed WARC files, written and read by Spark.

Each record is a Zstandard frame of its own, so a reader can start at any of them. All
frames share a dictionary, which a skippable frame at the start of each file holds. Pages
whose payload another page has already are stored as revisits of that one.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.tables import map_batches, read_corpus
from tidelog.operators.joins import saved, small
from tidelog.session import checkpoint_root

#: Magic numbers of frames: dictionary, any skippable one (the last digit is free), data.
DICTIONARY, SKIPPABLE, FRAME = 0x184D2A5D, 0x184D2A50, 0xFD2FB528
#: An empty skippable frame. It is plain ASCII, so Spark's text writer can put it after each
#: record where a text file has a line break.
SEPARATOR = struct.pack("<II", SKIPPABLE, 0).decode("ascii")
DICTIONARY_BYTES, DICTIONARY_PAGES = 64 << 10, 400
_RECORD_ID = "urn:page:"
_STEP = 1 << 16


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that has only its headers."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    headers = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{_RECORD_ID}{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", None if url is None else re.sub(r"[\r\n]+", "%0A", url)),
        ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
        ("WARC-Profile", None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ("WARC-Refers-To", None if refers_to is None else f"<{_RECORD_ID}{refers_to}>"),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", len(block)),
    ]
    head = "".join(f"{k}: {v}\r\n" for k, v in headers if v is not None)
    return b"WARC/1.1\r\n" + head.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


def frames(archive: bytes) -> Iterator[bytes]:
    """The content of each data frame of an archive, decoded one at a time."""
    view, at = memoryview(archive), 0
    decoder = zstandard.ZstdDecompressor()
    while at < len(view):
        if len(view) - at < 8:
            raise ValueError(f"the archive ends within a frame at byte {at}")
        magic, size = struct.unpack_from("<II", view, at)
        if magic & ~0xF == SKIPPABLE:
            if magic == DICTIONARY:
                content = bytes(view[at + 8 : at + 8 + size])
                if content[:4] == struct.pack("<I", FRAME):
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            at += 8 + size
            continue
        if magic != FRAME:
            raise ValueError(f"no frame begins at byte {at}")
        frame, parts = decoder.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the archive ends within a frame")
            step = view[at : at + _STEP]
            parts.append(frame.decompress(step))
            at += len(step) - len(frame.unused_data)
        yield b"".join(parts)


def parse(data: bytes) -> dict:
    """Headers and payload of one record; ``ValueError`` if its headers or lengths are wrong."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    if not gap or not version.startswith("WARC/1."):
        raise ValueError("not a WARC record")
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    if missing:
        raise ValueError(f"headers are missing: {sorted(missing)}")
    length = int(headers["content-length"])
    if rest[length:] != b"\r\n\r\n":
        raise ValueError(f"the block isn't {length} bytes long")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    stated = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    size, named = int(stated[1]) if stated else len(payload), headers.get("warc-payload-digest", "").removeprefix("sha1:")
    if headers["warc-type"] == "response" and (size != len(payload) or named and named != digest(payload)):
        raise ValueError("the payload isn't what its headers say")
    return headers | {"payload": payload, "payload_bytes": size, "payload_digest": named}


def _page(name: str | None) -> int | None:
    found = re.fullmatch(rf"<{_RECORD_ID}(-?\d+)>", name or "")
    return int(found[1]) if found else None


def train_dictionary(pages: DataFrame) -> bytes:
    """A compression dictionary from a few pages; empty if they are too few to learn from."""
    some = pages.where("html is not null").select(F.substring("html", 1, 20_000).alias("html")).limit(DICTIONARY_PAGES)
    samples = [r.html.encode("utf-8", "replace") for r in some.collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_archives(pages: DataFrame, path: str, smallest_revisit: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Writes a record for every row of ``pages`` (``page_id``, ``url``, ``html``) to new archives in ``path``.

    Of pages with equal payloads of at least ``smallest_revisit`` bytes, that with the
    smallest id is stored and the others refer to it. A null ``html`` is an empty payload; a
    null ``url`` or ``page_id`` is left out of the headers. Rows that repeat the stored page's
    id are stored again, and of payloads that share an id each is stored or referred to by itself. Each partition becomes one file, through Spark's own committer.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    keyed = pages.where(F.octet_length("html") >= smallest_revisit).select("page_id", F.sha1(F.col("html").cast("binary")).alias("payload"))
    first = keyed.groupBy("payload").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = saved(keyed.join(first, "payload").where("page_id > refers_to").select(F.col("page_id").alias("revisit_id"), "payload", "refers_to").distinct())
    dictionary = train_dictionary(pages)

    def run(batches):
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        encoder = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True)
        begun = not dictionary
        for batch in batches:
            found = [] if begun else [struct.pack("<II", DICTIONARY, len(dictionary)) + dictionary]
            begun = True
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                found.append(encoder.compress(record(page_id, url, html.encode("utf-8", "replace"), refers_to, date)))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["frame"])

    same = (F.col("page_id") == F.col("revisit_id")) & (F.sha1(F.col("html").cast("binary")) == F.col("payload"))
    rows = pages.join(small(revisits), same, "left").select("page_id", "url", "html", "refers_to")
    frames_ = map_batches(rows, run, "frame binary").select(F.col("frame").cast("string"))
    frames_.write.option("lineSep", SEPARATOR).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the ``.warc.zst`` files in ``path``, checked against its headers.

    A file is read by one task, which decodes a record at a time.
    """

    def run(batches):
        for batch in batches:
            for content in batch.column(0):
                found = []
                for data in frames(content.as_buffer()):
                    r = parse(data)
                    found.append((
                        _page(r["warc-record-id"]), r.get("warc-target-uri"), r["warc-type"], _page(r.get("warc-refers-to")),
                        r["payload_bytes"], r["payload_digest"], r["payload"] if r["warc-type"] == "response" else None))
                    if len(found) == 500:
                        yield rows(found)
                        found = []
                if found:
                    yield rows(found)

    kinds = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
             "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary()}

    def rows(found):
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds.values())], names=list(kinds))

    files = spark.read.format("binaryFile").load(path).select("content")
    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    return map_batches(files, run, schema)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All ``pages`` written to web archives and read back."""
    path = f"{checkpoint_root(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(read_corpus(spark, folder, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
