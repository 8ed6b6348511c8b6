"""WARC archives of web pages, compressed with Zstandard.

An archive starts with a skippable frame that holds the compression
dictionary; each record after it is one frame of its own.  Spark's text writer
lays the frames into files, one file per task, with an empty skippable frame
as separator, so that archives are committed like any other Spark output and
may lie in any store that Spark can write.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, islice
from urllib.parse import quote

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.functions.joins import attach, stored
from forumpulse.llm.rows import map_rows

FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
SEPARATOR = "P*M\x18\x00\x00\x00\x00"  # a skippable frame without content
DICTIONARY_BYTES = 32_768
DICTIONARY_PAGES = 128
READ_BYTES = 65_536

HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_DATE = "1970-01-01T00:00:00Z"
MIN_REVISIT_BYTES = 100

READ_COLUMNS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str = NO_DATE) -> bytes:
    """One WARC record; a revisit keeps the payload's digest and length but not the payload."""
    revisit = refers_to is not None
    block = HTTP_HEADER + (b"" if revisit else payload)
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        headers["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]|")
    if revisit:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple:
    """(page id, url, payload length, payload digest, type, id referred to) of one record.

    Raises ``ValueError`` for a wrong version line, a missing header, a block
    of another length than stated, or a payload that doesn't fit its digest.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError(f"not a WARC record: {version[:40]!r}")
    headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    for name in ("warc-type", "warc-record-id", "warc-date", "warc-payload-digest", "content-length"):
        if name not in headers:
            raise ValueError(f"record without {name}")
    if len(rest) != int(headers["content-length"]) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError(f"{headers['warc-record-id']}: block of {len(rest) - 4} bytes, {headers['content-length']} stated")
    payload = rest[:-4].partition(b"\r\n\r\n")[2]
    digest, kind = headers["warc-payload-digest"].removeprefix("sha256:"), headers["warc-type"]
    size = int(headers.get("payload-length", len(payload)))
    if kind == "response" and (size != len(payload) or sha256(payload).hexdigest() != digest):
        raise ValueError(f"{headers['warc-record-id']}: payload doesn't fit its length or digest")
    number = lambda name: int(n) if (n := headers.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    return number("warc-record-id"), headers.get("warc-target-uri"), size, digest, kind, number("warc-refers-to")


def frames(content: bytes) -> Iterator[bytes]:
    """The decompressed records of an archive, using the dictionary in its leading skippable frame."""
    view, at = memoryview(content), 0
    decompressor = zstandard.ZstdDecompressor()
    while at < len(view):
        magic = bytes(view[at:at + 4])
        if magic == FRAME_MAGIC:
            frame, parts = decompressor.decompressobj(), []
            while not frame.eof:
                if at >= len(view):
                    raise ValueError("archive ends within a record")
                piece = view[at:at + READ_BYTES]
                parts.append(frame.decompress(piece))
                at += len(piece)
            at -= len(frame.unused_data)
            yield b"".join(parts)
        elif magic[1:] == DICTIONARY_MAGIC[1:] and 0x50 <= magic[0] <= 0x5F:
            size = struct.unpack("<I", view[at + 4:at + 8])[0]
            if magic == DICTIONARY_MAGIC and at == 0:
                dictionary = zstandard.ZstdCompressionDict(bytes(view[8:8 + size]))
                decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
            at += 8 + size
        else:
            raise ValueError(f"no Zstandard frame at byte {at}")


def _archived(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The frames of one archive: the dictionary, trained on the first pages, and then the records."""
    records = (record(page_id, url, (html or "").encode("utf-8", "surrogatepass"), digest, refers_to)
               for page_id, url, html, digest, refers_to in rows)
    first = list(islice(records, DICTIONARY_PAGES))
    if not first:
        return
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, [r[:READ_BYTES] for r in first])
    except zstandard.ZstdError:  # too little text to learn from: an archive without a dictionary
        dictionary = None
    if dictionary:
        data = dictionary.as_bytes()
        compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
        yield (DICTIONARY_MAGIC + struct.pack("<I", len(data)) + data,)
    for data in chain(first, records):
        yield (compressor.compress(data),)


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
                   html_column: str = "html") -> None:
    """Write one record per page to archives in the new folder ``path``.

    Of pages with equal payloads of at least 100 bytes, that with the smallest
    id is written as response and the others as revisits of it; rows that
    repeat that id are responses too.  A null page has an empty payload.
    """
    rows = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).cast("string").alias("url"),
                        F.col(html_column).alias("html"),
                        F.sha2(F.coalesce(html_column, F.lit("")).cast("binary"), 256).alias("digest"))
    copies = stored(rows.where(F.octet_length("html") >= MIN_REVISIT_BYTES).groupBy("digest")
                    .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    marked = attach(rows, copies, "digest").select(
        "page_id", "url", "html", "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("refers_to"))
    archived = map_rows(marked, _archived, "value binary", chunk=256)
    archived.select(F.col("value").cast("string")).write.text(path, lineSep=SEPARATOR)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``, each checked against its headers, length and digest."""

    def read(files: Iterator[tuple]) -> Iterator[tuple]:
        return (parse_record(data) for (content,) in files for data in frames(content))

    return map_rows(spark.read.format("binaryFile").load(path).select("content"), read, READ_COLUMNS)
