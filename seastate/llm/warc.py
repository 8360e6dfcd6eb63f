"""Web pages in seekable Zstandard WARC bundles.

Each page becomes one WARC record.  Records are grouped into independent
Zstandard frames; a skippable frame at the end of a bundle lists the frames'
sizes, so ordinary tools read the file as a whole and a reader that knows a
record's frame and offset fetches that frame alone.  The index maps page ids to
bundle, frame and offset within the frame.

Of pages with equal payloads of at least ``REVISIT_BYTES`` the one with the
smallest id is stored as a response; the others are revisit records without a
payload that name it.

Null payloads are empty.  Pages without an id are always responses.  Repeated
rows are stored as often as they occur, and so returned.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.llm.common import Scratch, slices, table

REVISIT_BYTES = 100
# Uncompressed bytes per frame and compressed bytes per bundle, about.
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
# The public seekable format: a skippable frame of (compressed, plain) sizes, then a footer.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id long, bundle string, frame int, offset int, length int"


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a location named the way Hadoop does (``/x``, ``file:/x`` or ``scheme://host/x``)."""
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    scheme, rest = path.split(":", 1)
    return fs.FileSystem.from_uri(f"{scheme}:{rest}" if rest.startswith("//") else f"{scheme}://{rest}")


def record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC/1.1 record; a revisit names its response and has no body."""
    kind = "response" if refers_to is None else "revisit"
    body = payload if refers_to is None else b""
    address = "".join(c for c in url or "" if c.isprintable())
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if page is None else page}>", "WARC-Date: 1970-01-01T00:00:00Z",
             f"WARC-Target-URI: {address}", f"WARC-Payload-Digest: sha256:{digest}", f"X-Payload-Length: {len(payload)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: text/html; charset=utf-8", f"Content-Length: {len(body)}"]
    return "\r\n".join(lines).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse(data: bytes, offset: int = 0) -> tuple[dict[str, str], bytes, int]:
    """Headers and body of the record at ``offset``, and where the next one starts."""
    stop = data.index(b"\r\n\r\n", offset)
    lines = data[offset:stop].decode("utf-8", "surrogatepass").split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines[1:])
    start = stop + 4
    end = start + int(headers["Content-Length"])
    return headers, data[start:end], end + 4


class Bundle:
    """Writes records into frames of one file."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        files, path = storage(self.path)
        self.out = files.open_output_stream(path, compression=None)
        self.frames: list[tuple[int, int]] = []
        self.open_: list[bytes] = []
        self.plain = self.written = 0

    def add(self, data: bytes) -> tuple[str, int, int, int]:
        """Append a record; its bundle, frame, offset and length."""
        if self.plain and self.plain + len(data) > FRAME_BYTES:
            self.flush()
        place = self.path, len(self.frames), self.plain, len(data)
        self.open_.append(data)
        self.plain += len(data)
        return place

    def flush(self) -> None:
        packed = zstandard.ZstdCompressor(level=3).compress(b"".join(self.open_))
        self.out.write(packed)
        self.frames.append((len(packed), self.plain))
        self.written += len(packed)
        self.open_, self.plain = [], 0

    def close(self) -> None:
        if self.open_:
            self.flush()
        entries = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        self.out.write(struct.pack("<II", SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(self.frames), 0, SEEKABLE))
        self.out.close()


class Reader:
    """Reads single frames of a bundle through its seek table."""

    def __init__(self, path: str):
        files, name = storage(path)
        self.file = files.open_input_file(name)
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        sizes = list(struct.iter_unpack("<II", self.file.read_at(8 * count, size - 9 - 8 * count)))
        self.frames, at = [], 0
        for packed, plain in sizes:
            self.frames.append((at, packed, plain))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, plain = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=plain)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write all pages to bundles under ``folder``; returns the index, to be written before use.

    A task that runs again writes new files, and the index names only those of
    the attempt that counted.
    """
    payload = F.coalesce("html", F.lit(""))
    digests = (pages.filter((F.octet_length(payload) >= REVISIT_BYTES) & F.col("page_id").isNotNull())
               .select("page_id", F.sha2(payload, 256).alias("digest")))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    revisits = digests.join(first, "digest").filter("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in (part for whole in batches for part in slices(whole, "html")):
            rows = []
            for page, url, html, same, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                data = (html or "").encode("utf-8", "surrogatepass")
                digest = hashlib.sha256(data).hexdigest()
                bundle = bundle or Bundle(folder)
                rows.append((page, *bundle.add(record(page, url, data, digest, refers_to if same == digest else None))))
                if bundle.written > BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
            kinds = [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 5, kinds)],
                                             ["page_id", "bundle", "frame", "offset", "length"])
        if bundle:
            bundle.close()

    files, path = storage(folder)
    files.create_dir(path, recursive=True)
    return (pages.select("page_id", "url", "html").join(revisits, "page_id", "left")
            .select("page_id", "url", "html", "digest", "refers_to").mapInArrow(run, INDEX))


def read_archives(index: DataFrame) -> DataFrame:
    """All records the index names, read frame by frame."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, reader = None, None
        for batch in batches:
            for bundle, number, offsets in zip(*(c.to_pylist() for c in batch.columns)):
                if bundle != path:
                    path, reader = bundle, Reader(bundle)
                data, rows = reader.frame(number), []
                for offset in offsets:
                    headers, body, _ = parse(data, offset)
                    page = headers["WARC-Record-ID"][10:-1]
                    response = headers["WARC-Type"] == "response"
                    digest = hashlib.sha256(body).hexdigest() if response else headers["WARC-Payload-Digest"][7:]
                    rows.append((int(page) if page else None, len(body) if response else int(headers["X-Payload-Length"]), digest,
                                 headers["WARC-Type"], None if response else int(headers["WARC-Refers-To"][10:-1])))
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    frames = index.groupBy("bundle", "frame").agg(F.collect_list("offset").alias("offsets"))
    return frames.mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every page in bundles and read all records back."""
    scratch = Scratch(spark, "warc")
    index = write_archives(table(spark, data_dir, "pages"), f"{scratch.folder}/archives")
    return read_archives(scratch.write(index, "index"))
