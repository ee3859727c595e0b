"""Web archives compressed record by record with a shared Zstandard dictionary.

An archive (``.warc.zst``) starts with a skippable frame that holds the
dictionary, followed by one frame per WARC record.  Web pages of a crawl look
alike, so a dictionary built from the archive's own records makes small records
compress almost as well as one long stream, and each can still be read alone.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import files
from marketlens.operators.graph import stored
from marketlens.session import scratch_path
from marketlens.sources.tables import table_path

#: Frame type of an embedded dictionary in ``.warc.zst`` files.
DICTIONARY_FRAME = 0x184D2A5D
#: A file's first records, up to this many bytes, train its dictionary of at most the second number of bytes.
SAMPLED, DICTIONARY = 4_000_000, 64_000
#: Smaller payloads are never stored as revisits.
REVISITED_FROM = 100
#: Bytes of payload after which a task starts another archive.
ARCHIVE = 1_000_000_000
PAGES = "page_id long, url string, html string"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC/1.1 record; a revisit keeps the headers and leaves the payload out."""
    name = f"urn:page:{'unknown' if page_id is None else page_id}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{name}>",
        "WARC-Date: 1970-01-01T00:00:00Z",  # the tables have no time of capture; reruns give equal files
        f"WARC-Target-URI: {quote(url, safe='/:?#[]@!$&()*+,;=%~-._') if url else name}",
        f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}"]
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class ArchiveWriter:
    """Holds the first records back until the dictionary is built from them."""

    def __init__(self, path: str):
        self.sink, self.first, self.n_first, self.compressor, self.size = files.open_output(path), [], 0, None, 0

    def add(self, data: bytes) -> None:
        self.size += len(data)
        if self.compressor:
            self.sink.write(self.compressor.compress(data))
            return
        self.first.append(data)
        self.n_first += len(data)
        if self.n_first >= SAMPLED:
            self._start()

    def _start(self) -> None:
        # d and k are the usual lengths of matched and selected segments; naming them skips a costly search
        try:
            dictionary = zstandard.train_dictionary(DICTIONARY, self.first, k=200, d=8)
        except zstandard.ZstdError:  # too few or too small records: their plain text serves as the dictionary
            dictionary = zstandard.ZstdCompressionDict(b"".join(self.first)[:DICTIONARY], zstandard.DICT_TYPE_RAWCONTENT)
        data = dictionary.as_bytes()
        self.sink.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
        for waiting in self.first:
            self.sink.write(self.compressor.compress(waiting))
        self.first = []

    def close(self) -> None:
        if not self.compressor:
            self._start()
        self.sink.close()


def read_records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (lower-case names) and block of every record of an archive."""
    with files.open_input(path) as source:
        kind, size = struct.unpack("<II", source.read(8))
        if kind != DICTIONARY_FRAME:
            raise ValueError(f"{path} has no dictionary in front")
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(source.read(size)))
        waiting, more = b"", True
        while more or waiting:
            frame, data = decompressor.decompressobj(), b""
            while not frame.eof:
                if not waiting:
                    waiting = source.read(1 << 20)
                    if not waiting:
                        if data:
                            raise ValueError(f"{path} ends within a record")
                        return
                data += frame.decompress(waiting)
                waiting = frame.unused_data
            head, _, block = data.partition(b"\r\n\r\n")
            headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            headers = {k.lower(): v for k, v in headers.items()}
            yield headers, block[:int(headers["content-length"])]


def with_revisits(pages: DataFrame) -> DataFrame:
    """Add ``payload_digest`` and ``refers_to``: the smallest ``page_id`` with the same payload,
    null for the page that has it and for payloads under 100 bytes.

    Rows that repeat that smallest ``page_id`` are responses too; pages with a null
    id revisit, unless no page with the payload has an id.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.withColumn("payload_digest", F.sha2(payload, 256))
    first = (pages.where(F.length(payload) >= REVISITED_FROM).groupBy("payload_digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    refers: Column = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    return pages.join(first, "payload_digest", "left").withColumn("refers_to", refers).drop("first")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) and return the archives' paths.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest id
    is a response and the others revisit it.  A null ``html`` is an empty payload,
    other columns are ignored, an empty table writes no archive.
    """
    folder = files.full_address(pages.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, paths = None, []
        for batch in batches:
            for page_id, url, html, digest, refers_to in zip(*batch.columns):
                if writer is None or writer.size > ARCHIVE:
                    if writer:
                        writer.close()
                    paths.append(files.new_file(folder, ".warc.zst"))
                    writer = ArchiveWriter(paths[-1])
                writer.add(record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), digest.as_py(),
                                  refers_to.as_py(), refers_to.is_valid))
        if writer:
            writer.close()
        yield pa.record_batch({"path": pa.array(paths, pa.string())})

    rows = with_revisits(pages.select("page_id", "url", "html")).select("page_id", "url", "html", "payload_digest", "refers_to")
    return stored(rows.mapInArrow(write, "path string"), "archives")


def read_archives(paths: DataFrame) -> DataFrame:
    """What the archives say of each page: ``page_id``, ``payload_bytes``, ``payload_digest``
    (taken from the payload itself where the record has it), ``record_type``, ``refers_to``."""
    page = re.compile(r"<urn:page:(\d+|-\d+)>")
    length = re.compile(rb"Content-Length: (\d+)")

    def number(uri: str | None) -> int | None:
        found = page.fullmatch(uri or "")
        return int(found[1]) if found else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows = []
                for headers, block in read_records(path):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    revisit = headers["warc-type"] == "revisit"
                    digest = headers["warc-payload-digest"].removeprefix("sha256:")
                    rows.append((
                        number(headers["warc-record-id"]), int(length.search(http)[1]) if revisit else len(payload),
                        digest if revisit else hashlib.sha256(payload).hexdigest(), headers["warc-type"],
                        number(headers.get("warc-refers-to"))))
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    # one path per task: reading an archive is the work
    spread = paths.repartition(max(1, paths.count()))
    return spread.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(PAGES).parquet(table_path(folder, "pages"))


def run_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and return what the archives hold."""
    return read_archives(write_archives(read_pages(spark, folder), scratch_path(spark, "warc")))
