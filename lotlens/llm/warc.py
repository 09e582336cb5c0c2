"""Web archives that can be read record by record.

An archive compressed as one gzip stream can only be read from its start. The normaliser
inflates such a stream once, writes every record as a gzip member of its own, and puts
the place and length of each member into an index beside the archive.

Archives are files of the shared folder, reached through the file systems that pyarrow
knows. A task that is run again writes new files; only those named by rows that Spark
committed count.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm.common import fresh_folder, materialise, read

BLOCK = 1 << 20
GZIP = 31  # zlib's window bits for a gzip wrapper
#: The standard's name for revisits of a payload with the same digest.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def record(page_id, url: str | None, payload: bytes, refers_to=None, date: str = "1970-01-01T00:00:00Z") -> bytes:
    """One response record, or a revisit record without payload if ``refers_to`` is given."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    target = "".join(c if c.isprintable() and c != " " else "%20" for c in url or "about:blank")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Target-URI: {target}",
        f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines[3:3] = [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files of one gzip stream each.

    Of pages with equal payloads, the one with the smallest id is a response and the
    others revisit it. NULL payloads are empty. Returns ``archive``, the files' paths.
    """
    pages = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "utf-8").alias("payload")).withColumn("digest", F.sha1("payload"))
    first = pages.groupBy("digest").agg(F.min("page_id").alias("first"))
    revisit = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    rows = pages.join(first, "digest").select(F.col("page_id").cast("string").alias("page_id"), "url", "payload", revisit.cast("string").alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, out, squeeze = f"{folder}/{uuid.uuid4().hex}.warc.gz", None, zlib.compressobj(1, zlib.DEFLATED, GZIP)
        for batch in batches:
            for page_id, url, payload, refers_to in batch.itertuples(index=False, name=None):
                if out is None:
                    system, place = _opened(path)
                    system.create_dir(place.rpartition("/")[0], recursive=True)
                    out = system.open_output_stream(place, compression=None)
                out.write(squeeze.compress(record(page_id, url, payload, refers_to)))
        if out is not None:
            out.write(squeeze.flush())
            out.close()
            yield pd.DataFrame({"archive": [path]})

    return materialise(rows.mapInPandas(write, "archive string"), "archives")


class _Stream:
    """Reads an inflated gzip file of one or more members."""

    def __init__(self, source):
        self.source, self.inflate, self.held = source, zlib.decompressobj(GZIP), bytearray()

    def more(self) -> bool:
        """Hold another block of the text; False at its end."""
        raw = self.inflate.unused_data if self.inflate.eof else self.inflate.unconsumed_tail
        if self.inflate.eof:
            self.inflate = zlib.decompressobj(GZIP)
        raw = raw or self.source.read(BLOCK)
        if raw:
            self.held += self.inflate.decompress(raw, BLOCK)
        return bool(raw)

    def head(self) -> bytes | None:
        """The next record's header with its blank line."""
        while (end := self.held.find(b"\r\n\r\n")) < 0:
            if not self.more():
                if self.held.strip():
                    raise ValueError("the archive ends within a record")
                return None
        return self.take(end + 4)

    def take(self, n: int) -> bytes:
        """Up to ``n`` bytes, at least one if any are left."""
        while not self.held and self.more():
            pass
        out = bytes(self.held[:n])
        del self.held[:n]
        return out


def normalise(path: str) -> tuple[str, str, int]:
    """Rewrite an archive with a member for each record; returns it, its index and its records."""
    system, place = _opened(path)
    name = f"{place.removesuffix('.warc.gz')}-{uuid.uuid4().hex[:8]}"
    at = n = 0
    with system.open_input_stream(place, compression=None) as source, system.open_output_stream(f"{name}.warc.gz", compression=None) as out, system.open_output_stream(f"{name}.idx", compression=None) as index:
        stream = _Stream(source)
        while (head := stream.head()) is not None:
            squeeze, left = zlib.compressobj(3, zlib.DEFLATED, GZIP), int(_headers(head)["content-length"]) + 4
            size = out.write(squeeze.compress(head))
            while left:
                if not (part := stream.take(min(left, BLOCK))):
                    raise ValueError("the archive ends within a record")
                left -= len(part)
                size += out.write(squeeze.compress(part))
            size += out.write(squeeze.flush())
            index.write(b"%d %d\n" % (at, size))
            at, n = at + size, n + 1
    folder = path.rpartition("/")[0]
    return f"{folder}/{name.rpartition('/')[2]}.warc.gz", f"{folder}/{name.rpartition('/')[2]}.idx", n


def _spread(archives: DataFrame) -> DataFrame:
    """One task for each archive."""
    return archives.repartitionByRange(max(1, archives.count()), archives.columns[0])


def normalise_archives(archives: DataFrame) -> DataFrame:
    """Normalise each file of ``archive``; returns archive, index and records of the new ones."""

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([normalise(p) for p in batch["archive"]], columns=["archive", "index", "records"])

    return materialise(_spread(archives).mapInPandas(rewrite, "archive string, index string, records long"), "normalised")


def read_record(raw: bytes) -> tuple:
    """Page id, payload size and digest, type and reference of one gzip member."""
    head, _, block = zlib.decompress(raw, GZIP).partition(b"\r\n\r\n")
    about = _headers(head)
    http, _, rest = block.partition(b"\r\n\r\n")
    digest, kind = about["warc-payload-digest"].removeprefix("sha1:"), about["warc-type"]
    number = lambda urn: int(t) if (t := urn.rpartition(":")[2].rstrip(">")).lstrip("-").isdigit() else None
    size = int(_headers(http)["content-length"])
    if kind == "response" and base64.b32encode(hashlib.sha1(rest[:size]).digest()).decode() != digest:
        raise ValueError(f"payload of {about['warc-record-id']} does not match its digest")
    return number(about["warc-record-id"]), size, digest, kind, number(about["warc-refers-to"]) if kind == "revisit" else None


def read_archives(archives: DataFrame) -> DataFrame:
    """One row for each record of normalised archives, read member by member by their index."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, index in zip(batch["archive"], batch["index"]):
                system, place = _opened(archive)
                places = system.open_input_stream(_opened(index)[1], compression=None).read().split()
                found = []
                with system.open_input_file(place) as source:
                    for at, size in zip(places[::2], places[1::2]):
                        source.seek(int(at))
                        found.append(read_record(source.read(int(size))))
                yield pd.DataFrame(found, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    return _spread(archives).mapInPandas(records, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write every page to web archives, normalise them, and read the records back."""
    return read_archives(normalise_archives(write_archives(read(spark, tables, "pages"), fresh_folder(spark, "warc"))))
