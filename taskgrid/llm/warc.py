"""Web archives (WARC 1.1): a writer for pages and a data source that reads archives back.

Spark writes the archives itself, as text files whose records end in two line breaks, so they can go
to any storage Spark knows. Reading is a Python data source: it deals whole files to partitions by
size, parses a record's headers first, and skips the payload of records that filters rule out or
whose payload nobody asked for. Archives with one gzip member per record can be read as well.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from taskgrid.storage import materialize, work_path

#: Pages with fewer bytes are always stored whole.
MIN_REVISIT_BYTES = 1000
#: Files are dealt to partitions of about so many bytes.
PARTITION_BYTES = 64_000_000
#: Payload bytes that are handed to Spark at once.
BATCH_BYTES = 4_000_000
PUSHDOWN = "spark.sql.python.filterPushdown.enabled"

#: Columns that hold a header of the record as it stands.
HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "record_date": "warc-date",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes bigint, payload binary"
_ARROW = pa.schema([*((c, pa.string()) for c in HEADERS), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def write_archives(pages: DataFrame, path: str) -> None:
    """Write each row of ``pages`` (page_id, url, html) as a record below ``path``, a new folder.

    Of pages with equal payloads of at least MIN_REVISIT_BYTES, the one with the largest page_id is
    stored whole and the others as revisits of it. A null html counts as empty; a null url is left
    out. Rows with the same page_id and html are stored alike. A page without page_id is stored whole,
    with a random record id.
    """
    html = F.coalesce("html", F.lit(""))
    stored = pages.select(
        "page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("size")
    )
    # Written first, so that Spark knows its size and moves the pages only if there are many copies.
    copies = materialize(
        stored.filter(F.col("size") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .filter("n > 1")
        .select("digest", "original"),
        "page_copies",
    )
    # Equal digests mean equal sizes, so small pages find no copies here.
    joined = stored.join(copies, "digest", "left")
    revisit = F.coalesce(F.col("original") != F.col("page_id"), F.lit(False))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit("\r\n\r\n")
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    url = F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:"),
        F.coalesce(F.concat(F.lit("page:"), "page_id"), F.concat(F.lit("uuid:"), F.uuid())),
        F.lit(">\r\nWARC-Date: "),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), url), F.lit("")),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), "original", F.lit(">"))).otherwise(""),
        F.when(
            revisit, "\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        ).otherwise(""),
        F.concat(F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest"),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"),
        F.lit("\r\n\r\n"),
        block,
    )
    joined.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").text(path)


@dataclass
class Files(InputPartition):
    """Archive files that one task reads."""

    paths: list[str]


class ArchiveReader(DataSourceReader):
    """Reads the records of all archive files below a folder, or of one file."""

    def __init__(self, path: str, payload: bool):
        """``payload``: whether the payload column is filled."""
        self.path, self.payload = path, payload
        self.wanted: list[tuple[str, set]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take over equality filters on headers; Spark applies the others."""
        for f in filters:
            if isinstance(f, EqualTo | In) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.wanted.append((HEADERS[f.attribute[0]], {f.value} if isinstance(f, EqualTo) else set(f.value)))
            else:
                yield f

    def partitions(self) -> list[Files]:
        """Deal the files by size; a large file is a partition of its own."""
        storage, root = fs.FileSystem.from_uri(self.path)
        info = storage.get_file_info(root)
        found = [info] if info.is_file else storage.get_file_info(fs.FileSelector(root, recursive=True))
        dealt: list[Files] = []
        room = 0
        for file in sorted(found, key=lambda f: f.path):
            if file.is_file and file.size and file.base_name[0] not in "._":
                if file.size > room:
                    dealt.append(Files([]))
                    room = PARTITION_BYTES
                dealt[-1].paths.append(file.path)
                room -= file.size
        return dealt or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        """All wanted records of the partition's files."""
        storage, _ = fs.FileSystem.from_uri(self.path)
        rows: list[tuple] = []
        held = 0
        for path in partition.paths:
            with storage.open_input_file(path) as raw:
                stream = io.BufferedReader(raw, 1 << 20)
                if stream.peek(2)[:2] == b"\x1f\x8b":
                    stream = gzip.GzipFile(fileobj=stream)
                for row in self.records(stream, path):
                    rows.append(row)
                    held += 500 + len(row[-1] or b"")
                    if held > BATCH_BYTES:
                        yield _batch(rows)
                        rows, held = [], 0
        if rows:
            yield _batch(rows)

    def records(self, stream, path: str) -> Iterator[tuple]:
        """Parse one archive; a file that breaks off within a record is an error."""
        while line := stream.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"{path}: no record begins with {line[:40]!r}")
            headers = _headers(stream)
            left = int(headers["content-length"])
            if all(headers.get(name) in values for name, values in self.wanted):
                size, payload = left, None
                if headers.get("content-type", "").startswith("application/http"):
                    before = stream.tell()
                    stream.readline()
                    http = _headers(stream)
                    left -= stream.tell() - before
                    size = int(http.get("content-length", left))
                if self.payload and headers["warc-type"] != "revisit":
                    payload = stream.read(left)
                    if len(payload) < left:
                        raise ValueError(f"{path}: breaks off in {headers.get('warc-record-id')}")
                    left = 0
                yield *(headers.get(name) for name in HEADERS.values()), size, payload
            stream.seek(left, io.SEEK_CUR)


def _headers(stream) -> dict[str, str]:
    """Header lines up to the empty one; names in lower case."""
    found = {}
    while line := stream.readline().strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.lower()] = value.strip()
    return found


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _ARROW, strict=True)], _ARROW)


class ArchiveSource(DataSource):
    """The format "warc". Options: path, and payload ("false" leaves payloads unread)."""

    @classmethod
    def name(cls) -> str:
        """The format's name."""
        return "warc"

    def schema(self) -> str:
        """One row per record."""
        return SCHEMA

    def reader(self, schema) -> ArchiveReader:
        """A reader for the path option."""
        return ArchiveReader(self.options["path"], self.options.get("payload", "true").lower() != "false")


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of archives: headers as columns, payload_bytes and payload (null for revisits).

    Equality filters on the header columns are applied while reading; for that, Spark's setting for
    filter pushdown to Python sources is switched on.
    """
    spark.conf.set(PUSHDOWN, "true")
    spark.dataSource.register(ArchiveSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages and list the archives' records, as read back, by page.

    Size and digest of a stored payload are computed from the payload itself; a revisit has them in
    its headers. Pages without page_id are listed without one.
    """
    path = work_path(spark, "archives")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)

    def page(record_id: str):
        return F.regexp_extract(record_id, r"<urn:page:(-?\d+)>", 1).try_cast("bigint")

    return read_archives(spark, path).select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload"), "payload_bytes").cast("bigint").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
        "target_uri",
    )
