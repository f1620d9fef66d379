"""Write pages to WARC archives and read WARC records into DataFrames.

Executors stream archives through PyArrow file systems, so a file can be much larger than memory.
The archive directory must be on storage shared by all executors.
"""

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, count, regexp_extract, sha2, unhex

from tandemhours.files import Folder
from tandemhours.llm.support.blocks import Block, Columns, map_partitions, rows_of
from tandemhours.llm.support.corpus import run_with_checkpoints, deduplicate_by_id
from tandemhours.llm.warc_format import (
    Record,
    format_header_lines,
    base32_sha1,
    build_gzipped_record,
    parse_records,
)
from tandemhours.operators.skew import (
    broadcast_if_small,
    left_join_nullable_key,
    broadcast_or_salted_join,
)
from tandemhours.workspace import materialize

RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, date string,"
    " concurrent_to array<string>, refers_to string, head string,"
    " payload_bytes bigint, payload_digest string, stated_digest string, payload binary"
)

# WARC 1.1 profile for a revisit record whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID = "page-id"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_HOST_AND_PATH = re.compile("(?:[^:/?#]+:)?(?://(?:[^/?#]*@)?([^/?#]*))?/?([^#]*)")
_CRAWL_ID_PATTERN = r"/(crawl-\w+)-\d+\.warc\.gz$"
_BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` to WARC files and return a manifest.

    The manifest has one row per ``archive``, with its page count in ``pages``.

    Each page produces a request, a response and a metadata record containing the page ID. Identical
    payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID is
    stored in full and the others become revisit records. Each task writes one file atomically, even
    when retried. A run appends its files to the directory, and they become visible to
    ``read_records`` only once the run completes.

    Null HTML is written as an empty payload, and a missing URL as ``about:blank``. Rows are
    deduplicated by ID, keeping the HTML that sorts last. Pages with a null ID are always stored in
    full. Other columns are ignored. Empty input produces a directory with no archives.
    """
    spark = pages.sparkSession
    folder = Folder(spark, path)
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    crawl = _Crawl(uuid.uuid4(), f"{capture_time:%Y-%m-%dT%H:%M:%SZ}")

    def build_manifest() -> DataFrame:
        typed_pages = pages.selectExpr("bigint(page_id)", "string(url)", "string(html)")
        payloads = deduplicate_by_id(typed_pages, "page_id", "html").selectExpr(
            "page_id", "url", "binary(coalesce(html, '')) AS payload"
        )
        captures = mark_revisits(payloads, min_revisit_bytes)
        write_partition = partial(_write_archive, folder.uri(), crawl)
        return map_partitions(captures, write_partition, "archive string, pages bigint")

    folder.create_text(f"_{crawl.name}.started", "")
    manifest = run_with_checkpoints(spark, build_manifest)
    folder.create_text(f"_{crawl.name}.complete", "")
    return manifest


def mark_revisits(payloads: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``original``: the lowest ``page_id`` with the same ``payload``, or null if it is this row.

    Duplicates are detected by digest and joined back on ``page_id``. This avoids skew: a very
    common payload, such as an error page, is never shuffled to a single task.
    """
    digests = materialize(
        payloads.filter(
            f"page_id IS NOT NULL AND length(payload) >= {min_bytes}"
        ).select("page_id", unhex(sha2("payload", 256)).alias("digest"))
    )
    originals = materialize(
        digests.groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    revisits = materialize(
        broadcast_or_salted_join(digests, originals, "digest", spread_by="page_id")
        .filter("original < page_id")
        .select("page_id", "original")
    )
    return left_join_nullable_key(payloads, broadcast_if_small(revisits), "page_id")


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read a directory's ``.warc`` and ``.warc.gz`` files, returning one row per record.

    ``head`` holds the record's HTTP headers or WARC fields. ``payload_bytes`` and
    ``payload_digest`` are computed from the content after it, while ``stated_digest`` is the digest
    declared in the record. If ``payloads`` is false, ``payload`` is null. A corrupt archive fails
    the job with an error naming the file.

    Files from failed or in-progress ``write_archives`` runs are skipped, so a failed write can be
    recovered by rerunning it.
    """
    incomplete_crawls = list_crawls(spark, path, "started") - list_crawls(
        spark, path, "complete"
    )
    archives = (
        spark.read.load(path, format="binaryFile", pathGlobFilter="*.{warc,warc.gz}")
        .select("path")
        .filter(~regexp_extract("path", _CRAWL_ID_PATTERN, 1).isin(incomplete_crawls))
    )
    return map_partitions(archives, partial(_read_archives, payloads), RECORD_SCHEMA)


def list_crawls(spark: SparkSession, path: str, state: str) -> set[str]:
    """Return the names of crawls with a marker file for ``state``: ``started`` or ``complete``."""
    markers = Folder(spark, path).glob(f"_crawl-*.{state}")
    return {marker.removeprefix("_").removesuffix(f".{state}") for marker in markers}


def extract_page_id(metadata: Column) -> Column:
    """Extract the page ID that ``write_archives`` stored in a capture's metadata records."""
    fields = array_join(metadata["head"], "\n")
    return regexp_extract(fields, f"(?m)^{_PAGE_ID}: (-?[0-9]+)", 1).try_cast("bigint")


@dataclass(frozen=True)
class _Crawl:
    """A single ``write_archives`` run.

    Record IDs are derived from the run's UUID, so any task can compute any page's record ID.
    """

    identity: uuid.UUID
    date: str

    @property
    def name(self) -> str:
        return f"crawl-{self.identity.hex[:12]}"

    def record_id(self, key: object, role: str) -> str:
        return f"<urn:uuid:{uuid.uuid5(self.identity, f'{key} {role}')}>"

    def record(
        self, record_type: str, record_id: str, fields: dict, block: bytes
    ) -> bytes:
        required_fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": self.date,
        }
        return build_gzipped_record(required_fields | fields, block)

    def opening(self, file_name: str) -> bytes:
        fields = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
        warcinfo = format_header_lines(
            {"software": "tandemhours", "format": "WARC File Format 1.1"}
        )
        return self.record(
            "warcinfo", self.record_id(file_name, "info"), fields, warcinfo.encode()
        )

    def capture(
        self,
        fallback_key: str,
        page_id: int | None,
        url: str | None,
        payload: bytes,
        original_id: int | None,
    ) -> bytes:
        page_key = fallback_key if page_id is None else page_id
        uri = quote(url or "about:blank", safe=_URI_PUNCTUATION)
        response_id = self.record_id(page_key, "response")

        def build_concurrent_record(
            record_type: str, content_type: str, block: str
        ) -> bytes:
            fields = {
                "WARC-Target-URI": uri,
                "WARC-Concurrent-To": response_id,
                "Content-Type": content_type,
            }
            return self.record(
                record_type,
                self.record_id(page_key, record_type),
                fields,
                block.encode(),
            )

        fields = {
            "WARC-Target-URI": uri,
            "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
            "Content-Type": "application/http; msgtype=response",
        }
        http_headers = {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": len(payload),
        }
        head = f"HTTP/1.1 200 OK\r\n{format_header_lines(http_headers)}\r\n".encode()
        if original_id is None:
            response = self.record("response", response_id, fields, head + payload)
        else:
            fields["WARC-Profile"] = _REVISIT_PROFILE
            fields["WARC-Refers-To"] = self.record_id(original_id, "response")
            fields["WARC-Refers-To-Date"] = self.date
            response = self.record("revisit", response_id, fields, head)

        host, path = _HOST_AND_PATH.match(uri).groups("")
        http_request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n"
        request = build_concurrent_record(
            "request", "application/http; msgtype=request", http_request
        )
        metadata = build_concurrent_record(
            "metadata",
            "application/warc-fields",
            format_header_lines({_PAGE_ID: page_id}),
        )
        return request + response + metadata


def _write_archive(
    folder_uri: str, crawl: _Crawl, blocks: Iterator[Block]
) -> Iterator[Columns]:
    pages = (page for block in blocks for page in rows_of(block))
    if (first_page := next(pages, None)) is None:
        return
    filesystem, folder = _locate(folder_uri)
    file_name = f"{crawl.name}-{TaskContext.get().partitionId():06d}.warc.gz"
    temp_path = f"{folder}/.{uuid.uuid4().hex}.unfinished"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as archive:
        archive.write(crawl.opening(file_name))
        for page_count, page in enumerate(chain([first_page], pages), 1):
            archive.write(crawl.capture(f"{file_name} {page_count}", *page))
    filesystem.move(temp_path, f"{folder}/{file_name}")
    yield [f"{folder_uri}/{file_name}"], [page_count]


def _read_archives(payloads: bool, blocks: Iterator[Block]) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for (uri,) in chain.from_iterable(map(rows_of, blocks)):
        for record in _iter_records(uri):
            rows.append(_record_to_row(record, payloads))
            buffered_bytes += len(record.block) + 256
            if buffered_bytes >= _BATCH_BYTES:
                yield list(zip(*rows))
                rows, buffered_bytes = [], 0
    if rows:
        yield list(zip(*rows))


def _iter_records(uri: str) -> Iterator[Record]:
    filesystem, path = _locate(uri)
    with filesystem.open_input_stream(path, compression=None) as raw_stream:
        decompressed = (
            gzip.GzipFile(fileobj=raw_stream, mode="rb")
            if path.endswith(".gz")
            else raw_stream
        )
        try:
            yield from parse_records(io.BufferedReader(decompressed))
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"{uri} is damaged: {error}") from error


def _record_to_row(record: Record, payloads: bool) -> tuple:
    head, payload = record.head_and_payload()
    return (
        record.field("warc-record-id"),
        record.field("warc-type"),
        record.field("warc-target-uri"),
        record.field("warc-date"),
        record.fields.get("warc-concurrent-to", []),
        record.field("warc-refers-to"),
        head.decode(errors="replace"),
        len(payload),
        base32_sha1(payload),
        record.field("warc-payload-digest"),
        payload if payloads else None,
    )


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI, which is not percent-encoded, to a PyArrow file system and path."""
    scheme, _, rest = uri.partition(":")
    scheme = "s3" if scheme == "s3a" else scheme
    return fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")
