"""Test WARC round trips and capture assembly from other crawlers' records. All data is synthetic."""

import base64
import gzip
import hashlib
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException, SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from tandemhours.llm import queries
from tandemhours.llm.captures import assemble_captures, resolve_revisits
from tandemhours.llm.warc import extract_page_id, read_records, write_archives
from tandemhours.operators import skew
from tandemhours.session import settings
from tests.balance import NO_SKEW_JOIN_CONF, get_largest_task_share
from tests.builders import make_df
from tests.compare import rows
from tests.llm.texts import EDGE_CASE_TEXTS, TextGenerator, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(
    record_type: str, record_id: str, *concurrent_ids: str, block: bytes = b""
) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID:\r\n <{record_id}>",
    ]
    lines += [
        f"WARC-Concurrent-To: <{concurrent_id}>" for concurrent_id in concurrent_ids
    ]
    lines += [f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def split_gzip_members(data: bytes) -> list[bytes]:
    members = []
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    return members


def test_pages_round_trip_and_only_duplicates_meeting_min_size_become_revisits(
    spark, tmp_path
):
    warc_like_html = "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    long_text = TextGenerator(1).prose(20_000)
    pages = [
        (5, "https://example.org/a?b=1#c", warc_like_html),
        (-2, "http://example.org/ü\r\nX: y", warc_like_html),
        (3, None, "tiny"),
        (4, "http://[broken", "tiny"),
        *[(6, "", long_text)] * 2,
        (None, "http://example.org/", warc_like_html),
    ]
    output_dir = tmp_path / "50% full"
    captured_at = datetime(2024, 3, 10, 2, 30, tzinfo=UTC)
    pages_df = with_conflicting_columns(
        make_df(spark, pages, PAGES_SCHEMA)
    ).repartition(3)
    manifest_df = write_archives(
        pages_df, str(output_dir), min_revisit_bytes=5, captured_at=captured_at
    )
    assert rows(manifest_df.agg(F.sum("pages"))) == [(6,)]

    members = [
        m
        for file in output_dir.glob("*.warc.gz")
        for m in split_gzip_members(file.read_bytes())
    ]
    assert len(members) == 3 * 6 + manifest_df.count()
    assert all(
        m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in members
    )

    captures_df = resolve_revisits(
        assemble_captures(read_records(spark, str(output_dir)))
    )
    content = coalesce("original.response", "response")["payload"].cast("string")
    page_id = extract_page_id(col("metadata"))
    result_df = captures_df.select(
        page_id, "response.record_type", "target_uri", content
    )
    assert rows(result_df) == [
        (None, "response", "http://example.org/", warc_like_html),
        (-2, "response", "http://example.org/%C3%BC%0D%0AX:%20y", warc_like_html),
        (3, "response", "about:blank", "tiny"),
        (4, "response", "http://[broken", "tiny"),
        (5, "revisit", "https://example.org/a?b=1#c", warc_like_html),
        (6, "response", "about:blank", long_text),
    ]
    revisits_df = captures_df.dropna(subset="original").selectExpr(
        "requests.head", "unix_seconds(date)"
    )
    assert rows(revisits_df) == [
        (["GET /a?b=1 HTTP/1.1\r\nHost: example.org"], captured_at.timestamp())
    ]


def test_resolves_concurrent_to_links_in_both_directions_and_across_archives(
    spark, tmp_path
):
    first_archive = [
        record("warcinfo", "info"),
        record("request", "a-asked"),
        record("metadata", "a-noted", "a-asked"),
        record("metadata", "a-renoted", "a-noted"),
        record("request", "b-asked", "b", "gone"),
        record("metadata", "torn", "b", "c"),
        record("metadata", "b-noted", "gone"),
        record("request", "lost", "nowhere"),
    ]
    second_archive = [
        record("response", "a", "a-asked"),
        record("response", "b", "b-asked"),
        first_archive[4],
    ]
    second_archive.append(record("resource", "c"))
    (tmp_path / "first.warc").write_bytes(b"".join(first_archive))
    (tmp_path / "second.warc.gz").write_bytes(gzip.compress(b"".join(second_archive)))
    (tmp_path / "notes.txt").write_text("no archive")
    captures_df = assemble_captures(read_records(spark, str(tmp_path)))
    id_columns = (f"{name}.record_id" for name in ("response", "requests", "metadata"))
    assert rows(captures_df, "capture_id", *id_columns) == [
        ("<a>", "<a>", ["<a-asked>"], ["<a-noted>", "<a-renoted>"]),
        ("<b>", "<b>", ["<b-asked>"], ["<b-noted>", "<torn>"]),
        ("<c>", "<c>", [], []),
        ("<lost>", None, ["<lost>"], []),
    ]


def test_skewed_payload_is_distributed_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    html_expr = "IF(id % 3 = 0, 'Not found', concat('Page ', id)) AS html"
    pages_df = spark.range(3000).selectExpr("id AS page_id", "NULL AS url", html_expr)
    with settings(spark, NO_SKEW_JOIN_CONF):
        page_counts = [
            count for (count,) in rows(write_archives(pages_df, str(tmp_path)), "pages")
        ]
        assert sum(page_counts) == 3000 and max(page_counts) < 0.2 * 3000

        captures_df = resolve_revisits(
            assemble_captures(read_records(spark, str(tmp_path)))
        )
        revisits_df = captures_df.filter(extract_page_id(col("original.metadata")) == 0)
        assert revisits_df.count() == 999
        assert get_largest_task_share(revisits_df) < 0.3


def test_ignores_partial_output_from_failed_run(spark, tmp_path):
    # Use more tasks than cores so that some finish before the last one fails.
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    pages_df = spark.range(0, num_tasks, 1, num_tasks).selectExpr(
        "id AS page_id", "id AS html"
    )
    failing_url = expr(
        f"IF(page_id < {num_tasks - 1}, 'first', raise_error('unreadable'))"
    )
    with pytest.raises(SparkRuntimeException, match="unreadable"):
        write_archives(pages_df.withColumn("url", failing_url), str(tmp_path))
    assert list(tmp_path.glob("*.warc.gz"))
    assert read_records(spark, str(tmp_path)).isEmpty()

    write_archives(pages_df.withColumn("url", lit("second")), str(tmp_path))
    responses_df = read_records(spark, str(tmp_path)).filter("record_type = 'response'")
    assert rows(responses_df, "target_uri") == [("second",)] * num_tasks


def test_archived_pages_query_rejects_folder_with_existing_archives(spark, tmp_path):
    make_df(spark, [(1, None, "x")], PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    folders = str(tmp_path), str(tmp_path / "archives")
    assert queries.archived_pages(spark, *folders).count() == 1
    with pytest.raises(FileExistsError):
        queries.archived_pages(spark, *folders)


def test_truncated_archive_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(record("resource", "a", block=b"x" * 50)[:-20])
    with pytest.raises(PythonException, match="cut.warc is damaged"):
        read_records(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "texts", [[], EDGE_CASE_TEXTS * 3], ids=["no pages", "odd pages"]
)
def test_archived_pages_query_reports_round_trip_results(spark, tmp_path, texts):
    pages = [(page_id, None, html) for page_id, html in enumerate(texts)]
    make_df(spark, pages, PAGES_SCHEMA).repartition(3).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    first_id_by_payload, expected = {}, []
    for page_id, payload in enumerate((html or "").encode() for html in texts):
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if payload in first_id_by_payload else "response"
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                record_type,
                first_id_by_payload.get(payload),
            )
        )
        first_id_by_payload.setdefault(payload, page_id)
    assert rows(queries.archived_pages(spark, str(tmp_path))) == expected
