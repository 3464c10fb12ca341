import base64
import gzip
import hashlib
import re
from datetime import UTC, datetime

import pytest

from crossweave.llm import (
    deduplicate_archives,
    jobs,
    read_archives,
    resolve_revisits,
    write_archives,
)
from crossweave.llm.jobs_sql import ARCHIVED_PAGES
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.plain import EDGE_CASE_TEXTS

SCHEMA = "page_id long, url string, html string"
# A synthetic payload that looks like the start of another WARC record.
EMBEDDED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def sha1_base32(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def records(pages, min_dedup_bytes=0):
    first_id_by_payload = {}
    for page_id, url, html in sorted(
        pages, key=lambda page: (page[0] is None, page[0], page[1] or "")
    ):
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload and len(payload) >= min_dedup_bytes
            else ("response", None)
        )
        first_id_by_payload.setdefault(payload, page_id)
        yield page_id, len(payload), sha1_base32(payload), *type_and_ref, url, payload


def read_resolved_records(spark, path):
    resolved_df = resolve_revisits(read_archives(spark, str(path)))
    return resolved_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "payload",
    )


@pytest.mark.parametrize("least", [0, 4])
def test_round_trip_preserves_pages_and_deduplicates_payloads(
    spark, tmp_path, layout, least
):
    bodies = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        EMBEDDED_WARC_HEADER,
        EMBEDDED_WARC_HEADER,
        "x" * 3_000_000,
        *["<p>hot</p>"] * 200,
    ]
    pages = [
        (500 - n, f"https://example.org/é/{n}", html) for n, html in enumerate(bodies)
    ]
    pages += [
        pages[-1],
        (None, None, "<p>hot</p>"),
        (None, None, "no id"),
        (1, "a:b", "twice"),
        (1, "a:c", "twice"),
    ]
    write_archives(spark.createDataFrame(pages, SCHEMA), str(tmp_path / "out"), least)
    assert_rows_equal(
        read_resolved_records(spark, tmp_path / "out"), records(pages, least)
    )


def test_output_conforms_to_warc_format(spark, tmp_path):
    pages = [
        (1, "http://example.org/a b\r\nX: y", "é"),
        (2, "http://example.org/c", "é"),
        (3, "a:b", "other"),
    ]
    captured_at = datetime(2024, 1, 2, tzinfo=UTC)
    write_archives(
        spark.createDataFrame(pages, SCHEMA),
        str(tmp_path / "out"),
        captured_at=captured_at,
    )
    remaining = b"".join(
        gzip.decompress(path.read_bytes()) for path in (tmp_path / "out").glob("part-*")
    )
    headers_by_id = {}
    while remaining:
        header_block, remaining = remaining.split(b"\r\n\r\n", 1)
        version, *lines = header_block.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        length = int(headers["Content-Length"])
        assert version == "WARC/1.1" and remaining[length : length + 4] == b"\r\n\r\n"
        assert headers["WARC-Block-Digest"] == f"sha1:{sha1_base32(remaining[:length])}"
        assert headers["WARC-Date"] == "2024-01-02T00:00:00Z"
        assert re.fullmatch(
            r"<urn:uuid:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}>",
            headers["WARC-Record-ID"],
        )
        headers_by_id[headers["Page-ID"]], remaining = headers, remaining[length + 4 :]
    assert len({headers["WARC-Record-ID"] for headers in headers_by_id.values()}) == 3
    assert headers_by_id["2"]["WARC-Refers-To"] == headers_by_id["1"]["WARC-Record-ID"]
    assert (
        headers_by_id["2"]["WARC-Refers-To-Target-URI"]
        == headers_by_id["1"]["WARC-Target-URI"]
    )
    assert (
        headers_by_id["1"]["WARC-Target-URI"] == "http://example.org/a%20b%0D%0AX:%20y"
    )


def test_deduplicates_payloads_across_crawls(spark, tmp_path):
    crawls = {
        "new": [(5, "a:5", "same"), (6, "a:6", "same"), (7, "a:7", "own")],
        "old": [(1, "a:1", "same")],
    }
    for name, pages in crawls.items():
        write_archives(
            spark.createDataFrame(pages, SCHEMA), str(tmp_path / "in" / name)
        )
    deduplicate_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert_rows_equal(
        read_resolved_records(spark, tmp_path / "out"),
        records(crawls["new"] + crawls["old"]),
    )


def test_orphaned_revisit_stays_unresolved_and_corrupt_archive_error_includes_path(
    spark, tmp_path
):
    # Both archives are synthetic, and the second is deliberately truncated.
    revisit = (
        b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Payload-Digest:\r\n sha1:ABC\r\nContent-Length: 0"
        + b"\r\n" * 4
    )
    (tmp_path / "orphan.warc").write_bytes(revisit)
    assert_rows_equal(
        read_resolved_records(spark, tmp_path),
        [(None, None, "ABC", "revisit", None, None, None)],
    )
    (tmp_path / "cut.warc").write_bytes(
        b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 99\r\n\r\nabc"
    )
    with pytest.raises(Exception, match=r"Damaged archive .*cut\.warc"):
        read_archives(spark, str(tmp_path)).collect()


def test_job_matches_reference_sql(spark, larger_dir):
    assert_matches_sql(
        jobs.archive_pages(spark, larger_dir), ARCHIVED_PAGES, larger_dir
    )
