"""Read and write WARC 1.1 archives, deduplicating payloads with revisit records.

Only headers are shuffled to detect duplicates. All I/O uses Spark's built-in data sources, so any
file system is supported and a failed task does not leave a partially written archive.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import any_value, expr, monotonically_increasing_id

from crossweave.functions.sql import quoted
from crossweave.llm.columns import with_columns_evaluated_once
from crossweave.llm.kernels.warc_records import (
    RECORD_SCHEMA,
    UNKNOWN_URI,
    parse_archives,
)
from crossweave.operators.joins import broadcast_if_small, lookup_join
from crossweave.scratch import materialize, measure

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 5_000
_HEADER_COLUMNS = ["page_id", "captured_at", "url", "http_header", "payload_bytes"]


def write_archives(
    pages: DataFrame,
    path: str,
    min_payload_bytes: int = 0,
    captured_at: datetime | None = None,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> None:
    """Write one WARC record per row of `pages` to gzip files in the new directory `path`.

    The payload is the UTF-8 encoded HTML, with no size limit; null is written as an empty payload.
    Payloads of at least `min_payload_bytes` are deduplicated: the row with the lowest page id becomes
    the response and the rest become revisits. Null ids sort last, ties are broken by URL, and only one
    of several identical rows becomes the response. Control characters and spaces in URLs are
    percent-encoded. Other columns are ignored. Empty input produces an empty archive.
    """
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    payloads = pages.selectExpr(
        f"bigint({quoted(page_id)}) AS page_id",
        f"{_escape_header_url_sql(f'string({quoted(url)})')} AS url",
        f"'{capture_time:%Y-%m-%dT%H:%M:%SZ}' AS captured_at",
        f"binary(coalesce({quoted(html)}, '')) AS payload",
    )
    header_prefix = (
        r"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    captures = payloads.selectExpr(
        "*",
        rf"binary(concat('{header_prefix}', length(payload), '\r\n\r\n')) AS http_header",
    )
    _write_captures(captures, path, min_payload_bytes)


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, min_payload_bytes: int = 0
) -> None:
    """Rewrite the responses and revisits of all archives under `source`, deduplicating payloads across them.

    Records keep their URL, date and HTTP header; WARC headers are regenerated. Other record types are
    dropped. The job fails if a revisit has no matching response in any of the archives.
    """
    captures = resolve_revisits(
        read_archives(spark, source).where("record_type IN ('response', 'revisit')")
    )
    payload_sql = "coalesce(payload, raise_error(concat('No response for the revisit ', record_id))) AS payload"
    validated = captures.selectExpr(
        "page_id", "url", "captured_at", "http_header", payload_sql
    )
    _write_captures(validated, target, min_payload_bytes)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the plain or gzipped archives under `path` (at most 2 GB each), returning one row per record.

    A response's payload size and digest are computed from its bytes, even if `payloads` is false. A
    truncated record or a SHA-1 mismatch fails the job with an error that names the file.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return files.select("path", "content").mapInArrow(
        lambda batches: parse_archives(batches, payloads), RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's `payload`, `payload_bytes` and `refers_to` (a page id) from its response.

    Responses are matched by payload digest. If several match, the one the revisit references is
    preferred, then the one with the lowest page id. If none match, all three columns are null. Other
    records pass through unchanged.
    """
    records = materialize(records)
    revisits = records.where("record_type = 'revisit'").drop("payload", "payload_bytes")
    join_keys = ["payload_digest", "refers_to_record"]
    references = measure(revisits.select(*join_keys).distinct())
    responses = records.where("record_type = 'response'").drop("refers_to_record")
    sort_key = "struct(NOT record_id <=> refers_to_record, page_id IS NULL, page_id, record_id)"
    originals = measure(
        responses.join(broadcast_if_small(references), "payload_digest")
        .groupBy(*join_keys)
        .agg(
            expr(
                f"min_by(struct(page_id AS refers_to, payload_bytes, payload), {sort_key}) AS original"
            )
        )
        .select(*join_keys, "original.*")
    )
    non_revisits = records.where("NOT record_type <=> 'revisit'").selectExpr(
        "*", "bigint(NULL) AS refers_to"
    )
    return non_revisits.unionByName(
        lookup_join(revisits, broadcast_if_small(originals), join_keys)
    )


def _write_captures(captures: DataFrame, path: str, min_payload_bytes: int) -> None:
    captures = with_columns_evaluated_once(captures, sha="sha1(payload)").selectExpr(
        "* EXCEPT (sha)",
        "bigint(length(payload)) AS payload_bytes",
        f"{_base32_sql('sha')} AS payload_digest",
    )
    dedup_candidates = captures.where(f"payload_bytes >= {min_payload_bytes}")
    headers = materialize(
        dedup_candidates.drop("payload").withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    sort_key = (
        f"struct(page_id IS NULL AS unnamed, {', '.join(_HEADER_COLUMNS)}, serial)"
    )
    duplicate_digests = measure(
        headers.groupBy("payload_digest")
        .agg(expr(f"min({sort_key}) AS first"), expr("count(*) AS n"))
        .where("n > 1")
        .drop("n")
    )
    originals = broadcast_if_small(duplicate_digests)

    def record_id_sql(*parts: str) -> str:
        uuid_regex_args = (
            r"'^(.{8})(.{4}).(.{3}).(.{3})(.{12})$', '<urn:uuid:$1-$2-3$3-8$4-$5>'"
        )
        return f"regexp_replace(md5(concat_ws(' ', payload_digest, {', '.join(parts)})), {uuid_regex_args})"

    row_id_sql = f"{record_id_sql('page_id', 'captured_at', 'monotonically_increasing_id()')} AS record_id"
    original_id_sql = record_id_sql("first.page_id", "first.captured_at")
    standalone_responses = lookup_join(
        captures, originals, ["payload_digest"], "anti"
    ).selectExpr("*", row_id_sql)
    original_responses = (
        lookup_join(captures, originals, ["payload_digest"], "semi")
        .groupBy("payload_digest")
        .agg(any_value("payload").alias("payload"))
        .join(originals, "payload_digest")
        .selectExpr(
            "payload_digest",
            "payload",
            *(f"first.{name}" for name in _HEADER_COLUMNS),
            f"{original_id_sql} AS record_id",
        )
    )
    revisits = (
        lookup_join(headers, originals, ["payload_digest"], "inner")
        .where("serial != first.serial")
        .selectExpr(
            "* EXCEPT (serial)", row_id_sql, f"{original_id_sql} AS refers_to_record"
        )
    )
    records = standalone_responses.unionByName(original_responses).unionByName(
        revisits, allowMissingColumns=True
    )
    # The writer's line separator supplies the two CRLFs that terminate each record.
    _format_records(records).write.option("maxRecordsPerFile", RECORDS_PER_FILE).text(
        path, "gzip", lineSep="\r\n\r\n"
    )


def _format_records(records: DataFrame) -> DataFrame:
    """Serialize each row as a WARC record, omitting header fields whose value is null."""
    fields = {
        "WARC-Type": "IF(refers_to_record IS NULL, 'response', 'revisit')",
        "WARC-Record-ID": "record_id",
        "WARC-Date": "captured_at",
        "WARC-Target-URI": f"coalesce(url, '{UNKNOWN_URI}')",
        "WARC-Payload-Digest": "'sha1:' || payload_digest",
        "WARC-Block-Digest": f"'sha1:' || {_base32_sql('sha')}",
        "WARC-Profile": f"IF(refers_to_record IS NULL, NULL, '{REVISIT_PROFILE}')",
        "WARC-Refers-To": "refers_to_record",
        "WARC-Refers-To-Target-URI": "first.url",
        "WARC-Refers-To-Date": "first.captured_at",
        "Page-ID": "string(page_id)",
        "Content-Type": "'application/http;msgtype=response'",
        "Content-Length": "string(length(block))",
    }
    header_lines = ", ".join(f"'{name}: ' || {value}" for name, value in fields.items())
    blocks = with_columns_evaluated_once(
        with_columns_evaluated_once(
            records, block="http_header || coalesce(payload, X'')"
        ),
        sha="sha1(block)",
    )
    return blocks.selectExpr(
        rf"string(binary(concat_ws('\r\n', 'WARC/1.1', {header_lines}, '\r\n')) || block) AS record"
    )


def _base32_sql(sha: str) -> str:
    """Return SQL that converts a hexadecimal SHA-1 digest to Base32, 40 bits at a time."""
    digits = ", ".join(
        f"lpad(conv(substr({sha}, {start}, 10), 16, 32), 8, '0')"
        for start in range(1, 40, 10)
    )
    return f"translate(concat({digits}), '0123456789ABCDEFGHIJKLMNOPQRSTUV', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567')"


def _escape_header_url_sql(url: str) -> str:
    unsafe_pattern = r"r'[\x00-\x20\x7F]'"
    encoded = f"transform(split({url}, ''), c -> IF(c RLIKE {unsafe_pattern}, '%' || hex(c), c))"
    return f"IF({url} RLIKE {unsafe_pattern}, concat_ws('', {encoded}), {url})"
