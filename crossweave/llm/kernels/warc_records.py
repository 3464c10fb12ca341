"""Parse WARC files into records."""

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa

from crossweave.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Placeholder for pages without a URL, since the WARC format requires a target URI.
UNKNOWN_URI = "about:invalid"
BATCH_BYTES = 8 << 20

_COLUMN_TYPES = {
    "archive": "string",
    "record_type": "string",
    "record_id": "string",
    "page_id": "int64",
    "url": "string",
    "captured_at": "string",
    "refers_to_record": "string",
    "http_header": "binary",
    "payload_digest": "string",
    "payload_bytes": "int64",
    "payload": "binary",
}
RECORD_SCHEMA = ", ".join(
    f"{name} {dtype.replace('int64', 'long')}" for name, dtype in _COLUMN_TYPES.items()
)


def parse_archives(
    files: Iterator[pa.RecordBatch], include_payloads: bool
) -> Iterator[pa.RecordBatch]:
    """Parse each `(path, content)` row into WARC records, using streaming decompression."""
    schema = pa.schema(_COLUMN_TYPES.items())
    buffer = []
    buffered_bytes = 0
    for batch in files:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            try:
                for fields, block in _iter_records(content.as_py()):
                    buffer.append(
                        {
                            "archive": path,
                            **_record_to_row(fields, block, include_payloads),
                        }
                    )
                    buffered_bytes += len(block) + 1000
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, schema)
                        buffer, buffered_bytes = [], 0
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(f"Damaged archive {path}: {error}") from error
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _iter_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 18)
    for version_line in stream:
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {version_line[:20]!r}")
        fields, name = {}, ""
        while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
            if line[0] in " \t" and name:
                fields[name] += " " + line.strip(" \t")
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip(" \t")
        length = int(fields.get("content-length", -1))
        if length < 0 or len(block := stream.read(length)) < length:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
        yield fields, block


def _record_to_row(
    fields: dict[str, str], block: bytes, include_payloads: bool
) -> dict:
    http_header, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        header_lines, separator, payload = block.partition(b"\r\n\r\n")
        http_header = header_lines + separator
    algorithm, _, declared_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    if algorithm == "SHA1" and len(declared_digest) == 40:
        declared_digest = base64.b32encode(bytes.fromhex(declared_digest)).decode()
    url = fields.get("warc-target-uri")
    row = {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": None if url == UNKNOWN_URI else url,
        "captured_at": fields.get("warc-date"),
        "refers_to_record": fields.get("warc-refers-to"),
        "http_header": http_header,
    }
    if row["record_type"] == "revisit":
        return {**row, "payload_digest": declared_digest or None}
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if algorithm == "SHA1" and declared_digest != digest:
        raise ValueError(
            f"the payload of record {row['record_id']} does not have its declared digest"
        )
    return {
        **row,
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "payload": payload if include_payloads else None,
    }
