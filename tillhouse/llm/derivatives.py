"""Derive WAT (metadata) and WET (plain-text) records from WARC responses.

Each derived record references its response by id, URI and date, and includes the response's
digests, so extracted text can be traced back to the crawled bytes.
"""

import json
import re
import uuid
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.chunked import slice_batches
from tillhouse.llm.warc import (
    Message,
    digest,
    digest_matches,
    format_record,
    parse_record,
)
from tillhouse.llm.web_content import (
    decompress_payload,
    parse_page,
    decode_chunked_body,
)

_TEXT_COLUMNS = (
    *("warc_type", "record_id", "refers_to", "target_uri", "block_digest"),
    *("source_payload_digest", "problem"),
)
_SCHEMA = pa.schema(
    [*((name, pa.string()) for name in _TEXT_COLUMNS), ("record", pa.binary())]
)
_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}
_HEADER_END_PATTERN = re.compile(rb"\n\r?\n")


def derive_records(records: DataFrame) -> DataFrame:
    """Return a ``metadata`` row per response in ``record``, plus a ``conversion`` row for its text.

    Each row holds the new ``record``, ready for ``write_warc``, and its main fields as columns.
    The metadata is JSON with the response's WARC and HTTP headers in order, its digests, title and
    links. A conversion is emitted only for an HTML or plain-text body and holds its full text, even
    if empty. ``problem`` reports a digest mismatch, a non-HTTP block or an unreadable content
    encoding.

    A null or malformed record produces one row with only ``problem`` set, to ``malformed``. Other
    record types are skipped. New ids are derived from the response id, so duplicate records and
    task retries produce identical rows. Other columns are ignored, empty input returns an empty
    result, and no shuffle is required.
    """

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "record"):
            rows = [
                row
                for record in batch["record"].to_pylist()
                for row in _derive_from_record(record)
            ]
            yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    return records.select("record").mapInArrow(
        derive_batches, from_arrow_schema(_SCHEMA)
    )


def _derive_from_record(record: bytes | None) -> Iterator[dict]:
    response = parse_record(record)
    if response is None:
        yield {"problem": "malformed"}
        return
    warc_headers = response.by_name()
    if warc_headers.get("warc-type") != "response":
        return
    if "warc-record-id" not in warc_headers:
        yield {"problem": "malformed"}
        return

    http = _parse_http(response.body)
    http_headers = http.by_name()
    payload = decode_chunked_body(http.body, http_headers)
    content = decompress_payload(payload, http_headers)
    # Crawlers may compute the payload digest before or after dechunking, so accept either.
    expected_digest = warc_headers.get("warc-payload-digest")
    problems = {
        "block_digest": _is_digest_mismatch(
            warc_headers.get("warc-block-digest"), response.body
        ),
        "payload_digest": _is_digest_mismatch(expected_digest, payload)
        and _is_digest_mismatch(expected_digest, http.body),
        "not_http": not http.first_line,
        "content_coding": content is None,
    }
    problem = ",".join(name for name, detected in problems.items() if detected) or None
    for name, data in (
        ("warc-block-digest", response.body),
        ("warc-payload-digest", payload),
    ):
        warc_headers[name] = warc_headers.get(name) or digest(data)

    page = None
    if http.first_line and content is not None:
        page = parse_page(content, http_headers.get("content-type", ""))
    metadata = {
        "warc_headers": response.fields,
        "http_status_line": http.first_line or None,
        "http_headers": http.fields,
        "block_digest": warc_headers["warc-block-digest"],
        "payload_digest": warc_headers["warc-payload-digest"],
        "payload_length": len(payload),
        "problem": problem,
        "title": page.title if page else None,
        "links": page.links if page else [],
    }
    metadata_row = _build_derived_record(
        "metadata", json.dumps(metadata).encode(), warc_headers, problem
    )
    yield metadata_row
    if page:
        text = page.text.encode(errors="replace")
        yield _build_derived_record(
            "conversion", text, warc_headers, problem, metadata_row["record_id"]
        )


def _is_digest_mismatch(expected_digest: str | None, data: bytes) -> bool:
    return digest_matches(expected_digest, data) is False


def _parse_http(block: bytes) -> Message:
    """Parse a block as an HTTP response. A non-HTTP block becomes a body with no status line."""
    if not block.startswith(b"HTTP/"):
        return Message("", [], block)
    head, *body = _HEADER_END_PATTERN.split(block, maxsplit=1)
    return Message.from_head(head, b"".join(body))


def _build_derived_record(
    warc_type: str,
    block: bytes,
    warc_headers: Mapping[str, str],
    problem: str | None,
    metadata_id: str | None = None,
) -> dict:
    refers_to = warc_headers["warc-record-id"]
    uri = warc_headers.get("warc-target-uri")
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to}#{warc_type}').urn}>"
    block_digest = digest(block)
    fields = (
        ("WARC-Type", warc_type),
        ("WARC-Record-ID", record_id),
        ("WARC-Date", warc_headers.get("warc-date")),
        ("WARC-Target-URI", uri),
        ("WARC-Refers-To", refers_to),
        ("WARC-Block-Digest", block_digest),
        ("Source-Block-Digest", warc_headers["warc-block-digest"]),
        ("Source-Payload-Digest", warc_headers["warc-payload-digest"]),
        ("Metadata-Record-ID", metadata_id),
        ("Content-Type", _CONTENT_TYPES[warc_type]),
    )
    return {
        "warc_type": warc_type,
        "record_id": record_id,
        "refers_to": refers_to,
        "target_uri": uri,
        "block_digest": block_digest,
        "source_payload_digest": warc_headers["warc-payload-digest"],
        "problem": problem,
        "record": format_record(fields, block),
    }
