"""Derive metadata (WAT) and plain-text (WET) records from the response records of a web archive.

Both derived records reference their response through ``WARC-Refers-To`` and each other through
``WARC-Concurrent-To``. The metadata record preserves every WARC and HTTP header of the source, and both include
its digests. Record ids are derived deterministically from the source, so reruns and task retries write identical
bytes. No shuffle is required.
"""

from __future__ import annotations

import io
import json
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinoptic.llm.text import flat_map_texts
from kinoptic.llm.warc import (
    MAX_BLOCK_BYTES,
    Headers,
    WarcRecord,
    digest,
    digest_matches,
    first_header_values,
)
from kinoptic.llm.web_pages import HtmlPage, HttpResponse

DERIVED_FIELDS = """
    warc_type string, record_id string, refers_to string, concurrent_to string, target_uri string,
    source_payload_digest string, digests_match boolean, block_digest string, content_length long,
    record binary, problem string"""
_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}
_HTML_TYPES = ("text/html", "application/xhtml+xml")


def derive_records(
    records: DataFrame,
    *,
    record_col: str = "record",
    most_unpacked: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Return a ``metadata`` row for every response, plus a ``conversion`` row if it contains HTML or plain text.

    The output has the input columns whose names do not conflict, followed by :data:`DERIVED_FIELDS`.
    ``digests_match`` is false if a digest declared by the source is wrong, and null if none is declared. Pages are
    converted in full, and an empty page yields an empty text. For a truncated response, the available bytes are
    converted, and ``problem`` and the ``WARC-Truncated`` header are set. A response with unreadable content yields
    only its metadata row, with ``problem`` set. A null or malformed record yields a row with only ``problem`` set.
    Other record types are skipped, duplicate records yield identical rows, and empty input yields empty output.

    ``most_unpacked`` limits the decompressed payload size and defaults to the maximum size of a record block.
    Lower it to reject decompression bombs.
    """
    schema = to_arrow_schema(StructType.fromDDL(DERIVED_FIELDS))

    def derive_batch(sources: pa.Array) -> tuple[np.ndarray, list[pa.Array]]:
        derived = [
            derive_record(source, most_unpacked) for source in sources.to_pylist()
        ]
        batch = pa.RecordBatch.from_pylist(
            [row for rows in derived for row in rows], schema
        )
        return (
            np.repeat(np.arange(len(derived)), list(map(len, derived))),
            batch.columns,
        )

    return flat_map_texts(records, derive_batch, DERIVED_FIELDS, text_col=record_col)


def derive_record(
    record: bytes | None, most_unpacked: int = MAX_BLOCK_BYTES
) -> list[dict]:
    """Return the rows that :func:`derive_records` produces for a single record."""
    try:
        source = WarcRecord.read(io.BytesIO(record or b""))
    except ValueError as exc:
        return [{"problem": str(exc)}]
    if source is None:
        return [{"problem": "no record"}]
    source_headers = first_header_values(source.headers)
    if source_headers.get("warc-type", "").lower() != "response":
        return []
    if not (refers_to := source_headers.get("warc-record-id")):
        return [{"problem": "no WARC-Record-ID"}]

    response, metadata, text, problem = _parse_response(source.block, most_unpacked)
    if "warc-truncated" in source_headers:
        problem = problem or "the crawler cut the response off"
    payload = response.payload if response else source.block
    declared_block_digest = source_headers.get("warc-block-digest")
    declared_payload_digest = source_headers.get("warc-payload-digest")
    payload_matches = digest_matches(declared_payload_digest, payload)
    if response and not payload_matches:
        # Crawlers disagree on whether the payload digest includes the chunked transfer encoding framing.
        payload_matches = digest_matches(declared_payload_digest, response.body)
    checks = [
        check
        for check in (
            digest_matches(declared_block_digest, source.block),
            payload_matches,
        )
        if check is not None
    ]
    actual_block_digest = digest(source.block)
    actual_payload_digest = digest(payload)
    envelope = {
        "Format": "WARC",
        "WARC-Header-Metadata": _headers_to_dict(source.headers),
        "Payload-Metadata": {
            "Actual-Content-Length": len(source.block),
            "Block-Digest": actual_block_digest,
            "HTTP-Response-Metadata": {
                **metadata,
                "Entity-Length": len(payload),
                "Entity-Digest": actual_payload_digest,
            },
        },
    }
    contents = {
        "metadata": json.dumps({"Envelope": envelope}, separators=(",", ":")),
        "conversion": text,
    }
    blocks = {
        warc_type: content.encode(errors="replace")
        for warc_type, content in contents.items()
        if content is not None
    }
    ids = {
        warc_type: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to} {actual_block_digest} {warc_type}').urn}>"
        for warc_type in blocks
    }

    rows = []
    for warc_type, block in blocks.items():
        row = {
            "warc_type": warc_type,
            "record_id": ids[warc_type],
            "refers_to": refers_to,
            "concurrent_to": next(
                (ids[other] for other in ids if other != warc_type), None
            ),
            "target_uri": source_headers.get("warc-target-uri"),
            "source_payload_digest": declared_payload_digest or actual_payload_digest,
            "digests_match": all(checks) if checks else None,
            "block_digest": digest(block),
            "content_length": len(block),
            "problem": problem,
        }
        rows.append(
            row
            | {
                "record": WarcRecord(
                    _build_headers(
                        row,
                        source_headers,
                        declared_block_digest or actual_block_digest,
                    ),
                    block,
                ).to_bytes()
            }
        )
    return rows


def _parse_response(
    block: bytes, most_unpacked: int
) -> tuple[HttpResponse | None, dict, str | None, str | None]:
    """Return the parsed response, its metadata, its plain text and an error message, each None or empty if absent."""
    response = None
    metadata = {}
    text = None
    problem = None
    try:
        response = HttpResponse.parse(block)
        status_line = {
            "Version": response.version,
            "Status": response.status,
            "Reason": response.reason,
        }
        metadata = {
            "Response-Message": status_line,
            "Headers": _headers_to_dict(response.headers),
        }
        if response.media_type() in (*_HTML_TYPES, "text/plain"):
            text, problem = response.text(most_unpacked)
        if response.media_type() in _HTML_TYPES:
            page = HtmlPage.parse(text)
            metadata["HTML-Metadata"] = {
                "Head": {"Title": page.title, "Metas": page.metas},
                "Links": page.links,
            }
            text = "\n".join(filter(None, [page.title, *page.lines]))
    except ValueError as exc:
        return response, metadata, None, str(exc)
    return response, metadata, text, problem


def _build_headers(
    row: dict, source_headers: dict[str, str], source_block_digest: str
) -> Headers:
    is_truncated = row["warc_type"] == "conversion" and row["problem"]
    headers = {
        "WARC-Type": row["warc_type"],
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": source_headers.get("warc-date"),
        "WARC-Target-URI": row["target_uri"],
        "WARC-IP-Address": source_headers.get("warc-ip-address"),
        "WARC-Refers-To": row["refers_to"],
        "WARC-Concurrent-To": row["concurrent_to"],
        "WARC-Source-Block-Digest": source_block_digest,
        "WARC-Source-Payload-Digest": row["source_payload_digest"],
        "WARC-Truncated": (
            source_headers.get("warc-truncated", "unspecified")
            if is_truncated
            else None
        ),
        "WARC-Block-Digest": row["block_digest"],
        "Content-Type": _CONTENT_TYPES[row["warc_type"]],
    }
    return [(name, value) for name, value in headers.items() if value is not None]


def _headers_to_dict(headers: Headers) -> dict[str, str | list[str]]:
    """Convert headers to a JSON-serializable dict, in which a repeated header maps to a list of values."""
    values_by_name: dict[str, list[str]] = {}
    for name, value in headers:
        values_by_name.setdefault(name, []).append(value)
    return {
        name: values[0] if len(values) == 1 else values
        for name, values in values_by_name.items()
    }
