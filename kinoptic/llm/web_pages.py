"""Parse HTTP responses into headers and payloads, and extract text and links from HTML pages."""

from __future__ import annotations

import codecs
import io
import re
import zlib
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from kinoptic.llm.warc import (
    MAX_BLOCK_BYTES,
    Headers,
    first_header_values,
    read_headers,
)

_COMPRESSED_BYTES_PER_STEP = 4096
_CHUNK_SIZE_PATTERN = re.compile(
    rb"(?:\A|\r?\n)([0-9a-fA-F]{1,8}) *(?:;.*)?(?:\r?\n|\Z)"
)
_CHARSET_PATTERN = re.compile(
    r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII
)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
_TAG_BODY_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
# Unclosed markup extends to the end of the page, as in a browser, so no input is scanned twice.
_MARKUP_PATTERN = re.compile(
    rf"""<(?:(script|style|title|template)(?=[\s/>])({_TAG_BODY_PATTERN})
        (?:(?<=/)>|>?(.*?)(?:</\1(?=[\s/>]){_TAG_BODY_PATTERN}>?|\Z))
    |(/?[a-z][^\s/>]*+)({_TAG_BODY_PATTERN})>?
    |!--.*?(?:-->|\Z)
    |[!?/][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# HTML elements that start a new line, and the URL attribute of each element that links to another resource.
_BLOCK_TAGS = """address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th tr ul""".split()
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
    "link": "href",
    "script": "src",
}
_LINE_BREAK_TAGS = frozenset([*_BLOCK_TAGS, *(f"/{name}" for name in _BLOCK_TAGS)])


class HttpResponse(NamedTuple):
    """An HTTP response with its raw ``body``, de-chunked ``payload``, and any payload error in ``damage``."""

    version: str
    status: int
    reason: str
    headers: Headers
    body: bytes
    payload: bytes
    damage: str | None

    @classmethod
    def parse(cls, message: bytes) -> HttpResponse:
        """Parse a raw HTTP response. Raises ``ValueError`` if it has no status line."""
        stream = io.BytesIO(message)
        status = re.match(
            r"(HTTP/\S+) +([0-9]{3})\b *(.*)",
            stream.readline().decode(errors="replace").rstrip(),
        )
        if not status:
            raise ValueError("no HTTP status line")
        headers = read_headers(stream)
        body = stream.read()
        fields = first_header_values(headers)
        if "chunked" in fields.get("transfer-encoding", "").lower():
            payload, error = _decode_chunked(body)
        else:
            length_match = re.fullmatch("[0-9]{1,18}", fields.get("content-length", ""))
            payload = body
            error = (
                "the body is cut off"
                if length_match and len(body) < int(length_match[0])
                else None
            )
        return cls(status[1], int(status[2]), status[3], headers, body, payload, error)

    def media_type(self) -> str:
        """Return the media type from ``Content-Type``, defaulting to ``text/html``."""
        return (
            first_header_values(self.headers)
            .get("content-type", "")
            .partition(";")[0]
            .strip()
            .lower()
            or "text/html"
        )

    def text(self, max_bytes: int = MAX_BLOCK_BYTES) -> tuple[str, str | None]:
        """Return the recoverable text of the payload, and an error message if it is incomplete.

        The payload is decompressed, then decoded using its byte order mark, header or meta tag, or else as UTF-8.
        """
        fields = first_header_values(self.headers)
        content, error = _decompress_payload(
            self.payload, fields.get("content-encoding", "").lower(), max_bytes
        )
        bom_charsets = [
            name for bom, name in _BYTE_ORDER_MARKS.items() if content.startswith(bom)
        ]
        declared = _CHARSET_PATTERN.findall(
            f"{fields.get('content-type', '')} {content[:1024].decode('latin-1')}"
        )
        for charset in bom_charsets + declared:
            try:
                return content.decode(charset, "replace"), self.damage or error
            except (LookupError, UnicodeError):
                continue
        return content.decode(errors="replace"), self.damage or error


@dataclass
class HtmlPage:
    """The title, visible text lines, meta tags and links extracted from an HTML page."""

    title: str = ""
    lines: list[str] = field(default_factory=list)
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)

    @classmethod
    def parse(cls, html: str) -> HtmlPage:
        """Parse a page in a single pass, tolerating malformed markup."""
        page = cls()
        parts = iter(_MARKUP_PATTERN.split(html))
        lines = [[next(parts)]]
        anchor_texts = None
        anchors = []
        for hidden_tag, hidden_attributes, content, tag, attributes, text in zip(
            *[parts] * 6
        ):
            name = (tag or hidden_tag or "").lower()
            if name in _LINE_BREAK_TAGS:
                lines.append([])
            elif name in _LINK_ATTRIBUTES:
                if url := _parse_attributes(attributes or hidden_attributes or "").get(
                    _LINK_ATTRIBUTES[name]
                ):
                    page.links.append(
                        {
                            "path": f"{name.upper()}@/{_LINK_ATTRIBUTES[name]}",
                            "url": url,
                        }
                    )
                    if name == "a":
                        anchors.append((page.links[-1], anchor_texts := []))
            elif name == "/a":
                anchor_texts = None
            elif name == "meta":
                page.metas.append(_parse_attributes(attributes))
            elif name == "title" and not page.title:
                page.title = _to_plain_text([content or ""])
            if text:
                lines[-1].append(text)
                if anchor_texts is not None:
                    anchor_texts.append(text)
        for link, texts in anchors:
            link["text"] = _to_plain_text(texts)
        page.lines = [
            line for texts in lines if texts and (line := _to_plain_text(texts))
        ]
        return page


def _to_plain_text(texts: list[str]) -> str:
    return " ".join("".join(map(unescape, texts)).split())


def _parse_attributes(tag_body: str) -> dict[str, str]:
    return {
        name.lower(): unescape("".join(values))
        for name, *values in reversed(_ATTRIBUTE_PATTERN.findall(tag_body))
    }


def _decode_chunked(body: bytes) -> tuple[bytes, str | None]:
    """Decode a chunked body. Crawlers often keep the ``Transfer-Encoding`` header on an already decoded body.

    A chunk with an incorrect or unparseable size extends to the next chunk-size line.
    """
    chunks = []
    error = None
    size_match = _CHUNK_SIZE_PATTERN.match(body)
    if not size_match:
        return body, None
    while size_match and (length := int(size_match[1], 16)):
        start = size_match.end()
        if not (size_match := _CHUNK_SIZE_PATTERN.match(body, start + length)):
            size_match = _CHUNK_SIZE_PATTERN.search(body, start)
            error = "a chunk is cut off or has a wrong size"
        chunks.append(body[start : size_match.start() if size_match else None])
    return b"".join(chunks), error


def _decompress_payload(
    payload: bytes, encoding: str, max_bytes: int
) -> tuple[bytes, str | None]:
    """Return the recoverable decompressed bytes, and an error message if the payload is truncated or corrupt."""
    if encoding in ("", "identity") or not payload:
        return payload, None
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unsupported content encoding {encoding}")
    for window_bits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        content = io.BytesIO()
        try:
            for chunk in _iter_decompressed(payload, window_bits):
                if content.tell() + len(chunk) > max_bytes:
                    raise ValueError(
                        f"the payload unpacks to more than {max_bytes} bytes"
                    )
                content.write(chunk)
            return content.getvalue(), None
        except zlib.error:
            # Raw deflate has no header to validate, so arbitrary data may decompress to a few bytes.
            if content.tell() and (window_bits > 0 or encoding == "deflate"):
                return (
                    content.getvalue(),
                    f"the {encoding} payload is cut off or damaged",
                )
    raise ValueError(f"the payload is not valid {encoding}")


def _iter_decompressed(payload: bytes, window_bits: int) -> Iterator[bytes]:
    """Incrementally decompress every member of a payload."""
    decompressor = zlib.decompressobj(window_bits)
    for start in range(0, len(payload), _COMPRESSED_BYTES_PER_STEP):
        compressed = payload[start : start + _COMPRESSED_BYTES_PER_STEP]
        while compressed := (
            compressed.lstrip(b"\0\r\n") if decompressor.eof else compressed
        ):
            decompressor = (
                zlib.decompressobj(window_bits) if decompressor.eof else decompressor
            )
            yield decompressor.decompress(compressed)
            compressed = decompressor.unused_data
    if not decompressor.eof:
        raise zlib.error("the last member does not end")
