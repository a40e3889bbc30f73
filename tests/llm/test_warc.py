"""The responses in this file, including the corrupt ones, are synthetic test data."""

import gzip
import io
import json
import random
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from kinoptic.llm.derivatives import derive_record, derive_records
from kinoptic.llm.warc import (
    WarcRecord,
    digest,
    first_header_values,
    read_archives,
    write_archives,
)
from kinoptic.llm.web_pages import HtmlPage

PAGE_HTML = """<!DOCTYPE html><html><head><meta charset="iso-8859-1"><title>Caf&eacute;  menu</title>
<script>var t = "</p>";</script><style>p {margin: 0}</style></head><body><!-- <p>hidden</p> -->
<h1>Crème <b>brû</b>lée</h1>
<p>1 < 2 &amp; <A title="a > b" HREF='/more?a=1&amp;b=2'>more <i>here</i></A><br>last<img src=x.png>"""
EXPECTED_TEXT = "Café menu\nCrème brûlée\n1 < 2 & more here\nlast"


def response(body, *http_headers, kind="response", payload_digest=None):
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:test:{len(block)}>",
        "WARC-Date": "2025-03-01T00:00:00Z",
        "WARC-Target-URI": "http://example.org/é",
        "WARC-Block-Digest": digest(block),
        "WARC-Payload-Digest": payload_digest or digest(body),
    }
    return WarcRecord(list(headers.items()), block).to_bytes()


def parsed(row):
    return WarcRecord.read(io.BytesIO(row["record"]))


def test_derived_records_are_linked_and_preserve_source_headers_and_digests():
    record = response(
        PAGE_HTML.encode("latin-1"),
        "Content-Type: text/html",
        "Set-Cookie: a",
        "Set-Cookie: b,",
        "\tc",
    )
    source = WarcRecord.read(io.BytesIO(record))
    metadata, conversion = map(parsed, derive_record(record))
    assert conversion.block.decode() == EXPECTED_TEXT
    for derived, sibling in ((metadata, conversion), (conversion, metadata)):
        fields = first_header_values(derived.headers)
        source_fields = first_header_values(source.headers)
        assert (
            fields["warc-refers-to"]
            == source_fields["warc-record-id"]
            != fields["warc-record-id"]
        )
        assert (
            fields["warc-concurrent-to"]
            == first_header_values(sibling.headers)["warc-record-id"]
        )
        assert (fields["warc-date"], fields["warc-target-uri"]) == (
            source_fields["warc-date"],
            source_fields["warc-target-uri"],
        )
        assert (
            fields["warc-source-payload-digest"] == source_fields["warc-payload-digest"]
        )
        assert fields["warc-block-digest"] == digest(derived.block)
    envelope = json.loads(metadata.block)["Envelope"]
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert envelope["WARC-Header-Metadata"] == dict(source.headers)
    assert http_metadata["Headers"] == {
        "Content-Type": "text/html",
        "Set-Cookie": ["a", "b, c"],
    }
    assert http_metadata["HTML-Metadata"]["Links"] == [
        {"path": "A@/href", "url": "/more?a=1&b=2", "text": "more here"},
        {"path": "IMG@/src", "url": "x.png"},
    ]


def test_decodes_chunked_gzip_payload():
    compressed = gzip.compress("plain  tëxt".encode("utf-16"))
    body = (
        b"5;note\r\n"
        + compressed[:5]
        + b"\r\n%x\r\n" % len(compressed[5:])
        + compressed[5:]
        + b"\r\n0\r\n\r\n"
    )
    headers = (
        "Content-Type: text/plain; charset=unknown",
        "Transfer-Encoding: chunked",
        "Content-Encoding: gzip",
    )
    _, conversion = derive_record(
        response(body, *headers, payload_digest=digest(compressed))
    )
    assert (
        parsed(conversion).block.decode() == "plain  tëxt"
        and conversion["digests_match"]
    )


class VisibleTextParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.text = ""
        self.feed(html)
        self.close()

    def handle_data(self, data):
        if self.cdata_elem not in ("script", "style"):
            self.text += "".join(data.split())


def convert_response(body, *headers):
    _, conversion = derive_record(response(body, *headers))
    assert bool(conversion["problem"]) == (
        "warc-truncated" in first_header_values(parsed(conversion).headers)
    )
    return parsed(conversion).block, conversion["problem"]


def test_sample_page_text_matches_reference_html_parser(data_dir):
    for html in pq.read_table(f"{data_dir}/pages.parquet")["html"].to_pylist():
        text, error = convert_response(
            html.encode(), "Content-Type: text/html; charset=utf-8"
        )
        assert ("".join(text.decode().split()), error) == (
            VisibleTextParser(html).text,
            None,
        )


@pytest.mark.parametrize(
    "markup", ["<script>x</script foo>", "<style>x</STYLE\n/>", "<svg><title/></svg>"]
)
def test_text_extraction_continues_after_unusual_end_tags(markup):
    assert convert_response(f"before {markup}after".encode()) == (b"before after", None)


def test_gzip_payloads_decompress_fully_or_report_error():
    text = random.Random(0).randbytes(40_000).hex().encode()
    headers = "Content-Type: text/plain", "Content-Encoding: gzip"
    compressed = gzip.compress(text)
    large_text = b"word " * (14 << 20)
    assert convert_response(compressed + compressed + b"\0\0", *headers) == (
        text + text,
        None,
    )
    assert convert_response(gzip.compress(large_text, 1), *headers) == (
        large_text,
        None,
    )
    prefix, error = convert_response(compressed[:20_000], *headers)
    assert (
        len(prefix) > 30_000
        and text.startswith(prefix)
        and error == "the gzip payload is cut off or damaged"
    )
    [rejected_row] = derive_record(response(compressed, *headers), most_unpacked=1000)
    assert rejected_row["problem"] == "the payload unpacks to more than 1000 bytes"


def test_size_mismatch_is_reported_without_losing_subsequent_text():
    chunked_header = "Transfer-Encoding: chunked"
    error = "a chunk is cut off or has a wrong size"
    assert convert_response(
        b"2\r\nab\r\n9\r\ncd\r\n3\r\nxyz\r\n0\r\n\r\n", chunked_header
    ) == (b"abcdxyz", error)
    assert convert_response(
        b"2\r\nok\r\n?\r\nso\r\n3\r\nxyz\r\n0\r\n\r\n", chunked_header
    ) == (b"ok ? soxyz", error)
    assert convert_response(b"2\r\nab\r\n9\r\nxy", chunked_header) == (b"abxy", error)
    assert convert_response(b"half", "Content-Length: 8") == (
        b"half",
        "the body is cut off",
    )
    truncated_record = response(b"half").replace(
        b"WARC-Date", b"WARC-Truncated: length\r\nWARC-Date"
    )
    assert (
        first_header_values(parsed(derive_record(truncated_record)[1]).headers)[
            "warc-truncated"
        ]
        == "length"
    )


@pytest.mark.parametrize(
    "opening", ["<a ", '<a b="', "<!--", "<script>", "<title", "<", "<a href=x>"]
)
def test_parses_long_malformed_pages_in_single_pass(opening):
    assert HtmlPage.parse("start<p>" + opening * 100_000).lines[0] == "start"


def test_handles_edge_case_records(spark):
    records = {
        "empty": response(b""),
        "long": response(b"<p>word " * 200_000),
        "image": response(b"\xff\xd8", "Content-Type: image/jpeg"),
        "tampered": response(b"x", payload_digest=digest(b"y")),
        "undecodable": response(b"not gzip at all", "Content-Encoding: gzip"),
        "request": response(b"", kind="request"),
        "cut": response(b"0123456789")[:-9],
        "junk": b"junk",
        "null": None,
    }
    df = spark.createDataFrame(
        [*records.items(), (None, records["empty"])], "name string, record binary"
    )
    rows_by_name = {}
    for row in derive_records(
        df.selectExpr("*", "1 as problem", "2 as WARC_TYPE")
    ).collect():
        rows_by_name.setdefault(row.name, []).append(row)
    assert {
        name: [(row.warc_type, row.digests_match, row.problem) for row in rows]
        for name, rows in rows_by_name.items()
    } == {
        **dict.fromkeys(
            ["empty", "long", None],
            [("metadata", True, None), ("conversion", True, None)],
        ),
        "image": [("metadata", True, None)],
        "tampered": [("metadata", False, None), ("conversion", False, None)],
        "undecodable": [("metadata", True, "the payload is not valid gzip")],
        "cut": [(None, None, "the content block is cut off")],
        "junk": [(None, None, "no WARC version line")],
        "null": [(None, None, "no record")],
    }
    assert (
        rows_by_name["empty"][1].content_length,
        rows_by_name["long"][1].content_length,
    ) == (0, 999_999)
    assert [row.record for row in rows_by_name["empty"]] == [
        row.record for row in rows_by_name[None]
    ]
    assert derive_records(df.where("name = 'absent'")).collect() == []


@pytest.mark.parametrize("compress", [True, False])
def test_archives_round_trip_exactly(spark, tmp_path, compress):
    records = [
        response(bytes(range(256)) * n + b"\r\n\r\nWARC/1.1\r\n") for n in range(6)
    ]
    df = spark.createDataFrame(
        [(record,) for record in [*records, None]], "record binary"
    ).coalesce(2)
    write_archives(df, str(tmp_path / "out"), compress=compress)
    assert sorted(
        row.record for row in read_archives(spark, str(tmp_path / "out")).collect()
    ) == sorted(records)


def test_truncated_archive_returns_leading_records_and_error_row(spark, tmp_path):
    members = [gzip.compress(response(bytes(range(n)))) for n in (100, 200)]
    (tmp_path / "cut.warc.gz").write_bytes(b"".join(members)[:-60])
    valid_row, error_row = sorted(read_archives(spark, str(tmp_path)).collect())
    assert (
        valid_row.record == response(bytes(range(100)))
        and error_row.record is None
        and error_row.problem
    )
