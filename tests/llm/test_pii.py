"""Test PII detection and redaction. All addresses, account numbers and other identifiers are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinoptic.llm import queries
from kinoptic.llm.pii import RECOGNIZERS, find_personal_data, redact


def digits(match):
    return [int(char) for char in match if char.isdigit()]


def passes_luhn(match):
    values = [digit * (1 + i % 2) for i, digit in enumerate(reversed(digits(match)))]
    return (
        12 <= len(values) <= 19
        and sum(value - 9 * (value > 9) for value in values) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 9 <= len(digits(match)) <= 15),
}


def reference_spans(text):
    matches = (
        (kind, m)
        for kind, (pattern, _) in REFERENCE_RULES.items()
        for m in re.finditer(pattern, text or "")
    )
    return sorted(
        [(kind, *m.span()) for kind, m in matches if REFERENCE_RULES[kind][1](m[0])],
        key=lambda span: span[1],
    )


def found(text):
    applicable = [
        recognizer for recognizer in RECOGNIZERS if re.search(recognizer.hint, text)
    ]
    return sorted(
        (span for recognizer in applicable for span in recognizer.find(text, 0.5)),
        key=lambda span: span.start,
    )


FRAGMENTS = [
    *"@.-_+ (a01😀",
    "b.c",
    "@b.c",
    "256",
    "1.2.3",
    "0000 0000",
    "4111 1111 1111 1111",
    "+49 30 1234",
]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    assert [
        span[:3] for span in found(text) if span.kind in REFERENCE_RULES
    ] == reference_spans(text)


@pytest.mark.parametrize(
    ("text", "kinds"),
    [
        (
            "pay GB82 WEST 1234 5698 7654 32 or DE89370400440532013000.",
            ["iban", "iban"],
        ),
        ("pay GB82 WEST 1234 5698 7654 33", []),
        ("4111 1111 1111 1112 at 1.2.3.256", []),
        ("a@b.c_d@e.f", ["email", "email"]),
        ("from 2001:db8::8a2e:370:7334 at 12:30:45 in std::abc", ["ipv6"]),
        ("my SSN is 123-45-6789", ["ssn"]),
        ("part 123-45-6789, SSN 666-45-6789 follows".replace(", ", " " * 50), []),
        ("Call (212) 555-0187", ["national_phone"]),
        ("lot 212-555-0187", []),
        ("patient 943 476 5919", ["health_number"]),
        ("patient 943 476 5918", []),
    ],
)
def test_matches_are_validated_by_checksum_and_context(text, kinds):
    assert [span.kind for span in found(text)] == kinds


def test_context_adjusts_score_without_dropping_valid_card():
    scores = [
        found(f"{word} 4111111111111111")[0].score
        for word in ("Visa", "see", "invoice")
    ]
    assert scores == [1.0, 0.7, 0.4]


def test_long_character_runs_are_scanned_without_truncation():
    runs = [
        "a" * 10**6,
        "7" * 10**6,
        "1 " * 10**5,
        "0" * 9000 + "1.2.3.4",
        "+1" + "(" * 10**5,
    ]
    text = " x ".join([*runs, "z@example.org"])
    assert [span.kind for span in found(text)] == ["ip", "email"]


def test_query_matches_reference_patterns(spark, data_dir):
    texts = dict(
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.find_personal_data(spark, data_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert (row.spans, row.base_sha256) == (
            serialized,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )


def test_redaction_uses_code_point_offsets_and_merges_overlaps(spark):
    docs = spark.createDataFrame(
        [("😀 ann@10.0.0.1 or +1 (555) 010-0199!",), (None,)], "text string"
    )
    assert sorted(row.redacted for row in redact(docs).collect()) == [
        "",
        "😀 <EMAIL> or <PHONE>!",
    ]


def test_edge_case_rows_have_no_pii_and_preserve_other_columns(odd_docs, no_docs):
    rows = find_personal_data(odd_docs).collect()
    assert [(row.spans, row.score) for row in rows] == [([], "mine")] * odd_docs.count()
    assert find_personal_data(no_docs).collect() == []


@pytest.mark.parametrize("after", ["", " BIC GKCCBEBB", " EUR", " 2025"])
def test_iban_end_is_determined_by_checksum(after):
    [iban_recognizer] = [
        recognizer for recognizer in RECOGNIZERS if recognizer.kind == "iban"
    ]
    ibans = ["BE68 5390 0754 7034", "ES91 2100 0418 4502 0005 1332"]
    text = f"AB13 {ibans[0]} {ibans[1]}{after}, {ibans[0]}{after}"
    assert [
        text[span.start : span.end] for span in iban_recognizer.find(text, 0.5)
    ] == [*ibans, ibans[0]]
