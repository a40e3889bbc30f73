"""Detect and redact personally identifiable information (PII).

A regex finds candidate spans, a checksum or range check validates them, and context words raise or lower their
scores. Valid emails, IPv4 addresses, card numbers and international phone numbers are always reported.
Other kinds are reported only if their score reaches the threshold, which for ambiguous ones,
such as a plain nine-digit number, requires a supporting context word. All patterns run in linear time.
"""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from kinoptic.llm.text import to_numpy_mask, map_texts

SPANS_TYPE = "array<struct<kind: string, start: long, end: long, score: double>>"
_CONTEXT_CHARACTERS = 48
_SUPPORT, _DOUBT = 0.35, 0.3
# Context words suggesting that a number or address is not personal data.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "dummy example fake invoice isbn order placeholder sample serial sku test version".split()
)
_LETTERS = regex.compile(r"\p{L}+")
_NOT_DIGITS = regex.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A PII match from code point ``start`` (inclusive) to ``end`` (exclusive), with a score from 0 to 1."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """A detector for one kind of PII. ``hint`` is a cheap RE2 prefilter that must match wherever ``pattern`` does.

    With ``in_groups``, a match may include the following words, so trailing groups are dropped until it is valid.
    """

    kind: str
    pattern: str
    hint: str
    is_valid: Callable[[str], bool]
    score: float
    context: str
    always: bool = False
    in_groups: bool = False

    def find(self, text: str, threshold: float) -> Iterator[Span]:
        """Yield the leftmost non-overlapping matches that are valid and reach ``threshold`` or are always reported."""
        for start, end in self._confirmed(text):
            context_text = f"{text[max(start - _CONTEXT_CHARACTERS, 0) : start]} {text[end : end + _CONTEXT_CHARACTERS]}"
            words = set(_LETTERS.findall(context_text.lower()))
            has_positive = not words.isdisjoint(self.context.split())
            has_negative = not words.isdisjoint(_NEGATIVE_CONTEXT_WORDS)
            score = round(
                min(
                    max(
                        self.score + _SUPPORT * has_positive - _DOUBT * has_negative,
                        0.0,
                    ),
                    1.0,
                ),
                6,
            )
            if self.always or score >= threshold:
                yield Span(self.kind, start, end, score)

    def _confirmed(self, text: str) -> Iterator[tuple[int, int]]:
        last_end = 0
        for match in regex.finditer(self.pattern, text, overlapped=self.in_groups):
            groups = match[0].split(" ") if self.in_groups else [match[0]]
            candidates = (
                " ".join(groups[:n_groups]) for n_groups in range(len(groups), 0, -1)
            )
            if match.start() >= last_end and (
                valid_match := next(filter(self.is_valid, candidates), None)
            ):
                yield match.start(), (last_end := match.start() + len(valid_match))


def _extract_digits(match: str) -> list[int]:
    return list(map(int, _NOT_DIGITS.sub("", match)))


def is_card(match: str) -> bool:
    """Return whether a number has 12 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(match)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def is_iban(match: str) -> bool:
    """Return whether an account number has a valid IBAN length and passes the mod-97 check (ISO 7064)."""
    compact = match.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _is_ipv4(match: str) -> bool:
    return all(
        len(octet := padded.lstrip("0")) <= 3 and int(octet or 0) <= 255
        for padded in match.split(".")
    )


def _is_ipv6(match: str) -> bool:
    try:
        ipaddress.IPv6Address(match)
    except ValueError:
        return False
    return sum(map(bool, match.split(":"))) >= 3


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


def _is_social_security_number(match: str) -> bool:
    digits = _NOT_DIGITS.sub("", match)
    return (
        "000" < digits[:3] < "900"
        and digits[:3] != "666"
        and digits[3:5] != "00"
        and digits[5:] != "0000"
    )


def _is_nhs_number(match: str) -> bool:
    return (
        sum(
            weight * digit
            for weight, digit in zip(range(10, 0, -1), _extract_digits(match))
        )
        % 11
        == 0
    )


def _with_boundaries(pattern: str) -> str:
    """Wrap ``pattern`` in lookarounds so that it does not match inside a longer word or number."""
    return rf"(?<![\w+]|[0-9][ .:-]){pattern}(?!\w|[ .:-][0-9])"


_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile móvil phone tel telefon telephone teléfono téléphone"
)
# The leading anchors in the first two patterns are only an optimisation: they avoid a retry at every offset of a long run.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        bool,
        0.85,
        "contact correo courriel email mail mailto",
        always=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"\d\.\d+\.\d",
        _is_ipv4,
        0.6,
        "address client host ip",
        always=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]++)++",
        r"\d(?:[ -]?\d){11}",
        is_card,
        0.7,
        "amex card carte credit debit karte kreditkarte mastercard tarjeta visa",
        always=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+\d",
        _is_phone,
        0.65,
        _PHONE_CONTEXT_WORDS,
        always=True,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        r"[A-Z]{2}\d\d",
        is_iban,
        0.85,
        "account bank compte cuenta iban konto",
        in_groups=True,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        ":[0-9A-Fa-f]{0,4}:",
        _is_ipv6,
        0.6,
        "address client host ip ipv",
    ),
    Recognizer(
        "national_phone",
        _with_boundaries(
            r"(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}"
        ),
        r"\d{3}[ .-]\d{4}",
        _is_phone,
        0.4,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        _with_boundaries(r"[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}"),
        r"\d{3}[ -]?\d\d[ -]?\d{4}",
        _is_social_security_number,
        0.3,
        "security social ssn taxpayer",
    ),
    Recognizer(
        "health_number",
        _with_boundaries(r"[0-9]{3}([ -]?)[0-9]{3}\1[0-9]{4}"),
        r"\d{3}[ -]?\d{3}[ -]?\d{4}",
        _is_nhs_number,
        0.3,
        "health nhs patient",
    ),
)


def find_personal_data(
    docs: DataFrame,
    *,
    text_col: str = "text",
    threshold: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace the text column with ``spans``, sorted by start offset and then by the order of ``recognizers``.

    Each row is scanned in full and independently, including duplicates. A null or empty text has no spans.
    Other columns pass through, except an existing ``spans`` column, and empty input gives empty output.
    """

    def detect_batch(texts: pa.Array) -> list:
        return [_find_spans(texts, recognizers, threshold)]

    return map_texts(docs, detect_batch, f"spans {SPANS_TYPE}", text_col=text_col)


def redact(
    docs: DataFrame,
    *,
    text_col: str = "text",
    threshold: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Like :func:`find_personal_data`, but also add ``redacted``, the text with each span replaced by ``<KIND>``."""

    def redact_batch(texts: pa.Array) -> list:
        spans = _find_spans(texts, recognizers, threshold)
        return [spans, list(map(_mask_spans, texts.to_pylist(), spans))]

    return map_texts(
        docs, redact_batch, f"spans {SPANS_TYPE}, redacted string", text_col=text_col
    )


def _find_spans(
    texts: pa.Array, recognizers: Sequence[Recognizer], threshold: float
) -> list[list[Span]]:
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for recognizer in recognizers:
        for row in np.flatnonzero(
            to_numpy_mask(pc.match_substring_regex(texts, recognizer.hint))
        ):
            spans_by_row[row] += recognizer.find(texts[row].as_py(), threshold)
    return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with a ``<KIND>`` placeholder. Overlapping spans are merged and use the first one's kind."""
    parts, last_end = [], 0
    for span in spans:
        if span.start >= last_end:
            parts += text[last_end : span.start], f"<{span.kind.upper()}>"
        last_end = max(last_end, span.end)
    return "".join(parts) + text[last_end:]
