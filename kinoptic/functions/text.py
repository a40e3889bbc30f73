"""Strict parsing of lines, fields and numbers. Malformed values become null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinoptic.functions.values import finite_or_null

_DECIMAL_PATTERN = r"^[+-]?([0-9]++\.?+[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, substituting the replacement character for each invalid sequence."""
    return F.make_valid_utf8(content.cast("string"))


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF line endings."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def has_field(line: Column) -> Column:
    """Return whether a line contains any character other than spaces and tabs."""
    return F.btrim(line, F.lit(" \t")) != ""


def split_on_whitespace(line: Column | str) -> Column:
    """Split a line into non-empty fields separated by spaces and tabs."""
    return F.regexp_extract_all(line, F.lit(r"[^ \t]+"), 0)


def split_csv_line(line: Column) -> Column:
    """Split a CSV line with any number of fields and unquote each field."""

    def unquote(field: Column) -> Column:
        inner = F.regexp_replace(field, f'^"({_QUOTED_CONTENT_PATTERN})"', "$1")
        return F.when(
            field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    field_pattern = F.lit(f',((?:"{_QUOTED_CONTENT_PATTERN}")?[^,]*+)')
    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), field_pattern, 1), unquote
    )


def parse_decimal(field: Column) -> Column:
    """Parse a finite decimal number with an optional sign and exponent."""
    return F.when(
        field.rlike(_DECIMAL_PATTERN), finite_or_null(field.try_cast("double"))
    )


def parse_unsigned_int(field: Column) -> Column:
    """Parse an unsigned integer of one to nine ASCII digits."""
    return F.when(field.rlike(r"^[0-9]{1,9}\z"), field.try_cast("int"))


def parse_signed_int(field: Column) -> Column:
    """Parse a 32-bit integer with an optional sign, allowing leading and trailing spaces."""
    return F.when(field.rlike(r"^ *[+-]?[0-9]+ *\z"), field.try_cast("int"))
