"""Column expressions for strict parsing of raw input text.

Spark's casts and parsers are lenient: they accept ``NaN``, ``1d`` and `` 7`` as numbers, drop some
characters from CSV fields and ignore trailing content after a JSON value. These expressions preserve the
original text and return null for malformed input so that it can be reported.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers prevent backtracking, so matching is linear in the line length.
DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
UTC_TIME = DATE + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?+(?:Z|\+00:00)"

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_TEXT_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+[^,]*+'
_NUMBER_FIELD = rf'(?:{DECIMAL}|"(?:{DECIMAL})?+")?+'
_PLAIN_TEXT_FIELD = r"[\--~]*"
_PLAIN_NUMBER_FIELD = r"[0-9]*(?:\.[0-9]+)?"

_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether ``pattern`` matches all of ``text``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def split_lines(text: Column | str) -> Column:
    """Split text on LF or CRLF line endings."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def csv_record_pattern(numeric_flags: Sequence[bool]) -> str:
    """Build a regex for a CSV record with exactly one field per flag. Numeric fields must be decimal or empty.

    The first alternative is a fast path: it matches a subset of the second but covers most records.
    """
    fast_pattern = ",".join(
        _PLAIN_NUMBER_FIELD if is_numeric else _PLAIN_TEXT_FIELD
        for is_numeric in numeric_flags
    )
    general_pattern = ",".join(
        _NUMBER_FIELD if is_numeric else _TEXT_FIELD for is_numeric in numeric_flags
    )
    return f"{fast_pattern}|{general_pattern}"


def split_raw_csv_fields(line: Column, padded: bool = False) -> Column:
    """Split a CSV record into any number of fields, preserving quotes. ``padded`` allows spaces before a quote."""
    padding = " *+" if padded else ""
    return F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",{padding}({_TEXT_FIELD})"), 1
    )


def unquoted(field: Column) -> Column:
    """If a CSV field is quoted, strip the enclosing double quotes and unescape doubled inner quotes."""
    return F.when(
        field.startswith('"'), F.regexp_replace(field, '^"|"("?)', "$1")
    ).otherwise(field)


def parse_csv_fields(line: Column, padded: bool = False) -> Column:
    """Parse a CSV record into unquoted fields. ``padded`` trims spaces around each, inside and outside the quotes."""
    parse_field = (
        (lambda field: F.trim(unquoted(F.trim(field)))) if padded else unquoted
    )
    return F.transform(split_raw_csv_fields(line, padded), parse_field)


def parse_positive_number(text: Column) -> Column:
    """Parse a finite decimal number greater than 0, returning null for anything else."""
    value = text.try_cast("double")
    return F.when(
        matches_fully(text, DECIMAL) & (value > 0) & (value < float("inf")), value
    )


def parse_utc_timestamp(text: Column) -> Column:
    """The instant named by text such as ``2024-03-06T00:00:00Z``, else null."""
    return F.when(matches_fully(text, UTC_TIME), text.try_cast("timestamp_ltz"))


def parse_utc_date(text: Column) -> Column:
    """Parse a date such as ``2024-03-06`` as midnight UTC, returning null if invalid."""
    return parse_utc_timestamp(F.concat(text, F.lit("T00:00:00Z")))


def parse_json_object(text: Column, fields_ddl: str) -> Column:
    """Parse the fields declared in ``fields_ddl``, returning null unless ``text`` is exactly one JSON object.

    The text is wrapped in an envelope with a trailing sentinel field, which is only reached if the object is
    complete and has no trailing content. A truncated document would otherwise yield a partial result.
    """
    envelope = F.concat(F.lit('{"content":['), text, F.lit('],"complete":true}'))
    parsed = F.from_json(
        envelope,
        f"content array<struct<{fields_ddl}>>, complete boolean",
        _JSON_OPTIONS,
    )

    def extract_single_object(wrapper: Column) -> Column:
        return F.when(
            wrapper["complete"] & (F.size(wrapper["content"]) == 1),
            wrapper["content"][0],
        )

    # Transforming a single-element array lets the result be referenced three times but parsed only once.
    return F.get(F.transform(F.array(parsed), extract_single_object), 0)
