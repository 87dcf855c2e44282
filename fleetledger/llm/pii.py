"""PII detection and masking by anchor expansion.

A single Aho-Corasick pass finds anchors that may indicate PII: at-signs, digits, URL schemes and context
keywords. A small parser then expands each anchor to the candidate's boundaries and validates the value.
Text without anchors costs only that pass, and no shuffle is needed.
"""

import ipaddress
import re
import string
from collections.abc import Callable
from functools import cache, partial

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fleetledger.llm.arrays import as_objects
from fleetledger.llm.documents import text_or_empty
from fleetledger.llm.tasks import with_computed_columns

# Basic types are detected by format alone; contextual types use a keyword or scheme. Spans are listed in this order.
BASIC_PII_TYPES = ("email", "ip", "card", "phone")
CONTEXTUAL_PII_TYPES = (
    "spelled_email",
    "ipv6",
    "local_phone",
    "address",
    "iban",
    "account",
    "credential",
    "secret",
)
PII_TYPES = BASIC_PII_TYPES + CONTEXTUAL_PII_TYPES
# A value already detected as the basic type is not reported again as the contextual type.
_CONTEXTUAL_TO_BASIC_TYPE = {"local_phone": "phone", "account": "card"}

# Context keywords and prefixes, matched case-insensitively.
PHONE_KEYWORDS = ("phone", "telephone", "tel", "mobile", "fax")
ACCOUNT_KEYWORDS = ("account", "acct", "passport", "ssn", "social security", "tax id")
SECRET_KEYWORDS = (
    "password",
    "passwd",
    "secret",
    "token",
    "api_key",
    "apikey",
    "api-key",
    "access_key",
    "secret_key",
)
KEY_PREFIXES = ("akia", "ghp_", "xoxb-", "sk_live_")
STREET_TYPES = (
    "street",
    "st.",
    "avenue",
    "ave.",
    "road",
    "rd.",
    "boulevard",
    "blvd",
    "lane",
    "drive",
)

# A parser takes the text, the anchor's start and end offsets, and the end of the previous candidate of its type.
# It returns (start, end, is_valid) for the span it consumes, or None if there is no match.
Candidate = tuple[int, int, bool] | None
Parser = Callable[[str, int, int, int], Candidate]

_MAILBOX_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_IPV6_CHARACTERS = frozenset(string.hexdigits + ":")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[A-Za-z0-9-]+(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[A-Za-z0-9-]+)+"
)
_DOTTED_QUAD = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_SPACED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Stricter patterns for numbers whose greedy match absorbs an adjacent number and so fails validation.
_STANDALONE_CARD = re.compile(
    r"(?<![0-9])(?:[0-9]{13,19}|(?<!-)[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])"
)
_STANDALONE_PHONE = re.compile(
    r"(?:\+[0-9]{1,3} ?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}(?![0-9])"
)
_HEX_GROUPS = re.compile(r"[0-9A-Fa-f:]*")
_ACCESS_KEY = re.compile(
    r"\b(?:AKIA[A-Z0-9]{16}\b|(?:ghp_|xoxb-|sk_live_)[A-Za-z0-9-]{20,})"
)
_HOUSE_AND_STREET_NAME = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]?(?: (?:[A-Z][\w'-]*|[0-9]+(?:st|nd|rd|th))){1,4}\Z"
)
_MAX_STREET_NAME_CHARS = 80
# Patterns for the text after a keyword; group 1 captures the value.
_LABEL_END = r"\b(?i: number| no\.?)?[ :#=.]{1,4}"
_PHONE_VALUE = re.compile(_LABEL_END + r"(\(?[0-9][ ().0-9/-]{5,20}[0-9])(?![0-9])")
_ACCOUNT_VALUE = re.compile(
    _LABEL_END + r"([A-Z]{0,3}[0-9](?:[ -]?[0-9]){5,19})(?![0-9])"
)
_IBAN_VALUE = re.compile(
    _LABEL_END + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"
)
_SECRET_VALUE = re.compile(
    r"""["']? {0,2}[:=] {0,2}["']?([A-Za-z0-9+/_!@#$%^*~=.-]{7,}[A-Za-z0-9+/_!=])"""
)
_URL_USER_VALUE = re.compile(r"([^\s/?#@]{1,256})@")


def _digit_count(value: str) -> int:
    return sum(character.isdigit() for character in value)


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = [int(character) for character in reversed(value) if character.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _find_run_start(
    text: str, end: int, floor: int, allowed_chars: frozenset[str]
) -> int:
    while end > floor and text[end - 1] in allowed_chars:
        end -= 1
    return end


def _parse_from_anchor(
    form: re.Pattern, is_valid: Callable[[str], bool], text: str, start: int, *_: int
) -> Candidate:
    """Parse a value that starts at its anchor."""
    match = form.match(text, start)
    return match and (start, match.end(), is_valid(match[0]))


def _parse_after_keyword(
    form: re.Pattern,
    is_valid: Callable[[str], bool],
    text: str,
    start: int,
    end: int,
    _: int,
) -> Candidate:
    """Parse the value after a keyword, unless the keyword is only the suffix of a longer word."""
    if start and text[start - 1 : start + 1].isalpha() and not text[start].isupper():
        return None
    match = form.match(text, end)
    return match and (*match.span(1), is_valid(match[1]))


def _parse_email(text: str, start: int, end: int, floor: int) -> Candidate:
    mailbox_start = _find_run_start(text, start, floor, _MAILBOX_CHARACTERS)
    domain = _DOMAIN.match(text, end)
    return (
        (mailbox_start, domain.end(), True)
        if domain and mailbox_start < start
        else None
    )


def _parse_obfuscated_email(text: str, start: int, end: int, floor: int) -> Candidate:
    start -= text.endswith(" ", floor, start)
    mailbox_start = _find_run_start(text, start, floor, _MAILBOX_CHARACTERS)
    domain = _OBFUSCATED_DOMAIN.match(text, end)
    return (
        (mailbox_start, domain.end(), True)
        if domain and mailbox_start < start
        else None
    )


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> Candidate:
    start = _find_run_start(text, start, floor, _IPV6_CHARACTERS)
    end = _HEX_GROUPS.match(text, end).end()
    if (
        end - start < 7
        or text[start - 1 : start].isalnum()
        or text[end : end + 1].isalnum()
    ):
        return start, end, False
    try:
        ipaddress.IPv6Address(text[start:end])
    except ValueError:
        return start, end, False
    return start, end, _digit_count(text[start:end]) > 0


def _parse_address(text: str, start: int, end: int, floor: int) -> Candidate:
    if text[end - 1 : end + 1].isalpha() and end < len(text):
        return None
    match = _HOUSE_AND_STREET_NAME.search(
        text, max(floor, start - _MAX_STREET_NAME_CHARS), start
    )
    return match and (match.start(), end, True)


_RULES: tuple[tuple[str, tuple[str, ...], Parser], ...] = (
    ("email", ("@",), _parse_email),
    ("ip", tuple(string.digits), partial(_parse_from_anchor, _DOTTED_QUAD, _is_ip)),
    (
        "card",
        tuple(string.digits),
        partial(_parse_from_anchor, _SPACED_DIGITS, _is_card),
    ),
    (
        "phone",
        ("+",),
        partial(
            _parse_from_anchor,
            _INTERNATIONAL_PHONE,
            lambda value: 9 <= _digit_count(value) <= 15,
        ),
    ),
    ("spelled_email", ("[at]", "(at)"), _parse_obfuscated_email),
    ("ipv6", (":",), _parse_ipv6),
    (
        "local_phone",
        PHONE_KEYWORDS,
        partial(
            _parse_after_keyword,
            _PHONE_VALUE,
            lambda value: 7 <= _digit_count(value) <= 15,
        ),
    ),
    ("local_phone", ("+", "("), partial(_parse_from_anchor, _STANDALONE_PHONE, bool)),
    (
        "address",
        tuple(f" {street_type}" for street_type in STREET_TYPES),
        _parse_address,
    ),
    ("iban", ("iban",), partial(_parse_after_keyword, _IBAN_VALUE, _is_iban)),
    ("account", ACCOUNT_KEYWORDS, partial(_parse_after_keyword, _ACCOUNT_VALUE, bool)),
    (
        "account",
        tuple(string.digits),
        partial(_parse_from_anchor, _STANDALONE_CARD, _is_card),
    ),
    ("credential", ("://",), partial(_parse_after_keyword, _URL_USER_VALUE, bool)),
    (
        "secret",
        SECRET_KEYWORDS,
        partial(
            _parse_after_keyword, _SECRET_VALUE, lambda value: _digit_count(value) > 0
        ),
    ),
    ("secret", KEY_PREFIXES, partial(_parse_from_anchor, _ACCESS_KEY, bool)),
)


@cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for pii_type, anchors, parser in _RULES:
        for anchor in anchors:
            automaton.add_word(
                anchor, (*automaton.get(anchor, ()), (pii_type, len(anchor), parser))
            )
    automaton.make_automaton()
    return automaton


def _find_spans(text: str, folded: str) -> list[tuple[str, int, int]]:
    """Return the PII spans in one text. ``folded`` is the text with only A-Z lowercased, so offsets stay aligned."""
    spans_by_type: dict[str, list[tuple[int, int]]] = {
        pii_type: [] for pii_type in PII_TYPES
    }
    cursors = dict.fromkeys(PII_TYPES, 0)
    for last_index, rules in _build_anchor_automaton().iter(folded):
        for pii_type, length, parse in rules:
            anchor = last_index + 1 - length
            if anchor >= cursors[pii_type] and (
                candidate := parse(text, anchor, last_index + 1, cursors[pii_type])
            ):
                start, cursors[pii_type], is_valid = candidate
                basic_spans = spans_by_type.get(_CONTEXTUAL_TO_BASIC_TYPE.get(pii_type))
                if is_valid and not (
                    basic_spans and cursors[pii_type] <= basic_spans[-1][1]
                ):
                    spans_by_type[pii_type].append((start, cursors[pii_type]))
    return [
        (pii_type, start, end)
        for pii_type, spans in spans_by_type.items()
        for start, end in spans
    ]


def _mask_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, cursor = [], 0
    for pii_type, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"<{pii_type.upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def detect_pii(docs: DataFrame, mask: bool = False) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start`` and ``end`` (code points, end exclusive) of each PII match.

    Spans are ordered by ``PII_TYPES``, then by start offset. Within a type, the leftmost candidate takes precedence
    and spans never overlap; a candidate that fails validation (range, length, checksum) is discarded entirely.
    With ``mask``, also add ``masked_text``, where each span is replaced by a placeholder such as <EMAIL> and
    overlapping spans share one placeholder. Null text is treated as empty and has no spans. Rows are processed
    independently, so duplicates are preserved and empty input gives empty output. Texts are never truncated,
    and existing columns with the output names are overwritten.
    """

    def detect_batch(texts: pa.Array) -> list:
        originals = as_objects(texts)
        spans = list(map(_find_spans, originals, as_objects(pc.ascii_lower(texts))))
        return [spans, list(map(_mask_spans, originals, spans))] if mask else [spans]

    schema = "spans array<struct<kind: string, start: int, end: int>>" + (
        ", masked_text string" if mask else ""
    )
    return with_computed_columns(docs, text_or_empty(), schema, lambda: detect_batch)
