"""Tests for the strict CSV and JSON parsers, using synthetic and randomized input."""

import csv
import io
import itertools
import json
import random

from pyspark.sql import functions as F

from fleetledger.functions.parsing import (
    parse_csv_fields,
    csv_record_pattern,
    parse_json_object,
    matches_fully,
)
from fleetledger.operators.summaries import create_small_df
from fleetledger.sources.trace_csv import read_trace_csv
from tests.support import assert_rows


def texts(spark, values):
    return create_small_df(spark, [(value,) for value in values], "text string")


def all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for n in range(1, max_length + 1)
        for chars in itertools.product(alphabet, repeat=n)
    ]


def test_random_text_round_trips_through_csv(spark, tmp_path):
    rng, alphabet = random.Random(0), "\",,  \t\\#'a가😀\0\x85\u2028\ufeff\uffff"
    records = [
        ["".join(rng.choices(alphabet, k=rng.randrange(4))) for _ in range(5)]
        for _ in range(4_000)
    ]
    records += [['a",' * 100_000, "b" * 300_000, "", "", ""]] * 2
    with open(tmp_path / "tags.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, quoting=csv.QUOTE_ALL).writerows(records[::2])
        csv.writer(file).writerows(records[1::2])
    expected = [tuple(field or None for field in record) for record in records]
    assert_rows(read_trace_csv(spark, "group_tags", f"{tmp_path}/tags.csv"), expected)


def test_field_count_matches_python_csv_reader_for_any_quoting(spark):
    lines = all_strings('",a ', 6)
    field_counts = [len(next(csv.reader(io.StringIO(line)))) for line in lines]
    has_two_fields = matches_fully(F.col("text"), csv_record_pattern([False, False]))
    actual_df = texts(spark, lines).select(
        "text", F.size(parse_csv_fields(F.col("text"))), has_two_fields
    )
    assert_rows(
        actual_df,
        [(line, count, count == 2) for line, count in zip(lines, field_counts)],
    )


def test_numeric_field_accepts_only_decimal_numbers(spark):
    def is_decimal(text: str) -> bool:
        try:
            float(text)
        except ValueError:
            return False
        return True

    candidates = all_strings("1.e+-", 5)
    pattern = csv_record_pattern([True])
    text = F.col("text")
    actual_df = texts(spark, candidates).select(
        text,
        matches_fully(text, pattern),
        matches_fully(F.format_string('"%s"', text), pattern),
    )
    assert_rows(
        actual_df, [(text, is_decimal(text), is_decimal(text)) for text in candidates]
    )


def test_json_parser_rejects_truncated_input_and_trailing_content(spark):
    document = json.dumps({"a": "kept", "b": [1, {"c": "}"}]})
    truncated_docs = [document[:length] for length in range(len(document))]
    suffixed_docs = [
        document + suffix
        for suffix in ("}", "]", ",", document, "," + document, ',"x":1', " // note")
    ]
    value = parse_json_object(F.col("text"), "a string")["a"].alias("a")
    assert_rows(
        texts(spark, [f" {document}\n", *truncated_docs, *suffixed_docs])
        .select(value)
        .dropna(),
        [("kept",)],
    )


def test_json_field_type_mismatch_does_not_affect_other_fields(spark):
    document = (
        '{"items": [{"terms": "none"}, null, {"terms": [{"usd": 1.5}]}], "region": "r"}'
    )
    parsed = parse_json_object(
        F.col("text"),
        "region string, items array<struct<terms array<struct<usd string>>>>",
    )
    assert_rows(
        texts(spark, [document]).select(
            parsed["region"], parsed["items"][2]["terms"][0]["usd"]
        ),
        [("r", "1.5")],
    )
