"""Quality filters that reject documents that are too short, repetitive, or mostly host-level boilerplate.

A single pass computes each text's metrics and hashes its normalised lines. Later stages shuffle only hashes and counts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm import arrays
from fleetledger.llm.documents import (
    document_key,
    materialize,
    build_and_materialize,
    text_or_empty,
    join_on_doc_key,
    remove_lines,
)
from fleetledger.llm.skew import with_group_aggregates
from fleetledger.llm.tasks import with_computed_columns
from fleetledger.operators.joins import lookup_join

# Characters that are rare in prose and common in markup and junk.
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 5

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    lines array<struct<line: int, line_hash: long, line_words: int, is_first: boolean>>
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering.

    A document fails the base rules if it has fewer than ``min_words`` words, or if over ``max_repeat_percent`` of
    them are in repeated n-grams. A line is boilerplate if it appears in more than ``max_line_documents`` of its
    host's documents, or in more than ``max_line_share`` of them and at least ``min_line_documents``. A document is
    ``depleted`` if removing boilerplate leaves fewer than ``min_words`` words or under ``min_share_left`` of its words.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_documents: int = 10
    max_line_share: float = 0.5
    min_line_documents: int = 4
    min_share_left: float = 0.25


def _is_first_occurrence(values: np.ndarray, segment_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each value within its segment."""
    codes = np.unique(values, return_inverse=True)[1]
    is_first = np.zeros(len(values), bool)
    is_first[np.unique(segment_ids << 32 | codes, return_index=True)[1]] = True
    return is_first


def _in_repeated_window(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once in the same text."""
    steps = np.arange(REPEAT_WINDOW_WORDS)
    hashes, starts, text_ids = arrays.hash_windows(
        arrays.mix64(codes.astype(np.uint64)), offsets, REPEAT_WINDOW_WORDS
    )
    hashes += text_ids.astype(np.uint64)
    order = np.argsort(hashes)
    run_lengths = np.diff(arrays.find_run_offsets(hashes[order]))
    candidates = order[np.repeat(run_lengths > 1, run_lengths)]
    # Hashes can collide, so compare windows with the same hash word by word.
    windows = np.column_stack(
        [text_ids[candidates], codes[starts[candidates, None] + steps]]
    ).astype(np.int32)
    packed_windows = windows.view(f"V{windows.itemsize * windows.shape[1]}").ravel()
    _, window_ids, counts = np.unique(
        packed_windows, return_inverse=True, return_counts=True
    )
    covered = np.zeros(len(codes), bool)
    covered[starts[candidates[counts[window_ids] > 1], None] + steps] = True
    return covered


def _hash_normalized_lines(
    words: pa.DictionaryArray, offsets: np.ndarray
) -> np.ndarray:
    """Hash each line, ignoring differences in case, whitespace and numeric values."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.dictionary), "[0-9]+", "0"
    )
    positions = arrays.concat_ranges(0, np.diff(offsets)).astype(np.uint64)
    positional_hashes = arrays.mix64(
        arrays.hash_strings(normalized)[words.indices.to_numpy()] + positions
    )
    return arrays.segment_sums(positional_hashes, offsets).view(np.int64)


def _compute_metrics(texts: pa.Array) -> list:
    lines, text_line_offsets = arrays.flatten_list_array(pc.split_pattern(texts, "\n"))
    words, line_word_offsets = arrays.split_words(lines)
    text_word_offsets = line_word_offsets[text_line_offsets]
    encoded = words.dictionary_encode()
    text_ids = arrays.offsets_to_segment_ids(text_line_offsets)
    word_counts = np.diff(line_word_offsets)
    hashes = _hash_normalized_lines(encoded, line_word_offsets)
    has_words = word_counts > 0
    is_duplicate = has_words & ~_is_first_occurrence(
        lines.dictionary_encode().indices.to_numpy(), text_ids
    )
    data, text_byte_offsets = arrays.strings_to_buffers(texts)
    symbol_positions = np.flatnonzero(
        np.isin(data, np.frombuffer(SYMBOLS, np.uint8), kind="sort")
    )
    line_numbers = arrays.concat_ranges(0, np.diff(text_line_offsets))
    line_metrics = pa.StructArray.from_arrays(
        [
            line_numbers.astype(np.int32),
            hashes,
            word_counts.astype(np.int32),
            _is_first_occurrence(hashes, text_ids),
        ],
        ["line", "line_hash", "line_words", "is_first"],
    )
    return [
        np.diff(text_word_offsets),
        arrays.segment_sums(pc.utf8_length(words).to_numpy(), text_word_offsets),
        np.diff(np.searchsorted(symbol_positions, text_byte_offsets)),
        arrays.segment_sums(is_duplicate, text_line_offsets),
        arrays.segment_sums(
            _in_repeated_window(encoded.indices.to_numpy(), text_word_offsets),
            text_word_offsets,
        ),
        arrays.to_list_array(
            line_metrics.filter(has_words),
            arrays.lengths_to_offsets(has_words)[text_line_offsets],
        ),
    ]


def _find_boilerplate(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Return ``boilerplate_lines`` and ``n_boilerplate_words`` for each document that contains boilerplate."""
    n_docs = F.col("documents")

    def filter_frequent_lines(counts: DataFrame) -> DataFrame:
        candidates = materialize(
            counts.filter(
                n_docs >= min(rules.min_line_documents, rules.max_line_documents + 1)
            )
        )
        host_counts = materialize(
            metrics.groupBy("host").agg(F.count("*").alias("host_documents"))
        )
        exceeds_share = n_docs > rules.max_line_share * F.col("host_documents")
        return lookup_join(candidates, host_counts, ["host"]).filter(
            (n_docs > rules.max_line_documents) | exceeds_share
        )

    lines = metrics.select("doc_key", "host", F.inline("lines"))
    count = F.count_if("is_first").alias("documents")
    boilerplate = with_group_aggregates(
        lines, ["line_hash", "host"], "doc_key", count, narrow=filter_frequent_lines
    )
    return boilerplate.groupBy("doc_key").agg(
        F.sort_array(F.collect_list("line")).alias("boilerplate_lines"),
        F.sum("line_words").alias("n_boilerplate_words"),
    )


def evaluate_quality(
    docs: DataFrame, host_column: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and filter flags to each document. Line frequencies are counted per ``host_column`` value.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier one), ``n_repeat_words`` (words in five-word windows repeated within the text), ``boilerplate_lines``
    (zero-based) and ``n_boilerplate_words``. ``kept`` is true unless ``base_failed`` or ``depleted`` is true.
    Null or empty text has no words and fails. Documents with a null host are grouped as one host. Rows with the
    same id, host and text count as one document and get the same result. Texts are never truncated, empty input
    gives empty output, and existing columns with the output names are overwritten.
    """
    key = document_key(host_column)

    def evaluate() -> DataFrame:
        keyed = docs.select(
            key.alias("doc_key"), F.xxhash64(host_column).alias("host"), "text"
        )
        metrics = with_computed_columns(
            keyed, text_or_empty(), _METRICS_SCHEMA, lambda: _compute_metrics
        ).drop("text")
        metrics = materialize(metrics.dropDuplicates(["doc_key"]))
        joined = metrics.drop("host", "lines").join(
            _find_boilerplate(metrics, rules), "doc_key", "left"
        )
        n_words = F.col("n_words")
        n_remaining = F.col("n_words") - F.col("n_boilerplate_words")
        is_repetitive = (
            100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
        )
        result_columns = {
            "boilerplate_lines": F.coalesce("boilerplate_lines", F.array()),
            "base_failed": (n_words < rules.min_words) | is_repetitive,
            "depleted": (n_remaining < n_words)
            & (
                (n_remaining < rules.min_words)
                | (n_remaining < rules.min_share_left * n_words)
            ),
        }
        evaluated = joined.fillna(0, "n_boilerplate_words").withColumns(result_columns)
        return evaluated.withColumn("kept", ~F.col("base_failed") & ~F.col("depleted"))

    return join_on_doc_key(
        docs, build_and_materialize(docs.sparkSession, evaluate), key
    )


def filter_and_strip_boilerplate(evaluated_docs: DataFrame) -> DataFrame:
    """Return the documents that passed ``evaluate_quality``, with boilerplate lines removed."""
    return remove_lines(evaluated_docs.filter("kept"), "boilerplate_lines")
