"""Line-level deduplication across documents.

Bloom filters eliminate most unique lines map-side. Only the remaining candidates are shuffled, as SHA-256
digests, to get exact counts and find each line's first occurrence. The confirmed duplicates are broadcast if
they fit the size limit; the documents are shuffled for a join only if they do not.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fleetledger.llm.arrays import to_list_array, as_objects, lengths_to_offsets
from fleetledger.llm.bloom import build_duplicate_filter
from fleetledger.llm.documents import (
    document_key,
    materialize,
    text_or_empty,
    unique_column_name,
    join_on_doc_key,
    remove_lines,
)
from fleetledger.llm.tasks import with_computed_columns, chunk_slices
from fleetledger.operators.joins import lookup_join

MAX_BROADCAST_BYTES = 128 << 20
# Estimated size of a digest plus the key of the first document containing it, including their offsets.
_CONFIRMED_KEY_BYTES = 64


def _line_count() -> Column:
    text = F.coalesce("text", F.lit(""))
    return (
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"))) + 1
    ).cast("long")


def _extract_line_keys(
    texts: pa.Array, min_chars: int
) -> tuple[list[tuple[int, bytes, list[int]]], np.ndarray]:
    """Return each text's distinct line keys as (row index, key, line indices), along with the hash of each key."""
    line_keys = []
    for row_index, text in enumerate(as_objects(texts.cast(pa.binary()))):
        lines_by_key: dict[bytes, list[int]] = {}
        for line_index, line in enumerate(text.lower().split(b"\n")):
            lines_by_key.setdefault(line.strip(), []).append(line_index)
        line_keys += [
            (row_index, key, lines)
            for key, lines in lines_by_key.items()
            if len(key.decode()) >= min_chars
        ]
    return line_keys, np.fromiter(
        (xxh3_64_intdigest(key) for _, key, _ in line_keys), np.uint64, len(line_keys)
    )


def find_candidate_lines(
    docs: DataFrame, min_chars: int = 1, max_filter_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return the line keys that the Bloom filters flag as possible duplicates.

    Each row has a ``doc_key``, the line key's ``digest``, and the indices of the matching ``lines`` in that document.
    """

    def hash_lines(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (
            _extract_line_keys(batch[0][chunk], min_chars)[1]
            for chunk in chunk_slices(batch[0])
        )

    n_lines = docs.agg(F.sum(_line_count())).first()[0] or 0
    duplicate_filter = build_duplicate_filter(
        docs.select(text_or_empty().alias("text")),
        hash_lines,
        n_lines,
        max_filter_bytes,
    )
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(duplicate_filter)

    def find_candidates(texts: pa.Array) -> list:
        keys, hashes = _extract_line_keys(texts, min_chars)
        candidates: list[list] = [[] for _ in range(len(texts))]
        for row_index, key, lines in compress(
            keys, broadcast_filter.value.may_hold(hashes)
        ):
            candidates[row_index].append((sha256(key).digest(), lines))
        return [candidates]

    keyed_docs = docs.select(document_key().alias("doc_key"), "text")
    schema = "suspects array<struct<digest: binary, lines: array<int>>>"
    with_candidates = with_computed_columns(
        keyed_docs, text_or_empty(), schema, lambda: find_candidates
    ).drop("text")
    return (
        with_candidates.filter(F.size("suspects") > 0)
        .distinct()
        .select("doc_key", F.inline("suspects"))
    )


def _lines_to_drop(lines: Column, first_doc_key: Column, doc_key: Column) -> Column:
    return F.when(first_doc_key == doc_key, F.slice(lines, 2, F.size(lines))).otherwise(
        lines
    )


def _mark_by_broadcast(
    docs: DataFrame, duplicates: DataFrame, min_chars: int, output_col: str
) -> DataFrame:
    """Add the indices of the lines to drop as ``output_col``, using a broadcast lookup of the confirmed duplicates."""
    table = duplicates.toArrow().sort_by("digest")
    lookup = (
        np.array(table["digest"].to_pylist(), "S32"),
        table["keeper"].combine_chunks(),
    )
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(lookup)

    def find_duplicates(texts: pa.Array) -> list:
        (duplicate_digests, first_doc_keys), keys = (
            broadcast_lookup.value,
            _extract_line_keys(texts, min_chars)[0],
        )
        digests = np.array([sha256(key).digest() for _, key, _ in keys], "S32")
        positions = np.searchsorted(duplicate_digests, digests)
        hits = np.flatnonzero(
            np.searchsorted(duplicate_digests, digests, "right") > positions
        )
        lines = pa.array([keys[hit][2] for hit in hits], pa.list_(pa.int32()))
        matches = pa.StructArray.from_arrays(
            [lines, first_doc_keys.take(positions[hits])], ["lines", "keeper"]
        )
        return [
            to_list_array(
                matches,
                lengths_to_offsets(
                    np.bincount([keys[hit][0] for hit in hits], minlength=len(texts))
                ),
            )
        ]

    schema = f"{output_col} array<struct<lines: array<int>, keeper: {duplicates.schema['keeper'].dataType.simpleString()}>>"
    key_col = unique_column_name(docs, "doc_key")
    with_matches = with_computed_columns(
        docs.withColumn(key_col, document_key()),
        text_or_empty(),
        schema,
        lambda: find_duplicates,
    )
    lines = F.transform(
        output_col,
        lambda match: _lines_to_drop(match["lines"], match["keeper"], F.col(key_col)),
    )
    return with_matches.withColumn(output_col, F.flatten(lines)).drop(key_col)


def _mark_by_join(
    docs: DataFrame, duplicates: DataFrame, candidates: DataFrame, output_col: str
) -> DataFrame:
    """Add the indices of the lines to drop as ``output_col``, using joins instead of a broadcast. Hot keys are salted."""
    lines = _lines_to_drop(F.col("lines"), F.col("keeper"), F.col("doc_key"))
    matches_by_doc = lookup_join(candidates, duplicates, ["digest"]).groupBy("doc_key")
    return join_on_doc_key(
        docs,
        matches_by_doc.agg(F.flatten(F.collect_list(lines)).alias(output_col)),
        document_key(),
    )


def dedup_lines(
    docs: DataFrame,
    min_documents: int = 2,
    keep_first: bool = True,
    min_chars: int = 1,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove lines found in at least ``min_documents`` documents from ``text``, and add ``n_lines`` and ``n_dropped``.

    Lines are split on "\\n" and compared by a normalized key: the line with ASCII whitespace trimmed and A-Z
    lowercased. Lines whose key is shorter than ``min_chars`` characters are always kept. ``keep_first`` also keeps
    a key's first occurrence in the document with the smallest id (nulls first).

    Every row is returned, even if its text becomes empty. A null text counts as one empty line and stays null.
    Rows with the same id and text count as one document and get the same result. Long texts are never truncated,
    empty input gives empty output, and existing ``n_lines`` and ``n_dropped`` columns are overwritten.
    ``max_broadcast_bytes`` limits the size of the Bloom filter and the duplicate lookup; it never affects the result.
    """
    if min_documents < 2:
        raise ValueError("min_documents must be at least 2")
    dropped_col = unique_column_name(docs, "dropped")
    candidates = materialize(find_candidate_lines(docs, min_chars, max_broadcast_bytes))
    first_doc_key = F.when(F.lit(keep_first), F.min("doc_key")).alias("keeper")
    doc_counts = candidates.groupBy("digest").agg(
        F.count("*").alias("documents"), first_doc_key
    )
    duplicates = materialize(
        doc_counts.filter(F.col("documents") >= min_documents).drop("documents")
    )
    if duplicates.count() * _CONFIRMED_KEY_BYTES < max_broadcast_bytes:
        marked_docs = _mark_by_broadcast(docs, duplicates, min_chars, dropped_col)
    else:
        marked_docs = _mark_by_join(docs, duplicates, candidates, dropped_col)
    line_counts = {
        "n_lines": _line_count(),
        "n_dropped": F.coalesce(F.array_size(dropped_col), F.lit(0)).cast("long"),
    }
    return remove_lines(marked_docs.withColumns(line_counts), dropped_col).drop(
        dropped_col
    )
