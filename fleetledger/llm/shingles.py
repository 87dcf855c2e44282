"""TF-IDF weights for word shingles, computed from exact document frequencies without shuffling any text.

Each chunk of documents looks up the document frequencies of its distinct shingles through
``counting.count_corpus_hashes``. The responses are combined with the chunk's postings, which map each shingle to
the documents that contain it.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.llm import arrays
from fleetledger.llm.counting import (
    MESSAGE_SCHEMA,
    Routes,
    count_corpus_hashes,
    pack,
    read_responses,
    unpack,
)
from fleetledger.llm.documents import text_or_empty
from fleetledger.llm.tasks import chunk_slices, map_batches

_WEIGHTED_SET_SCHEMA = "digest binary, weight double, shared_weight double, rarity double, shingles binary, weights binary"


def text_digest() -> Column:
    """Return the SHA-256 digest of the text, which identifies exact duplicates."""
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def inverse_document_frequency(
    doc_freqs: np.ndarray, num_docs: int, floor: float
) -> np.ndarray:
    """Return log(N / df), rescaled from 1 for a shingle in one document to ``floor`` for one in every document."""
    return 1 - (1 - floor) * np.log(doc_freqs) / math.log(max(num_docs, 2))


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each lowercased ``width``-word shingle. A shorter text is one shingle."""
    words, offsets = arrays.split_words(texts)
    encoded = words.dictionary_encode()
    lengths = np.diff(offsets)
    padded_offsets = arrays.lengths_to_offsets(
        np.where(lengths > 0, np.maximum(lengths, width), 0)
    )
    padded = np.zeros(padded_offsets[-1], np.uint64)
    word_hashes = arrays.hash_strings(pc.utf8_lower(encoded.dictionary))
    padded[arrays.concat_ranges(padded_offsets[:-1], lengths)] = word_hashes[
        encoded.indices.to_numpy()
    ]
    hashes, _, doc_indices = arrays.hash_windows(padded, padded_offsets, width)
    return hashes, doc_indices


def _count_chunk(
    digests: pa.Array, texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Return a chunk's sorted distinct shingles, their local document frequencies and the packed postings."""
    hashes, doc_indices = _hash_shingles(texts, width)
    order = np.argsort(hashes)
    run_offsets = arrays.find_run_offsets(hashes[order])
    postings, term_freqs = np.unique(
        arrays.offsets_to_segment_ids(run_offsets) << 32 | doc_indices[order],
        return_counts=True,
    )
    doc_counts = np.bincount(postings >> 32)
    packed = map(pack, (doc_counts, postings & 0xFFFFFFFF, term_freqs))
    return (
        hashes[order[run_offsets[:-1]]],
        doc_counts,
        [arrays.strings_to_buffers(digests)[0].tobytes(), *packed],
    )


def _compute_chunk_weights(
    messages: pa.Table, num_docs: int, idf_floor: float, min_shared_ratio: float
) -> pa.Table:
    doc_freqs, shared_hashes, postings = read_responses(messages)
    digests, (doc_counts, doc_indices, term_freqs) = np.frombuffer(
        postings[0], "V32"
    ), map(unpack, postings[1:])
    hashes = np.repeat(shared_hashes, doc_counts[doc_freqs > 1])
    weights = (
        np.repeat(
            inverse_document_frequency(doc_freqs, num_docs, idf_floor), doc_counts
        )
        * term_freqs
    ).astype(np.float32)
    total_weight = np.bincount(doc_indices, weights, len(digests))
    num_shingles = np.bincount(doc_indices, term_freqs, len(digests))

    is_shared = np.repeat(doc_freqs > 1, doc_counts)
    doc_indices = doc_indices[is_shared]
    weights = weights[is_shared]
    shared_weight = np.bincount(doc_indices, weights, len(digests)).astype(float)
    doc_order = np.argsort(doc_indices, kind="stable")
    offsets = arrays.lengths_to_offsets(
        np.bincount(doc_indices, minlength=len(digests))
    )

    def pack_by_document(values: np.ndarray) -> pa.Array:
        return arrays.buffers_to_strings(
            values[doc_order].view(np.uint8), offsets * values.itemsize, pa.binary()
        )

    unique_indices = np.unique(digests, return_index=True)[1]
    columns = {
        "digest": pa.array(digests.tolist(), pa.binary()),
        "weight": total_weight,
        "shared_weight": shared_weight,
        "rarity": total_weight / np.maximum(num_shingles, 1),
        "shingles": pack_by_document(hashes),
        "weights": pack_by_document(weights),
    }
    return pa.table(columns).take(
        unique_indices[
            ((shared_weight > 0) & (shared_weight >= min_shared_ratio * total_weight))[
                unique_indices
            ]
        ]
    )


def build_weighted_sets(
    docs: DataFrame,
    num_docs: int,
    routes: Routes,
    width: int,
    idf_floor: float,
    min_shared_ratio: float,
) -> DataFrame:
    """Return weighted shingles for texts that share at least ``min_shared_ratio`` of their weight with other documents.

    ``num_docs`` is the number of rows in ``docs``. Each output row contains the text's ``digest``, total
    ``weight``, ``shared_weight``, mean IDF (``rarity``), and shared ``shingles`` (sorted uint64) with their
    ``weights`` (float32). Exact duplicates are removed within a chunk, but not across chunks.
    """

    def build_count_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        chunks = (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in chunk_slices(batch["text"])
        )
        for chunk_id, chunk in enumerate(chunks, TaskContext.get().partitionId() << 32):
            shingles, doc_counts, postings = _count_chunk(
                chunk["digest"], chunk["text"], width
            )
            if len(shingles):
                yield routes.questions(chunk_id, shingles, doc_counts, postings)

    def compute_weights(messages: pa.Table) -> pa.Table:
        return _compute_chunk_weights(messages, num_docs, idf_floor, min_shared_ratio)

    # Sort within partitions so that a retried task produces the same chunks.
    texts = docs.select(
        text_digest().alias("digest"), text_or_empty().alias("text")
    ).sortWithinPartitions("digest")
    return count_corpus_hashes(
        map_batches(texts, MESSAGE_SCHEMA, build_count_requests), routes
    ).applyInArrow(compute_weights, _WEIGHTED_SET_SCHEMA)
