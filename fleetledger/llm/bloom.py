"""Detect candidate duplicate hashes in a corpus with a pair of Bloom filters.

The hash space is range-partitioned into segments, and each segment's filters are built in a separate task. Each
hash is added to ``seen_once``, and also to ``seen_twice`` if it was already present. ``seen_once`` grows with the
corpus but stays local to its task. Only ``seen_twice`` is collected to the driver, and it only needs capacity for
the duplicate hashes.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetledger.llm.arrays import as_objects, find_run_offsets, mix64
from fleetledger.llm.tasks import map_batches

# Bits per hash occurrence. A duplicate occurs at least twice, so it gets at least 8 bits in ``seen_twice``.
ONCE_BITS, TWICE_BITS = 16, 4
HASHES_PER_SEGMENT = 2_000_000
# Above this many hashes per bit, ``seen_twice`` would be too saturated to be worth building.
_MAX_HASHES_PER_BIT = 8
_PROBES = 4


class BloomFilter:
    """Blocked Bloom filter for 64-bit hashes, with each hash's bits in a single word. False positives are possible."""

    def __init__(self, words_per_segment: int, segments: int = 1):
        self.words = np.zeros((segments, words_per_segment), np.uint64)

    def _addresses(
        self, hashes: np.ndarray
    ) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
        """Return the (segment, word) index and bit mask for each hash."""
        (segments, num_words), masks = self.words.shape, np.zeros(
            len(hashes), np.uint64
        )
        for probe in range(_PROBES):
            masks |= np.uint64(1) << (hashes >> np.uint64(6 * probe) & np.uint64(63))
        return (
            _segment_index(hashes, segments),
            (mix64(hashes) % np.uint64(num_words)).astype(np.int64),
        ), masks

    def add(self, hashes: np.ndarray) -> None:
        """Add hashes to the filter."""
        np.bitwise_or.at(self.words, *self._addresses(hashes))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Check whether each hash might be in the filter."""
        indices, masks = self._addresses(hashes)
        return self.words[indices] & masks == masks

    @classmethod
    def of_everything(cls) -> "BloomFilter":
        """Create a saturated filter that matches every hash."""
        saturated = cls(1)
        saturated.words = ~saturated.words
        return saturated


def _segment_index(hashes: np.ndarray, segments: int) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.int64) * segments >> 32


def build_duplicate_filter(
    df: DataFrame,
    hash_batch: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    expected_hashes: int,
    max_bytes: int,
    hashes_per_segment: int = HASHES_PER_SEGMENT,
) -> BloomFilter:
    """Build the ``seen_twice`` filter for about ``expected_hashes`` hashes from ``df``, capped at ``max_bytes``.

    If the duplicates exceed its capacity, the false positive rate rises. If that rate would be close to 100%, the
    build is skipped and a saturated filter is returned. There are no false negatives, regardless of input order.
    """
    segments = max(1, math.ceil(expected_hashes / hashes_per_segment))
    once_words, twice_words = (
        math.ceil(expected_hashes * bits / 64 / segments)
        for bits in (ONCE_BITS, TWICE_BITS)
    )
    twice_words = min(twice_words, max_bytes // 8 // segments)
    if expected_hashes >= _MAX_HASHES_PER_BIT * 64 * twice_words * segments:
        return BloomFilter.of_everything()

    def partition_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in (part for batch in batches for part in hash_batch(batch)):
            # Two copies are enough to detect a duplicate; the cap keeps very common lines from skewing a segment.
            distinct, counts = np.unique(chunk, return_counts=True)
            hashes = np.repeat(distinct, counts.clip(max=2))
            segment = _segment_index(hashes, segments)
            offsets = find_run_offsets(segment)
            yield [
                segment[offsets[:-1]],
                [
                    hashes[start:stop].tobytes()
                    for start, stop in zip(offsets, offsets[1:])
                ],
            ]

    def build_segment(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        seen_once = BloomFilter(once_words)
        seen_twice = BloomFilter(twice_words)
        for batch in batches:
            batch_hashes = np.frombuffer(
                b"".join(as_objects(batch["hashes"])), np.uint64
            )
            hashes, counts = np.unique(batch_hashes, return_counts=True)
            seen_twice.add(hashes[(counts > 1) | seen_once.may_hold(hashes)])
            seen_once.add(hashes)
        yield pa.record_batch(
            {"segment": pa.repeat(key[0], 1), "words": [seen_twice.words.tobytes()]}
        )

    by_segment = map_batches(
        df, "segment long, hashes binary", partition_hashes
    ).groupBy("segment")
    duplicate_filter = BloomFilter(twice_words, segments)
    for segment, words in by_segment.applyInArrow(
        build_segment, "segment long, words binary"
    ).collect():
        duplicate_filter.words[segment] = np.frombuffer(words, np.uint64)
    return duplicate_filter
