"""The gap-weighted subsequence kernel (Lodhi et al.), evaluated against a set of Nyström landmarks.

Word similarity is based on shared three-character subsequences, including word boundaries. A subsequence may
skip characters, and each skip multiplies its weight by a decay factor, so "idxiot" remains similar to "idiot".
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from fleetledger.llm import arrays

MAX_SKIPS = 2
# Possible offsets of a subsequence's second and third characters relative to its first.
_SKIP_PATTERNS = tuple(combinations(range(1, 3 + MAX_SKIPS), 2))
_WORDS_PER_BATCH = 1024


def _subsequence_vectors(
    words: pa.Array, decay: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode words as L2-normalised sparse vectors, returned as (word indices, packed trigrams, weights)."""
    code_points, offsets = arrays.to_code_points(
        pc.binary_join_element_wise(" ", words, " ", "")
    )
    code_points = code_points.astype(np.int64)
    word_ids = arrays.offsets_to_segment_ids(offsets)
    entries = []
    for second, third in _SKIP_PATTERNS:
        starts = np.flatnonzero(word_ids[:-third] == word_ids[third:])
        trigrams = (
            code_points[starts] << 42
            | code_points[starts + second] << 21
            | code_points[starts + third]
        )
        entries.append(
            (word_ids[starts], trigrams, np.full(len(starts), decay ** (third - 2)))
        )
    word_ids, trigrams, weights = map(np.concatenate, zip(*entries))
    trigram_ids, unique_trigrams = pd.factorize(trigrams)
    pair_ids, unique_pairs = pd.factorize(word_ids * len(unique_trigrams) + trigram_ids)
    (word_ids, trigram_ids), weights = np.divmod(
        unique_pairs, max(1, len(unique_trigrams))
    ), np.bincount(pair_ids, weights)
    return (
        word_ids,
        unique_trigrams[trigram_ids],
        weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
    )


class Landmarks:
    """Reference words for kernel evaluation. The normalised kernel is raised to ``power`` to sharpen it."""

    def __init__(self, words: Sequence[str], decay: float = 0.7, power: int = 2):
        self.words = list(words)
        self.decay = decay
        self.power = power
        word_ids, trigrams, weights = _subsequence_vectors(
            pa.array(self.words, pa.string()), decay
        )
        order = np.argsort(trigrams, kind="stable")
        self._owners = word_ids[order]
        self._weights = weights[order]
        self._offsets = arrays.find_run_offsets(trigrams[order])
        self._spelled = pd.Index(trigrams[order][self._offsets[:-1]])

    def _kernel_blocks(self, words: pa.Array) -> Iterator[np.ndarray]:
        for start in range(0, max(1, len(words)), _WORDS_PER_BATCH):
            batch = words[start : start + _WORDS_PER_BATCH]
            word_ids, trigrams, weights = _subsequence_vectors(batch, self.decay)
            trigram_ids = self._spelled.get_indexer(trigrams)
            counts = np.append(np.diff(self._offsets), 0)[trigram_ids]
            matches = arrays.concat_ranges(self._offsets[trigram_ids], counts)
            flat_indices = (
                np.repeat(word_ids * len(self.words), counts) + self._owners[matches]
            )
            dot_products = np.bincount(
                flat_indices,
                np.repeat(weights, counts) * self._weights[matches],
                len(batch) * len(self.words),
            )
            yield dot_products.reshape(len(batch), len(self.words)) ** self.power

    def kernel(self, words: pa.Array) -> np.ndarray:
        """Return the kernel matrix between ``words`` and the landmarks."""
        return np.concatenate(list(self._kernel_blocks(words)))

    def project(self, words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Compute ``kernel(words) @ coefficients`` without holding the full kernel matrix in memory."""
        blocks = self._kernel_blocks(words)
        return np.concatenate(
            [
                block.astype(coefficients.dtype, copy=False) @ coefficients
                for block in blocks
            ]
        )

    def nystrom_map(self) -> np.ndarray:
        """Return the matrix that maps kernel values to features whose inner products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(pa.array(self.words, pa.string()))
        )
        above_tolerance = eigenvalues > 1e-6
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
