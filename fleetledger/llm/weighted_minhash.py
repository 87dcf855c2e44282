"""Improved consistent weighted sampling (Ioffe, 2010) for estimating weighted Jaccard similarity."""

from collections.abc import Sequence

import numpy as np

from fleetledger.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets, segment_sums

_ELEMENTS_PER_BATCH = 256
_UNIFORMS_PER_SAMPLE = 5


def _generate_uniforms(elements: np.ndarray, n_samples: int) -> np.ndarray:
    """Generate five deterministic uniform values in (0, 1) for each element and sample."""
    streams = GOLDEN_GAMMA * np.arange(
        1, 1 + _UNIFORMS_PER_SAMPLE * -(-n_samples // 4), dtype=np.uint64
    )
    bits = mix64(elements[:, None] + streams.reshape(_UNIFORMS_PER_SAMPLE, 1, -1)).view(
        np.uint16
    )
    return (bits[:, :, :n_samples].astype(np.float32) + np.float32(0.5)) * np.float32(
        2.0**-16
    )


def consistent_samples(
    elements: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Compute a weighted MinHash signature of ``n_samples`` hashes.

    Two signatures match at a given position with probability equal to the sets' weighted Jaccard similarity.
    """
    signature = np.zeros(n_samples, np.uint64)
    min_log_a = np.full(n_samples, np.inf, np.float32)
    sample_ids = np.arange(n_samples)
    log_weights = np.log(weights, dtype=np.float32)[:, None]
    for start in range(0, len(elements), _ELEMENTS_PER_BATCH):
        batch = slice(start, start + _ELEMENTS_PER_BATCH)
        uniform = _generate_uniforms(elements[batch], n_samples)
        # Notation from the paper: r, c ~ Gamma(2, 1), t is the quantized log weight, and the minimum a is selected.
        r = -np.log(uniform[0] * uniform[1])
        c = -np.log(uniform[2] * uniform[3])
        beta = uniform[4]
        t = np.floor(log_weights[batch] / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        argmin = log_a.argmin(axis=0)
        hashes = mix64(
            elements[batch][argmin]
            + t[argmin, sample_ids].astype(np.int64).view(np.uint64)
        )
        signature = np.where(log_a[argmin, sample_ids] < min_log_a, hashes, signature)
        min_log_a = np.minimum(min_log_a, log_a[argmin, sample_ids])
    return signature


def band_keys(signature: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of the signature to a 64-bit key."""
    return (
        mix64(signature + np.arange(len(signature), dtype=np.uint64))
        .reshape(n_bands, -1)
        .sum(axis=1)
        .view(np.int64)
    )


def weighted_intersections(
    elements: np.ndarray,
    weights: np.ndarray,
    other_elements: Sequence[np.ndarray],
    other_weights: Sequence[np.ndarray],
) -> np.ndarray:
    """For each other set, sum the minimum weights of shared elements. ``elements`` must be sorted and non-empty."""
    flattened = np.concatenate(other_elements)
    indices = np.searchsorted(elements[:-1], flattened)
    min_weights = np.where(
        elements[indices] == flattened,
        np.minimum(weights[indices], np.concatenate(other_weights)),
        0,
    )
    return segment_sums(
        min_weights.astype(np.float64),
        lengths_to_offsets(list(map(len, other_elements))),
    )
