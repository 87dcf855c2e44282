"""Vectorised helpers for the work inside a task.

Ragged data is held flat, beside ``offsets``: run ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FACTORS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_FACTORS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_FACTORS[1]
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths) -> np.ndarray:
    """The offsets of runs with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each value, the number of its run."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """The ranges that begin at ``starts`` and have these lengths, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run, 0 for an empty one."""
    sums = np.zeros(len(offsets) - 1, values[:0].sum().dtype)
    filled = offsets[1:] > offsets[:-1]
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=sums.dtype)
    return sums


def find_run_offsets(ordered: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal values."""
    edges = np.ones(len(ordered) + 1, bool)
    edges[1:-1] = ordered[1:] != ordered[:-1]
    return np.flatnonzero(edges)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into slices that each end with the item by which their sizes reach ``limit``."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = min(len(sizes), int(np.searchsorted(offsets, offsets[start] + limit)))
        yield slice(start, stop)
        start = stop


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Runs as Arrow lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The values and offsets of Arrow lists."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten(), offsets - offsets[0]


def as_objects(strings: pa.Array) -> np.ndarray:
    """Arrow strings or binaries as Python's own."""
    return strings.to_numpy(zero_copy_only=False)


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of Arrow strings or binaries, without copying the bytes."""
    strings = strings.cast(pa.binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.string()
) -> pa.Array:
    """The inverse of ``string_bytes``."""
    return pa.Array.from_buffers(
        kind,
        len(offsets) - 1,
        [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)],
    )


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points and offsets of Arrow strings."""
    wide = strings_to_buffers(strings)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(wide, np.uint32), lengths_to_offsets(
        pc.utf8_length(strings).to_numpy()
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process."""
    return np.fromiter(
        map(xxh3_64_intdigest, as_objects(strings.cast(pa.binary()))),
        np.uint64,
        len(strings),
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of each text, parted by ASCII white space."""
    words, offsets = flatten_list_array(pc.ascii_split_whitespace(texts))
    filled = pc.binary_length(words).to_numpy() > 0
    return words.filter(filled), lengths_to_offsets(filled)[offsets]


def hash_windows(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash, first position and run of every ``width`` neighbouring values within a run."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    hashes = np.zeros(max(len(values) - width + 1, 0), np.uint64)
    for step in range(width):
        hashes *= GOLDEN_GAMMA
        hashes += values[step : step + len(hashes)]
    starts = concat_ranges(offsets[:-1], counts)
    return hashes[starts], starts, np.repeat(np.arange(len(counts)), counts)


def split_before_spaces(
    texts: pa.Array, not_after: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Cut texts into spans before each space, unless the byte before it is one of ``not_after``."""
    data, offsets = strings_to_buffers(texts)
    spaces = np.flatnonzero(data == ord(" "))
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[spaces] = np.isin(np.arange(256), list(not_after), invert=True)[
        data[spaces - 1]
    ]
    is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut)
    return buffers_to_strings(data, cuts), np.searchsorted(cuts, offsets)


class MemoizedStringFunction:
    """A function of strings that is computed once per distinct string, and remembers about ``capacity`` results."""

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        capacity: int = 400_000,
        max_bytes: int = 32 << 20,
    ):
        self._compute = compute
        self._capacity = capacity
        self._max_bytes = max_bytes
        self._strings = pa.array([], pa.string())
        self._results = compute(self._strings)

    def __call__(self, strings: pa.Array) -> pa.Array:
        encoded = strings.dictionary_encode()
        places = (
            pc.index_in(encoded.dictionary, self._strings)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        unknown = places < 0
        new = encoded.dictionary.filter(unknown)
        places[unknown] = len(self._strings) + np.arange(len(new))
        results = pa.concat_arrays([self._results, self._compute(new)])
        if (
            len(self._strings) < self._capacity
            and self._strings.nbytes + self._results.nbytes < self._max_bytes
        ):
            self._strings, self._results = (
                pa.concat_arrays([self._strings, new]),
                results,
            )
        return results.take(places[encoded.indices.to_numpy()])
