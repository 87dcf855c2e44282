"""Exact byte-pair encoding (BPE) merges over batches of words."""

import heapq
from functools import cached_property

import numpy as np
import pandas as pd

from fleetledger.llm.arrays import (
    find_run_offsets,
    lengths_to_offsets,
    offsets_to_segment_ids,
)

NO_MERGE_RANK = np.iinfo(np.int32).max
# The vectorized path merges one pair per word per iteration, which is quadratic in word length. Longer words use a heap.
LONG_WORD_THRESHOLD = 64


class MergeRules:
    """BPE rules of (left symbol, right symbol, rank, merged symbol). The lowest rank merges first, leftmost on ties."""

    def __init__(self, rules: list[tuple[int, int, int, int]]):
        left, right, ranks, self._merged = np.array(rules, np.int64).reshape(-1, 4).T
        self._pairs = pd.Index(left << 32 | right)
        self._ranks = np.append(ranks, NO_MERGE_RANK)

    def _rules_for(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or ``NO_MERGE_RANK`` if no rule matches."""
        return self._ranks[self._rules_for(left, right)]

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word's symbols until no rule applies, and return the resulting symbols and offsets."""
        lengths = np.diff(offsets)
        word_ids = offsets_to_segment_ids(offsets)
        is_short = (lengths <= LONG_WORD_THRESHOLD)[word_ids]
        results = self._merge_in_lockstep(symbols[is_short], word_ids[is_short])
        for word_id in np.flatnonzero(lengths > LONG_WORD_THRESHOLD):
            merged = self._merge_by_heap(
                symbols[offsets[word_id] : offsets[word_id + 1]].tolist()
            )
            results.append(
                (np.array(merged, symbols.dtype), np.full(len(merged), word_id))
            )
        symbols, word_ids = map(np.concatenate, zip(*results))
        return symbols[np.argsort(word_ids, kind="stable")], lengths_to_offsets(
            np.bincount(word_ids, minlength=len(lengths))
        )

    def _merge_in_lockstep(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        results = [(symbols[:0], word_ids[:0])]
        rules = np.append(self._rules_for(symbols[:-1], symbols[1:]), -1)
        while len(symbols):
            offsets = find_run_offsets(word_ids)
            rules[offsets[1:] - 1] = -1
            best_merges = np.minimum.reduceat(
                self._ranks[rules] << 32 | np.arange(len(symbols)), offsets[:-1]
            )
            can_merge = best_merges >> 32 < NO_MERGE_RANK
            positions = best_merges[can_merge] & 0xFFFFFFFF
            active = np.repeat(can_merge, np.diff(offsets))
            results.append((symbols[~active], word_ids[~active]))
            symbols[positions] = self._merged[rules[positions]]
            active[positions + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[positions] = True
            symbols = symbols[active]
            word_ids = word_ids[active]
            rules = rules[active]
            changed = changed[active]
            stale = np.flatnonzero(changed[:-1] | changed[1:])
            rules[stale] = self._rules_for(symbols[stale], symbols[stale + 1])
        return results

    @cached_property
    def _by_pair(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(self._pairs.tolist(), zip(self._ranks.tolist(), self._merged.tolist()))
        )

    def _merge_by_heap(self, word: list[int | None]) -> list[int]:
        next_pos = list(range(1, len(word) + 1))
        prev_pos = list(range(-1, len(word)))
        heap: list[tuple[int, int, int, int, int]] = []

        def push_candidate(pos: int) -> None:
            if pos >= 0 and next_pos[pos] < len(word):
                left, right = word[pos], word[next_pos[pos]]
                if rule := self._by_pair.get(left << 32 | right):
                    heapq.heappush(heap, (rule[0], pos, left, right, rule[1]))

        for pos in range(len(word)):
            push_candidate(pos)
        while heap:
            _, pos, left, right, merged = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if word[pos] == left and right_pos < len(word) and word[right_pos] == right:
                word[pos], word[right_pos], next_pos[pos] = (
                    merged,
                    None,
                    next_pos[right_pos],
                )
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [symbol for symbol in word if symbol is not None]
