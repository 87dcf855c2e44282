"""Byte-level BPE encoding and decoding, using speculative tokenization with verification.

Greedy longest match produces candidate tokens for each word. A sequence equals the BPE output if and only if every
adjacent pair is compatible, meaning that BPE on the pair's bytes yields the same two tokens. All pairs are checked
in one vectorised step, and only words with an incompatible pair fall back to the slower exact merge algorithm.
"""

import json
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from fleetledger.llm import arrays
from fleetledger.llm.documents import text_or_empty
from fleetledger.llm.merges import LONG_WORD_THRESHOLD, NO_MERGE_RANK, MergeRules
from fleetledger.llm.tasks import with_computed_columns

# Pre-tokenization regex that byte-level tokenizers use to split text into words.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Final UTF-8 bytes of whitespace characters. A space starts a new word unless it follows whitespace.
_WHITESPACE_FINAL_BYTES = bytes(
    {chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()}
)


def _build_char_to_byte_map() -> dict[int, int]:
    """Map vocabulary placeholder characters (U+0100 onward) back to bytes. Visible bytes represent themselves."""
    escaped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return {256 + index: byte for index, byte in enumerate(escaped_bytes)}


def _validate_byte_level_config(config: dict, path: str) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += [
        model.get(name)
        for name in (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
    ]
    for token in config.get("added_tokens", []):
        unsupported += [
            token["single_word"],
            token["lstrip"],
            token["rstrip"],
            " " in token["content"],
        ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")


class ByteVocabulary:
    """Lookup tables for a byte-level BPE tokenizer, loaded from its JSON file. Their size depends only on that file."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_config(config, path)
        vocab = config["model"]["vocab"]
        char_to_byte = _build_char_to_byte_map()
        self.special_ids = {
            token["content"]: token["id"] for token in config.get("added_tokens", [])
        }
        id_to_bytes = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in vocab.items()
        }
        bytes_to_id = {token: token_id for token_id, token in id_to_bytes.items()}
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        )
        self._byte_ids = np.array(
            [bytes_to_id[bytes([byte])] for byte in range(256)], np.int32
        )

        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        rules = [
            (vocab[left], vocab[right], rank, vocab[left + right])
            for rank, (left, right) in enumerate(pairs)
        ]
        self._rules = MergeRules(rules)
        left, right, ranks, merged = np.array(rules, np.int64).reshape(-1, 4).T
        self._left, self._right, self._born = np.full((3, len(self._spellings)), -1)
        self._left[merged], self._right[merged], self._born[merged] = left, right, ranks
        if (
            len(set(merged)) < len(merged)
            or (np.maximum(self._born[left], self._born[right]) >= ranks).any()
        ):
            raise ValueError(
                f"in {path}, each token must come from one merge, of tokens that were made earlier"
            )
        self._build_trie(np.concatenate([self._byte_ids, merged]))

    def _build_trie(self, tokens: np.ndarray) -> None:
        """Build a trie of the tokens BPE can produce, meaning those whose bytes merge back into a single token."""
        token_bytes = self._spellings.take(tokens)
        reachable = (
            pc.list_value_length(self.merge_exactly(token_bytes)).to_numpy() == 1
        )
        children: dict[int, int] = {}
        terminal_nodes = []
        for byte_string in arrays.as_objects(token_bytes)[reachable]:
            node = 0
            for byte in byte_string:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(list(children))
        self._token_at = np.full(len(children) + 1, -1, np.int32)
        self._token_at[terminal_nodes] = tokens[reachable]

    def _longest_match(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest token that is a prefix of each ``[start, end)`` range, and its end offset."""
        tokens = np.empty(len(starts), np.int32)
        stops = np.empty_like(starts)
        active = np.arange(len(starts))
        nodes = np.zeros(len(starts), np.int64)
        positions = starts
        while len(active):
            nodes = self._edges.get_indexer(nodes << 8 | data[positions]) + 1
            positions = positions + 1
            is_token = self._token_at[nodes] >= 0
            tokens[active[is_token]], stops[active[is_token]] = (
                self._token_at[nodes[is_token]],
                positions[is_token],
            )
            unfinished = (nodes > 0) & (positions < ends[active])
            active = active[unfinished]
            nodes = nodes[unfinished]
            positions = positions[unfinished]
        return tokens, stops

    def propose(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return greedy longest-match tokens and offsets. Long words are skipped, as they rarely pass verification."""
        data, offsets = arrays.strings_to_buffers(words)
        active = np.flatnonzero(np.diff(offsets) <= LONG_WORD_THRESHOLD)
        positions = offsets[active]
        matches = [(np.empty(0, np.int32), active[:0])]
        while len(active):
            tokens, positions = self._longest_match(
                data, positions, offsets[active + 1]
            )
            matches.append((tokens, active))
            unfinished = positions < offsets[active + 1]
            active = active[unfinished]
            positions = positions[unfinished]
        tokens, word_ids = map(np.concatenate, zip(*matches))
        return tokens[np.argsort(word_ids, kind="stable")], arrays.lengths_to_offsets(
            np.bincount(word_ids, minlength=len(words))
        )

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether running BPE on each token pair's bytes yields the same two tokens.

        Merges adjacent to the token boundary are undone in reverse order. The tokens are incompatible if any
        intermediate pair spanning the boundary takes priority over the merge that consumed one of its sides.
        """
        is_valid = np.ones(len(left), bool)
        active = np.arange(len(left))
        rank_limit = np.full(len(left), NO_MERGE_RANK)
        while len(active):
            merges_across = self._rules.ranks(left, right) < rank_limit
            is_valid[active[merges_across]] = False
            left_rank = self._born[left]
            right_rank = self._born[right]
            unfinished = ~merges_across & (np.maximum(left_rank, right_rank) >= 0)
            undo_left = left_rank > right_rank
            # Equal ranks merge left to right, so the boundary pair only wins a tie against the merge on its right.
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)[unfinished]
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
            active = active[unfinished]
            left = left[unfinished]
            right = right[unfinished]
        return is_valid

    def merge_exactly(self, words: pa.Array) -> pa.ListArray:
        """Tokenize each word by applying the BPE merges in rank order."""
        data, offsets = arrays.strings_to_buffers(words)
        return arrays.to_list_array(*self._rules.merge(self._byte_ids[data], offsets))

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words greedily, falling back to exact merging if verification fails. Special tokens aren't split."""
        tokens, offsets = self.propose(words)
        word_ids = arrays.offsets_to_segment_ids(offsets)
        pair_starts = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        failed = np.diff(offsets) == 0
        failed[
            word_ids[
                pair_starts[
                    ~self.compatible(tokens[pair_starts], tokens[pair_starts + 1])
                ]
            ]
        ] = True
        specials = pa.array(
            [[token_id] for token_id in self.special_ids.values()], pa.list_(pa.int32())
        )
        encodings = [
            specials,
            arrays.to_list_array(tokens, offsets),
            self.merge_exactly(words.filter(failed)),
        ]
        regular_indices = len(specials) + np.where(
            failed, len(words) + np.cumsum(failed) - 1, np.arange(len(words))
        )
        special_indices = pc.index_in(
            words, pa.array(list(self.special_ids), pa.string())
        )
        return pa.concat_arrays(encodings).take(
            pc.coalesce(special_indices, regular_indices)
        )

    def encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """Return a function that encodes texts to token ids, caching results per distinct space-delimited span."""
        # Use the tokenizers library's regex engine so that the same characters are classified as letters.
        pre_tokenize = Split(Regex(WORD_PATTERN), "isolated").pre_tokenize_str
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        split_on_special_tokens = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split

        def encode_spans(spans: pa.Array) -> pa.ListArray:
            words, word_offsets = [], [0]
            for span in arrays.as_objects(spans):
                for part in split_on_special_tokens(span):
                    is_single_word = (
                        part in self.special_ids
                        or part.isascii()
                        and part.removeprefix(" ").isalpha()
                    )
                    words += (
                        [part]
                        if is_single_word
                        else [word for word, _ in pre_tokenize(part)]
                    )
                word_offsets.append(len(words))
            tokens, token_offsets = arrays.flatten_list_array(
                self.encode_words(pa.array(words, pa.string()))
            )
            return arrays.to_list_array(tokens, token_offsets[word_offsets])

        cached_encode_spans = arrays.MemoizedStringFunction(encode_spans)

        def encode_texts(texts: pa.Array) -> pa.ListArray:
            spans, span_offsets = arrays.split_before_spaces(
                texts, _WHITESPACE_FINAL_BYTES
            )
            tokens, token_offsets = arrays.flatten_list_array(
                cached_encode_spans(spans)
            )
            return arrays.to_list_array(tokens, token_offsets[span_offsets])

        return encode_texts

    def decode(self, token_ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text."""
        tokens, offsets = arrays.flatten_list_array(token_ids)
        tokens = tokens.fill_null(-1).to_numpy()
        empty_id = len(self._spellings) - 1
        data, byte_offsets = arrays.strings_to_buffers(
            self._spellings.take(
                np.where(tokens < 0, empty_id, tokens.clip(max=empty_id))
            )
        )
        texts = arrays.buffers_to_strings(data, byte_offsets[offsets], pa.binary())
        return [text.decode(errors="replace") for text in arrays.as_objects(texts)]


def encode(docs: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Add a ``token_ids`` column matching the tokenizers library's output, with no extra tokens, truncation or padding.

    Special token strings in the text are mapped to their ids. Null or empty text produces no tokens. Rows are
    encoded independently with no shuffle, so duplicates are preserved and empty input gives empty output. Texts and
    words of any length are fully encoded. An existing ``token_ids`` column is overwritten.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def make_encoder() -> Callable[[pa.Array], list]:
        encode_texts = broadcast_vocab.value.encoder()
        return lambda texts: [encode_texts(texts)]

    return with_computed_columns(
        docs, text_or_empty(), "token_ids array<int>", make_encoder
    )


def decode(encoded_df: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Add a ``decoded_text`` column by decoding ``token_ids``, including special tokens.

    Null and unknown ids are skipped, invalid UTF-8 becomes U+FFFD, and a null list decodes to an empty string.
    Rows are processed independently, as in ``encode``. An existing ``decoded_text`` column is overwritten.
    """
    broadcast_vocab = encoded_df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batch(token_ids: pa.Array) -> list:
        return [broadcast_vocab.value.decode(token_ids)]

    return with_computed_columns(
        encoded_df,
        F.coalesce("token_ids", F.array()),
        "decoded_text string",
        lambda: decode_batch,
    )
