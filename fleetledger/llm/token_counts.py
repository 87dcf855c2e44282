"""Count SentencePiece BPE tokens, with a fast path for whole tokens.

Before the corpus is read, each vocabulary string is encoded on its own to find those that produce a single token.
A pre-token that matches one of them counts as 1 immediately; only the rest go through BPE merging.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from fleetledger.llm import arrays
from fleetledger.llm.documents import text_or_empty
from fleetledger.llm.merges import MergeRules
from fleetledger.llm.tasks import with_computed_columns

# The character SentencePiece uses to represent a space.
SPACE_MARK = "▁"
# A symbol id is a code point, or this offset plus the piece index for multi-character pieces.
_FIRST_PIECE_SYMBOL = 0x110000
# Detects normalising models by exercising whitespace, case and Unicode compatibility forms.
_PROBE_TEXT = " Two  spaces\tﬁ Ａ\xa0é\n<s> unbelievably 2024 \U0001f9ea "


class PieceVocabulary:
    """Lookup tables for a SentencePiece BPE model with byte fallback. Their size depends only on the model file."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=str(path))
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        piece_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in reserved_checks)
        ]
        scores = {
            model.id_to_piece(piece_id).replace(SPACE_MARK, " "): model.get_score(
                piece_id
            )
            for piece_id in piece_ids
        }
        symbols = {
            piece: _FIRST_PIECE_SYMBOL + index for index, piece in enumerate(scores)
        }
        symbols |= {
            character: ord(character) for piece in scores for character in piece
        }
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        self._rules = MergeRules(
            [
                (
                    symbols[piece[:split]],
                    symbols[piece[split:]],
                    rank_by_score[score],
                    symbols[piece],
                )
                for piece, score in scores.items()
                for split in range(1, len(piece))
                if piece[:split] in symbols and piece[split:] in symbols
            ]
        )
        # Out-of-vocabulary characters fall back to one token per UTF-8 byte.
        all_symbols = np.arange(_FIRST_PIECE_SYMBOL + len(scores))
        self._tokens_of = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], all_symbols, "right"
        ).astype(np.int8)
        self._tokens_of[[symbols[piece] for piece in scores]] = 1
        pieces = pa.array(list(scores), pa.string())
        self.whole_tokens = pieces.filter(self.count_by_merging(pieces) == 1)

        spans_words = any(" " in piece.lstrip(" ") for piece in scores)
        round_trips = model.decode(model.encode(_PROBE_TEXT)) == _PROBE_TEXT
        if (
            spans_words
            or not round_trips
            or self.counter()(pa.array([_PROBE_TEXT]))[0]
            != len(model.encode(_PROBE_TEXT))
        ):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback that leaves texts as they are"
            )

    def count_by_merging(self, pre_tokens: pa.Array) -> np.ndarray:
        """Count the tokens in each pre-token by applying BPE merges, bypassing the fast path."""
        code_points, offsets = arrays.to_code_points(pre_tokens)
        symbols, offsets = self._rules.merge(code_points.astype(np.int32), offsets)
        return arrays.segment_sums(self._tokens_of[symbols], offsets)

    def _count_pre_tokens(self, pre_tokens: pa.Array) -> pa.Array:
        counts = np.ones(len(pre_tokens), np.int64)
        needs_merge = ~arrays.as_objects(pc.is_in(pre_tokens, self.whole_tokens))
        counts[needs_merge] = self.count_by_merging(pre_tokens.filter(needs_merge))
        return pa.array(counts)

    def counter(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that counts the tokens in each text.

        A pre-token is a run of spaces plus the characters up to the next space. No piece spans two pre-tokens.
        """
        cached_count = arrays.MemoizedStringFunction(self._count_pre_tokens)

        def count(texts: pa.Array) -> np.ndarray:
            prefixed_texts = pc.binary_replace_slice(
                pc.replace_substring(texts, SPACE_MARK, " "), 0, 0, " "
            )
            pre_tokens, offsets = arrays.split_before_spaces(
                prefixed_texts, not_after=b" "
            )
            counts = arrays.segment_sums(cached_count(pre_tokens).to_numpy(), offsets)
            return np.where(pc.binary_length(texts).to_numpy() > 0, counts, 0)

        return count


def count_tokens(docs: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Add or replace ``n_tokens``, the SentencePiece token count excluding BOS and EOS tokens.

    Special-token strings such as <s> are treated as ordinary text. Null or empty text has 0 tokens. Rows are
    processed independently without a shuffle, so duplicates are preserved and empty input produces empty output.
    Long texts and words are never truncated.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def make_counter() -> Callable[[pa.Array], list]:
        count = broadcast_vocabulary.value.counter()
        return lambda texts: [count(texts)]

    return with_computed_columns(docs, text_or_empty(), "n_tokens long", make_counter)
