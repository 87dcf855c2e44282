"""Test encoding, decoding and token counting against the tokenizers and sentencepiece libraries."""

import json
import os
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetledger.llm import bpe
from fleetledger.llm.queries import bpe_round_trip, token_lengths
from fleetledger.llm.token_counts import PieceVocabulary, count_tokens
from fleetledger.operators.summaries import create_small_df
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, with_extra_columns
from tests.support import assert_rows, read_rows

FRAGMENTS = [
    *[
        " ",
        "  ",
        " " * 37,
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        "\x85",
        "\x1c",
        "\u2003",
        "\u3000",
        "▁",
    ],
    *[
        "'s",
        "'ll",
        "'",
        "the",
        "ing",
        "a" * 7,
        "ab" * 50,
        "=" * 70,
        "...",
        "0",
        "2024",
        "é",
        "東京",
        "\U0001f600",
    ],
    *["<|endoftext|>", "<|endoftext", "<s>", "</s>", "<unk>", "<0x0A>", "�", "\x00"],
]
TEXTS = strategies.lists(
    strategies.lists(
        strategies.sampled_from(FRAGMENTS) | strategies.text(max_size=4), max_size=25
    ).map("".join),
    max_size=6,
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def byte_level():
    path = tokenizer_file("byte_bpe_50k.json")
    return bpe.ByteVocabulary(path), Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def pieces():
    path = tokenizer_file("piece_bpe_32k.model")
    return PieceVocabulary(path), SentencePieceProcessor(model_file=path)


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_encoding_matches_reference_and_round_trips(byte_level, texts):
    vocabulary, reference = byte_level
    encoded = vocabulary.encoder()(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert vocabulary.decode(encoded) == texts


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_token_counts_match_reference(pieces, texts):
    vocabulary, reference = pieces
    assert vocabulary.counter()(pa.array(texts, pa.string())).tolist() == [
        len(reference.encode(text)) for text in texts
    ]


def test_token_pair_is_compatible_iff_retokenizing_preserves_it(byte_level):
    vocabulary, reference = byte_level
    left, right = np.random.default_rng(0).integers(0, 3000, (2, 20_000))
    right[:3000] = left[:3000] = np.arange(3000)
    expected = [
        [
            token.id
            for token in reference.model.tokenize(
                "".join(map(reference.id_to_token, pair))
            )
        ]
        == list(pair)
        for pair in zip(left.tolist(), right.tolist())
    ]
    assert 0.1 < np.mean(expected) < 0.99
    assert vocabulary.compatible(left, right).tolist() == expected


def test_only_words_with_incorrect_proposals_fall_back_to_exact_merging(
    byte_level, monkeypatch
):
    vocabulary, reference = byte_level
    words = sorted(set(EDGE_CASE_ROWS[5][1].replace(".", "").split()))
    merged_words = []
    original_merge = vocabulary.merge_exactly
    monkeypatch.setattr(
        vocabulary,
        "merge_exactly",
        lambda batch: merged_words.extend(batch.to_pylist()) or original_merge(batch),
    )
    vocabulary.encode_words(pa.array(words))
    tokens, offsets = vocabulary.propose(pa.array(words))
    proposals = zip(words, np.split(tokens, offsets[1:-1]))
    assert merged_words == [
        word
        for word, proposal in proposals
        if proposal.tolist() != reference.encode(word).ids
    ]
    assert 0 < len(merged_words) < len(words)


def test_token_unreachable_by_merges_is_never_proposed(tmp_path):
    config = json.loads(
        Path(tokenizer_file("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    byte_vocab = {
        token: token_id
        for token, token_id in config["model"]["vocab"].items()
        if token_id < 256
    }
    merges = [["b", "c"], ["a", "b"], ["ab", "c"]]
    config["model"] |= {
        "vocab": byte_vocab | {"bc": 256, "ab": 257, "abc": 258},
        "merges": merges,
    }
    (tmp_path / "small.json").write_text(json.dumps(config | {"added_tokens": []}))
    encoded = bpe.ByteVocabulary(str(tmp_path / "small.json")).encoder()(
        pa.array(["abc"])
    )
    assert encoded.to_pylist() == [[byte_vocab["a"], 256]]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.ByteVocabulary(tokenizer_file("word_bpe_49k.json"))


def test_single_token_words_match_reference_and_skip_merging(pieces, monkeypatch):
    vocabulary, reference = pieces
    words = [
        token[1:]
        for token in vocabulary.whole_tokens.to_pylist()
        if token[0] == " " and token[1:]
    ]
    assert len(words) > 15_000 and {
        len(tokens) for tokens in reference.encode(words, num_threads=1)
    } == {1}
    merged_words = []
    original_count = vocabulary.count_by_merging
    monkeypatch.setattr(
        vocabulary,
        "count_by_merging",
        lambda batch: merged_words.extend(batch.to_pylist()) or original_count(batch),
    )
    vocabulary.counter()(pa.array(["the house of zibaplegra"]))
    assert merged_words == [" zibaplegra"]


def test_encodes_decodes_and_counts_edge_case_rows(spark, byte_level, pieces):
    docs_df = with_extra_columns(
        make_documents_df(spark, EDGE_CASE_ROWS),
        "found token_ids decoded_text n_tokens",
    )
    result_df = count_tokens(
        bpe.decode(bpe.encode(docs_df, byte_level[0]), byte_level[0]), pieces[0]
    )
    texts = [text or "" for _, text, _ in EDGE_CASE_ROWS]
    expected = [
        ("found", byte_level[1].encode(text).ids, text, len(pieces[1].encode(text)))
        for text in texts
    ]
    assert_rows(
        result_df,
        [row + extra_values for row, extra_values in zip(EDGE_CASE_ROWS, expected)],
    )


def test_decoding_malformed_token_ids_matches_reference(spark, byte_level):
    vocabulary, reference = byte_level
    invalid_utf8_ids = np.random.default_rng(0).integers(0, 256, 300).tolist() + [
        50_256
    ]
    token_ids_df = create_small_df(
        spark,
        [(invalid_utf8_ids,), ([64, None, -1, 99_999, 65],), (None,)],
        "token_ids array<int>",
    )
    expected = [
        (reference.decode(invalid_utf8_ids, skip_special_tokens=False),),
        ("ab",),
        ("",),
    ]
    assert_rows(bpe.decode(token_ids_df, vocabulary).select("decoded_text"), expected)


def test_empty_input_returns_no_rows(spark, byte_level, pieces):
    assert (
        count_tokens(
            bpe.decode(
                bpe.encode(make_documents_df(spark, []), byte_level[0]), byte_level[0]
            ),
            pieces[0],
        ).collect()
        == []
    )


def test_sample_digests_and_lengths_match_reference(
    spark, small_sample, byte_level, pieces
):
    expected_digests, expected_lengths = [], []
    for row in read_rows(small_sample, "documents"):
        text = row["text"]
        text_bytes = text.encode()
        ids = byte_level[1].encode(text).ids
        n_pieces = len(pieces[1].encode(text))
        serialized_ids = ",".join(map(str, ids)).encode()
        expected_digests.append(
            (
                row["doc_id"],
                len(ids),
                sha256(serialized_ids).hexdigest(),
                sha256(text_bytes).hexdigest(),
            )
        )
        expected_lengths.append(
            (row["doc_id"], len(text_bytes), n_pieces, n_pieces > 4096)
        )
    assert_rows(bpe_round_trip(spark, small_sample), expected_digests)
    assert_rows(token_lengths(spark, small_sample), expected_lengths)
