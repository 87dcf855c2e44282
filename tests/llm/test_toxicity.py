"""Test toxicity scoring. The insults used here are synthetic test data."""

import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetledger.llm.queries import TOXIC_SCORE, toxicity_scores
from fleetledger.llm.string_kernel import Landmarks
from fleetledger.llm.toxicity import (
    TrainingConfig,
    fit_toxicity,
    score_toxicity,
    split_sentences,
)
from fleetledger.operators.summaries import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_rows, read_rows, rows_of

INSULTS = ["blockhead", "dimwit", "nincompoop"]


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 6)} {INSULTS[n % 3] if n % 4 == 0 else 'block'} {generate_text(-n, 3)}",
        )
        for n in range(600)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(600)] + [
        (None, 1),
        (901, 1),
        (902, None),
        (905, 0),
        (907, 0),
        (0, 0),
    ]
    return fit_toxicity(
        with_extra_columns(make_documents_df(spark, rows + EDGE_CASE_ROWS), "toxic"),
        make_labels_df(spark, labels),
        TrainingConfig(passes=2),
    )


def scores(spark, model, texts: list[str]) -> list[float]:
    return [
        row.score
        for row in score_toxicity(make_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    ]


def test_kernel_matches_brute_force_subsequence_kernel():
    def get_weighted_subsequences(word: str) -> list[tuple[str, float]]:
        word, positions = f" {word} ", range(len(word) + 2)
        triples = [
            (i, j, k)
            for i in positions
            for j in positions
            for k in positions
            if i < j < k <= i + 4
        ]
        return [
            (word[i] + word[j] + word[k], 0.5 ** (k - i - 2)) for i, j, k in triples
        ]

    def reference_kernel(left: str, right: str) -> float:
        return sum(
            v * w
            for a, v in get_weighted_subsequences(left)
            for b, w in get_weighted_subsequences(right)
            if a == b
        )

    words = ["".join(random.Random(n).choices("abé", k=1 + n % 9)) for n in range(25)]
    landmarks = Landmarks(words[:10], decay=0.5, power=2)
    kernel_matrix = landmarks.kernel(pa.array(words))
    expected = [
        reference_kernel(a, b) ** 2 / reference_kernel(a, a) / reference_kernel(b, b)
        for a in words
        for b in words[:10]
    ]
    assert kernel_matrix.ravel() == pytest.approx(expected)
    features = kernel_matrix[:10] @ landmarks.nystrom_map()
    assert features @ features.T == pytest.approx(kernel_matrix[:10])


def test_split_sentences_preserves_non_whitespace_characters():
    texts = ["One. Two!\nx y z w a-b", "", "é" * 100 + " word" * 70, " \n"]
    sentences = split_sentences(pa.array(texts))
    words = sentences.words.to_pylist()
    boundaries = sentences.word_offsets[sentences.text_offsets]
    assert words[:4] == ["One.", "Two!", "xyzw", "a-b"] and list(
        sentences.text_offsets
    ) == [0, 3, 3, 6, 6]
    assert [
        "".join(words[start:stop]) for start, stop in zip(boundaries, boundaries[1:])
    ] == ["".join(x.split()) for x in texts]


def test_detects_obfuscated_insults(spark, model):
    obfuscated_insults = [
        "Dimwit!",
        "d.i.m.w.i.t",
        "d i m w i t",
        "blockxhead",
        "nincommpoop",
        "bloockhead",
        "nincmpoop",
    ]
    assert (
        min(
            scores(
                spark,
                model,
                [
                    f"{generate_text(1, 5)} {word} {generate_text(2, 5)}"
                    for word in obfuscated_insults
                ],
            )
        )
        >= TOXIC_SCORE
    )
    assert (
        max(
            scores(
                spark, model, [generate_text(7000, 400), "a dim block ahead", "compost"]
            )
        )
        < TOXIC_SCORE
    )


def test_detects_insult_at_end_of_long_text(spark, model):
    text = generate_text(3, 50_000).replace(".", "")
    clean_score, toxic_score = scores(spark, model, [text, f"{text} dimwit"])
    assert clean_score < TOXIC_SCORE <= toxic_score


def test_edge_case_rows_score_as_non_toxic(spark, model):
    scored_df = score_toxicity(
        with_extra_columns(make_documents_df(spark, EDGE_CASE_ROWS), "found score"),
        model,
    )
    assert_rows(
        scored_df.where("score BETWEEN 0 AND 0.3").drop("score"),
        [(*row, "found") for row in EDGE_CASE_ROWS],
    )
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(905, 1)]])
def test_scores_are_neutral_when_training_labels_lack_a_class(spark, labels):
    neutral_model = fit_toxicity(
        make_documents_df(spark, EDGE_CASE_ROWS), make_labels_df(spark, labels)
    )
    assert scores(spark, neutral_model, ["", "dimwit"]) == [0.5, 0.5]


def test_classifies_held_out_sample_documents_accurately(spark, large_sample):
    labels = pq.read_table(f"{large_sample}/labels.parquet").to_pandas()
    held_out = (
        toxicity_scores(spark, large_sample).where("held_out").toPandas().merge(labels)
    )
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.9
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.02


def test_held_out_labels_do_not_leak_into_scores(spark, small_sample, tmp_path):
    labels = read_rows(small_sample, "labels")
    held_out_ids = {
        row["doc_id"]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    }
    flipped_labels = [
        row | {"toxic": 1 - row["toxic"]} if row["doc_id"] in held_out_ids else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{small_sample}/documents.parquet"),
        tmp_path / "documents.parquet",
    )
    expected = rows_of(toxicity_scores(spark, small_sample))
    assert held_out_ids <= {
        doc_id for doc_id, is_held_out, *_ in expected if is_held_out
    }
    assert_rows(toxicity_scores(spark, str(tmp_path)), expected)
