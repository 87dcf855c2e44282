import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetledger.llm.mixing import (
    measure,
    mix_sources,
    permute_index,
    compute_source_targets,
)
from fleetledger.llm.queries import source_mix, standard_mixture
from fleetledger.operators.summaries import create_small_df
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, with_extra_columns
from tests.support import (
    LARGE_DATA_CONF,
    assert_rows,
    physical_plan,
    read_rows,
    rows_of,
    settings,
)


def reference_mixing_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        remaining, uncapped_weight = sum(sizes.values()) - sum(capped.values()), sum(
            weights[x] for x in sizes if x not in capped
        )
        shares = {
            x: remaining * weights[x] / (uncapped_weight or 1)
            for x in sizes
            if x not in capped
        }
        if not (
            newly_capped := {
                x: 3.0 * sizes[x] for x in shares if shares[x] > 3 * sizes[x]
            }
        ):
            return capped | shares
        capped |= newly_capped


def make_weights_df(spark, weights: dict):
    return create_small_df(spark, list(weights.items()), "source string, weight long")


def test_permute_index_yields_each_index_once(spark):
    indexes = create_small_df(
        spark, [(n, i) for n in (1, 2, 7, 1000) for i in range(n)], "n long, i long"
    )
    result = indexes.select(
        "*",
        *[permute_index(F.col("i"), F.col("n"), F.lit(key)).alias(key) for key in "ab"],
    ).toPandas()
    assert all(sorted(group.a) == list(range(n)) for n, group in result.groupby("n"))
    assert (
        result[result.n == 1000][["i", "a", "b"]].corr().abs() < 0.1
    ).to_numpy().sum() == 6


def test_redistributes_excess_from_capped_sources(spark):
    sizes = {
        "huge": 9000,
        "mid": 700,
        "small": 300,
        "tiny": 5,
        "void": 0,
        "unwanted": 50,
        None: 1200,
    }
    weights = {
        "huge": 1,
        "mid": 1,
        "small": 5,
        "tiny": 2,
        "void": 5,
        "unwanted": 0,
        None: 1,
    }
    sizes_df = create_small_df(spark, list(sizes.items()), "source string, size long")
    weights_df = make_weights_df(
        spark,
        {source: weight for source, weight in weights.items() if weight}
        | {"absent": 9},
    )
    expected = [
        (source, sizes[source], target)
        for source, target in reference_mixing_targets(sizes, weights).items()
    ]
    assert_rows(compute_source_targets(sizes_df, weights_df), expected)


def test_sample_sources_meet_their_targets(spark, sample):
    sizes = Counter()
    for row in read_rows(sample, "documents"):
        sizes[row["source"]] += len(row["text"].encode().split())
    targets = reference_mixing_targets(
        sizes, {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted(sizes))}
    )
    mix = source_mix(spark, sample)
    assert "Python" not in physical_plan(mix)
    for source, docs in mix.toPandas().groupby("source"):
        assert list(docs.target) == pytest.approx([targets[source]] * len(docs))
        assert set(docs.source_size) == {docs["size"].sum()} == {sizes.pop(source)}
        assert (
            abs(docs.taken.sum() - targets[source]) <= 0.5
            and (docs.taken <= 3 * docs["size"]).all()
        )
    assert not sizes


def test_blocks_are_full_interleaved_and_deterministic(spark):
    rng = random.Random(0)
    rows = [
        (n, " \n".join(f"{n}.{k}" for k in range(rng.randint(1, 90))), "bbbbs"[n % 5])
        for n in range(200)
    ]
    docs = make_documents_df(spark, rows)
    weights = make_weights_df(spark, {"b": 1, "s": 1})
    mixture = mix_sources(measure(docs), weights, block_words=16, blocks_per_shard=100)
    blocks = sorted(rows_of(mixture.blocks(docs)))
    assert [(shard, slot) for shard, slot, *_ in blocks] == [
        (slot // 100, slot) for slot in range(len(blocks))
    ]
    assert sum(n_words != 16 for _, _, _, n_words, *_ in blocks) <= 4
    assert all(
        35 <= sum(block[2] == "s" for block in blocks[start : start + 100]) <= 65
        for start in range(0, 500, 100)
    )

    sampled = {
        source: " ".join(
            text for block in blocks if block[2] == source for text in block[-1]
        ).split()
        for source in "bs"
    }
    small_source = sorted(
        word for _, text, source in rows if source == "s" for word in text.split()
    )
    assert len(sampled["b"]) == len(set(sampled["b"])) == len(sampled["s"])
    assert (
        sorted(sampled["s"][: len(small_source)])
        == sorted(sampled["s"][len(small_source) : 2 * len(small_source)])
        == small_source
    )
    with settings(spark, LARGE_DATA_CONF):
        rerun = mix_sources(
            measure(docs.repartition(5)), weights, block_words=16, blocks_per_shard=100
        ).passages(docs)
        assert Counter(
            word for row in rerun.collect() for word in row.text.split()
        ) == Counter(sampled["b"] + sampled["s"])


def test_edge_case_rows(spark):
    docs = with_extra_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "size span plan words copy doc_key"
    )
    mixture = standard_mixture(docs)
    expected = [
        (901, 0),
        (902, 0),
        (903, 0),
        (None, 5),
        (904, 4),
        (906, 2),
        (907, 4),
        (908, 2),
    ]
    assert_rows(
        mixture.taken().where("taken = 3 * size").select("doc_id", "size"), expected
    )
    passages = mixture.passages(docs)
    assert passages.columns == docs.columns
    upsampled_rows = {row for row in EDGE_CASE_ROWS if row[2] != "b" and row[1]}
    assert_rows(
        passages.where("source IS DISTINCT FROM 'b'").select(
            "doc_id", "text", "source"
        ),
        list(upsampled_rows) * 3,
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_or_null_text(spark, rows):
    assert_rows(
        standard_mixture(make_documents_df(spark, rows)).taken(),
        [(1, 0, 0, 0.0, 0, "a")] * len(rows),
    )
