import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from fleetledger.llm.components import connected_components
from fleetledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    assign_near_duplicate_classes,
)
from fleetledger.llm.queries import near_duplicates
from fleetledger.llm.weighted_minhash import consistent_samples, weighted_intersections
from fleetledger.operators.summaries import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    replace_words,
    make_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.llm.faults import failing_first_attempts, losing_shuffles
from tests.support import LARGE_DATA_CONF, read_rows, rows_of, settings


def find_connected_components(nodes, edges) -> dict[int, int]:
    roots = {node: node for node in nodes}
    for src, dst in edges:
        min_root, max_root = sorted((roots[src], roots[dst]))
        roots = {
            node: min_root if root == max_root else root for node, root in roots.items()
        }
    return roots


def brute_force_duplicate_clusters(rows: list[tuple]) -> dict[int, int]:
    counts = {}
    for doc_id, text in rows:
        words = text.lower().split()
        counts[doc_id] = Counter(
            tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
        )
    doc_frequency = Counter(
        shingle for shingles in counts.values() for shingle in shingles
    )
    idf = {
        shingle: 0.5 + 0.5 * math.log(len(rows) / n, len(rows))
        for shingle, n in doc_frequency.items()
    }
    weights = {
        doc_id: sum(n * idf[shingle] for shingle, n in shingles.items())
        for doc_id, shingles in counts.items()
    }

    def weighted_jaccard(left: int, right: int) -> float:
        intersection = sum(
            min(counts[left][x], counts[right][x]) * idf[x]
            for x in counts[left].keys() & counts[right].keys()
        )
        return intersection / (weights[left] + weights[right] - intersection)

    return find_connected_components(
        counts,
        [pair for pair in combinations(counts, 2) if weighted_jaccard(*pair) >= 0.8],
    )


@pytest.mark.parametrize("spread", [0.2, 1.5])
def test_minhash_collision_rate_approximates_weighted_jaccard(spread):
    rng = np.random.default_rng(1)
    elements = np.sort(rng.integers(0, 2**64, 700, np.uint64))
    left, right = rng.lognormal(0, spread, (2, 700)).astype(np.float32)
    intersection = np.minimum(left, right)[50:650].sum()
    assert weighted_intersections(
        elements[:650], left[:650], [elements[50:]], [right[50:]]
    ) == pytest.approx([intersection], rel=1e-5)
    matches = consistent_samples(
        elements[:650], left[:650], 4000
    ) == consistent_samples(elements[50:], right[50:], 4000)
    assert matches.mean() == pytest.approx(
        intersection / (left[:650].sum() + right[50:].sum() - intersection), abs=0.025
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *[(500, leaf) for leaf in range(100, 160)],
        (700, 701),
        (701, 700),
    ]
    result = connected_components(
        create_small_df(spark, [*edges, (800, 800), (None, 3)], "one long, other long")
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(rows_of(result)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_sample_classes_match_brute_force(spark, small_sample):
    expected = brute_force_duplicate_clusters(
        [(row["doc_id"], row["text"]) for row in read_rows(small_sample, "documents")]
    )
    assert len(set(expected.values())) < len(expected)
    assert sorted(rows_of(near_duplicates(spark, small_sample))) == sorted(
        expected.items()
    )


def test_sparse_clusters_and_chains_stay_connected_across_tiles(spark):
    texts = [
        replace_words(generate_text(1, 200), seed, 1 + seed % 6) for seed in range(60)
    ] + [generate_text(2, 200)]
    for step in range(25):
        texts.append(replace_words(texts[-1], 100 + step, 3))
    texts += [generate_text(3, 100)] * 50 + [
        f"{generate_text(4, 60)} {generate_text(seed, 60)}" for seed in range(10, 30)
    ]
    rows = list(zip(random.Random(3).sample(range(1000), len(texts)), texts))
    expected = brute_force_duplicate_clusters(rows)
    assert len({expected[doc_id] for doc_id, _ in rows[:60]}) > 5
    assert len({expected[doc_id] for doc_id, _ in rows[60:86]}) == 1
    with settings(spark, LARGE_DATA_CONF):
        result = assign_near_duplicate_classes(
            make_documents_df(spark, rows), SimilarityConfig(block_bytes=60_000)
        )
        assert sorted(rows_of(result.select("doc_id", "class_id"))) == sorted(
            expected.items()
        )


def test_classes_are_correct_after_task_failures_and_shuffle_loss(spark):
    rows = [(n, replace_words(generate_text(n % 10, 150), n, n % 4)) for n in range(60)]
    with failing_first_attempts(), losing_shuffles(spark):
        result = rows_of(
            assign_near_duplicate_classes(make_documents_df(spark, rows)).select(
                "doc_id", "class_id"
            )
        )
    assert sorted(result) == sorted(brute_force_duplicate_clusters(rows).items())


def test_assigns_classes_to_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (950, replace_words(EDGE_CASE_ROWS[5][1], 1, 100)),
        (951, "The SAME\nrow  twice"),
    ]
    result = assign_near_duplicate_classes(
        with_extra_columns(
            make_documents_df(spark, rows), "class_id doc_key digest node salt"
        )
    )
    assert Counter(rows_of(result.select("doc_id", "class_id", "doc_key"))) == Counter(
        (doc_id, {902: 901, 950: 905, 951: 907}.get(doc_id, doc_id), "doc_key")
        for doc_id, *_ in rows
    )


def test_keeps_one_row_per_class(spark):
    text = generate_text(5, 300)
    rows = [
        (3, text),
        (2, replace_words(text, 1, 2)),
        (2, replace_words(text, 1, 2)),
        (7, generate_text(6, 50)),
        (None, "no id"),
        (None, text),
    ]
    deduplicated = drop_near_duplicates(
        with_extra_columns(make_documents_df(spark, rows), "doc_key copy")
    )
    assert Counter(rows_of(deduplicated)) == Counter(
        (*rows[index], "a", "doc_key", "copy") for index in (1, 3, 4)
    )


def test_empty_input(spark):
    result = assign_near_duplicate_classes(make_documents_df(spark, []))
    assert (
        result.columns == ["doc_id", "text", "source", "class_id"] and result.isEmpty()
    )
