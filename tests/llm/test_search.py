import math
from operator import mul

import numpy as np
from pyspark.sql import functions as F

from fleetledger.llm import queries_sql
from fleetledger.llm.queries import nearest_vectors
from fleetledger.llm.search import quantize, top_k_search
from fleetledger.operators.summaries import create_small_df
from tests.llm.corpora import assert_query_matches_sql, with_extra_columns
from tests.support import assert_rows, physical_plan


def make_vectors_df(spark, rows):
    return create_small_df(spark, rows, "vec_id long, vector array<long>")


def test_sample_matches_sql(spark, sample):
    assert_query_matches_sql(
        nearest_vectors(spark, sample), sample, queries_sql.NEAREST_VECTORS
    )


def test_tiled_search_with_ties_matches_full_sort(spark):
    rows = list(
        enumerate(np.random.default_rng(0).integers(-1, 2, (200, 3)).tolist(), -50)
    )
    expected = []
    for query_id, query in rows[::9]:
        ranked = sorted(
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:7], 1)
        ]
    tiling = dict(block_rows=10, shard_rows=20, fan_in=3)
    result = top_k_search(
        make_vectors_df(spark, rows[::9]),
        make_vectors_df(spark, rows),
        7,
        exclude_self=True,
        **tiling,
    )
    assert_rows(result, expected)
    assert "Join" not in physical_plan(result)


def test_high_dimensional_vectors_use_more_tiles(spark):
    corpus = make_vectors_df(spark, [(n, [n] * 1_000) for n in range(12)])
    result = top_k_search(corpus.filter("vec_id = 1"), corpus, k=2, matrix_bytes=24_000)
    assert_rows(result, [(1, 1, 11, 11_000), (1, 2, 10, 10_000)])
    assert "collect_list" in physical_plan(
        result
    ) and "collect_list" not in physical_plan(top_k_search(corpus, corpus))


def test_edge_case_vectors(spark):
    large_value = 2**31 + 1
    corpus = [
        (1, [large_value, 1]),
        (2, [1]),
        (2, [5]),
        (2, [1]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [9]),
        (6, [2**62]),
    ]
    queries = make_vectors_df(
        spark, [(1, [large_value, 1]), (1, [large_value, 1]), (8, None)]
    )
    result = top_k_search(
        queries,
        with_extra_columns(
            make_vectors_df(spark, corpus), "block shard score query_id"
        ),
    )
    assert_rows(
        result,
        [
            (1, 1, 6, 2**63 - 2),
            (1, 2, 1, large_value * large_value + 1),
            (1, 3, 2, large_value),
            (1, 4, 3, 0),
        ],
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(spark):
    rows = [
        ([0.5, -0.0001],),
        ([math.nan],),
        ([1.0, -math.inf],),
        ([None],),
        (None,),
        ([],),
    ]
    result = create_small_df(spark, rows, "x array<float>").select(quantize(F.col("x")))
    assert [row[0] for row in result.collect()] == [
        [512, -1],
        None,
        None,
        None,
        None,
        [],
    ]


def test_returns_no_rows_without_queries_or_candidates(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1])])
    for queries, corpus in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert top_k_search(queries, corpus, exclude_self=True).collect() == []
