import random
from collections import defaultdict

import pytest

from fleetledger.llm import queries_sql
from fleetledger.llm.line_dedup import (
    MAX_BROADCAST_BYTES,
    dedup_lines,
    find_candidate_lines,
)
from fleetledger.llm.queries import repeated_lines
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_query_matches_sql,
    make_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.llm.faults import failing_first_attempts, losing_shuffles
from tests.support import LARGE_DATA_CONF, assert_rows, physical_plan, settings

WITH_AND_WITHOUT_BROADCASTS = pytest.mark.parametrize("limit", [MAX_BROADCAST_BYTES, 0])


def reference_line_dedup(
    rows: list[tuple], min_documents: int, keep_first: bool
) -> list[tuple]:
    positions_by_key = defaultdict(list)
    for doc_id, text in sorted(rows):
        for line_index, line in enumerate(text.split("\n")):
            positions_by_key[line.encode().strip().lower()].append((doc_id, line_index))
    duplicates = [
        positions
        for key, positions in positions_by_key.items()
        if key and len({doc_id for doc_id, _ in positions}) >= min_documents
    ]
    dropped = {
        position for positions in duplicates for position in positions[keep_first:]
    }
    result = []
    for doc_id, text in rows:
        lines = text.split("\n")
        retained_lines = [
            line
            for line_index, line in enumerate(lines)
            if (doc_id, line_index) not in dropped
        ]
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                "a",
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


def test_sample_matches_sql(spark, sample):
    assert_query_matches_sql(
        repeated_lines(spark, sample), sample, queries_sql.REPEATED_LINES
    )


@WITH_AND_WITHOUT_BROADCASTS
@pytest.mark.parametrize("min_documents, keep_first", [(2, True), (5, False)])
def test_matches_reference_implementation(spark, min_documents, keep_first, limit):
    rng = random.Random(1)
    line_pool = ["Home", " home\r", "HOME\t", "ÉTÉ", "été", "", "  "] * 9 + [
        generate_text(seed, 6) for seed in range(150)
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randint(1, 9))))
        for doc_id in rng.sample(range(999), 90)
    ]
    with settings(spark, LARGE_DATA_CONF):
        result = dedup_lines(
            make_documents_df(spark, rows),
            min_documents,
            keep_first,
            max_broadcast_bytes=limit,
        )
        assert_rows(result, reference_line_dedup(rows, min_documents, keep_first))


def test_prefilters_unique_lines_and_avoids_shuffling_text(spark):
    docs = make_documents_df(
        spark,
        [
            (n, "\n".join([*(f"line {n} {k}" for k in range(50)), f"pair {n % 100}"]))
            for n in range(200)
        ],
    )
    assert 200 <= find_candidate_lines(docs).count() < 220
    assert find_candidate_lines(docs, max_filter_bytes=0).count() == 200 * 51
    assert "Exchange" not in physical_plan(dedup_lines(docs))


def test_task_failures_and_shuffle_loss_do_not_double_count_lines(spark):
    rows = [(n, f"own {n}\npair {n // 2}\ntriple {n % 20}") for n in range(60)]
    with failing_first_attempts(), losing_shuffles(spark):
        assert_rows(
            dedup_lines(make_documents_df(spark, rows), min_documents=3),
            reference_line_dedup(rows, 3, keep_first=True),
        )


def test_keeps_lines_shorter_than_min_chars(spark):
    result = dedup_lines(
        make_documents_df(spark, [(1, "éé\nlonger"), (2, "éé\nlonger")]), min_chars=3
    )
    assert_rows(result.select("doc_id", "text"), [(1, "éé\nlonger"), (2, "éé")])


@WITH_AND_WITHOUT_BROADCASTS
def test_edge_case_rows(spark, limit):
    rows = [*EDGE_CASE_ROWS, *[(950, "A row without an id\nstays", "a")] * 2]
    result = dedup_lines(
        with_extra_columns(
            make_documents_df(spark, rows), "dropped lines doc_key n_lines"
        ),
        max_broadcast_bytes=limit,
    )
    unchanged_rows = [
        (*row, "dropped", "lines", "doc_key", (row[1] or "").count("\n") + 1, 0)
        for row in EDGE_CASE_ROWS
    ]
    assert_rows(
        result,
        unchanged_rows + [(950, "stays", "a", "dropped", "lines", "doc_key", 2, 1)] * 2,
    )


@WITH_AND_WITHOUT_BROADCASTS
def test_empty_input_and_no_cross_document_duplicates(spark, limit):
    assert dedup_lines(
        make_documents_df(spark, []), max_broadcast_bytes=limit
    ).isEmpty()
    assert_rows(
        dedup_lines(make_documents_df(spark, [(1, "a\na")]), max_broadcast_bytes=limit),
        [(1, "a\na", "a", 2, 0)],
    )
