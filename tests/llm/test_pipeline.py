"""End-to-end pipeline tests on a synthetic corpus that exercises all five stages."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from fleetledger.operators.summaries import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    replace_words,
    make_documents_df,
    generate_text,
    with_extra_columns,
)

FOOTER = "Subscribe to our made-up newsletter"


def write_tables(spark, folder, rows: list[tuple], labels: list[tuple]) -> str:
    docs = make_documents_df(spark, rows).withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.length("text").cast("long")}
    )
    with_extra_columns(docs, "score class_id size token_ids").write.parquet(
        f"{folder}/documents.parquet"
    )
    create_small_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [
        (
            n,
            f"{generate_text(n, 200)}{' dimwit.' * (n % 4 == 0)}\n{FOOTER}",
            "abc"[n % 3],
        )
        for n in range(120)
    ]
    rows += [
        (200, rows[5][1], "a"),
        (201, replace_words(generate_text(6, 200), 1, 1), "b"),
        *EDGE_CASE_ROWS,
    ]
    folder = write_tables(
        spark, tmp_path, rows, [(n, int(n % 4 == 0)) for n in range(80)]
    )
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert not results or tuple(docs.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        results[name] = docs.collect()

    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in results.items()
    }
    assert Counter(row[0] for row in rows) - id_counts["toxicity"] == Counter(
        range(0, 120, 4)
    )
    assert id_counts["line_dedup"] == id_counts["toxicity"]
    assert [
        row.doc_id for row in results["line_dedup"] if FOOTER in (row.text or "")
    ] == [1]
    assert id_counts["line_dedup"] - id_counts["near_dedup"] == Counter(
        [200, 201, 902, 907]
    )
    assert all(row.n_chars == len(row.text) for row in results["mixing"])
    assert {
        id_counts["mixing"][row.doc_id]
        for row in results["near_dedup"]
        if row.doc_id in (3, 6, 9)
    } == {3}
    assert id_counts["bpe"] == id_counts["mixing"]
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0
        for row in results["bpe"]
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    tokens = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))
    assert "token_ids" in tokens.columns and tokens.collect() == []
