"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output, and the directory containing the input tables.
All stages process texts without truncation, accept nulls in any column, return empty output for empty input, and
drop input columns not in ``DOCUMENT_COLUMNS``. Duplicate rows are treated identically until the third stage
deduplicates them.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm import bpe
from fleetledger.llm.documents import text_or_empty
from fleetledger.llm.line_dedup import dedup_lines
from fleetledger.llm.near_duplicates import drop_near_duplicates
from fleetledger.llm.queries import (
    BOILERPLATE_DOCUMENTS,
    TOXIC_SCORE,
    byte_vocabulary,
    standard_mixture,
    toxicity_model,
)
from fleetledger.llm.stages import resume_stages, count_rows_per_stage, run_stages
from fleetledger.llm.toxicity import score_toxicity
from fleetledger.session import build_session

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    scored_df = score_toxicity(docs, toxicity_model(spark, sf_dir))
    return scored_df.filter(F.col("score") < TOXIC_SCORE).select(*DOCUMENT_COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines found in at least ten documents, keeping the first occurrence. No documents are dropped."""
    return _recompute_n_chars(dedup_lines(docs, BOILERPLATE_DOCUMENTS, keep_first=True))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id in each cluster. Empty texts form a single cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Texts with no words are dropped."""
    return _recompute_n_chars(
        standard_mixture(docs).passages(docs.select(*DOCUMENT_COLUMNS))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids``; ``round_trips`` is true if they decode back to it (null counts as empty)."""
    vocabulary = byte_vocabulary()
    return bpe.decode(
        bpe.encode(docs.select(*DOCUMENT_COLUMNS), vocabulary), vocabulary
    ).select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded_text") == text_or_empty()).alias("round_trips"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_copy),
    ("mixing", mix_to_weights),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written as Parquet to the shared directory and deleted once the next stage's is written.
    """
    return run_stages(spark, STAGES, sf_dir)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run any incomplete stages, save their outputs, and show row counts per source after each stage."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "folder", help="folder that holds the documents and their labels"
    )
    parser.add_argument(
        "out", help="folder for the stages' tables; the last holds the tokens"
    )
    parser.add_argument(
        "--redo-from",
        choices=dict(STAGES),
        help="run this stage and the later ones again",
    )
    args = parser.parse_args(arguments)
    spark = build_session()
    resume_stages(spark, STAGES, args.folder, args.out, args.redo_from)
    count_rows_per_stage(spark, STAGES, args.folder, args.out).orderBy(
        F.desc("documents")
    ).show(truncate=False)


if __name__ == "__main__":
    main()
