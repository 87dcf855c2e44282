"""Run pipeline stages over a corpus, each reading the materialized output of the previous stage."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm.documents import build_and_materialize
from fleetledger.operators.summaries import union_with_labels
from fleetledger.session import work_scope
from fleetledger.sources.lake import Lake

log = logging.getLogger(__name__)

# A (name, transform) pair. The transform takes the session, the current documents and the input table directory.
Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], input_dir: str
) -> DataFrame:
    """Apply ``stages`` to the documents in ``input_dir`` with minimal intermediate storage.

    Each result is written as Parquet to the shared folder, and removed once the next one is written.
    """
    if not stages:
        return Lake(spark, input_dir).read("documents")
    *upstream_stages, (_, transform) = stages
    return build_and_materialize(
        spark,
        lambda: transform(
            spark, run_stages(spark, upstream_stages, input_dir), input_dir
        ),
    )


def resume_stages(
    spark: SparkSession,
    stages: Sequence[Stage],
    input_dir: str,
    output_dir: str,
    redo_from: str | None = None,
) -> DataFrame:
    """Apply ``stages`` to the documents in ``input_dir``, checkpointing each result in ``output_dir``.

    Each result is written atomically to a table named after its stage, labelled with the upstream write it was
    derived from. An interrupted run therefore resumes after its last completed stage, and rerunning a stage
    reruns all downstream stages. Changes to the input tables or code are not detected: pass the first affected
    stage as ``redo_from``.
    """
    if redo_from is not None and redo_from not in dict(stages):
        raise ValueError(
            f"there is no stage {redo_from}, only {', '.join(dict(stages))}"
        )
    output_lake = Lake(spark, output_dir)
    docs = Lake(spark, input_dir).read("documents")
    upstream_label = input_dir
    for name, transform in stages:
        table = output_lake.table(name)
        if (
            name != redo_from
            and table.exists()
            and table.contents().label == upstream_label
        ):
            log.info("stage %s is already done", name)
        else:
            with work_scope(spark):
                table.replace(transform(spark, docs, input_dir), upstream_label)
        docs, (upstream_label,) = table.read(), table.contents().folders
    return docs


def count_rows_per_stage(
    spark: SparkSession, stages: Sequence[Stage], input_dir: str, output_dir: str
) -> DataFrame:
    """Count rows per ``source`` in the input ``documents`` and after each stage stored in ``output_dir``."""
    output_lake = Lake(spark, output_dir)
    results = {"documents": Lake(spark, input_dir).read("documents")}
    results |= {
        name: output_lake.read(name) for name, _ in stages if output_lake.has(name)
    }
    combined_df = union_with_labels(
        {name: df.select("source") for name, df in results.items()}, "stage"
    )
    return combined_df.groupBy("source").agg(
        *[F.count_if(F.col("stage") == name).alias(name) for name in results]
    )
