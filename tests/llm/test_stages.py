import pytest
from pyspark.sql import functions as F

from fleetledger.llm.stages import (
    Stage,
    resume_stages,
    count_rows_per_stage,
    run_stages,
)
from tests.llm.corpora import make_documents_df
from tests.support import assert_rows


@pytest.fixture
def corpus(spark, tmp_path) -> str:
    make_documents_df(
        spark, [(n, "text", "a" if n < 6 else None) for n in range(8)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def make_filter_stages(calls: list[int], stop_at: int | None = None) -> list[Stage]:
    """Build stages that drop document IDs divisible by 2, 3 and 5, recording each run in ``calls``."""

    def make_stage(divisor: int) -> Stage:
        def drop_multiples(spark, docs, folder):
            if divisor == stop_at:
                raise InterruptedError
            calls.append(divisor)
            return docs.filter(F.col("doc_id") % divisor != 0)

        return f"without_{divisor}", drop_multiples

    return [make_stage(divisor) for divisor in (2, 3, 5)]


def test_each_stage_receives_previous_stage_output(spark, corpus):
    assert_rows(
        run_stages(spark, make_filter_stages([]), corpus).select("doc_id"), [(1,), (7,)]
    )


def test_interrupted_run_resumes_after_last_completed_stage(spark, corpus):
    calls, output_dir = [], f"{corpus}/out"
    with pytest.raises(InterruptedError):
        resume_stages(spark, make_filter_stages(calls, stop_at=5), corpus, output_dir)
    assert_rows(
        count_rows_per_stage(spark, make_filter_stages(calls), corpus, output_dir),
        [("a", 6, 3, 2), (None, 2, 1, 1)],
    )
    for _ in range(2):
        assert_rows(
            resume_stages(spark, make_filter_stages(calls), corpus, output_dir).select(
                "doc_id"
            ),
            [(1,), (7,)],
        )
    assert calls == [2, 3, 5]


def test_redo_from_reruns_downstream_stages_even_after_interruption(spark, corpus):
    calls, output_dir = [], f"{corpus}/out"
    resume_stages(spark, make_filter_stages([]), corpus, output_dir)
    with pytest.raises(InterruptedError):
        resume_stages(
            spark,
            make_filter_stages(calls, stop_at=5),
            corpus,
            output_dir,
            redo_from="without_3",
        )
    resume_stages(spark, make_filter_stages(calls), corpus, output_dir)
    assert calls == [3, 5]
    with pytest.raises(ValueError, match="no stage"):
        resume_stages(
            spark, make_filter_stages(calls), corpus, output_dir, redo_from="without_7"
        )
