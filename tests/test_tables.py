"""Table writes must be atomic and must never lose data or delete committed files."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fleetledger.errors import ConcurrentWriteError, FleetLedgerError, MissingTableError
from fleetledger.operators.summaries import create_small_df, sum_by
from fleetledger.session import materialize, run_concurrently, shared_folder, work_scope
from fleetledger.sources.lake import Lake
from fleetledger.sources.tables import Table
from tests.support import assert_rows, physical_plan


@pytest.fixture
def rows(spark):
    return lambda *records: create_small_df(spark, records, "day long, amount long")


@pytest.fixture
def table(spark, tmp_path, rows):
    return Table(spark, str(tmp_path / "amounts"), "day").replace(
        rows((-1, 5), (1, 10), (2, 20))
    )


def test_replace_days_clears_empty_target_partitions_and_preserves_others(table, rows):
    table.replace_days(rows((1, 11), (3, 30)), range(1, 4))
    assert_rows(table.read(), [(-1, 5), (1, 11), (3, 30)])


def test_replace_days_rejects_rows_outside_target_partitions(table, rows):
    with pytest.raises(ValueError, match="outside"):
        table.replace_days(rows((2, 99)), [1])
    assert table.read().count() == 3


def test_failed_write_leaves_table_unchanged(table, rows):
    with pytest.raises(PySparkException, match="disk on fire"):
        table.replace(
            rows((1, 0)).withColumn(
                "amount", F.raise_error("disk on fire").cast("long")
            )
        )
    assert_rows(table.read(), [(-1, 5), (1, 10), (2, 20)])


def test_empty_overwrite_preserves_schema(table, rows):
    assert table.replace(rows()).read().dtypes == [
        ("day", "bigint"),
        ("amount", "bigint"),
    ]
    assert table.read().count() == 0


def test_merge_is_idempotent_per_label(table, rows):
    for label in "aab":
        assert table.merge(
            rows((1, 1)), lambda combined_df: sum_by(combined_df, ["amount"]), label
        ) == {1}
    assert_rows(table.read([1]), [(1, 12)])


def test_compaction_preserves_rows_and_skips_active_partitions(table, rows):
    table.append(rows((1, 10), (2, 21)))
    table.compact(busy_days=[2], min_writes=2)
    assert (
        len(table.contents().only([1]).folders) == 1
        and len(table.contents().only([2]).folders) == 2
    )
    assert_rows(table.read(), [(-1, 5), (1, 10), (1, 10), (2, 20), (2, 21)])


def test_partial_sums_are_idempotent_per_label_across_compaction(table, rows):
    assert [table.add_up(rows((1, 1)), ["amount"], label) for label in "aab"] == [
        {1},
        set(),
        {1},
    ]
    table.compact(min_writes=2)
    assert (
        not table.add_up(rows((1, 1)), ["amount"], "b")
        and len(table.contents().only([1]).folders) == 1
    )
    assert_rows(table.read(), [(-1, 5), (1, 12), (2, 20)])


def test_resolves_latest_table_version(spark, table):
    for version in range(2, 20):
        table.publish(table.contents())
        assert Table(spark, table.folder.path).version() == version


def test_discard_removes_only_own_uncommitted_writes(table, rows):
    table.discard(table.contents())
    table.discard(table.stage(rows((9, 9))))
    assert table.superseded() == [] and table.read().count() == 3


def test_superseded_files_are_listed_but_not_deleted(table, rows):
    snapshot_df = table.read()
    table.replace_days(rows(), [2])
    assert "day=2" in [Path(path).name for path in table.superseded()]
    table.replace(rows((7, 70)))
    assert [Path(path).is_dir() for path in table.superseded()] == [True, True]
    assert snapshot_df.count() == 3


def test_stale_writer_raises_concurrent_write_error(table, rows, monkeypatch):
    stale_snapshot = table._published()
    table.append(rows((3, 30)))
    monkeypatch.setattr(table, "_published", lambda: stale_snapshot)
    with pytest.raises(ConcurrentWriteError):
        table.append(rows((4, 40)))


def test_day_filter_prunes_partitions(table):
    assert "PartitionFilters: [isnotnull(day" in physical_plan(
        table.read().filter("day = 1")
    )


def test_missing_table_raises_error(spark, tmp_path):
    with pytest.raises(MissingTableError, match="trace_jobs"):
        Lake(spark, str(tmp_path)).trace()


def test_trace_tables_can_be_queried_by_name(spark, worked):
    Lake(spark, worked).register_trace_views()
    assert spark.sql("SELECT count(*) FROM trace_instances").first()[0] == 10


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(FleetLedgerError, match="spark.checkpoint.dir"):
        shared_folder(fake_spark)


def test_work_scope_cleans_up_only_its_own_files(spark, rows):
    def data_file_exists(df) -> bool:
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    unscoped_df = materialize(rows((1, 1)))
    with work_scope(spark):
        [scoped_df] = run_concurrently(spark, [lambda: materialize(rows((2, 2)))])
        assert data_file_exists(scoped_df)
    assert data_file_exists(unscoped_df) and not data_file_exists(scoped_df)


def test_settings_can_be_loaded_from_csv(spark, tmp_path):
    csv_text = 'setting_name,amount,source_note,confidence,sensitivity\npue,1.5,"measured, in winter",low,false\n'
    (tmp_path / "cost_settings.csv").write_text(csv_text)
    assert_rows(
        Lake(spark, str(tmp_path)).settings,
        [("pue", 1.5, "measured, in winter", "low", False)],
    )
