import zlib

import pytest
from pyspark.sql import functions as F

from fleetledger.llm.queries import shard_assignment
from fleetledger.llm.sharding import ShardMap, with_positions, write_shards
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, with_extra_columns
from tests.support import assert_rows, physical_plan, read_rows


def test_assigns_sample_to_forty_balanced_shards_with_contiguous_slots(spark, sample):
    result_df = shard_assignment(spark, sample)
    texts = {
        row["doc_id"]: row["text"].encode() for row in read_rows(sample, "documents")
    }
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert_rows(result_df.select("doc_id", "size", "text_crc32"), expected)
    assert "Python" not in physical_plan(result_df)
    shards = result_df.toPandas().groupby("shard")
    shard_sizes = shards["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(40))
        and shard_sizes.between(
            0.9 * shard_sizes.mean(), 1.1 * shard_sizes.mean()
        ).all()
    )
    assert all(sorted(rows.slot) == list(range(len(rows))) for _, rows in shards)


def test_rebalance_minimizes_data_movement_and_keeps_old_versions(spark, tmp_path):
    docs_df = make_documents_df(
        spark, [(n, "copy" * 50 if n % 3 else "x" * (n % 700)) for n in range(6000)]
    )
    shard_map = ShardMap(spark, str(tmp_path), slots=512)
    assert [
        shard_map.rebalance(docs_df, num_shards) for num_shards in (8, 8, 9, 4)
    ] == [1, 1, 2, 3]

    reopened_map = ShardMap(spark, str(tmp_path), slots=512)
    for version, num_shards in [(1, 8), (2, 9), (3, 4)]:
        shard_sizes = (
            reopened_map.read(version).toPandas().groupby("shard")["bytes"].sum()
        )
        assert (
            list(shard_sizes.index) == list(range(num_shards))
            and shard_sizes.max() < 1.02 * shard_sizes.mean()
        )
    moved_bytes = reopened_map.moves(1, 2).agg(F.sum("bytes")).first()[0]
    assert moved_bytes == pytest.approx(shard_sizes.sum() / 9, rel=0.15)
    with pytest.raises(ValueError, match="512 slots"):
        ShardMap(spark, str(tmp_path))
    with pytest.raises(ValueError, match="versions"):
        reopened_map.read(7)


def test_edge_case_rows_are_assigned_and_written_exactly_once(spark, tmp_path):
    docs_df = with_extra_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "shard position run_start bytes"
    )
    shard_map = ShardMap(spark, f"{tmp_path}/map")
    shard_map.rebalance(docs_df, 3)
    write_shards(with_positions(shard_map.assign(docs_df)), f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert_rows(
        written_df.select("doc_id", "text", "source", "run_start"),
        [(*row, "run_start") for row in EDGE_CASE_ROWS],
    )
    assert all(
        sorted(rows.position) == list(range(len(rows)))
        for _, rows in written_df.toPandas().groupby("shard")
    )


def test_shard_map_built_from_empty_input_distributes_slots_evenly(spark, tmp_path):
    shard_map = ShardMap(spark, str(tmp_path), slots=12)
    shard_map.rebalance(make_documents_df(spark, []), 4)
    assert_rows(
        shard_map.read().groupBy("shard").count(), [(shard, 3) for shard in range(4)]
    )
    assert (
        with_positions(shard_map.assign(make_documents_df(spark, []))).collect() == []
    )
