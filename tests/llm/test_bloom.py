import numpy as np
import pyarrow as pa
import pytest

from fleetledger.llm.bloom import BloomFilter, build_duplicate_filter
from tests.support import settings

SINGLES, REPEATS, HOT = np.split(
    np.random.default_rng(0).integers(0, 2**64, 100_001, np.uint64), [99_000, 100_000]
)


def build_bloom_filter(spark, max_bytes: int) -> BloomFilter:
    hashes = np.concatenate([REPEATS, SINGLES, HOT.repeat(50_000), REPEATS])
    hashes_df = spark.createDataFrame(
        pa.table({"hash": hashes.view(np.int64)})
    ).repartition(3)
    # Small batches separate the two copies of a hash, so only the seen-once filter can detect the duplicate.
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "20000"}):
        return build_duplicate_filter(
            hashes_df,
            lambda batch: [batch[0].to_numpy().view(np.uint64)],
            len(hashes),
            max_bytes,
            hashes_per_segment=20_000,
        )


@pytest.mark.parametrize(
    "max_bytes", [1 << 20, 3_000], ids=["roomy", "a sixth of a bit for each hash"]
)
def test_flags_all_duplicates_with_few_false_positives(spark, max_bytes):
    duplicate_filter = build_bloom_filter(spark, max_bytes)
    assert (
        len(duplicate_filter.words) == 8 and duplicate_filter.words.nbytes <= max_bytes
    )
    assert (
        duplicate_filter.may_hold(REPEATS).all()
        and duplicate_filter.may_hold(HOT).all()
    )
    assert duplicate_filter.may_hold(SINGLES).mean() < 0.02


def test_undersized_filter_flags_every_hash(spark):
    assert build_bloom_filter(spark, 100).may_hold(SINGLES).all()


def test_filter_contains_incrementally_added_hashes():
    bloom_filter = BloomFilter(words_per_segment=64, segments=4)
    for batch in (REPEATS[:600], REPEATS[:0], REPEATS[400:]):
        bloom_filter.add(batch)
    assert (
        bloom_filter.may_hold(REPEATS).all()
        and bloom_filter.may_hold(SINGLES).mean() < 0.01
    )
