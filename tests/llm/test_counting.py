from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fleetledger.llm.counting import (
    MESSAGE_SCHEMA,
    Routes,
    count_corpus_hashes,
    read_responses,
)
from fleetledger.operators.summaries import create_small_df


@pytest.mark.parametrize(
    "routes", [Routes(5, 1), Routes(2, 3)], ids=["direct", "relayed"]
)
def test_each_sender_receives_global_counts_for_its_hashes(spark, routes):
    rng = np.random.default_rng(0)
    hash_pool = np.append(
        rng.integers(0, 2**64, 3000, np.uint64), np.array([0, 2**64 - 1], np.uint64)
    )
    hashes_by_sender = {
        sender: rng.choice(hash_pool, 1 + 20 * sender) for sender in range(20)
    }
    expected = Counter(
        value for hashes in hashes_by_sender.values() for value in hashes.tolist()
    )
    requests = [
        row
        for sender, hashes in hashes_by_sender.items()
        for row in zip(
            *routes.questions(
                sender, *np.unique(hashes, return_counts=True), [b"%d" % sender]
            )
        )
    ]

    def decode_responses(messages: pa.Table) -> pa.Table:
        totals, shared, payloads = read_responses(messages)
        return pa.table(
            {
                "sender": [int(payloads[0])],
                "totals": [totals],
                "shared": [shared.tobytes()],
            }
        )

    groups = count_corpus_hashes(
        create_small_df(spark, requests, MESSAGE_SCHEMA), routes
    )
    responses = groups.applyInArrow(
        decode_responses, "sender long, totals array<long>, shared binary"
    ).collect()
    assert sorted(row.sender for row in responses) == list(hashes_by_sender)
    for sender, totals, shared in responses:
        hashes = np.unique(hashes_by_sender[sender]).tolist()
        assert totals == [expected[value] for value in hashes]
        assert np.frombuffer(shared, np.uint64).tolist() == [
            value for value in hashes if expected[value] > 1
        ]


def test_relays_limit_fan_out(spark):
    assert Routes.plan(spark, 0) == Routes(8, 1)
    assert Routes.plan(spark, 10**10) == Routes(2000, 1)
    assert Routes.plan(spark, 2 * 10**13) == Routes(2000, 2)
