"""Exact corpus-wide counts of 64-bit hashes, returned to each sender, at about six bytes per hash.

A group-by and join with one row per hash would shuffle several times the corpus size. Instead, each sender
pre-aggregates its hashes and sends one packed row of sorted partial counts per hash range. The bucket for that
range sums the partial counts and responds to each sender with the totals. A hash is shuffled once per sender, so
even a hot key that appears in a third of the corpus does not skew its bucket.

When there are so many buckets that the packed rows would be tiny, intermediate relays merge the partial counts of
many senders into combined requests. Responses follow the same route in reverse.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData, SparkSession

from fleetledger.llm import arrays
from fleetledger.llm.tasks import map_batches
from fleetledger.session import shuffle_partitions

# A message is a request to a bucket, a response, or the metadata (``is_notes``) a sender needs to decode its responses.
MESSAGE_SCHEMA = (
    "bucket int, hop int, sender long, is_notes boolean, columns array<binary>"
)
HASHES_PER_BUCKET = 5_000_000
MAX_FAN_OUT = 4096


def pack(numbers: np.ndarray) -> bytes:
    """Compress non-negative integers, grouping bytes by significance so that unused high bytes compress away."""
    byte_planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(byte_planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    """Decompress integers encoded by ``pack``."""
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(byte_planes.T).ravel().view("<i8")


def _pack_sorted(numbers: np.ndarray) -> bytes:
    return pack(np.diff(numbers.view(np.uint64), prepend=np.uint64(0)))


def _unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed).view(np.uint64))


@dataclass(frozen=True)
class Routes:
    """A routing plan in which each of ``hops`` shuffles splits a hash range into ``fan_out`` subranges."""

    fan_out: int
    hops: int

    @classmethod
    def plan(cls, spark: SparkSession, n_hashes: int) -> "Routes":
        """Return the plan with the fewest hops that provides enough buckets for roughly ``n_hashes`` hashes."""
        n_buckets = max(
            min(shuffle_partitions(spark), MAX_FAN_OUT),
            math.ceil(n_hashes / HASHES_PER_BUCKET),
        )
        hops = next(hops for hops in count(1) if MAX_FAN_OUT**hops >= n_buckets)
        return cls(math.ceil(n_buckets ** (1 / hops)), hops)

    @property
    def buckets(self) -> int:
        """The number of tasks at each hop."""
        return self.fan_out**self.hops

    def questions(
        self,
        sender: int,
        hashes: np.ndarray,
        counts: np.ndarray,
        metadata: list[bytes],
        hop: int = 1,
    ) -> list:
        """Build the message columns that report a sender's partial counts and request the totals.

        ``hashes`` must be sorted and distinct.
        """
        n_ranges = self.fan_out**hop
        sender_bucket = (
            int(arrays.mix64(np.array([sender], np.uint64))[0]) % self.buckets
            if hop == 1
            else sender
        )
        range_width = self.buckets // n_ranges
        bucket_ids = (
            (hashes >> np.uint64(32)).astype(np.int64) * n_ranges >> 32
        ) * range_width + sender_bucket % range_width
        offsets = arrays.find_run_offsets(bucket_ids)
        rows = [
            (
                int(bucket_ids[start]),
                hop,
                sender,
                False,
                [_pack_sorted(hashes[start:stop]), pack(counts[start:stop])],
            )
            for start, stop in zip(offsets, offsets[1:])
        ]
        return list(zip((sender_bucket, hop, sender, True, metadata), *rows))


def read_responses(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Decode one sender's responses into the total for each hash, the hashes with a total above 1, and the metadata."""
    sorted_messages = messages.sort_by(
        [("is_notes", "ascending"), ("bucket", "ascending")]
    )
    *responses, metadata = sorted_messages["columns"].to_pylist()
    hashes, totals = zip(*responses)
    return (
        np.concatenate(list(map(unpack, totals))),
        np.concatenate(list(map(_unpack_sorted, hashes))),
        metadata,
    )


def _build_responses(
    bucket: int,
    hop: int,
    senders: np.ndarray,
    hash_indices: Sequence[np.ndarray],
    hashes: np.ndarray,
    totals: np.ndarray,
) -> list:
    """Build the response columns. ``hash_indices`` holds the positions in ``hashes`` that each sender requested."""
    rows = [
        (
            bucket,
            hop,
            sender,
            False,
            [_pack_sorted(hashes[indices[totals[indices] > 1]]), pack(totals[indices])],
        )
        for sender, indices in zip(senders.tolist(), hash_indices)
    ]
    return list(zip(*rows))


def _merge_partial_counts(
    payloads: Sequence[list[bytes]],
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Sum partial counts. Return the distinct hashes, their totals, and each payload's indices into those hashes."""
    counts = [unpack(packed) for _, packed in payloads]
    hashes, indices = np.unique(
        np.concatenate([_unpack_sorted(packed) for packed, _ in payloads]),
        return_inverse=True,
    )
    indices = np.split(indices, np.cumsum(list(map(len, counts)))[:-1])
    totals = np.zeros(len(hashes), np.int64)
    for sender_indices, sender_counts in zip(indices, counts):
        totals[sender_indices] += sender_counts
    return hashes, totals, indices


def _process_bucket_requests(
    routes: Routes, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Merge a bucket's requests, then respond on the final hop or forward them otherwise. Metadata passes through."""
    requests = []
    for batch in batches:
        yield batch.filter(batch["is_notes"]).columns
        requests += batch.filter(pc.invert(batch["is_notes"])).to_pylist()
    if not requests:
        return
    bucket = requests[0]["bucket"]
    hop = requests[0]["hop"]
    senders = np.array([request["sender"] for request in requests])
    hashes, totals, indices = _merge_partial_counts(
        [request["columns"] for request in requests]
    )
    if hop == routes.hops:
        yield _build_responses(bucket, hop, senders, indices, hashes, totals)
    else:
        yield routes.questions(
            bucket,
            hashes,
            totals,
            [pack(senders), *map(_pack_sorted, indices)],
            hop + 1,
        )


def _relay_responses(hop: int, messages: pa.Table) -> pa.Table:
    """Forward one relay's responses to its senders. Metadata from earlier hops passes through unchanged."""
    if messages["hop"][0].as_py() < hop:
        return messages
    totals, duplicate_hashes, (senders, *indices) = read_responses(messages)
    hashes = np.zeros(len(totals), np.uint64)
    hashes[totals > 1] = duplicate_hashes
    relay = messages["sender"][0].as_py()
    indices = list(map(_unpack_sorted, indices))
    return pa.table(
        _build_responses(relay, hop - 1, unpack(senders), indices, hashes, totals),
        schema=messages.schema,
    )


def count_corpus_hashes(requests: DataFrame, routes: Routes) -> GroupedData:
    """Total the counts in requests built by ``Routes.questions``. Group the responses by sender for ``read_responses``."""
    messages = requests
    for _ in range(routes.hops):
        messages = map_batches(
            messages.repartitionById(routes.buckets, "bucket"),
            MESSAGE_SCHEMA,
            partial(_process_bucket_requests, routes),
        )

    def relay_to_senders(responses: DataFrame, hop: int) -> DataFrame:
        return responses.groupBy("hop", "sender").applyInArrow(
            lambda group: _relay_responses(hop, group), MESSAGE_SCHEMA
        )

    for hop in range(routes.hops, 1, -1):
        messages = relay_to_senders(messages, hop)
    return messages.groupBy("sender")
