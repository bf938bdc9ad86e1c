"""Distributed count aggregation that gives each block the corpus-wide counts of its own keys.

Each block range-partitions its sorted keys and sends every range, with its local counts, to the node that aggregates
that range. The node responds with totals in the same order, so keys are sent only once, in compressed form. A node
receives requests from about ``FAN_OUT`` senders and so holds about one block of data, regardless of key skew. With
more blocks than that, each node aggregates a group of senders and queries the next level, as in a butterfly
all-reduce. With the default fan-out, three levels support a hundred million blocks.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditgrove.llm.arrays import mix64, lengths_to_offsets
from creditgrove.llm.storage import materialize
from creditgrove.session import get_shuffle_partitions
from creditgrove.sources.scratch import RotatingScratchSpace

FAN_OUT = 512

# A node is identified by a group of blocks and a key range. An input block is the node (block id, 0).
_NODE_KEY = ("block", "part")
_REQUEST_SCHEMA = (
    "block long, part long, from_block long, from_part long, keys binary, counts binary"
)
_RESPONSE_SCHEMA = "block long, part long, from_part long, totals binary, grand_total long, counted_keys long"


class Counts(NamedTuple):
    """Sorted, distinct, uniformly distributed uint64 keys and their counts, which may be zero."""

    keys: np.ndarray
    counts: np.ndarray


class Totals(NamedTuple):
    """Global counts for a node's keys, plus the corpus-wide total and number of keys with a positive count."""

    totals: np.ndarray
    grand_total: int
    counted_keys: int

    @classmethod
    def of(cls, responses: pa.Table) -> "Totals":
        """Combine all responses addressed to one node."""
        range_totals = [
            unpack_integers(packed)
            for packed in responses.sort_by("from_part")["totals"].to_pylist()
        ]
        corpus_stats = (
            sum(responses[name].to_pylist()) for name in ("grand_total", "counted_keys")
        )
        return cls(np.concatenate(range_totals), *corpus_stats)


def exchange_counts(
    blocks: DataFrame, count_fn: Callable[[dict], Counts], fan_out: int = FAN_OUT
) -> DataFrame:
    """Return responses, keyed by ``block``, with the global totals of the keys ``count_fn`` produces for each row.

    ``blocks`` must be materialized and have a unique ``block`` id per row.
    """
    return _exchange(
        blocks.withColumn("part", F.lit(0)),
        count_fn,
        max(blocks.count(), 1),
        1,
        fan_out,
    )


def pack_integers(values: np.ndarray) -> bytes:
    """Compress integers, grouping their bytes by significance first so that small values compress well."""
    return zstandard.compress(
        values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def unpack_integers(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack_integers``."""
    return (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(8, -1)
        .T.ravel()
        .view("<i8")
    )


def _exchange(
    nodes: DataFrame,
    count_fn: Callable[[dict], Counts],
    num_senders: int,
    num_ranges: int,
    fan_out: int,
) -> DataFrame:
    """Recursively compute responses for nodes covering ``num_ranges`` key ranges, with ``num_senders`` per range."""
    num_splits = min(
        fan_out,
        max(num_senders, get_shuffle_partitions(nodes.sparkSession) // num_ranges),
    )
    num_groups = -(-num_senders // num_splits)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                (node,) = batch[i : i + 1].to_pylist()
                yield _build_requests(
                    node, count_fn(node), num_groups, num_ranges, num_splits
                )

    def respond_at_root(requests: pa.Table) -> pa.Table:
        summed, key_indices = _aggregate_requests(requests)
        return _build_responses(
            requests,
            key_indices,
            Totals(summed.counts, summed.counts.sum(), np.count_nonzero(summed.counts)),
        )

    def compute_partial_sums(requests: pa.Table) -> pa.Table:
        return pa.table(
            requests.select(_NODE_KEY)[:1].to_pydict()
            | _packed([_aggregate_requests(requests)[0]])
        )

    def propagate_totals(requests: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_responses(
            requests, _aggregate_requests(requests)[1], Totals.of(responses)
        )

    grouped_requests = nodes.mapInArrow(emit_requests, _REQUEST_SCHEMA).groupBy(
        *_NODE_KEY
    )
    if num_groups == 1:
        return grouped_requests.applyInArrow(respond_at_root, _RESPONSE_SCHEMA)
    # Recompute the requests for the response pass, so that only one level's requests are on disk at a time.
    scratch = RotatingScratchSpace()
    partial_sums = materialize(
        grouped_requests.applyInArrow(
            compute_partial_sums, "block long, part long, keys binary, counts binary"
        ),
        "sums",
        scratch,
    )
    parent_responses = materialize(
        _exchange(
            partial_sums, _unpack_counts, num_groups, num_ranges * num_splits, fan_out
        ),
        "answers",
        scratch,
    )
    return grouped_requests.cogroup(parent_responses.groupBy(*_NODE_KEY)).applyInArrow(
        propagate_totals, _RESPONSE_SCHEMA
    )


def _build_requests(
    node: dict, local_counts: Counts, num_groups: int, num_ranges: int, num_splits: int
) -> pa.RecordBatch:
    subranges = range(node["part"] * num_splits, (node["part"] + 1) * num_splits)
    bounds = np.searchsorted(
        local_counts.keys,
        np.array(
            [
                (subrange << 64) // (num_ranges * num_splits)
                for subrange in subranges[1:]
            ],
            np.uint64,
        ),
    )
    group = int(mix64(np.array([node["block"]]))[0]) % num_groups
    routing = {"block": [group] * num_splits, "part": subranges} | {
        f"from_{name}": [node[name]] * num_splits for name in _NODE_KEY
    }
    return pa.record_batch(
        routing
        | _packed(
            list(
                map(
                    Counts,
                    np.split(local_counts.keys, bounds),
                    np.split(local_counts.counts, bounds),
                )
            )
        )
    )


def _aggregate_requests(requests: pa.Table) -> tuple[Counts, list[np.ndarray]]:
    """Sum the counts by key, and return the result with the indices of each request's keys in it."""
    keys, counts = zip(
        *map(_unpack_counts, requests.select(["keys", "counts"]).to_pylist())
    )
    unique_keys, key_indices = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.zeros(len(unique_keys), np.int64)
    np.add.at(sums, key_indices, np.concatenate(counts))
    return Counts(unique_keys, sums), np.split(
        key_indices,
        lengths_to_offsets([len(request_keys) for request_keys in keys])[1:-1],
    )


def _build_responses(
    requests: pa.Table, key_indices: list[np.ndarray], global_counts: Totals
) -> pa.Table:
    return pa.table(
        {
            "block": requests["from_block"],
            "part": requests["from_part"],
            "from_part": requests["part"],
            "totals": [
                pack_integers(global_counts.totals[indices]) for indices in key_indices
            ],
            "grand_total": np.full(len(requests), global_counts.grand_total),
            "counted_keys": np.full(len(requests), global_counts.counted_keys),
        }
    )


def _packed(tables: list[Counts]) -> dict[str, list[bytes]]:
    return {
        "keys": [
            pack_integers(np.diff(table.keys, prepend=np.uint64(0))) for table in tables
        ],
        "counts": [pack_integers(table.counts) for table in tables],
    }


def _unpack_counts(row: dict) -> Counts:
    return Counts(
        np.cumsum(unpack_integers(row["keys"]).view(np.uint64)),
        unpack_integers(row["counts"]),
    )
