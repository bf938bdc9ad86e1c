"""Near-duplicate detection using SimHash fingerprints and exact search in sharded vantage-point trees."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditgrove.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from creditgrove.llm.components import connected_components
from creditgrove.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    NULL_ID_SENTINEL,
    document_key,
    select_one_row_per_key,
    make_batched_udf,
)
from creditgrove.llm.skew import join_lookup_table, with_group_aggregates
from creditgrove.llm.storage import materialize
from creditgrove.llm.texts import Texts
from creditgrove.llm.vantage_trees import (
    ShardTree,
    build_covering_metrics,
    find_spanning_edges,
)
from creditgrove.session import get_shuffle_partitions

HASH_SEED = 42

SHARD_POINTS = 1_000_000
SAMPLES_PER_SHARD = 24
MAX_SAMPLE, MAX_SAMPLE_SHARE = 1_000_000, 0.25

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``, the smallest id in its group.

    Groups are connected components, with edges between fingerprints at a Hamming distance of at most ``max_distance``.
    Texts without words, including nulls, have fingerprint 0 and so share a group. If all ids in a group are null, its
    ``component_id`` is null. Long texts are not truncated, and duplicate rows are preserved. Other input columns are
    not read. Empty input produces empty output.
    """
    grouped = _with_group_representatives(docs, shingle_words, max_distance)
    return grouped.select(
        "doc_id",
        "fingerprint",
        F.nullif(F.col("leader.doc"), F.lit(NULL_ID_SENTINEL)).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row with the smallest id from each of the ``near_duplicate_groups``, preserving all columns."""
    representatives = _with_group_representatives(
        docs, shingle_words, max_distance
    ).where(F.col("leader") == F.struct(*DOCUMENT_KEY_COLUMNS))
    return select_one_row_per_key(
        docs, representatives.select(*DOCUMENT_KEY_COLUMNS).distinct()
    )


def compute_simhashes(texts: Texts, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash. A bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Shingles are lowercase word n-grams joined by spaces. A text shorter than ``shingle_words`` is a single shingle.
    """
    words = texts.lower().words()
    byte_offsets = words.spellings.offsets + np.arange(len(words.starts) + 1)
    joined_words = np.insert(
        words.spellings.codes, words.spellings.offsets[1:], ord(" ")
    ).tobytes()

    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    row_indices = parent_indices(lengths_to_offsets(shingle_counts))
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    ends = np.minimum(starts + shingle_words, words.offsets[1:][row_indices])
    hash_fn = xxhash.xxh64_intdigest
    bounds = zip(byte_offsets[starts].data, (byte_offsets[ends] - 1).data)
    hashes = np.fromiter(
        (hash_fn(joined_words[start:end], HASH_SEED) for start, end in bounds),
        "<u8",
        len(starts),
    )

    # Count set bits one byte at a time: multiply each text's byte histogram by the byte-to-bits lookup table.
    bin_offsets = row_indices * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(shingle_counts)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        .view("<i8")
        .ravel()
    )


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``(node, other)`` edges with the same connectivity as all distinct pairs within ``max_distance``.

    The top levels of the trees are fitted on at most ``MAX_SAMPLE`` fingerprints, then route all fingerprints to
    overlapping shards. Each shard's subtree is searched in one task. The sample affects load balance, not results.
    """
    total_count = max(fingerprints.count(), 1)
    metrics = build_covering_metrics(max_distance, total_count)
    sample = _sample_fingerprints(fingerprints, total_count, MAX_SAMPLE // len(metrics))
    shard_trees = [
        ShardTree.fit(sample, metric, max_distance, SAMPLES_PER_SHARD)
        for metric in metrics
    ]

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for points in _rebatch_fingerprints(batches):
            for tree_id, tree in enumerate(shard_trees):
                shard_ids, parts = zip(*tree.route(points))
                shard_points = to_list_array(
                    np.concatenate(parts).view(np.int64),
                    lengths_to_offsets([len(part) for part in parts]),
                )
                yield pa.record_batch(
                    {
                        "tree": [tree_id] * len(shard_ids),
                        "shard": shard_ids,
                        "points": shard_points,
                    }
                )

    def search_shard(shard: pa.Table) -> pa.Table:
        points = np.sort(
            shard["points"].combine_chunks().flatten().to_numpy().view(np.uint64)
        )
        metric = shard_trees[shard["tree"][0].as_py()].metrics[
            shard["shard"][0].as_py()
        ]
        nodes, roots = find_spanning_edges(points, metric, max_distance)
        return pa.table({"node": nodes.view(np.int64), "other": roots.view(np.int64)})

    sharded_df = fingerprints.select("fingerprint").mapInArrow(
        route_to_shards, "tree long, shard long, points array<long>"
    )
    return sharded_df.groupBy("tree", "shard").applyInArrow(
        search_shard, "node long, other long"
    )


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id, key and fingerprint, plus the smallest key in its group as ``leader``."""
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "a shingle needs at least one word, and the distance must be from 0 to 63 bits"
        )
    simhash_udf = make_batched_udf(
        lambda texts: {"bits": compute_simhashes(Texts.of(texts), shingle_words)},
        "bits long",
    )
    columns = {
        "doc_id": F.col("doc_id"),
        **document_key(),
        "fingerprint": simhash_udf(F.col("text"))["bits"],
    }
    fingerprints = materialize(
        docs.select(*(expr.alias(name) for name, expr in columns.items())),
        "fingerprints",
    )

    # Partial aggregation deduplicates before the shuffle, and the search and graph see each fingerprint only once.
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(F.struct(*DOCUMENT_KEY_COLUMNS)).alias("first")
        ),
        "distinct",
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    components = distinct_df.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    representatives = with_group_aggregates(
        materialize(components, "rooted"), "root", leader=F.min("first")
    )
    return join_lookup_table(
        fingerprints, representatives.select("fingerprint", "leader"), "fingerprint"
    )


def _sample_fingerprints(
    fingerprints: DataFrame, total_count: int, limit: int
) -> np.ndarray:
    """Sample enough fingerprints to fit shards of ``SHARD_POINTS``, or smaller ones if that would leave tasks idle."""
    num_shards = max(
        total_count // SHARD_POINTS, get_shuffle_partitions(fingerprints.sparkSession)
    )
    fraction = min(
        min(num_shards * SAMPLES_PER_SHARD, limit) / total_count, MAX_SAMPLE_SHARE
    )
    sample = fingerprints.select("fingerprint").sample(fraction, seed=0).toArrow()
    return sample["fingerprint"].to_numpy().view(np.uint64)


def _rebatch_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Buffer a partition's fingerprints into roughly shard-sized arrays, since each array costs a tree traversal."""
    buffer = []
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy().view(np.uint64))
        if sum(map(len, buffer)) >= SHARD_POINTS:
            yield np.concatenate(buffer)
            buffer = []
    if any(map(len, buffer)):
        yield np.concatenate(buffer)
