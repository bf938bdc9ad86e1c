"""Compare SimHash fingerprints, vantage-point tree search and connected components against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from creditgrove.execution import create_local_dataframe
from creditgrove.llm import vantage_trees
from creditgrove.llm.components import connected_components
from creditgrove.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from creditgrove.llm.skew import join_lookup_table, with_group_aggregates
from creditgrove.llm.vantage_trees import (
    Fork,
    HammingMetric,
    ShardTree,
    build_covering_metrics,
    find_spanning_edges,
)
from tests.llm.corpus import (
    collect_and_check_passthrough,
    documents,
    lower,
    make_edge_case_rows,
    generate_text,
    rank,
    get_ngrams,
    assert_same_rows,
    split_words,
)
from tests.support import get_physical_plan


def reference_simhash(text):
    words = split_words(lower(text))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
        for shingle in get_ngrams(words, min(len(words), 4) or 1)
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        smaller, larger = sorted(map(find_root, edge))
        parents[larger] = smaller
    return {node: find_root(node) for node in nodes}


def all_close_pairs(points, max_distance=4):
    left, right = np.nonzero(np.bitwise_count(points[:, None] ^ points) <= max_distance)
    return zip(points[left].tolist(), points[right].tolist())


@pytest.fixture(scope="module")
def points():
    """Generate random walks with step sizes around the Hamming distance threshold, plus one dense cluster."""
    rng, fingerprints = random.Random(1), set()
    for _ in range(600):
        point = rng.getrandbits(64)
        for _ in range(5):
            point ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([3, 4, 4, 5]))
            )
            fingerprints.add(point)
    fingerprints |= {
        point ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), 4))
        for _ in range(700)
    }
    return np.array(sorted(fingerprints), np.uint64)


@pytest.mark.parametrize(
    ("max_distance", "corpus_size"),
    [(4, 1), (4, 10**9), (4, 10**11), (3, 1), (0, 1), (7, 1)],
)
def test_overlapping_shards_preserve_connectivity(points, max_distance, corpus_size):
    edges = []
    for metric in build_covering_metrics(max_distance, corpus_size):
        tree = ShardTree.fit(points[::9], metric, max_distance, 100)
        for shard_id, shard in tree.route(points):
            nodes, roots = find_spanning_edges(
                shard, tree.metrics[shard_id], max_distance
            )
            assert len(nodes) < len(shard)
            edges += zip(nodes.tolist(), roots.tolist())
    assert reference_connected_components(
        points.tolist(), edges
    ) == reference_connected_components(
        points.tolist(), all_close_pairs(points, max_distance)
    )


@pytest.mark.parametrize(
    ("corpus_size", "trees"), [(10**8, 3), (10**9, 10), (10**11, 20)]
)
def test_metrics_cover_every_four_bit_difference(corpus_size, trees):
    differences = np.array(
        [sum(bits) for bits in combinations([1 << bit for bit in range(64)], 4)],
        np.uint64,
    )
    within_radius = [
        metric.distances(differences, 0) <= metric.radius
        for metric in build_covering_metrics(4, corpus_size)
    ]
    assert len(within_radius) == trees and np.any(within_radius, axis=0).all()


def test_triangle_inequality_prunes_most_pairs():
    points = np.random.default_rng(0).integers(0, 2**64, 200_000, np.uint64)
    tree = ShardTree.fit(
        points[:4000], build_covering_metrics(4, len(points))[0], 4, 24
    )
    shard_sizes = np.array([len(shard) for _, shard in tree.route(points)])
    assert (shard_sizes**2).sum() < 0.05 * len(points) ** 2
    assert shard_sizes.sum() < 6 * len(points)


@pytest.fixture(scope="module")
def crowd(points):
    """Return points that are identical under the first tree's bit mask."""
    return np.unique(points & ~np.uint64(build_covering_metrics(4, 1)[0].mask))


def test_points_with_identical_masked_bits_are_split_across_shards():
    points = np.random.default_rng(0).integers(
        0, 2**42, 50_000, np.uint64
    ) << np.uint64(22)
    tree = ShardTree.fit(
        points[:3000], build_covering_metrics(4, len(points))[0], 4, 24
    )
    assert isinstance(tree.branches[0][0], Fork)
    assert max(len(shard) for _, shard in tree.route(points)) < len(points) / 20


def test_forks_within_shard_preserve_connectivity(crowd, monkeypatch):
    monkeypatch.setattr(vantage_trees, "LEAF_POINTS", 24)
    assert vantage_trees.find_best_fork(crowd, 4, 24)
    edges = zip(
        *(
            endpoints.tolist()
            for endpoints in find_spanning_edges(
                crowd, build_covering_metrics(4, 1)[0], 4
            )
        )
    )
    assert reference_connected_components(
        crowd.tolist(), edges
    ) == reference_connected_components(crowd.tolist(), all_close_pairs(crowd))


@pytest.mark.parametrize("noise", [0.15, 0.3, 0.6])
def test_unsplittable_leaf_preserves_connectivity(noise, monkeypatch):
    monkeypatch.setattr(vantage_trees, "LEAF_POINTS", 16)
    monkeypatch.setattr(vantage_trees, "WORTH_A_FORK", 0)
    rng = np.random.default_rng(1)
    # Simulate the SimHash bit weights of two texts with 1,000 near-duplicates each.
    bit_weights = rng.normal(size=(2, 1, 64)) + noise * rng.normal(size=(2, 1000, 64))
    fingerprints = np.unique(np.packbits(bit_weights > 0).view(np.uint64))

    edges = zip(
        *(
            endpoints.tolist()
            for endpoints in find_spanning_edges(
                fingerprints, HammingMetric(mask=0, radius=0), 4
            )
        )
    )
    assert reference_connected_components(
        fingerprints.tolist(), edges
    ) == reference_connected_components(
        fingerprints.tolist(), all_close_pairs(fingerprints)
    )


@pytest.mark.parametrize("name", ["points", "crowd"])
def test_distributed_search_matches_all_pairs_components(spark, request, name):
    points = request.getfixturevalue(name)
    fingerprints_df = create_local_dataframe(
        spark, zip(points.view(np.int64).tolist()), "fingerprint long"
    ).repartition(3)
    edges = [
        (src % 2**64, dst % 2**64)
        for src, dst in find_near_duplicate_edges(fingerprints_df, 4).collect()
    ]
    assert reference_connected_components(
        points.tolist(), edges
    ) == reference_connected_components(points.tolist(), all_close_pairs(points))


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(100, 1100)),
        (70, 70),
        (80, 81),
        (81, 80),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )

    actual = connected_components(
        create_local_dataframe(spark, edges, "node long, other long")
    ).collect()
    assert_same_rows(
        actual, ((node, root) for node, root in roots.items() if node != root)
    )


def test_hot_key_stays_spread_across_partitions(spark):
    rows = spark.range(0, 6000, 1, 6).withColumn(
        "key", F.when(F.col("id") % 3 == 2, -1).otherwise(F.col("id"))
    )
    min_ids_df = rows.groupBy("key").agg(F.min("id").alias("first"))

    for result_df in (
        with_group_aggregates(rows, "key", first=F.min("id")),
        join_lookup_table(rows, min_ids_df, "key"),
    ):
        actual = result_df.select("id", "first", F.spark_partition_id()).collect()
        assert_same_rows(
            (row[:2] for row in actual),
            ((id_, 2 if id_ % 3 == 2 else id_) for id_ in range(6000)),
        )
        assert (
            len({partition_id for _, min_id, partition_id in actual if min_id == 2})
            == 6
        )


@pytest.fixture(scope="module")
def rows():
    near_duplicates = [
        (
            doc_id,
            f"{generate_text(doc_id % 5, 400)} {generate_text(f'tail {doc_id}', doc_id % 9)}",
        )
        for doc_id in range(60)
    ]
    return [
        *near_duplicates,
        *((doc_id, generate_text("much copied", 30)) for doc_id in range(100, 400)),
        *make_edge_case_rows(),
    ]


@pytest.fixture(scope="module")
def groups(rows):
    """Return each row's ID, fingerprint, component root, and the smallest ID in that component."""
    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = reference_connected_components(
        set(fingerprints), all_close_pairs(np.array(list(set(fingerprints)), np.uint64))
    )
    members = [
        (doc_id, fingerprint, roots[fingerprint])
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]
    return [
        (*row, min((other[0] for other in members if other[2] == row[2]), key=rank))
        for row in members
    ]


def test_near_duplicate_groups_match_brute_force(spark, rows, groups):
    actual = near_duplicate_groups(documents(spark, rows)).collect()

    assert any(fingerprint != root for _, fingerprint, root, _ in groups)
    assert_same_rows(
        (
            (doc_id, fingerprint % 2**64, min_id)
            for doc_id, fingerprint, min_id in actual
        ),
        ((*row[:2], row[3]) for row in groups),
    )


def test_near_dedup_keeps_exactly_one_row_per_group(spark, rows, groups):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = documents(session, rows)
    deduplicated_df = drop_near_duplicates(docs)
    root_by_fingerprint = {fingerprint: root for _, fingerprint, root, _ in groups}

    assert deduplicated_df.columns == docs.columns
    assert "Exchange" not in get_physical_plan(deduplicated_df).partition("Join")[0]
    assert_same_rows(
        (
            (root_by_fingerprint[reference_simhash(row.text)], row.doc_id)
            for row in collect_and_check_passthrough(deduplicated_df)
        ),
        {row[2:] for row in groups},
    )


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
