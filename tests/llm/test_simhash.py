"""Test SimHash fingerprints, edges and connected components against brute-force references."""

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from basingrid.llm import jobs, simhash
from basingrid.llm.components import connected_components
from basingrid.operators import joins
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_stored_rows,
    split_words,
)
from tests.support import create_df, collect_sorted_rows


def reference_fingerprint(text, shingle_words=3):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - shingle_words + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[n : n + shingle_words]), 42)
        for n in starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def find_pairs_within_distance(fingerprints, max_distance):
    values = np.array(list(fingerprints.values()), np.uint64)
    pairs = np.argwhere(np.bitwise_count(values[:, None] ^ values) <= max_distance)
    return np.array(list(fingerprints))[pairs].tolist()


def expected_groups(texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    group_ids = reference_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 3)
    )
    return sorted((doc_id, fingerprints[doc_id], group_ids[doc_id]) for doc_id in texts)


def generate_clustered_fingerprints(seed):
    """Generate fingerprints within a few bits of random and boundary-value cluster centres."""
    rng = np.random.default_rng(seed)
    centres = [0, 2**64 - 1, 2**63, *map(int, rng.integers(0, 2**64, 40, np.uint64))]
    return {
        centre
        ^ sum(1 << int(bit) for bit in rng.choice(64, rng.integers(6), replace=False))
        for centre in centres * 12
    }


@pytest.mark.parametrize("length", [1, 3, 5])
def test_fingerprints_match_reference(spark, length):
    texts = [*EDGE_CASE_TEXTS, "A b", "tie of two shingles", generate_text(60_000)]
    fingerprints_df = simhash.add_simhash(documents(spark, texts), shingle_words=length)
    actual = [
        value % 2**64
        for _, value in collect_sorted_rows(fingerprints_df, "doc_id", "fingerprint")
    ]
    assert actual == [reference_fingerprint(text, length) for text in texts]


@pytest.mark.parametrize("segment_bits", [2, 4, 8])
def test_manhattan_distance_matches_segment_bit_counts_and_never_exceeds_hamming(
    segment_bits,
):
    a, b = np.random.default_rng(0).integers(-(2**63), 2**63, (2, 500))
    bits = [
        np.unpackbits(x.view(np.uint8)).reshape(500, -1, segment_bits).astype(int)
        for x in (a, b)
    ]
    distances = simhash.manhattan_distance(a, b, segment_bits)
    assert (
        distances.tolist() == abs((bits[0] - bits[1]).sum(axis=2)).sum(axis=1).tolist()
    )
    assert np.all(distances <= (bits[0] != bits[1]).sum(axis=(1, 2)))


@pytest.mark.parametrize(
    "distance, segment_bits, block",
    [(3, 2, 1024), (3, 2, 2), (3, 8, 3), (1, 4, 1024), (4, 2, 5)],
)
def test_grid_search_yields_same_components_as_all_pairs(
    spark, distance, segment_bits, block
):
    fingerprints = {
        value - (value >> 63 << 64): value
        for value in generate_clustered_fingerprints(distance)
    }
    fingerprints_df = create_df(
        spark, [(signed,) for signed in fingerprints], "fingerprint bigint"
    )
    edges_df = simhash.link_fingerprints(
        fingerprints_df, distance, segment_bits=segment_bits, block=block
    )
    expected = reference_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )
    assert (
        reference_connected_components(fingerprints, collect_sorted_rows(edges_df))
        == expected
    )
    assert len(set(expected.values())) < len(fingerprints)


def test_dense_cluster_yields_far_fewer_edges_than_pairs(spark):
    cluster = {1 << i | 1 << j for i in range(62) for j in range(62)}
    edges_df = simhash.link_fingerprints(
        create_df(spark, [(fp,) for fp in cluster], "fingerprint bigint"), 4
    )
    assert edges_df.count() < 10 * len(cluster) and len(cluster) > 1900


@pytest.mark.parametrize("task_links", [10_000, 40])
def test_connected_components_on_path_star_and_pair_graphs(spark, task_links):
    path = np.random.default_rng(0).permutation(200).tolist()
    edges = [
        *zip(path, path[1:]),
        *((-1, n) for n in range(300, 400)),
        (7, 7),
        (500, 501),
    ] * 2
    roots = dict(
        collect_sorted_rows(
            connected_components(
                create_df(spark, edges, "a bigint, b bigint"), task_links
            )
        )
    )
    nodes = {node for edge in edges for node in edge}
    assert len({roots.get(node, node) for node in nodes}) == 3
    assert reference_connected_components(
        nodes, roots.items()
    ) == reference_connected_components(nodes, edges)


@pytest.mark.parametrize("broadcast_rows", [500_000, 0])
def test_groups_exact_duplicates_near_duplicates_and_empty_texts(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    long_text = generate_text(3000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{long_text} {generate_text(5 * n, n)}" for n in range(30)),
        *[generate_text(20, 1)] * 600,
    ]
    groups = collect_sorted_rows(
        simhash.find_near_duplicate_groups(documents(spark, texts))
    )
    assert [
        (doc_id, fp % 2**64, group_id) for doc_id, fp, group_id in groups
    ] == expected_groups(dict(enumerate(texts)))


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text_a = generate_text(40, 1)
    text_b = generate_text(40, 2)
    rows = [
        (5, text_a),
        (3, text_a.upper()),
        (3, text_a.upper()),
        (None, text_b),
        (8, text_b),
        (1, None),
        (2, ""),
    ]
    docs = create_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        {"fingerprint": F.lit("x"), "row": F.lit(0)}
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "fingerprint") == [
        (1, "x"),
        (3, "x"),
        (8, "x"),
        (None, "x"),
    ]
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()


def test_job_groups_every_document(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(data_dir, "documents")
    }
    expected = [
        (doc_id, f"{fp:016x}", group_id)
        for doc_id, fp, group_id in expected_groups(texts)
    ]
    assert collect_sorted_rows(jobs.group_near_duplicates(spark, data_dir)) == expected
