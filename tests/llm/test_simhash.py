"""Tests for SimHash fingerprints and their connected components against a brute-force reference."""

import random
import re

import numpy as np
import pytest
import xxhash

from linkrank.llm import queries, simhash
from linkrank.llm.union_find import find_roots
from linkrank.llm.vantage_tree import (
    ALL_BITS_MASK,
    HammingBound,
    VantageTree,
    union_within_radius,
)
from tests.compare import assert_same_rows, collect_rows
from tests.crawls import make_edges_df, make_df
from tests.llm.corpora import (
    make_documents_df,
    random_text,
    make_edge_case_rows,
    perturb_text,
    brute_force_components,
    write_corpus,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def make_clustered_fingerprints(rng, num_clusters, cluster_size):
    """Generate clustered fingerprints by flipping up to five bits of an earlier member of the same cluster."""
    fingerprints = []
    for _ in range(num_clusters):
        cluster = [rng.getrandbits(64)]
        while len(cluster) < cluster_size:
            parent, flipped_bits = rng.choice(cluster), rng.sample(
                range(64), rng.randint(0, 5)
            )
            cluster.append(parent ^ sum(1 << bit for bit in flipped_bits))
        fingerprints += cluster
    rng.shuffle(fingerprints)
    return fingerprints


def reference_components(fingerprints, max_distance):
    return brute_force_components(
        fingerprints,
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance,
    )


def test_near_duplicate_groups_match_reference(spark, tmp_path):
    rng = random.Random(1)
    original = random_text(rng, 1_500)
    texts = [perturb_text(rng, original, num_edits) for num_edits in range(12)]
    texts += ["Ab\x0bÉ", "aB É", "ab é", "a\xa0b c\x1cd e"]
    rows = [*make_edge_case_rows(), *enumerate(texts, start=100)]
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in rows if doc_id is not None
    }
    components = reference_components(fingerprints, 3)
    assert len(set(components.values())) < len(set(fingerprints.values()))
    expected = [
        (doc_id, f"{reference_simhash(text):016x}", components.get(doc_id))
        for doc_id, text in rows
    ]
    assert_same_rows(
        queries.near_duplicate_groups(spark, write_corpus(tmp_path, documents=rows)),
        expected,
    )


@pytest.mark.parametrize(("distance", "shard_size"), [(3, 40), (4, 200)])
def test_components_stay_connected_across_shard_boundaries(spark, distance, shard_size):
    dense_cluster = [
        (1 << low) | (1 << high) | (1 << 63) for low in range(20) for high in range(low)
    ]
    fingerprints = dict(
        enumerate(
            [
                *make_clustered_fingerprints(random.Random(2), 100, 8),
                *dense_cluster,
                *[77] * 400,
            ]
        )
    )
    signed_fingerprints = {
        doc_id: value - (value >> 63 << 64) for doc_id, value in fingerprints.items()
    }
    fingerprints_df = make_df(
        spark, "doc_id BIGINT, fingerprint BIGINT", signed_fingerprints.items()
    )
    result_df = simhash.simhash_components(fingerprints_df, distance, shard_size)
    assert dict(
        collect_rows(result_df.select("doc_id", "component_id"))
    ) == reference_components(fingerprints, distance)


def test_vantage_tree_prunes_most_pairs_without_missing_matches():
    fingerprints = np.unique(
        np.array(make_clustered_fingerprints(random.Random(3), 300, 6), np.uint64)
    )
    roots = union_within_radius(
        fingerprints,
        np.ones(len(fingerprints), bool),
        [HammingBound(ALL_BITS_MASK, 3)],
        3,
    )
    assert dict(enumerate(roots.tolist())) == reference_components(
        dict(enumerate(fingerprints.tolist())), 3
    )
    tree = VantageTree(fingerprints, [HammingBound(0xFFFFFFFF, 1)], 16)
    num_comparisons = sum(
        len(tree.leaves[leaf]) * len(leaf_queries)
        for leaf, leaf_queries, _ in tree.visits(fingerprints)
    )
    assert num_comparisons < len(fingerprints) ** 2 / 10


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    docs_df = make_documents_df(spark, [*make_edge_case_rows(), (20, "X")])
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id"), [(doc_id,) for doc_id in (0, 3, 4, 5, 6, 7)]
    )


def test_rows_with_same_id_share_component(spark):
    fingerprints_df = make_df(
        spark,
        "doc_id BIGINT, fingerprint BIGINT",
        [(1, 0), (2, -1), (3, 0), (3, -1), (4, 255)],
    )
    assert_same_rows(
        simhash.simhash_components(fingerprints_df).select("component_id"),
        [(1,)] * 4 + [(4,)],
    )


def test_union_find_merges_long_shuffled_path(spark):
    path = random.Random(4).sample(range(-50, 250), 300)
    roots = find_roots(
        make_edges_df(
            spark, [*zip(path, path[1:]), (900, 901), (901, 900), (950, 950), (None, 1)]
        )
    )
    assert_same_rows(
        roots.table, [*((member, -50) for member in range(-49, 250)), (901, 900)]
    )
