"""Tests for exact top-k inner product search against a brute-force reference."""

import math
import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from linkrank.llm import queries, top_k
from linkrank.llm.kd_tree import NO_RESULT, KdTree, choose_exact_dtype
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import read_stored_rows, table, write_corpus


def reference_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id]))
            for vec_id in vectors
        }
        top_ids = sorted(
            set(vectors) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        )


def test_nearest_vectors_match_reference_sql(spark, corpus, tmp_path):
    invalid_vectors = [
        None,
        *([value] + [9.0] * 63 for value in (None, math.nan, -math.inf)),
    ]
    invalid_rows = list(zip(range(-200, 0, 50), invalid_vectors))
    data_dir = write_corpus(
        tmp_path,
        embeddings=read_stored_rows(corpus, "embeddings", "vec_id", "embedding")
        + invalid_rows,
    )
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/embeddings.parquet").select(
            "vec_id, embedding"
        ).create_view("embeddings")
        expected = pa.table(conn.sql(queries.TOP_INNER_PRODUCTS_SQL))
    actual = queries.nearest_vectors(spark, data_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(collect_rows(actual), collect_rows(expected))


@pytest.mark.parametrize(("k", "shard_size"), [(4, 300), (12, 10)])
def test_handles_ties_duplicates_and_ragged_vectors_across_shards(spark, k, shard_size):
    rng = random.Random(1)
    vectors = {
        vec_id: [rng.randint(-3, 3) for _ in range(rng.choice([0, 2, 3, 3]))]
        for vec_id in range(-9, 700)
    }
    vectors |= dict.fromkeys(range(0, 700, 3), [3, 3, 2])
    quantized_df = top_k.quantize(
        table(spark, "embeddings", [*vectors.items(), (3, vectors[3]), (None, [9, 9])]),
        1,
    )
    result_df = top_k.top_inner_products(
        quantized_df,
        quantized_df.filter("vec_id % 20 = 0"),
        k,
        shard_size,
        query_block=20,
    )
    assert_same_rows(result_df, reference_top_k(vectors, range(0, 700, 20), k))


def test_handles_fewer_than_k_vectors_and_large_magnitudes(spark):
    vectors = {0: [2**30, 1], 1: [2**30, 1], 2: [2**30, 2]}
    float_rows = [(vec_id, [*map(float, vector)]) for vec_id, vector in vectors.items()]
    quantized_df = top_k.quantize(table(spark, "embeddings", float_rows), 1)
    assert_same_rows(
        top_k.top_inner_products(quantized_df, quantized_df, 5),
        reference_top_k(vectors, vectors, 5),
    )
    with pytest.raises(OverflowError):
        choose_exact_dtype(np.array([[2**32]]), np.array([[2**31]]))


def test_kd_tree_prunes_pairs_and_propagated_bound_improves_pruning():
    rng = np.random.default_rng(2)
    points = rng.integers(-999, 999, (20_000, 3))
    query_vectors = rng.integers(-999, 999, (30, 3))
    scores, ids = (np.full((30, 5), value) for value in NO_RESULT)
    first_tree, second_tree = (
        KdTree(shard_ids, points[shard_ids], 32)
        for shard_ids in np.split(np.arange(20_000), 2)
    )
    for tree in (first_tree, second_tree):
        tree.search(np.full(30, -1), query_vectors, scores, ids)
    assert (ids == np.argsort(-query_vectors @ points.T, kind="stable")[:, :5]).all()
    assert second_tree.scored_pairs < first_tree.scored_pairs < 30 * 10_000 / 3
