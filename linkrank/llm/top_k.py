"""Exact top-k search by inner product, with a KD-tree per shard.

Each query first searches a single shard. Its k-th result there is then used as a lower bound in all other shards,
which prunes bounding boxes from the start and keeps candidates that cannot improve on it out of the final shuffle.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    floor,
    forall,
    lit,
    pmod,
    transform,
)

from linkrank.functions.chance import draw
from linkrank.llm.batches import pickle_by_value
from linkrank.llm.kd_tree import NO_RESULT, KdTree, choose_exact_dtype
from linkrank.llm.tables import settle
from linkrank.operators.ordering import get_top_n_per_group
from linkrank.scratch import StagedTable
from linkrank.validation import require_at_least

SHARD_SIZE = 16_384
QUERY_BLOCK_SIZE = 65_536

_QUERY_BATCH_SIZE = 1_024


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id, vector``, with each component of ``embedding`` multiplied by ``scale`` and rounded down.

    Vectors that are null or contain a null, NaN or infinite component are dropped.
    """
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_size: int = SHARD_SIZE,
    query_block: int = QUERY_BLOCK_SIZE,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top ``k`` vectors, excluding its own id.

    Both inputs have the ``vec_id, vector`` schema produced by ``quantize``. Ties go to the smaller id, and shorter
    vectors are zero-padded. Rows with a null are dropped, and duplicate ids keep the smallest vector. Each task
    holds about ``shard_size`` vectors and ``query_block`` queries; identical vectors do not cause skew.
    """
    for name, value in {
        "k": k,
        "shard_size": shard_size,
        "query_block": query_block,
    }.items():
        require_at_least(name, value, 1)
    staged_vectors = _dedup_vectors(vectors)
    staged_queries = _dedup_vectors(queries)
    num_shards = max(1, math.ceil(staged_vectors.rows / shard_size))
    num_blocks = max(1, math.ceil(staged_queries.rows / query_block))
    primary_shard = pmod(draw(0, "shard", "vec_id"), num_shards)

    def search(sharded_queries: DataFrame, block_count: int) -> DataFrame:
        sharded_vectors = staged_vectors.table.withColumn(
            "shard", primary_shard
        ).withColumn("block", _explode_range(block_count))
        sharded_queries = sharded_queries.withColumn(
            "block", pmod(draw(0, "block", "vec_id"), block_count)
        )
        cogrouped = sharded_vectors.groupBy("shard", "block").cogroup(
            sharded_queries.groupBy("shard", "block")
        )
        schema = "query_id BIGINT, place BIGINT, vec_id BIGINT, score BIGINT"
        return cogrouped.applyInArrow(
            pickle_by_value(lambda left, right: _search_shard(k, left, right)), schema
        )

    default_bounds = dict(zip(("last_score", "last_id"), map(lit, NO_RESULT)))
    primary_results = settle(
        search(
            staged_queries.table.withColumns(
                {"shard": primary_shard, **default_bounds}
            ),
            math.ceil(num_blocks / num_shards),
        )
    ).table

    kth_results = primary_results.filter(f"place = {k}").selectExpr(
        "query_id AS vec_id", "score AS last_score", "vec_id AS last_id"
    )
    bounded_queries = staged_queries.table.join(kth_results, "vec_id", "left")
    bounded_queries = bounded_queries.withColumns(
        {name: coalesce(name, default) for name, default in default_bounds.items()}
    )
    fanout_queries = bounded_queries.withColumn(
        "shard", _explode_range(num_shards)
    ).filter(col("shard") != primary_shard)

    top_results = get_top_n_per_group(
        primary_results.union(search(fanout_queries, num_blocks)),
        "query_id",
        [desc("score"), "vec_id"],
        k,
    )
    return top_results.select(
        "query_id", col("position").alias("rank"), "vec_id", "score"
    )


def _explode_range(count: int) -> Column:
    return expr(f"explode(sequence(0L, {count - 1}))")


def _dedup_vectors(vectors: DataFrame) -> StagedTable:
    non_null = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    ).dropna()
    return settle(non_null.groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _search_shard(k: int, vector_table: pa.Table, query_table: pa.Table) -> pa.Table:
    query_ids, kth_scores, kth_ids = (
        query_table[name].to_numpy() for name in ("vec_id", "last_score", "last_id")
    )
    scores = np.repeat(kth_scores[:, None], k, axis=1)
    ids = np.repeat(kth_ids[:, None], k, axis=1)
    if len(vector_table) and len(query_table):
        vector_columns = [
            table["vector"].combine_chunks() for table in (vector_table, query_table)
        ]
        width = max(
            1, *(column.value_lengths().to_numpy().max() for column in vector_columns)
        )
        points, queries = map(partial(_to_matrix, width), vector_columns)
        dtype = choose_exact_dtype(points, queries)
        tree = KdTree(vector_table["vec_id"].to_numpy(), points.astype(dtype))
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            tree.search(
                query_ids[batch],
                queries[batch].astype(dtype),
                scores[batch],
                ids[batch],
            )
    rows, ranks = np.nonzero(
        (scores != kth_scores[:, None]) | (ids != kth_ids[:, None])
    )
    result_columns = [query_ids[rows], ranks + 1, ids[rows, ranks], scores[rows, ranks]]
    return pa.table(result_columns, names=["query_id", "place", "vec_id", "score"])


def _to_matrix(width: int, vectors: pa.ListArray) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix
