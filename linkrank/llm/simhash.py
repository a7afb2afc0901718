"""Near-duplicate detection with SimHash (Charikar, 2002) and exact search over vantage-point trees.

Fingerprints are deduplicated first. The top levels of a tree, fitted on a sample, partition the distinct
fingerprints into shards and replicate each one to the shards whose boundary is within its search radius. Each shard
builds the rest of the tree in its own task and emits a spanning forest of its links, which union-find merges into
connected components.

There are two such trees, one for each half of the fingerprint. A pair within ``d`` bits is within ``d // 2``
in one of the halves, and at that radius the triangle inequality prunes far more candidates.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, xxhash64

from linkrank.functions.chance import seeded_uniform
from linkrank.llm.batches import map_column, lengths_to_offsets, pickle_by_value
from linkrank.llm.tables import dedup_by_doc_id, settle
from linkrank.llm.union_find import find_roots
from linkrank.llm.vantage_tree import (
    ALL_BITS_MASK,
    HammingBound,
    VantageTree,
    union_within_radius,
)
from linkrank.operators.joins import LookupTable
from linkrank.scratch import StagedTable
from linkrank.validation import require_at_least

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
HASH_SEED = 42
SHARD_SIZE = 32_768
SAMPLE_SIZE = 2_000_000

_HALF_MASKS = (0xFFFFFFFF00000000, 0x00000000FFFFFFFF)
_SAMPLES_PER_SHARD = 64
_HASH_BATCH_SIZE = 65_535


def compute_simhashes(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id, fingerprint`` for every row, with the fingerprint as a signed 64-bit integer.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set in the XXH64 of
    more than half the shingles, counting duplicates. A text shorter than ``shingle_words`` forms a single shingle,
    and a text that is null or has no words gets the fingerprint 0.
    """
    require_at_least("shingle_words", shingle_words, 1)

    def hash_batch(texts: pa.Array) -> list:
        text_bytes = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        return [[_simhash(text.lower().split(), shingle_words) for text in text_bytes]]

    rows = documents.select(col("doc_id").cast("bigint"), "text")
    return map_column(rows, ["doc_id"], "text", hash_batch, "fingerprint BIGINT")


def simhash_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id``, linking fingerprints that differ in at most ``max_distance`` bits.

    ``component_id`` is the smallest id in the connected component. Every row is returned, including duplicates.
    Rows that share an id are one document and so belong to one component. A row with a null id is never linked
    and has a null component. ``shard_size`` and the sample of at most ``SAMPLE_SIZE`` fingerprints affect only
    partitioning, not the result.
    """
    require_at_least("max_distance", max_distance, 0)
    require_at_least("shard_size", shard_size, 1)
    rows = settle(fingerprints.select("doc_id", "fingerprint")).table
    valid_rows = rows.filter("doc_id IS NOT NULL")
    distinct_fingerprints = settle(
        valid_rows.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    )
    with_canonical_id = settle(
        LookupTable(distinct_fingerprints.table, distinct_fingerprints.rows).attach(
            valid_rows, "fingerprint"
        )
    ).table

    # Link all fingerprints that share a doc_id, so that they end up in the same component.
    multi_fingerprint_docs = (
        with_canonical_id.groupBy("doc_id")
        .agg(F.min("id").alias("low"), F.max("id").alias("high"))
        .filter("low < high")
    )
    same_doc_links = with_canonical_id.join(multi_fingerprint_docs, "doc_id").select(
        "id", "low"
    )
    roots = find_roots(
        _find_near_duplicate_links(
            distinct_fingerprints, max_distance, shard_size
        ).union(same_doc_links)
    )

    with_root = LookupTable(roots.table, roots.rows).attach(
        with_canonical_id, "id", "left"
    )
    components = with_root.select(
        "doc_id", "fingerprint", coalesce("root", "id").alias("component_id")
    )
    return components.unionByName(
        rows.filter("doc_id IS NULL"), allowMissingColumns=True
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each component, with all its columns.

    Rows with a null id are dropped. Rows that share an id are deduplicated to the one with the smallest text.
    """
    deduplicated = dedup_by_doc_id(documents).select("document.*")
    components = simhash_components(
        compute_simhashes(deduplicated, shingle_words), max_distance
    )
    return deduplicated.join(
        components.filter("doc_id <> component_id").select("doc_id"), "doc_id", "anti"
    )


def _simhash(words: list[bytes], shingle_size: int) -> int:
    shingle_size = min(shingle_size, len(words))
    shingle_count = len(words) - shingle_size + 1 if words else 0
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(shingle_size)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", shingle_count
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, shingle_count, _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count), "little", signed=True
    )


@dataclass(frozen=True)
class _ShardRouter:
    """The top levels of a tree. Leaf ``n`` maps to the shard ids in ``range(shards[n], shards[n + 1])``."""

    tree: VantageTree
    shards: np.ndarray


def _find_near_duplicate_links(
    distinct_fingerprints: StagedTable, max_distance: int, shard_size: int
) -> DataFrame:
    """Return links between ids with the same connected components as all pairs within ``max_distance`` bits."""
    bounds_by_half = [
        (
            HammingBound(mask, max_distance // 2),
            HammingBound(ALL_BITS_MASK, max_distance),
        )
        for mask in _HALF_MASKS
    ]
    sample_rate = min(
        1.0,
        _SAMPLES_PER_SHARD / shard_size,
        SAMPLE_SIZE / max(distinct_fingerprints.rows, 1),
    )
    sampled_rows = distinct_fingerprints.table.filter(
        seeded_uniform(0, "vantage", "fingerprint") <= sample_rate
    ).select("fingerprint")
    sample = np.sort(sampled_rows.toArrow()["fingerprint"].to_numpy()).view(np.uint64)

    routers = []
    for bounds in bounds_by_half:
        leaf_size = min(shard_size, _SAMPLES_PER_SHARD)
        tree = VantageTree(sample, bounds, leaf_size)
        # Salt leaves too dense to split: each row is indexed in one shard, and queries are replicated to all of them.
        shards_per_leaf = [
            max(1, math.ceil(len(leaf) / leaf_size)) for leaf in tree.leaves
        ]
        routers.append(_ShardRouter(tree, lengths_to_offsets(shards_per_leaf)))

    def find_shard_links(shard: pa.Table) -> pa.Table:
        ids = shard["id"].to_numpy()
        fingerprints = shard["fingerprint"].to_numpy().view(np.uint64)
        bounds = bounds_by_half[shard["half"][0].as_py()]
        roots = ids[
            union_within_radius(
                fingerprints, shard["resident"].to_numpy(), bounds, max_distance
            )
        ]
        return pa.table({"src": ids[roots != ids], "dst": roots[roots != ids]})

    schema = (
        "half BIGINT, shard BIGINT, resident BOOLEAN, id BIGINT, fingerprint BIGINT"
    )
    salted = distinct_fingerprints.table.withColumn("salt", xxhash64("id"))
    routed = salted.mapInArrow(
        pickle_by_value(partial(_route_to_shards, routers)), schema
    )
    return routed.groupBy("half", "shard").applyInArrow(
        pickle_by_value(find_shard_links), "src BIGINT, dst BIGINT"
    )


def _route_to_shards(
    shardings: list[_ShardRouter], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per shard that a fingerprint is indexed in (``resident``) or must be queried against."""
    for batch in batches:
        ids, salts, fingerprints = (
            batch.column(name).to_numpy() for name in ("id", "salt", "fingerprint")
        )
        for half, router in enumerate(shardings):
            rows, shards, is_resident = [], [], []
            for leaf, indices, is_primary in router.tree.visits(
                fingerprints.view(np.uint64), one_way=True
            ):
                start, end = router.shards[leaf : leaf + 2]
                rows.append(np.tile(indices, end - start))
                shards.append(np.repeat(np.arange(start, end), len(indices)))
                is_resident.append(
                    np.tile(is_primary, end - start)
                    & (start + salts[rows[-1]] % (end - start) == shards[-1])
                )
            rows = np.concatenate(rows)
            routing_columns = [
                np.full(len(rows), half),
                np.concatenate(shards),
                np.concatenate(is_resident),
            ]
            names = ["half", "shard", "resident", "id", "fingerprint"]
            yield pa.record_batch(
                [*routing_columns, ids[rows], fingerprints[rows]], names=names
            )
