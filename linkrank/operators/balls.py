"""Propagation of HyperLogLog sketches along links. A page's *ball* sketches the page and the pages that reach it.

Spark's built-in aggregation sorts one sketch per link and shuffles sketches with their empty slots. For large graphs,
links are therefore sorted by target, so each task merges sketches as it streams through them and sends one sketch per
target in a compressed batch. The partitioning affects only the merge order, never which sketches are merged.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    hll_sketch_agg,
    hll_union,
    hll_union_agg,
    inline_outer,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from linkrank.operators.edges import deduplicate_links, filter_valid_edges
from linkrank.operators.graph import Graph
from linkrank.operators.joins import find_hot_keys
from linkrank.operators.packed_rows import build_block_row, pack_rows, unpack
from linkrank.operators.routes import REMOTE_PARTITION_COL, HOME_PARTITION_COL
from linkrank.scratch import materialize
from linkrank.session import (
    use_fixed_partitions,
    estimate_partition_count,
    sql_settings,
)

# Below this edge count, packing costs more time than it saves in shuffles.
PACKED_EDGES = 2_000_000
# A task receives at most one sketch per link and sorts them in memory.
LINKS_PER_TASK = 1_000_000

_SKETCH_BATCH_SCHEMA = "block INT, packed BINARY, length BIGINT, parts ARRAY<BINARY>"
# Sketches with this header size store 1-byte registers. All others store 4-byte hashes.
_SKETCH_HEADER_BYTES = 40
# Use sort aggregation, as rows are already sorted by group key. Size Arrow batches to hold whole sketch batches.
_MERGE_CONF = {
    "spark.sql.execution.useObjectHashAggregateExec": False,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 100_000,
    "spark.sql.execution.arrow.maxBytesPerBatch": 2**23,
}

# Pickle this module by value so that executors do not need to import the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class BallIndex(NamedTuple):
    """``first`` holds the initial ``id, within_1, ball`` for each link endpoint, and may include a partition column.

    ``with_received`` adds ``received`` to such a table: the union of each page's inbound sketches, or null if none.
    """

    first: DataFrame
    with_received: Callable[[DataFrame], DataFrame]


def ball_index(edges: DataFrame, precision: int) -> AbstractContextManager[BallIndex]:
    """Return a context manager that indexes the distinct links in ``edges`` and applies ``use_fixed_partitions``."""
    edges = filter_valid_edges(edges).filter("src <> dst").select("src", "dst")
    edge_count = edges.count()
    return (
        _packed_index(edges, edge_count, precision)
        if edge_count >= PACKED_EDGES
        else _plain_index(edges, precision)
    )


@contextmanager
def _plain_index(edges: DataFrame, precision: int) -> Iterator[BallIndex]:
    graph = Graph.build(materialize(deduplicate_links(edges)))

    def with_received(state: DataFrame) -> DataFrame:
        by_target = link_index.send(state.select("id", "ball")).groupBy(
            col("dst").alias("id")
        )
        return state.join(
            by_target.agg(hll_union_agg("ball").alias("received")).hint("shuffle_hash"),
            "id",
            "left",
        )

    with graph.link_index() as link_index:
        members = graph.edges.selectExpr("dst AS id", "src").union(
            graph.vertices.select("id", "id")
        )
        initial_state = members.groupBy("id").agg(
            (F.count("*") - 1).alias("within_1"),
            hll_sketch_agg("src", precision).alias("ball"),
        )
        yield BallIndex(initial_state, with_received)


@contextmanager
def _packed_index(edges: DataFrame, rows: int, precision: int) -> Iterator[BallIndex]:
    """Partition links by source. Hub links are partitioned by target instead, and hub sketches are broadcast."""
    spark = edges.sparkSession
    partitions = max(
        estimate_partition_count(spark, rows), math.ceil(rows / LINKS_PER_TASK)
    )
    hubs = list(find_hot_keys(edges, "src"))
    is_hub = col("src").isin(hubs)

    def get_partition_id(key_col: str) -> Column:
        return pmod(xxhash64(key_col), partitions).cast("int")

    def with_received(state: DataFrame) -> DataFrame:
        sketches = state.select(HOME_PARTITION_COL, col("id").alias("src"), "ball")
        messages = links.filter("src <> dst").join(
            sketches.hint("shuffle_hash"), [HOME_PARTITION_COL, "src"], "left"
        )
        if hubs:
            hub_sketches = broadcast(
                sketches.filter(is_hub).selectExpr("src", "ball AS hub_ball")
            )
            messages = messages.join(hub_sketches, "src", "left").withColumn(
                "ball", coalesce("ball", "hub_ball")
            )
        partial_sketches = _delivered(
            messages, hll_union_agg("ball"), lit(0), partitions
        )
        received = partial_sketches.groupBy(HOME_PARTITION_COL, "id").agg(
            hll_union_agg("ball").alias("received")
        )
        return state.join(received.hint("merge"), [HOME_PARTITION_COL, "id"], "left")

    with use_fixed_partitions(spark, partitions), sql_settings(spark, _MERGE_CONF):
        keyed_edges = edges.withColumn(
            HOME_PARTITION_COL,
            when(is_hub, get_partition_id("dst")).otherwise(get_partition_id("src")),
        )
        # Add self-loops so that sources with no inbound links still get a row.
        with_self_loops = keyed_edges.repartitionById(
            partitions, HOME_PARTITION_COL
        ).selectExpr(HOME_PARTITION_COL, "src", "explode(array(dst, src)) AS dst")
        links = (
            with_self_loops.distinct()
            .withColumn(REMOTE_PARTITION_COL, get_partition_id("dst"))
            .sortWithinPartitions(HOME_PARTITION_COL, REMOTE_PARTITION_COL, "dst")
            .persist()
        )
        try:
            partial_sketches = _delivered(
                links,
                hll_sketch_agg("src", precision),
                expr("count_if(src <> dst)"),
                partitions,
            )
            sketch_agg = hll_union(
                hll_union_agg("ball"), hll_sketch_agg("id", precision)
            )
            initial_state = partial_sketches.groupBy(HOME_PARTITION_COL, "id").agg(
                F.sum("links").alias("within_1"), sketch_agg.alias("ball")
            )
            yield BallIndex(initial_state, with_received)
        finally:
            links.unpersist()


def _delivered(
    links: DataFrame, sketch_agg: Column, count: Column, partitions: int
) -> DataFrame:
    """Pre-aggregate links by target in each partition and shuffle the results to the target's partition.

    Return ``HOME_PARTITION_COL, id, links, ball``, with one row per target from each partition that links to it.
    """

    # Unpack each batch in an aggregate UDF, because Spark only retains the known partitioning after an aggregate.
    @arrow_udf("ARRAY<STRUCT<id BIGINT, links BIGINT, ball BINARY>>")
    def unpack_batch(packed: pa.Array, length: pa.Array, parts: pa.Array) -> list:
        return _unpack_sketch_batch(
            packed[0].as_py(), length[0].as_py(), parts[0].as_py()
        )

    partial_sketches = links.groupBy(
        HOME_PARTITION_COL, REMOTE_PARTITION_COL, "dst"
    ).agg(count.cast("bigint").alias("links"), sketch_agg.alias("ball"))
    batches = (
        partial_sketches.drop(HOME_PARTITION_COL)
        .mapInArrow(_pack_sketch_batches, _SKETCH_BATCH_SCHEMA)
        .withColumnRenamed("block", HOME_PARTITION_COL)
    )
    shuffled = batches.repartitionById(partitions, HOME_PARTITION_COL).withColumn(
        "parcel", monotonically_increasing_id()
    )
    unpacked = shuffled.groupBy(HOME_PARTITION_COL, "parcel").agg(
        unpack_batch("packed", "length", "parts").alias("rows")
    )
    return unpacked.select(HOME_PARTITION_COL, inline_outer("rows"))


def _pack_sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack sketches by target partition and length. Sketches of equal length are similar, so they compress well."""
    for batch in batches:
        partition_ids = batch[REMOTE_PARTITION_COL].to_numpy()
        lengths = pc.binary_length(batch["ball"]).to_numpy()
        order = np.lexsort((lengths, partition_ids))
        starts = np.flatnonzero(
            np.diff(partition_ids[order], prepend=-1)
            | np.diff(lengths[order], prepend=-1)
        )
        for start, end in pairwise([*starts, len(order)]):
            rows = batch.take(order[start:end])
            length = lengths[order[start]].item()
            sketches = np.frombuffer(
                rows["ball"].buffers()[2], np.uint8, len(rows) * length
            ).reshape(-1, length)
            packed = pack_rows(rows["dst"].to_numpy(), [rows["links"].to_numpy()])
            yield build_block_row(
                partition_ids[order[start]],
                packed=[packed],
                length=[length],
                parts=[_compress_sketches(sketches)],
            )


def _unpack_sketch_batch(
    packed: bytes, length: int, parts: list[bytes]
) -> pa.ListScalar:
    ids, (link_counts,) = unpack(packed)
    sketch_buffer = pa.py_buffer(
        _decompress_sketches(parts, len(ids), length).tobytes()
    )
    sketches = pa.Array.from_buffers(
        pa.binary(length), len(ids), [None, sketch_buffer]
    ).cast(pa.binary())
    rows = pa.StructArray.from_arrays(
        [ids, link_counts.view(np.int64), sketches], ["id", "links", "ball"]
    )
    return pa.ListArray.from_arrays([0, len(ids)], rows)[0]


def _compress_sketches(sketches: np.ndarray) -> list[bytes]:
    """Losslessly compress sketches into their headers, a bitmap of non-empty slots, and those slots' byte planes."""
    header_size, slot_dtype = _get_sketch_layout(sketches.shape[1])
    slots = sketches[:, header_size:].ravel().view(slot_dtype)
    byte_planes = slots[slots != 0].view(np.uint8).reshape(-1, slot_dtype.itemsize).T
    parts = sketches[:, :header_size].T, np.packbits(slots != 0), *byte_planes
    return [pa.compress(part.tobytes(), "zstd", asbytes=True) for part in parts]


def _decompress_sketches(parts: list[bytes], rows: int, length: int) -> np.ndarray:
    def decompress_part(index: int, size: int) -> np.ndarray:
        return np.frombuffer(pa.decompress(parts[index], size, "zstd"), np.uint8)

    header_size, slot_dtype = _get_sketch_layout(length)
    slots = np.zeros(rows * (length - header_size) // slot_dtype.itemsize, slot_dtype)
    used_indices = np.flatnonzero(
        np.unpackbits(decompress_part(1, math.ceil(len(slots) / 8))).view(bool)
    )
    slots[used_indices] = (
        np.stack(
            [
                decompress_part(2 + plane, len(used_indices))
                for plane in range(slot_dtype.itemsize)
            ],
            axis=1,
        )
        .ravel()
        .view(slot_dtype)
    )
    return np.hstack(
        [
            decompress_part(0, rows * header_size).reshape(header_size, rows).T,
            slots.view(np.uint8).reshape(rows, -1),
        ]
    )


def _get_sketch_layout(length: int) -> tuple[int, np.dtype]:
    """Infer a sketch's header size and slot dtype, given that its slots occupy a power-of-two number of bytes.

    The result affects only the compressed size.
    """
    header_size = length - (1 << length.bit_length() - 1)
    return header_size, np.dtype(
        np.uint8 if header_size == _SKETCH_HEADER_BYTES else np.uint32
    )
