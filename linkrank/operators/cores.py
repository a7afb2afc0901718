"""Compute core numbers by lowering upper bounds until convergence (Montresor, De Pellegrini and Miorandi, 2013)."""

import math
from collections import Counter
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, expr

from linkrank.operators import core_blocks
from linkrank.operators.components import find_component_roots
from linkrank.operators.edges import symmetrize_edges, to_undirected_edges
from linkrank.operators.joins import LookupTable, find_hot_keys
from linkrank.scratch import checkpointed, materialize, stage_table
from linkrank.session import use_fixed_partitions, estimate_partition_count
from linkrank.validation import require_at_least

LINKS_PER_BLOCK = 1_000_000


def core_numbers(edges: DataFrame, patience: int = 16) -> DataFrame:
    """Return ``id, neighbours, core_number`` for each vertex linked to another vertex in either direction.

    Each bound starts at the vertex's degree and is lowered to the largest ``c`` for which ``c`` neighbours have
    a bound of at least ``c``. Links are partitioned into blocks once. Each iteration runs every block to local
    convergence and sends only the decreased bounds to other blocks. Hubs (high-degree vertices) belong to no
    block; their neighbour counts are aggregated across all blocks.

    Along a chain or ladder that crosses blocks, updates propagate one hop per iteration. If ``patience`` iterations
    have not halved the update count, such subgraphs are lowered in bulk. This affects only performance. A long band
    in which every page has surplus supporting neighbours still takes one iteration per cross-block hop.
    """
    require_at_least("patience", patience, 1)
    cloudpickle.register_pickle_by_value(core_blocks)
    spark = edges.sparkSession
    pairs = stage_table(to_undirected_edges(edges))
    links = symmetrize_edges(pairs.table)
    num_partitions = max(
        estimate_partition_count(spark, 2 * pairs.rows),
        math.ceil(2 * pairs.rows / LINKS_PER_BLOCK),
    )
    hub_bounds = dict.fromkeys(
        find_hot_keys(links, "src") if num_partitions > 1 else (),
        core_blocks.UNKNOWN_BOUND,
    )
    from_hub, to_hub = (
        col(endpoint).isin(list(hub_bounds)) for endpoint in ("src", "dst")
    )
    inter_hub_links = links.filter(from_hub & to_hub).collect()

    with use_fixed_partitions(spark, num_partitions):
        partitioned_links = links.filter(~from_hub).repartitionByRange(
            num_partitions, "src"
        )
        packed = partitioned_links.mapInArrow(
            core_blocks.lay_out, core_blocks.LAYOUT_SCHEMA
        ).repartition(num_partitions, "block")
        blocks, block_metrics = checkpointed(packed, names=collect_list("block"))
        block_ids = np.sort(np.array(block_metrics["names"], np.int64))
        messages = inbox = spark.createDataFrame([], core_blocks.MESSAGE_SCHEMA).limit(
            0
        )
        next_check, baseline_update_count = patience, 0
        for iteration in count(1):
            next_messages = _check_bounds(blocks, inbox, block_ids, hub_bounds)
            messages, metrics = checkpointed(
                next_messages,
                messages,
                told=expr("count_if(block IS NOT NULL AND id IS NOT NULL)"),
            )
            inbox, update_count = messages.filter("block IS NOT NULL"), metrics["told"]
            hub_histograms = _count_hub_neighbour_bounds(
                messages, inter_hub_links, hub_bounds
            )
            previous_hub_bounds, hub_bounds = hub_bounds, {
                hub: _compute_h_index(histogram)
                for hub, histogram in hub_histograms.items()
            }
            if not update_count and hub_bounds == previous_hub_bounds:
                return _build_bounds_table(blocks, inbox, hub_histograms).selectExpr(
                    "id", "neighbours", "bound AS core_number"
                )
            baseline_update_count = baseline_update_count or update_count
            if iteration == next_check:
                if 2 * update_count > baseline_update_count:
                    cascaded = stage_table(
                        _cascade_bound_decreases(
                            materialize(
                                _build_bounds_table(blocks, inbox, hub_histograms)
                            ),
                            pairs.table,
                        )
                    )
                    hub_bounds |= {
                        row.id: row.bound
                        for row in cascaded.table.filter("block IS NULL").collect()
                    }
                    inbox = inbox.unionByName(
                        cascaded.table.filter("block IS NOT NULL"),
                        allowMissingColumns=True,
                    )
                    # A cascade shuffles all links, so back off if it made less progress than the regular iterations.
                    patience *= 1 if cascaded.rows > update_count * patience else 4
                next_check, baseline_update_count = iteration + patience, update_count


def _check_bounds(
    blocks: DataFrame, inbox: DataFrame, names: np.ndarray, hubs: dict[int, int]
) -> DataFrame:
    """Run one iteration without shuffling the blocks, and return ``core_blocks.MESSAGE_SCHEMA`` rows."""
    cogrouped = blocks.groupBy("block").cogroup(inbox.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda layout, messages: core_blocks.tighten_bounds(
            layout, messages, names, hubs
        ),
        core_blocks.MESSAGE_SCHEMA,
    )


def _count_hub_neighbour_bounds(
    messages: DataFrame, inter_hub_links: list[Row], hubs: dict[int, int]
) -> dict[int, Counter[int]]:
    """Count each hub's neighbours by bound, capped at its own. Hubs and distinct bounds are few enough to collect."""
    histograms = {hub: Counter() for hub in hubs}
    bound_counts = (
        messages.filter("block IS NULL").groupBy("id", "bound").sum("count").collect()
        if hubs
        else []
    )
    for hub, bound, neighbour_count in [
        *bound_counts,
        *((hub, hubs[neighbour], 1) for hub, neighbour in inter_hub_links),
    ]:
        histograms[hub][min(bound, hubs[hub])] += neighbour_count
    return histograms


def _compute_h_index(histogram: Counter[int]) -> int:
    bounds = sorted(histogram, reverse=True)
    return max(map(min, bounds, accumulate(histogram[bound] for bound in bounds)))


def _build_bounds_table(
    blocks: DataFrame, inbox: DataFrame, hub_histograms: dict[int, Counter[int]]
) -> DataFrame:
    """Return ``core_blocks.BOUNDS_SCHEMA`` rows for all vertices. ``block`` is null for hubs."""
    cogrouped = blocks.groupBy("block").cogroup(inbox.groupBy("block"))
    bounds = cogrouped.applyInArrow(core_blocks.own_bounds, core_blocks.BOUNDS_SCHEMA)
    hub_rows = [
        {
            "id": hub,
            "neighbours": histogram.total(),
            "bound": _compute_h_index(histogram),
        }
        for hub, histogram in hub_histograms.items()
    ]
    schema = pa.schema(dict.fromkeys(bounds.columns, pa.int64()))
    return bounds.union(
        blocks.sparkSession.createDataFrame(pa.Table.from_pylist(hub_rows, schema))
    )


def _cascade_bound_decreases(bounds: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``block, id, bound`` updates. Neighbours with equal bounds and no surplus support decrease together."""
    edge_bounds = stage_table(
        LookupTable(bounds.select("id", "bound")).attach_to_ends(pairs)
    )
    support_flags = edge_bounds.table.selectExpr(
        "stack(2, src, dst_bound >= src_bound, dst, src_bound >= dst_bound) AS (id, backed)"
    )
    support = (
        support_flags.filter("backed").groupBy("id").agg(F.count("*").alias("support"))
    )
    candidates = materialize(
        bounds.join(support, "id", "left")
        .fillna({"support": 0})
        .filter("support <= bound")
    )
    equal_bound_edges = edge_bounds.table.filter("src_bound = dst_bound").select(
        "src", "dst"
    )
    roots = find_component_roots(
        materialize(
            LookupTable(candidates.select("id")).attach_to_ends(equal_bound_edges)
        )
    )
    edge_bounds.discard()
    components = materialize(
        candidates.join(roots.table, "id", "left").withColumn(
            "root", coalesce("root", "id")
        )
    )
    unsupported_roots = LookupTable.save(
        components.filter("support < bound").select("root").distinct()
    )
    return unsupported_roots.attach(components, "root").selectExpr(
        "block", "id", "bound - 1 AS bound"
    )
