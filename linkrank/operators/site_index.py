"""Links partitioned by site, so that only cross-site values are shuffled.

Most links of a crawl stay within their site (Kamvar et al., "Exploiting the Block Structure of the Web for
Computing PageRank", 2003). The partitioning affects only where a sum is computed, never what is summed.

A task emits one partial sum per target, so using fewer tasks reduces shuffle volume. Each task therefore
processes many blocks of sites sequentially and keeps only its partial sums in memory.
"""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)

from linkrank.operators import link_arrays
from linkrank.operators.link_arrays import SLOT_BITS
from linkrank.operators.packed_rows import PACKED_SCHEMA
from linkrank.operators.routes import HOME_PARTITION_COL
from linkrank.scratch import checkpointed, discard_checkpoint, stage_table
from linkrank.session import (
    use_fixed_partitions,
    size_tasks_for_narrow_rows,
    sql_settings,
)

SLOT_COL = "_slot"

# Target rows per block and maximum rows per task, counting both vertices and links.
BLOCK_ROWS = 1_000_000
ROWS_PER_TASK = 50_000_000

# A row may hold an entire block, so such rows are aggregated one at a time and sent to Python in small Arrow
# batches. Whole-stage codegen is required for a vertex to index into its block's row without copying it.
_BLOCK_SETTINGS = {
    "spark.sql.codegen.wholeStage": True,
    "spark.sql.codegen.maxFields": 1_000,
    "spark.sql.execution.useObjectHashAggregateExec": False,
    "spark.sql.execution.arrow.maxBytesPerBatch": 2**23,
}


class SiteIndex:
    """Packed links partitioned by their source's *home* block, which co-locates the pages of a site."""

    def __init__(
        self, links: DataFrame, vertices: DataFrame, num_blocks: int, partitions: int
    ):
        self._partitions = partitions
        self._weights = [
            column for column in links.columns if column not in ("src", "dst")
        ]
        self.vertices = vertices
        weights = (
            zeroifnull(col(weight).cast("double")).alias(weight)
            for weight in self._weights
        )
        packed = _group_links_by_block(
            links.select("src", "dst", *weights), vertices, num_blocks
        )
        with use_fixed_partitions(links.sparkSession, num_blocks), sql_settings(
            links.sparkSession, _BLOCK_SETTINGS
        ):
            self._links, _ = checkpointed(self._delivered(packed))

    def at_home(self, rows: DataFrame) -> DataFrame:
        """Repartition by ``HOME_PARTITION_COL`` and sort each partition by block, then by slot if present."""
        sort_cols = (
            [HOME_PARTITION_COL, SLOT_COL]
            if SLOT_COL in rows.columns
            else [HOME_PARTITION_COL]
        )
        return rows.repartitionById(
            self._partitions, HOME_PARTITION_COL
        ).sortWithinPartitions(sort_cols)

    def with_inflow(
        self,
        state: DataFrame,
        values: DataFrame,
        flows: Mapping[str, Column],
        weights: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add a column to ``state`` for each of the ``flows``, summed over a vertex's in-links (0 if it has none).

        A flow is computed from the source's ``values``, which must have one row for every vertex, and multiplied by
        the link column that ``weights`` maps it to. Both tables should be partitioned with ``at_home``, and ``state``
        must include ``SLOT_COL``.
        """
        weight_indices = [
            self._weights.index(weights[name]) if name in (weights or ()) else None
            for name in flows
        ]

        # Use an aggregate UDF over each block's single row: Spark preserves the partitioning only after an aggregate.
        @arrow_udf("ARRAY<ARRAY<DOUBLE>>")
        def sum_inflow(
            ids: pa.Array,
            values: pa.Array,
            local_links: pa.Array,
            remote_sums: pa.Array,
        ) -> list:
            return link_arrays.sum_inbound_values(
                ids[0], values[0], local_links[0], remote_sums[0], weight_indices
            )

        flow_arrays = array(
            *(collect_list(zeroifnull(flow.cast("double"))) for flow in flows.values())
        )
        by_block = values.withColumnRenamed("id", "src").groupBy(HOME_PARTITION_COL)
        blocks = by_block.agg(
            collect_list("src").alias("ids"), flow_arrays.alias("values")
        )

        outbound = self._links.filter("NOT stays").join(
            blocks.hint("merge"), HOME_PARTITION_COL
        )
        shuffled = self._delivered(
            outbound.mapInArrow(
                partial(link_arrays.send, weighed_by=weight_indices), PACKED_SCHEMA
            )
        )
        remote_sums = shuffled.groupBy(HOME_PARTITION_COL).agg(
            collect_list("packed").alias("far")
        )
        local_links = (
            self._links.filter("stays")
            .groupBy(HOME_PARTITION_COL)
            .agg(collect_list("packed").alias("near"))
        )

        joined = blocks.join(
            local_links.hint("merge"), HOME_PARTITION_COL, "left"
        ).join(remote_sums.hint("merge"), HOME_PARTITION_COL, "left")
        inflow = joined.groupBy(HOME_PARTITION_COL).agg(
            sum_inflow("ids", "values", "near", "far").alias("_inflow")
        )
        inflow_cols = {
            name: col("_inflow")[i][col(SLOT_COL)] for i, name in enumerate(flows)
        }
        return (
            state.join(inflow.hint("merge"), HOME_PARTITION_COL, "left")
            .withColumns(inflow_cols)
            .drop("_inflow")
        )

    def release(self) -> None:
        """Discard the checkpoint of the packed links."""
        discard_checkpoint(self._links)

    def _delivered(self, rows: DataFrame) -> DataFrame:
        return self.at_home(rows.withColumnRenamed("block", HOME_PARTITION_COL))


def _group_links_by_block(
    links: DataFrame, vertices: DataFrame, num_blocks: int
) -> DataFrame:
    """Join both link endpoints with their addresses and group by block, keeping links packed in every shuffle."""
    address = expr(
        f"shiftleft(bigint({HOME_PARTITION_COL}), {SLOT_BITS}) + {SLOT_COL} AS address"
    )
    # Safe to collect: there are at most eight hub vertices per block.
    hubs = dict(
        vertices.filter(f"in_degree + out_degree > {BLOCK_ROWS // 4}")
        .select("id", address)
        .collect()
    )
    bucket_by_id = partial(link_arrays.deal_by_id, buckets=num_blocks, hubs=hubs)
    addresses = (
        vertices.select("id", address)
        .mapInArrow(bucket_by_id, PACKED_SCHEMA)
        .withColumn("is_link", lit(False))
    )
    packed = links.mapInArrow(bucket_by_id, PACKED_SCHEMA)
    for resolve_endpoint in (
        partial(link_arrays.address_sources, buckets=num_blocks),
        link_arrays.address_targets,
    ):
        colocated = addresses.union(
            packed.withColumn("is_link", lit(True))
        ).repartitionById(num_blocks, "block")
        packed = colocated.sortWithinPartitions("is_link").mapInArrow(
            partial(resolve_endpoint, hubs=hubs), PACKED_SCHEMA
        )
    by_block = packed.repartitionById(num_blocks, "block")
    return by_block.mapInArrow(
        link_arrays.settle_links, "block INT, stays BOOLEAN, packed BINARY"
    )


@contextmanager
def index_by_site(
    links: DataFrame, vertices: DataFrame, sites: DataFrame, partitions: int
) -> Iterator[SiteIndex]:
    """Yield a ``SiteIndex`` of ``links`` with ``use_fixed_partitions`` in effect, and release it on exit.

    ``vertices`` must have the in- and out-degree of every link endpoint. The ``id, site`` rows in ``sites`` may
    have duplicate or missing pages. ``partitions`` is capped at the number of cores, and more are used only if
    tasks would otherwise exceed ``ROWS_PER_TASK``.
    """
    spark = links.sparkSession
    with size_tasks_for_narrow_rows(spark):
        with_sites = vertices.join(
            sites.groupBy("id").agg(F.min("site").alias("_site")), "id", "left"
        )
        with_sites = stage_table(with_sites, load=expr("sum(out_degree + 1)"))
        load = with_sites.totals["load"]
        num_cores = min(partitions, spark.sparkContext.defaultParallelism)
        num_tasks = num_cores * math.ceil(load / num_cores / ROWS_PER_TASK)
        num_blocks = num_tasks * math.ceil(load / num_tasks / BLOCK_ROWS)
        slot = (
            row_number().over(Window.partitionBy(HOME_PARTITION_COL).orderBy("id")) - 1
        )
        with_slots = stage_table(
            _assign_home_blocks(with_sites.table, load, num_blocks)
            .repartitionById(num_blocks, HOME_PARTITION_COL)
            .withColumn(SLOT_COL, slot)
        )
        with_sites.discard()
        index = SiteIndex(links, with_slots.table, num_blocks, num_tasks)
    try:
        with use_fixed_partitions(spark, num_tasks), sql_settings(
            spark, _BLOCK_SETTINGS
        ):
            yield index
    finally:
        index.release()
        with_slots.discard()


def _assign_home_blocks(vertices: DataFrame, load: int, num_blocks: int) -> DataFrame:
    """Hash sites into blocks, salting those larger than half a block. Pages without a site are hashed by id."""
    num_splits = ceil(expr("sum(out_degree + 1)") / (load / num_blocks / 2)).alias(
        "_pieces"
    )
    # Safe to broadcast: there are fewer than two large sites per block.
    large_sites = broadcast(
        vertices.groupBy("_site").agg(num_splits).filter("_pieces > 1")
    )
    salt = when(col("_site").isNull(), col("id")).otherwise(
        pmod(xxhash64("id"), "_pieces")
    )
    home_block = pmod(xxhash64("_site", salt), num_blocks).cast("int")
    return (
        vertices.join(large_sites, "_site", "left")
        .withColumn(HOME_PARTITION_COL, home_block)
        .drop("_site", "_pieces")
    )
