"""A synthetic graph of k chains of k vertices, whose known ranks make it a scalable test workload.

Its vertices are ``1..k*k``, and ``i`` links to ``i + 1`` unless ``k`` divides ``i``. All chains have the same
ranks, so ranking iterates over one chain and replicates the result: ``T*k + k*k`` work instead of ``T*k*k``.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from linkrank.functions.scores import DEFAULT_ITERATIONS, TELEPORT_PROBABILITY
from linkrank.operators import rank_step
from linkrank.operators.edges import SENTINEL, adjacency_list
from linkrank.operators.graph import Graph
from linkrank.operators.joins import fits_broadcast
from linkrank.operators.pagerank import Surfer, rank_graph
from linkrank.operators.replicate import union_chains
from linkrank.scratch import checkpointed
from linkrank.session import use_fixed_partitions, estimate_partition_count
from linkrank.validation import require_at_least, require_probability

log = logging.getLogger(__name__)

MAX_CHAIN_LENGTH = 2**31 - 1


def validate_chain_length(k: int) -> None:
    """Raise an error if ``k`` is outside ``1..MAX_CHAIN_LENGTH``."""
    require_at_least("k", k, 1)
    if k > MAX_CHAIN_LENGTH:
        raise ValueError(f"k must be at most {MAX_CHAIN_LENGTH}, not {k}")


def vertex_range(spark: SparkSession, vertex_count: int) -> DataFrame:
    """Return vertices with ``id`` from 1 to ``vertex_count``."""
    return spark.range(
        1, vertex_count + 1, numPartitions=estimate_partition_count(spark, vertex_count)
    )


def build_chain_template(
    spark: SparkSession, k: int, sentinel: bool = False
) -> DataFrame:
    """Build the edges of the first chain, optionally with an edge from its last vertex to the sentinel."""
    validate_chain_length(k)
    successor = when(col("id") < k, col("id") + 1).otherwise(SENTINEL)
    return vertex_range(spark, k if sentinel else k - 1).select(
        col("id").alias("src"), successor.alias("dst")
    )


def generate_chain_edges(spark: SparkSession, k: int) -> DataFrame:
    """Generate all ``k * (k - 1)`` edges in parallel, without a shuffle."""
    validate_chain_length(k)
    return (
        vertex_range(spark, k * k)
        .filter(col("id") % k != 0)
        .selectExpr("id AS src", "id + 1 AS dst")
    )


@dataclass(frozen=True)
class ChainRanking:
    """The ``id, rank`` rows of the first chain, and the dangling mass redistributed in each iteration."""

    k: int
    first_chain: DataFrame
    masses: Sequence[float]

    @property
    def dangling_mass(self) -> float:
        """The dangling mass of the last iteration, or 0 if no iterations ran."""
        return self.masses[-1] if self.masses else 0.0

    def trace(self) -> DataFrame:
        """Return ``iteration, dangling_mass`` for each iteration, numbered from 1."""
        iterations = pa.array(range(1, len(self.masses) + 1), pa.int32())
        steps = pa.table(
            {
                "iteration": iterations,
                "dangling_mass": pa.array(self.masses, pa.float64()),
            }
        )
        return self.first_chain.sparkSession.createDataFrame(steps)

    def ranks(self, rank_type: str = "double") -> DataFrame:
        """Return ``id, rank`` for all ``k * k`` vertices. Casting to string here formats each value only once."""
        template = self.first_chain.withColumn("rank", col("rank").cast(rank_type))
        return union_chains(template, copies=self.k, stride=self.k)


def rank_chains(
    spark: SparkSession,
    k: int,
    iterations: int = DEFAULT_ITERATIONS,
    teleport: float = TELEPORT_PROBABILITY,
) -> ChainRanking:
    """Rank the graph by joining one chain's edges with its ranks."""
    surfer = Surfer(teleport=teleport)
    chain = Graph.build(build_chain_template(spark, k), vertex_range(spark, k))
    ranking = rank_graph(chain, iterations, [surfer], copies=k)
    return ChainRanking(
        k, ranking.ranks, [step.dangling_mass for step in ranking.steps]
    )


def rank_chains_by_adjacency(
    spark: SparkSession,
    k: int,
    iterations: int = DEFAULT_ITERATIONS,
    teleport: float = TELEPORT_PROBABILITY,
) -> ChainRanking:
    """Compute the same result as ``rank_chains`` using adjacency lists, which are broadcast if small enough.

    There are no dangling vertices here. Chain ends link to the sentinel, whose inbound rank is the dangling mass.
    """
    require_at_least("iterations", iterations, 0)
    require_probability("teleport", teleport)
    template = build_chain_template(spark, k, sentinel=True)
    sentinel_mass = F.sum(when(col("id") == SENTINEL, col("inbound")))
    with use_fixed_partitions(spark, estimate_partition_count(spark, k)):
        adjacency, _ = checkpointed(adjacency_list(template))
        can_broadcast = fits_broadcast(adjacency, k)
        vertices = adjacency.select(col("src").alias("id"))
        ranks, inbound, masses = (
            rank_step.assign_uniform_ranks(vertices, k * k),
            None,
            [],
        )
        for iteration in range(1, iterations + 1):
            contributions = rank_step.compute_edge_contributions(
                rank_step.broadcast_join_link_ranks(adjacency, ranks, can_broadcast)
            )
            inbound, totals = checkpointed(
                rank_step.sum_inbound_contributions(contributions),
                inbound,
                at_sentinel=sentinel_mass,
            )
            masses.append(k * totals["at_sentinel"])
            with_inbound = rank_step.left_join_inbound(
                vertices, inbound.hint("shuffle_hash")
            )
            ranks = rank_step.apply_damped_update(
                with_inbound, masses[-1], k * k, teleport
            )
            log.info("iteration %d: dangling mass %r", iteration, masses[-1])
    return ChainRanking(k, ranks.select("id", "rank"), masses)
