"""Queries that expose the intermediate terms of a single PageRank iteration.

Two start from the stored scores. The others compute the first iteration of a new run, starting from uniform ranks.
"""

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import rank_step
from linkrank.operators.edges import build_adjacency_blocks
from linkrank.operators.graph import Graph
from linkrank.plans.crawl import CrawlDataset
from linkrank.scratch import materialize


def pagerank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one damped update to the stored scores and return each term of the update."""
    crawl = CrawlDataset(spark, data_dir)
    return rank_step.explain_step(crawl.graph(), crawl.scores)


def edge_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each edge's rank contribution from its source's stored score."""
    crawl = CrawlDataset(spark, data_dir)
    ranks = rank_step.with_out_degree(
        rank_step.filter_valid_scores(crawl.scores).toDF("id", "rank"), crawl.edges
    )
    return rank_step.compute_edge_contributions(
        rank_step.join_link_ranks(crawl.edges, materialize(ranks))
    )


def uniform_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uniform initial rank of every vertex."""
    return _build_initial_ranks(CrawlDataset(spark, data_dir).graph()).select(
        "id", "rank"
    )


def link_rank_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each edge with its source's out-degree and initial rank."""
    graph = CrawlDataset(spark, data_dir).graph()
    return rank_step.join_link_ranks(graph.edges, _build_initial_ranks(graph))


def link_rank_broadcast_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-iteration edge contributions, broadcasting the adjacency lists if they are small enough."""
    graph = CrawlDataset(spark, data_dir).graph()
    edges_with_ranks = rank_step.broadcast_join_link_ranks(
        materialize(build_adjacency_blocks(graph.edges)), _build_initial_ranks(graph)
    )
    return rank_step.compute_edge_contributions(edges_with_ranks)


def inbound_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the first-iteration contributions for each vertex that has inbound edges."""
    return _inbound(CrawlDataset(spark, data_dir).graph())


def inbound_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-iteration inbound sum for every vertex, or zero if it has no inbound edges."""
    graph = CrawlDataset(spark, data_dir).graph()
    return rank_step.left_join_inbound(graph.vertices.select("id"), _inbound(graph))


def dangling_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the initial ranks of the dangling vertices."""
    return rank_step.dangling_mass(
        _build_initial_ranks(CrawlDataset(spark, data_dir).graph())
    )


def damped_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every vertex's inbound sum and updated rank after the first iteration."""
    graph = CrawlDataset(spark, data_dir).graph()
    inbound = rank_step.left_join_inbound(graph.vertices.select("id"), _inbound(graph))
    return rank_step.apply_damped_update(
        inbound,
        rank_step.dangling_mass(_build_initial_ranks(graph)).first()[0],
        graph.size,
    )


def _build_initial_ranks(graph: Graph) -> DataFrame:
    return rank_step.assign_uniform_ranks(graph.vertices, graph.size)


def _inbound(graph: Graph) -> DataFrame:
    return rank_step.sum_inbound_contributions(
        rank_step.compute_edge_contributions(
            rank_step.join_link_ranks(graph.edges, _build_initial_ranks(graph))
        )
    )
