"""Queries that profile, clean and transform a graph in preparation for ranking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkrank.functions.scores import is_valid_score
from linkrank.operators import edges, profile, replicate
from linkrank.operators.rank_step import assign_uniform_ranks
from linkrank.plans.crawl import CrawlDataset
from linkrank.sources.layout import write_and_read_table

NUM_COPIES = 3


def graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the graph's size, invalid rows, dangling vertices and maximum degrees in one row."""
    crawl = CrawlDataset(spark, data_dir)
    return profile.profile_graph(crawl.edges, crawl.pages)


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vertices per in-degree and out-degree, along with the fraction that has at least that degree."""
    crawl = CrawlDataset(spark, data_dir)
    return profile.compute_degree_distribution(crawl.edges, crawl.pages)


def simple_graph(
    spark: SparkSession, data_dir: str, out: str | None = None, replace: bool = False
) -> DataFrame:
    """Write deduplicated edges with their multiplicity, quarantining self-loops and edges with null endpoints."""
    crawl = CrawlDataset(spark, data_dir, out)
    write_and_read_table(
        edges.find_rejected_edges(crawl.edges), f"{crawl.out}/quarantine", replace
    )
    return write_and_read_table(
        edges.simple_graph(crawl.edges), f"{crawl.out}/links", replace
    )


def adjacency_list(
    spark: SparkSession, data_dir: str, out: str | None = None, replace: bool = False
) -> DataFrame:
    """Write each page's sorted adjacency list and out-degree."""
    crawl = CrawlDataset(spark, data_dir, out)
    return write_and_read_table(edges.adjacency_list(crawl.edges), crawl.out, replace)


def vertex_start_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every vertex with its degrees, dangling flag and initial rank."""
    graph = CrawlDataset(spark, data_dir).graph()
    return assign_uniform_ranks(
        graph.vertices.withColumn("dangling", col("out_degree") == 0), graph.size
    )


def sentinel_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the graph to sentinel form: every dangling vertex links to vertex 0, which has no outgoing edges."""
    crawl = CrawlDataset(spark, data_dir)
    return edges.to_sentinel_form(crawl.edges, crawl.pages)


def drop_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop edges whose source is the reserved sentinel id 0."""
    return edges.drop_sentinel(CrawlDataset(spark, data_dir).edges)


def replicate_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale up the crawl graph by replicating it into three disjoint copies."""
    return replicate.replicate_edges(CrawlDataset(spark, data_dir).edges, NUM_COPIES)


def replicate_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the valid stored scores across three disjoint copies of their graph."""
    ranks = CrawlDataset(spark, data_dir).scores.withColumnRenamed("score", "rank")
    return replicate.replicate_ranks(ranks, NUM_COPIES).filter(is_valid_score("rank"))


def union_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the valid stored scores and two copies with offset ids into one rank table."""
    ranks = CrawlDataset(spark, data_dir).scores.withColumnRenamed("score", "rank")
    return replicate.union_chains(ranks, NUM_COPIES).filter(is_valid_score("rank"))
