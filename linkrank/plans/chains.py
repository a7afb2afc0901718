"""Queries over the synthetic graph of k chains of k vertices, sized to match the crawl."""

import math

from pyspark.sql import DataFrame, SparkSession

from linkrank.jobs import chains as jobs
from linkrank.operators import chains
from linkrank.operators.edge_text import extract_edges
from linkrank.plans.crawl import CrawlDataset
from linkrank.sources.layout import write_and_read_table


def chain_pagerank(
    spark: SparkSession, data_dir: str, out: str | None = None, replace: bool = False
) -> DataFrame:
    """Rank the chain graph, write ranks and dangling mass as text, and read them back."""
    crawl = CrawlDataset(spark, data_dir, out)
    return jobs.write_chain_ranks(
        spark, crawl.out, _compute_chain_length(crawl), replace=replace
    ).read()


def chain_pagerank_adjacency(
    spark: SparkSession, data_dir: str, out: str | None = None, replace: bool = False
) -> DataFrame:
    """Rank the chain graph from adjacency lists with a sentinel, writing a capped number of text files."""
    crawl = CrawlDataset(spark, data_dir, out)
    return jobs.write_chain_ranks_by_adjacency(
        spark, crawl.out, _compute_chain_length(crawl), replace=replace
    ).read()


def chain_pagerank_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chain graph's ranks, broadcasting the adjacency lists if they fit the broadcast threshold."""
    return chains.rank_chains_by_adjacency(
        spark, _compute_chain_length(CrawlDataset(spark, data_dir))
    ).ranks()


def chain_mass_trace(
    spark: SparkSession, data_dir: str, out: str | None = None, replace: bool = False
) -> DataFrame:
    """Rank the chain graph, write the dangling mass redistributed in each iteration, and read it back."""
    crawl = CrawlDataset(spark, data_dir, out)
    return write_and_read_table(
        chains.rank_chains(spark, _compute_chain_length(crawl)).trace(),
        crawl.out,
        replace,
    )


def chain_graph(
    spark: SparkSession, data_dir: str, out: str | None = None, replace: bool = False
) -> DataFrame:
    """Write the chain graph as a text edge list, and read it back."""
    crawl = CrawlDataset(spark, data_dir, out)
    output = jobs.write_chain_graph(
        spark, crawl.out, _compute_chain_length(crawl), replace=replace
    )
    return extract_edges(output.lines().select("line"), "line")


def chain_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the template chain that represents all k chains, ending in an edge to the sentinel."""
    return chains.build_chain_template(
        spark, _compute_chain_length(CrawlDataset(spark, data_dir)), sentinel=True
    )


def chain_round_trip(
    spark: SparkSession, data_dir: str, out: str | None = None, replace: bool = False
) -> DataFrame:
    """Validate the writer, the loader and the general PageRank against the chain graph's known structure."""
    crawl = CrawlDataset(spark, data_dir, out)
    return jobs.check_round_trip(
        spark, crawl.out, _compute_chain_length(crawl), replace=replace
    )


def chain_run_batch(
    spark: SparkSession, data_dir: str, out: str | None = None, replace: bool = False
) -> DataFrame:
    """Validate the table of chain-ranking requests and run them all."""
    crawl = CrawlDataset(spark, data_dir, out)
    return jobs.run_chain_batch(crawl.table("chain_runs"), crawl.out, replace)


def _compute_chain_length(crawl: CrawlDataset) -> int:
    """Return the largest k for which ``k * k`` does not exceed the crawl's page count, with a minimum of 1."""
    return max(1, math.isqrt(crawl.pages.count()))
