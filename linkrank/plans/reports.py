"""Queries that recompute PageRank on the crawl graph and report on the results."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import rank_reports
from linkrank.operators.pagerank import rank_graph
from linkrank.plans.crawl import CrawlDataset


def top_ranked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 pages by rank, with their in-degree and URL."""
    crawl = CrawlDataset(spark, data_dir)
    top_pages = rank_reports.get_top_pages(
        rank_graph(crawl.graph(), keep=["in_degree"]), crawl.pages
    )
    return top_pages.select("position", "id", "rank", "in_degree", "url")


def top_pages_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's top three pages and their share of the site's total rank."""
    crawl = CrawlDataset(spark, data_dir)
    return rank_reports.get_top_pages_per_site(rank_graph(crawl.graph()), crawl.pages)


def rank_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's position and its change relative to the stored ranking."""
    crawl = CrawlDataset(spark, data_dir)
    return rank_reports.compute_rank_positions(rank_graph(crawl.graph()), crawl.scores)


def rank_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the recomputed ranking and the stored ranking it would replace."""
    crawl = CrawlDataset(spark, data_dir)
    return rank_reports.compute_rank_agreement(rank_graph(crawl.graph()), crawl.scores)


def site_rank_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rank flow by source and destination site, including flow within a site."""
    crawl = CrawlDataset(spark, data_dir)
    return rank_reports.compute_site_rank_flow(
        rank_graph(crawl.graph(), keep=["out_degree"]), crawl.edges, crawl.pages
    )


def rank_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributors to each page's rank."""
    crawl = CrawlDataset(spark, data_dir)
    return rank_reports.get_top_rank_sources(
        rank_graph(crawl.graph(), keep=["out_degree"]), crawl.edges
    )
