"""Graph structure queries: connected components, paths and neighbourhoods."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import cocitation, components, cores, paths
from linkrank.operators.edge_text import extract_edges
from linkrank.operators.mirrors import find_mirror_pages
from linkrank.operators.triangles import count_triangles
from linkrank.plans.crawl import CrawlDataset
from linkrank.scratch import materialize


def weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of the graph."""
    crawl = CrawlDataset(spark, data_dir)
    return components.weak_components(crawl.edges, crawl.pages)


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected components, flag spider traps and classify each component relative to the core."""
    crawl = CrawlDataset(spark, data_dir)
    return components.strong_components(crawl.edges, crawl.pages)


def link_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's shortest-path distance from the nearest page in ``topic_pages``."""
    crawl = CrawlDataset(spark, data_dir)
    return paths.compute_link_depth(
        crawl.edges, crawl.pages, crawl.table("topic_pages")
    )


def dangling_peel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively remove dangling pages to find the subgraph that leaks no rank."""
    crawl = CrawlDataset(spark, data_dir)
    return paths.peel_dead_ends(crawl.edges, crawl.pages)


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's core number (k-core decomposition)."""
    return cores.core_numbers(CrawlDataset(spark, data_dir).edges)


def chain_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect chains and cycles in the raw edge files."""
    files = CrawlDataset(spark, data_dir).table("edge_files")
    return paths.discover_chains(
        materialize(extract_edges(files.select("file_text"), "file_text"))
    )


def link_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles per page. Highly clustered neighbourhoods suggest link farms."""
    return count_triangles(CrawlDataset(spark, data_dir).edges)


def cocited_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently co-cited pages for each page."""
    return cocitation.find_cocited_pages(CrawlDataset(spark, data_dir).edges)


def mirror_pages_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of pages with near-duplicate out-links, which inflate their targets' ranks."""
    return find_mirror_pages(CrawlDataset(spark, data_dir).edges)
