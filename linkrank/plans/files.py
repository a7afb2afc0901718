"""Queries that load, validate, export and partition files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from linkrank.jobs import edge_files, rank_files
from linkrank.operators import edge_text
from linkrank.operators.edges import filter_valid_edges
from linkrank.operators.joins import LookupTable
from linkrank.operators.rank_step import filter_valid_scores
from linkrank.operators.rank_text import audit_runs
from linkrank.plans.crawl import CrawlDataset
from linkrank.sources import layout
from linkrank.sources.edge_lists import load_edge_list

NUM_BUCKETS = 100
NUM_SHARDS = 100
EDGES_PER_FILE = 20_000_000


def edge_list_load(
    spark: SparkSession, data_dir: str, out: str | None = None, replace: bool = False
) -> DataFrame:
    """Load edges from the raw edge files, quarantining ids that overflow 64 bits."""
    crawl = CrawlDataset(spark, data_dir, out)
    return load_edge_list(
        crawl.unpacked("edge_files"), f"{crawl.out}/quarantine", replace
    )


def edge_files_pagerank(
    spark: SparkSession, data_dir: str, out: str | None = None, replace: bool = False
) -> DataFrame:
    """Run PageRank on the raw edge files, write the ranks as text, and read them back."""
    crawl = CrawlDataset(spark, data_dir, out)
    return edge_files.rank_edge_files(
        crawl.unpacked("edge_files"), crawl.out, replace=replace
    ).read()


def whole_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the directory of raw edge files into one row per non-empty file."""
    return CrawlDataset(spark, data_dir).unpacked("edge_files").whole_files()


def split_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw edge files into non-empty lines with their line numbers."""
    return edge_text.split_lines(CrawlDataset(spark, data_dir).table("edge_files"))


def extract_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse edges directly from the file contents archived in the ``edge_files`` table."""
    return edge_text.extract_edges(
        CrawlDataset(spark, data_dir).table("edge_files"), "file_text"
    )


def edge_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw edge file's size, line and edge counts, and the file it duplicates, if any."""
    return edge_text.build_file_inventory(
        CrawlDataset(spark, data_dir).table("edge_files")
    )


def edge_line_rejects(
    spark: SparkSession, data_dir: str, out: str | None = None, replace: bool = False
) -> DataFrame:
    """Quarantine the lines that the loader skips or is likely to parse incorrectly."""
    crawl = CrawlDataset(spark, data_dir, out)
    return layout.write_and_read_table(
        edge_text.find_rejected_lines(crawl.table("edge_files")),
        f"{crawl.out}/quarantine",
        replace,
    )


def edge_text_export(
    spark: SparkSession, data_dir: str, out: str | None = None, replace: bool = False
) -> DataFrame:
    """Export the edge table as text and parse it back into edges."""
    crawl = CrawlDataset(spark, data_dir, out)
    export_folder = edge_files.export_edges(crawl.edges, crawl.out, replace)
    return edge_text.extract_edges(export_folder.lines().select("line"), "line")


def edge_text_sink(
    spark: SparkSession, data_dir: str, out: str | None = None, replace: bool = False
) -> DataFrame:
    """Export the edge table as text and return the written lines."""
    crawl = CrawlDataset(spark, data_dir, out)
    return (
        edge_files.export_edges(crawl.edges, crawl.out, replace).lines().select("line")
    )


def renumber_graph(
    spark: SparkSession, data_dir: str, out: str | None = None, replace: bool = False
) -> DataFrame:
    """Export the graph as text with sequential ids from 1, then reload it and look up the original ids."""
    crawl = CrawlDataset(spark, data_dir, out)
    id_mapping, export_folder = edge_files.export_renumbered(
        crawl.edges, crawl.pages, crawl.out, replace
    )
    mapped_edges = LookupTable(id_mapping.select("number", "id")).attach_to_ends(
        load_edge_list(export_folder).select("src", "dst")
    )
    return mapped_edges.selectExpr(
        "src AS src_number", "dst AS dst_number", "src_id AS src", "dst_id AS dst"
    )


def compact_edge_files(
    spark: SparkSession, data_dir: str, out: str | None = None, replace: bool = False
) -> DataFrame:
    """Compact the small raw edge files into a few large ones and count the occurrences of each output line."""
    crawl = CrawlDataset(spark, data_dir, out)
    compacted_folder = edge_files.compact_files(
        crawl.unpacked("edge_files"), crawl.out, replace=replace
    )
    return (
        compacted_folder.verbatim_lines()
        .groupBy("line")
        .agg(count("*").alias("copies"))
    )


def rank_text_export(
    spark: SparkSession, data_dir: str, out: str | None = None, replace: bool = False
) -> DataFrame:
    """Export the stored scores in the PageRank text output format and read them back."""
    crawl = CrawlDataset(spark, data_dir, out)
    return rank_files.export_ranks(
        crawl.scores, crawl.edges, crawl.out, replace=replace
    ).read()


def rank_files_load(
    spark: SparkSession, data_dir: str, out: str | None = None, replace: bool = False
) -> DataFrame:
    """Load the text output of previous PageRank runs into a typed table."""
    crawl = CrawlDataset(spark, data_dir, out)
    return rank_files.load_rank_files(crawl.unpacked("rank_files"), crawl.out, replace)


def rank_output_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the output of each previous PageRank run is complete and valid for publishing."""
    return audit_runs(CrawlDataset(spark, data_dir).table("rank_files"))


def hash_layout(
    spark: SparkSession, data_dir: str, out: str | None = None, replace: bool = False
) -> DataFrame:
    """Write the edges hash-partitioned by source, so that a page's out-links are in one known partition."""
    crawl = CrawlDataset(spark, data_dir, out)
    return layout.write_hash_partitioned(
        filter_valid_edges(crawl.edges), "src", NUM_BUCKETS, crawl.out, replace
    )


def range_layout(
    spark: SparkSession, data_dir: str, out: str | None = None, replace: bool = False
) -> DataFrame:
    """Write the valid scores range-partitioned by id into equal-sized shards."""
    crawl = CrawlDataset(spark, data_dir, out)
    return layout.write_range_partitioned(
        filter_valid_scores(crawl.scores), "id", NUM_SHARDS, crawl.out, replace
    )


def edge_range_layout(
    spark: SparkSession, data_dir: str, out: str | None = None, replace: bool = False
) -> DataFrame:
    """Write the edges range-partitioned by source into roughly equal shards, never splitting a page's out-links."""
    crawl = CrawlDataset(spark, data_dir, out)
    return layout.write_range_partitioned(
        filter_valid_edges(crawl.edges), "src", NUM_SHARDS, crawl.out, replace
    )


def compact_output(
    spark: SparkSession, data_dir: str, out: str | None = None, replace: bool = False
) -> DataFrame:
    """Compact the edge table without a shuffle, capping the number of files based on its row count."""
    crawl = CrawlDataset(spark, data_dir, out)
    max_files = 1 + crawl.edges.count() // EDGES_PER_FILE
    return layout.write_and_read_table(
        layout.coalesce_output(filter_valid_edges(crawl.edges), max_files),
        crawl.out,
        replace,
    )
