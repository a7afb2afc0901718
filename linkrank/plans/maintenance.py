"""Queries that keep stored copies of the crawl tables up to date. Each is safe to rerun with the same ``out``."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from linkrank.jobs.change_log import shrink_change_log
from linkrank.jobs.edge_table import EdgeTable
from linkrank.jobs.rank_history import RankHistory, compute_ranks_as_of
from linkrank.jobs.rank_table import refresh_rank_table
from linkrank.operators import changes
from linkrank.operators.edge_text import match_pairs, filter_matched_edges
from linkrank.plans.crawl import CrawlDataset
from linkrank.scratch import materialize
from linkrank.session import size_tasks_for_narrow_rows
from linkrank.sources.tables import SCHEMAS
from linkrank.sources.versions import VersionStore

AS_OF_TIMESTAMP = datetime.datetime(2025, 3, 19, 12, tzinfo=datetime.UTC)
RETENTION_CUTOFF = datetime.datetime(2025, 3, 24, tzinfo=datetime.UTC)

_HISTORY_SCHEMA = (
    "src BIGINT, dst BIGINT, version INT, valid_from TIMESTAMP, valid_to TIMESTAMP"
)


def edge_files_merge(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Insert new links from the raw edge files into the edge table and label each pair with its origin."""
    crawl = CrawlDataset(spark, data_dir, out)
    edge_table = _init_edge_table(crawl)
    matches = materialize(match_pairs(crawl.table("edge_files"), "file_text"))
    edge_table.merge_matches(matches)
    file_edges = (
        filter_matched_edges(matches)
        .selectExpr(*changes.PAIR, "true AS delivered")
        .distinct()
    )
    origin = (
        when(col("delivered").isNull(), "table")
        .when(col("original"), "both")
        .otherwise("files")
    )
    merged_edges = (
        edge_table.states.read().filter("live").join(file_edges, changes.PAIR, "left")
    )
    return merged_edges.select(*changes.PAIR, "copies", origin.alias("origin"))


def edge_changes_merge(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge link additions and removals from the change feed into the edge table."""
    crawl = CrawlDataset(spark, data_dir, out)
    edge_table = _init_edge_table(crawl)
    edge_table.merge_changes(crawl.feed)
    return edge_table.read()


def link_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write each link's validity intervals (SCD Type 2) to support point-in-time graph queries."""
    crawl = CrawlDataset(spark, data_dir, out)
    history = VersionStore(spark, crawl.out, _HISTORY_SCHEMA)
    with size_tasks_for_narrow_rows(spark):
        history.publish(changes.link_history(crawl.edges, crawl.feed))
    return history.latest()


def graph_as_of(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    moment: datetime.datetime = AS_OF_TIMESTAMP,
) -> DataFrame:
    """Write the link history and run PageRank on the graph snapshot as of ``moment``."""
    return compute_ranks_as_of(
        link_history(spark, data_dir, out), CrawlDataset(spark, data_dir).pages, moment
    )


def change_log_retention(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    cutoff: datetime.datetime = RETENTION_CUTOFF,
) -> DataFrame:
    """Compact a stored copy of the change feed to the records needed to rebuild the graph at or after ``cutoff``."""
    crawl = CrawlDataset(spark, data_dir, out)
    change_log = VersionStore(spark, f"{crawl.out}/log", SCHEMAS["edge_changes"])
    if not change_log.numbers():
        change_log.publish(crawl.feed)
    shrink_change_log(
        change_log,
        cutoff,
        VersionStore(spark, f"{crawl.out}/quarantine", change_log.schema),
    )
    return change_log.latest()


def rank_table_refresh(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply the link changes, recompute PageRank and merge the results into the rank table."""
    crawl = CrawlDataset(spark, data_dir, out)
    rank_table = VersionStore(spark, f"{crawl.out}/ranks", SCHEMAS["stored_ranks"])
    rank_table.write(0, crawl.scores)
    return refresh_rank_table(rank_table, crawl.edges, crawl.feed, crawl.pages)


def weekly_rank_snapshots(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Backfill end-of-week rank snapshots, skipping the weeks that are already stored."""
    crawl = CrawlDataset(spark, data_dir, out)
    history = RankHistory(spark, crawl.out)
    history.backfill(crawl.edges, crawl.pages, crawl.feed)
    return history.read()


def _init_edge_table(crawl: CrawlDataset) -> EdgeTable:
    edge_table = EdgeTable(crawl.spark, crawl.out)
    edge_table.create(crawl.edges)
    return edge_table
