"""Queries that rank the crawl graph or a graph derived from the crawl tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from linkrank.functions.scores import DEFAULT_ITERATIONS
from linkrank.jobs.ranking import ResumableRanking, rank_edge_table
from linkrank.operators import hits, rank_variants
from linkrank.operators.order_graph import compute_bought_next_ranks
from linkrank.operators.pagerank import rank_graph
from linkrank.plans.crawl import CrawlDataset
from linkrank.sources.layout import write_and_read_table
from linkrank.sources.rank_output import RankOutput
from linkrank.sources.storage import require_writable_output

TELEPORT_PERCENTS = (5, 15, 30, 50)
CONVERGENCE_TOLERANCE = 1e-4
CHANGE_EPSILON = 1e-12


def graph_pagerank(
    spark: SparkSession, data_dir: str, out: str | None = None, replace: bool = False
) -> DataFrame:
    """Compute PageRank for every page in the crawl and write the ranks."""
    crawl = CrawlDataset(spark, data_dir, out)
    return rank_edge_table(crawl.edges, crawl.pages, crawl.out, replace=replace)


def resume_pagerank(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Resume the run checkpointed in ``out`` and return both the checkpointed and final ranks."""
    crawl = CrawlDataset(spark, data_dir, out)
    job = ResumableRanking(crawl.graph(), crawl.out)
    resumed_from = job.finished()
    ranks = job.run()
    checkpoint_ranks = job.saves.read(resumed_from).selectExpr(
        "id", f"{resumed_from} AS resumed_from", "rank AS rank_at_stop"
    )
    return checkpoint_ranks.join(ranks, "id")


def dangling_mass_trace(
    spark: SparkSession, data_dir: str, out: str | None = None, replace: bool = False
) -> DataFrame:
    """Write the dangling mass and total rank change for each iteration."""
    crawl = CrawlDataset(spark, data_dir, out)
    total_change = when(col("total_change") < CHANGE_EPSILON, 0.0).otherwise(
        col("total_change")
    )
    return write_and_read_table(
        rank_graph(crawl.graph()).trace().withColumn("total_change", total_change),
        crawl.out,
        replace,
    )


def rank_text_sink(
    spark: SparkSession, data_dir: str, out: str | None = None, replace: bool = False
) -> DataFrame:
    """Run PageRank, write the ranks in the text output format, and read them back."""
    return _write_ranks_as_text(
        CrawlDataset(spark, data_dir, out), replace
    ).read_ranks()


def dangling_sidecar_sink(
    spark: SparkSession, data_dir: str, out: str | None = None, replace: bool = False
) -> DataFrame:
    """Run PageRank, write the ranks as text, and read back the sidecar with the last iteration's dangling mass."""
    return _write_ranks_as_text(
        CrawlDataset(spark, data_dir, out), replace
    ).read_sidecar()


def pagerank_converged(
    spark: SparkSession, data_dir: str, out: str | None = None, replace: bool = False
) -> DataFrame:
    """Run PageRank until convergence and write a trace of the rank change per iteration."""
    crawl = CrawlDataset(spark, data_dir, out)
    ranking = rank_variants.converged_ranking(crawl.graph(), CONVERGENCE_TOLERANCE)
    write_and_read_table(ranking.trace(), f"{crawl.out}/trace", replace)
    return ranking.ranks.withColumn("rounds", lit(len(ranking.steps)))


def pagerank_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start PageRank from the stored scores of a previous crawl."""
    crawl = CrawlDataset(spark, data_dir)
    return rank_variants.warm_start_ranks(crawl.graph(), crawl.scores)


def teleport_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank with four teleport probabilities for sensitivity analysis."""
    return rank_variants.teleport_sweep(
        CrawlDataset(spark, data_dir).graph(), TELEPORT_PERCENTS
    )


def topic_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute topic-sensitive PageRank over all pages for each topic in ``topic_pages``."""
    crawl = CrawlDataset(spark, data_dir)
    return rank_variants.topic_ranks(crawl.graph(), crawl.table("topic_pages"))


def site_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute site-level PageRank from cross-site links."""
    crawl = CrawlDataset(spark, data_dir)
    return rank_variants.site_ranks(crawl.edges, crawl.pages)


def recency_weighted_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trending pages by running PageRank on newly added links, weighted by recency."""
    return rank_variants.recency_weighted_ranks(CrawlDataset(spark, data_dir).feed)


def spam_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect link farms using spam mass, the fraction of each page's rank that does not come from trusted pages."""
    crawl = CrawlDataset(spark, data_dir)
    return rank_variants.spam_mass(crawl.graph(), crawl.table("spam_labels"))


def spam_removal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each page's rank before and after removing links to and from known spam pages."""
    crawl = CrawlDataset(spark, data_dir)
    return rank_variants.spam_removal_impact(
        crawl.edges, crawl.pages, crawl.table("spam_labels")
    )


def bought_next_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the graph that links each returned part to the next part in the same order."""
    return compute_bought_next_ranks(CrawlDataset(spark, data_dir).table("lineitem"))


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute HITS hub and authority scores for the pages."""
    return hits.compute_hits_scores(CrawlDataset(spark, data_dir).edges)


def _write_ranks_as_text(crawl: CrawlDataset, replace: bool) -> RankOutput:
    output = RankOutput(crawl.spark, crawl.out, DEFAULT_ITERATIONS)
    require_writable_output(crawl.spark, output.path, replace)
    ranking = rank_graph(crawl.graph())
    output.write(ranking.ranks, ranking.dangling_mass, replace)
    return output
