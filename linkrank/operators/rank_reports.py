"""Reports on a completed ranking. Ranks that differ only by floating-point error are treated as tied."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct, try_divide

from linkrank.functions.scores import TELEPORT_PROBABILITY, quantize_rank
from linkrank.operators.edges import count_edge_copies, filter_valid_edges
from linkrank.operators.joins import LookupTable
from linkrank.operators.labels import get_page_sites
from linkrank.operators.ordering import get_top_n_per_group, with_rank_positions
from linkrank.operators.pagerank import Ranking
from linkrank.operators.rank_step import filter_valid_scores
from linkrank.scratch import materialize


def get_top_pages(ranking: Ranking, pages: DataFrame, count: int = 100) -> DataFrame:
    """Return the ``count`` highest-ranked rows with their ``position`` and ``url`` (null if not in ``pages``)."""
    ranks = ranking.ranks
    keyed = ranks.select(
        (-quantize_rank("rank", ranking.size)).alias("key"), *ranks.columns
    )
    top_rows = (
        keyed.orderBy("key", "id")
        .limit(count)
        .agg(sort_array(collect_list(struct("*"))))
    )
    top_pages = top_rows.toDF("leaders").selectExpr(
        "posexplode(leaders) AS (index, leader)"
    )
    top_pages = materialize(
        top_pages.selectExpr("index + 1 AS position", "leader.*").drop("key")
    )
    urls = pages.select("id", "url").join(top_pages, "id", "left_semi")
    return top_pages.join(urls, "id", "left").select(*top_pages.columns, "url")


def get_top_pages_per_site(
    ranking: Ranking, pages: DataFrame, count: int = 3
) -> DataFrame:
    """Return ``site_id, position, id, rank, site_rank, share`` for each site's top ``count`` pages."""
    ranked = ranking.ranks.select("id", "rank").join(get_page_sites(pages), "id")
    top_pages = get_top_n_per_group(
        ranked, "site", [quantize_rank("rank", ranking.size).desc(), "id"], count
    )
    totals = ranked.groupBy("site").agg(F.sum("rank").alias("site_rank"))
    return top_pages.join(totals, "site").selectExpr(
        "site AS site_id",
        "position",
        "id",
        "rank",
        "site_rank",
        "try_divide(rank, site_rank) AS share",
    )


def compute_rank_positions(ranking: Ranking, scores: DataFrame) -> DataFrame:
    """Compare each vertex's current position with its position by stored score.

    Returns ``id, rank, position, stored_position, gain``.
    """
    ranks = ranking.ranks.select(
        "id", "rank", quantize_rank("rank", ranking.size).alias("level")
    )
    current = with_rank_positions(ranks, "level").selectExpr(
        "id", "rank", "above + 1 AS position"
    )
    stored = with_rank_positions(
        filter_valid_scores(scores).join(ranks, "id", "left_semi"), "score"
    )
    previous = stored.selectExpr("id", "above + 1 AS stored_position")
    return current.join(previous, "id", "left").withColumn(
        "gain", col("stored_position") - col("position")
    )


def compute_rank_agreement(
    ranking: Ranking, scores: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return one row of ``compared, distance, spearman, top_overlap`` over the vertices with a valid score."""
    ranks = ranking.ranks.select(
        "id", "rank", quantize_rank("rank", ranking.size).alias("level")
    )
    joined = materialize(ranks.join(filter_valid_scores(scores), "id"))
    average_position = "above + (tied + 1) / 2"
    by_rank = with_rank_positions(joined, "level").selectExpr(
        "id",
        "abs(rank - score) AS gap",
        f"{average_position} AS x",
        "ordinal AS x_ordinal",
    )
    by_score = with_rank_positions(joined.select("id", "score"), "score").selectExpr(
        "id", f"{average_position} AS y", "ordinal AS y_ordinal"
    )
    return by_rank.join(by_score, "id").selectExpr(
        "count(*) AS compared",
        "coalesce(sum(gap), 0) AS distance",
        "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)) AS spearman",
        f"count_if(greatest(x_ordinal, y_ordinal) < {top_n}) AS top_overlap",
    )


def compute_site_rank_flow(
    ranking: Ranking,
    edges: DataFrame,
    pages: DataFrame,
    teleport: float = TELEPORT_PROBABILITY,
) -> DataFrame:
    """Sum the damped rank contributions between sites, returning ``src_site, dst_site, edges, flow``.

    The ranking must include ``out_degree``.
    """
    sites = get_page_sites(pages)
    per_edge = ranking.ranks.select(
        "id", ((1 - teleport) * try_divide("rank", "out_degree")).alias("flow")
    )
    with_src = LookupTable.save(per_edge.join(sites, "id")).attach(
        filter_valid_edges(edges), "src", prefix="src_"
    )
    edge_flows = LookupTable(sites).attach(with_src, "dst", prefix="dst_", like=edges)
    return edge_flows.groupBy("src_site", "dst_site").agg(
        F.count("*").alias("edges"), F.sum("src_flow").alias("flow")
    )


def get_top_rank_sources(
    ranking: Ranking, edges: DataFrame, count: int = 3
) -> DataFrame:
    """Return ``dst, position, src, contribution, share`` for each page's top ``count`` sources by contribution.

    The ranking must include ``out_degree``.
    """
    sources = LookupTable(
        ranking.ranks.select("id", "rank", "out_degree"), ranking.size
    )
    contributions = sources.attach(count_edge_copies(edges), "src", like=edges)
    contributions = materialize(
        contributions.selectExpr(
            "dst", "src", "rank * copies / out_degree AS contribution"
        )
    )
    top_sources = get_top_n_per_group(
        contributions,
        "dst",
        [quantize_rank("contribution", ranking.size).desc(), "src"],
        count,
    )
    totals = contributions.groupBy("dst").agg(F.sum("contribution").alias("total"))
    return top_sources.join(totals, "dst").selectExpr(
        "dst",
        "position",
        "src",
        "contribution",
        "try_divide(contribution, total) AS share",
    )
