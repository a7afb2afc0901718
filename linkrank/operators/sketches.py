"""Estimates from mergeable, fixed-size sketches, for counts that are expensive to compute exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    least,
    lit,
    percentile_approx,
)

from linkrank.operators.balls import ball_index
from linkrank.operators.edges import filter_valid_edges
from linkrank.operators.joins import LookupTable
from linkrank.operators.labels import get_page_sites
from linkrank.operators.rank_step import filter_valid_scores
from linkrank.scratch import checkpointed
from linkrank.validation import require_at_least

TIER_PER_MILLES = (100, 250, 500, 750, 900, 990, 999)


def estimate_score_quantiles(
    scores: DataFrame,
    per_milles: Sequence[int] = TIER_PER_MILLES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Return quantiles of the valid scores as ``per_mille, scores, cutoff``, with rank error up to ``1/accuracy``."""
    cutoffs = percentile_approx(
        "score", [per_mille / 1000 for per_mille in per_milles], accuracy
    )
    summary = filter_valid_scores(scores).agg(
        count("*").alias("scores"), cutoffs.alias("cutoff")
    )
    tiers = arrays_zip(lit(list(per_milles)).alias("per_mille"), "cutoff")
    return summary.select("scores", inline(tiers)).select(
        "per_mille", "scores", "cutoff"
    )


def estimate_site_inlinks(
    edges: DataFrame, pages: DataFrame, precision: int = 13
) -> DataFrame:
    """Return ``site_id, links, linking_pages, linking_sites`` for each site with external in-links.

    ``links`` is exact. The distinct counts come from HyperLogLog sketches of ``2**precision`` buckets.
    """
    edges = filter_valid_edges(edges)
    sites = LookupTable(get_page_sites(pages))
    with_dst_site = sites.attach(edges, "dst", prefix="dst_")
    with_sites = sites.attach(with_dst_site, "src", "left", prefix="src_", like=edges)
    external_links = with_sites.filter("src_site IS DISTINCT FROM dst_site")
    return external_links.groupBy(col("dst_site").alias("site_id")).agg(
        count("*").alias("links"),
        hll_sketch_estimate(hll_sketch_agg("src", precision)).alias("linking_pages"),
        hll_sketch_estimate(hll_sketch_agg("src_site", precision)).alias(
            "linking_sites"
        ),
    )


def supporters(edges: DataFrame, max_hops: int = 3, precision: int = 9) -> DataFrame:
    """Return ``id, within_1 .. within_<max_hops>``, counting the other pages that reach a page within n hops.

    ``within_1`` is exact. For the rest, each page keeps a HyperLogLog sketch of itself and its supporters
    and merges the sketches of its in-neighbours (Boldi, Rosa and Vigna, "HyperANF", 2011).
    """
    require_at_least("clicks", max_hops, 1)
    count_cols = ["within_1"]
    with ball_index(edges, precision) as index:
        state, totals = checkpointed(index.first, size=count("*"))
        for distance in range(2, max_hops + 1):
            sketch = coalesce(hll_union("ball", "received"), "ball")
            merged = (
                index.with_received(state).withColumn("ball", sketch).drop("received")
            )
            supporter_count = (
                least(hll_sketch_estimate("ball"), lit(totals["size"])) - 1
            )
            updated = merged.withColumn(
                f"within_{distance}", greatest(count_cols[-1], supporter_count)
            )
            count_cols.append(f"within_{distance}")
            state, _ = checkpointed(
                updated if distance < max_hops else updated.drop("ball"), state
            )
    return state.select("id", *count_cols)
