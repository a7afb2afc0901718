"""Link prediction: estimate which links each page is likely to add.

The model is a mixture of three components: a page links to a globally popular page (``popular``), to a page that
is popular within its own site (``local``), or back to a page that links to it (``returned``). The mixture weights
are fitted by expectation-maximisation on holdout links, which are excluded from the popularity counts.
"""

from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    least,
    lit,
    row_number,
    sort_array,
    struct,
)

from linkrank.functions.chance import seeded_uniform
from linkrank.operators.edges import reverse_edges, simple_graph, build_vertex_table
from linkrank.operators.joins import LookupTable, repeat_rows
from linkrank.operators.labels import get_page_sites
from linkrank.operators.ordering import get_top_n_per_group, with_row_number
from linkrank.scratch import StagedTable, materialize, stage_table
from linkrank.sources.layout import write_and_read_table

HOLDOUT_FRACTION = 0.1
_MAX_FIT_ITERATIONS = 20
_FIT_TOLERANCE = 1e-3
# Maximum out-degree for which a source's targets are collected into one row. Affects only performance.
_TARGETS_IN_A_ROW = 100


class LinkMixtureModel(NamedTuple):
    """Mixture weights: the fraction of new links attributed to each component."""

    popular: float = 1 / 3
    local: float = 1 / 3
    returned: float = 1 / 3

    def save(self, spark: SparkSession, path: str, replace: bool = False) -> None:
        """Write the model as a one-row table."""
        weight_cols = (
            lit(float(weight)).alias(component)
            for component, weight in self._asdict().items()
        )
        write_and_read_table(
            spark.range(0, 1, numPartitions=1).select(*weight_cols), path, replace
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read a saved model."""
        return cls(**spark.read.parquet(path).first().asDict())


def predict_links(
    edges: DataFrame,
    pages: DataFrame,
    model_path: str,
    eval_feed: DataFrame | None = None,
    count: int = 5,
    replace: bool = False,
) -> tuple[DataFrame, dict[str, int]]:
    """Return ``src, position, dst, score`` for each source's top ``count`` new targets among all link endpoints.

    The model is saved and reloaded before scoring. If ``eval_feed``, a feed of later changes, is given, the
    returned metrics hold the model's ``hits`` and the ``baseline_hits`` from recommending the most linked pages.
    The feed is used only for evaluation and never affects the predictions.
    """
    links = materialize(
        simple_graph(edges).drop("copies").sortWithinPartitions("src", "dst")
    )
    links_with_sites = LookupTable(get_page_sites(pages)).attach_to_ends(links, "left")
    links = materialize(
        links_with_sites.selectExpr(
            "src", "dst", "int((src_site = dst_site) IS TRUE) AS inside", "reciprocal"
        )
    )
    fit_model(links, pages).save(edges.sparkSession, model_path, replace)
    model = LinkMixtureModel.load(edges.sparkSession, model_path)

    probabilities = _compute_link_probabilities(links, pages)
    sources = _build_source_links(links, probabilities)
    predictions = materialize(_select_top_targets(sources, probabilities, model, count))
    if eval_feed is None:
        return predictions, {}
    baseline = _select_top_targets(
        sources, probabilities, LinkMixtureModel(1, 0, 0), count
    )
    return predictions, {
        "hits": count_hits(predictions, eval_feed),
        "baseline_hits": count_hits(baseline, eval_feed),
    }


def count_hits(predictions: DataFrame, feed: DataFrame) -> int:
    """Count the predicted links that the change feed adds."""
    return predictions.join(
        feed.filter("op = 'add'").select("src", "dst").distinct(), ["src", "dst"]
    ).count()


def fit_model(links: DataFrame, pages: DataFrame, seed: int = 0) -> LinkMixtureModel:
    """Fit the mixture weights by maximum likelihood on a holdout of the ``src, dst, inside, reciprocal`` links."""
    is_holdout = seeded_uniform(seed, "hidden", "src", "dst") <= HOLDOUT_FRACTION
    observed_links = links.filter(~is_holdout)
    holdout_links = links.filter(is_holdout)
    has_observed_reverse = col("reciprocal") & (
        seeded_uniform(seed, "hidden", "dst", "src") > HOLDOUT_FRACTION
    )
    features = LookupTable(
        _compute_link_probabilities(observed_links, pages).select(
            "id", *LinkMixtureModel._fields
        )
    ).attach_to_ends(holdout_links)
    likelihoods = features.withColumn(
        "linked_back", has_observed_reverse.cast("int")
    ).selectExpr(
        "dst_popular AS popular",
        "inside * dst_local AS local",
        "coalesce(linked_back * src_returned, 0) AS returned",
    )
    examples = stage_table(likelihoods.filter("popular + local + returned > 0"))

    model = LinkMixtureModel()
    for _ in range(_MAX_FIT_ITERATIONS if examples.rows else 0):
        terms = [
            col(component) * weight for component, weight in model._asdict().items()
        ]
        soft_counts = examples.table.agg(
            *(F.sum(term / sum(terms)) for term in terms)
        ).first()
        # Laplace smoothing: one pseudocount per component keeps every weight above 0.
        previous, model = model, LinkMixtureModel(
            *(
                (soft_count + 1) / (examples.rows + len(terms))
                for soft_count in soft_counts
            )
        )
        if (
            max(abs(new - old) for new, old in zip(model, previous, strict=True))
            < _FIT_TOLERANCE
        ):
            break
    return LinkMixtureModel(*(float(f"{weight:.4g}") for weight in model))


def _compute_link_probabilities(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Compute the per-component probabilities for each link endpoint.

    ``popular`` and ``local`` are its probabilities of being chosen as a target. ``returned`` is its probability
    of choosing a given inbound link to reciprocate.
    """
    vertex_stats = materialize(
        build_vertex_table(links, weights=["inside"]).join(
            get_page_sites(pages), "id", "left"
        )
    )
    site_totals = (
        vertex_stats.filter("site IS NOT NULL")
        .groupBy("site")
        .agg(expr("sum(in_inside + 1) AS site_total"))
    )
    return materialize(
        LookupTable.save(site_totals)
        .attach(vertex_stats, "site", "left")
        .selectExpr(
            "id",
            "site",
            "out_degree",
            "out_inside",
            f"in_degree / {max(links.count(), 1)} AS popular",
            "coalesce((in_inside + 1) / site_total, 0) AS local",
            "coalesce(try_divide(1, in_degree), 0) AS returned",
        )
    )


class _SourceLinks(NamedTuple):
    """Links joined with their source's probabilities, split by out-degree.

    ``ordinary`` has one adjacency-list row per low-degree source. ``long`` has one row per link of a high-degree source.
    """

    ordinary: DataFrame
    long: StagedTable


def _build_source_links(links: DataFrame, chances: DataFrame) -> _SourceLinks:
    source_features = chances.selectExpr(
        "id AS src", "site", "popular", "local", "out_degree"
    )
    high_degree_sources = LookupTable.save(
        source_features.filter(col("out_degree") > _TARGETS_IN_A_ROW)
    )
    low_degree_links = (
        high_degree_sources.attach(links, "src", "left")
        .filter("out_degree IS NULL")
        .select(links.columns)
    )
    adjacency_lists = (
        low_degree_links.repartition("src")
        .groupBy("src")
        .agg(
            expr("collect_list(dst) AS targets"),
            expr("collect_list(inside) AS insides"),
            expr("collect_list(reciprocal) AS reciprocals"),
        )
    )
    return _SourceLinks(
        materialize(adjacency_lists.join(source_features, "src")),
        stage_table(high_degree_sources.attach(links, "src")),
    )


def _select_top_targets(
    sources: _SourceLinks, chances: DataFrame, model: LinkMixtureModel, count: int
) -> DataFrame:
    """Select the exact top ``count`` targets per source without scoring all pairs.

    Except for pages that link to the source, a target's score depends only on the target and on whether it is
    in the source's site. The best targets are therefore at the top of the global ranking or the site's ranking.
    Each of the three components contributes its top ``count`` new targets, and no other target can qualify.
    """
    global_score = col("popular") * model.popular
    candidates = _list_heads(sources, chances, lit(0), global_score, count)
    if model.local:
        same_site_score = global_score + col("local") * model.local
        candidates = candidates.union(
            _list_heads(
                sources,
                chances.filter("site IS NOT NULL"),
                col("site"),
                same_site_score,
                count,
            )
        )
    if model.returned:
        candidates = candidates.union(
            _reciprocal_candidates(sources, chances, model, count)
        )
    scored = (
        candidates.repartition("src")
        .groupBy("src", "dst")
        .agg(F.max("score").alias("score"))
    )
    position = row_number().over(
        Window.partitionBy("src").orderBy(desc("score"), "dst")
    )
    return scored.select("src", position.alias("position"), "dst", "score").filter(
        col("position") <= count
    )


def _reciprocal_candidates(
    sources: _SourceLinks, chances: DataFrame, model: LinkMixtureModel, count: int
) -> DataFrame:
    """Return ``src, dst, score`` for each source's top ``count`` pages with an unreciprocated link to it."""
    exploded_links = sources.ordinary.selectExpr(
        "src",
        "popular",
        "local",
        "inline(arrays_zip(targets, insides, reciprocals)) AS (dst, inside, reciprocal)",
    )
    unreciprocated = exploded_links.union(
        sources.long.table.select(exploded_links.columns)
    ).filter("NOT reciprocal")
    base_score = (
        col("popular") * model.popular + col("inside") * col("local") * model.local
    )
    reversed_links = reverse_edges(
        unreciprocated.select("src", "dst", base_score.alias("appeal"))
    )
    candidates = LookupTable(
        chances.filter("out_degree > 0").select("id", "returned")
    ).attach(reversed_links, "src")
    scored = candidates.select(
        "src", "dst", (col("appeal") + col("returned") * model.returned).alias("score")
    )
    return _top_candidates_per_source(scored, count)


def _list_heads(
    sources: _SourceLinks, chances: DataFrame, group: Column, score: Column, count: int
) -> DataFrame:
    """Return ``src, dst, score`` for each source's top ``count`` new targets within its own group."""
    scored_targets = chances.select(group.alias("list"), "id", score.alias("score"))
    top_targets = get_top_n_per_group(
        scored_targets, "list", [desc("score"), "id"], _TARGETS_IN_A_ROW + 1 + count
    )
    top_lists = top_targets.groupBy("list").agg(
        sort_array(collect_list(struct("position", "id", "score"))).alias("head")
    )
    top_lists = LookupTable.save(
        top_lists.selectExpr("list", "head.id AS ids", "head.score AS scores")
    )
    new_targets_expr = f"array_except(slice(ids, 1, size(targets) + 1 + {count}), array_append(targets, src))"
    sources_with_lists = top_lists.attach(
        sources.ordinary.select("src", "targets", group.alias("list")), "list"
    )
    candidates = sources_with_lists.withColumn(
        "dst", explode(F.slice(expr(new_targets_expr), 1, count))
    ).selectExpr(
        "src", "dst", "element_at(scores, int(array_position(ids, dst))) AS score"
    )
    return (
        candidates.union(
            _high_degree_candidates(sources.long.table, scored_targets, group, count)
        )
        if sources.long.rows
        else candidates
    )


def _high_degree_candidates(
    links: DataFrame, scored_targets: DataFrame, group: Column, count: int
) -> DataFrame:
    """Return ``src, dst, score`` for each high-degree source's top ``count`` new targets within its own group.

    Each source scans its group's ranking far enough to skip itself and all of its existing ``links``.
    """
    ranked_targets = with_row_number(
        scored_targets, ["list", desc("score"), "id"], "place"
    )
    group_ranges = LookupTable.save(
        ranked_targets.groupBy("list").agg(
            F.min("place").alias("head"), F.count("*").alias("length")
        )
    )
    out_degrees = (
        links.select("src", group.alias("list"))
        .groupBy("src", "list")
        .agg(F.count("*").alias("taken"))
    )
    offsets = repeat_rows(
        group_ranges.attach(out_degrees, "list"),
        least(col("taken") + 1 + count, "length"),
        "step",
    )
    positions = offsets.selectExpr("src", "head + step AS place")
    candidates = (
        LookupTable(ranked_targets.selectExpr("place", "id AS dst", "score"))
        .attach(positions, "place")
        .drop("place")
    )
    return _top_candidates_per_source(
        candidates.filter("src <> dst").join(links, ["src", "dst"], "anti"), count
    )


def _top_candidates_per_source(candidates: DataFrame, count: int) -> DataFrame:
    return get_top_n_per_group(candidates, "src", [desc("score"), "dst"], count).select(
        "src", "dst", "score"
    )
