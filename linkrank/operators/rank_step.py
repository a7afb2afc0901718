"""The steps of one PageRank iteration as separate operators that can be inspected or recomposed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, explode, lit

from linkrank.functions.scores import TELEPORT_PROBABILITY, damped_rank, is_valid_score
from linkrank.operators.edges import filter_valid_edges
from linkrank.operators.graph import Graph
from linkrank.operators.joins import LookupTable, fits_broadcast
from linkrank.scratch import materialize
from linkrank.validation import require_probability


def assign_uniform_ranks(vertices: DataFrame, num_vertices: int) -> DataFrame:
    """Set every vertex's ``rank`` to ``1/num_vertices``."""
    return vertices.withColumn("rank", lit(1 / max(num_vertices, 1)))


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Return the ``id, score`` rows whose score is non-null, finite and non-negative."""
    return scores.filter(is_valid_score("score")).select("id", "score")


def assign_stored_or_uniform_ranks(graph: Graph, scores: DataFrame) -> DataFrame:
    """Join each vertex with its valid ``score`` and use it as the ``rank``, defaulting to ``1/N``."""
    vertices = assign_uniform_ranks(graph.vertices, graph.size).join(
        filter_valid_scores(scores), "id", "left"
    )
    return vertices.withColumn("rank", coalesce("score", "rank"))


def with_out_degree(ranks: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``out_degree`` to ``id, rank`` rows; it is 0 for an id with no outgoing edges."""
    degrees = (
        filter_valid_edges(edges)
        .groupBy(col("src").alias("id"))
        .agg(count("*").alias("out_degree"))
    )
    return ranks.join(degrees, "id", "left").fillna({"out_degree": 0})


def join_link_ranks(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Inner join edges with ``id, out_degree, rank`` rows on the source, returning ``src, dst, out_degree, rank``."""
    return LookupTable(ranks.select("id", "out_degree", "rank")).attach(
        filter_valid_edges(edges), "src"
    )


def broadcast_join_link_ranks(
    adjacency: DataFrame, ranks: DataFrame, can_broadcast: bool | None = None
) -> DataFrame:
    """Return ``src, dsts, out_degree, rank`` for each adjacency row whose source has a rank.

    If the adjacency lists fit the session's broadcast threshold, they are broadcast to avoid shuffling the
    ranks; otherwise both sides are shuffled. Pass ``can_broadcast`` to reuse an earlier size check.
    """
    if can_broadcast is None:
        can_broadcast = fits_broadcast(adjacency)
    sources = ranks.select(col("id").alias("src"), "rank")
    joined = sources.join(broadcast(adjacency) if can_broadcast else adjacency, "src")
    return joined.select("src", "dsts", "out_degree", "rank")


def compute_edge_contributions(ranked_links: DataFrame) -> DataFrame:
    """Return ``src, dst, out_degree, rank, contribution`` for each edge.

    Accepts the output of ``join_link_ranks`` or ``broadcast_join_link_ranks``.
    """
    target = explode("dsts") if "dsts" in ranked_links.columns else col("dst")
    contribution = col("rank") / col("out_degree")
    return ranked_links.select(
        "src",
        target.alias("dst"),
        "out_degree",
        "rank",
        contribution.alias("contribution"),
    )


def sum_inbound_contributions(contributions: DataFrame) -> DataFrame:
    """Sum contributions by target, returning ``id, inbound`` for each vertex that receives any."""
    return contributions.groupBy(col("dst").alias("id")).agg(
        F.sum("contribution").alias("inbound")
    )


def left_join_inbound(vertices: DataFrame, inbound: DataFrame) -> DataFrame:
    """Add ``inbound`` to every vertex, defaulting to 0. Ids not in ``vertices``, such as a sentinel, are dropped."""
    return vertices.join(inbound, "id", "left").withColumn(
        "inbound", coalesce("inbound", lit(0.0))
    )


def dangling_mass(ranks: DataFrame, copies: int = 1) -> DataFrame:
    """Return one row with the total rank at ``out_degree`` 0 across ``copies`` identical copies of the graph."""
    total = coalesce(F.sum("rank"), lit(0.0)) * copies
    return ranks.filter(col("out_degree") == 0).agg(total.alias("dangling_mass"))


def apply_damped_update(
    inbound: DataFrame,
    mass: float,
    num_vertices: int,
    teleport: float = TELEPORT_PROBABILITY,
) -> DataFrame:
    """Compute ``rank`` from each row's ``inbound``, distributing the dangling ``mass`` uniformly."""
    require_probability("teleport", teleport)
    share = 1 / max(num_vertices, 1)
    return inbound.withColumn(
        "rank", damped_rank(col("inbound"), mass * share, share, teleport)
    )


def explain_step(
    graph: Graph, scores: DataFrame, teleport: float = TELEPORT_PROBABILITY
) -> DataFrame:
    """Run one iteration from stored scores and return its terms: ``id, previous, inbound, dangling_mass, rank``."""
    ranks = materialize(
        assign_stored_or_uniform_ranks(graph, scores).select("id", "out_degree", "rank")
    )
    mass = dangling_mass(ranks).first()[0]
    inbound = sum_inbound_contributions(
        compute_edge_contributions(join_link_ranks(graph.edges, ranks))
    )
    terms = left_join_inbound(
        ranks.select("id", col("rank").alias("previous")), inbound
    )
    return apply_damped_update(
        terms.withColumn("dangling_mass", lit(mass)), mass, graph.size, teleport
    )
