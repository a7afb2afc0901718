"""Periodic refresh of a stored rank table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from linkrank.functions.scores import DEFAULT_ITERATIONS
from linkrank.operators.changes import apply_changes
from linkrank.operators.graph import Graph
from linkrank.operators.pagerank import Surfer, rank_graph
from linkrank.scratch import stage_table
from linkrank.sources.versions import VersionStore
from linkrank.validation import require_unit_sum

# Relative tolerance for rank differences caused by floating-point summation order between runs on the same graph.
_RANK_TOLERANCE = 1e-11


def refresh_rank_table(
    rank_table: VersionStore,
    edges: DataFrame,
    feed: DataFrame,
    extra_vertices: DataFrame | None = None,
    iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Apply a change feed to the edges, rank the new graph and merge the ranks into ``rank_table``."""
    updated_edges = stage_table(apply_changes(edges, feed))
    ranking = rank_graph(
        Graph.build(updated_edges.table, extra_vertices, ["copies"]),
        iterations,
        [Surfer(weight="copies")],
    )
    updated_edges.discard()
    return merge_ranks(rank_table, ranking.ranks)


def merge_ranks(rank_table: VersionStore, ranks: DataFrame) -> DataFrame:
    """Merge ``id, rank`` rows into an ``id, score`` table and return ``id, action, rank``.

    ``action`` is ``insert``, ``update`` or ``delete``. Raises ``DataError`` without publishing if the ranks do
    not sum to 1. No new version is published if the ranks are unchanged.
    """
    existing = rank_table.latest().withColumn("stored", lit(True))
    action = (
        when(col("stored").isNull(), "insert")
        .when(col("rank").isNull(), "delete")
        .otherwise("update")
    )
    is_unchanged = F.abs(col("rank") - col("score")) <= _RANK_TOLERANCE * col("rank")
    merged = stage_table(
        ranks.join(existing, "id", "full").select(
            "id", action.alias("action"), "rank", "score"
        ),
        rank_sum=F.sum("rank"),
        unchanged=count_if(is_unchanged),
    )
    if merged.totals["rank_sum"] is not None:
        require_unit_sum(merged.totals["rank_sum"])
    if merged.totals["unchanged"] < merged.rows:
        rank_table.publish(
            merged.table.filter("action <> 'delete'").selectExpr("id", "rank AS score")
        )
    return merged.table.drop("score")
