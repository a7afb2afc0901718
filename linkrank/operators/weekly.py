"""PageRank over end-of-week snapshots of the graph."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, struct, when

from linkrank.functions.scores import DEFAULT_ITERATIONS
from linkrank.functions.times import week_start
from linkrank.operators.changes import PAIR, is_change
from linkrank.operators.edges import count_edge_copies
from linkrank.operators.graph import Graph
from linkrank.operators.pagerank import Surfer, rank_graph
from linkrank.scratch import materialize
from linkrank.session import size_tasks_for_narrow_rows


def compute_weekly_ranks(
    edges: DataFrame,
    listed_vertices: DataFrame | None,
    change_feed: DataFrame,
    weeks: Sequence[datetime.date],
    iterations: int = DEFAULT_ITERATIONS,
) -> dict[datetime.date, DataFrame]:
    """Return ``id, rank`` as of the end of each of a small number of weeks, keyed by the week's Monday.

    The snapshots are nearly identical, so they are stored as one edge table with a weight column per week and
    ranked in the same passes. A vertex receives no rank in a week in which it does not exist.
    """
    names = {week: f"week_{i}" for i, week in enumerate(weeks)}
    with size_tasks_for_narrow_rows(edges.sparkSession):
        edge_counts = materialize(_count_weekly_edges(edges, change_feed, names))
    graph = Graph.build(edge_counts, listed_vertices, weights=list(names.values()))
    exists = {
        name: expr(f"listed OR in_{name} + out_{name} > 0") for name in names.values()
    }
    vertex_counts = graph.vertices.agg(
        *(count_if(condition).alias(name) for name, condition in exists.items())
    ).first()
    shares = {
        f"share_{name}": condition.cast("int") / max(vertex_counts[name], 1)
        for name, condition in exists.items()
    }
    surfers = [
        Surfer(
            f"rank_{name}", weight=name, start=share, jump_to=share, dangling_to=share
        )
        for name, share in zip(exists, shares, strict=True)
    ]
    graph = graph.with_vertices(graph.vertices.withColumns(shares))
    ranks = rank_graph(graph, iterations, surfers, keep=list(shares)).ranks
    return {
        week: ranks.filter(f"share_{name} > 0").selectExpr("id", f"rank_{name} AS rank")
        for week, name in names.items()
    }


def _count_weekly_edges(
    edges: DataFrame, change_feed: DataFrame, names: dict[datetime.date, str]
) -> DataFrame:
    """Return one row per ``src, dst`` pair, with a column for its edge count at the end of each week."""
    changes = change_feed.filter(is_change()).withColumn(
        "week", week_start("changed_at")
    )
    change = struct("changed_at", "change_id", "op")
    latest_ops = changes.groupBy(*PAIR).agg(
        *(
            F.max(when(col("week") <= week, change))["op"].alias(name)
            for week, name in names.items()
        )
    )
    count_exprs = (
        f"CASE {name} WHEN 'add' THEN coalesce(copies, 1) WHEN 'remove' THEN 0 ELSE coalesce(copies, 0) END {name}"
        for name in names.values()
    )
    return (
        count_edge_copies(edges)
        .join(latest_ops, PAIR, "full")
        .selectExpr(*PAIR, *count_exprs)
    )
