"""Profiling statistics for inspecting a graph before ranking it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, zeroifnull

from linkrank.operators.edges import build_vertex_table


def profile_graph(
    edges: DataFrame, listed_vertices: DataFrame | None = None
) -> DataFrame:
    """Return one row of exact counts: graph size, null endpoints, duplicates, dangling vertices and maximum degrees."""
    pair_counts = edges.groupBy("src", "dst").count()
    edge_counts = pair_counts.selectExpr(
        "sum(count) AS raw_rows",
        "sum(count) FILTER (WHERE src IS NULL OR dst IS NULL) AS null_rows",
        "sum(count) FILTER (WHERE src IS NOT NULL AND dst IS NOT NULL) AS edges",
        "count(src, dst) AS distinct_edges",
        "sum(count) FILTER (WHERE src = dst) AS self_loops",
    )
    vertex_counts = build_vertex_table(edges, listed_vertices).selectExpr(
        "count(*) AS vertices",
        "count_if(NOT listed) AS unlisted",
        "count_if(out_degree = 0) AS dangling",
        "count_if(in_degree = 0) AS no_inbound",
        "count_if(in_degree = 0 AND out_degree = 0) AS isolated",
        "max(in_degree) AS max_in_degree",
        "max(out_degree) AS max_out_degree",
    )
    all_counts = edge_counts.unionByName(vertex_counts, allowMissingColumns=True)
    return all_counts.agg(
        *(zeroifnull(F.max(column)).alias(column) for column in all_counts.columns)
    )


def compute_degree_distribution(
    edges: DataFrame, listed_vertices: DataFrame | None = None
) -> DataFrame:
    """Return ``direction, degree, vertices, share_at_least`` for each distinct in-degree and out-degree."""
    degrees = build_vertex_table(edges, listed_vertices).selectExpr(
        "stack(2, 'in', in_degree, 'out', out_degree) AS (direction, degree)"
    )
    histogram = degrees.groupBy("direction", "degree").agg(count("*").alias("vertices"))
    # E edges allow only sqrt(2 * E) distinct degrees, so these window partitions are small for any graph.
    direction_window = Window.partitionBy("direction")
    cumulative_count = F.sum("vertices").over(direction_window.orderBy(desc("degree")))
    return histogram.withColumn(
        "share_at_least", cumulative_count / F.sum("vertices").over(direction_window)
    )
