"""Triangle counts and clustering coefficients."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, collect_list, count, explode, expr

from linkrank.operators.edges import to_undirected_edges
from linkrank.operators.joins import LookupTable
from linkrank.scratch import materialize, stage_table


def count_triangles(edges: DataFrame) -> DataFrame:
    """Return ``id, neighbours, triangles, clustering`` for each page with a neighbour, ignoring edge direction.

    Each undirected edge is stored once, at its lower-degree endpoint (Schank and Wagner, 2005). With ``m``
    edges, no adjacency list is then longer than ``sqrt(2 * m)``, and a hub's is nearly empty. Each triangle is
    found once, by intersecting the adjacency lists of an edge's endpoints.
    """
    undirected_edges = materialize(to_undirected_edges(edges))
    endpoints = undirected_edges.select(explode(array("src", "dst")).alias("id"))
    degrees = stage_table(endpoints.groupBy("id").agg(count("*").alias("neighbours")))
    with_degrees = LookupTable(degrees.table, degrees.rows).attach_to_ends(
        undirected_edges
    )
    oriented_edges = with_degrees.selectExpr(
        "if(src_neighbours <= dst_neighbours, src, dst) AS low",
        "if(src_neighbours <= dst_neighbours, dst, src) AS high",
    )
    adjacency = stage_table(
        oriented_edges.groupBy("low").agg(collect_list("high").alias("higher"))
    )

    exploded = adjacency.table.withColumn("middle", explode("higher"))
    adjacency_pairs = LookupTable(adjacency.table, adjacency.rows).attach(
        exploded, "middle", prefix="middle_"
    )
    triangles = adjacency_pairs.selectExpr(
        "low", "middle", "explode(array_intersect(higher, middle_higher)) high"
    )
    triangle_vertices = triangles.select(
        explode(array("low", "middle", "high")).alias("id")
    )
    counts = triangle_vertices.groupBy("id").agg(count("*").alias("triangles"))
    vertex_stats = degrees.table.join(counts, "id", "left").fillna({"triangles": 0})
    clustering = expr(
        "if(neighbours = 1, 0, 2 * triangles / (double(neighbours) * (neighbours - 1)))"
    )
    return vertex_stats.withColumn("clustering", clustering)
