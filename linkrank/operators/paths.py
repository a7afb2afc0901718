"""Graph traversal operators for paths of unbounded length.

Traversal costs one Spark job per step. These operators first contract *non-branching paths*, whose vertices
each have only one possible next hop, so the cost of a chain is logarithmic in its length. The remaining steps
write only their frontier.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id

from linkrank.operators.edges import (
    deduplicate_links,
    filter_valid_edges,
    build_vertex_table,
)
from linkrank.operators.frontier import LayeredAggregate
from linkrank.operators.joins import LookupTable
from linkrank.operators.link_index import index_links
from linkrank.operators.ordering import with_group_size
from linkrank.operators.pointers import follow_pointers
from linkrank.scratch import materialize, stage_table
from linkrank.session import estimate_partition_count
from linkrank.validation import require_at_least


def discover_chains(edges: DataFrame) -> DataFrame:
    """Return ``id, head, position, chain_length, is_ring`` for each vertex on a chain or ring (a cyclic chain).

    A chain consists of distinct edges that are both their source's only out-edge and their target's only in-edge.
    The head of a ring is its smallest id.
    """
    edges = filter_valid_edges(edges)
    chain_edges = _find_single_neighbour_edges(edges, "src", "dst").join(
        _find_single_neighbour_edges(edges, "dst", "src"), ["src", "dst"]
    )
    resolved = follow_pointers(chain_edges.selectExpr("dst AS id", "src AS parent"))
    members = resolved.selectExpr(
        "id",
        "root AS head",
        "if(id = root, 1, distance + 1) AS position",
        "NOT rooted AS is_ring",
    )
    heads = resolved.filter("rooted AND distance = 1").selectExpr(
        "root AS id", "root", "1L", "false"
    )
    with_lengths = with_group_size(members.union(heads), "head", "chain_length")
    return with_lengths.select("id", "head", "position", "chain_length", "is_ring")


def compute_link_depth(
    edges: DataFrame, listed_vertices: DataFrame | None, entries: DataFrame
) -> DataFrame:
    """Return ``id, hops, entry_id`` with each vertex's distance from the nearest ``id`` in ``entries``.

    Ties are broken by the smallest entry id. ``hops`` and ``entry_id`` are null for unreachable vertices.
    """
    vertices = materialize(build_vertex_table(edges, listed_vertices).select("id"))
    entries = materialize(vertices.join(entries.select("id").distinct(), "id"))
    links = materialize(deduplicate_links(edges))
    reachable = _find_nearest_entries(
        links.selectExpr("*", "1L AS length").union(
            _build_shortcut_edges(links, entries)
        ),
        entries,
    )
    return vertices.join(reachable, "id", "left").selectExpr(
        "id", "int(hops) AS hops", "entry_id"
    )


def _build_shortcut_edges(links: DataFrame, entries: DataFrame) -> DataFrame:
    """Return ``src, dst, length`` edges from the start of each one-way or two-way non-branching path to its vertices.

    A shortest path never backtracks, so if a link's source has only one in-edge besides the reverse link, that
    edge must precede it. Following these predecessor pointers leads to the start of the non-branching path.
    """
    in_edge_stats = links.groupBy("dst").agg(
        F.min("src").alias("low"), F.max("src").alias("high"), count("*").alias("ways")
    )
    low_in_degree = in_edge_stats.filter("ways <= 2").join(
        entries.toDF("dst"), "dst", "anti"
    )
    low_in_degree = LookupTable.save(
        low_in_degree.withColumn("number", 2 * monotonically_increasing_id())
    )
    in_edges = low_in_degree.table.selectExpr(
        "dst", "number", "posexplode(array_distinct(array(low, high))) AS (side, src)"
    )
    in_edges = in_edges.selectExpr("number + side AS id", "src", "dst")

    chain_edges = low_in_degree.attach(in_edges, "src", prefix="up_").filter(
        "up_ways - int(dst IN (up_low, up_high)) = 1"
    )
    resolved = follow_pointers(
        chain_edges.selectExpr("id", "up_number + int(dst = up_low) AS parent")
    ).filter("rooted")
    shortcuts = (
        LookupTable(in_edges.select("id", "src"))
        .attach(resolved, "root")
        .join(in_edges.select("id", "dst"), "id")
    )
    return shortcuts.selectExpr("src", "dst", "distance + 1 AS length")


def _find_nearest_entries(links: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute multi-source shortest paths, relaxing the frontier's ``src, dst, length`` links until convergence."""
    links = stage_table(links)
    paths = LayeredAggregate(path="min")
    step = 0
    with index_links(
        links.table,
        estimate_partition_count(entries.sparkSession, links.rows + entries.count()),
    ) as index:
        candidates = paths.add(
            entries.selectExpr(
                "id", "struct(0L AS hops, id AS entry_id, 0 AS step) AS path"
            )
        )
        while candidates is not None:
            # Earlier steps sort first, so a candidate replaces the known path only if it is strictly better.
            frontier = candidates.filter(col("path.step") == step)
            extended_path_expr = "struct(path.hops + length AS hops, path.entry_id, path.step + 1 AS step) AS path"
            candidates, step = (
                paths.add(
                    index.send(frontier).selectExpr("dst AS id", extended_path_expr)
                ),
                step + 1,
            )
    return paths.totals().select("id", "path.hops", "path.entry_id")


def peel_dead_ends(
    edges: DataFrame, listed_vertices: DataFrame | None = None, patience: int = 12
) -> DataFrame:
    """Iteratively remove vertices without out-edges and return ``id, removed_in, remaining_out_degree``.

    ``removed_in`` is the one-based removal round (wave). It is null for a vertex that can reach a cycle.

    A path can be contracted once its side branches are removed. If peeling has not converged after ``patience``
    steps, that many rounds are applied and it restarts on the remaining subgraph. This affects only performance.
    """
    require_at_least("patience", patience, 1)
    edges = filter_valid_edges(edges).select("src", "dst")
    partial_results = []
    while True:
        peeled, converged = _run_peel_steps(edges, listed_vertices, patience)
        if not converged:
            peeled = materialize(peeled)
            is_removed = expr(f"(removed_in <= {patience}) IS TRUE")
            listed_vertices = peeled.filter(~is_removed).select("id")
            edges = materialize(LookupTable(listed_vertices).attach(edges, "dst"))
            peeled = peeled.filter(is_removed)
        partial_results.append(
            peeled.withColumn(
                "removed_in", col("removed_in") + patience * len(partial_results)
            )
        )
        if converged:
            return reduce(DataFrame.union, partial_results)


def _run_peel_steps(
    edges: DataFrame, listed_vertices: DataFrame | None, max_steps: int
) -> tuple[DataFrame, bool]:
    """Return the ``peel_dead_ends`` result after at most ``max_steps`` steps, and whether it converged.

    Each step completes at least one removal round.
    """
    chains = follow_pointers(
        _find_single_neighbour_edges(edges, "src", "dst").toDF("id", "parent")
    )
    annotated_edges = LookupTable(chains).attach_to_ends(edges, "left")
    reversed_shortcuts = annotated_edges.filter(
        "src_root IS NULL AND coalesce(dst_rooted, true)"
    ).selectExpr(
        "coalesce(dst_root, dst) AS src",
        "src AS dst",
        "coalesce(dst_distance, 0) + 1 AS length",
    )
    non_chain_vertices = (
        build_vertex_table(edges, listed_vertices)
        .select("id", "out_degree")
        .join(chains, "id", "left_anti")
    )
    peeled, converged = _compute_removal_waves(
        reversed_shortcuts, materialize(non_chain_vertices), max_steps
    )

    removed = LookupTable(peeled.filter("remaining = 0").select("id", "wave"))
    out_degrees = edges.groupBy(col("src").alias("id")).count()
    chain_vertices = removed.attach(chains, "root", "left").join(out_degrees, "id")
    chain_vertices = chain_vertices.selectExpr(
        "id", "if(wave IS NULL, count, 0) AS remaining", "wave + distance AS wave"
    )
    columns = [
        "id",
        "int(if(remaining = 0, wave, NULL)) AS removed_in",
        "remaining AS remaining_out_degree",
    ]
    return peeled.union(chain_vertices).selectExpr(*columns), converged


def _compute_removal_waves(
    reversed_links: DataFrame, vertices: DataFrame, max_steps: int
) -> tuple[DataFrame, bool]:
    """Return ``id, remaining, wave`` and whether it converged. A vertex is removed one round after its last target."""
    links = stage_table(reversed_links)
    state = LayeredAggregate(remaining="sum", wave="max")
    with index_links(
        links.table,
        estimate_partition_count(vertices.sparkSession, links.rows + vertices.count()),
    ) as index:
        updated = state.add(
            vertices.selectExpr("id", "out_degree AS remaining", "1L AS wave")
        )
        for _ in range(max_steps):
            if updated is None:
                break
            removed_links = index.send(updated.filter("remaining = 0"))
            updated = state.add(
                removed_links.selectExpr(
                    "dst AS id", "-1L AS remaining", "wave + length AS wave"
                )
            )
    return materialize(state.totals()), updated is None


def _find_single_neighbour_edges(
    edges: DataFrame, vertex_col: str, neighbour_col: str
) -> DataFrame:
    """Return ``<vertex_col>, <neighbour_col>`` for each vertex with exactly one distinct ``neighbour_col`` value."""
    neighbour_bounds = edges.groupBy(vertex_col).agg(
        F.min(neighbour_col).alias(neighbour_col), F.max(neighbour_col).alias("largest")
    )
    return neighbour_bounds.filter(col(neighbour_col) == col("largest")).drop("largest")
