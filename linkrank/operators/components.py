"""Weakly and strongly connected components."""

from collections.abc import Callable
from functools import partial, reduce
from itertools import count

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from linkrank.functions.chance import draw
from linkrank.operators import small_components
from linkrank.operators.edges import (
    to_undirected_edges,
    deduplicate_links,
    reverse_edges,
    simple_graph,
    filter_valid_edges,
    build_vertex_table,
)
from linkrank.operators.joins import LookupTable
from linkrank.operators.link_index import LinkIndex, index_links
from linkrank.operators.ordering import with_group_size
from linkrank.operators.pointers import follow_pointers
from linkrank.scratch import StagedTable, checkpointed, materialize, stage_table
from linkrank.session import estimate_partition_count

MAX_LOCAL_LINKS = 200_000

_LINKS_PER_BATCH = 10_000
_MAX_SEARCH_HOPS = 24
_MIN_SEARCH_GROWTH = 0.01
_PIVOT_PRIORITY = -(2**63)


def weak_components(edges: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """Return ``id, component, component_size``, labelling each weak component with its smallest id."""
    members = (
        build_vertex_table(edges, listed)
        .select("id")
        .join(find_component_roots(edges).table, "id", "left")
    )
    members = materialize(members.selectExpr("id", "coalesce(root, id) AS component"))
    return with_group_size(members, "component", "component_size")


def find_component_roots(edges: DataFrame) -> LookupTable:
    """Return ``id, root`` for every vertex except the smallest in each weak component.

    Every vertex hooks onto its smallest neighbour, the resulting trees are contracted to their roots, and
    this repeats on the contracted graph. Two such passes at least halve the graph, regardless of its diameter.
    """
    remaining_edges = (
        filter_valid_edges(edges).filter("src <> dst").select("src", "dst")
    )
    contractions = []
    while True:
        parents = remaining_edges.groupBy(greatest("src", "dst")).agg(
            F.min(least("src", "dst"))
        )
        roots = LookupTable(
            follow_pointers(parents.toDF("id", "parent")).select("id", "root")
        )
        contractions.append(roots)
        contracted = stage_table(
            to_undirected_edges(_contract_edges(remaining_edges, roots))
        )
        if not contracted.rows:
            return reduce(_compose_root_mappings, reversed(contractions))
        remaining_edges = contracted.table


def _contract_edges(edges: DataFrame, roots: LookupTable) -> DataFrame:
    with_roots = roots.attach_to_ends(edges, "left")
    return with_roots.selectExpr(
        "coalesce(src_root, src) AS src", "coalesce(dst_root, dst) AS dst"
    )


def _compose_root_mappings(later: LookupTable, earlier: LookupTable) -> LookupTable:
    """Return the ``id, root`` mapping that applies ``earlier`` and then ``later``."""
    remapped = later.attach(earlier.table, "root", "left", prefix="final_")
    return LookupTable.save(
        later.table.union(remapped.selectExpr("id", "coalesce(final_root, root)"))
    )


def strong_components(
    edges: DataFrame,
    listed: DataFrame | None = None,
    max_local_links: int = MAX_LOCAL_LINKS,
) -> DataFrame:
    """Return ``id, component, component_size, trap, region``, labelling each strong component with its smallest id.

    A ``trap`` has an internal edge and no outgoing edges, so it accumulates rank. ``region`` classifies a vertex
    relative to the largest component: ``core``, ``in`` if it reaches the core, ``out`` if the core reaches it, or
    ``other`` (Broder et al., "Graph Structure in the Web", 2000).

    Pages on short cycles through the best-connected page are contracted first, which removes most links of a crawl
    from later steps. Reciprocally linked pages are also contracted, so bidirectional paths add no further cost.
    Large components are then found by label propagation, and the many small subgraphs left are solved locally in
    tasks, as in the Multistep method (Slota, Rajamanickam and Madduri, 2014).
    """
    degrees = stage_table(
        build_vertex_table(edges, listed), edges=zeroifnull(F.sum("out_degree"))
    )
    top_vertex = degrees.table.orderBy(
        expr("double(in_degree) * out_degree").desc(), "id"
    ).first()
    seed_id = top_vertex.id if top_vertex else 0
    seed_members, remaining_edges = _contract_pivot_component(
        seed_id,
        edges,
        estimate_partition_count(edges.sparkSession, degrees.totals["edges"]),
    )
    simple_edges = materialize(simple_graph(remaining_edges).drop("copies"))
    reciprocal_roots = find_component_roots(
        simple_edges.filter("reciprocal AND src < dst")
    )
    pivot = (
        reciprocal_roots.table.filter(col("id") == seed_id).select("root").first()
        or [seed_id]
    )[0]
    roots = reciprocal_roots.table.union(
        seed_members.filter(col("id") != seed_id).select("id", lit(pivot))
    )
    vertices = degrees.table.select("id", "out_degree").join(roots, "id", "left")
    vertices = materialize(vertices.withColumn("root", coalesce("root", "id")))
    links = stage_table(
        deduplicate_links(_contract_edges(simple_edges, reciprocal_roots))
    )
    pivot_labels = _label(links, partial(_build_vertex_priority, pivot))
    members = _label_components(
        vertices,
        LookupTable.save(_find_strong_components(links, pivot_labels, max_local_links)),
    )

    core_vertex = members.orderBy(
        desc("component_size"), "component", col("id") != pivot, "id"
    ).first()
    pivot_is_in_core = core_vertex is None or core_vertex.id == pivot
    core_labels = (
        pivot_labels
        if pivot_is_in_core
        else _label(links, partial(_build_vertex_priority, core_vertex.id))
    )
    region = (
        when(
            col("component") == (core_vertex.component if core_vertex else pivot),
            "core",
        )
        .when(col("descendant") == _PIVOT_PRIORITY, "in")
        .when(col("ancestor") == _PIVOT_PRIORITY, "out")
        .otherwise("other")
    )
    labelled = LookupTable(core_labels).attach(
        _with_trap_flag(members, links.table), "root", "left", like=members
    )
    return labelled.select(
        "id", "component", "component_size", "trap", region.alias("region")
    )


def _contract_pivot_component(
    seed_id: int, edges: DataFrame, partitions: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ids known to share ``seed_id``'s component, and the edges left after contracting them into it."""
    links = filter_valid_edges(edges).select("src", "dst")
    with index_links(links, partitions) as forward, index_links(
        reverse_edges(links), partitions
    ) as backward:
        start = edges.sparkSession.range(0, 1, numPartitions=1).select(
            lit(seed_id).cast("bigint").alias("id")
        )
        members = stage_table(
            _find_reachable_ids(start, forward).join(
                _find_reachable_ids(start, backward), "id"
            )
        )
        remaining_edges = materialize(
            forward.not_from(members.table).unionByName(
                reverse_edges(backward.not_from(members.table))
            )
        )
    roots = LookupTable(
        members.table.withColumn("root", lit(seed_id).cast("bigint")), members.rows
    )
    return members.table, _contract_edges(remaining_edges, roots)


def _find_reachable_ids(start: DataFrame, index: LinkIndex) -> DataFrame:
    """Find ids reachable from ``start`` by breadth-first search, following each link once.

    The search stops early once the frontier is small, leaving the remaining vertices to label propagation.
    """
    visited, frontier, visited_count = start, start, 1
    for _ in range(_MAX_SEARCH_HOPS):
        candidates = visited.selectExpr("id", "true AS old").union(
            index.send(frontier).selectExpr("dst", "false")
        )
        discovered = stage_table(
            candidates.groupBy("id")
            .agg(bool_or("old").alias("old"))
            .filter("NOT old")
            .select("id")
        )
        visited = visited.union(discovered.table)
        frontier = discovered.table
        visited_count = visited_count + discovered.rows
        if discovered.rows <= _MIN_SEARCH_GROWTH * visited_count:
            break
    return visited


def _label_components(vertices: DataFrame, root_components: LookupTable) -> DataFrame:
    """Return ``id, root, out_degree, component, component_size`` for every vertex.

    ``root_components`` is the result of ``_find_strong_components`` for the roots.
    """
    assigned = materialize(
        root_components.attach(vertices, "root", "left").withColumn(
            "member", coalesce("member", "root")
        )
    )
    component_stats = assigned.groupBy("member").agg(
        F.min("id").alias("component"), F.count("*").alias("component_size")
    )
    labelled = LookupTable.save(component_stats).attach(assigned, "member")
    return materialize(
        labelled.select("id", "root", "out_degree", "component", "component_size")
    )


def _with_trap_flag(members: DataFrame, links: DataFrame) -> DataFrame:
    """Add the ``trap`` flag. If a component has no outgoing links, any out-edge of its vertices is internal."""
    labelled_links = LookupTable(members.select("id", "component")).attach_to_ends(
        links
    )
    non_sink_components = (
        labelled_links.filter("src_component <> dst_component")
        .selectExpr("src_component", "true AS leaks")
        .distinct()
    )
    flagged = LookupTable.save(non_sink_components).attach(members, "component", "left")
    return flagged.withColumn("trap", expr("leaks IS NULL AND out_degree > 0"))


def _find_strong_components(
    links: StagedTable, labels: DataFrame, max_local_links: int
) -> DataFrame:
    """Return ``id, member``, mapping vertices to their strong component's representative. Singletons may be omitted.

    A vertex whose minimum ancestor is also its minimum descendant is in that vertex's component. The rest are
    grouped by label into subgraphs, which no cycle leaves. Subgraphs of up to ``max_local_links`` links are
    solved locally in tasks. Larger ones are relabelled with new random priorities, which splits them further.
    """
    cloudpickle.register_pickle_by_value(small_components)
    assignments = []
    for attempt in count():
        resolved = labels.filter("ancestor = descendant").select("id", "ancestor")
        representatives = LookupTable.save(
            resolved.groupBy("ancestor").agg(F.min("id").alias("member"))
        )
        assignments.append(
            representatives.attach(resolved, "ancestor").select("id", "member")
        )

        labelled_links = LookupTable(
            labels.filter("ancestor <> descendant")
        ).attach_to_ends(links.table)
        same_label_links = labelled_links.filter(
            "src_ancestor = dst_ancestor AND src_descendant = dst_descendant"
        )
        subgraphs = stage_table(
            same_label_links.select(
                "src", "dst", xxhash64("src_ancestor", "src_descendant").alias("piece")
            )
        )
        with_sizes = with_group_size(subgraphs.table, "piece", "size")
        batch_id = pmod("piece", 1 + subgraphs.rows // _LINKS_PER_BATCH).alias("bundle")
        batches = (
            with_sizes.filter(col("size") <= max_local_links)
            .select("src", "dst", batch_id)
            .groupBy("bundle")
        )
        assignments.append(
            batches.applyInArrow(
                small_components.label_components, "id BIGINT, member BIGINT"
            )
        )

        links = stage_table(
            with_sizes.filter(col("size") > max_local_links).select("src", "dst")
        )
        if not links.rows:
            break
        labels = _label(links, partial(draw, attempt, "order"))
    return reduce(DataFrame.union, assignments)


def _build_vertex_priority(pivot: int, vertex: Column) -> Column:
    """Build a pseudorandom vertex priority in which the pivot sorts first."""
    pivot_hash = draw(0, "pivot", lit(pivot).cast("bigint"))
    return draw(0, "pivot", vertex).bitwiseXOR(pivot_hash.bitwiseXOR(_PIVOT_PRIORITY))


def _label(links: StagedTable, place: Callable[[Column], Column]) -> DataFrame:
    """Return ``id, ancestor, descendant``: the minimum priority among each linked vertex's ancestors and descendants.

    ``place`` must map ids one-to-one to 64-bit priorities, as a 64-bit hash of a 64-bit number does. Labels
    propagate along links, and each vertex also adopts its label's label (pointer jumping). With random priorities,
    a label traverses a directed path in a logarithmic number of steps.
    """
    forward_links = links.table.withColumn("forward", lit(True))
    bidirectional_links = forward_links.union(
        forward_links.selectExpr("dst", "src", "false")
    )
    priority = place(col("id"))
    ids = bidirectional_links.select(col("src").alias("id")).distinct()
    initial_cols = {
        "ancestor": priority,
        "descendant": priority,
        "new_ancestor": lit(True),
        "new_descendant": lit(True),
    }
    state = stage_table(ids.withColumns(initial_cols))
    with index_links(
        bidirectional_links, estimate_partition_count(ids.sparkSession, 2 * links.rows)
    ) as index:
        has_changes = state.rows > 0
        while has_changes:
            label_lookup = LookupTable(
                state.table.select(priority, "ancestor", "descendant"), state.rows
            )
            candidates = _propagate_labels(state.table, index)
            if not label_lookup.is_small:
                # A label can become a hot key in a single step, so the candidates themselves must be sampled for skew.
                candidates, _ = checkpointed(candidates)
            updated = stage_table(
                _shortcut_labels(candidates, label_lookup),
                changing=expr("bool_or(new_ancestor OR new_descendant)"),
            )
            state.discard()
            state, has_changes = updated, updated.totals["changing"]
    return state.table.select("id", "ancestor", "descendant")


def _propagate_labels(labels: DataFrame, index: LinkIndex) -> DataFrame:
    """Add ``above`` and ``below``: the minimum of a vertex's own labels and its neighbours' updated labels."""
    messages = index.send(labels.filter("new_ancestor OR new_descendant")).filter(
        "if(forward, new_ancestor, new_descendant)"
    )
    min_labels = messages.groupBy(col("dst").alias("id")).agg(
        expr("min(if(forward, ancestor, NULL)) AS above"),
        expr("min(if(forward, NULL, descendant)) AS below"),
    )
    return labels.join(min_labels.hint("shuffle_hash"), "id", "left").selectExpr(
        "id",
        "ancestor",
        "descendant",
        "least(ancestor, above) AS above",
        "least(descendant, below) AS below",
    )


def _shortcut_labels(candidates: DataFrame, known: LookupTable) -> DataFrame:
    """Replace each candidate label with the label of the vertex it refers to, and flag the labels that changed."""
    joined = known.attach(
        known.attach(candidates, "above", prefix="above_"),
        "below",
        prefix="below_",
        like=candidates,
    )
    return joined.selectExpr(
        "id",
        "above_ancestor AS ancestor",
        "below_descendant AS descendant",
        "above_ancestor < ancestor AS new_ancestor",
        "below_descendant < descendant AS new_descendant",
    )
