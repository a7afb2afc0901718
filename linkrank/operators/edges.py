"""Edge table transformations and derived graph representations.

An *edge* is a ``src, dst`` row with non-null endpoints, including duplicates and self-loops. A *link* is a
deduplicated edge that is not a self-loop.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from linkrank.operators.joins import LookupTable, find_hot_keys, build_salt_hash
from linkrank.operators.packed_rows import packed_totals
from linkrank.validation import require_at_least, require_id_columns

# The reserved vertex that collects the rank of dangling vertices in a graph's sentinel form.
SENTINEL = 0


def filter_valid_edges(edges: DataFrame) -> DataFrame:
    """Drop rows with a null endpoint and cast both endpoints to ``bigint``."""
    require_id_columns("edges", edges, "src", "dst")
    valid_edges = edges.filter("src IS NOT NULL AND dst IS NOT NULL")
    return valid_edges.withColumns(
        {endpoint: col(endpoint).cast("bigint") for endpoint in ("src", "dst")}
    )


def deduplicate_links(edges: DataFrame) -> DataFrame:
    """Return the distinct ``src, dst`` pairs, excluding self-loops."""
    return (
        filter_valid_edges(edges).filter("src <> dst").select("src", "dst").distinct()
    )


def to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected links, normalized so that ``src < dst``."""
    return deduplicate_links(
        filter_valid_edges(edges).selectExpr(
            "least(src, dst) src", "greatest(src, dst) dst"
        )
    )


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap the source and target of each edge."""
    return edges.withColumns({"src": col("dst"), "dst": col("src")})


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return the union of the edges and the reversed edges."""
    return edges.unionByName(reverse_edges(edges))


def count_edge_copies(edges: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct edge as ``src, dst, copies``."""
    return (
        filter_valid_edges(edges).groupBy("src", "dst").agg(count("*").alias("copies"))
    )


def build_vertex_table(
    edges: DataFrame,
    listed: DataFrame | None = None,
    weights: Sequence[str] = (),
    packed_partitions: int | None = None,
) -> DataFrame:
    """Return ``id, listed, in_degree, out_degree`` for every edge endpoint and every ``id`` in ``listed``.

    Each edge column in ``weights`` is also summed into ``in_<weight>`` and ``out_<weight>``.
    For ``packed_partitions``, see ``sum_by_id``.
    """
    occurrences = filter_valid_edges(edges).selectExpr(
        "posexplode(array(src, dst)) AS (role, id)", *weights
    )
    if listed is not None:
        require_id_columns("vertices", listed, "id")
        listed_ids = listed.filter("id IS NOT NULL").selectExpr(
            "2 AS role", "bigint(id) AS id"
        )
        occurrences = occurrences.unionByName(listed_ids, allowMissingColumns=True)
    is_source, is_target, is_listed = (col("role") == role for role in range(3))
    weight_cols = [
        when(condition, col(weight)).otherwise(0).alias(f"{direction}_{weight}")
        for weight in weights
        for direction, condition in (("in", is_target), ("out", is_source))
    ]
    roles = {"listed": is_listed, "in_degree": is_target, "out_degree": is_source}
    contributions = occurrences.select(
        "id",
        *(role.cast("int").alias(name) for name, role in roles.items()),
        *weight_cols,
    )
    return sum_by_id(contributions, packed_partitions).withColumn(
        "listed", col("listed") > 0
    )


def sum_by_id(rows: DataFrame, packed_partitions: int | None = None) -> DataFrame:
    """Group by ``id`` and sum all other columns.

    In a large table, ids rarely repeat within a task, so nearly every row is shuffled. If ``packed_partitions`` gives
    a partition count, rows are aggregated with ``packed_totals``, which is exact for integers below ``2**53``.
    """
    summed = rows.groupBy("id").agg(
        *(F.sum(name).alias(name) for name in rows.columns if name != "id")
    )
    if packed_partitions is None:
        return summed
    return packed_totals(rows, packed_partitions).select(
        *(col(name).cast(dtype) for name, dtype in summed.dtypes)
    )


def simple_graph(edges: DataFrame) -> DataFrame:
    """Return ``src, dst, copies, reciprocal`` for each link. Both directions are counted in one aggregation."""
    pairs = (
        filter_valid_edges(edges)
        .filter("src <> dst")
        .groupBy(least("src", "dst").alias("low"), greatest("src", "dst").alias("high"))
        .agg(
            expr("count_if(src < dst) AS upward"),
            expr("count_if(src > dst) AS downward"),
        )
    )
    return pairs.selectExpr(
        "stack(2, low, high, upward, high, low, downward) AS (src, dst, copies)",
        "upward > 0 AND downward > 0 AS reciprocal",
    ).filter("copies > 0")


def find_rejected_edges(edges: DataFrame) -> DataFrame:
    """Return the rows that ``simple_graph`` drops, with the rejection ``reason``."""
    reason = when(expr("src IS NULL OR dst IS NULL"), "null_end").when(
        expr("src = dst"), "self_loop"
    )
    return edges.withColumn("reason", reason).filter("reason IS NOT NULL")


def adjacency_list(edges: DataFrame) -> DataFrame:
    """Return ``src, dsts, out_degree`` for each source, with its targets in ascending order.

    A hub's targets are range-partitioned and sorted in parallel, then concatenated in one task. The whole list must
    still fit in a row, so jobs that only propagate values along edges should use ``build_adjacency_blocks``.
    """
    edges = filter_valid_edges(edges).select("src", "dst")
    hubs = list(find_hot_keys(edges, "src"))
    is_hub = col("src").isin(hubs)
    adjacency = (
        edges.filter(~is_hub)
        .groupBy("src")
        .agg(sort_array(collect_list("dst")).alias("dsts"))
    )
    if hubs:
        sorted_chunks = sort_array(collect_list(struct("range", "dsts")))["dsts"]
        adjacency = adjacency.union(
            build_sorted_target_ranges(edges.filter(is_hub))
            .groupBy("src")
            .agg(flatten(sorted_chunks))
        )
    return adjacency.withColumn("out_degree", size("dsts").cast("bigint"))


def build_sorted_target_ranges(edges: DataFrame) -> DataFrame:
    """Return ``src, range, dsts``, splitting each source's targets into sorted chunks ordered by ``range``."""
    partitioned_edges = edges.repartitionByRange("src", "dst").withColumn(
        "range", spark_partition_id()
    )
    return partitioned_edges.groupBy("src", "range").agg(
        sort_array(collect_list("dst")).alias("dsts")
    )


def build_adjacency_blocks(edges: DataFrame, length: int = 4_096) -> DataFrame:
    """Split adjacency lists into rows of about ``length`` targets, each with its source's full out-degree."""
    require_at_least("length", length, 1)
    edges = filter_valid_edges(edges).select("src", "dst")
    high_degree_sources = LookupTable.save(
        edges.groupBy("src").count().filter(col("count") > length)
    )
    salted_edges = edges.withColumn("draw", build_salt_hash(edges))
    with_degree = high_degree_sources.attach(salted_edges, "src", "left")
    block = pmod("draw", ceil(col("count") / length))
    blocks = with_degree.groupBy("src", "count", block).agg(
        sort_array(collect_list("dst")).alias("dsts")
    )
    return blocks.select(
        "src", "dsts", coalesce("count", size("dsts")).alias("out_degree")
    )


def drop_sentinel(edges: DataFrame, sentinel: int = SENTINEL) -> DataFrame:
    """Drop the edges whose source is the sentinel."""
    return filter_valid_edges(edges).filter(col("src") != sentinel)


def to_sentinel_form(
    edges: DataFrame, listed: DataFrame | None = None, sentinel: int = SENTINEL
) -> DataFrame:
    """Return ``src, dst, added``, linking each dangling vertex to the sentinel and dropping the sentinel's out-edges."""
    existing_edges = drop_sentinel(edges, sentinel).select(
        "src", "dst", lit(False).alias("added")
    )
    dangling_vertices = build_vertex_table(edges, listed).filter(
        (col("out_degree") == 0) & (col("id") != sentinel)
    )
    return existing_edges.union(
        dangling_vertices.select("id", lit(sentinel).cast("bigint"), lit(True))
    )
