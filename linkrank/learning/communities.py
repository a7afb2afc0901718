"""Community detection using a parallel variant of the Louvain method (Blondel et al., 2008)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    struct,
)

from linkrank.functions.chance import draw
from linkrank.operators.edges import symmetrize_edges, to_undirected_edges
from linkrank.operators.joins import LookupTable
from linkrank.operators.link_index import LinkIndex, index_links
from linkrank.scratch import StagedTable, checkpointed, materialize, stage_table
from linkrank.session import estimate_partition_count


def detect_communities(
    edges: DataFrame,
    seed: int = 0,
    levels: int = 3,
    sweeps: int = 4,
    min_gain: float = 0.01,
) -> tuple[DataFrame, float]:
    """Return ``id, community, community_size`` for each link endpoint, and the resulting modularity.

    At each level, vertices move to the neighbouring community with the highest modularity gain, and the
    communities become the vertices of the next level. Stops after ``levels`` levels or once a level gains less
    than ``min_gain``. All sums are over integers, so the result is deterministic for a given ``seed``.
    """
    links = _stage_links(
        symmetrize_edges(to_undirected_edges(edges)).withColumn(
            "weight", lit(1).cast("bigint")
        )
    )
    degrees = _stage_degrees(links)
    membership = degrees.table.selectExpr("id", "id AS community")
    modularity = _compute_modularity(links, degrees)
    for level in range(levels if links.rows else 0):
        with index_links(
            links.table, estimate_partition_count(edges.sparkSession, links.rows)
        ) as index:
            assignments = _run_local_moves(
                index, degrees, links.totals["weight"], sweeps, seed, level
            )
            community_lookup = LookupTable.save(assignments)
            coarsened_links = _stage_links(
                _aggregate_community_links(
                    index.send(assignments), community_lookup, links.table
                )
            )
        degrees = _stage_degrees(coarsened_links)
        gain = _compute_modularity(coarsened_links, degrees) - modularity
        if gain > 0:
            reassigned = community_lookup.attach(
                membership, "community", prefix="new_"
            ).selectExpr("id", "new_community AS community")
            links = coarsened_links
            modularity = modularity + gain
            membership = materialize(reassigned) if level else community_lookup.table
        if gain <= 0 or gain < min_gain:
            break

    community_stats = LookupTable.save(
        membership.groupBy("community").agg(
            F.min("id").alias("name"), count("*").alias("size")
        )
    )
    labelled = community_stats.attach(membership, "community")
    return (
        labelled.selectExpr("id", "name AS community", "size AS community_size"),
        modularity,
    )


def _stage_links(links: DataFrame) -> StagedTable:
    """Stage symmetric ``src, dst, weight`` links, recording their total weight and self-loop weight."""
    sorted_links = links.sortWithinPartitions("src", "dst")
    return stage_table(
        sorted_links,
        weight=F.sum("weight"),
        inside=expr("sum(if(src = dst, weight, 0))"),
    )


def _stage_degrees(links: StagedTable) -> StagedTable:
    return stage_table(
        links.table.groupBy(col("src").alias("id")).agg(F.sum("weight").alias("degree"))
    )


def _compute_modularity(links: StagedTable, degrees: StagedTable) -> float:
    """Compute the modularity, treating each vertex of ``links`` as one community."""
    if not links.rows:
        return 0.0
    total_weight = links.totals["weight"]
    degree_fraction = col("degree") / total_weight
    return (
        links.totals["inside"] / total_weight
        - degrees.table.agg(F.sum(degree_fraction * degree_fraction)).first()[0]
    )


def _aggregate_community_links(
    messages: DataFrame, community_lookup: LookupTable, links: DataFrame
) -> DataFrame:
    """Aggregate link weights by community pair, shuffling only one direction of each link.

    ``messages`` holds the rows of ``links`` with the community of their source vertex.
    """
    canonical_links = messages.filter("src <= dst").selectExpr(
        "dst", "community", "if(src = dst, weight, 2 * weight) AS both_ways"
    )
    community_pairs = community_lookup.attach(
        canonical_links, "dst", prefix="dst_", like=links
    ).selectExpr(
        "least(community, dst_community) AS low",
        "greatest(community, dst_community) AS high",
        "both_ways",
    )
    pair_weights = community_pairs.groupBy("low", "high").agg(
        F.sum("both_ways").alias("both_ways")
    )
    return pair_weights.withColumn(
        "src", explode(array_distinct(array("low", "high")))
    ).selectExpr(
        "src",
        "if(src = low, high, low) AS dst",
        "if(low = high, both_ways, both_ways div 2) AS weight",
    )


def _run_local_moves(
    index: LinkIndex,
    degrees: StagedTable,
    total: int,
    sweeps: int,
    seed: int,
    level: int,
) -> DataFrame:
    """Run the Louvain local moving phase and return ``id, community``.

    Only half of the vertices may move in each sweep, so neighbours rarely swap communities.
    """

    def score_move(community_col: str, volume_col: str, weight_expr: str) -> Column:
        is_current = f"{community_col} = community"
        gain = expr(
            f"{weight_expr} - double(degree) * ({volume_col} - if({is_current}, degree, 0)) / {total} AS gain"
        )
        tiebreaker = draw(seed, "tie", community_col).alias("tie")
        return struct(
            gain,
            expr(is_current).alias("staying"),
            tiebreaker,
            col(community_col).alias("community"),
        )

    def select_best_moves(
        candidates: DataFrame, vertices: DataFrame, output_col: str
    ) -> DataFrame:
        community_weights = candidates.groupBy("id", "offer", "offer_volume").agg(
            F.sum("weight").alias("weight")
        )
        best_move = F.max(score_move("offer", "offer_volume", "weight")).alias(
            output_col
        )
        return (
            community_weights.join(vertices, "id")
            .groupBy("id")
            .agg(best_move)
            .hint("shuffle_hash")
        )

    is_hub = col("id").isin(index.hubs)
    state = degrees.table.selectExpr(
        "id", "degree", "id AS community", "degree AS volume"
    )
    for sweep in range(sweeps):
        state_with_volume = state
        if sweep:
            volumes = LookupTable(
                state.groupBy("community").agg(F.sum("degree").alias("volume")),
                degrees.rows,
            )
            state_with_volume = volumes.attach(state, "community")
        state, _ = checkpointed(state_with_volume.repartition("id"), state)
        is_active = (
            pmod(draw(seed, f"half {level} {sweep // 2}", "dst"), 2) == sweep % 2
        )
        messages = index.send(state.drop("degree")).filter(
            is_active & (col("src") != col("dst"))
        )
        candidates = messages.selectExpr(
            "dst AS id", "community AS offer", "volume AS offer_volume", "weight"
        )

        # Shuffle the candidates only once, by vertex id. Sorting them first improves shuffle compression.
        non_hub_candidates = (
            candidates.filter(~is_hub)
            .sortWithinPartitions("offer", "id")
            .repartition("id")
        )
        scored = state.join(
            select_best_moves(non_hub_candidates, state.hint("shuffle_hash"), "best"),
            "id",
            "left",
        )
        move_options = [score_move("community", "volume", "0L"), "best"]
        if index.has_hubs:
            # A hub has too many candidates for one task, so pre-aggregate them by community to avoid skew.
            hub_moves = select_best_moves(
                candidates.filter(is_hub),
                broadcast(state.filter(is_hub)),
                "best_of_hub",
            )
            scored = scored.join(hub_moves, "id", "left")
            move_options = [*move_options, "best_of_hub"]
        next_state = scored.select(
            "id", "degree", greatest(*move_options)["community"].alias("community")
        )
        state, _ = checkpointed(next_state, state)
    return state.select("id", "community")
