"""HITS hub and authority scores (Kleinberg, "Authoritative Sources in a Hyperlinked Environment", 1999).

Links are partitioned by source once, so hub scores stay local. Each half-iteration shuffles one value per
distinct target in a partition, regardless of how many of the partition's links point to that target.
"""

from contextlib import ExitStack, closing

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, pmod, when, xxhash64

from linkrank.functions.scores import DEFAULT_ITERATIONS
from linkrank.operators.edges import deduplicate_links
from linkrank.operators.joins import find_hot_keys
from linkrank.operators.routes import (
    REMOTE_PARTITION_COL,
    HOME_PARTITION_COL,
    RoutingTable,
)
from linkrank.scratch import checkpointed, stage_table
from linkrank.session import (
    use_fixed_partitions,
    estimate_partition_count,
    sql_settings,
)
from linkrank.validation import require_at_least


def compute_hits_scores(
    edges: DataFrame, iterations: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """Return ``id, hub, authority`` for each link endpoint. Each score column sums to 1."""
    require_at_least("iterations", iterations, 1)
    spark = edges.sparkSession
    distinct_links = stage_table(
        deduplicate_links(edges).sortWithinPartitions("src", "dst")
    )
    num_partitions = estimate_partition_count(spark, distinct_links.rows)
    # A high-degree source would skew its partition, so its links are partitioned by target instead.
    hot_sources = (
        list(find_hot_keys(distinct_links.table, "src")) if num_partitions > 1 else []
    )

    def get_partition_id(id_col: str) -> Column:
        return pmod(xxhash64(id_col), num_partitions).cast("int")

    assigned_links = distinct_links.table.withColumn(
        HOME_PARTITION_COL,
        when(col("src").isin(hot_sources), get_partition_id("dst")).otherwise(
            get_partition_id("src")
        ),
    )
    with (
        use_fixed_partitions(spark, num_partitions),
        sql_settings(spark, {"spark.sql.requireAllClusterKeysForCoPartition": False}),
        ExitStack() as cleanup,
    ):
        links = (
            assigned_links.withColumnRenamed("dst", "id")
            .repartitionById(num_partitions, HOME_PARTITION_COL)
            .persist()
        )
        cleanup.callback(links.unpersist)
        # Every hub score starts at 1, so the initial contributions are link counts. The updates are linear,
        # so normalizing once per iteration gives the same scores as normalizing after each half-iteration.
        contributions = links.groupBy(HOME_PARTITION_COL, "id").agg(
            count("*").alias("score")
        )
        forward_routes = cleanup.enter_context(
            closing(
                RoutingTable(
                    contributions.withColumn(
                        REMOTE_PARTITION_COL, get_partition_id("id")
                    ),
                    num_partitions,
                )
            )
        )
        reverse_routes = cleanup.enter_context(
            closing(RoutingTable(forward_routes.ways_back(), num_partitions))
        )
        for _ in range(iterations):
            authorities = _normalize_scores(
                _sum_scores(
                    forward_routes.deliver(
                        contributions.withColumn(
                            REMOTE_PARTITION_COL, get_partition_id("id")
                        ),
                        "score",
                    ),
                    "id",
                )
            )
            local_authorities = reverse_routes.deliver(
                _join_scores(forward_routes.ways_back(), authorities, "id"), "score"
            )
            hubs = _merge_partial_scores(
                _sum_scores(_join_scores(links, local_authorities, "id"), "src"),
                hot_sources,
            )
            contributions = _sum_scores(_join_scores(links, hubs, "src"), "id")
        hubs = _normalize_scores(hubs.groupBy("src").agg(F.max("score").alias("score")))
    return (
        hubs.toDF("id", "hub")
        .join(authorities.selectExpr("id", "score AS authority"), "id", "full")
        .fillna(0.0)
    )


def _join_scores(rows: DataFrame, scores: DataFrame, id_col: str) -> DataFrame:
    return rows.join(scores.hint("shuffle_hash"), [HOME_PARTITION_COL, id_col])


def _sum_scores(scores: DataFrame, id_col: str) -> DataFrame:
    return scores.groupBy(HOME_PARTITION_COL, id_col).agg(F.sum("score").alias("score"))


def _merge_partial_scores(hubs: DataFrame, spread: list[int]) -> DataFrame:
    """Replace the partial scores of each hot source in ``spread`` with their sum across all partitions."""
    if not spread:
        return hubs
    hubs, _ = checkpointed(hubs)
    totals = stage_table(
        hubs.filter(col("src").isin(spread))
        .groupBy("src")
        .agg(F.sum("score").alias("total"))
    ).table
    return hubs.join(broadcast(totals), "src", "left").selectExpr(
        HOME_PARTITION_COL, "src", "coalesce(total, score) AS score"
    )


def _normalize_scores(scores: DataFrame) -> DataFrame:
    scores, metrics = checkpointed(scores, total=F.sum("score"))
    return scores.withColumn("score", col("score") / (metrics["total"] or 1))
