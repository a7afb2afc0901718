"""Tests for skew-aware joins and distributed ordering."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    greatest,
    lit,
    repeat,
    sort_array,
    spark_partition_id,
    when,
)

from linkrank.operators import joins
from linkrank.operators.edges import (
    build_adjacency_blocks,
    adjacency_list,
    build_sorted_target_ranges,
)
from linkrank.operators.ordering import (
    get_top_n_per_group,
    with_rank_positions,
    with_row_number,
)
from linkrank.operators.rank_step import broadcast_join_link_ranks
from linkrank.session import sql_settings
from tests.compare import assert_same_rows, get_physical_plan, collect_rows

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(autouse=True)
def keep_all_partitions(spark):
    with sql_settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield


def largest_task_share(df):
    partition_sizes = [
        count for _, count in collect_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    ("setting", "limit"),
    [("-1", -1), ("123", 123), ("7b", 7), ("2k", 2048), ("3MB", 3 * 2**20)],
)
def test_reads_broadcast_threshold_from_session_config(spark, setting, limit):
    with sql_settings(spark, {BROADCAST_THRESHOLD_KEY: setting}):
        assert joins.get_broadcast_threshold(spark) == limit


def test_few_rows_with_large_values_are_not_broadcast(spark):
    with sql_settings(spark, {BROADCAST_THRESHOLD_KEY: "10k"}):
        assert joins.fits_broadcast(spark.range(3).withColumn("text", lit("short")), 3)
        assert not joins.fits_broadcast(
            spark.range(3).withColumn("text", repeat(lit("x"), 5_000)), 3
        )
        assert not joins.fits_broadcast(
            spark.range(3).withColumn("ids", expr("sequence(1, 1000)"))
        )
        assert not joins.fits_broadcast(spark.range(1_000))


@pytest.mark.parametrize(("limit", "broadcasts"), [("1m", True), ("1k", False)])
def test_adjacency_lists_are_broadcast_only_within_threshold(spark, limit, broadcasts):
    adjacency_df = adjacency_list(
        spark.range(1_000).selectExpr("id % 100 AS src", "id AS dst")
    )
    with sql_settings(spark, {BROADCAST_THRESHOLD_KEY: limit}):
        joined_df = broadcast_join_link_ranks(
            adjacency_df, spark.range(1_000).withColumn("rank", lit(0.5))
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == broadcasts
        assert joined_df.count() == 100


@pytest.mark.parametrize("hot", [5, None])
def test_hot_key_is_distributed_across_partitions(spark, hot):
    skewed_df = spark.range(600_000).select(
        when(col("id") % 3 > 0, col("id") % 1000).otherwise(hot).alias("key")
    )
    assert joins.find_hot_keys(skewed_df, "key") == {
        hot: pytest.approx(200_000, rel=0.2)
    }
    with sql_settings(spark, {BROADCAST_THRESHOLD_KEY: -1}):
        joined_df = joins.LookupTable(
            spark.range(900).selectExpr("id", "-id AS value")
        ).attach(skewed_df, "key", "left")
        assert largest_task_share(joined_df) < 0.25
        assert (
            joined_df.filter("value <=> if(key < 900, -key, NULL)").count() == 600_000
        )


def test_sliced_join_distributes_many_to_many_key(spark):
    left_df = spark.range(5_000).selectExpr("1 AS key", "id AS a", "5000 AS size")
    right_df = spark.range(30).selectExpr("1 AS key", "id AS b", "5000 AS size")
    joined_df = joins.sliced_join(left_df, right_df, "key", size="size", spread="a")
    assert joined_df.count() == joined_df.distinct().count() == 150_000
    assert largest_task_share(joined_df) < 0.4


def test_salt_bucket_count_scales_with_hot_key_row_count(spark):
    df = spark.range(10).toDF("key")
    lookup_df = spark.range(10).selectExpr("id AS key", "id AS value")
    with sql_settings(spark, {"spark.sql.shuffle.partitions": 20_000}):
        plan = get_physical_plan(
            joins.salted_join(
                df, lookup_df, "key", {1: 50_000, 2: 3_000_000, 3: 10**12}
            )
        )
    salt_expr = re.search(r"pmod\(.*", plan)[0]
    assert set(re.findall(r"= (\d)\) THEN (\d+)", salt_expr)) == {
        ("1", "4"),
        ("2", "256"),
        ("3", "80000"),
    }


def test_edges_are_sampled_once_for_src_and_dst_joins(spark):
    edges_df = spark.range(100).selectExpr("id AS src", "id + 1 AS dst")
    with sql_settings(spark, {BROADCAST_THRESHOLD_KEY: -1}), patch.object(
        type(edges_df), "take", return_value=[]
    ) as take_mock:
        name_lookup = joins.LookupTable(
            spark.range(100).selectExpr("id", "-id AS name")
        )
        name_lookup.attach_to_ends(edges_df)
        name_lookup.attach(edges_df, "dst")
    assert take_mock.call_count == 1


def test_hub_targets_are_sorted_across_multiple_tasks(spark):
    edges_df = spark.range(450_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS src", "pmod(hash(id), 90000) AS dst"
    )
    assert (
        build_sorted_target_ranges(edges_df.filter("src = -1"))
        .selectExpr("max(size(dsts))")
        .first()[0]
        < 40_000
    )
    adjacency_df = adjacency_list(edges_df)
    assert "rangepartitioning" in get_physical_plan(adjacency_df)
    assert_same_rows(
        adjacency_df,
        edges_df.groupBy("src").agg(sort_array(collect_list("dst")), F.count("*")),
    )


def test_repeat_rows_distributes_output_across_partitions(spark):
    expanded_df = joins.repeat_rows(
        spark.range(3), col("id") * col("id") * 2_500, "number", batch=100
    )
    assert_same_rows(
        expanded_df,
        [(row_id, i) for row_id in (1, 2) for i in range(row_id * row_id * 2_500)],
    )
    assert largest_task_share(expanded_df) < 0.2


def test_long_adjacency_list_is_split_into_blocks(spark):
    blocks = collect_rows(
        build_adjacency_blocks(
            spark.range(1_003).selectExpr("id div 1000 AS src", "id AS dst"), 100
        )
    )
    assert max(len(dsts) for _, dsts, _ in blocks) < 150
    edges = [(src, dst, degree) for src, dsts, degree in blocks for dst in dsts]
    assert_same_rows(
        edges, [(dst // 1000, dst, 1_000 if dst < 1_000 else 3) for dst in range(1_003)]
    )


def test_rows_are_numbered_across_partitions(spark):
    numbered_df = with_row_number(spark.range(5_000), [desc("id")], "number")
    assert_same_rows(numbered_df, [(row_id, 4_999 - row_id) for row_id in range(5_000)])
    assert largest_task_share(numbered_df) < 0.3


def test_ties_across_partitions_get_same_rank(spark):
    values = [max(row_id, 600) for row_id in range(1_000)]
    ranked_df = with_rank_positions(
        spark.range(1_000).withColumn("value", greatest("id", lit(600))), "value"
    )
    expected = [
        (row_id, sum(other > value for other in values), values.count(value))
        for row_id, value in enumerate(values)
    ]
    assert_same_rows(ranked_df.select("id", "above", "tied"), expected)


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    top_n_df = get_top_n_per_group(
        spark.range(100).withColumn("side", col("id") % 2), "side", [desc("id")], 2
    )
    assert_same_rows(top_n_df, [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)])
    assert "row_number(), 2, Partial" in get_physical_plan(top_n_df)
