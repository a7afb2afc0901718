"""Tests for table layouts, versioned tables and scratch storage."""

from itertools import pairwise
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from linkrank import scratch
from linkrank.operators.pagerank import pagerank
from linkrank.plans.ranking import graph_pagerank
from linkrank.session import estimate_partition_count, sql_settings
from linkrank.sources import layout
from linkrank.sources.storage import StoragePath
from linkrank.sources.versions import VersionStore
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.crawls import make_arrow_table, make_edges_df, make_ids_df, write_crawl


def test_hash_buckets_support_partition_pruning(spark, tmp_path):
    edges_df = make_edges_df(spark, [(-1, 5), (3, 6), (3, 6), (4, 7)])
    stored_df = layout.write_hash_partitioned(edges_df, "src", 4, f"{tmp_path}/edges")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/edges/bucket=3"), [(-1, 5), (3, 6), (3, 6)]
    )
    assert "PartitionFilters: [isnotnull(bucket" in get_physical_plan(
        stored_df.filter("bucket = 3")
    )
    with pytest.raises(ValueError, match="buckets"):
        layout.write_hash_partitioned(edges_df, "src", 0, f"{tmp_path}/none")


def test_shards_are_balanced_for_skewed_id_distribution(spark, tmp_path):
    ids = [-(2**63), 0, *range(2**62, 2**62 + 38)]
    layout.write_range_partitioned(make_ids_df(spark, ids), "id", 4, str(tmp_path))
    bounds = sorted(collect_rows(spark.read.parquet(f"{tmp_path}/bounds")))
    assert [(shard, row_count) for shard, _, _, row_count in bounds] == [
        (0, 10),
        (1, 10),
        (2, 10),
        (3, 10),
    ]
    assert all(lower[2] < higher[1] for lower, higher in pairwise(bounds))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rows/shard=1"),
        [(vertex,) for vertex in ids[10:20]],
    )


def test_hot_key_stays_in_one_shard(spark, tmp_path):
    edges_df = spark.range(900).selectExpr(
        "if(id % 3 = 0, 50, id % 100) AS src", "id AS dst"
    )
    stored_df = layout.write_range_partitioned(edges_df, "src", 10, str(tmp_path))
    assert_same_rows(stored_df.drop("shard"), edges_df)
    assert stored_df.select("src", "shard").distinct().count() == 100
    assert (
        max(
            row_count
            for *_, row_count in collect_rows(spark.read.parquet(f"{tmp_path}/bounds"))
        )
        < 90 + 306
    )


@pytest.mark.parametrize(
    "columns", ["src BIGINT, target BIGINT", "src BIGINT, dst DOUBLE"]
)
def test_stored_table_with_invalid_schema_is_rejected(spark, tmp_path, columns):
    data_dir = write_crawl(tmp_path, {})
    pq.write_table(
        make_arrow_table(columns, [(1, 2)]), tmp_path / "graph_edges.parquet"
    )
    with pytest.raises(ValueError, match="dst"):
        graph_pagerank(spark, data_dir)


def test_coalesce_output_does_not_shuffle(spark, tmp_path):
    coalesced_df = layout.coalesce_output(spark.range(0, 100, numPartitions=10), 3)
    assert layout.write_and_read_table(coalesced_df, f"{tmp_path}/table").count() == 100
    assert len(
        list(tmp_path.glob("table/part-*"))
    ) == 3 and "Exchange" not in get_physical_plan(coalesced_df)


def test_failed_write_preserves_previous_version(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path), "id BIGINT")
    assert store.latest().isEmpty()
    store.publish(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        store.publish(
            spark.range(0, 9, numPartitions=1).selectExpr(
                "if(id < 8, id, raise_error('stopped')) id"
            )
        )
    assert_same_rows(
        VersionStore(spark, str(tmp_path), "id BIGINT").latest(), [(0,), (1,)]
    )
    store.publish(spark.range(5, 6))
    store.write(1, spark.range(100))
    assert store.numbers() == [0, 1]
    assert_same_rows(store.latest(), [(5,)])
    assert_same_rows(store.combined(), [(0,), (1,), (5,)])


def test_expire_deletes_only_versions_written_by_current_application(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/v000000-abc")
    store = VersionStore(spark, str(tmp_path), "id BIGINT")
    for row_count in (2, 3):
        store.publish(spark.range(row_count))
    assert store.expire(before=99) == [f"{tmp_path}/v000000-abc"]
    assert store.numbers() == [0, 2] and len(list(tmp_path.iterdir())) == 2


def test_pagerank_retains_at_most_two_checkpoints_until_scope_exit(spark):
    scratch.get_checkpoint_root(spark)
    checkpoint_dir = StoragePath(spark, spark.sparkContext.getCheckpointDir())
    existing_checkpoints = set(checkpoint_dir.children())
    with scratch.scratch_scope():
        ranks_df = pagerank(make_edges_df(spark, [(1, 2), (2, 1)]), iterations=22)
        assert len(set(checkpoint_dir.children()) - existing_checkpoints) <= 2
        assert_same_rows(ranks_df, [(1, 0.5), (2, 0.5)])
    assert set(checkpoint_dir.children()) <= existing_checkpoints


def test_scratch_tables_use_configured_checkpoint_dir(spark, tmp_path):
    (tmp_path / "precious").write_text("not made by the library")
    with sql_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    ):
        with sql_settings(spark, {scratch.CHECKPOINT_SETTING: str(tmp_path)}):
            staged = scratch.stage_table(spark.range(3))
    assert staged.rows == 3 and list(tmp_path.rglob("*.parquet"))
    staged.discard()
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == ["precious"]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        scoped_files = scratch.materialize(outer_df).inputFiles()
    assert scoped_files and not any(
        StoragePath(spark, path).exists() for path in scoped_files
    )
    assert outer_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://example.invalid", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_partition_count_scales_with_row_count(spark):
    assert [
        estimate_partition_count(spark, row_count) for row_count in (0, 120_000, 10**7)
    ] == [1, 3, 8]
    assert estimate_partition_count(spark, 10**12) > 10_000
