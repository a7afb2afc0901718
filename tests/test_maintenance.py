"""Tests for merges into stored tables, which must be order-independent and idempotent."""

import datetime

import pytest
from linkrank.jobs.rank_history import RankHistory
from linkrank.jobs.rank_table import merge_ranks, refresh_rank_table
from linkrank.plans import maintenance, maintenance_sql
from linkrank.session import sql_settings
from linkrank.sources.tables import SCHEMAS
from linkrank.sources.versions import VersionStore
from linkrank.validation import DataError
from tests.compare import assert_matches_sql, assert_same_rows
from tests.crawls import SECONDS_PER_DAY, change, make_edges_df, make_df


@pytest.fixture
def rank_table(spark, tmp_path):
    table = VersionStore(spark, str(tmp_path), SCHEMAS["stored_ranks"])
    table.publish(make_df(spark, "stored_ranks", [(1, None), (9, 1.0)]))
    return table


def test_edge_file_merge_is_idempotent(spark, awkward_crawl, tmp_path):
    for _ in range(2):
        merged_df = maintenance.edge_files_merge(spark, awkward_crawl, str(tmp_path))
        assert_matches_sql(
            merged_df, awkward_crawl, maintenance_sql.PAIRS_AFTER_DELIVERY
        )


def test_retention_deletes_old_log_version_and_is_idempotent(
    spark, awkward_crawl, tmp_path
):
    retained_df = maintenance.change_log_retention(spark, awkward_crawl, str(tmp_path))
    assert [path.name[:7] for path in tmp_path.glob("log/*")] == ["v000001"]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine/*").select("change_id"),
        [(n,) for n in range(16, 22)],
    )
    paths_before_rerun = set(tmp_path.rglob("*"))
    assert_same_rows(
        maintenance.change_log_retention(spark, awkward_crawl, str(tmp_path)),
        retained_df,
    )
    assert set(tmp_path.rglob("*")) == paths_before_rerun


def test_rank_table_refresh_is_idempotent(spark, rank_table):
    inputs = make_edges_df(spark, [(1, 2)]), make_df(
        spark, "edge_changes", [change(1, "add", 2, 1, 0)]
    )
    actions_df = refresh_rank_table(rank_table, *inputs, iterations=1)
    assert_same_rows(
        actions_df, [(1, "update", 0.5), (2, "insert", 0.5), (9, "delete", None)]
    )
    refresh_rank_table(rank_table, *inputs, iterations=1)
    assert rank_table.numbers() == [0, 1]
    assert_same_rows(rank_table.latest(), [(1, 0.5), (2, 0.5)])


@pytest.mark.parametrize("rank", [0.9, float("nan")])
def test_ranks_that_do_not_sum_to_one_are_not_published(spark, rank_table, rank):
    with pytest.raises(DataError, match="sum to"):
        merge_ranks(rank_table, make_df(spark, "id BIGINT, rank DOUBLE", [(1, rank)]))
    assert rank_table.numbers() == [0]


def test_backfill_skips_completed_weeks_and_single_week_can_be_replaced(
    spark, tmp_path
):
    first_week = datetime.date(2025, 3, 3)
    second_week = datetime.date(2025, 3, 10)
    edges_df = make_edges_df(spark, [(1, 2)])
    changes_df = make_df(
        spark,
        "edge_changes",
        [change(1, "add", 3, 4, 0), change(2, "remove", 1, 2, 7 * SECONDS_PER_DAY)],
    )
    history = RankHistory(spark, str(tmp_path), iterations=0)
    assert history.backfill(edges_df, None, changes_df.filter("change_id = 1")) == [
        first_week
    ]
    assert history.backfill(edges_df, None, changes_df) == [second_week]

    history.replace_weeks(
        make_edges_df(spark, [(5, 6)]), None, changes_df, [first_week]
    )
    assert history.week(second_week).numbers() == [0]
    expected = [(first_week, vertex, 0.25) for vertex in (3, 4, 5, 6)] + [
        (second_week, 3, 0.5),
        (second_week, 4, 0.5),
    ]
    assert_same_rows(history.read(), expected)
