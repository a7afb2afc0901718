"""Tests that tasks over narrow rows are sized to fit in memory."""

import pytest

from linkrank.plans.maintenance import link_history
from linkrank.session import (
    size_tasks_for_narrow_rows,
    get_size_setting_bytes,
    sql_settings,
)
from linkrank.sources.versions import VersionStore

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.mark.parametrize(("asked", "used"), [(2**30, 2**23), (2**20, 2**20)])
def test_split_size_is_capped_and_restored(spark, asked, used):
    with sql_settings(spark, {MAX_PARTITION_BYTES_KEY: asked}):
        with size_tasks_for_narrow_rows(spark):
            assert get_size_setting_bytes(spark, MAX_PARTITION_BYTES_KEY) == used
        assert get_size_setting_bytes(spark, MAX_PARTITION_BYTES_KEY) == asked


def test_link_history_is_published_with_capped_split_size(
    spark, awkward_crawl, monkeypatch
):
    split_sizes = []
    monkeypatch.setattr(
        VersionStore,
        "publish",
        lambda *_: split_sizes.append(
            get_size_setting_bytes(spark, MAX_PARTITION_BYTES_KEY)
        ),
    )
    link_history(spark, awkward_crawl)
    assert split_sizes == [2**23]
