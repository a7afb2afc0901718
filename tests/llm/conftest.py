"""Fixtures that locate the generated corpus and reduce shuffle partitions for small test tables."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from linkrank.session import SHUFFLE_PARTITIONS_SETTING, sql_settings


@pytest.fixture(scope="session")
def corpus() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark: SparkSession) -> Iterator[None]:
    with sql_settings(spark, {SHUFFLE_PARTITIONS_SETTING: 3}):
        yield
