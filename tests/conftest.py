"""Shared fixtures for the Spark session and crawl datasets."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from linkrank import session
from linkrank.operators import joins, link_index
from tests.crawls import make_edge_case_tables, write_crawl


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone, so the tests use one with a fractional-hour UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    return session.build_session("linkrank-tests", "local[*]", settings)


@pytest.fixture(scope="session")
def sample_crawl() -> str:
    """Return the path to the generated crawl for the ``TEST_SCALE`` scale factor."""
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SCALE", "sf0.001")
    )


@pytest.fixture(scope="session")
def awkward_crawl(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_crawl(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_crawl(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_crawl(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force large-table code paths on small inputs: no auto-broadcast joins, multiple partitions, hot keys."""
    monkeypatch.setattr(session, "MIN_PARTITION_ROWS", 100)
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 1.0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    monkeypatch.setattr(link_index, "HOT_KEY_ROWS", 20)
    with session.sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield
