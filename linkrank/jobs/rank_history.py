"""Historical ranks: point-in-time queries and end-of-week snapshots."""

import datetime
import logging
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linkrank.functions.scores import DEFAULT_ITERATIONS
from linkrank.functions.times import week_start
from linkrank.operators.changes import graph_at, is_change
from linkrank.operators.graph import Graph
from linkrank.operators.pagerank import rank_graph
from linkrank.operators.weekly import compute_weekly_ranks
from linkrank.sources.storage import StoragePath
from linkrank.sources.versions import VersionStore, read_parquet_folders

log = logging.getLogger(__name__)

WEEKS_PER_PASS = 8

_SCHEMA = "week_start DATE, id BIGINT, rank DOUBLE"


def compute_ranks_as_of(
    history: DataFrame,
    extra_vertices: DataFrame | None,
    as_of: datetime.datetime,
    iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Return ``id, in_links, out_links, rank`` for the graph in a stored ``link_history`` at time ``as_of``."""
    graph = Graph.build(graph_at(history, lit(as_of)), extra_vertices)
    ranks = rank_graph(graph, iterations, keep=["in_degree", "out_degree"]).ranks
    return ranks.toDF("id", "in_links", "out_links", "rank")


class RankHistory:
    """Weekly ``week_start, id, rank`` snapshots, each versioned independently under ``<path>/<week_start>``."""

    def __init__(
        self, spark: SparkSession, path: str, iterations: int = DEFAULT_ITERATIONS
    ):
        self.spark = spark
        self.path = path
        self.iterations = iterations

    def backfill(
        self, edges: DataFrame, extra_vertices: DataFrame | None, feed: DataFrame
    ) -> list[datetime.date]:
        """Compute ranks for every week that has changes but no snapshot yet, and return those weeks."""
        changed_weeks = (
            feed.filter(is_change())
            .select(week_start("changed_at").alias("week"))
            .distinct()
        )
        missing_weeks = sorted(
            row.week
            for row in changed_weeks.collect()
            if not self.week(row.week).numbers()
        )
        self.replace_weeks(edges, extra_vertices, feed, missing_weeks)
        return missing_weeks

    def replace_weeks(
        self,
        edges: DataFrame,
        extra_vertices: DataFrame | None,
        feed: DataFrame,
        weeks: Sequence[datetime.date],
    ) -> None:
        """Compute and publish ranks for the weeks starting on the given Mondays, leaving other weeks unchanged."""
        for week_batch in batched(weeks, WEEKS_PER_PASS):
            for week, ranks in compute_weekly_ranks(
                edges, extra_vertices, feed, week_batch, self.iterations
            ).items():
                self.week(week).publish(ranks.withColumn("week_start", lit(week)))
                log.info("published the ranks of the week of %s", week)

    def week(self, start_date: datetime.date | str) -> VersionStore:
        """Return the version store for one week."""
        return VersionStore(self.spark, f"{self.path}/{start_date}", _SCHEMA)

    def read(self) -> DataFrame:
        """Read the latest version of every published week."""
        weeks = StoragePath(self.spark, self.path).children()
        return read_parquet_folders(
            self.spark,
            [path for week in weeks for path in self.week(week).folders()[-1:]],
            _SCHEMA,
        )
