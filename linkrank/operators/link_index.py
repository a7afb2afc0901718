"""A cached, pre-partitioned link table for iterative message-passing algorithms."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from linkrank.operators.joins import HOT_KEY_ROWS, find_hot_keys
from linkrank.session import use_fixed_partitions


class LinkIndex:
    """A cached link table partitioned by source, so later joins shuffle only the vertex values.

    Hubs (hot source keys) would skew their partitions. Their links are distributed across all partitions
    instead and joined by broadcasting the hub values, which is safe because the number of hubs is bounded.
    """

    def __init__(self, links: DataFrame, partitions: int, hubs: list[int]):
        self.hubs = hubs
        self.has_hubs = bool(hubs)
        self._is_hub = col("src").isin(hubs)
        self._plain = (
            (links.filter(~self._is_hub) if hubs else links)
            .repartition(partitions, "src")
            .persist()
        )
        self._spread = (
            links.filter(self._is_hub).repartition(partitions).persist()
            if hubs
            else None
        )

    def send(self, vertex_values: DataFrame) -> DataFrame:
        """Inner-join the links to ``vertex_values`` on the source id, returning one row per matched link.

        ``vertex_values`` must have at most one row per ``id``. It is read twice if the index ``has_hubs``.
        """
        vertex_values = vertex_values.withColumnRenamed("id", "src")
        messages = self._plain.join(vertex_values.hint("shuffle_hash"), "src")
        if self._spread is None:
            return messages
        return messages.union(
            self._spread.join(broadcast(vertex_values.filter(self._is_hub)), "src")
        )

    def not_from(self, ids: DataFrame) -> DataFrame:
        """Return the links whose source is not an ``id`` in ``ids``, using an anti join."""
        ids = ids.selectExpr("id AS src")
        unmatched_links = self._plain.join(ids.hint("shuffle_hash"), "src", "anti")
        if self._spread is None:
            return unmatched_links
        return unmatched_links.union(
            self._spread.join(broadcast(ids.filter(self._is_hub)), "src", "anti")
        )

    def release(self) -> None:
        """Unpersist the cached links."""
        self._plain.unpersist()
        if self._spread is not None:
            self._spread.unpersist()


@contextmanager
def index_links(
    links: DataFrame, partitions: int, max_degree: int | None = None
) -> Iterator[LinkIndex]:
    """Yield a ``LinkIndex`` over ``links`` and release it on exit. ``links`` should be cheap to re-read.

    The block runs under ``use_fixed_partitions``. Hot key detection is skipped if ``max_degree`` rules out hubs.
    """
    may_have_hubs = partitions > 1 and (
        max_degree is None or max_degree >= HOT_KEY_ROWS
    )
    hubs = list(find_hot_keys(links, "src")) if may_have_hubs else []
    with use_fixed_partitions(links.sparkSession, partitions):
        index = LinkIndex(links, partitions, hubs)
        try:
            yield index
        finally:
            index.release()
