"""Routing tables that shuffle values between the same partitions in every iteration without resending ids.

In a shuffled ``id, value`` row the value is less than half of the bytes. If the ids never change, the receiving
partition can cache them, and each iteration shuffles only arrays of values sorted by id.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    explode,
    inline,
    sort_array,
    struct,
)

HOME_PARTITION_COL = "_home"
REMOTE_PARTITION_COL = "_away"


class RoutingTable:
    """A fixed set of routes, given as distinct ``HOME_PARTITION_COL, REMOTE_PARTITION_COL, id`` rows.

    For each route, the home partition sends a value for ``id`` to the remote partition. Both the routes and
    the rows passed to ``deliver`` should be partitioned by ``HOME_PARTITION_COL``.
    """

    def __init__(self, routes: DataFrame, partitions: int):
        self._partitions = partitions
        self._ids = self._ship(
            routes.groupBy(HOME_PARTITION_COL, REMOTE_PARTITION_COL).agg(
                sort_array(collect_list("id")).alias("id")
            )
        ).persist()

    def deliver(self, df: DataFrame, *value_cols: str) -> DataFrame:
        """Shuffle ``value_cols`` to the receiving partitions and return them with ``HOME_PARTITION_COL, id``.

        ``df`` must have exactly one row for each route.
        """
        ordered = df.groupBy(HOME_PARTITION_COL, REMOTE_PARTITION_COL).agg(
            sort_array(collect_list(struct("id", *value_cols))).alias("_rows")
        )
        batches = self._ship(
            ordered.select(
                HOME_PARTITION_COL,
                REMOTE_PARTITION_COL,
                *(col("_rows")[name].alias(name) for name in value_cols)
            )
        )
        with_ids = batches.join(
            self._ids.hint("shuffle_hash"), [HOME_PARTITION_COL, REMOTE_PARTITION_COL]
        )
        return with_ids.select(
            HOME_PARTITION_COL, inline(arrays_zip("id", *value_cols))
        )

    def ways_back(self) -> DataFrame:
        """Return the reverse routes, with ``HOME_PARTITION_COL`` and ``REMOTE_PARTITION_COL`` swapped."""
        return self._ids.select(
            HOME_PARTITION_COL, REMOTE_PARTITION_COL, explode("id").alias("id")
        )

    def close(self) -> None:
        """Unpersist the cached ids."""
        self._ids.unpersist()

    def _ship(self, batches: DataFrame) -> DataFrame:
        return batches.toDF(
            REMOTE_PARTITION_COL, HOME_PARTITION_COL, *batches.columns[2:]
        ).repartitionById(self._partitions, HOME_PARTITION_COL)
