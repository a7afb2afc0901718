"""Per-vertex state for graph traversals that update few vertices per iteration."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from linkrank.operators.joins import fits_broadcast
from linkrank.scratch import StagedTable, stage_table

_LAYERS_PER_COMPACTION = 4


class LayeredAggregate:
    """Aggregates per ``id``, stored as incremental layers so that each iteration writes only its own contributions.

    ``aggregations`` maps each value column to an associative aggregate function. Layers at the same level are
    compacted periodically, which keeps the layer count and write amplification logarithmic in the iteration count.
    """

    def __init__(self, **aggregations: str):
        self._totals = [
            expr(f"{function}({column}) AS {column}")
            for column, function in aggregations.items()
        ]
        self._layers: list[tuple[int, StagedTable]] = []

    def add(self, contributions: DataFrame) -> DataFrame | None:
        """Append contributions and return the updated aggregates for their ids, or None if the input is empty.

        The result remains readable until the next call has staged its own contributions.
        """
        new_layer = stage_table(self._combined(contributions))
        self._merge_layers()
        self._layers.append((0, new_layer))
        if not new_layer.rows:
            return None
        ids = new_layer.table.select("id")
        updated_ids = broadcast(ids) if fits_broadcast(ids, new_layer.rows) else ids
        return self._combined(
            _union_layers(self._layers).join(updated_ids, "id", "semi")
        )

    def totals(self) -> DataFrame:
        """Return the aggregates for all ids. Requires at least one prior call to ``add``."""
        return self._combined(_union_layers(self._layers))

    def _combined(self, df: DataFrame) -> DataFrame:
        return df.groupBy("id").agg(*self._totals)

    def _merge_layers(self) -> None:
        # The first layer holds the initial values of all vertices and is never compacted.
        while (
            len(self._layers) > _LAYERS_PER_COMPACTION
            and self._layers[-_LAYERS_PER_COMPACTION][0] == self._layers[-1][0]
        ):
            to_compact = self._layers[-_LAYERS_PER_COMPACTION:]
            self._layers[-_LAYERS_PER_COMPACTION:] = [
                (
                    to_compact[0][0] + 1,
                    stage_table(self._combined(_union_layers(to_compact))),
                )
            ]
            for _, layer in to_compact:
                layer.discard()


def _union_layers(layers: list[tuple[int, StagedTable]]) -> DataFrame:
    return reduce(DataFrame.union, (layer.table for _, layer in layers))
