"""Pointer jumping: resolve chains of any length in a logarithmic number of passes (Wyllie, 1979)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, lit

from linkrank.operators.joins import LookupTable
from linkrank.scratch import stage_table

# Broadcast joins need no shuffle, so several jumps can run in one pass.
_MAX_BROADCAST_JUMPS = 4

# Each row has traversed the next `span` vertices, ending at `ahead`. Until it is `rooted`, `root` is the
# smallest id among them. A jump appends the path segment already traversed by the row for `ahead`.
_INITIAL_STATE_EXPRS = [
    "id",
    "parent AS ahead",
    "1L AS span",
    "parent AS root",
    "1L AS distance",
    "false AS rooted",
]
_AT_ROOT_CONDITION = "next_span IS NULL"
_IMPROVES_ROOT_CONDITION = "(next_rooted OR next_root < root)"
_POINTER_JUMP_EXPRS = [
    "id",
    "coalesce(next_ahead, ahead) AS ahead",
    "span + coalesce(next_span, 0) AS span",
    f"CASE WHEN {_AT_ROOT_CONDITION} THEN ahead WHEN {_IMPROVES_ROOT_CONDITION} THEN next_root ELSE root END AS root",
    f"CASE WHEN {_AT_ROOT_CONDITION} THEN span WHEN {_IMPROVES_ROOT_CONDITION} THEN span + next_distance ELSE distance END AS distance",
    "coalesce(next_rooted, true) AS rooted",
    f"coalesce({_IMPROVES_ROOT_CONDITION}, NOT rooted) AS improved",
]


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """Resolve ``id, parent`` rows, at most one per id, to their roots and return ``id, root, distance, rooted``.

    If the pointers lead to a vertex that has no row, that is the ``root`` and ``rooted`` is true. If they
    enter a cycle, ``root`` is the smallest reachable id. ``distance`` is the number of hops to ``root``.
    """
    state = stage_table(pointers.selectExpr(*_INITIAL_STATE_EXPRS))
    should_continue = state.rows > 0
    while should_continue:
        lookup = LookupTable(state.table.drop("improved"), state.rows)
        active = state.table.filter("NOT rooted")
        for _ in range(_MAX_BROADCAST_JUMPS if lookup.is_small else 1):
            active = lookup.attach(active, "ahead", "left", prefix="next_").selectExpr(
                *_POINTER_JUMP_EXPRS
            )
        resolved = state.table.filter("rooted").withColumn("improved", lit(False))
        next_state = stage_table(
            resolved.union(active),
            improved=bool_or("improved"),
            rooted=bool_and("rooted"),
        )
        # If a jump improves no row, a longer jump cannot either, so the state has converged.
        should_continue = (
            next_state.totals["improved"] and not next_state.totals["rooted"]
        )
        state.discard()
        state = next_state
    return state.table.select("id", "root", "distance", "rooted")
