"""PageRank by power iteration (Page, Brin, Motwani and Winograd, 1999).

Each iteration computes new ranks from the previous ones as

    rank = (1 - teleport) * (inbound + D / N) + teleport / N

where ``inbound`` sums ``rank / out_degree`` over a vertex's in-edges and the dangling mass ``D`` is the total
rank of vertices without out-edges. An iteration is one Spark job with one shuffle: edges are not reshuffled,
contributions are aggregated map-side, and ``D`` is computed while the ranks are checkpointed.
Large graphs are partitioned by site, so contributions from within a page's own site need no shuffle.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from operator import methodcaller
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, try_divide, zeroifnull

from linkrank.functions.scores import (
    DEFAULT_ITERATIONS,
    TELEPORT_PROBABILITY,
    damped_rank,
)
from linkrank.operators.graph import Graph
from linkrank.operators.link_index import LinkIndex
from linkrank.operators.site_index import HOME_PARTITION_COL, SLOT_COL, SiteIndex
from linkrank.scratch import checkpointed, stage_table
from linkrank.validation import require_at_least, require_probability

log = logging.getLogger(__name__)

# Spark's size estimate for a checkpoint is squared on each iteration. Writing a staging table resets it.
_ITERATIONS_PER_CHECKPOINT = 10


@dataclass(frozen=True)
class Surfer:
    """Random-surfer configuration for one ranking. Multiple surfers share each pass over the edges.

    ``rank`` names the output column. ``weight`` names the edge weight column used to distribute a source's
    rank; by default edges are weighted equally. ``start``, ``jump_to`` and ``dangling_to`` name vertex columns
    holding the initial ranks, the teleport distribution and the dangling mass distribution; each defaults to ``1/N``.
    """

    rank: str = "rank"
    teleport: float = TELEPORT_PROBABILITY
    weight: str | None = None
    start: str | None = None
    jump_to: str | None = None
    dangling_to: str | None = None

    def __post_init__(self) -> None:
        require_probability("teleport", self.teleport)

    @property
    def out_weight(self) -> str:
        """The name of the vertex column holding the total out-edge weight."""
        return f"out_{self.weight or 'degree'}"

    def echoes(self, other: "Surfer") -> bool:
        """Return whether this surfer's per-iteration rank delta can be derived by scaling that of ``other``.

        If the initial ranks equal the teleport distribution, the delta at iteration ``t`` is ``(1 - teleport) ** t``
        times a vector independent of ``teleport`` (Boldi, Santini and Vigna, "PageRank as a Function of the Damping
        Factor", 2005). A derived surfer does not need to send contributions along the edges.
        """
        has_same_config = (
            replace(self, rank=other.rank, teleport=other.teleport) == other
        )
        return (
            has_same_config
            and self.start == self.jump_to
            and self.teleport > other.teleport
        )


class IterationStats(NamedTuple):
    """Metrics for one iteration: the dangling mass redistributed and the total absolute change in rank."""

    iteration: int
    dangling_mass: float
    total_change: float


@dataclass(frozen=True)
class Ranking:
    """The ranks of ``size`` vertices, with per-iteration metrics for the first surfer."""

    ranks: DataFrame
    size: int
    steps: Sequence[IterationStats]

    @property
    def dangling_mass(self) -> float:
        """The mass redistributed by the last iteration, already included in the ranks; 0 if no iteration ran."""
        return self.steps[-1].dangling_mass if self.steps else 0.0

    def trace(self) -> DataFrame:
        """Return the per-iteration metrics as a DataFrame."""
        schema = pa.schema(
            zip(
                IterationStats._fields,
                [pa.int32(), pa.float64(), pa.float64()],
                strict=True,
            )
        )
        stats_table = pa.Table.from_pylist(
            [stats._asdict() for stats in self.steps], schema
        )
        return self.ranks.sparkSession.createDataFrame(stats_table)


def pagerank(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    iterations: int = DEFAULT_ITERATIONS,
    teleport: float = TELEPORT_PROBABILITY,
) -> DataFrame:
    """Return ``id, rank`` for every edge endpoint and every ``id`` in ``vertices``. The ranks sum to 1."""
    require_at_least("iterations", iterations, 0)
    surfer = Surfer(teleport=teleport)
    return rank_graph(Graph.build(edges, vertices), iterations, [surfer]).ranks


def rank_graph(
    graph: Graph,
    iterations: int = DEFAULT_ITERATIONS,
    surfers: Sequence[Surfer] = (Surfer(),),
    *,
    keep: Sequence[str] = (),
    tolerance: float = 0.0,
    copies: int = 1,
    finished: int = 0,
    after_step: Callable[[IterationStats, DataFrame], None] | None = None,
) -> Ranking:
    """Run PageRank on a graph. The result has ``id``, the vertex columns in ``keep`` and one column per surfer.

    Args:
        tolerance: Convergence threshold. Stop after the first iteration whose total change is below it.
        copies: Treat the graph as one of this many identical, disjoint copies, which all have the same ranks.
        finished: Number of iterations already applied to the initial ranks.
        after_step: Callback given each iteration's metrics and ranks. The ranks remain valid only until
            the next iteration completes.
    """
    require_at_least("iterations", iterations, 0)
    require_at_least("copies", copies, 1)
    size = graph.size * copies
    result_columns = ["id", *keep, *(surfer.rank for surfer in surfers)]
    state = _build_initial_state(graph.vertices, surfers, keep, size)
    history: list[IterationStats] = []
    if size == 0 or finished >= iterations:
        return Ranking(state.select(*result_columns), size, history)

    with graph.sum_index() as index:
        if isinstance(index, SiteIndex):
            state, partition_state = (
                _build_initial_state(
                    index.vertices, surfers, [*keep, HOME_PARTITION_COL, SLOT_COL], size
                ),
                index.at_home,
            )
        else:
            partition_state = methodcaller("repartition", graph.partitions, "id")
        update = _RankUpdate(surfers, state.columns, size)
        state, metrics = checkpointed(partition_state(state), **update.dangling)
        for iteration in range(finished + 1, iterations + 1):
            staged = (
                stage_table(state)
                if history and len(history) % _ITERATIONS_PER_CHECKPOINT == 0
                else None
            )
            dangling_masses = [metrics[surfer.rank] * copies for surfer in surfers]
            previous_state = partition_state(staged.table) if staged else state
            next_state = update.apply(
                previous_state, index, dangling_masses, iteration - finished
            )
            state, metrics = checkpointed(
                next_state, state, _change=update.change, **update.dangling
            )
            if staged:
                staged.discard()
            stats = IterationStats(
                iteration, dangling_masses[0], metrics["_change"] * copies
            )
            history.append(stats)
            log.info("iteration %d: dangling mass %r, total change %r", *stats)
            if after_step:
                after_step(stats, state.select(*result_columns))
            if stats.total_change < tolerance:
                break
    return Ranking(state.select(*result_columns), size, history)


def _build_initial_state(
    vertices: DataFrame, surfers: Sequence[Surfer], keep: Sequence[str], size: int
) -> DataFrame:
    required_columns = [
        column
        for s in surfers
        for column in (s.out_weight, s.jump_to, s.dangling_to)
        if column
    ]
    initial_ranks = [
        lit(_get_vertex_share(surfer.start, size)).alias(surfer.rank)
        for surfer in surfers
    ]
    return vertices.select(
        *dict.fromkeys(["id", *keep, *required_columns]), *initial_ranks
    )


class _RankUpdate:
    """Column expressions for one damped update of all surfers. Only the dangling masses vary between updates."""

    def __init__(
        self, surfers: Sequence[Surfer], state_columns: Sequence[str], size: int
    ):
        base_rank_col = surfers[0].rank
        self.dangling = {
            s.rank: expr(f"sum(if({s.out_weight} = 0, {s.rank}, 0))") for s in surfers
        }
        self.change = expr(f"sum(abs({base_rank_col} - _previous))")
        self._echoes = {i: s for i, s in enumerate(surfers) if s.echoes(surfers[0])}
        self._damping = 1 - surfers[0].teleport
        independent_surfers = [
            surfer for surfer in surfers if not surfer.echoes(surfers[0])
        ]
        self._per_unit = [
            col("id"),
            *(
                try_divide(s.rank, s.out_weight).alias(s.rank)
                for s in independent_surfers
            ),
        ]
        self._target = col("dst").alias("id")
        self._flows = {f"_inbound_{s.rank}": col(s.rank) for s in independent_surfers}
        self._weights = {
            f"_inbound_{s.rank}": s.weight for s in independent_surfers if s.weight
        }
        self._inbound = [
            expr(f"sum({s.rank} * {s.weight or 1}) AS _inbound_{s.rank}")
            for s in independent_surfers
        ]
        rank_exprs = {}
        for i, surfer in enumerate(surfers):
            # Spark inlines scalar literals into generated code but passes arrays as data. With an index that
            # cannot be constant-folded, all iterations reuse the same class and the JIT warms up only once.
            mass = expr(f"_masses[{i} + int(id & 0)]")
            if i in self._echoes:
                # A derived surfer needs no dangling mass, so its entry holds the scale for the first surfer's delta.
                rank_exprs[surfer.rank] = col(surfer.rank) + mass * (
                    rank_exprs[base_rank_col] - col(base_rank_col)
                )
                continue
            inbound = zeroifnull(f"_inbound_{surfer.rank}")
            shares = mass * _get_vertex_share(
                surfer.dangling_to, size
            ), _get_vertex_share(surfer.jump_to, size)
            rank_exprs[surfer.rank] = damped_rank(inbound, *shares, surfer.teleport)
        # Aliasing an unchanged column would hide the partitioning from the checkpoint.
        self._columns = [
            rank_exprs[name].alias(name) if name in rank_exprs else col(name)
            for name in state_columns
        ]
        self._columns.append(col(base_rank_col).alias("_previous"))

    def apply(
        self,
        state: DataFrame,
        index: LinkIndex | SiteIndex,
        dangling_masses: Sequence[float],
        step: int,
    ) -> DataFrame:
        if isinstance(index, SiteIndex):
            joined = index.with_inflow(
                state,
                state.select(HOME_PARTITION_COL, *self._per_unit),
                self._flows,
                self._weights,
            )
        else:
            inbound = (
                index.send(state.select(self._per_unit))
                .groupBy(self._target)
                .agg(*self._inbound)
            )
            joined = state.join(inbound.hint("shuffle_hash"), "id", "left")
        scale_factors = {
            i: ((1 - s.teleport) / self._damping) ** step
            for i, s in self._echoes.items()
        }
        literals = ", ".join(
            f"{float(scale_factors.get(i, mass))!r}D"
            for i, mass in enumerate(dangling_masses)
        )
        return joined.selectExpr("*", f"array({literals}) AS _masses").select(
            self._columns
        )


def _get_vertex_share(column: str | None, size: int) -> Column | float:
    return col(column) if column else 1 / max(size, 1)
