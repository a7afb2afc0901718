"""Many chain graphs ranked at once, each with its own length and number of iterations.

After ``T`` iterations only the first ``T`` positions of a chain differ from the rest. A request's whole
state is therefore a *profile* of at most ``T + 1`` ranks, whose last entry stands for every later
position. Requests with the same ``k`` pass through the same states. Those are folded in expressions, so a
batch costs no job per iteration, and the work that grows with ``k * k`` is the expansion to vertices.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    col,
    collect_set,
    concat,
    element_at,
    expr,
    posexplode,
    shiftleft,
    size,
    struct,
    transform,
    when,
)

from linkrank.functions.scores import TELEPORT_PROBABILITY, damped_rank
from linkrank.operators.chains import MAX_CHAIN_LENGTH
from linkrank.operators.joins import LookupTable, repeat_rows
from linkrank.scratch import StagedTable, stage_table

# A row unfolds into at most this many states, so four levels of unfolding reach any 32-bit iteration.
_BLOCK_SIZE = 256
_STRIDES = (_BLOCK_SIZE**3, _BLOCK_SIZE**2, _BLOCK_SIZE, 1)
_STATES_SCHEMA = "ARRAY<STRUCT<profile: ARRAY<DOUBLE>, mass: DOUBLE>>"


@dataclass(frozen=True)
class ChainBatchSolution:
    """The valid ``run_id, k, iterations``, and ``setting, mass, profile`` for each ``k`` and iteration.

    The profile is kept only where a request ends.
    """

    runs: DataFrame
    states: StagedTable


def get_rejected_requests(requests: DataFrame) -> DataFrame:
    """The ``run_id, k, iterations`` rows that cannot be run, with the ``reason``."""
    return requests.withColumn("reason", _reject_reason()).filter("reason IS NOT NULL")


def solve_requests(
    requests: DataFrame, teleport: float = TELEPORT_PROBABILITY
) -> ChainBatchSolution:
    """Run each ``k`` for as many iterations as a valid request asks of it. Negative iterations count as none."""
    valid = requests.filter(_reject_reason().isNull())
    runs = valid.selectExpr(
        "run_id", "bigint(k) AS k", "bigint(greatest(iterations, 0)) AS iterations"
    )
    lengths = runs.groupBy("k").agg(
        F.max("iterations").alias("last"), collect_set("iterations").alias("ends")
    )
    start = "struct(array_repeat(1 / (k * k), int(least(k, last + 1))), 0D) AS state"
    states = lengths.selectExpr("*", "0L AS iteration", start)
    for stride in _STRIDES:
        unfolded = states.select(
            "k",
            "last",
            "ends",
            "iteration",
            posexplode(_advance_states(stride, teleport)),
        )
        states = unfolded.selectExpr(
            "k",
            "last",
            "ends",
            f"iteration + pos * {stride}L AS iteration",
            "col AS state",
        )
    profile = expr(
        "if(array_contains(ends, iteration), state.profile, NULL) AS profile"
    )
    return ChainBatchSolution(
        runs,
        stage_table(states.select(_setting_key("iteration"), "state.mass", profile)),
    )


def get_run_ranks(solved: ChainBatchSolution) -> DataFrame:
    """``run_id, id, rank, dangling_mass`` for every vertex of every solved request."""
    final = LookupTable(solved.states.table.filter("profile IS NOT NULL"))
    runs = final.attach(
        solved.runs.select("run_id", "k", _setting_key("iterations")), "setting"
    )
    return repeat_rows(runs, col("k") * col("k"), "index").selectExpr(
        "run_id",
        "index + 1 AS id",
        "profile[int(least(index % k, size(profile) - 1))] AS rank",
        "mass AS dangling_mass",
    )


def get_run_traces(solved: ChainBatchSolution) -> DataFrame:
    """``run_id, iteration, dangling_mass`` for every iteration of every solved request."""
    steps = repeat_rows(solved.runs, col("iterations"), "index").selectExpr(
        "run_id", "k", "int(index + 1) AS iteration"
    )
    masses = LookupTable(
        solved.states.table.select("setting", "mass"), solved.states.rows
    )
    traced = masses.attach(steps.select("*", _setting_key("iteration")), "setting")
    return traced.selectExpr("run_id", "iteration", "mass AS dangling_mass")


def _setting_key(iteration: str) -> Column:
    return (shiftleft("k", 32) + col(iteration)).alias("setting")


def _reject_reason() -> Column:
    return (
        when(col("k").isNull(), "missing_k")
        .when(col("iterations").isNull(), "missing_iterations")
        .when(~col("k").between(1, MAX_CHAIN_LENGTH), "k_out_of_range")
    )


def _advance_states(stride: int, teleport: float) -> Column:
    """A row's ``state`` and those every ``stride`` iterations after it, to the end of its block or of the run."""
    k = col("k")
    share = 1 / (k * k)

    def advance(state: Column, _: Column) -> Column:
        profile = state["profile"]
        mass = k * element_at(profile, -1)
        inbound = F.slice(array_prepend(profile, 0.0), 1, size(profile))
        updated = transform(
            inbound,
            lambda received: damped_rank(received, mass * share, share, teleport),
        )
        return struct(updated.alias("profile"), mass.alias("mass"))

    def leap(found: Column, _: Column) -> Column:
        steps = expr(f"array_repeat(0, int(least(last, {stride})))")
        return concat(found, array(aggregate(steps, element_at(found, -1), advance)))

    leaps = expr(
        f"array_repeat(0, int(least((last - iteration) div {stride}, {_BLOCK_SIZE - 1})))"
    )
    return aggregate(leaps, array("state").cast(_STATES_SCHEMA), leap)
