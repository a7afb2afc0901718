"""Mix data sources to target weights using balanced sampling.

A source whose target is 1.3 times its word count contributes every document once, plus a second copy with
probability 0.3. The cube method draws the sample so that both word and document counts match their expected values.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    map_from_arrays,
    pmod,
    regexp_count,
    sequence,
    try_element_at,
    when,
    zeroifnull,
)

from linkrank.functions.chance import draw
from linkrank.llm import cube
from linkrank.llm.batches import pickle_by_value
from linkrank.llm.tables import dedup_by_doc_id, settle
from linkrank.operators.joins import LookupTable
from linkrank.operators.ordering import with_row_number
from linkrank.scratch import materialize
from linkrank.validation import require_at_least

BLOCK_SIZE = 50_000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maps a source's name and zero-based index (in code point order, nulls last) to its weight.
WeightFn = Callable[[Column, Column], Column]


def round_robin_weights(weights: Sequence[float]) -> WeightFn:
    """Return a weight function that cycles through ``weights`` in source order."""
    return lambda _source, index: get(
        lit([float(w) for w in weights]), (index % len(weights)).cast("int")
    )


def weights_by_source(
    weights: dict[str, float], default_weight: float = 0.0
) -> WeightFn:
    """Return a weight function that looks up each source in ``weights``, falling back to ``default_weight``."""
    weight_map = map_from_arrays(
        lit(list(weights)), lit([float(w) for w in weights.values()])
    )
    return lambda source, _index: coalesce(
        try_element_at(weight_map, source), lit(default_weight)
    )


def plan_mix(
    documents: DataFrame,
    weight_fn: WeightFn,
    budget: float,
    max_epochs: float,
    seed: int = 0,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``doc_id, size, source_size, target, taken, source, copies`` for each row of ``doc_id, text, source``.

    Sizes are counts of words separated by ASCII whitespace. A total of ``budget`` times the corpus word count is
    allocated to the sources by weight. Each ``target`` is capped at ``max_epochs`` times its source's size, and the
    excess is redistributed to the other sources.

    A null source is treated like any other. Null texts and texts with no words are never sampled. Duplicate rows
    and rows with null IDs are ordinary sampling units. The plan is deterministic for a given ``seed`` and
    ``block_size`` regardless of input partitioning, and a task holds about ``block_size`` rows at any source size.
    """
    require_at_least("block_size", block_size, 4 * cube.LANDING_UNITS)
    if not (budget >= 0 and max_epochs >= 0):
        raise ValueError("budget and max_epochs must not be negative")
    word_count = zeroifnull(regexp_count("text", lit(_WORD_PATTERN))).cast("bigint")
    doc_sizes = settle(
        documents.select("doc_id", "source", word_count.alias("size"))
    ).table.withColumn("name", _source_join_key())
    sources = settle(
        _compute_source_targets(doc_sizes, weight_fn, budget, max_epochs),
        largest=F.max("units"),
    )

    units = LookupTable(sources.table, sources.rows).attach(doc_sizes, "name")
    epochs = when(
        col("size") > 0, least(expr("target / source_size"), lit(max_epochs))
    ).otherwise(0.0)
    random_key = draw(seed, "mix", "doc_id", "size")
    units = units.withColumns(
        {"whole": floor(epochs), "chance": epochs - floor(epochs), "lot": random_key}
    )
    sampled = _draw_balanced_sample(units, sources.totals["largest"] or 0, block_size)
    copies = (col("whole") + col("chance")).cast("int")
    sampled_words = (copies * col("size")).alias("taken")
    return sampled.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        copies.alias("copies"),
    )


def mix_documents(
    documents: DataFrame,
    weight_fn: WeightFn,
    budget: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Apply the plan from ``plan_mix``, returning each row with all its columns once per sampled copy.

    Rows with a null ``doc_id`` are dropped, and rows that share a ``doc_id`` are deduplicated to one.
    """
    unique_docs = dedup_by_doc_id(documents)
    plan = plan_mix(
        unique_docs.select("document.*"), weight_fn, budget, max_epochs, seed
    )
    sampled = unique_docs.join(
        materialize(plan.select("doc_id", "copies").filter("copies > 0")), "doc_id"
    )
    return sampled.select("document", explode(sequence(lit(1), "copies"))).select(
        "document.*"
    )


def _source_join_key() -> Column:
    """Encode ``source`` as a non-null join key."""
    return coalesce(concat(lit("="), "source"), lit(""))


def _compute_source_targets(
    doc_sizes: DataFrame, weight_fn: WeightFn, budget: float, max_epochs: float
) -> DataFrame:
    """Return ``name, source_size, units, target`` for each source.

    Targets are ``min(cap, weight * scale)``, found by water-filling. Each iteration raises the scale to redistribute
    the excess from capped sources, until no more sources reach their cap.
    """
    totals = doc_sizes.groupBy("name", "source").agg(
        F.sum("size").alias("source_size"), count("*").alias("units")
    )
    sources = with_row_number(totals, [asc_nulls_last("source")], "place")
    weight = weight_fn(col("source"), col("place"))
    cap = col("source_size") * float(max_epochs)
    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * scale
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.select(
                "name",
                "source_size",
                "units",
                least(cap, weight * scale).alias("target"),
            )
        scale = max(scale, (budget * total_words - capped_words) / uncapped_weight)
        prev_n_capped = n_capped


def _draw_balanced_sample(
    units: DataFrame, max_source_units: int, block_size: int
) -> DataFrame:
    """Round every inclusion probability in ``chance`` to 0 or 1.

    Each source is partitioned into blocks that run the cube method's flight phase independently. The few undecided
    units are regrouped into fewer blocks for the next round, until a single block remains and runs the landing phase.
    """
    is_undecided = (col("chance") > 0) & (col("chance") < 1)
    decided = units.filter(~is_undecided)
    block_span = block_size
    while True:
        n_blocks = ceil(col("units") / block_span)
        with_blocks = units.filter(is_undecided).withColumns(
            {"block": pmod("lot", n_blocks), "last": n_blocks == 1}
        )
        after_flight = with_blocks.groupBy("name", "block").applyInArrow(
            pickle_by_value(_run_block_flight_phase), with_blocks.schema.toNullable()
        )
        units = after_flight.drop("block", "last")
        if block_span >= max_source_units:
            return decided.unionByName(units)
        units = settle(units).table
        decided = decided.unionByName(units.filter(~is_undecided))
        block_span *= block_size // cube.LANDING_UNITS


def _run_block_flight_phase(block: pa.Table) -> pa.Table:
    # Process the largest units first, so that those left for the landing phase tend to be small.
    block = block.sort_by(
        [("size", "descending"), ("lot", "ascending"), ("chance", "ascending")]
    )
    sizes = block["size"].to_numpy().astype(np.float64)
    random_keys = block["lot"].to_numpy().view(np.uint64)
    rng = np.random.default_rng(random_keys.sum())
    probabilities = cube.run_flight_phase(block["chance"].to_numpy(), sizes, rng)
    if block["last"][0].as_py():
        probabilities = cube.run_landing_phase(probabilities, sizes, rng)
    return block.set_column(
        block.schema.get_field_index("chance"), "chance", pa.array(probabilities)
    )
