"""Detect pages with near-duplicate out-links using an exact set-similarity join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least

from linkrank.operators.edges import filter_valid_edges
from linkrank.operators.joins import (
    LookupTable,
    find_hot_keys,
    salted_join,
    sliced_join,
)
from linkrank.operators.ordering import with_group_size, with_row_number
from linkrank.operators.target_sets import describe_target_sets
from linkrank.scratch import materialize

# Prevents floating-point error from filtering out a pair that is exactly at the threshold.
_FLOAT_TOLERANCE = 1e-9


def find_mirror_pages(
    edges: DataFrame, threshold: float = 0.8, min_targets: int = 5
) -> DataFrame:
    """Return ``low_id, high_id, similarity`` for page pairs whose targets have Jaccard similarity >= ``threshold``.

    Pages with identical targets are deduplicated to one representative (``model``). Prefix filtering compares two
    representatives only if they share one of their rarest targets (Xiao et al., "Efficient Similarity Joins for
    Near Duplicate Detection", 2008). Site navigation links enter a prefix only on pages with so few other links
    that they are near duplicates of the navigation itself.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold!r}")
    distinct_edges = materialize(
        filter_valid_edges(edges).select("src", "dst").distinct()
    )
    pages = describe_target_sets(distinct_edges, min_targets)
    representatives = pages.filter("src = model").select("src", "size", "parity")
    targets = materialize(
        with_group_size(
            materialize(LookupTable(representatives).attach(distinct_edges, "src")),
            "dst",
            "frequency",
        )
    )
    candidates = materialize(
        _find_candidate_pairs(
            _build_prefixes(targets, threshold - _FLOAT_TOLERANCE),
            threshold - _FLOAT_TOLERANCE,
        )
    )
    similar = _compute_similarity(candidates, targets).filter(
        col("similarity") >= threshold
    )
    identical = pages.filter("src = model AND twins > 1").selectExpr(
        "src", "src AS other", "1D AS similarity"
    )
    return _expand_representatives(materialize(similar.union(identical)), pages)


def _build_prefixes(targets: DataFrame, threshold: float) -> DataFrame:
    """Return each page's prefix: its targets, rarest first, while enough are ``remaining`` to reach the threshold.

    Targets unique to one page are excluded, so a page with too many of them produces no rows.
    """
    numbered = with_row_number(
        targets.filter("frequency > 1"), ["src", "frequency", "dst"], "row"
    )
    end_rows = LookupTable.save(
        numbered.groupBy("src").agg((F.max("row") + 1).alias("end_row"))
    )
    with_remaining = end_rows.attach(numbered, "src").selectExpr(
        "dst", "src", "size", "parity", "end_row - row AS remaining"
    )
    return materialize(
        with_remaining.filter(col("remaining") >= col("size") * threshold)
    )


def _find_candidate_pairs(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Return ``src, other, other_size`` for pairs with overlapping prefixes that pass the size and parity filters.

    The smaller page of a match must share a larger fraction of its targets than ``threshold``, so it is
    indexed with a shorter prefix.
    """
    min_overlap_ratio = threshold / (1 + threshold)
    indexed = prefixes.filter(col("remaining") >= 2 * min_overlap_ratio * col("size"))
    target_counts = LookupTable.save(
        indexed.groupBy("dst").agg(count("*").alias("sharing"))
    )
    probes = target_counts.attach(
        prefixes.toDF("dst", "other", "other_size", "other_parity", "other_remaining"),
        "dst",
    )
    prefix_matches = sliced_join(
        target_counts.attach(indexed, "dst"),
        probes,
        "dst",
        size="sharing",
        spread="src",
    )

    combined_size = col("size") + col("other_size")
    min_hamming_distance = expr(
        "greatest(other_size - size, bit_count(parity ^ other_parity))"
    )
    candidates = prefix_matches.filter(
        expr("size < other_size OR (size = other_size AND src < other)")
        & (least("remaining", "other_remaining") >= min_overlap_ratio * combined_size)
        & (min_hamming_distance <= (1 - 2 * min_overlap_ratio) * combined_size)
    )
    return candidates.select("src", "other", "other_size").distinct()


def _compute_similarity(candidates: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each candidate's Jaccard similarity as ``src, other, similarity``, counting shared targets by a join."""
    probes = salted_join(
        targets.select("src", "dst", "size"),
        candidates,
        "src",
        find_hot_keys(targets, "src"),
    )
    shared_targets = probes.join(
        targets.selectExpr("src AS other", "dst"), ["other", "dst"]
    )
    overlap_counts = shared_targets.groupBy(
        "src", "other", "size", "other_size"
    ).count()
    return overlap_counts.selectExpr(
        "src", "other", "count / (size + other_size - count) AS similarity"
    )


def _expand_representatives(matches: DataFrame, pages: DataFrame) -> DataFrame:
    """Expand each matched pair of representatives into all pairs of the pages they represent."""
    group_sizes = LookupTable(pages.filter("src = model").select("src", "twins"))
    expanded = matches.withColumn("same_model", col("src") == col("other"))
    for join_key, page_col in (("src", "first"), ("other", "second")):
        members = pages.select(
            col("model").alias(join_key), col("src").alias(page_col), "twins"
        )
        with_sizes = group_sizes.attach(expanded, join_key, like=matches)
        expanded = sliced_join(
            members, with_sizes, join_key, size="twins", spread=page_col
        )
    return expanded.filter("first < second OR NOT same_model").selectExpr(
        "least(first, second) AS low_id",
        "greatest(first, second) AS high_id",
        "similarity",
    )
