"""Topic classification of pages by label propagation along links and within sites.

The propagation follows Zhou et al., "Learning with Local and Global Consistency" (2004).
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, lit, sqrt

from linkrank.learning.splits import split_pages, get_training_labels
from linkrank.operators.edges import (
    symmetrize_edges,
    to_undirected_edges,
    build_vertex_table,
)
from linkrank.operators.joins import LookupTable, find_hot_keys, salted_join
from linkrank.operators.labels import get_page_sites, get_single_topic_pages
from linkrank.scratch import materialize

# Evidence is stored as integers so that sums, and therefore ties, do not depend on row order.
_LABEL_EVIDENCE_WEIGHT = 1_000_000

# Weight of a single-topic site's mean evidence per page, relative to a page's own evidence.
_SITE_WEIGHT = 5


def classify_topics(
    edges: DataFrame, pages: DataFrame, directory: DataFrame, steps: int = 2
) -> DataFrame:
    """Return ``id, label, split, predicted_topic`` for every vertex.

    Each page is assigned the topic with the highest sum of page-level and site-level evidence. Pages with no
    evidence fall back to the most common training label.
    """
    split_df = split_pages(
        build_vertex_table(edges, pages), get_single_topic_pages(directory)
    )
    train_labels = get_training_labels(split_df)
    evidence = _spread(materialize(to_undirected_edges(edges)), train_labels, steps)
    top_topics = _select_top_topic(
        evidence.union(_compute_site_evidence(evidence, get_page_sites(pages))), "id"
    )
    most_common = (
        train_labels.groupBy("label").count().orderBy(desc("count"), "label").first()
    )
    prediction = coalesce("topic", lit(most_common.label if most_common else None))
    return materialize(
        split_df.join(top_topics, "id", "left").select(
            *split_df.columns, prediction.alias("predicted_topic")
        )
    )


def compute_test_accuracy(predictions: DataFrame) -> float | None:
    """Return the accuracy on the test set, or None if it is empty."""
    return (
        predictions.filter("split = 'test'")
        .selectExpr("avg(int(label <=> predicted_topic))")
        .first()[0]
    )


def _spread(
    undirected_edges: DataFrame, train_labels: DataFrame, steps: int
) -> DataFrame:
    """Propagate labels and return ``id, topic, evidence`` rows, normalising by the degrees of both edge endpoints."""
    links = symmetrize_edges(undirected_edges)
    degrees = materialize(
        links.groupBy(col("src").alias("id")).agg(sqrt(count("*")).alias("damping"))
    )
    evidence_by_step = [
        train_labels.selectExpr(
            "id", "label AS topic", f"{_LABEL_EVIDENCE_WEIGHT}L AS evidence"
        )
    ]
    hot_keys = find_hot_keys(links, "src")

    def normalize_by_degree(evidence: DataFrame) -> DataFrame:
        return evidence.join(degrees, "id").selectExpr(
            "id", "topic", "ceil(evidence / damping) AS evidence"
        )

    for _ in range(steps):
        messages = salted_join(
            links,
            materialize(
                normalize_by_degree(evidence_by_step[-1]).withColumnRenamed("id", "src")
            ),
            "src",
            hot_keys,
        )
        aggregated = messages.groupBy(col("dst").alias("id"), "topic").agg(
            F.sum("evidence").alias("evidence")
        )
        evidence_by_step.append(materialize(normalize_by_degree(aggregated)))
    return reduce(DataFrame.union, evidence_by_step)


def _compute_site_evidence(evidence: DataFrame, page_sites: DataFrame) -> DataFrame:
    """Return evidence for each page for its site's top topic, down-weighted if the site has several topics."""
    site_sizes = page_sites.groupBy("site").count()
    top_topics = _select_top_topic(evidence.join(page_sites, "id"), "site").join(
        site_sizes, "site"
    )
    evidence_expr = f"ceil({_SITE_WEIGHT} * (evidence / count) * pow(evidence / total, 2)) AS evidence"
    return (
        LookupTable.save(top_topics.selectExpr("site", "topic", evidence_expr))
        .attach(page_sites, "site")
        .drop("site")
    )


def _select_top_topic(evidence: DataFrame, key: str) -> DataFrame:
    """Return, for each ``key``, the ``topic`` with the most ``evidence`` and the ``total`` across all topics."""
    by_topic = evidence.groupBy(key, "topic").agg(F.sum("evidence").alias("evidence"))
    top_topics = by_topic.groupBy(key).agg(
        expr("max(struct(evidence, topic)) AS best"), F.sum("evidence").alias("total")
    )
    return top_topics.select(key, "best.*", "total")
