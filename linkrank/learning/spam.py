"""A link-spam classifier based on PageRank, link structure and the known labels of neighbours.

The features follow Castillo et al., "Know Your Neighbors: Web Spam Detection Using the Web
Topology" (2007).
"""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from linkrank.functions.scores import quantize_rank
from linkrank.learning.splits import split_pages, get_training_labels
from linkrank.operators.edges import simple_graph, sum_by_id
from linkrank.operators.graph import Graph
from linkrank.operators.joins import LookupTable
from linkrank.operators.labels import get_page_sites, resolve_spam_labels
from linkrank.operators.pagerank import rank_graph
from linkrank.scratch import materialize
from linkrank.session import size_tasks_for_narrow_rows, estimate_partition_count
from linkrank.sources.storage import require_writable_output

log = logging.getLogger(__name__)

# Per-page count features, each defined by a SQL predicate over the page's incoming and outgoing links.
_LINK_COUNT_FILTERS = {
    "out_links": "outgoing",
    "in_links": "NOT outgoing",
    "returned_links": "outgoing AND reciprocal",
    "out_links_in_site": "outgoing AND same_site",
    "in_links_in_site": "NOT outgoing AND same_site",
    "spam_targets": "outgoing AND neighbour_label",
    "spam_sources": "NOT outgoing AND neighbour_label",
    "clean_targets": "outgoing AND NOT neighbour_label",
    "clean_sources": "NOT outgoing AND NOT neighbour_label",
}
_SITE_AGGREGATES = {
    "site_pages": "count(*)",
    "site_spam": "count_if(label)",
    "site_clean": "count_if(NOT label)",
    "site_returned_share": "try_divide(sum(returned_links), sum(out_links))",
    "site_inward_share": "try_divide(sum(out_links_in_site), sum(out_links))",
    "site_self_support": "try_divide(sum(in_links_in_site), sum(in_links))",
}
FEATURES = ["relative_rank", *_LINK_COUNT_FILTERS, *_SITE_AGGREGATES]


def classify_spam(
    graph: Graph,
    pages: DataFrame,
    labels: DataFrame,
    model_path: str,
    replace: bool = False,
) -> DataFrame:
    """Train, save and reload a spam model, then return ``id, label, split, spam_score`` for every vertex.

    If the training set does not contain both classes, no model is fitted and every score is 0.5.
    """
    require_writable_output(pages.sparkSession, model_path, replace)
    split_df = split_pages(graph.vertices, resolve_spam_labels(labels))
    train_labels = get_training_labels(split_df)
    if train_labels.select("label").distinct().count() < 2:
        log.warning(
            "spam classifier: the training pages lack one of the two classes, so no model is fitted"
        )
        return split_df.withColumn("spam_score", lit(0.5))

    with size_tasks_for_narrow_rows(pages.sparkSession):
        features_df = split_df.join(
            build_spam_features(graph, pages, train_labels), "id"
        )
        features_df = materialize(
            features_df.withColumn("target", col("label").cast("double"))
        )
    classifier = LogisticRegression(labelCol="target", regParam=0.01, maxIter=30)
    pipeline = Pipeline(
        stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), classifier]
    )
    # Fix the partitioning and row order so the optimiser's summation order does not depend on non-training pages.
    num_partitions = estimate_partition_count(
        train_labels.sparkSession, train_labels.count()
    )
    train_df = (
        features_df.filter("split = 'train'")
        .repartition(num_partitions, "id")
        .sortWithinPartitions("id")
    )
    writer = pipeline.fit(train_df).write()
    (writer.overwrite() if replace else writer).save(model_path)

    predictions = PipelineModel.load(model_path).transform(features_df)
    return materialize(
        predictions.select(
            *split_df.columns,
            vector_to_array(col("probability"))[1].alias("spam_score"),
        )
    )


def build_spam_features(
    graph: Graph, pages: DataFrame, train_labels: DataFrame
) -> DataFrame:
    """Return ``id`` and ``FEATURES`` for every vertex, excluding each page's own label to avoid target leakage."""
    ranks = rank_graph(graph).ranks.select(
        "id", (quantize_rank("rank", graph.size) / 1e6).alias("relative_rank")
    )
    page_attrs = materialize(
        ranks.join(get_page_sites(pages), "id", "left").join(train_labels, "id", "left")
    )
    links = LookupTable(
        page_attrs.select("id", "site", "label"), graph.size
    ).attach_to_ends(materialize(simple_graph(graph.edges)))
    endpoints = links.selectExpr(
        "stack(2, src, true, dst_label, dst, false, src_label) AS (id, outgoing, neighbour_label)",
        "reciprocal",
        "src_site = dst_site AS same_site",
    )
    indicators = endpoints.selectExpr(
        "id",
        *(
            f"int(({predicate}) IS TRUE) AS {name}"
            for name, predicate in _LINK_COUNT_FILTERS.items()
        ),
    )
    link_counts = sum_by_id(indicators, graph.partitions if graph.is_packed else None)
    page_stats = materialize(page_attrs.join(link_counts, "id", "left"))

    sites = page_stats.filter("site IS NOT NULL").groupBy("site")
    sites = LookupTable.save(
        sites.agg(
            *(
                expr(f"{agg_expr} AS {name}")
                for name, agg_expr in _SITE_AGGREGATES.items()
            )
        )
    )
    leave_one_out_counts = {
        "site_spam": expr("site_spam - int(label IS TRUE)"),
        "site_clean": expr("site_clean - int(label IS FALSE)"),
    }
    features_df = sites.attach(page_stats, "site", "left").withColumns(
        leave_one_out_counts
    )
    return features_df.selectExpr(
        "id", *(f"log1p(coalesce({name}, 0)) AS {name}" for name in FEATURES)
    )


def compute_test_auc(predictions: DataFrame) -> float | None:
    """Return the area under the ROC curve on the test set, or None if it does not contain both classes."""
    test_df = predictions.filter("split = 'test'").selectExpr(
        "double(label) AS label", "spam_score"
    )
    if test_df.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="spam_score").evaluate(
        test_df
    )
