"""Deterministic train/test split of labelled pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from linkrank.scratch import materialize

TEST_SPLIT_MODULUS = 5


def split_pages(vertices: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``id, label, split`` for every vertex, given ``id, label`` rows.

    A labelled page's split depends only on its id, so it is stable as labels are added or corrected.
    """
    split_col = (
        when(col("label").isNull(), "unlabelled")
        .when(col("id") % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    return materialize(
        vertices.select("id")
        .join(labels.toDF("id", "label"), "id", "left")
        .withColumn("split", split_col)
    )


def get_training_labels(pages: DataFrame) -> DataFrame:
    """Return ``id, label`` for the training rows of ``split_pages``, the only labels a model may use."""
    return pages.filter("split = 'train'").select("id", "label")
