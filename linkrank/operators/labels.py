"""Resolve a single label per page from tables that may contain several."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def resolve_spam_labels(labels: DataFrame) -> DataFrame:
    """Return ``id, is_spam`` by majority vote over each page's non-null labels. Tied pages are dropped."""
    votes = labels.groupBy("id").agg(
        expr("count_if(is_spam) - count_if(NOT is_spam) AS lead")
    )
    return votes.filter("lead <> 0").selectExpr("id", "lead > 0 AS is_spam")


def get_single_topic_pages(directory: DataFrame) -> DataFrame:
    """Return ``id, topic`` for pages with exactly one distinct topic in the directory."""
    topics = directory.groupBy("id").agg(
        F.min("topic").alias("topic"), F.max("topic").alias("last")
    )
    return topics.filter("id IS NOT NULL AND topic = last").drop("last")


def get_page_sites(pages: DataFrame) -> DataFrame:
    """Return ``id, site`` for pages with a non-null ``site_id``."""
    return pages.filter("site_id IS NOT NULL").selectExpr("id", "site_id AS site")
