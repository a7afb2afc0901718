"""Helpers for reading and staging text corpus tables, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    min_by,
    struct,
    to_json,
)

from linkrank.scratch import StagedTable, stage_table
from linkrank.session import sql_settings

TABLE_COLUMNS = {
    "documents": ["doc_id", "text", "lang", "source", "n_chars"],
    "labels": ["doc_id", "toxic"],
    "pages": ["page_id", "url", "html"],
    "embeddings": ["vec_id", "embedding"],
}
NUM_FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the expected columns of a corpus table. A missing column raises an error."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*TABLE_COLUMNS[name])


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the 20% held out for evaluation. Null ids are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0, lit(True))


def dedup_by_doc_id(documents: DataFrame) -> DataFrame:
    """Return ``doc_id, document`` with one row per id, packed into a struct to avoid column name collisions.

    Rows with a null id are dropped. Among rows that share an id, the one with the smallest text is kept.
    """
    rows = documents.filter("doc_id IS NOT NULL").select(
        "doc_id", struct("*").alias("document")
    )
    if rows.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return rows
    sort_key = struct("document.text", to_json("document"))
    return rows.groupBy("doc_id").agg(min_by("document", sort_key).alias("document"))


def settle(table: DataFrame, **totals: Column) -> StagedTable:
    """Stage a table and delete its shuffle files immediately, since they may contain the full corpus text."""
    with sql_settings(
        table.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True},
    ):
        return stage_table(table, **totals)


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns via a generator so they are evaluated once; a projection may be inlined into each use."""
    return rows.select(
        "*",
        inline(
            array(struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )
