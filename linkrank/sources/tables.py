"""Schemas and reader for the crawl tables, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "graph_edges": "src BIGINT, dst BIGINT",
    "graph_vertices": "id BIGINT, site_id BIGINT, url STRING",
    "edge_files": "file_path STRING, file_text STRING",
    "edge_changes": (
        "change_id BIGINT, op STRING, src BIGINT, dst BIGINT, changed_at TIMESTAMP, logged_at TIMESTAMP"
    ),
    "stored_ranks": "id BIGINT, score DOUBLE",
    "rank_files": "file_path STRING, file_text STRING",
    "chain_runs": "run_id BIGINT, k BIGINT, iterations INT",
    "topic_pages": "id BIGINT, topic STRING, weight DOUBLE",
    "spam_labels": "id BIGINT, is_spam BOOLEAN",
    "lineitem": "l_orderkey BIGINT, l_partkey BIGINT, l_linenumber INT, l_returnflag STRING",
}

# Maps each declared type to the other stored types that can be read as it losslessly.
_COMPATIBLE_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"float"},
    "timestamp": {"timestamp_ntz"},
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Raise ``ValueError`` for missing columns or incompatible types."""
    path = f"{data_dir}/{name}.parquet"
    schema = StructType.fromDDL(SCHEMAS[name])
    actual_types = dict(spark.read.parquet(path).dtypes)
    for field in schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            raise ValueError(
                f"{name} must have a column {field.name!r}, but has only {list(actual_types)}"
            )
        if actual_types[field.name] not in {
            expected_type,
            *_COMPATIBLE_TYPES.get(expected_type, ()),
        }:
            raise ValueError(
                f"{name}.{field.name} must hold {expected_type}, not {actual_types[field.name]}"
            )
    return spark.read.schema(schema).parquet(path)
