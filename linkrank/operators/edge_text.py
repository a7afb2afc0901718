"""Parse edges from loosely formatted text and report on its data quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    explode,
    expr,
    octet_length,
    posexplode,
    regexp_replace,
    sha2,
    size,
    split,
    when,
)

from linkrank.functions.edge_text import (
    parse_source_id,
    parse_target_id,
    extract_edge_pairs,
    reject_reason,
)
from linkrank.operators.joins import LookupTable
from linkrank.scratch import materialize

_BLANK_OR_PLAIN_LINE = r"\A(?:[ \t]*|[0-9]{1,18},[0-9]{1,18})\z"


def match_pairs(df: DataFrame, text_col: str) -> DataFrame:
    """Explode ``text_col`` into one ``src, dst, oversized`` row per ``digits,digits`` match, keeping other columns.

    ``oversized`` is null for a valid edge. If an id overflows 64 bits, it holds the matched text.
    """
    other_cols = [column for column in df.columns if column != text_col]
    pair = col("pair")
    pairs = df.select(*other_cols, explode(extract_edge_pairs(text_col)).alias("pair"))
    parsed = pairs.withColumns(
        {"src": parse_source_id(pair), "dst": parse_target_id(pair)}
    )
    return parsed.withColumn(
        "oversized", when(expr("src IS NULL OR dst IS NULL"), pair)
    ).drop("pair")


def filter_matched_edges(matches: DataFrame) -> DataFrame:
    """Return the valid edges from the output of ``match_pairs``."""
    return matches.filter("oversized IS NULL").drop("oversized")


def filter_oversized_matches(matches: DataFrame) -> DataFrame:
    """Return the ``match_pairs`` rows whose ids overflow, with the matched text as ``pair``."""
    return (
        matches.filter("oversized IS NOT NULL")
        .drop("src", "dst")
        .withColumnRenamed("oversized", "pair")
    )


def extract_edges(df: DataFrame, text_col: str) -> DataFrame:
    """Replace ``text_col`` with the ``src, dst`` edges parsed from it, ignoring any other text."""
    return filter_matched_edges(match_pairs(df, text_col))


def split_lines(files: DataFrame) -> DataFrame:
    """Split on line feeds into ``file_path, line_number, line`` rows. Empty lines are dropped after numbering."""
    lines = files.select(
        "file_path", posexplode(split("file_text", "\n")).alias("index", "line")
    )
    return lines.filter("line <> ''").selectExpr(
        "file_path", "index + 1L AS line_number", "line"
    )


def find_rejected_lines(files: DataFrame) -> DataFrame:
    """Return ``file_path, line_number, line, reason`` for each line that the loader skips or is likely to misparse."""
    lines = split_lines(files).withColumn("line", regexp_replace("line", r"\r\z", ""))
    candidates = lines.filter(~col("line").rlike(_BLANK_OR_PLAIN_LINE))
    return candidates.withColumn("reason", reject_reason("line")).filter(
        "reason IS NOT NULL"
    )


def build_file_inventory(files: DataFrame) -> DataFrame:
    """Return ``file_path, bytes, lines, edges, copy_of`` for each file.

    For a duplicate file, ``copy_of`` is the smallest path with the same non-empty content. Contents are compared
    by SHA-256 digest, so they are read once and never shuffled.
    """
    edges = F.filter(
        extract_edge_pairs("file_text"),
        lambda pair: parse_source_id(pair).isNotNull()
        & parse_target_id(pair).isNotNull(),
    )
    file_stats = materialize(
        files.fillna({"file_text": ""}).select(
            "file_path",
            octet_length("file_text").cast("bigint").alias("bytes"),
            size(array_remove(split("file_text", "\n"), ""))
            .cast("bigint")
            .alias("lines"),
            size(edges).cast("bigint").alias("edges"),
            sha2("file_text", 256).alias("digest"),
        )
    )
    by_digest = file_stats.filter("bytes > 0").groupBy("digest")
    digest_stats = by_digest.agg(
        F.min("file_path").alias("original"), count("*").alias("files")
    )
    duplicates = LookupTable.save(digest_stats.filter("files > 1").drop("files"))
    inventory = duplicates.attach(file_stats, "digest", "left")
    return inventory.selectExpr(
        "file_path", "bytes", "lines", "edges", "nullif(original, file_path) copy_of"
    )
