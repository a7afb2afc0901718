"""The rank text format: ``(id,rank)`` lines in ``<out>/Iteration<T>``, with a sidecar subfolder."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, ltrim, rtrim, substring_index

# Output folder names, and the sentinel id under which the sidecar stores the dangling mass.
RUN_FOLDER = "Iteration"
SIDECAR_FOLDER = "Dummy"
SIDECAR_ID = 0

RUN_PATH_PATTERN = (
    rf"(?s)\A(.*)/{RUN_FOLDER}([0-9]{{1,9}})/({SIDECAR_FOLDER}/)?([^/]+)\z"
)
RANK_LINE_PATTERN = r"\A\(-?[0-9]+,[0-9][.][0-9]+(E-[0-9]+)?\)\z"


def format_rank_line(vertex_id: Column, rank: Column) -> Column:
    """Format an ``(id,rank)`` line with enough precision to round-trip the double."""
    return concat(
        lit("("), vertex_id.cast("string"), lit(","), rank.cast("string"), lit(")")
    )


def parse_line_id(line_col: str) -> Column:
    """Parse the id from a rank line, returning null if it is not a 64-bit integer."""
    return ltrim(substring_index(line_col, ",", 1), lit("(")).try_cast("bigint")


def parse_line_rank(line_col: str) -> Column:
    """Parse the rank from a rank line, returning null if it is not numeric."""
    return rtrim(substring_index(line_col, ",", -1), lit(")")).try_cast("double")


def is_valid_line(line_col: str) -> Column:
    """Check that a line exactly matches the rank output format: complete, with a finite, non-negative rank."""
    return col(line_col).rlike(RANK_LINE_PATTERN) & parse_line_id(line_col).isNotNull()
