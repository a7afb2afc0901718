"""Expressions for parsing edges from text, where an edge is two ASCII digit sequences separated by a comma."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    exists,
    lit,
    regexp_extract_all,
    size,
    substring_index,
    when,
)

# Equivalent to [0-9]+,[0-9]+. The lookbehind keeps matching linear on long digit sequences.
PAIR = "(?<![0-9])[0-9]++,[0-9]+"


def extract_edge_pairs(text_col: str) -> Column:
    """Extract all non-overlapping ``digits,digits`` matches, left to right."""
    return regexp_extract_all(text_col, lit(PAIR), 0)


def parse_source_id(pair: Column) -> Column:
    """Parse the id before the comma, returning null on 64-bit overflow."""
    return substring_index(pair, ",", 1).try_cast("bigint")


def parse_target_id(pair: Column) -> Column:
    """Parse the id after the comma, returning null on 64-bit overflow."""
    return substring_index(pair, ",", -1).try_cast("bigint")


def reject_reason(line_col: str) -> Column:
    """Return the reason a line yields no edge or a likely incorrect one, or null for a valid line.

    A match next to a minus sign or a decimal point is ``misread``: ``-1,2.5`` loads as the edge from 1 to 2.
    """
    pairs = extract_edge_pairs(line_col)
    has_overflow = exists(
        pairs,
        lambda pair: parse_source_id(pair).isNull() | parse_target_id(pair).isNull(),
    )
    pairs_with_context = regexp_extract_all(line_col, lit(f"[-.]?{PAIR}[.]?"), 0)
    return (
        when(size(pairs) == 0, "no_pair")
        .when(has_overflow, "overflow")
        .when(exists(pairs_with_context, lambda match: match.rlike("[-.]")), "misread")
    )
