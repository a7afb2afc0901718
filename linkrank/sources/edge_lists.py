"""Read and write edge lists stored as directories of ``src,dst`` text files."""

from pyspark.sql import DataFrame

from linkrank.operators.edge_text import (
    match_pairs,
    filter_matched_edges,
    filter_oversized_matches,
)
from linkrank.scratch import materialize
from linkrank.session import optimize_small_file_reads
from linkrank.sources.storage import get_write_mode
from linkrank.sources.text_folder import TextFolder
from linkrank.validation import DataError


def write_edge_list(edges: DataFrame, path: str, replace: bool = False) -> None:
    """Write one ``src,dst`` line per edge, without a header, spaces or parentheses."""
    edges.selectExpr("concat(src, ',', dst)").write.mode(get_write_mode(replace)).text(
        path
    )


def load_matches(folder: TextFolder) -> DataFrame:
    """Apply ``match_pairs`` to every line in ``folder`` and materialize the result to avoid reparsing."""
    with optimize_small_file_reads(folder.spark):
        return materialize(match_pairs(folder.lines(), "line"))


def load_edge_list(
    folder: TextFolder, quarantine: str | None = None, replace: bool = False
) -> DataFrame:
    """Return ``file_path, src, dst`` for every ``digits,digits`` match in ``folder``, ignoring other text.

    By default, a number that overflows 64 bits raises ``DataError``. If a ``quarantine`` path is given,
    those matches are written there with their file path and the valid edges are loaded.
    """
    matches = load_matches(folder)
    oversized = filter_oversized_matches(matches)
    if quarantine:
        oversized.write.mode(get_write_mode(replace)).parquet(quarantine)
    elif invalid_row := oversized.first():
        raise DataError(
            f"{invalid_row.file_path} holds a number that does not fit 64 bits: {invalid_row.pair}"
        )
    return filter_matched_edges(matches)
