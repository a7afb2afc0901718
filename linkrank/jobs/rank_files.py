"""Jobs that convert between rank tables and the text output of ranking runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linkrank.functions.scores import DEFAULT_ITERATIONS, is_valid_score
from linkrank.operators.rank_step import (
    dangling_mass,
    filter_valid_scores,
    with_out_degree,
)
from linkrank.operators.rank_text import extract_valid_ranks, parse_rank_lines
from linkrank.scratch import materialize
from linkrank.sources.layout import write_and_read_table
from linkrank.sources.rank_output import RankOutput
from linkrank.sources.storage import require_writable_output
from linkrank.sources.text_folder import TextFolder


def export_ranks(
    scores: DataFrame,
    edges: DataFrame,
    out: str,
    iterations: int = DEFAULT_ITERATIONS,
    replace: bool = False,
) -> RankOutput:
    """Write ``id, score`` rows in the rank text format, with the dangling mass in the sidecar.

    Invalid scores are written to ``<out>/quarantine/iterations=<iterations>``.
    """
    output = RankOutput(scores.sparkSession, out, iterations)
    require_writable_output(scores.sparkSession, output.path, replace)
    write_and_read_table(
        scores.filter(~is_valid_score("score")),
        f"{out}/quarantine/iterations={iterations}",
        replace,
    )
    ranks = filter_valid_scores(scores).toDF("id", "rank")
    output.write(
        ranks, dangling_mass(with_out_degree(ranks, edges)).first()[0], replace
    )
    return output


def load_rank_files(folder: TextFolder, out: str, replace: bool = False) -> DataFrame:
    """Load all runs under a folder into the table ``<out>/ranks`` and return it.

    Invalid lines are written to ``<out>/quarantine`` with their file path.
    """
    require_writable_output(folder.spark, f"{out}/ranks", replace)
    parsed_lines = materialize(parse_rank_lines(folder.verbatim_lines()))
    invalid_lines = parsed_lines.filter("bad_line IS NOT NULL").select(
        "file_path", col("bad_line").alias("line")
    )
    write_and_read_table(invalid_lines, f"{out}/quarantine", replace)
    return write_and_read_table(
        extract_valid_ranks(parsed_lines), f"{out}/ranks", replace
    )
