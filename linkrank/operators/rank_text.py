"""Parsing and auditing the text output of earlier ranking runs.

A *run* is one directory, ``<out_dir>/Iteration<iterations>``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    regexp_extract,
    split,
    when,
)

from linkrank.functions.rank_text import (
    RUN_PATH_PATTERN,
    is_valid_line,
    parse_line_id,
    parse_line_rank,
)
from linkrank.operators.joins import LookupTable
from linkrank.validation import RANK_SUM_TOLERANCE

_RUN_KEY_COLUMNS = ["out_dir", "iterations"]


def parse_rank_lines(lines: DataFrame) -> DataFrame:
    """Parse ``file_path, line`` rows and tag them with their run, skipping empty lines and unrelated files.

    Returns ``out_dir, iterations, in_sidecar, file_path, id, rank, bad_line``. A valid line has an
    ``id`` and a ``rank``; a malformed line has its raw text in ``bad_line``.
    """
    return _parse_lines(_filter_run_files(lines))


def extract_valid_ranks(parsed: DataFrame) -> DataFrame:
    """Return ``out_dir, iterations, id, rank, dangling_mass`` for each valid rank line.

    The dangling mass is null unless the run's sidecar has exactly one valid line.
    """
    valid = parsed.filter("bad_line IS NULL").withColumn(
        "run", concat_ws("/", *_RUN_KEY_COLUMNS)
    )
    sidecars = valid.filter("in_sidecar").groupBy("run")
    mass_lookup = LookupTable.save(
        sidecars.agg(when(count("*") == 1, F.max("rank")).alias("dangling_mass"))
    )
    ranks = valid.filter("NOT in_sidecar").select(
        "run", *_RUN_KEY_COLUMNS, "id", "rank"
    )
    return mass_lookup.attach(ranks, "run", "left").drop("run")


def audit_runs(files: DataFrame) -> DataFrame:
    """Audit ``file_path, file_text`` rows, returning quality metrics and an overall ``sound`` flag per run."""
    run_files = _filter_run_files(files)
    lines = _parse_lines(
        run_files.withColumn("line", explode(split("file_text", "[\r\n]+")))
    )
    rank_id = expr("if(in_sidecar, NULL, id)")
    line_stats = lines.groupBy(*_RUN_KEY_COLUMNS).agg(
        count(rank_id).alias("ranks"),
        expr("count_if(NOT in_sidecar AND bad_line IS NOT NULL) AS bad_lines"),
        (count(rank_id) - count_distinct(rank_id)).alias("repeated_ids"),
        expr("sum(if(in_sidecar, NULL, rank)) AS rank_sum"),
        expr("count_if(in_sidecar AND bad_line IS NULL) = 1 AS has_sidecar"),
    )
    runs = run_files.groupBy(*_RUN_KEY_COLUMNS).agg(
        expr("bool_or(name = '_SUCCESS' AND NOT in_sidecar) AS finished")
    )
    metrics = line_stats.join(runs, _RUN_KEY_COLUMNS, "right").fillna(0).fillna(False)
    is_complete = expr(
        "finished AND has_sidecar AND bad_lines = 0 AND repeated_ids = 0"
    )
    return metrics.withColumn(
        "sound", is_complete & (F.abs(col("rank_sum") - 1) <= RANK_SUM_TOLERANCE)
    )


def _filter_run_files(df: DataFrame) -> DataFrame:
    out_dir, iterations, sidecar, name = (
        regexp_extract("file_path", RUN_PATH_PATTERN, n) for n in range(1, 5)
    )
    return df.filter(col("file_path").rlike(RUN_PATH_PATTERN)).withColumns(
        {
            "out_dir": out_dir,
            "iterations": iterations.try_cast("int"),
            "in_sidecar": sidecar != "",
            "name": name,
        }
    )


def _parse_lines(lines: DataFrame) -> DataFrame:
    data_lines = lines.filter((col("line") != "") & ~col("name").rlike(r"\A[_.]"))
    is_valid = col("valid")
    return data_lines.withColumn("valid", is_valid_line("line")).select(
        *_RUN_KEY_COLUMNS,
        "in_sidecar",
        "file_path",
        when(is_valid, parse_line_id("line")).alias("id"),
        when(is_valid, parse_line_rank("line")).alias("rank"),
        when(~is_valid, col("line")).alias("bad_line"),
    )
