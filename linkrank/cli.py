"""Link analysis for large directed graphs on Apache Spark."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from linkrank.functions.scores import DEFAULT_ITERATIONS, TELEPORT_PROBABILITY
from linkrank.jobs import chains, edge_files, ranking
from linkrank.operators.chains import MAX_CHAIN_LENGTH
from linkrank.plans.catalog import get_all_queries
from linkrank.plans.crawl import CrawlDataset
from linkrank.plans.streams import FEED_JOBS
from linkrank.session import build_session
from linkrank.sources.edge_lists import load_edge_list
from linkrank.sources.layout import write_and_read_table
from linkrank.sources.storage import require_writable_output
from linkrank.sources.text_folder import TextFolder
from linkrank.streaming.edge_ingest import EdgeIngest
from linkrank.streaming.feed import FILES_PER_BATCH, read_feed
from linkrank.validation import DataError


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code. Invalid arguments exit with a usage message before Spark starts."""
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("linkrank").setLevel(logging.INFO)
    try:
        command(spark or build_session(), **arguments)
    except (DataError, FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"linkrank: {error}", file=sys.stderr)
        return 1
    return 0


def load_edges(
    spark: SparkSession,
    folder: str,
    table: str | None,
    quarantine: str | None,
    replace: bool,
) -> None:
    """Load the edges in a folder of loosely formatted text and count them."""
    edges = load_edge_list(TextFolder(spark, folder), quarantine, replace)
    print(
        f"{(write_and_read_table(edges, table, replace) if table else edges).count()} edges"
    )


def rank_edge_files(
    spark: SparkSession, folder: str, out: str, iterations: int, replace: bool
) -> None:
    """Rank the edges in a folder of text and write the ranks as text."""
    edge_files.rank_edge_files(TextFolder(spark, folder), out, iterations, replace)


def pagerank(
    spark: SparkSession, edges: str, out: str, vertices: str | None, **options
) -> None:
    """Rank a Parquet table of edges and write the ranks as a Parquet table."""
    extra_vertices = spark.read.parquet(vertices) if vertices else None
    ranking.rank_edge_table(spark.read.parquet(edges), extra_vertices, out, **options)


def query(
    spark: SparkSession, name: str, data_dir: str, out: str, replace: bool
) -> None:
    """Run a predefined query over a crawl. Write the result to OUT/result and any other output to OUT/files."""
    require_writable_output(spark, f"{out}/result", replace)
    query_fn = get_all_queries()[name]
    options = {"out": f"{out}/files", "replace": replace}
    query_kwargs = {
        option: value
        for option, value in options.items()
        if option in inspect.signature(query_fn).parameters
    }
    write_and_read_table(
        query_fn(spark, data_dir, **query_kwargs), f"{out}/result", replace
    )


def watch_files(
    spark: SparkSession,
    folder: str,
    out: str,
    interval: str | None,
    files_per_batch: int,
) -> None:
    """Ingest the edge-list files that land in a folder."""
    EdgeIngest(spark, out).run(
        TextFolder(spark, folder).stream_lines(files_per_batch), interval
    )


def watch_feed(
    spark: SparkSession,
    job: str,
    folder: str,
    data_dir: str,
    out: str,
    interval: str | None,
    **options,
) -> None:
    """Run a streaming job over the Parquet files of link changes that land in a folder."""
    FEED_JOBS[job](CrawlDataset(spark, data_dir, out)).run(
        read_feed(spark, folder, **options), interval
    )


def _bounded_number_type(
    number_type: type, min_value: float, max_value: float
) -> Callable[[str], float]:
    def number(text: str) -> float:
        if not min_value <= number_type(text) <= max_value:
            raise argparse.ArgumentTypeError(
                f"must lie between {min_value} and {max_value}"
            )
        return number_type(text)

    return number


def _build_parser() -> argparse.ArgumentParser:
    non_negative_int = _bounded_number_type(int, 0, 2**31 - 1)
    argument_specs = {
        "data_dir": {"help": "folder with the crawl's tables"},
        "edges": {"help": "Parquet table with the columns src and dst"},
        "folder": {"help": "input folder"},
        "iterations": {"type": non_negative_int, "help": "number of iterations"},
        "job": {"choices": FEED_JOBS},
        "k": {
            "type": _bounded_number_type(int, 1, MAX_CHAIN_LENGTH),
            "help": "number of chains, and their length",
        },
        "name": {
            "choices": get_all_queries(),
            "metavar": "name",
            "help": "one of: %(choices)s",
        },
        "out": {"help": "output folder"},
        "--files-per-batch": {
            "type": _bounded_number_type(int, 1, 2**31 - 1),
            "default": FILES_PER_BATCH,
        },
        "--interval": {
            "help": "such as '1 minute'; without it the job stops once it has caught up"
        },
        "--iterations": {"type": non_negative_int, "default": DEFAULT_ITERATIONS},
        "--quarantine": {
            "help": "set numbers beyond 64 bits aside in this table instead of failing"
        },
        "--replace": {"action": "store_true", "help": "replace existing output"},
        "--saves": {
            "help": "save every iteration in this folder, and resume from what it holds"
        },
        "--table": {"help": "write the edges to this Parquet table"},
        "--teleport": {
            "type": _bounded_number_type(float, 0, 1),
            "default": TELEPORT_PROBABILITY,
            "help": "chance of a random jump",
        },
        "--vertices": {"help": "Parquet table whose column id lists further vertices"},
    }
    commands = {
        "chain-graph": (chains.write_chain_graph, "out k --replace"),
        "chain-pagerank": (chains.write_chain_ranks, "out k iterations --replace"),
        "chain-pagerank-adjacency": (
            chains.write_chain_ranks_by_adjacency,
            "out k iterations --replace",
        ),
        "load-edges": (load_edges, "folder --table --quarantine --replace"),
        "rank-edge-files": (rank_edge_files, "folder out iterations --replace"),
        "pagerank": (
            pagerank,
            "edges out --vertices --iterations --teleport --saves --replace",
        ),
        "query": (query, "name data_dir out --replace"),
        "watch-files": (watch_files, "folder out --interval --files-per-batch"),
        "watch-feed": (
            watch_feed,
            "job folder data_dir out --interval --files-per-batch",
        ),
    }
    parser = argparse.ArgumentParser(prog="linkrank", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, argument_names) in commands.items():
        summary = command.__doc__.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for argument in argument_names.split():
            subparser.add_argument(argument, **argument_specs[argument])
    return parser
