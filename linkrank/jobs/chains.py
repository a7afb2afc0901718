"""Jobs that generate and rank a graph of k chains with k vertices each."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from linkrank.functions.scores import DEFAULT_ITERATIONS
from linkrank.operators import chain_batch, chains
from linkrank.operators.graph import Graph
from linkrank.operators.pagerank import rank_graph
from linkrank.sources.edge_lists import load_edge_list, write_edge_list
from linkrank.sources.layout import coalesce_output, write_and_read_table
from linkrank.sources.rank_output import RankOutput
from linkrank.sources.storage import require_writable_output
from linkrank.sources.text_folder import TextFolder
from linkrank.validation import DataError, require_unit_sum

MAX_RANK_FILES = 1_000


def write_chain_graph(
    spark: SparkSession, out: str, k: int, replace: bool = False
) -> TextFolder:
    """Write the graph's ``k * (k - 1)`` edges to ``out`` as ``src,dst`` lines."""
    require_writable_output(spark, out, replace)
    write_edge_list(chains.generate_chain_edges(spark, k), out, replace)
    return TextFolder(spark, out)


def write_chain_ranks(
    spark: SparkSession,
    out: str,
    k: int,
    iterations: int = DEFAULT_ITERATIONS,
    replace: bool = False,
) -> RankOutput:
    """Rank the graph and write its ranks and last dangling mass as text."""
    output = RankOutput(spark, out, iterations)
    require_writable_output(spark, output.path, replace)
    ranking = chains.rank_chains(spark, k, iterations)
    output.write(ranking.ranks("string"), ranking.dangling_mass, replace)
    return output


def write_chain_ranks_by_adjacency(
    spark: SparkSession,
    out: str,
    k: int,
    iterations: int = DEFAULT_ITERATIONS,
    replace: bool = False,
) -> RankOutput:
    """Rank the graph from adjacency lists and write the ranks in at most ``min(k, 1000)`` files."""
    output = RankOutput(spark, out, iterations)
    require_writable_output(spark, output.path, replace)
    ranking = chains.rank_chains_by_adjacency(spark, k, iterations)
    output.write(
        coalesce_output(ranking.ranks("string"), min(k, MAX_RANK_FILES)),
        ranking.dangling_mass,
        replace,
    )
    return output


def check_round_trip(
    spark: SparkSession,
    out: str,
    k: int,
    iterations: int = DEFAULT_ITERATIONS,
    replace: bool = False,
) -> DataFrame:
    """Write the graph, reload it and run general PageRank on it without exploiting its symmetry.

    This validates the writer, the loader and the PageRank implementation at any scale. Raises ``DataError`` if
    edges or rank mass were lost. Otherwise returns ``position, vertices, out_edges, min_rank, max_rank`` for each
    position in a chain.
    """
    edges = load_edge_list(write_chain_graph(spark, out, k, replace))
    graph = Graph.build(edges, chains.vertex_range(spark, k * k))
    if graph.edge_count != k * (k - 1):
        raise DataError(
            f"{k * (k - 1)} edges were written, but {graph.edge_count} were loaded"
        )
    ranks = rank_graph(graph, iterations, keep=["out_degree"]).ranks
    require_unit_sum(ranks.agg(F.sum("rank")).first()[0])
    return ranks.groupBy(((col("id") - 1) % k + 1).alias("position")).agg(
        count("*").alias("vertices"),
        F.sum("out_degree").alias("out_edges"),
        F.min("rank").alias("min_rank"),
        F.max("rank").alias("max_rank"),
    )


def run_chain_batch(requests: DataFrame, out: str, replace: bool = False) -> DataFrame:
    """Run all valid ``run_id, k, iterations`` requests and return their ranks.

    Writes ``ranks``, ``dangling_mass`` (per run and iteration) and ``rejected`` under ``out``.
    """
    write_and_read_table(
        chain_batch.get_rejected_requests(requests), f"{out}/rejected", replace
    )
    results = chain_batch.solve_requests(requests)
    write_and_read_table(
        chain_batch.get_run_traces(results), f"{out}/dangling_mass", replace
    )
    return write_and_read_table(
        chain_batch.get_run_ranks(results), f"{out}/ranks", replace
    )
