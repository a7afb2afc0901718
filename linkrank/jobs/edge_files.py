"""Jobs that read or write edge lists as text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, least, when

from linkrank.functions.scores import DEFAULT_ITERATIONS
from linkrank.operators.edges import filter_valid_edges, build_vertex_table
from linkrank.operators.graph import Graph
from linkrank.operators.joins import LookupTable
from linkrank.operators.ordering import with_row_number
from linkrank.operators.pagerank import rank_graph
from linkrank.scratch import scratch_scope
from linkrank.sources.edge_lists import load_edge_list, write_edge_list
from linkrank.sources.layout import write_and_read_table
from linkrank.sources.rank_output import RankOutput
from linkrank.sources.storage import (
    StoragePath,
    require_writable_output,
    get_write_mode,
)
from linkrank.sources.text_folder import TextFolder
from linkrank.validation import require_at_least, require_id_columns

LINES_PER_FILE = 1_000_000


def rank_edge_files(
    folder: TextFolder,
    out: str,
    iterations: int = DEFAULT_ITERATIONS,
    replace: bool = False,
) -> RankOutput:
    """Run PageRank on the edge lists in a folder and write the ranks as text.

    Pairs with an id that overflows 64 bits are written to ``<out>/quarantine/iterations=<iterations>``.
    """
    require_at_least("iterations", iterations, 0)
    output = RankOutput(folder.spark, out, iterations)
    require_writable_output(folder.spark, output.path, replace)
    edges = load_edge_list(folder, f"{out}/quarantine/iterations={iterations}", replace)
    ranking = rank_graph(Graph.build(edges), iterations)
    output.write(ranking.ranks, ranking.dangling_mass, replace)
    return output


def export_edges(edges: DataFrame, out: str, replace: bool = False) -> TextFolder:
    """Write an edge table to ``<out>/edges`` as text that can be reloaded losslessly.

    The loader ignores signs, so rows with a negative or null endpoint are written to ``<out>/quarantine`` instead.
    """
    require_id_columns("edges", edges, "src", "dst")
    spark, path = edges.sparkSession, f"{out}/edges"
    require_writable_output(spark, path, replace)
    reason = when(expr("src IS NULL OR dst IS NULL"), "null_end").when(
        least("src", "dst") < 0, "negative_end"
    )
    flagged_edges = edges.withColumn("reason", reason)
    write_and_read_table(
        flagged_edges.filter("reason IS NOT NULL"), f"{out}/quarantine", replace
    )
    write_edge_list(edges.filter("src >= 0 AND dst >= 0"), path, replace)
    return TextFolder(spark, path)


@scratch_scope()
def compact_files(
    folder: TextFolder,
    out: str,
    lines_per_file: int = LINES_PER_FILE,
    replace: bool = False,
) -> TextFolder:
    """Compact a folder's non-empty lines, unchanged, into evenly sized files in the new folder ``out``."""
    require_at_least("lines_per_file", lines_per_file, 1)
    spark = folder.spark
    source_uri, target_uri = (
        StoragePath(spark, path).uri().rstrip("/") + "/" for path in (folder.path, out)
    )
    if target_uri != source_uri and target_uri.startswith(source_uri):
        raise ValueError(
            f"{out} lies inside {folder.path}, where every line would then be loaded twice"
        )
    require_writable_output(
        spark, out, replace and not source_uri.startswith(target_uri)
    )
    lines = folder.verbatim_lines().select("line")
    lines.repartition(1 + lines.count() // lines_per_file).write.mode(
        get_write_mode(replace)
    ).text(out)
    return TextFolder(spark, out)


def export_renumbered(
    edges: DataFrame, extra_vertices: DataFrame | None, out: str, replace: bool = False
) -> tuple[DataFrame, TextFolder]:
    """Renumber the vertices from 1 in id order and write the remapped edges to ``<out>/edges`` as text.

    This makes every edge representable as text and reserves 0 for the sentinel. Returns the ``id, number``
    mapping stored in ``<out>/numbers`` and the edge-list folder.
    """
    spark, path = edges.sparkSession, f"{out}/edges"
    require_writable_output(spark, path, replace)
    numbered_vertices = with_row_number(
        build_vertex_table(edges, extra_vertices).select("id"), ["id"], "number"
    )
    id_mapping = write_and_read_table(
        numbered_vertices.selectExpr("id", "number + 1 AS number"),
        f"{out}/numbers",
        replace,
    )
    mapped_edges = LookupTable(id_mapping).attach_to_ends(
        filter_valid_edges(edges).select("src", "dst")
    )
    write_edge_list(
        mapped_edges.selectExpr("src_number AS src", "dst_number AS dst"), path, replace
    )
    return id_mapping, TextFolder(spark, path)
