"""Input tables and output directory for a single query."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators.graph import Graph
from linkrank.scratch import make_scratch_path
from linkrank.sources.tables import read_table
from linkrank.sources.text_folder import TextFolder, unpack_files


class CrawlDataset:
    """Provides the tables in ``data_dir``, each validated once, and the query output directory ``out``."""

    def __init__(self, spark: SparkSession, data_dir: str, out: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._out = out
        self._tables: dict[str, DataFrame] = {}

    @property
    def out(self) -> str:
        """The configured output directory, defaulting to a scratch directory."""
        self._out = self._out or make_scratch_path(self.spark, "out")
        return self._out

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.data_dir, name)
        return self._tables[name]

    @property
    def edges(self) -> DataFrame:
        return self.table("graph_edges")

    @property
    def pages(self) -> DataFrame:
        return self.table("graph_vertices")

    @property
    def scores(self) -> DataFrame:
        return self.table("stored_ranks")

    @property
    def feed(self) -> DataFrame:
        return self.table("edge_changes")

    def graph(self) -> Graph:
        """Build the link graph, including isolated pages from the vertex table."""
        return Graph.build(self.edges, self.pages)

    def unpacked(self, name: str) -> TextFolder:
        """Unpack a table of archived files into a scratch directory, restoring their original layout."""
        return unpack_files(self.table(name), make_scratch_path(self.spark, name))
