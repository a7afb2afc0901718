"""A directed graph with precomputed statistics for iterative algorithms."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from linkrank.operators.edges import filter_valid_edges, build_vertex_table
from linkrank.operators.labels import get_page_sites
from linkrank.operators.link_index import LinkIndex, index_links
from linkrank.operators.site_index import SiteIndex, index_by_site
from linkrank.scratch import checkpointed
from linkrank.session import size_tasks_for_narrow_rows, estimate_partition_count

# Below this edge count, partitioning by site costs more than the shuffles it avoids.
SITE_LAYOUT_EDGES = 2_000_000


@dataclass(frozen=True)
class Graph:
    """Edges, their checkpointed ``build_vertex_table`` output and the counts that determine partitioning."""

    edges: DataFrame
    vertices: DataFrame
    size: int
    edge_count: int
    max_out_degree: int
    sites: DataFrame | None = field(default=None, kw_only=True)

    @classmethod
    def build(
        cls,
        edges: DataFrame,
        listed: DataFrame | None = None,
        weights: Sequence[str] = (),
    ) -> Self:
        """Build a graph and compute its statistics in one pass.

        ``listed`` adds vertices that may be isolated, and may provide their ``site_id``. Rows with a null endpoint
        are dropped. ``edges`` is read again later, so materialize it if it is expensive to recompute.
        """
        edges = filter_valid_edges(edges).select("src", "dst", *weights)
        sites = (
            get_page_sites(listed)
            if listed is not None and "site_id" in listed.columns
            else None
        )
        is_large = (
            sites is not None and (edge_count := edges.count()) >= SITE_LAYOUT_EDGES
        )
        with size_tasks_for_narrow_rows(edges.sparkSession):
            vertices, metrics = checkpointed(
                build_vertex_table(
                    edges,
                    listed,
                    weights,
                    (
                        estimate_partition_count(edges.sparkSession, edge_count)
                        if is_large
                        else None
                    ),
                ),
                size=count("*"),
                edge_count=zeroifnull(F.sum("out_degree")),
                max_out_degree=zeroifnull(F.max("out_degree")),
            )
        return cls(edges, vertices, **metrics, sites=sites)

    @property
    def partitions(self) -> int:
        """The recommended partition count for an iteration over this graph."""
        return estimate_partition_count(
            self.edges.sparkSession, self.size + self.edge_count
        )

    @property
    def is_packed(self) -> bool:
        """Whether the graph has sites and is large enough to be partitioned by site into packed arrays."""
        return self.sites is not None and self.edge_count >= SITE_LAYOUT_EDGES

    def with_vertices(self, vertices: DataFrame) -> Self:
        """Return a copy with a new vertex table, which may add columns but must keep the same rows."""
        return replace(self, vertices=vertices)

    def link_index(self) -> AbstractContextManager[LinkIndex]:
        """Index the edges for propagating values from sources to targets."""
        return index_links(self.edges, self.partitions, self.max_out_degree)

    def sum_index(self) -> AbstractContextManager[LinkIndex | SiteIndex]:
        """Index the edges for summing values over in-edges, partitioned by site if the graph is large and has sites."""
        if not self.is_packed:
            return self.link_index()
        return index_by_site(self.edges, self.vertices, self.sites, self.partitions)
