"""The bought-next graph: a returned part links to every part on the next line of its order.

Line numbers may repeat, so the join between consecutive lines is many-to-many and its output can be
quadratic. Hot lines are routed through an intermediate *junction* vertex instead, which sums the rank sent by
the returned parts and forwards the total to each part on the next line. The resulting ranks are the same.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    monotonically_increasing_id,
)

from linkrank.functions.scores import DEFAULT_ITERATIONS
from linkrank.operators.graph import Graph
from linkrank.operators.joins import LookupTable
from linkrank.operators.link_index import LinkIndex, index_links
from linkrank.operators.pagerank import Surfer, rank_graph
from linkrank.scratch import materialize, stage_table

HOT_LINE_ROWS = 32


def compute_bought_next_ranks(
    order_lines: DataFrame, iterations: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """Return ``id, rank`` for the parts in ``l_orderkey, l_linenumber, l_partkey, l_returnflag`` rows."""
    valid_lines = order_lines.dropna(subset=["l_orderkey", "l_linenumber", "l_partkey"])
    returned_lines = valid_lines.filter("l_returnflag = 'R'")
    senders = returned_lines.selectExpr(
        "concat(l_orderkey, '/', l_linenumber + 1L) AS line", "l_partkey AS src"
    )
    receivers = valid_lines.selectExpr(
        "concat(l_orderkey, '/', l_linenumber) AS line", "l_partkey AS dst"
    )
    junctions = stage_table(_build_junctions(senders, receivers))
    if not junctions.rows:
        return rank_graph(
            Graph.build(materialize(senders.join(receivers, "line").drop("line"))),
            iterations,
        ).ranks

    lookup = LookupTable(junctions.table, junctions.rows)
    senders, receivers = (
        materialize(lookup.attach(df, "line", "left")) for df in (senders, receivers)
    )
    return rank_graph(
        _RelayedGraph.of(senders, receivers), iterations, [Surfer(weight="pairs")]
    ).ranks


def _build_junctions(senders: DataFrame, receivers: DataFrame) -> DataFrame:
    """Return ``line, senders, receivers, any_receiver, junction`` for each line that is a hot key on either side."""
    grouped = senders.unionByName(receivers, allowMissingColumns=True).groupBy("line")
    line_counts = grouped.agg(
        count("src").alias("senders"),
        count("dst").alias("receivers"),
        F.min("dst").alias("any_receiver"),
    )
    hot_lines = line_counts.filter(greatest("senders", "receivers") > HOT_LINE_ROWS)
    return hot_lines.withColumn("junction", monotonically_increasing_id())


@dataclass(frozen=True)
class _JunctionIndex:
    """Propagates vertex values like a ``LinkIndex``, both along direct edges and through junctions."""

    direct: LinkIndex
    inflow: LinkIndex
    outflow: LinkIndex

    def send(self, vertex_values: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(column).alias(column)
            for column in vertex_values.columns
            if column != "id"
        )
        junction_totals = (
            self.inflow.send(vertex_values)
            .groupBy(col("dst").alias("id"))
            .agg(*sum_exprs)
        )
        return self.direct.send(vertex_values).unionByName(
            self.outflow.send(junction_totals)
        )


@dataclass(frozen=True)
class _RelayedGraph(Graph):
    """A graph with additional implicit edges from each source of a junction to each of its targets."""

    inflow: DataFrame
    outflow: DataFrame

    @classmethod
    def of(cls, senders: DataFrame, receivers: DataFrame) -> "_RelayedGraph":
        is_direct = col("junction").isNull()
        is_relayed = least("senders", "receivers") > 0
        pairs = senders.filter(is_direct).join(receivers.filter(is_direct), "line")
        direct_edges = materialize(pairs.selectExpr("src", "dst", "1L AS pairs"))
        inflow = senders.filter(is_relayed).selectExpr("src", "junction AS dst")
        outflow = receivers.filter(is_relayed).selectExpr(
            "junction AS src", "dst", "1L AS pairs"
        )
        # When computing degrees, one weighted placeholder edge represents all the pairs of a relayed sender.
        placeholder_edges = senders.filter(is_relayed).select(
            "src", "any_receiver", "receivers"
        )
        degree_graph = Graph.build(
            direct_edges.union(placeholder_edges),
            outflow.selectExpr("dst AS id"),
            weights=["pairs"],
        )
        edge_count = degree_graph.edge_count + outflow.count()
        return cls(
            direct_edges,
            degree_graph.vertices,
            degree_graph.size,
            edge_count,
            degree_graph.max_out_degree,
            inflow,
            outflow,
        )

    @contextmanager
    def link_index(self) -> Iterator[_JunctionIndex]:
        with (
            index_links(self.edges, self.partitions, self.max_out_degree) as direct,
            index_links(self.inflow, self.partitions, self.max_out_degree) as inflow,
            index_links(self.outflow, self.partitions) as outflow,
        ):
            yield _JunctionIndex(direct, inflow, outflow)
