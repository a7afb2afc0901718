"""Tests for the command-line interface."""

import inspect

import pyarrow.parquet as pq
import pytest

from linkrank.cli import main
from linkrank.plans import preparation_sql, streams_sql
from tests.brute_force import SmallGraph
from tests.compare import assert_matches_sql, assert_same_rows, read_part_files
from tests.crawls import make_arrow_table, make_edge_case_feed


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


@pytest.mark.parametrize(
    "command",
    [
        "",
        "chain-pagerank out 3",
        "chain-pagerank out three 1",
        "chain-pagerank-adjacency out 3 -1",
        "chain-graph out 0",
        "chain-graph out 3 4",
        "pagerank edges out --teleport 2",
        "query unknown data out",
        "watch-feed bursts feed data out --horizon 1h",
    ],
)
def test_invalid_arguments_print_usage(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(command.split())
    assert exc_info.value.code == 2 and "usage: linkrank" in capsys.readouterr().err


def test_generate_then_load_then_rank(run, tmp_path, capsys):
    assert run("chain-graph", tmp_path / "graph", 2) == 0
    assert run("load-edges", tmp_path / "graph") == 0
    assert capsys.readouterr().out == "2 edges\n"
    assert run("rank-edge-files", tmp_path / "graph", tmp_path / "ranks", 1) == 0
    assert read_part_files(tmp_path / "ranks" / "Iteration1" / "Dummy") == ["(0,0.5)\n"]


@pytest.mark.parametrize("command", ["chain-pagerank", "chain-pagerank-adjacency"])
def test_overwriting_output_requires_replace_flag(run, tmp_path, capsys, command):
    assert run(command, tmp_path, 2, 0) == 0
    assert run(command, tmp_path, 2, 0) == 1
    assert "already exists" in capsys.readouterr().err
    assert run(command, tmp_path, 2, 0, "--replace") == 0


def test_load_edges_is_strict_unless_quarantine_is_set(run, tmp_path):
    assert run("load-edges", tmp_path / "in") == 1
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "edges").write_text(f"{2**63},1\n2,3")
    assert run("load-edges", tmp_path / "in") == 1
    assert (
        run(
            "load-edges",
            tmp_path / "in",
            "--quarantine",
            tmp_path / "aside",
            "--table",
            tmp_path / "edges",
        )
        == 0
    )
    assert pq.read_table(tmp_path / "edges").to_pylist() == [
        {"file_path": "edges", "src": 2, "dst": 3}
    ]


def test_pagerank_on_parquet_tables(spark, run, awkward_crawl, tmp_path):
    options = [
        "--vertices",
        f"{awkward_crawl}/graph_vertices.parquet",
        "--saves",
        tmp_path / "saves",
    ]
    options += ["--iterations", 2, "--teleport", 0.3]
    assert (
        run(
            "pagerank",
            f"{awkward_crawl}/graph_edges.parquet",
            tmp_path / "ranks",
            *options,
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/ranks"),
        SmallGraph.of_crawl(awkward_crawl).ranks(2, 0.3).items(),
    )


def test_named_query_persists_result_and_side_outputs(
    spark, run, awkward_crawl, tmp_path
):
    assert run("query", "simple_graph", awkward_crawl, tmp_path) == 0
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"),
        awkward_crawl,
        preparation_sql.SIMPLE_GRAPH,
    )
    reason_counts_df = (
        spark.read.parquet(f"{tmp_path}/files/quarantine").groupBy("reason").count()
    )
    assert_same_rows(reason_counts_df, [("null_end", 3), ("self_loop", 2)])


@pytest.mark.parametrize(
    "name", ["chain_graph", "adjacency_list", "compact_edge_files", "renumber_graph"]
)
def test_overwriting_query_output_requires_replace_flag(
    run, awkward_crawl, tmp_path, name
):
    assert [
        run("query", name, awkward_crawl, tmp_path, *flags)
        for flags in ([], [], ["--replace"])
    ] == [0, 1, 0]


def test_watch_feed_processes_all_available_data(spark, run, awkward_crawl, tmp_path):
    (tmp_path / "landing").mkdir()
    pq.write_table(
        make_arrow_table("edge_changes", make_edge_case_feed()),
        tmp_path / "landing" / "all",
    )
    assert (
        run(
            "watch-feed",
            "bursts",
            tmp_path / "landing",
            awkward_crawl,
            tmp_path / "out",
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out/bursts/*"),
        awkward_crawl,
        streams_sql.LINK_BURSTS,
    )
