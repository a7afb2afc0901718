"""Tests for chain graph generation, ranking and replication."""

import ast
import logging

import pytest

from linkrank.jobs import chains as jobs
from linkrank.operators import chain_batch, chains
from linkrank.operators.replicate import MAX_ID, replicate_edges, replicate_ranks
from linkrank.validation import DataError
from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    read_part_files,
)
from tests.crawls import make_edges_df, make_df

RANK_WRITERS = [jobs.write_chain_ranks, jobs.write_chain_ranks_by_adjacency]

# Each row holds k, iterations, the ranks at positions 1, 2 and k, and the final dangling mass (from exact fractions).
KNOWN_RANKS = [
    (2, 2, 0.18890625, 0.31109375, 0.31109375, 0.7125),
    (3, 0, 1 / 9, 1 / 9, 1 / 9, 0.0),
    (
        100,
        10,
        1.58881257356108e-05,
        2.93912205233444e-05,
        0.000104700699296695,
        0.0104485380660099,
    ),
    (
        10000,
        10,
        1.50085037021385e-09,
        2.7765731681479e-09,
        1.00045525086732e-08,
        0.00010004355457011,
    ),
]


@pytest.mark.parametrize(
    ("k", "edges", "closed_template"),
    [
        (1, [], [(1, 0)]),
        (2, [(1, 2), (3, 4)], [(1, 2), (2, 0)]),
        (3, [(1, 2), (2, 3), (4, 5), (5, 6), (7, 8), (8, 9)], [(1, 2), (2, 3), (3, 0)]),
    ],
)
def test_small_graphs(spark, k, edges, closed_template):
    assert_same_rows(chains.generate_chain_edges(spark, k), edges)
    assert_same_rows(
        chains.build_chain_template(spark, k, sentinel=True), closed_template
    )


def test_chain_graph_matches_replicated_template_and_avoids_shuffle(spark):
    edges_df = chains.generate_chain_edges(spark, 300)
    replicated_df = replicate_edges(
        chains.build_chain_template(spark, 300), copies=300, stride=300
    )
    assert_same_rows(replicated_df.select("src", "dst"), edges_df)
    assert "Exchange" not in get_physical_plan(edges_df)


@pytest.mark.parametrize("rank", [chains.rank_chains, chains.rank_chains_by_adjacency])
@pytest.mark.parametrize("known", KNOWN_RANKS[:3])
def test_known_ranks(spark, rank, known):
    k, iterations, *expected = known
    ranking = rank(spark, k, iterations)
    ranks = dict(collect_rows(ranking.ranks()))
    mass = ranking.dangling_mass
    last_chain_head = k * k - k + 1
    assert sorted(ranks) == list(range(1, k * k + 1))
    assert [ranks[last_chain_head], ranks[2], ranks[k * k], mass] == pytest.approx(
        expected, rel=1e-12, abs=0
    )


def test_known_ranks_in_batch(spark):
    requests_df = make_df(
        spark,
        "chain_runs",
        [(run_id, *known[:2]) for run_id, known in enumerate(KNOWN_RANKS)],
    )
    rank_rows = collect_rows(
        chain_batch.get_run_ranks(chain_batch.solve_requests(requests_df)).filter(
            "id <= 10000"
        )
    )
    ranks = {(run_id, vertex): (rank, mass) for run_id, vertex, rank, mass in rank_rows}
    for run_id, (k, *_) in enumerate(KNOWN_RANKS):
        actual = [ranks[run_id, 1][0], ranks[run_id, 2][0], *ranks[run_id, k]]
        assert actual == pytest.approx(KNOWN_RANKS[run_id][2:], rel=1e-12, abs=0)


@pytest.mark.parametrize("write", RANK_WRITERS)
def test_text_output_layout(spark, tmp_path, caplog, write):
    with caplog.at_level(logging.INFO, "linkrank"):
        write(spark, str(tmp_path), 2, 1)
    lines = "".join(read_part_files(tmp_path / "Iteration1")).split()
    assert_same_rows(
        map(ast.literal_eval, lines),
        [(1, 0.14375), (2, 0.35625), (3, 0.14375), (4, 0.35625)],
    )
    assert read_part_files(tmp_path / "Iteration1" / "Dummy") == ["(0,0.5)\n"]
    assert "iteration 1: dangling mass 0.5" in caplog.text


@pytest.mark.parametrize("write", RANK_WRITERS)
def test_overwriting_ranks_requires_replace(spark, tmp_path, write):
    write(spark, str(tmp_path), 2, 0)
    with pytest.raises(FileExistsError):
        write(spark, str(tmp_path), 1, 0)
    assert_same_rows(
        write(spark, str(tmp_path), 1, 0, replace=True).read(), [(1, 1.0, 0.0)]
    )


def test_adjacency_job_limits_output_file_count(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(jobs, "MAX_RANK_FILES", 3)
    output = jobs.write_chain_ranks_by_adjacency(spark, str(tmp_path), 300, 1)
    assert (
        len(read_part_files(tmp_path / "Iteration1")) == 3
        and output.read().count() == 300 * 300
    )


def test_edge_list_format(spark, tmp_path):
    jobs.write_chain_graph(spark, str(tmp_path / "graph"), 2)
    assert "".join(read_part_files(tmp_path / "graph")) == "1,2\n3,4\n"
    with pytest.raises(FileExistsError):
        jobs.write_chain_graph(spark, str(tmp_path / "graph"), 2)


def test_round_trip_check_detects_missing_edge(spark, tmp_path, monkeypatch):
    original_load = jobs.load_edge_list
    monkeypatch.setattr(
        jobs, "load_edge_list", lambda folder: original_load(folder).filter("src <> 4")
    )
    with pytest.raises(DataError, match="6 edges were written, but 5"):
        jobs.check_round_trip(spark, str(tmp_path / "graph"), 3)


def test_batch_writes_rejected_requests_and_traces(spark, tmp_path):
    requests = [
        (1, 2, 2),
        (2, 2, -1),
        (3, None, 1),
        (4, 2, None),
        (5, 0, 1),
        (6, 2**31, 1),
    ]
    jobs.run_chain_batch(make_df(spark, "chain_runs", requests), str(tmp_path))
    reasons = [
        (3, "missing_k"),
        (4, "missing_iterations"),
        (5, "k_out_of_range"),
        (6, "k_out_of_range"),
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "rejected")).select("run_id", "reason"),
        reasons,
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "dangling_mass")),
        [(1, 1, 0.5), (1, 2, 0.7125)],
    )


def test_batch_runs_and_traces_100k_iterations(spark):
    solved = chain_batch.solve_requests(
        make_df(spark, "chain_runs", [(1, 3, 100_000), (2, 3, 257)]), teleport=0.0
    )
    ranks, masses = [1 / 9] * 3, []
    for _ in range(100_000):
        masses.append(3 * ranks[-1])
        ranks = [inbound + masses[-1] / 9 for inbound in (0, *ranks[:-1])]
    expected = [
        (run_id, i + 1, masses[i])
        for run_id, iterations in ((1, 100_000), (2, 257))
        for i in range(iterations)
    ]
    assert_same_rows(chain_batch.get_run_traces(solved), expected)
    assert_same_rows(
        chain_batch.get_run_ranks(solved)
        .filter("run_id = 1 AND id <= 3")
        .select("rank"),
        zip(ranks),
    )


@pytest.mark.parametrize("rank", [chains.rank_chains, chains.rank_chains_by_adjacency])
def test_both_implementations_return_dangling_mass_trace(spark, rank):
    assert_same_rows(rank(spark, 2, 2).trace(), [(1, 0.5), (2, 0.7125)])
    assert rank(spark, 2, 0).trace().isEmpty()


@pytest.mark.parametrize("k", [0, -1, 2**31, 2.0])
def test_rejects_invalid_chain_lengths(spark, k):
    with pytest.raises(ValueError, match="k must"):
        chains.generate_chain_edges(spark, k)


def test_replication_allows_full_id_range_but_rejects_overflow_and_zero_copies(spark):
    edges_df = make_edges_df(spark, [(-MAX_ID - 1, -1)])
    assert_same_rows(
        replicate_edges(edges_df, 2), [(0, -MAX_ID - 1, -1), (1, 0, MAX_ID)]
    )
    with pytest.raises(ValueError, match="64 bits"):
        replicate_edges(edges_df, 3)
    with pytest.raises(ValueError, match="copies"):
        replicate_ranks(make_df(spark, "id BIGINT, rank DOUBLE", [(1, 1.0)]), 0)
