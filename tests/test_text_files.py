"""Tests for reading and writing edge lists and ranks as text files."""

import gzip

import pytest

from linkrank.jobs.edge_files import compact_files, export_edges
from linkrank.jobs.rank_files import export_ranks, load_rank_files
from linkrank.operators.edge_text import extract_edges, find_rejected_lines
from linkrank.operators.rank_text import audit_runs
from linkrank.session import sql_settings
from linkrank.sources.edge_lists import load_edge_list
from linkrank.sources.text_folder import TextFolder, unpack_files
from linkrank.validation import DataError
from tests.compare import assert_same_rows, collect_rows, read_part_files
from tests.crawls import make_edge_case_tables, make_edges_df, make_df

# Synthetic input lines mapped to their expected edges and rejection reason, if any.
MALFORMED_LINE_CASES = {
    "1,2": ([(1, 2)], None),
    "(3,4)": ([(3, 4)], None),
    "5,6,7": ([(5, 6)], None),
    "5,6,7.": ([(5, 6)], None),
    "8,9,10,11": ([(8, 9), (10, 11)], None),
    "a 20,21 b 22,23": ([(20, 21), (22, 23)], None),
    "007,08": ([(7, 8)], None),
    " \t": ([], None),
    "-12,13": ([(12, 13)], "misread"),
    "1.5,2": ([(5, 2)], "misread"),
    "(7,1.5E-4)": ([(7, 1)], "misread"),
    "14,-15": ([], "no_pair"),
    "16, 17": ([], "no_pair"),
    "18\t19": ([], "no_pair"),
    "١,٢": ([], "no_pair"),
    "src,dst": ([], "no_pair"),
    f"-{2**63},1 2,{2**63 - 1}": ([(2, 2**63 - 1)], "overflow"),
}


def make_text_folder(spark, path, files):
    for name, text in files.items():
        (path / name).parent.mkdir(parents=True, exist_ok=True)
        (path / name).write_bytes(text.encode())
    return TextFolder(spark, str(path))


def test_malformed_lines_yield_expected_edges_and_rejections(spark):
    files_df = make_df(
        spark, "edge_files", [(line, f"\n{line}\r\n") for line in MALFORMED_LINE_CASES]
    )
    expected_edges = [
        (line, *edge)
        for line, (line_edges, _) in MALFORMED_LINE_CASES.items()
        for edge in line_edges
    ]
    assert_same_rows(extract_edges(files_df, "file_text"), expected_edges)
    assert_same_rows(
        find_rejected_lines(files_df),
        [
            (line, 2, line, reason)
            for line, (_, reason) in MALFORMED_LINE_CASES.items()
            if reason
        ],
    )


def test_edge_is_extracted_after_long_digit_sequence(spark):
    files_df = make_df(spark, "edge_files", [("long", "7" * 2_000_000 + " 1,2")])
    assert_same_rows(extract_edges(files_df, "file_text"), [("long", 1, 2)])


def test_load_edge_list_reads_recursively_and_skips_hidden_files(spark, tmp_path):
    files = {
        "a+b %20.csv": "1,2\r\n1,2",
        "day=1/deep/part": "3,4\n",
        "_SUCCESS": "9,9",
        ".part.swp": "9,9",
    }
    edges_df = load_edge_list(make_text_folder(spark, tmp_path / "in put", files))
    assert_same_rows(
        edges_df,
        [("a+b %20.csv", 1, 2), ("a+b %20.csv", 1, 2), ("day=1/deep/part", 3, 4)],
    )


def test_missing_directory_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        TextFolder(spark, str(tmp_path / "missing"))


def test_overflow_fails_strict_load_and_is_quarantined_by_lenient_load(spark, tmp_path):
    folder = make_text_folder(spark, tmp_path / "in", {"big": f"1,{2**63} 3,4"})
    quarantine_path = str(tmp_path / "aside")
    with pytest.raises(DataError, match="big holds a number"):
        load_edge_list(folder)
    assert_same_rows(load_edge_list(folder, quarantine_path), [("big", 3, 4)])
    assert_same_rows(spark.read.parquet(quarantine_path), [("big", f"1,{2**63}")])


def test_unpack_files_prevents_path_traversal(spark, tmp_path):
    files = make_edge_case_tables()["edge_files"]
    unpack_files(make_df(spark, "edge_files", files), str(tmp_path / "a b" / "inside"))
    output_paths = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert all(
        path.is_relative_to(tmp_path / "a b" / "inside") for path in output_paths
    )
    assert sorted(path.read_bytes().decode() for path in output_paths) == sorted(
        text or "" for _, text in files
    )


def test_unpack_files_fails_fast_on_filesystem_unsupported_by_pyarrow(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.unpacking.link./in", tmp_path.as_uri()
    )
    with pytest.raises(ValueError, match="PyArrow does not"):
        unpack_files(
            make_df(spark, "edge_files", [("a", "1,2")]), "viewfs://unpacking/in/files"
        )


@pytest.mark.parametrize("split_bytes", [7, 1_000_000])
def test_byte_order_mark_is_preserved_for_any_split_size(spark, tmp_path, split_bytes):
    texts = ["\ufeff1,2\n3,4\n" * 3, "\ufeff1,2\r\n5,6", "\ufeff", "\ufeff\n\n"]
    texts += ["1,2\n\ufeff7,8\r\r\n", "a\n\n\n", "ab"]
    folder = make_text_folder(
        spark, tmp_path, {str(i): text for i, text in enumerate(texts)}
    )
    (tmp_path / "packed.gz").write_bytes(gzip.compress("\ufeff9,9".encode()))
    expected = [
        (str(i), line)
        for i, text in enumerate(texts)
        for line in text.splitlines()
        if line
    ]
    with sql_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        lines_df = folder.verbatim_lines()
    assert_same_rows(lines_df, [*expected, ("packed.gz", "\ufeff9,9")])


def test_loader_and_audit_both_reject_line_with_byte_order_mark(spark, tmp_path):
    files = {"run/Iteration1/part-0": "\ufeff(1,0.5)\n(2,0.5)\n"}
    loaded_df = load_rank_files(
        make_text_folder(spark, tmp_path / "in", files), str(tmp_path / "out")
    )
    assert_same_rows(loaded_df.select("id"), [(2,)])
    assert_same_rows(
        audit_runs(make_df(spark, "rank_files", files.items())).select(
            "ranks", "bad_lines"
        ),
        [(1, 1)],
    )


def test_compaction_limits_file_count_and_preserves_source(spark, tmp_path):
    files = {"a": "1,2", "b": "3,4\r\n\r\n x \r1,2\n", "c": "É,5\n", "d": ""}
    compact_files(
        make_text_folder(spark, tmp_path / "in", files),
        str(tmp_path / "out"),
        lines_per_file=3,
    )
    part_contents = read_part_files(tmp_path / "out")
    assert len(part_contents) <= 2
    assert sorted("".join(part_contents).splitlines()) == [
        " x ",
        "1,2",
        "1,2",
        "3,4",
        "É,5",
    ]
    assert {
        path.name: path.read_bytes().decode() for path in (tmp_path / "in").iterdir()
    } == files


def test_compaction_rejects_output_path_inside_source(spark, tmp_path):
    folder = make_text_folder(spark, tmp_path, {"a": "1,2"})
    with pytest.raises(ValueError, match="lies inside"):
        compact_files(folder, str(tmp_path / "compact"))
    with pytest.raises(FileExistsError):
        compact_files(folder, str(tmp_path))
    with pytest.raises(FileExistsError):
        compact_files(folder, str(tmp_path), replace=True)


def test_every_input_edge_is_exported_or_quarantined(spark, tmp_path):
    edges_df = make_edges_df(spark, [(0, 0), (1, 2), (1, 2), (-1, 2), (None, -2)])
    assert_same_rows(
        load_edge_list(export_edges(edges_df, str(tmp_path))).drop("file_path"),
        [(0, 0), (1, 2), (1, 2)],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"),
        [(-1, 2, "negative_end"), (None, -2, "null_end")],
    )
    with pytest.raises(FileExistsError):
        export_edges(edges_df, str(tmp_path))


def test_exported_scores_round_trip_exactly(spark, tmp_path):
    valid_rows = [
        (-(2**63), 5e-324),
        (-1, 0.1 + 0.2),
        (0, 2e23),
        (1, 1.7976931348623157e308),
    ]
    scores_df = make_df(spark, "stored_ranks", [*valid_rows, (2, None), (3, -1.0)])
    output = export_ranks(
        scores_df, make_edges_df(spark, [(1, 0), (0, None)]), str(tmp_path)
    )
    assert sorted(collect_rows(output.read())) == [(*row, 2e23) for row in valid_rows]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("id"), [(2,), (3,)]
    )


def test_exported_runs_round_trip_and_corrupt_lines_are_quarantined(spark, tmp_path):
    scores_df = make_df(spark, "stored_ranks", [(0, 0.75), (1, 0.25)])
    export_ranks(
        scores_df,
        make_edges_df(spark, [(0, 1)]),
        str(tmp_path / "runs" / "first"),
        iterations=3,
    )
    # Simulate a file truncated mid-line.
    folder = make_text_folder(
        spark, tmp_path / "runs", {"second/Iteration1/part-0": "(5,1.0)\n(6,0."}
    )
    loaded_df = load_rank_files(folder, str(tmp_path / "out"))
    assert_same_rows(
        loaded_df,
        [
            ("first", 3, 0, 0.75, 0.25),
            ("first", 3, 1, 0.25, 0.25),
            ("second", 1, 5, 1.0, None),
        ],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine"),
        [("second/Iteration1/part-0", "(6,0.")],
    )
