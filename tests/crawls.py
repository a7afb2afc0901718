"""Small handwritten test datasets. All IDs, URLs and malformed files are synthetic."""

import datetime
import random
from collections.abc import Iterable
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from linkrank.sources.tables import SCHEMAS
from tests.compare import timestamp_at

SECONDS_PER_DAY = 86_400
NAN, INFINITY = float("nan"), float("inf")

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is a DDL string or the name of a crawl table."""
    columns = [column.split() for column in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[sql_type]) for name, sql_type in columns
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_edges_df(spark: SparkSession, edges: Iterable[tuple]) -> DataFrame:
    return make_df(spark, "graph_edges", edges)


def make_ids_df(spark: SparkSession, ids: Iterable[int | None]) -> DataFrame:
    return make_df(spark, "id BIGINT", [(vertex,) for vertex in ids])


def write_crawl(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all crawl tables as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def change(
    change_id: int,
    op: str | None,
    src: int | None,
    dst: int | None,
    event_time: float,
    late: float = 0,
) -> tuple:
    """Build a change feed row. ``event_time`` is a ``timestamp_at`` offset and ``late`` the delay, in seconds."""
    return (
        change_id,
        op,
        src,
        dst,
        timestamp_at(event_time),
        timestamp_at(event_time + late),
    )


def random_edges(seed: int, num_vertices: int, num_edges: int) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [
        (rng.randrange(num_vertices) - 5, rng.randrange(num_vertices) - 5)
        for _ in range(num_edges)
    ]


def make_skewed_tables() -> dict[str, list[tuple]]:
    """Build a crawl with hot source and target keys, a heavily duplicated edge, a large site and many mirror pages."""
    hot_edges = (
        [(7, target) for target in range(90)]
        + [(source, 11) for source in range(90)]
        + [(3, 4)] * 90
    )
    mirror_edges = [
        (page, target)
        for page in range(200, 230)
        for target in range(20, 26 + page % 2)
    ]
    return {
        "graph_edges": random_edges(1, 100, 150) + hot_edges + mirror_edges,
        "graph_vertices": [(page, max(page // 10, 5), None) for page in range(100)],
        "stored_ranks": [(page, float(max(page, 60))) for page in range(90)],
        "topic_pages": [(7, "news", 1.0), (93, "games", 1.0)],
        "edge_changes": [
            change(n, "add" if n * n % 7 < 3 else "remove", 3, 4, n // 3)
            for n in range(120)
        ]
        + [change(200 + n, "add", n, 11, 50 * n) for n in range(60)],
    }


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build a crawl in which nearly every row is an edge case."""
    return {
        "graph_edges": _make_edges(),
        "graph_vertices": [
            (0, 0, "/zero"),
            (99, None, None),
            (98, 7, "/ünlinked"),
            (2**60, -1, "/far"),
        ]
        + [(page, page % 3 or None, f"/page/{page}") for page in range(1, 25)],
        "edge_files": _make_edge_files(),
        "edge_changes": make_edge_case_feed(),
        "stored_ranks": [
            (0, 0.25),
            (1, 0.25),
            (2, 0.0),
            (3, None),
            (4, NAN),
            (5, -1.0),
            (6, INFINITY),
            (7, -0.0),
        ]
        + [
            (-7, 12.5),
            (8, 1e-300),
            (9, 0.25),
            (777, 3e10),
            (2**60, 0.125),
            (2**60 + 1, 0.5),
            (-900, None),
        ],
        "rank_files": _make_rank_files(),
        "chain_runs": [
            (1, 3, 2),
            (2, 3, 2),
            (3, 1, 4),
            (4, 2, 0),
            (5, 4, -3),
            (6, 2, 25),
            (7, 9, 3),
        ]
        + [(8, None, 1), (9, 2, None), (10, 0, 1), (11, -2, 1), (12, 2**31, 1)],
        "topic_pages": [
            (1, "news", 1.0),
            (1, "news", 1.0),
            (2, "news", 0.5),
            (2, "News", 2.0),
            (21, "it's", 1.0),
        ]
        + [
            (98, "cafés", 3.0),
            (3, "cafés", NAN),
            (4, "zero", 0.0),
            (5, "news", INFINITY),
            (6, None, 1.0),
        ]
        + [
            (None, "news", 1.0),
            (777, "gone", 1.0),
            (10, "news", None),
            (11, "news", -1.0),
        ],
        "spam_labels": [
            (1, True),
            (1, True),
            (1, False),
            (2, True),
            (2, False),
            (3, None),
            (4, False),
            (0, False),
        ]
        + [(5, True), (11, False), (21, True), (-7, False), (777, True)],
        "lineitem": [
            (1, 0, 1, "R"),
            (1, 0, 1, "R"),
            (1, 5, 2, "R"),
            (1, 6, 2, "N"),
            (1, 5, 3, "R"),
            (1, 7, 5, "A"),
        ]
        + [
            (2, 6, 1, "r"),
            (2, 8, 2, "R"),
            (2, None, 3, "R"),
            (2, 9, None, "R"),
            (3, 1, 2**31 - 1, "R"),
        ],
    }


def make_edge_case_feed() -> list[tuple]:
    """Build a change feed with ties, boundary values, nulls and a flapping edge. Every row is duplicated."""
    rows = [
        change(1, "remove", 0, 1, 10),
        change(2, "add", 0, 1, 8 * SECONDS_PER_DAY),
        change(4, "remove", 1, 2, 50),
        change(3, "add", 1, 2, 50),
        change(5, "add", 500, 501, 0, late=SECONDS_PER_DAY),
        change(6, "add", 501, 500, SECONDS_PER_DAY, late=SECONDS_PER_DAY + 1),
        change(7, "add", 501, 500, SECONDS_PER_DAY + 1, late=-5),
        change(8, "remove", 500, 501, 7 * SECONDS_PER_DAY),
        change(9, "remove", 501, 500, 7 * SECONDS_PER_DAY - 1),
        change(10, "add", 4, 7, 100),
        change(11, "add", 7, 4, 90),
        change(12, "add", 5, 7, 22 * SECONDS_PER_DAY),
        change(13, "add", 7, 5, 21 * SECONDS_PER_DAY),
        change(14, "remove", 600, 601, 5),
        change(15, "remove", 40, 40, 6),
        change(16, "recheck", 0, 2, 7),
        change(17, None, 0, 2, 7),
        change(18, "ADD", 0, 2, 7),
        change(19, "add", None, 2, 7),
        change(20, "add", 2, None, 7),
        (21, "remove", 0, 2, None, timestamp_at(7)),
        (22, "add", 9, 9, datetime.datetime(1969, 12, 31, 23, 59, 59), timestamp_at(0)),
        *(change(100 + step, "add", step % 4, 3, 600 * step) for step in range(11)),
        *(change(200 + step, "add", step, 3, 6_601 + step) for step in range(9)),
        *(
            change(300 + step, "remove" if step % 3 else "add", 8, 9, step // 2)
            for step in range(12)
        ),
    ]
    return rows + rows


def _make_edges() -> list[tuple]:
    irregular_edges = [
        (0, 1),
        (0, 1),
        (0, 2),
        (1, 2),
        (2, 0),
        (2, 3),
        (4, 4),
        (4, 2),
        (2, -7),
        (2**60, 0),
    ]
    null_edges = [(None, 1), (55, None), (None, None)]
    spider_trap_edges = [(1, 20), (20, 21), (21, 22), (22, 20)]
    disconnected_edges = [(40, 40), *pairwise([34, 31, 36, 30, 33, 35])]
    mirror_edges = [
        (page, target) for page in (5, 6, 7) for target in range(10, 15)
    ] + [(7, 15), (8, 10), (8, 11)]
    return (
        irregular_edges
        + null_edges
        + spider_trap_edges
        + disconnected_edges
        + mirror_edges
    )


def _make_edge_files() -> list[tuple]:
    malformed_text = "5,6,7\n8,9,10,11\n-12,13\n14,-15\n16, 17\n1.5,2\n007,08\n(7,1.5E-4)\n1,2.\n3,4,5.\n١,٢\n \t\n\r\nx\r\r\n"
    boundary_text = f"{2**63 - 1},1 {2**63},1 2,3\n{'0' * 30}4,{'9' * 30}\n"
    return [
        ("drops/a/plain", "1,2\n2,3\n\n1,2"),
        ("drops/a/plain/inside", "1,2\n2,3\n\n1,2"),
        ("drops/b c/Übersicht+1%20.csv", "src,dst\r\n(0,0)\r\n50,51\r51,52 \n"),
        ("drops/_hidden/.noise", malformed_text),
        ("../outside:[1]*.gz", boundary_text),
        ("/rooted//" + "é" * 150, "\ufeff62,60\n60,61\n61,62\n70,70\n"),
        ("drops/empty", ""),
        ("drops/unreadable!", None),
    ]


def _make_rank_files() -> list[tuple]:
    return [
        ("out/a/Iteration2/part-0", "(0,0.5)\r\n(-1,2.5E-1)\n"),
        ("out/a/Iteration2/part-1", "(2,0.25)"),
        ("out/a/Iteration2/_SUCCESS", ""),
        ("out/a/Iteration2/.part-0.crc", "(9,0.5)"),
        ("out/a/Iteration2/Dummy/part-0", "(0,0.125)\nnoise\n"),
        (
            "out/a/Iteration03/part-0",
            f"(1,0.5)\n(1,0.5)\n(2,NaN)\n (3,0.1)\n(4,0.\n({2**63},0.1)\n(5,1.0e-3)",
        ),
        ("out/a/Iteration3/Dummy/part-0", "(0,0.1)\n(0,0.1)\n"),
        ("out/a/Iteration3/Dummy/_SUCCESS", ""),
        ("out/b c/Iteration1/Iteration0/Dummy", "(1,1.0)\n"),
        ("out/lost/Iteration5/_SUCCESS", None),
        ("out/a/Iteration2/deeper/part-0", "(1,1.0)"),
        ("out/a/iteration2/part-0", "(1,1.0)"),
        ("out/a/Iteration1234567890/part-0", "(1,1.0)"),
    ]
