"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations
from pathlib import Path
from string import ascii_lowercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "toxic": "int32"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
}

# Added to every test table to catch name collisions with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = """blocks component_id copies count document fingerprint ids key lang_pred license line lot margin name
number score size target vector versions""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n",
    "?! 42",
    "x",
    "é́ 😀 \x00 漢字",
    "ab " * 40_000,
    "z" * 100_000,
]


def make_corpus_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build a corpus table with ``CONFLICTING_COLUMNS`` appended. Omitted trailing fields default to null."""
    schema = pa.schema(SCHEMAS[name] | dict.fromkeys(CONFLICTING_COLUMNS, "string"))
    return pa.Table.from_pylist(
        [
            dict(zip(SCHEMAS[name], row)) | dict.fromkeys(CONFLICTING_COLUMNS, "?")
            for row in rows
        ],
        schema,
    )


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_corpus_table(name, rows)).coalesce(2)


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, "documents", rows)


def make_edge_case_rows() -> list[tuple]:
    """Return ``id, text`` rows for ``EDGE_CASE_TEXTS``, followed by a duplicate row and a row with a null ID."""
    return [*enumerate(EDGE_CASE_TEXTS), (4, EDGE_CASE_TEXTS[4]), (None, "nameless")]


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all corpus tables as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_corpus_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_stored_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def random_text(
    rng: random.Random, num_words: int, alphabet: str = ascii_lowercase
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def perturb_text(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


def brute_force_components(
    ids: Iterable[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> dict:
    """Map each ID to the minimum ID in its connected component by comparing all pairs."""
    component_ids = {vertex: vertex for vertex in ids}
    for u, v in combinations(list(component_ids), 2):
        if component_ids[u] != component_ids[v] and has_edge(u, v):
            new_root, old_root = sorted([component_ids[u], component_ids[v]])
            component_ids = {
                vertex: new_root if root == old_root else root
                for vertex, root in component_ids.items()
            }
    return component_ids
