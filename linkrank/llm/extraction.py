"""Extract the main text of web pages with a conditional random field (CRF) over their leaf blocks."""

from collections.abc import Sequence
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from linkrank.functions.chance import draw
from linkrank.llm.batches import map_column, lengths_to_offsets
from linkrank.llm.block_features import (
    NUM_TRANSITION_TYPES,
    extract_block_features,
    get_transition_types,
    find_marked_content_blocks,
)
from linkrank.llm.crf import LinearChainCrf, fit_crf
from linkrank.llm.html_blocks import parse_leaf_blocks
from linkrank.llm.page_layouts import generate_synthetic_pages
from linkrank.scratch import stage_table
from linkrank.validation import require_at_least

TRAINING_PAGES = 2_000
SELF_LABELLED_PAGES = 200
SYNTHETIC_PAGES = 800

# Training splits longer pages into sequences of this many blocks, losing only the transitions at the boundaries.
_TRAINING_SEQUENCE_LENGTH = 64


def sample_self_labelled_pages(
    pages: DataFrame, num_pages: int = SELF_LABELLED_PAGES
) -> DataFrame:
    """Sample about ``num_pages`` pages and return ``html, main_blocks`` for those with ``<article>`` markup."""

    def label_batch(sources: pa.Array) -> list:
        return [
            [
                find_marked_content_blocks(parse_leaf_blocks(html))
                for html in sources.to_pylist()
            ]
        ]

    sample = _sample_pages(pages.select("html"), pages.count(), num_pages)
    return map_column(
        sample, ["html"], "html", label_batch, "main_blocks ARRAY<INT>"
    ).filter("size(main_blocks) > 0")


def build_synthetic_examples(
    spark: SparkSession, num_pages: int = SYNTHETIC_PAGES
) -> DataFrame:
    """Return ``html, main_blocks`` for synthetic pages, which cover layouts without ``<article>`` markup."""
    sources, main_blocks = zip(*generate_synthetic_pages(num_pages))
    return spark.createDataFrame(
        pa.table(
            {
                "html": sources,
                "main_blocks": pa.array(main_blocks, pa.list_(pa.int32())),
            }
        )
    )


def train_extractor(
    labelled_pages: DataFrame, max_pages: int = TRAINING_PAGES
) -> LinearChainCrf:
    """Fit the CRF on a sample of about ``max_pages`` rows of ``html, main_blocks``, or on all if there are fewer.

    ``main_blocks`` holds the indices of the article's blocks in the output of ``parse_leaf_blocks``. Rows with a
    null are dropped. A model trained on no pages extracts nothing.
    """
    require_at_least("max_pages", max_pages, 1)

    def featurize_batch(sources: pa.Array) -> list:
        pages = [parse_leaf_blocks(html) for html in sources.to_pylist()]
        return [
            [extract_block_features(blocks) for blocks in pages],
            [get_transition_types(blocks) for blocks in pages],
        ]

    staged = stage_table(labelled_pages.select("html", "main_blocks").dropna())
    sample = _sample_pages(staged.table, staged.rows, max_pages).withColumn(
        "lot", draw(0, "order", "html", "main_blocks")
    )
    feature_schema = "features ARRAY<ARRAY<STRING>>, joints ARRAY<INT>"
    pages = (
        map_column(
            sample, ["lot", "main_blocks"], "html", featurize_batch, feature_schema
        )
        .toArrow()
        .sort_by("lot")
        .to_pylist()
    )
    staged.discard()

    features = []
    transition_types = []
    labels = []
    sequence_starts = []
    for page in pages:
        sequence_starts += range(
            len(labels), len(labels) + len(page["joints"]), _TRAINING_SEQUENCE_LENGTH
        )
        features += page["features"]
        transition_types += page["joints"]
        labels += np.isin(np.arange(len(page["joints"])), page["main_blocks"]).tolist()
    offsets = np.array([*sequence_starts, len(labels)])
    return fit_crf(
        features,
        np.array(transition_types, np.int64),
        np.array(labels, np.int64),
        offsets,
        NUM_TRANSITION_TYPES,
    )


def extract_main_text(
    pages: DataFrame, model: LinearChainCrf, keep: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Return the ``keep`` columns and ``blocks``, the texts of the article's blocks in page order, for every row.

    The HTML may be malformed or nested to any depth. Null pages and pages with no article yield an empty list.
    """
    return map_column(
        pages, keep, "html", partial(_extract_batch, model), "blocks ARRAY<STRING>"
    )


def _sample_pages(pages: DataFrame, row_count: int, sample_size: int) -> DataFrame:
    """Sample by row rather than by content, so that a heavily duplicated page cannot inflate the sample."""
    return (
        pages
        if row_count <= sample_size
        else pages.sample(sample_size / row_count, seed=0)
    )


def _extract_batch(model: LinearChainCrf, sources: pa.Array) -> list:
    texts, emission_scores, transition_types, block_counts = [], [], [], []
    for html in sources.to_pylist():
        blocks = parse_leaf_blocks(html)
        texts += [block.text for block in blocks]
        emission_scores += map(model.lean, extract_block_features(blocks))
        transition_types += get_transition_types(blocks)
        block_counts.append(len(blocks))
    offsets = lengths_to_offsets(block_counts)
    labels = model.decode(emission_scores, transition_types, offsets).tolist()
    return [
        [
            list(compress(texts[start:end], labels[start:end]))
            for start, end in pairwise(offsets.tolist())
        ]
    ]
