"""Vocabulary selection for the toxic and ordinary (non-toxic) language models.

Most words are too rare, or too evenly distributed, for the difference between their two counts to be significant,
and over a whole text that noise would outweigh the few informative words. So only words, stems and bigrams that
are significantly more frequent in toxic texts get dedicated tokens. All other words share one token and its counts.

Frequency is measured by continuation counts, the number of distinct words that precede a term. Duplicate texts
do not affect these counts.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    explode,
    expr,
    log,
    zeroifnull,
)

from linkrank.llm.batches import pickle_by_value, slice_batches
from linkrank.llm.kneser_ney import SortedMap
from linkrank.llm.tables import settle
from linkrank.llm.words import TokenizedTexts, letter_table, split_words
from linkrank.scratch import scratch_scope

SHARED_TOKEN = 0
STEM_LENGTHS = (3, 5, 7)
MAX_TERMS_PER_TYPE = 50_000

_MIN_FREQUENCY_RATIO = 3.0
_MIN_LLR_STATISTIC = 10.0
# Words with at least this continuation count in ordinary texts are frequent enough not to fall back to their stem.
_FREQUENT_TERM_COUNT = 10


@dataclass(frozen=True)
class Vocabulary:
    """Maps word and stem hashes to token ids in ``range(size)``."""

    words: SortedMap
    stems: SortedMap
    size: int

    def bigrams(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's previous and own token. Unknown words use their longest known stem, else ``SHARED_TOKEN``."""
        *stem_hashes, word_hashes = _hash_stems_and_words(words)
        tokens = np.full(len(word_hashes), SHARED_TOKEN)
        for hashes in stem_hashes:
            tokens = self.stems.get(hashes, tokens)
        tokens = self.words.get(word_hashes, tokens)[words.entries]
        return _lag_within_text(tokens, words), tokens


def build_vocabulary(sample: DataFrame) -> Vocabulary:
    """Select up to ``MAX_TERMS_PER_TYPE`` each of words, stems and bigrams from ``is_toxic, text`` rows."""
    letters = letter_table()
    sum_exprs = {"toxic": F.sum("toxic"), "ordinary": F.sum("ordinary")}
    with scratch_scope():
        trigram_schema = "is_toxic BOOLEAN, before INT, previous BIGINT, word BIGINT"
        trigrams = sample.mapInArrow(
            pickle_by_value(partial(_extract_trigrams, letters)), trigram_schema
        ).distinct()
        class_count_exprs = expr("count_if(is_toxic) toxic"), expr(
            "count_if(NOT is_toxic) ordinary"
        )
        bigram_counts = settle(
            trigrams.groupBy("previous", "word").agg(*class_count_exprs), **sum_exprs
        )

        by_word = bigram_counts.table.groupBy("word")
        continuation_counts = by_word.agg(
            expr("count_if(toxic > 0) toxic"), expr("count_if(ordinary > 0) ordinary")
        )
        word_stems = sample.mapInArrow(
            pickle_by_value(partial(_extract_stems, letters)),
            "word BIGINT, stems ARRAY<BIGINT>",
        )
        word_counts = settle(
            continuation_counts.join(word_stems.distinct(), "word"), **sum_exprs
        )

        stemmed = word_counts.table.withColumn("stem", explode(array_distinct("stems")))
        is_frequent = col("ordinary") >= _FREQUENT_TERM_COUNT
        stem_counts = (
            stemmed.filter(~is_frequent)
            .groupBy("stem")
            .agg(*(sum_exprs[name].alias(name) for name in sum_exprs))
        )
        toxic_stems = settle(
            _filter_toxic_terms(stem_counts, word_counts.totals).select("stem")
        ).table
        stem_exceptions = (
            stemmed.filter(is_frequent)
            .join(broadcast(toxic_stems), "stem")
            .select("word")
        )

        bigram_words = _filter_toxic_terms(
            bigram_counts.table, bigram_counts.totals
        ).select(explode(array("previous", "word")))
        selected_words = _collect_unique_values(
            _filter_toxic_terms(word_counts.table, word_counts.totals)
            .select("word")
            .union(bigram_words)
        )
        shared_words, toxic_stems = np.setdiff1d(
            _collect_unique_values(stem_exceptions), selected_words
        ), _collect_unique_values(toxic_stems)

    tokens = np.arange(1 + len(selected_words) + len(toxic_stems))
    word_tokens = np.append(
        tokens[1 : 1 + len(selected_words)], np.full(len(shared_words), SHARED_TOKEN)
    )
    word_to_token = SortedMap.of(np.append(selected_words, shared_words), word_tokens)
    return Vocabulary(
        word_to_token,
        SortedMap.of(toxic_stems, tokens[1 + len(selected_words) :]),
        len(tokens),
    )


def _filter_toxic_terms(counts: DataFrame, totals: dict[str, int | None]) -> DataFrame:
    """Return the top terms over ``_MIN_FREQUENCY_RATIO`` times as frequent in toxic texts, by likelihood-ratio test."""
    odds = _MIN_FREQUENCY_RATIO * (totals["toxic"] or 1) / (totals["ordinary"] or 1)
    toxic = col("toxic")
    ordinary = col("ordinary")
    expected = (toxic + ordinary) / (1 + odds)
    llr_statistic = 2 * (
        toxic * log(toxic / (expected * odds))
        + zeroifnull(ordinary * log(ordinary / expected))
    )
    significant_terms = counts.filter(
        (toxic > expected * odds) & (llr_statistic > _MIN_LLR_STATISTIC)
    )
    return significant_terms.orderBy(llr_statistic.desc(), *counts.columns).limit(
        MAX_TERMS_PER_TYPE
    )


def _collect_unique_values(df: DataFrame) -> np.ndarray:
    return np.unique(df.toArrow().column(0).to_numpy())


def _hash_stems_and_words(words: TokenizedTexts) -> list[np.ndarray]:
    return [
        hashes.view(np.int64) for hashes in words.prefix_hashes(*STEM_LENGTHS, None)
    ]


def _lag_within_text(values: np.ndarray, words: TokenizedTexts) -> np.ndarray:
    """Return the previous word's value for each word, or ``SHARED_TOKEN`` at the start of a text."""
    lagged = np.append(SHARED_TOKEN, values)
    lagged[words.offsets] = SHARED_TOKEN
    return lagged[:-1]


def _extract_trigrams(
    letters: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        words = split_words(batch.column("text"), letters)
        word_hashes = _hash_stems_and_words(words)[-1][words.entries]
        lag1_hashes = _lag_within_text(word_hashes, words)
        lag2_hashes = _lag_within_text(lag1_hashes >> 32, words).astype(np.int32)
        is_toxic = np.repeat(
            batch.column("is_toxic").to_numpy(zero_copy_only=False),
            np.diff(words.offsets),
        )
        yield pa.record_batch(
            {
                "is_toxic": is_toxic,
                "before": lag2_hashes,
                "previous": lag1_hashes,
                "word": word_hashes,
            }
        )


def _extract_stems(
    letters: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        *stem_hashes, word_hashes = _hash_stems_and_words(
            split_words(batch.column("text"), letters)
        )
        stem_lists = pa.ListArray.from_arrays(
            np.arange(len(word_hashes) + 1) * len(stem_hashes),
            np.stack(stem_hashes, axis=1).ravel(),
        )
        yield pa.record_batch({"word": word_hashes, "stems": stem_lists})
