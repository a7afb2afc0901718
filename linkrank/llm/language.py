"""Language identification for mixed-language text.

Each word's candidates are restricted to the languages written in its script. Candidates are scored with character
n-grams, and Viterbi decoding with a language-switch penalty turns the word scores into spans.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, get, lit

from linkrank.functions.chance import seeded_uniform
from linkrank.llm.batches import (
    map_column,
    offsets_to_parent_indices,
    pickle_by_value,
    slice_batches,
)
from linkrank.llm.viterbi import viterbi_decode, make_penalty_transition
from linkrank.llm.words import (
    LETTER_CODE_POINT_LIMIT,
    TokenizedTexts,
    letter_table,
    split_words,
)
from linkrank.validation import DataError, require_at_least

UNDETERMINED = "und"
LANGUAGE_SWITCH_PENALTY = 12.0
TRAINING_DOCUMENTS = 10_000
MAX_LANGUAGES = 256

# Unicode ranges per script. A mixed-script word is assigned to whichever of its scripts is listed last.
SCRIPT_RANGES = {
    "other": [(0, LETTER_CODE_POINT_LIMIT)],
    "latin": [
        (0x41, 0x2FF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
    ],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "gurmukhi": [(0xA00, 0xA7F)],
    "gujarati": [(0xA80, 0xAFF)],
    "tamil": [(0xB80, 0xBFF)],
    "telugu": [(0xC00, 0xC7F)],
    "kannada": [(0xC80, 0xCFF)],
    "malayalam": [(0xD00, 0xD7F)],
    "sinhala": [(0xD80, 0xDFF)],
    "thai": [(0xE00, 0xE7F)],
    "lao": [(0xE80, 0xEFF)],
    "tibetan": [(0xF00, 0xFFF)],
    "myanmar": [(0x1000, 0x109F)],
    "georgian": [(0x10A0, 0x10FF)],
    "ethiopic": [(0x1200, 0x139F)],
    "khmer": [(0x1780, 0x17FF)],
    "han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, LETTER_CODE_POINT_LIMIT)],
    "kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
}

_MAX_NGRAM_LENGTH = 4
_NGRAM_HASH_BITS = 17
_NUM_NGRAM_BUCKETS = 1 << _NGRAM_HASH_BITS
_NUM_FEATURES = _NUM_NGRAM_BUCKETS + len(SCRIPT_RANGES) + 1
_MIN_SCRIPT_SHARE = 0.02
_POOLED_WEIGHT = 0.01
# Per-letter score for a language that does not use the word's script; a larger penalty than any n-gram can incur.
_EXCLUDED_LANGUAGE_SCORE = -12.0
_RESULT_SCHEMA = "lang_pred STRING, score DOUBLE, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT, lang: STRING>>"


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of hashed n-grams and a mask of the scripts in use, each with one column per language."""

    languages: list[str]
    gram_scores: np.ndarray
    written_in: np.ndarray


def train_language_model(
    labelled_df: DataFrame, documents_per_language: int = TRAINING_DOCUMENTS
) -> LanguageModel:
    """Train a model from n-gram and script counts over ``doc_id, text, lang``, skipping rows without text or language.

    Each language is trained on a sample of about ``documents_per_language`` whole documents, or on all of them if
    it has fewer. Model size depends only on the number of languages, which is limited to ``MAX_LANGUAGES``.
    """
    require_at_least("documents_per_language", documents_per_language, 1)
    labelled_df = labelled_df.select("doc_id", "lang", "text").filter(
        "lang IS NOT NULL"
    )
    doc_counts = dict(labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise DataError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(doc_counts)
    lang_index = (
        array_position(lit(languages).cast("array<string>"), col("lang")).cast("int")
        - 1
    )
    sample_rate = get(
        lit([documents_per_language / doc_counts[lang] for lang in languages]).cast(
            "array<double>"
        ),
        lang_index,
    )
    # Include doc_id in the sampling key so that duplicate texts are sampled independently.
    is_sampled = seeded_uniform(0, "language", "doc_id", "text") <= sample_rate
    sample_df = labelled_df.filter(is_sampled).select(
        lang_index.alias("number"), "text"
    )

    count_fn = pickle_by_value(partial(_count_features, letter_table(), script_table()))
    partial_counts_df = sample_df.mapInArrow(
        count_fn, "feature BIGINT, number BIGINT, count BIGINT"
    )
    totals = partial_counts_df.groupBy("feature", "number").sum("count").toArrow()
    counts = np.zeros((_NUM_FEATURES, len(languages)), np.float32)
    counts[totals["feature"].to_numpy(), totals["number"].to_numpy()] = totals[
        "sum(count)"
    ].to_numpy()
    return _estimate_model(languages, counts)


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    penalty: float = LANGUAGE_SWITCH_PENALTY,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns plus ``lang_pred, score, spans`` for every row, including duplicates and null ids.

    ``spans`` lists the single-language segments as zero-based code point offsets, with ``end`` exclusive.
    ``lang_pred`` is the language whose spans cover the most letters, with ties broken by name. ``score`` is that
    fraction of the letters multiplied by the probability of the language given those spans.

    Null texts and texts without letters get ``und`` with score 0, as does every text if the model is empty. Letters
    in a script that no language uses are not credited to any language, so a text of only such letters scores 0.
    """
    identify_fn = partial(
        _identify_batch, model, letter_table(), script_table(), penalty
    )
    return map_column(documents, keep, "text", identify_fn, _RESULT_SCHEMA)


@cache
def script_table() -> np.ndarray:
    """Return a lookup table from code point to one-based script id, with 0 for non-letters."""
    table = np.zeros(LETTER_CODE_POINT_LIMIT + 1, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in ranges:
            table[first : last + 1] = script_id
    return table * np.array(
        [chr(code_point).isalpha() for code_point in range(len(table))]
    )


def _get_entry_scripts(words: TokenizedTexts, scripts: np.ndarray) -> np.ndarray:
    return np.maximum.reduceat(scripts[words.letters], words.spellings[:-1])


def _ngram_buckets(words: TokenizedTexts) -> Iterator[np.ndarray]:
    return (
        (hashes >> np.uint64(64 - _NGRAM_HASH_BITS)).view(np.int64)
        for hashes in words.gram_hashes(_MAX_NGRAM_LENGTH)
    )


def _count_features(
    letters: np.ndarray, scripts: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's feature counts per language. Features are the n-gram buckets followed by word scripts."""
    counts_by_lang: dict[int, np.ndarray] = {}
    for batch in slice_batches(batches, "text"):
        lang_indices = batch.column("number").to_numpy()
        for lang_index in np.unique(lang_indices).tolist():
            words = split_words(
                batch.column("text").filter(lang_indices == lang_index), letters
            )
            word_counts = np.bincount(words.entries)
            letter_weights = np.repeat(word_counts, np.diff(words.spellings))
            counts = counts_by_lang.setdefault(lang_index, np.zeros(_NUM_FEATURES))
            for buckets in _ngram_buckets(words):
                counts[:_NUM_NGRAM_BUCKETS] += np.bincount(
                    buckets, letter_weights, _NUM_NGRAM_BUCKETS
                )
            counts[_NUM_NGRAM_BUCKETS:] += np.bincount(
                _get_entry_scripts(words, scripts),
                word_counts,
                _NUM_FEATURES - _NUM_NGRAM_BUCKETS,
            )
    for lang_index, counts in counts_by_lang.items():
        features = np.flatnonzero(counts)
        columns = {
            "feature": features,
            "number": np.full(len(features), lang_index),
            "count": counts[features].astype(np.int64),
        }
        yield pa.record_batch(columns)


def _estimate_model(languages: list[str], counts: np.ndarray) -> LanguageModel:
    """Estimate a model from feature counts, dropping languages whose training texts contain no letters."""
    counts[_NUM_NGRAM_BUCKETS] = 0
    is_trained = counts[_NUM_NGRAM_BUCKETS:].any(axis=0)
    ngram_freqs, script_counts = np.split(counts[:, is_trained], [_NUM_NGRAM_BUCKETS])
    ngram_freqs /= ngram_freqs.sum(axis=0)
    pooled_freqs = (
        ngram_freqs.sum(axis=1, keepdims=True) / max(1, is_trained.sum())
        + 1 / _NUM_NGRAM_BUCKETS
    )
    ngram_log_probs = np.log(
        (1 - _POOLED_WEIGHT) * ngram_freqs + _POOLED_WEIGHT * pooled_freqs
    )
    script_mask = script_counts >= _MIN_SCRIPT_SHARE * script_counts.sum(axis=0)
    trained_languages = [
        lang for lang, has_letters in zip(languages, is_trained) if has_letters
    ]
    return LanguageModel(
        trained_languages,
        np.ascontiguousarray(ngram_log_probs, np.float32),
        script_mask,
    )


def _score_entries(
    model: LanguageModel, words: TokenizedTexts, candidates: np.ndarray
) -> np.ndarray:
    """Return each vocabulary entry's log-likelihood per language, relative to its best candidate language."""
    letter_scores = sum(
        model.gram_scores.take(buckets, axis=0) for buckets in _ngram_buckets(words)
    )
    # Each letter contributes one n-gram of every length, so average over the lengths to count it once.
    scores = np.add.reduceat(letter_scores, words.spellings[:-1]) / _MAX_NGRAM_LENGTH
    max_scores = scores.max(
        axis=1, keepdims=True, where=candidates, initial=np.finfo(np.float32).min / 2
    )
    return np.where(
        candidates,
        scores - max_scores,
        np.diff(words.spellings)[:, None].astype(np.float32) * _EXCLUDED_LANGUAGE_SCORE,
    )


def _identify_batch(
    model: LanguageModel,
    letters: np.ndarray,
    scripts: np.ndarray,
    penalty: float,
    texts: pa.Array,
) -> list:
    num_texts = len(texts)
    num_langs = len(model.languages)
    words = split_words(texts, letters)
    if not num_langs or not len(words.entries):
        return [[UNDETERMINED] * num_texts, [0.0] * num_texts, [[]] * num_texts]
    entry_scripts = _get_entry_scripts(words, scripts)
    candidates = model.written_in[entry_scripts]
    scores = _score_entries(model, words, candidates).take(words.entries, axis=0)
    path = viterbi_decode(
        scores, words.offsets, make_penalty_transition(penalty, num_langs)
    )

    text_indices = offsets_to_parent_indices(words.offsets)
    word_lengths = words.ends - words.starts
    covered_lengths = word_lengths * candidates[words.entries, path]
    letters_by_lang = np.bincount(
        text_indices * num_langs + path, covered_lengths, num_texts * num_langs
    ).reshape(num_texts, num_langs)
    predictions = letters_by_lang.argmax(axis=1)
    matches_prediction = path == predictions[text_indices]
    log_likelihoods = np.stack(
        [
            np.bincount(text_indices, lang_scores * matches_prediction, num_texts)
            for lang_scores in scores.T
        ],
        axis=1,
    )
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    posterior = likelihoods[np.arange(num_texts), predictions] / likelihoods.sum(axis=1)
    coverage = letters_by_lang.max(axis=1) / np.maximum(
        np.bincount(text_indices, word_lengths, num_texts), 1
    )

    has_letter = np.bincount(text_indices, entry_scripts[words.entries], num_texts) > 0
    names = pa.array([*model.languages, UNDETERMINED])
    spans = _build_language_spans(
        words, text_indices, np.where(has_letter[text_indices], path, num_langs), names
    )
    return [
        names.take(np.where(has_letter, predictions, num_langs)),
        coverage * posterior,
        spans,
    ]


def _build_language_spans(
    words: TokenizedTexts, text_indices: np.ndarray, path: np.ndarray, names: pa.Array
) -> pa.Array:
    """Merge consecutive words with the same language into spans, returning one list of spans per text."""
    first_words = np.flatnonzero(np.diff(text_indices * len(names) + path, prepend=-1))
    last_words = np.append(first_words[1:], len(path)) - 1
    columns = [
        words.starts[first_words],
        words.ends[last_words],
        names.take(path[first_words]),
    ]
    spans = pa.StructArray.from_arrays(columns, ["start", "end", "lang"])
    return pa.ListArray.from_arrays(np.searchsorted(first_words, words.offsets), spans)
