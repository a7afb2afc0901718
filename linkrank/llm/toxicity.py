"""Toxicity scoring with two Kneser-Ney language models, one trained on toxic and one on non-toxic texts.

A text's margin is the per-word log-likelihood ratio between the two models. A held-out calibration set is used
to map that margin to a probability.
"""

from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, exp, explode, pmod

from linkrank.functions.chance import draw
from linkrank.llm.batches import map_column, offsets_to_parent_indices
from linkrank.llm.expressions import Vocabulary, build_vocabulary
from linkrank.llm.kneser_ney import BigramModel, estimate_models
from linkrank.llm.tables import settle
from linkrank.llm.words import letter_table, split_words
from linkrank.scratch import scratch_scope
from linkrank.validation import require_at_least

TRAINING_DOCUMENTS = 10_000

_CALIBRATION_FOLDS = 5
# Added to every text's length, so that one word does not give a very short text an extreme margin.
_LENGTH_PRIOR = 50
# The fraction of toxic labels assumed to be noise, unrelated to the text.
_LABEL_NOISE_RATE = 0.1
_NUM_THRESHOLDS = 100
_SLOPE_GRID = (2, 4, 8, 16, 32, 64)
_MIN_LOG_ODDS = -30.0


@dataclass(frozen=True)
class ToxicityModel:
    """A calibrated classifier. The log-odds of a text being toxic are ``slope * margin + intercept``."""

    vocabulary: Vocabulary
    toxic: BigramModel
    ordinary: BigramModel
    slope: float = 1.0
    intercept: float = 0.0


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    documents_per_class: int = TRAINING_DOCUMENTS,
) -> ToxicityModel:
    """Train on ``doc_id, text`` and ``doc_id, toxic``, sampling at most ``documents_per_class`` ids per class.

    Null labels, ids and texts are skipped, duplicate rows count once, and a document is toxic if any of its labels
    is 1. If either class is missing or the models cannot separate the classes, every score is effectively 0.
    """
    require_at_least("documents_per_class", documents_per_class, 1)
    with scratch_scope():
        valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        doc_labels = valid_labels.groupBy("doc_id").agg(
            F.max(col("toxic").cast("int") == 1).alias("is_toxic")
        )
        staged_labels = settle(doc_labels, toxic=count_if("is_toxic"))
        labels_by_class = [
            staged_labels.table.filter(col("is_toxic") == value)
            for value in (False, True)
        ]
        class_samples = [
            rows.orderBy(draw(0, "toxicity", "doc_id")).limit(documents_per_class)
            for rows in labels_by_class
        ]
        sampled_labels = broadcast(reduce(DataFrame.union, class_samples))
        texts = (
            documents.select("doc_id", "text")
            .filter("text IS NOT NULL")
            .join(sampled_labels, "doc_id")
        )
        sample = settle(texts.select("is_toxic", "text").distinct()).table

        is_calibration = pmod(draw(0, "calibration", "text"), _CALIBRATION_FOLDS) == 0
        can_hold_out = (
            sample.filter(is_calibration).select("is_toxic").distinct().count() == 2
        )
        model = _fit_bigram_models(
            sample.filter(~is_calibration) if can_hold_out else sample
        )
        margins = _with_margins(
            sample.filter(is_calibration) if can_hold_out else sample, "is_toxic", model
        ).toArrow()
    toxic_prior = staged_labels.totals["toxic"] / max(staged_labels.rows, 1)
    slope, intercept = _calibrate(
        margins["margin"].to_numpy(), margins["is_toxic"].to_numpy(), toxic_prior
    )
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score, predicted, margin`` for every row, including duplicate rows and null ids.

    ``predicted`` is 1 if the score is at least 0.5. A text that is null or has no words has a margin of 0.
    """
    score = 1 / (1 + exp(-(model.slope * col("margin") + model.intercept)))
    predicted = (score >= 0.5).cast("int").alias("predicted")
    return _with_margins(documents, "doc_id", model).select(
        "doc_id", score.alias("score"), predicted, "margin"
    )


def _fit_bigram_models(sample: DataFrame) -> ToxicityModel:
    vocabulary = build_vocabulary(sample)
    letters = letter_table()

    def encode_bigrams(texts: pa.Array) -> list[pa.Array]:
        words = split_words(texts, letters)
        prev_tokens, tokens = vocabulary.bigrams(words)
        return [
            pa.ListArray.from_arrays(
                words.offsets, prev_tokens * vocabulary.size + tokens
            )
        ]

    encoded = map_column(
        sample, ["is_toxic"], "text", encode_bigrams, "bigrams ARRAY<BIGINT>"
    )
    bigrams = encoded.select("is_toxic", explode("bigrams").alias("bigram"))
    bigram_counts = (
        bigrams.groupBy("bigram")
        .agg(count_if("is_toxic"), count_if(~col("is_toxic")))
        .toArrow()
    )
    bigram_ids, *counts = (column.to_numpy() for column in bigram_counts.columns)
    models = estimate_models(
        *np.divmod(bigram_ids, vocabulary.size),
        np.stack(counts, axis=1),
        vocabulary.size,
    )
    return ToxicityModel(vocabulary, *models)


def _with_margins(rows: DataFrame, key: str, model: ToxicityModel) -> DataFrame:
    return map_column(
        rows,
        [key],
        "text",
        partial(_compute_margins, model, letter_table()),
        "margin DOUBLE",
    )


def _compute_margins(
    model: ToxicityModel, letters: np.ndarray, texts: pa.Array
) -> list[np.ndarray]:
    words = split_words(texts, letters)
    bigrams = model.vocabulary.bigrams(words)
    log_ratios = np.log(
        model.toxic.probabilities(*bigrams) / model.ordinary.probabilities(*bigrams)
    )
    return [
        np.bincount(offsets_to_parent_indices(words.offsets), log_ratios, len(texts))
        / (np.diff(words.offsets) + _LENGTH_PRIOR)
    ]


def _calibrate(
    margins: np.ndarray, is_toxic: np.ndarray, toxic_prior: float
) -> tuple[float, float]:
    """Grid-search the maximum-likelihood logistic slope and intercept, reweighting the classes to their priors.

    The likelihood accounts for label noise. Otherwise a few non-toxic texts mislabelled as toxic would flatten the
    curve and push the decision threshold far into the toxic class.
    """
    toxic = np.sort(margins[is_toxic])
    non_toxic = np.sort(margins[~is_toxic])
    if not (
        len(toxic)
        and len(non_toxic)
        and np.quantile(toxic, 0.75) > np.median(non_toxic)
    ):
        return 0.0, _MIN_LOG_ODDS
    low = np.median(non_toxic)
    high = np.quantile(toxic, 0.75)
    noise = _LABEL_NOISE_RATE * min(toxic_prior, 1 - toxic_prior)

    def log_likelihood(params: tuple[float, float]) -> float:
        slope, threshold = params

        def class_log_likelihood(distances: np.ndarray) -> float:
            return np.log(
                noise + (1 - 2 * noise) * np.exp(-np.logaddexp(0, -slope * distances))
            ).mean()

        return toxic_prior * class_log_likelihood(toxic - threshold) + (
            1 - toxic_prior
        ) * class_log_likelihood(threshold - non_toxic)

    # Keep thresholds positive, so a text with a margin <= 0, such as an empty one, is never classified as toxic.
    thresholds = np.linspace(max(low, 0), max(high, high - low), _NUM_THRESHOLDS)[1:]
    param_grid = product(np.divide(_SLOPE_GRID, high - low), thresholds)
    slope, threshold = max(param_grid, key=log_likelihood)
    return float(slope), float(-slope * threshold)
