"""Interpolated Kneser-Ney bigram models (Chen and Goodman, 1998) over integer tokens."""

from dataclasses import dataclass

import numpy as np

DISCOUNT = 0.75


@dataclass(frozen=True)
class SortedMap:
    """An integer-keyed map with vectorized lookup by binary search."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "SortedMap":
        order = np.argsort(keys)
        return cls(keys[order], values[order])

    def get(self, keys: np.ndarray, default: float | np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), default)
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


@dataclass(frozen=True)
class BigramModel:
    """``P(token | previous) = seen[previous, token] + reserved[previous] * backoff[token]``.

    ``seen`` holds the discounted probabilities of observed bigrams, ``reserved`` the backoff weight of each
    context, and ``backoff`` the lower-order distribution.
    """

    seen: SortedMap
    reserved: np.ndarray
    backoff: np.ndarray

    def probabilities(self, prev_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        discounted_probs = self.seen.get(prev_tokens * len(self.backoff) + tokens, 0.0)
        return discounted_probs + self.reserved[prev_tokens] * self.backoff[tokens]


def estimate_models(
    prev_tokens: np.ndarray, tokens: np.ndarray, counts: np.ndarray, vocab_size: int
) -> list[BigramModel]:
    """Estimate one model per class from ``counts``, which has a row per distinct bigram and a column per class.

    Each model backs off from its bigram counts to its continuation counts (the number of distinct tokens that
    precede a token), and then to the continuation counts pooled over all classes.
    """
    pooled_probs = np.bincount(tokens, minlength=vocab_size) + 1.0
    pooled_probs /= pooled_probs.sum()
    models = []
    for class_counts in counts.T:
        contexts = prev_tokens[class_counts > 0]
        next_tokens = tokens[class_counts > 0]
        bigram_counts = class_counts[class_counts > 0]
        context_totals = np.bincount(contexts, bigram_counts, vocab_size)
        backoff_weights = np.where(
            context_totals > 0,
            DISCOUNT
            * np.bincount(contexts, minlength=vocab_size)
            / np.maximum(context_totals, 1),
            1.0,
        )
        continuation_probs = np.maximum(
            np.bincount(next_tokens, minlength=vocab_size) - DISCOUNT, 0
        ) / max(len(next_tokens), 1)
        discounted_probs = SortedMap.of(
            contexts * vocab_size + next_tokens,
            (bigram_counts - DISCOUNT) / context_totals[contexts],
        )
        models.append(
            BigramModel(
                discounted_probs,
                backoff_weights,
                continuation_probs + (1 - continuation_probs.sum()) * pooled_probs,
            )
        )
    return models
