"""Vectorised word tokenisation for batches of texts, avoiding a per-character loop."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from linkrank.llm.batches import lengths_to_offsets

# Exclusive upper bound on the code points of letters.
LETTER_CODE_POINT_LIMIT = 0x34000

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD_START_HASH = np.uint64(0x2545F4914F6CDD1D)


@cache
def letter_table() -> np.ndarray:
    """Build a lookup table that maps letters and combining marks to lowercase, and other code points to 0."""
    characters = map(chr, range(LETTER_CODE_POINT_LIMIT + 1))
    return np.array(
        [
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0
            for c in characters
        ],
        np.uint32,
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """The dictionary-encoded words of a batch of texts: maximal runs of letters and combining marks, lowercased.

    Text ``t`` contains the words ``offsets[t]:offsets[t + 1]``. Word ``w`` spans the code points
    ``starts[w]:ends[w]`` of its text and has the vocabulary index ``entries[w]``. The vocabulary stores each
    distinct word ``e`` once, as the zero-terminated code points ``letters[spellings[e]:spellings[e + 1]]``.
    """

    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    entries: np.ndarray
    letters: np.ndarray
    spellings: np.ndarray

    def gram_hashes(self, max_length: int) -> Iterator[np.ndarray]:
        """For each n up to ``max_length``, yield a 64-bit hash of the n-gram ending at each position in ``letters``."""
        prev_hashes = np.zeros(len(self.letters), np.uint64)
        for _ in range(max_length):
            hashes = _extend_hashes(prev_hashes, self.letters)
            yield hashes
            prev_hashes = np.roll(hashes, 1)
            prev_hashes[self.spellings[:-1]] = _WORD_START_HASH

    def prefix_hashes(self, *lengths: int | None) -> list[np.ndarray]:
        """For each length, return a 64-bit hash of each vocabulary entry's prefix. ``None`` hashes the whole word."""
        starts = self.spellings[:-1]
        sizes = np.diff(self.spellings)
        positions = (np.arange(len(self.letters)) - np.repeat(starts, sizes)).astype(
            np.uint64
        )
        letter_hashes = _extend_hashes(
            _extend_hashes(positions << np.uint64(32), self.letters), 0
        )
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letter_hashes)])
        ends = [
            starts + (sizes if length is None else np.minimum(sizes - 1, length))
            for length in lengths
        ]
        return [prefix_sums[end] - prefix_sums[starts] for end in ends]


def split_words(texts: pa.Array, letter_lookup: np.ndarray) -> TokenizedTexts:
    """Split texts into words using the lookup table from ``letter_table``. A null text has no words."""
    strings = texts.fill_null("").to_pylist()
    text_starts = lengths_to_offsets([len(text) + 1 for text in strings])
    lowercased = letter_lookup.take(
        np.frombuffer(" ".join([*strings, ""]).encode("utf-32-le"), np.uint32),
        mode="clip",
    )
    word_mask = lowercased != 0
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts, ends = boundaries[0::2], boundaries[1::2]
    word_mask[ends] = True

    item_size = lowercased.itemsize
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts + 1) * item_size),
        pa.py_buffer(lowercased[word_mask]),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    _, offsets_buffer, data_buffer = encoded.dictionary.buffers()
    vocab_offsets = (
        np.frombuffer(offsets_buffer, np.int64, len(encoded.dictionary) + 1)
        // item_size
    )
    letters = np.frombuffer(data_buffer, np.uint32, vocab_offsets[-1])

    offsets = np.searchsorted(starts, text_starts)
    shift = np.repeat(text_starts[:-1], np.diff(offsets))
    return TokenizedTexts(
        offsets,
        starts - shift,
        ends - shift,
        encoded.indices.to_numpy(),
        letters,
        vocab_offsets,
    )


def _extend_hashes(hashes: np.ndarray, letters: np.ndarray | int) -> np.ndarray:
    return (
        (hashes ^ (hashes >> np.uint64(29))) + letters + np.uint64(1)
    ) * _HASH_MULTIPLIER
