"""Vectorized MinHash band keys for lines, computed in batches with NumPy.

Built-in expressions need one row per shingle to aggregate the minima. This module hashes the shingles of many
lines in place, at a fraction of the cost.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linkrank.llm.batches import map_column, lengths_to_offsets
from linkrank.llm.line_minhash import LineSimilarity

# Number of shingles hashed per block, small enough to fit in the CPU cache.
_BLOCK_SIZE = 1 << 15
# Number of signature bins filled per batch, which bounds memory use however short the lines are.
_MAX_BINS_PER_BATCH = 1 << 20
_EMPTY_BIN = np.uint32(0xFFFFFFFF)
# Odd multipliers: 2^32 and 2^64 divided by the golden ratio.
_MULTIPLIER_32 = np.uint32(0x9E3779B1)
_MULTIPLIER_64 = np.uint64(0x9E3779B97F4A7C15)


def array_band_keys(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Replace the ``line`` column with ``bands``, one hash per band, row by row and without a shuffle.

    Uses one-permutation MinHash with densification (Shrivastava, 2017). Each shingle is hashed once, the hash
    range is split into ``bands * rows`` bins, and the signature holds each bin's minimum. A line shorter than the
    shingle size is a single shingle, and a null line gets the same signature as an empty one.
    """
    passthrough_cols = [column for column in lines.columns if column != "line"]
    return map_column(
        lines,
        passthrough_cols,
        "line",
        partial(_compute_band_keys, similarity),
        "bands ARRAY<BIGINT>",
    )


def _compute_band_keys(similarity: LineSimilarity, lines: pa.Array) -> list[pa.Array]:
    n_bins = similarity.bands * similarity.rows
    texts = lines.fill_null("").to_pylist()
    batch_size = math.ceil(_MAX_BINS_PER_BATCH / n_bins)
    minima = (
        _min_hash_per_bin(texts[start : start + batch_size], similarity.shingle, n_bins)
        for start in range(0, len(texts), batch_size)
    )
    keys = np.concatenate(
        [_hash_bands(_densify(batch), similarity.bands) for batch in minima]
    )
    return [
        pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * similarity.bands, keys.ravel()
        )
    ]


def _min_hash_per_bin(lines: list[str], shingle_size: int, n_bins: int) -> np.ndarray:
    """Return the minimum shingle hash for each line and bin, or ``_EMPTY_BIN`` if the bin has no shingles."""
    padded = [line.ljust(shingle_size, "\0") for line in lines]
    offsets = lengths_to_offsets(list(map(len, padded)))
    code_points = np.frombuffer(
        "".join([*padded, "\0" * shingle_size]).encode("utf-32-le"), np.uint32
    )

    # The lines are concatenated, so shingles that cross a line boundary go to an extra row that is discarded.
    row_starts = np.repeat(
        np.arange(len(lines), dtype=np.uint32) * np.uint32(n_bins), np.diff(offsets)
    )
    row_starts[offsets[1:, None] - np.arange(1, shingle_size)] = len(lines) * n_bins
    minima = np.full((len(lines) + 1) * n_bins, _EMPTY_BIN)
    bin_width = math.ceil(2**31 / n_bins)
    for start in range(0, len(row_starts), _BLOCK_SIZE):
        block_row_starts = row_starts[start : start + _BLOCK_SIZE]
        hashes = _shingle_hashes(
            code_points[start : start + len(block_row_starts) + shingle_size - 1],
            shingle_size,
        )
        np.minimum.at(
            minima, (block_row_starts + hashes // bin_width).astype(np.intp), hashes
        )
    return minima.reshape(-1, n_bins)[:-1]


def _shingle_hashes(code_points: np.ndarray, shingle_size: int) -> np.ndarray:
    """Return a 31-bit hash of each sliding window of ``shingle_size`` code points."""
    hashes = np.zeros(len(code_points) - shingle_size + 1, np.uint32)
    for offset in range(shingle_size):
        hashes += code_points[offset : offset + len(hashes)]
        hashes *= _MULTIPLIER_32
    for shift in (15, 13):
        hashes ^= hashes >> shift
        hashes *= _MULTIPLIER_32
    return hashes >> 1


def _densify(minima: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in its probe order, which is the same for all lines."""
    n_bins = minima.shape[1]
    signatures, (rows, columns) = minima.copy(), np.nonzero(minima == _EMPTY_BIN)
    for probe_bins in np.random.default_rng(0).random((n_bins, n_bins)).argsort(axis=0):
        signatures[rows, columns] = fill_values = minima[rows, probe_bins[columns]]
        rows = rows[fill_values == _EMPTY_BIN]
        columns = columns[fill_values == _EMPTY_BIN]
    return signatures


def _hash_bands(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return a 64-bit hash of each band's index and values."""
    keys = np.arange(1, n_bands + 1, dtype=np.uint64) * _MULTIPLIER_64
    for values in np.hsplit(signatures, signatures.shape[1] // n_bands):
        keys = ((keys ^ (keys >> 29)) + values) * _MULTIPLIER_64
    return keys.view(np.int64)
