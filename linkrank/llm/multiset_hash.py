"""Document fingerprints based on a homomorphic multiset hash (Bellare and Micciancio, 1997).

Each paragraph (a non-empty line) is hashed to a high-dimensional integer vector, and the fingerprint is the sum of
these vectors modulo 2^32. It is independent of paragraph order and can be updated incrementally: inserting or
deleting a paragraph adds or subtracts its vector, without reading the rest of the text.

The vectors have zero mean and scale with the square root of the paragraph length. The cosine similarity of two
fingerprints therefore estimates the fraction of text in shared paragraphs, with an error of about 0.09. Fingerprints
resist accidental collisions, but not adversarial ones.
"""

import hashlib
import math
from collections import Counter
from collections.abc import Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from linkrank.llm.batches import map_column

NUM_LANES = 128

_LANE_DTYPE = np.dtype("<i4")
_ENTRY_DTYPE = np.dtype("<i2")
_PARAGRAPH_BATCH_SIZE = 4096


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return ``doc_id, fingerprint`` for every row, including duplicate rows and null IDs.

    A null text or a text with no paragraphs has an all-zero fingerprint.
    """
    versions = documents.select("doc_id", array("text").alias("versions"))
    return fingerprint_versions(versions).select(
        "doc_id", col("fingerprints")[0].alias("fingerprint")
    )


def fingerprint_versions(
    documents: DataFrame, passthrough_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``passthrough_cols`` plus ``fingerprints, likeness``, arrays with one element per text in ``versions``.

    Only the first version is hashed in full. The other fingerprints are derived from it by deleting and inserting
    the paragraphs that differ. ``likeness`` is each fingerprint's cosine similarity to the first, clamped to [0, 1],
    and is 1 for equal fingerprints. A null version is treated as empty text, and a null array as having no versions.
    """

    def fingerprint_batch(rows: pa.Array) -> list:
        fingerprints, similarities = [], []
        for row in rows:
            versions = [_count_paragraphs(text) for text in row.as_py() or []]
            base_fingerprint = _hash_multiset(versions[0] if versions else Counter())
            version_fingerprints = [
                _update_fingerprint(base_fingerprint, versions[0], version)
                for version in versions
            ]
            fingerprints.append(
                [fingerprint.tobytes() for fingerprint in version_fingerprints]
            )
            similarities.append(
                [
                    _cosine_similarity(base_fingerprint, fingerprint)
                    for fingerprint in version_fingerprints
                ]
            )
        return [fingerprints, similarities]

    binary_docs = documents.withColumn(
        "versions", col("versions").cast("array<binary>")
    )
    return map_column(
        binary_docs,
        passthrough_cols,
        "versions",
        fingerprint_batch,
        "fingerprints ARRAY<BINARY>, likeness ARRAY<DOUBLE>",
    )


def apply_edits(edits: DataFrame) -> DataFrame:
    """Return ``doc_id, fingerprint`` after subtracting each row's ``deleted`` text and adding its ``inserted`` text.

    A null text has no effect, and a null ``fingerprint`` is treated as the fingerprint of an empty text.
    """

    def update_batch(rows: pa.Array) -> list:
        results = []
        for row in rows:
            stored_bytes, deleted, inserted = row.as_py()
            old_fingerprint = (
                np.frombuffer(stored_bytes, _LANE_DTYPE)
                if stored_bytes
                else _hash_multiset(Counter())
            )
            results.append(
                _update_fingerprint(
                    old_fingerprint,
                    _count_paragraphs(deleted),
                    _count_paragraphs(inserted),
                ).tobytes()
            )
        return [results]

    edit_fields = array(
        *(col(name).cast("binary") for name in ("fingerprint", "deleted", "inserted"))
    )
    return map_column(
        edits.select("doc_id", edit_fields.alias("parts")),
        ["doc_id"],
        "parts",
        update_batch,
        "fingerprint BINARY",
    )


def _count_paragraphs(text: bytes | None) -> Counter:
    return Counter(filter(None, (text or b"").split(b"\n")))


def _hash_multiset(paragraph_counts: Counter) -> np.ndarray:
    """Sum the paragraph vectors, weighted by their counts. Counts may be negative."""
    total = np.zeros(NUM_LANES, np.int64)
    for batch in batched(
        (paragraph for paragraph, count in paragraph_counts.items() if count),
        _PARAGRAPH_BATCH_SIZE,
    ):
        digests = b"".join(
            [
                hashlib.shake_128(paragraph).digest(NUM_LANES * _ENTRY_DTYPE.itemsize)
                for paragraph in batch
            ]
        )
        # Odd weights are invertible modulo a power of two, so no hash bits are lost.
        weights = [
            paragraph_counts[paragraph] * (math.isqrt(len(paragraph)) | 1)
            for paragraph in batch
        ]
        total += np.array(weights) @ np.frombuffer(digests, _ENTRY_DTYPE).reshape(
            -1, NUM_LANES
        )
    return total.astype(_LANE_DTYPE)


def _update_fingerprint(
    fingerprint: np.ndarray, deleted: Counter, inserted: Counter
) -> np.ndarray:
    delta = inserted.copy()
    delta.subtract(deleted)
    return (fingerprint + _hash_multiset(delta)).astype(_LANE_DTYPE)


def _cosine_similarity(left: np.ndarray, right: np.ndarray) -> float:
    if np.array_equal(left, right):
        return 1.0
    left = left.astype(np.float64)
    right = right.astype(np.float64)
    return min(
        1.0,
        max(0.0, left @ right) / max(1.0, math.sqrt((left @ left) * (right @ right))),
    )
