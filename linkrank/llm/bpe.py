"""Byte-level BPE encoding and decoding using a published rank table."""

import base64
from functools import partial
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from linkrank.llm.batches import map_column, lengths_to_offsets
from linkrank.llm.rank_queue import BpeMerger
from linkrank.validation import DataError

# Pre-tokenisation pattern for the 50k rank files. Merges never cross piece boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHE_ENTRIES = 500_000
_MAX_CACHED_PIECE_LENGTH = 32
_MERGE_BATCH_SIZE = 2_048
_ID_BYTES = np.dtype(np.int32).itemsize


def load_ranks(path: str | Path) -> dict[bytes, int]:
    """Load a rank file in which each line has a base64-encoded token and its rank, which is also its id.

    The file only needs to exist on the driver.
    """
    lines = [
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    ]
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise DataError(f"{path} does not rank all 256 single bytes")
    return ranks


def encode(
    documents: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return ``doc_id, ids`` for every row, including duplicates and null ``doc_id``s. Null text yields no tokens.

    Special tokens are not recognised and are encoded as ordinary text.
    """
    encoder = _Encoder(ranks, pattern)
    return map_column(
        documents, ["doc_id"], "text", lambda texts: [encoder(texts)], "ids ARRAY<INT>"
    )


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode ``ids`` to bytes as ``doc_id, decoded``. Yields null for a null list or any null or unknown id."""
    decode_batch = partial(_decode_ids, _build_token_lookup(ranks))
    return map_column(
        encoded, ["doc_id"], "ids", lambda ids: [decode_batch(ids)], "decoded BINARY"
    )


def encode_and_decode(
    documents: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return ``doc_id, ids, decoded``, the results of an ``encode``/``decode`` round trip, in a single pass."""
    encoder = _Encoder(ranks, pattern)
    tokens = _build_token_lookup(ranks)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = encoder(texts)
        return [ids, _decode_ids(tokens, ids)]

    return map_column(
        documents, ["doc_id"], "text", round_trip, "ids ARRAY<INT>, decoded BINARY"
    )


class _Encoder:
    """BPE encoder with a bounded cache of packed token ids for short pieces."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        self._merger = BpeMerger(ranks)
        self._known = {"": b""}

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        pieces_by_text = [
            self._pattern.findall(text, concurrent=False)
            for text in texts.fill_null("").to_pylist()
        ]
        if len(self._known) >= _MAX_CACHE_ENTRIES:
            self._known = {"": b""}
        uncached_pieces = set(chain.from_iterable(pieces_by_text)).difference(
            self._known
        )
        for pieces in batched(uncached_pieces, _MERGE_BATCH_SIZE):
            self._learn(pieces)
        packed_ids = [
            b"".join(map(self._known.__getitem__, pieces)) for pieces in pieces_by_text
        ]
        for piece in uncached_pieces:
            if len(piece) > _MAX_CACHED_PIECE_LENGTH:
                del self._known[piece]
        offsets = lengths_to_offsets([len(ids) // _ID_BYTES for ids in packed_ids])
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed_ids), np.int32)
        )

    def _learn(self, pieces: tuple[str, ...]) -> None:
        piece_bytes = [piece.encode() for piece in pieces]
        ids, offsets = self._merger.merge(piece_bytes)
        packed_ids = ids.tobytes()
        for piece, raw, (start, end) in zip(
            pieces, piece_bytes, pairwise((offsets * _ID_BYTES).tolist())
        ):
            # A piece in the vocabulary maps directly to its token id, even if no sequence of merges produces it.
            self._known[piece] = (
                np.int32(self._ranks[raw]).tobytes()
                if raw in self._ranks
                else packed_ids[start:end]
            )


def _build_token_lookup(ranks: dict[bytes, int]) -> pa.Array:
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())


def _decode_ids(tokens: pa.Array, ids: pa.ListArray) -> pa.Array:
    flat_ids = ids.flatten()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(tokens))),
        flat_ids,
        None,
    )
    offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens.take(valid_ids), mask=ids.is_null()),
        b"",
    )
