"""Byte-level BPE: encode documents to token ids and decode them again."""

import base64
import heapq
import sys
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, lru_cache
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chainloom.llm.frames import annotate, sanitized_text
from chainloom.llm.pretokenizer import find_piece_starts
from chainloom.llm.ragged import (
    Ragged,
    from_lists,
    lengths_to_offsets,
    expand_ranges,
    to_utf8_bytes,
)

# Only short pieces are cached, so this entry limit also bounds memory usage.
PIECE_CACHE_SIZE = 1 << 18
_BLOCK_BYTES = 1 << 20
_SHORT_PIECE_BYTES = 64
_NO_MERGE = sys.maxsize
_SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


class ByteBpe:
    """A byte-level BPE vocabulary in which each token's id is also its merge rank."""

    def __init__(self, ranks: dict[bytes, int]):
        if not all(byte in ranks for byte in _SINGLE_BYTES):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Read a ``.tiktoken`` file, which has a Base64 token and its rank on each line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def __reduce__(self) -> tuple:
        return type(self), (self._ranks,)

    def encode(self, texts: pa.Array) -> tuple[Ragged, Ragged]:
        """Return each text's token ids and the tokens' starting byte offsets within that text."""
        data = to_utf8_bytes(texts)
        starts = find_piece_starts(texts)
        slices = Ragged(data.values, np.append(starts, len(data.values)))
        pieces = slices.to_binary().dictionary_encode()
        packed_ids = to_utf8_bytes(
            pa.array(self._merged(pieces.dictionary.to_numpy(False)), pa.binary())
        )
        ids_by_unique_piece = Ragged(
            packed_ids.values.view(np.int32), packed_ids.offsets // 4
        )
        ids_by_piece = ids_by_unique_piece.take(pieces.indices.to_numpy())
        ids = Ragged(
            ids_by_piece.values,
            ids_by_piece.offsets[np.searchsorted(starts, data.offsets)],
        )
        offsets = lengths_to_offsets(self._spellings.lengths[ids.values])[:-1]
        return ids, Ragged(offsets - ids.spread(data.offsets[:-1]), ids.offsets)

    def decode(self, ids: Ragged, offsets: Ragged | None = None) -> Ragged:
        """Decode each row of ids to bytes, validating the token ``offsets`` if provided."""
        if ((ids.values < 0) | (ids.values >= len(self._spellings))).any():
            raise ValueError("a token id is not in the vocabulary")
        token_lengths = self._spellings.lengths[ids.values]
        token_offsets = lengths_to_offsets(token_lengths)
        text_offsets = token_offsets[ids.offsets]
        if offsets is not None:
            if not np.array_equal(
                offsets.values + offsets.spread(text_offsets[:-1]), token_offsets[:-1]
            ):
                raise ValueError(
                    "the offsets do not fit the ids; was another vocabulary used?"
                )
        byte_indices = expand_ranges(self._spellings.offsets[ids.values], token_lengths)
        return Ragged(self._spellings.values[byte_indices], text_offsets)

    @cached_property
    def _spellings(self) -> Ragged:
        tokens = {rank: token for token, rank in self._ranks.items()}
        return to_utf8_bytes(
            pa.array([tokens.get(rank, b"") for rank in range(max(tokens) + 1)])
        )

    def _merged(self, pieces: Iterable[bytes]) -> list[bytes]:
        """Return each piece's token ids as packed integers."""
        cached_merge = self._cached_merge
        merge = self._merge
        return [
            cached_merge(piece) if len(piece) <= _SHORT_PIECE_BYTES else merge(piece)
            for piece in pieces
        ]

    @cached_property
    def _cached_merge(self) -> Callable[[bytes], bytes]:
        """``_merge`` wrapped in an LRU cache that persists for the lifetime of the worker."""
        return lru_cache(PIECE_CACHE_SIZE)(self._merge)

    def _merge(self, piece: bytes) -> bytes:
        ranks = self._ranks
        merge = _merge_short if len(piece) <= _SHORT_PIECE_BYTES else _merge_long
        parts = [piece] if piece in ranks else merge(piece, ranks.get)
        return array("i", [ranks[part] for part in parts]).tobytes()


def encode(docs: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Add ``n_tokens``, ``token_ids`` and ``token_offsets`` (UTF-8 byte offsets into the text).

    The ids match tiktoken's ordinary encoding, which treats special tokens as plain text.
    Null or empty text produces no tokens. Requires neither a shuffle nor a ``doc_id`` column.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(texts: pa.Array) -> tuple:
        ids, offsets = broadcast_vocab.value.encode(texts)
        return ids.lengths, ids.to_lists(), offsets.to_lists()

    schema = "n_tokens long, token_ids array<int>, token_offsets array<int>"
    return annotate(
        docs, encode_batch, schema, sanitized_text(), block_bytes=_BLOCK_BYTES
    )


def decode(encoded: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column; null ids decode to empty bytes.

    If ``token_offsets`` is present, each token must start at its recorded offset, so a wrong
    vocabulary or missing ids raise an error. Unknown ids always raise an error.
    """
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batch(*arrays: pa.Array) -> tuple:
        return (broadcast_vocab.value.decode(*map(from_lists, arrays)).to_binary(),)

    input_columns = ["token_ids", *{"token_offsets"}.intersection(encoded.columns)]
    return annotate(encoded, decode_batch, "decoded binary", *input_columns)


def round_trip(
    docs: DataFrame,
    vocabulary: ByteBpe,
    derive_columns: Callable[[pa.Array, Ragged, Ragged], tuple],
    schema: str,
) -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass, adding only the columns in the DDL ``schema``.

    ``derive_columns`` computes them from each batch's texts, token ids and decoded bytes. This
    avoids serializing ids and offsets, which are three times the text's size, to Spark and back.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def round_trip_batch(texts: pa.Array) -> tuple:
        ids, offsets = broadcast_vocab.value.encode(texts)
        return derive_columns(texts, ids, broadcast_vocab.value.decode(ids, offsets))

    return annotate(
        docs, round_trip_batch, schema, sanitized_text(), block_bytes=_BLOCK_BYTES
    )


def _merge_short(piece: bytes, rank_of: Callable) -> list[bytes]:
    """Merge the lowest-ranked adjacent pair, leftmost on ties, until no merges remain."""
    parts = [_SINGLE_BYTES[byte] for byte in piece]
    ranks = [
        rank_of(piece[start : start + 2], _NO_MERGE) for start in range(len(piece) - 1)
    ]
    while ranks and (min_rank := min(ranks)) != _NO_MERGE:
        index = ranks.index(min_rank)
        parts[index] = merged = parts[index] + parts.pop(index + 1)
        del ranks[index]
        if index < len(ranks):
            ranks[index] = rank_of(merged + parts[index + 1], _NO_MERGE)
        if index:
            ranks[index - 1] = rank_of(parts[index - 1] + merged, _NO_MERGE)
    return parts


def _merge_long(piece: bytes, rank_of: Callable) -> Iterator[bytes]:
    """Merge like ``_merge_short``, using a heap and a linked list to avoid quadratic time.

    Each heap entry packs a rank and start into one integer, and is stale once that rank changes.
    """
    size = len(piece)
    ends = array("i", range(1, size + 1))
    prev_starts = array("i", range(-1, size))
    ranks = array("q", [_NO_MERGE]) * size
    heap: list[int] = []

    def push_candidate(start: int) -> None:
        middle = ends[start]
        rank = (
            rank_of(piece[start : ends[middle]], _NO_MERGE)
            if middle < size
            else _NO_MERGE
        )
        ranks[start] = rank
        if rank != _NO_MERGE:
            heapq.heappush(heap, rank * size + start)

    for start in range(size):
        push_candidate(start)
    while heap:
        rank, start = divmod(heapq.heappop(heap), size)
        if ranks[start] == rank:
            middle = ends[start]
            end = ends[middle]
            ends[start], prev_starts[end] = end, start
            ends[middle], ranks[middle] = 0, _NO_MERGE
            push_candidate(start)
            if start:
                push_candidate(prev_starts[start])
    return (piece[start:end] for start, end in enumerate(ends) if end)
