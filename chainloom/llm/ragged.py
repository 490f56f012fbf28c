"""Ragged arrays: variable-length sequences in one flat buffer for vectorized NumPy operations."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows; row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def firsts(self) -> np.ndarray:
        """The index of the first value in each non-empty row."""
        return self.offsets[:-1][self.lengths > 0]

    @property
    def lasts(self) -> np.ndarray:
        """The index of the last value in each non-empty row."""
        return self.offsets[1:][self.lengths > 0] - 1

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each entry of ``per_row`` once for every value in the corresponding row."""
        return np.repeat(per_row, self.lengths)

    def sums(self, per_value: np.ndarray) -> np.ndarray:
        """Sum ``per_value`` within each row."""
        totals = np.zeros(len(self), np.result_type(per_value, np.int64))
        totals[self.lengths > 0] = np.add.reduceat(
            per_value, self.firsts, dtype=totals.dtype
        )
        return totals

    def locate(self, indexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert flat indexes into ``values`` to row indexes and positions within those rows."""
        rows = np.searchsorted(self.offsets, indexes, side="right") - 1
        return rows, indexes - self.offsets[rows]

    def fits(self, width: int) -> np.ndarray:
        """Return a mask of the start positions where a window of ``width`` fits within its row."""
        in_bounds = np.ones(len(self.values), bool)
        tail_lengths = np.minimum(self.lengths, width - 1)
        in_bounds[expand_ranges(self.offsets[1:] - tail_lengths, tail_lengths)] = False
        return in_bounds

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean ``mask``, preserving all rows."""
        return Ragged(self.values[mask], lengths_to_offsets(self.sums(mask)))

    def take(self, rows: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        lengths = self.lengths[rows]
        return Ragged(
            self.values[expand_ranges(self.offsets[rows], lengths)],
            lengths_to_offsets(lengths),
        )

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def to_utf8_bytes(texts: pa.Array) -> Ragged:
    """Convert a string or binary array to rows of bytes. The array must not contain nulls."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return Ragged(values, offsets - offsets[0])


def to_code_points(texts: pa.Array) -> Ragged:
    """Convert a string array to rows of Unicode code points. The array must not contain nulls."""
    utf32 = to_utf8_bytes(texts).values.tobytes().decode().encode("utf-32-le")
    return Ragged(
        np.frombuffer(utf32, "<u4"),
        lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
    )


def from_lists(lists: pa.Array, field: str | None = None) -> Ragged:
    """Convert numeric lists, or one ``field`` of struct lists. Null lists become empty rows."""
    values = lists.flatten().field(field) if field else lists.flatten()
    return Ragged(
        values.to_numpy(),
        lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
    )


def build_struct_lists(offsets: np.ndarray, **fields) -> pa.Array:
    """Build an Arrow array of struct lists by splitting flat columns at ``offsets``."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), structs)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indexes of the ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find_true_runs(mask: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of maximal runs of true values, never crossing rows."""
    is_start = mask.values.copy()
    is_end = mask.values.copy()
    is_start[1:] &= ~mask.values[:-1]
    is_end[:-1] &= ~mask.values[1:]
    is_start[mask.firsts] = mask.values[mask.firsts]
    is_end[mask.lasts] = mask.values[mask.lasts]
    return np.flatnonzero(is_start), np.flatnonzero(is_end) + 1


def mask_to_spans(mask: Ragged) -> pa.Array:
    """Return each row's maximal runs of true values as ``start`` and exclusive ``end`` structs."""
    starts, ends = find_true_runs(mask)
    _, positions = mask.locate(starts)
    offsets = np.searchsorted(starts, mask.offsets)
    return build_struct_lists(offsets, start=positions, end=positions + ends - starts)


def mark_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Mark the first index and every index where any column differs from its previous value."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def group_consecutive(values: np.ndarray, *columns: np.ndarray) -> Ragged:
    """Group ``values`` into one row per run of consecutive equal keys in ``columns``."""
    return Ragged(
        values, np.append(np.flatnonzero(mark_group_starts(*columns)), len(values))
    )


def iter_chunk_ranges(
    offsets: np.ndarray, chunk_size: int
) -> Iterator[tuple[int, int]]:
    """Split rows into consecutive ranges of at most ``chunk_size`` values plus one extra row."""
    chunk_starts = np.flatnonzero(
        mark_group_starts(offsets[:-1] // chunk_size)
    ).tolist()
    return pairwise([*chunk_starts, len(offsets) - 1])
