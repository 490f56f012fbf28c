"""Vectorized word splitting and 64-bit hashing of words and n-grams over blocks of texts."""

from dataclasses import dataclass

import numpy as np

from chainloom.llm.ragged import (
    Ragged,
    mark_group_starts,
    find_true_runs,
    lengths_to_offsets,
    expand_ranges,
)

# The increment and the two multipliers of the SplitMix64 generator; all three are odd.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class WordSpans:
    """Byte ranges of the words in a block; text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> Ragged:
        """Return the word hashes, with one row per text."""
        return Ragged(hash_slices(self.data, self.starts, self.ends), self.offsets)


def split_words(texts: Ragged, separators: bytes = WHITE_SPACE) -> WordSpans:
    """Split texts into words, defined as maximal runs of bytes not in ``separators``."""
    starts, ends = find_true_runs(
        Ragged(~is_any_of(texts.values, separators), texts.offsets)
    )
    return WordSpans(texts.values, starts, ends, np.searchsorted(starts, texts.offsets))


def is_any_of(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    table = bytes(byte in byte_values for byte in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


def lower_ascii(texts: Ragged) -> Ragged:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return Ragged(
        np.frombuffer(texts.values.tobytes().lower(), np.uint8), texts.offsets
    )


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so each output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO_64
    for shift, multiplier in ((30, MIX_MULTIPLIER_1), (27, MIX_MULTIPLIER_2)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte strings of any length, eight bytes at a time."""
    chunks = _sliding_uint64_view(data)
    lengths = ends - starts
    hashes = mix(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_idx = np.flatnonzero(lengths > 8)
    counts = (lengths[long_idx] - 1) >> 3
    offsets = 8 * expand_ranges(np.ones_like(counts), counts)
    chunk_lengths = np.minimum(np.repeat(lengths[long_idx], counts) - offsets, 8)
    tails = (
        chunks[np.repeat(starts[long_idx], counts) + offsets]
        & _LOW_BYTE_MASKS[chunk_lengths]
    )
    hashes[long_idx] += np.add.reduceat(
        mix(tails ^ mix(offsets)), lengths_to_offsets(counts)[:-1]
    )
    return mix(hashes + lengths.astype(np.uint64))


def hash_ngrams(
    hashes: np.ndarray,
    length: int,
    multiplier: np.uint64 = GOLDEN_RATIO_64,
    stride: int = 1,
) -> np.ndarray:
    """Hash the n-gram of ``length`` values at each index; n-grams near the end are truncated."""
    grams = hashes.copy()
    for shift in range(stride, length * stride, stride):
        grams *= multiplier
        grams[:-shift] += hashes[shift:]
    return grams


def hash_byte_ngrams(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each index. ``length`` must be below 8 or a multiple of 8."""
    chunk_hashes = mix(
        _sliding_uint64_view(data)[:-1] & _LOW_BYTE_MASKS[min(length, 8)]
    )
    return hash_ngrams(chunk_hashes, max(length // 8, 1), stride=8)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of the ``width`` values starting at each index, in O(log width) passes."""
    minima, current_width = values.copy(), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return minima


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of ``width`` hashes, by their upper 32 bits.

    Ties resolve to the leftmost index, so identical windows select the same relative position.
    """
    index_mask = np.uint64(0xFFFFFFFF)
    packed = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    return (sliding_min(packed, width) & index_mask).view(np.int64)


def winnow(grams: Ragged, gram_length: int, span: int) -> np.ndarray:
    """Return the indexes of n-grams that are the minimum of a ``span``-unit window in their row."""
    selected = sliding_argmin(grams.values, span - gram_length + 1)[grams.fits(span)]
    return selected[mark_group_starts(selected)]


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort``, several times faster on uniformly distributed 64-bit values.

    Presorting the upper bits packed with the index leaves very little work for the exact sort.
    """
    hashes = hashes.view(np.uint64)
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    approx_order = (packed & index_mask).view(np.int64)
    return approx_order[np.argsort(hashes[approx_order], kind="stable")]


def find_repeats_within_rows(
    hashes: Ragged, length: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each repeated n-gram of ``length`` with its previous occurrence in the same row.

    Returns the indexes of the previous occurrences and the indexes of the repeats.
    """
    starts = np.flatnonzero(hashes.fits(length))
    salted = hash_ngrams(hashes.values, length) ^ hashes.spread(
        mix(np.arange(len(hashes)))
    )
    starts = starts[argsort_hashes(salted[starts])]
    repeats = np.flatnonzero(~mark_group_starts(salted[starts]))
    return starts[repeats - 1], starts[repeats]
