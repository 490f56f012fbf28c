"""Build suffix and longest common prefix (LCP) arrays for a block of bytes.

LCP values are computed by breadth-first backward extension, following Beller, Gog, Ohlebusch and
Schnattinger, "Computing the longest common prefix array based on the Burrows-Wheeler transform"
(2013). The block is treated as cyclic, so no byte value has to be reserved as a sentinel.
"""

import numpy as np

from chainloom.llm.ragged import mark_group_starts, expand_ranges


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the positions of cyclic suffixes, sorted by at least their first ``depth`` bytes.

    Uses prefix doubling; each pass sorts only the suffixes that are still tied.
    """
    size = len(data)
    index_bits = size.bit_length()
    prefix_length = (63 - index_bits) // 8
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys <<= 8
        keys |= np.roll(data, -shift)
    rows = np.arange(size)
    keys = np.sort(keys << index_bits | rows)
    suffixes = keys & ((1 << index_bits) - 1)
    keys >>= index_bits
    tied, rank = suffixes, np.empty(size, np.int32)
    while prefix_length < depth and len(rows):
        is_group_start = mark_group_starts(keys)
        rank[tied] = group_ranks = np.maximum.accumulate(rows * is_group_start)
        unresolved = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        rows, tied = rows[unresolved], tied[unresolved]
        keys = group_ranks[unresolved] << index_bits | rank.take(
            tied + prefix_length, mode="wrap"
        )
        order = np.argsort(keys, kind="stable")
        keys, tied = keys[order], tied[order]
        suffixes[rows] = tied
        prefix_length *= 2
    return suffixes


def build_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in sort order, capped at ``limit``.

    Pass ``n`` takes the row intervals of ``n``-byte strings and prepends each possible byte. When
    an extended interval is the first to end at a row, that row's LCP is exactly ``n``, and only
    these intervals advance to the next pass. Values are therefore assigned in increasing order,
    and rows still unassigned after ``limit`` passes have an LCP of at least ``limit``.
    """
    size = len(bwt)
    lf_mapping, prev_occurrence, next_occurrence = _build_occurrence_index(bwt)
    lcp = np.full(size + 1, limit, np.min_scalar_type(limit))
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for length in range(limit):
        widths = ends - starts
        rows = expand_ranges(starts, widths)
        # A byte's first and last occurrences in an interval map to the extended interval's bounds.
        first_rows = rows.compress(prev_occurrence[rows] < np.repeat(starts, widths))
        last_rows = rows.compress(next_occurrence[rows] >= np.repeat(ends, widths))
        starts = np.sort(lf_mapping[first_rows])
        ends = np.sort(lf_mapping[last_rows]) + 1
        unassigned = np.flatnonzero(lcp[ends] == limit)
        if not len(unassigned):
            break
        starts = starts[unassigned]
        ends = ends[unassigned]
        lcp[ends] = length
    return lcp[:size]


def _build_occurrence_index(
    bwt: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's last-to-first mapping and the previous and next rows with the same byte."""
    size = len(bwt)
    order = np.argsort(bwt, kind="stable")
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[order] = np.arange(size, dtype=np.int32)
    prev_occurrence[order[1:]] = order[:-1]
    next_occurrence[order[:-1]] = order[1:]
    group_starts = np.flatnonzero(mark_group_starts(bwt[order]))
    prev_occurrence[order[group_starts]] = -1
    next_occurrence[order[group_starts - 1]] = size
    return lf_mapping, prev_occurrence, next_occurrence


def count_occurrences(data: np.ndarray, weights: np.ndarray, length: int) -> np.ndarray:
    """Return the weighted occurrence count of the ``length``-byte substring at each position."""
    suffixes = build_suffix_array(data, length)
    group_starts = np.flatnonzero(build_lcp_array(data[suffixes - 1], length) < length)
    totals = np.add.reduceat(weights[suffixes], group_starts)
    counts = np.empty(len(data), totals.dtype)
    counts[suffixes] = np.repeat(totals, np.diff(group_starts, append=len(data)))
    return counts
