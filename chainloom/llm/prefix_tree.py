"""A compressed trie of ordered sets for batched set similarity search."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import groupby

import numpy as np

from chainloom.llm.ragged import Ragged


@dataclass
class _Node:
    """A token sequence shared by all sets in a subtree, with size bounds for pruning."""

    edge: np.ndarray
    ending_here: list[int]
    most_tokens_left: int
    smallest_size: int
    children: list["_Node"] = field(default_factory=list)


class PrefixTree:
    """Indexes sets of ascending token ranks so that common prefixes are stored and visited once.

    A set's size may exceed its stored token count, as tokens unique to that set can be omitted.
    """

    def __init__(self, sets: Ragged, sizes: np.ndarray):
        self._sizes = sizes
        self._ranks = int(sets.values.max(initial=0)) + 1
        self._roots: list[_Node] = []
        rows = list(sets)
        sorted_ids = sorted(
            range(len(rows)), key=lambda index: rows[index].astype(">u4").tobytes()
        )
        stack = [(self._roots, sorted_ids, 0)]
        while stack:
            siblings, set_ids, depth = stack.pop()
            remaining_ids = (index for index in set_ids if len(rows[index]) > depth)
            for _, branch in groupby(
                remaining_ids, key=lambda index: rows[index][depth]
            ):
                subtree_ids = list(branch)
                first = rows[subtree_ids[0]]
                last = rows[subtree_ids[-1]]
                end = depth + _common_prefix_length(first[depth:], last[depth:])
                node = _Node(
                    edge=first[depth:end],
                    ending_here=[
                        index for index in subtree_ids if len(rows[index]) == end
                    ],
                    most_tokens_left=max(len(rows[index]) for index in subtree_ids)
                    - end,
                    smallest_size=sizes[subtree_ids].min(),
                )
                siblings.append(node)
                stack.append((node.children, subtree_ids, end))

    def similar(
        self, probes: Ragged, sizes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(set index, probe indices)`` where Jaccard similarity is at least ``threshold``.

        All probes traverse the trie together, sharing their prefix overlap across each subtree.
        A probe is pruned from a subtree once its maximum possible overlap misses the threshold.
        """

        def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
            return (
                overlap * threshold.denominator
                >= (size_sum - overlap) * threshold.numerator
            )

        n_ranks = max(self._ranks, int(probes.values.max(initial=0)) + 1)
        probe_ids = np.arange(len(probes))
        has_token = np.zeros((n_ranks, len(probes)), bool)
        has_token[probes.values, probes.spread(probe_ids)] = True
        sorted_keys = probes.spread(probe_ids * n_ranks) + probes.values
        stack = [(root, probe_ids, np.zeros_like(probe_ids)) for root in self._roots]
        while stack:
            node, active, overlap = stack.pop()
            overlap = overlap + has_token[node.edge].sum(axis=0)[active]
            suffix_starts = np.searchsorted(
                sorted_keys, active * n_ranks + node.edge[-1], side="right"
            )
            max_remaining = np.minimum(
                probes.offsets[active + 1] - suffix_starts, node.most_tokens_left
            )
            is_candidate = meets_threshold(
                overlap + max_remaining, sizes[active] + node.smallest_size
            )
            active, overlap = active[is_candidate], overlap[is_candidate]
            if len(active):
                for set_id in node.ending_here:
                    yield set_id, active[
                        meets_threshold(overlap, sizes[active] + self._sizes[set_id])
                    ]
                stack.extend((child, active, overlap) for child in node.children)


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    min_length = min(len(first), len(second))
    mismatches = np.flatnonzero(first[:min_length] != second[:min_length])
    return int(mismatches[0]) if len(mismatches) else min_length
