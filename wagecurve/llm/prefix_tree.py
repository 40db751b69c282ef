"""A compressed trie of ordered sets for batched Jaccard similarity search."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import groupby

import numpy as np

_MAX_MEMBERSHIP_ELEMENTS = 2**24


@dataclass
class _Node:
    """A trie node with its incoming ``edge``, the sets ``ending`` here and two subtree bounds."""

    edge: np.ndarray
    ending: list[int]
    longest_rest: int
    smallest_size: int
    children: list["_Node"] = field(default_factory=list)


class PrefixTree:
    """An index of sets, each represented as an ascending array of tokens.

    A set may omit tokens that occur in no other set, as long as its size includes them.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray):
        self._sizes = sizes
        self._tokens, codes = np.unique(np.concatenate(sets), return_inverse=True)
        paths = np.split(codes, np.cumsum([len(tokens) for tokens in sets])[:-1])
        sorted_indices = sorted(
            range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes()
        )

        self._roots: list[_Node] = []
        stack = [(self._roots, [i for i in sorted_indices if len(paths[i])], 0)]
        while stack:
            siblings, set_indices, depth = stack.pop()
            for _, branch in groupby(set_indices, key=lambda i: paths[i][depth]):
                branch = list(branch)
                first = paths[branch[0]]
                end = depth + _common_prefix_length(
                    first[depth:], paths[branch[-1]][depth:]
                )
                node = _Node(
                    edge=first[depth:end],
                    ending=[i for i in branch if len(paths[i]) == end],
                    longest_rest=max(len(paths[i]) for i in branch) - end,
                    smallest_size=sizes[branch].min(),
                )
                siblings.append(node)
                stack.append((node.children, branch[len(node.ending) :], end))

    def similar(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return a boolean matrix (stored sets by probes) of Jaccard similarity >= threshold."""
        batch_size = max(1, _MAX_MEMBERSHIP_ELEMENTS // max(len(self._tokens), 1))
        batches = (
            slice(start, start + batch_size)
            for start in range(0, len(probes), batch_size)
        )
        return np.hstack(
            [self._descend(probes[batch], sizes[batch], threshold) for batch in batches]
        )

    def _descend(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Traverse the trie, counting each edge's overlap once for all sets in its subtree.

        A subtree is pruned for a probe as soon as the threshold is unreachable, even if all
        remaining tokens of the probe, or of the subtree's longest set, were to match.
        """

        def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
            return threshold.denominator * overlap >= threshold.numerator * (
                size_sum - overlap
            )

        n_tokens = len(self._tokens)
        probe_indices, codes = self._known_tokens(probes)
        membership = np.zeros((n_tokens, len(probes)), dtype=np.uint8)
        membership[codes, probe_indices] = 1
        sorted_keys = probe_indices * n_tokens + codes
        probe_ends = np.searchsorted(probe_indices, np.arange(len(probes)), "right")

        matches = np.zeros((len(self._sizes), len(probes)), dtype=bool)
        stack = [(root, np.arange(len(probes)), 0) for root in self._roots]
        while stack:
            node, active, overlap = stack.pop()
            overlap = overlap + membership[node.edge].sum(axis=0, dtype=np.int32)[
                active
            ].astype(np.int64)
            for i in node.ending:
                matches[i, active] = meets_threshold(
                    overlap, sizes[active] + self._sizes[i]
                )
            if node.children:
                offsets = np.searchsorted(
                    sorted_keys, active * n_tokens + node.edge[-1], "right"
                )
                max_overlap = overlap + np.minimum(
                    probe_ends[active] - offsets, node.longest_rest
                )
                can_match = meets_threshold(
                    max_overlap, sizes[active] + node.smallest_size
                )
                active, overlap = active[can_match], overlap[can_match]
                stack += [
                    (child, active, overlap) for child in node.children if len(active)
                ]
        return matches

    def _known_tokens(
        self, probes: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        tokens = np.concatenate(probes)
        probe_indices = np.repeat(
            np.arange(len(probes)), [len(probe) for probe in probes]
        )
        codes = np.searchsorted(self._tokens, tokens)
        is_known = np.searchsorted(self._tokens, tokens, "right") > codes
        return probe_indices[is_known], codes[is_known]


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    mismatches = np.flatnonzero(first[:length] != second[:length])
    return int(mismatches[0]) if len(mismatches) else length
