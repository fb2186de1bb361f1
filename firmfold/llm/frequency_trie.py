"""A trie over the character frequency vectors of words, used to find vectors within one edit of a query.

Characters are partitioned into ``LEVELS`` groups, and a word's *path* is its character count per group. An
insertion increments one count, a deletion decrements one, and a substitution does at most one of each. The
search therefore allows one surplus (+1) step and one deficit (-1) step, and must match all other counts exactly.

Counts are stored modulo eight, which preserves differences of one. A path then fits in a single integer, and
sorting the paths gives the trie's leaves in left-to-right order.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

LEVELS = 21

_BITS_PER_LEVEL = 3
COUNT_MODULUS = _BRANCHES = 1 << _BITS_PER_LEVEL
_SURPLUS, _DEFICIT = 1, 2
_STATE_BATCH_SIZE = 1 << 15


def compute_paths(
    word_indices: np.ndarray, groups: np.ndarray, n_words: int
) -> np.ndarray:
    """Compute each word's path from the word index and group of every character."""
    counts = np.bincount(
        word_indices * LEVELS + groups, minlength=n_words * LEVELS
    ).reshape(n_words, LEVELS)
    return (counts % COUNT_MODULUS) @ (
        1 << _BITS_PER_LEVEL * np.arange(LEVELS - 1, -1, -1)
    )


class _Level(NamedTuple):
    """The nodes at one depth: a mapping from parent branch to node, and the range of entries under each node."""

    node_of_branch: np.ndarray
    first_entry: np.ndarray
    n_entries: np.ndarray
    is_leaf: np.ndarray


class FrequencyTrie:
    """A trie whose entries are sorted, inclusive path ranges from ``lower_bounds`` to ``upper_bounds``.

    An entry can be a single path or a range of leaves stored elsewhere. Adjacent entries may share a
    boundary. A node fully covered by a single entry needs no children.
    """

    def __init__(self, lower_bounds: np.ndarray, upper_bounds: np.ndarray):
        self.levels: list[_Level] = []
        prefixes = np.zeros(1, np.int64)
        for shift in range(_BITS_PER_LEVEL * (LEVELS - 1), -1, -_BITS_PER_LEVEL):
            starts = (prefixes[:, None] + (np.arange(_BRANCHES) << shift)).ravel()
            ends = starts + ((1 << shift) - 1)
            first_entry = upper_bounds.searchsorted(starts)
            n_entries = lower_bounds.searchsorted(ends, "right") - first_entry
            nonempty = np.flatnonzero(n_entries > 0)
            is_covered = (
                (n_entries[nonempty] == 1)
                & (lower_bounds[first_entry[nonempty]] <= starts[nonempty])
                & (ends[nonempty] <= upper_bounds[first_entry[nonempty]])
            )
            is_leaf = is_covered | (shift == 0)
            internal_first = np.concatenate([nonempty[~is_leaf], nonempty[is_leaf]])
            nodes = np.full(len(starts), -1, np.int32)
            nodes[internal_first] = np.arange(len(nonempty))
            entry_ranges = first_entry[internal_first].astype(np.int32), n_entries[
                internal_first
            ].astype(np.int32)
            self.levels.append(_Level(nodes, *entry_ranges, np.sort(is_leaf)))
            prefixes = starts[nonempty[~is_leaf]]

    def search(
        self, paths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (query index, first entry, entry count) arrays for the leaves within one edit of each path.

        Leaves to the left of the query path are skipped, so each pair of paths is found once. The search is
        depth-first over bounded batches of states, so memory use does not depend on the number of matches.
        """
        stack = [
            (
                0,
                np.arange(len(paths)),
                np.zeros(len(paths), np.int32),
                np.zeros(len(paths), np.int8),
            )
        ]
        while stack:
            depth, *states = stack.pop()
            if len(states[0]) > _STATE_BATCH_SIZE:
                stack += [
                    (depth, *half)
                    for half in zip(
                        *(np.array_split(part, 2) for part in states), strict=True
                    )
                ]
                continue
            level = self.levels[depth]
            query_indices, nodes, used_edits = self._descend(
                level, _BITS_PER_LEVEL * (LEVELS - 1 - depth), paths, *states
            )
            at_leaf = level.is_leaf[nodes]
            if at_leaf.any():
                yield query_indices[at_leaf], level.first_entry[
                    nodes[at_leaf]
                ], level.n_entries[nodes[at_leaf]]
                query_indices = query_indices[~at_leaf]
                nodes = nodes[~at_leaf]
                used_edits = used_edits[~at_leaf]
            if len(query_indices):
                stack.append((depth + 1, query_indices, nodes, used_edits))

    @staticmethod
    def _descend(
        level: _Level,
        shift: int,
        paths: np.ndarray,
        query_indices: np.ndarray,
        nodes: np.ndarray,
        used_edits: np.ndarray,
    ) -> list[np.ndarray]:
        """Advance the states one level, following each query's exact count, and +1 or -1 if its edit budget allows."""
        query_counts = paths[query_indices] >> shift & _BRANCHES - 1
        next_states = []
        for delta, edit_flag in ((0, 0), (1, _SURPLUS), (-1, _DEFICIT)):
            count = query_counts + delta & _BRANCHES - 1
            children = level.node_of_branch[nodes * _BRANCHES + count]
            valid = np.flatnonzero(
                (children >= 0)
                & (used_edits & edit_flag == 0)
                & ((used_edits > 0) | (count >= query_counts))
            )
            next_states.append(
                (query_indices[valid], children[valid], used_edits[valid] | edit_flag)
            )
        return [np.concatenate(part) for part in zip(*next_states, strict=True)]
