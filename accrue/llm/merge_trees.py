"""Apply BPE merges in rank order, using a segment tree over each piece's adjacent pairs.

Each leaf packs the rank of the pair starting at its position (high bits) with that position (low
bits), and each internal node stores the minimum of its children. The root therefore identifies the
leftmost pair with the lowest rank. A merge updates three leaves and their paths to the root, so a
piece of n bytes takes O(n log n) steps in the worst case.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from accrue.llm.arrays import sizes_to_offsets, concat_ranges
from accrue.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Marks symbols removed by a merge and pads the end of each piece. Never part of a mergeable pair.
_SENTINEL = (1 << 31) - 1
_LEAF_BATCH_SIZE = 1 << 16
# With fewer trees than this, a vectorized step is slower than looping over each tree.
_MIN_VECTORIZED_TREES = 12


@dataclass(frozen=True)
class MergeTable:
    """The packed token id pair and resulting token id of each BPE merge, indexed by rank."""

    pairs: np.ndarray
    results: np.ndarray

    @staticmethod
    def pair(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
        return left << 32 | right

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or ``len(self.pairs)`` if it has no merge."""
        indices = self._index.get_indexer(self.pair(left, right))
        return np.where(indices < 0, len(self.pairs), indices)

    @cached_property
    def rank_by_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs.tolist())}

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.pairs)


def apply_merges(
    symbols: np.ndarray, offsets: np.ndarray, merges: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each piece until no merge applies, and return the token ids and piece offsets."""
    symbols = symbols.astype(np.int32)
    lengths = np.diff(offsets)
    heights = np.frexp(lengths)[1]
    for height in np.unique(heights[lengths > 1]).tolist():
        pieces_at_height = np.flatnonzero(heights == height)
        batch_size = max(1, _LEAF_BATCH_SIZE >> height)
        for start in range(0, len(pieces_at_height), batch_size):
            pieces = pieces_at_height[start : start + batch_size]
            positions = concat_ranges(offsets[pieces], lengths[pieces])
            leaf_indices = concat_ranges(
                np.arange(len(pieces)) << height, lengths[pieces]
            )
            padded = np.full(len(pieces) << height, _SENTINEL)
            padded[leaf_indices] = symbols[positions]
            _SegmentTrees(padded, height, merges).merge_all()
            symbols[positions] = padded[leaf_indices]
    keep_mask = symbols != _SENTINEL
    return symbols[keep_mask], sizes_to_offsets(keep_mask)[offsets]


class _SegmentTrees:
    """Equal-height segment trees stored contiguously, one per sentinel-terminated piece."""

    def __init__(self, symbols: np.ndarray, height: int, merges: MergeTable):
        self.symbols = symbols
        self.height = height
        self.merges = merges
        self.last_place = (1 << height) - 1
        self.finished = len(merges.pairs) << height
        positions = np.arange(len(symbols))
        self.before = np.roll(positions, 1)
        self.after = np.roll(positions, -1)
        leaves = np.full(len(symbols), self.finished)
        pair_starts = np.flatnonzero(symbols[1:] != _SENTINEL)
        leaves[pair_starts] = self._leaves(pair_starts)
        self.levels = [leaves]
        for _ in range(height):
            self.levels.append(np.minimum(self.levels[-1][::2], self.levels[-1][1::2]))

    def merge_all(self) -> None:
        roots = self.levels[-1]
        while (
            len(active_trees := np.flatnonzero(roots < self.finished))
            >= _MIN_VECTORIZED_TREES
        ):
            self._merge_once(active_trees)
        for tree in active_trees.tolist():
            self._finish(tree)

    def _leaves(self, positions: np.ndarray) -> np.ndarray:
        ranks = self.merges.ranks(
            self.symbols[positions], self.symbols[self.after[positions]]
        )
        return ranks << self.height | positions & self.last_place

    def _merge_once(self, trees: np.ndarray) -> None:
        """Apply the lowest-rank merge of each given tree in one vectorized step."""
        roots = self.levels[-1][trees]
        left = trees << self.height | roots & self.last_place
        right = self.after[left]
        self.symbols[left], self.symbols[right] = (
            self.merges.results[roots >> self.height],
            _SENTINEL,
        )
        self.after[left] = successor = self.after[right]
        self.before[successor] = left
        changed = np.concatenate([self.before[left], left])
        self.levels[0][changed], self.levels[0][right] = (
            self._leaves(changed),
            self.finished,
        )
        nodes = np.concatenate([changed, right])
        for children, parents in zip(self.levels, self.levels[1:]):
            min_child = np.minimum(children[nodes], children[nodes ^ 1])
            nodes >>= 1
            parents[nodes] = min_child

    def _finish(self, tree: int) -> None:
        """Apply all remaining merges of one tree in a scalar loop."""
        symbols, prev_pos, next_pos = map(
            memoryview, (self.symbols, self.before, self.after)
        )
        levels = [memoryview(level) for level in self.levels]
        level_pairs = list(zip(levels, levels[1:]))
        merged_ids = memoryview(self.merges.results)
        rank_by_pair = self.merges.rank_by_pair
        while (root := levels[-1][tree]) < self.finished:
            left = tree << self.height | root & self.last_place
            right = next_pos[left]
            symbols[left], symbols[right] = merged_ids[root >> self.height], _SENTINEL
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[right]] = left
            for node in (prev_pos[left], left, right):
                pair = MergeTable.pair(symbols[node], symbols[next_pos[node]])
                rank = rank_by_pair.get(pair, len(merged_ids))
                levels[0][node] = rank << self.height | node & self.last_place
                for children, parents in level_pairs:
                    min_child = min(children[node], children[node ^ 1])
                    node >>= 1
                    if parents[node] == min_child:
                        break
                    parents[node] = min_child
