"""Executor-side routines for training and scoring trees on a bounded batch of rows.

Nodes use binary heap numbering: the root is 1 and node n has children 2n and 2n + 1. All sampling
hashes the seed together with the item being sampled, so task retries are deterministic.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from accrue.runtime import register_pickle_by_value

LEAF = -1
BIN_BITS = 8
# Gains below this fraction of a node's score are treated as floating-point noise.
GAIN_TOLERANCE = 1e-12
# Row limit for splitting several nodes in one batch, since each row may add histogram cells.
_CHUNK_ROWS = 2**15


class TreeParams(NamedTuple):
    """Training hyperparameters in the form used by executor tasks."""

    seed: int
    max_depth: int
    subsample: float
    features_per_node: int
    l1: float
    l2: float
    min_gain: float


class Trees(NamedTuple):
    """Tree nodes as parallel arrays, sorted by tree and node. A leaf is its own left child."""

    tree: np.ndarray
    node: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    left: np.ndarray

    @classmethod
    def of(cls, nodes: pa.Table) -> "Trees":
        """Build from an unsorted table with columns tree, node, feature, threshold and value."""
        columns = [column.to_numpy() for column in nodes.columns]
        order = np.argsort(
            columns[0].astype(np.int64) << 32 | columns[1], kind="stable"
        )
        return cls.in_order(*(column[order] for column in columns))

    @classmethod
    def in_order(cls, *columns: np.ndarray) -> "Trees":
        """Build from the same columns as ``of``, given as arrays sorted by tree and node."""
        tree, node, feature, threshold, value = columns
        is_split = feature != LEAF
        # In this order, a split's children come after all roots so far and all earlier children.
        first_child = 2 * (np.cumsum(is_split) - 1) + np.cumsum(node == 1)
        left = np.where(is_split, first_child, np.arange(len(node)))
        threshold = np.where(is_split, threshold, np.inf)
        return cls(
            tree, node, np.maximum(feature, 0, dtype=np.intp), threshold, value, left
        )

    def spans(self) -> list[slice]:
        """Return the slice of the node arrays that each tree occupies."""
        bounds = [*np.flatnonzero(self.node == 1), len(self.node)]
        return [slice(start, stop) for start, stop in zip(bounds, bounds[1:])]

    def leaves(self, span: slice, inputs: np.ndarray) -> np.ndarray:
        """Return the array index of the leaf that each row reaches in one tree."""
        flat = inputs.ravel()
        row_offsets = np.arange(len(inputs)) * inputs.shape[1]
        idx = np.full(len(inputs), span.start)
        for _ in range(int(self.node[span.stop - 1]).bit_length() - 1):
            idx = self.left[idx] + (
                flat[row_offsets + self.feature[idx]] > self.threshold[idx]
            )
        return idx

    def members(
        self, span: slice, feature_bins: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf whose value is true in one binned tree, with the indices of its rows.

        ``feature_bins`` holds the bins in feature-major order. Branches that do not lead to such a
        leaf are skipped.
        """
        leaves = self.node[span][self.value[span]].tolist()
        path_nodes = {
            leaf >> shift for leaf in leaves for shift in range(leaf.bit_length())
        }
        stack = [(span.start, np.arange(feature_bins.shape[1]))] if leaves else []
        while stack:
            idx, rows = stack.pop()
            node, left = int(self.node[idx]), self.left[idx]
            if left == idx:
                yield node, rows
                continue
            goes_right = feature_bins[self.feature[idx]].take(rows) > int(
                self.threshold[idx]
            )
            for side, mask in enumerate((~goes_right, goes_right)):
                if 2 * node + side in path_nodes:
                    stack.append((left + side, rows.compress(mask)))


def pack_rows(
    batches: Iterator[pa.RecordBatch], label_unit: float, block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Pack roughly every ``block_rows`` rows into one row of ``keys``, ``bins`` and ``labels``."""

    def build_block() -> pa.RecordBatch:
        columns = [[b"".join(parts)] for parts in zip(*buffers)]
        return pa.record_batch(columns, ["keys", "bins", "labels"])

    buffers, num_rows = [], 0
    for batch in filter(len, batches):
        bins = np.column_stack([column.to_numpy() for column in batch.columns[2:]])
        labels = np.round(batch["label"].to_numpy() / label_unit) * label_unit
        buffers.append(
            (batch["row_key"].to_numpy().tobytes(), bins.tobytes(), labels.tobytes())
        )
        num_rows += len(batch)
        if num_rows >= block_rows:
            yield build_block()
            buffers, num_rows = [], 0
    if buffers:
        yield build_block()


def as_matrix(arrays: pa.Array) -> np.ndarray:
    """Convert equal-length Arrow lists to a NumPy matrix with one row per list."""
    return arrays.flatten().to_numpy().reshape(len(arrays), -1)


def sample_in_bag_rows(
    row_keys: np.ndarray, tree: int, params: TreeParams
) -> np.ndarray:
    """Return the indices of the rows in a tree's training sample."""
    return np.flatnonzero(
        _hash_to_uniform(row_keys, tree, params.seed) < params.subsample
    )


def sample_features(
    nodes: np.ndarray, tree: int, num_features: int, params: TreeParams
) -> np.ndarray:
    """Sample each node's candidate split features, in tie-breaking order."""
    draws = _hash_to_uniform(
        nodes[:, None] * num_features + np.arange(num_features), tree, params.seed
    )
    return np.argsort(draws, axis=1)[:, : params.features_per_node]


def build_histograms(
    node_idx: np.ndarray, candidates: np.ndarray, bins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Count rows and sum labels by node, candidate feature and bin.

    ``node_idx`` holds each row's node as an index into ``candidates``. Returns the non-empty cells
    in order, as arrays of index into the flattened ``candidates``, bin, row count and label sum.
    """
    (num_nodes, num_candidates), row_idx = candidates.shape, np.arange(len(bins))
    # Reuse one array for each row's candidate features, their offsets in ``bins``, then its cells.
    cells = candidates.T.take(node_idx, axis=1)
    cells += row_idx * bins.shape[1]
    np.add(bins.take(cells), node_idx * (num_candidates << BIN_BITS), out=cells)
    cells += np.arange(num_candidates)[:, None] << BIN_BITS
    if num_nodes << BIN_BITS <= 4 * len(bins):
        counts = np.bincount(cells.ravel())
        nonempty = np.flatnonzero(counts > 0)
        counts = counts[nonempty]
        sums = np.bincount(cells.ravel(), np.tile(labels, num_candidates))[nonempty]
    else:
        # Histograms of small nodes are sparse, so sorting is faster than scanning every cell.
        row_bits = len(bins).bit_length()
        packed = np.sort(cells << row_bits | row_idx, axis=None)
        cells = packed >> row_bits
        starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
        nonempty = cells[starts]
        counts = np.diff(starts, append=len(cells))
        sums = np.add.reduceat(labels[packed & ((1 << row_bits) - 1)], starts)
    return nonempty >> BIN_BITS, nonempty & ((1 << BIN_BITS) - 1), counts, sums


def grow_subtree(
    tree: int, root: int, bins: np.ndarray, labels: np.ndarray, params: TreeParams
) -> list[np.ndarray]:
    """Grow the subtree at ``root`` and return its node, feature, bin, gain, count and sum arrays."""
    stack = [(np.array([root]), np.zeros(len(labels), np.int64), bins, labels)]
    levels = []
    while stack:
        nodes, node_idx, bins, labels = stack.pop()
        counts = np.bincount(node_idx)
        sums = np.bincount(node_idx, labels)
        feature = np.full(len(nodes), LEAF)
        split_bin = np.zeros_like(nodes)
        gain = np.zeros(len(nodes))
        if int(nodes[0]).bit_length() <= params.max_depth:
            candidates = sample_features(nodes, tree, bins.shape[1], params)
            cells = build_histograms(node_idx, candidates, bins, labels)
            feature, split_bin, gain = _find_best_splits(
                cells, candidates, counts, sums, params
            )
        levels.append((nodes, feature, split_bin, gain, counts, sums))

        is_split = feature != LEAF
        if not is_split.all():
            active = np.flatnonzero(is_split[node_idx])
            bins = bins.take(active, axis=0)
            labels = labels[active]
            node_idx = node_idx[active]
        goes_right = (
            bins[np.arange(len(node_idx)), feature[node_idx]] > split_bin[node_idx]
        )
        node_idx = (2 * np.cumsum(is_split) - 2)[node_idx] + goes_right
        nodes = (2 * nodes[is_split, None] + [0, 1]).ravel()
        if len(node_idx) > _CHUNK_ROWS:
            for i in range(len(nodes)):
                row_idx = np.flatnonzero(node_idx == i)
                stack.append(
                    (
                        nodes[[i]],
                        0 * row_idx,
                        bins.take(row_idx, axis=0),
                        labels[row_idx],
                    )
                )
        elif len(nodes):
            stack.append((nodes, node_idx, bins, labels))
    return [np.concatenate(column) for column in zip(*levels)]


def find_histogram_split(
    tree: int, node: int, histogram: np.ndarray, params: TreeParams
) -> tuple[int, int, float]:
    """Find the split ``grow_subtree`` would choose, from a node's counts and label sums per cell."""
    by_feature = histogram.reshape(2, -1, 1 << BIN_BITS)
    candidates = sample_features(np.array([node]), tree, by_feature.shape[1], params)
    counts, sums = by_feature[:, candidates[0]]
    cells = *np.nonzero(counts), counts[counts > 0], sums[counts > 0]
    best_split = _find_best_splits(
        cells, candidates, counts[:1].sum(axis=1), sums[:1].sum(axis=1), params
    )
    return tuple(field.item() for field in best_split)


def _find_best_splits(
    cells: tuple[np.ndarray, ...],
    candidates: np.ndarray,
    node_counts: np.ndarray,
    node_sums: np.ndarray,
    params: TreeParams,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best split as its feature, last bin of the left child, and gain."""
    candidate_idx, bins, counts, sums = cells
    num_candidates = candidates.shape[1]

    def sum_left_right(
        cell_stats: np.ndarray, node_stats: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        # The cells of each candidate feature sum to their node's total.
        cumulative = np.cumsum(cell_stats)
        bounds = np.cumsum(np.append(0, np.repeat(node_stats, num_candidates)))
        return (
            cumulative - bounds[candidate_idx],
            bounds[1:][candidate_idx] - cumulative,
        )

    def score(count: np.ndarray, label_sum: np.ndarray) -> np.ndarray:
        shrunk_sum = np.maximum(np.abs(label_sum) - params.l1, 0)
        return shrunk_sum * shrunk_sum / (count + params.l2)

    left_counts, right_counts = sum_left_right(counts, node_counts)
    left_sums, right_sums = sum_left_right(sums, node_sums)
    split_scores = score(left_counts, left_sums) + score(
        np.maximum(right_counts, 1), right_sums
    )
    split_scores[right_counts == 0] = -np.inf
    # Take the argmax per node, breaking ties in favor of the first cell.
    starts = np.searchsorted(candidate_idx, np.arange(len(candidates)) * num_candidates)
    max_scores = np.maximum.reduceat(split_scores, starts)
    max_idx = np.flatnonzero(
        split_scores == np.repeat(max_scores, np.diff(starts, append=len(split_scores)))
    )
    best_idx = max_idx[np.searchsorted(max_idx, starts)]

    parent_scores = score(node_counts, node_sums)
    gain = (max_scores - parent_scores) / 2
    should_split = gain > np.maximum(params.min_gain, GAIN_TOLERANCE * parent_scores)
    midpoint_bin = (bins[best_idx] + bins.take(best_idx + 1, mode="clip") - 1) >> 1
    feature = np.where(should_split, candidates.ravel()[candidate_idx[best_idx]], LEAF)
    return feature, midpoint_bin * should_split, np.where(should_split, gain, 0.0)


def _hash_to_uniform(keys: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """Hash each key to a uniform value in [0, 1) using the SplitMix64 mixing function."""
    stream = ((seed << 32) + tree + 1) * 0x9E3779B97F4A7C15 % 2**64
    mixed = keys.astype(np.uint64) + np.uint64(stream)
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return ((mixed ^ (mixed >> 31)) >> 11) / 2.0**53


register_pickle_by_value(__name__)
