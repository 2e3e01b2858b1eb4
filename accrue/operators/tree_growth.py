"""Distributed regression tree training with L1, L2 and minimum-gain regularisation.

Splits minimise the regularised squared error of Chen and Guestrin (2016), which MLlib's forests do
not support. The work is divided as in PLANET (Panda, Herbach, Basu and Bayardo, 2009):

1. While a node has too many rows for one task, or its rows would cost more to shuffle than the
   histograms needed to split it, the rows stay in their materialized blocks. Each block emits one
   packed histogram for the smaller of two siblings, and the other's is derived by subtraction from
   the parent's. This takes one pass per level for many trees at once, and builds their *top levels*
   (the ``crowns`` parameter below).
2. The rows of each smaller node are then shuffled to one task, which grows its *subtree* locally.
   Subtrees of different trees share most of their rows, so one copy of the rows serves a whole
   *bundle* of subtrees, or a group of trees if that node is the root.

A forest is grown in batches of trees, so it needs shuffle space for only one batch at a time.

All strategies choose the same splits, so the trees do not depend on ``task_rows`` or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    lit,
    sequence,
    signum,
    try_divide,
    when,
)

from accrue.functions.literals import array_literal
from accrue.operators.reshaping import partitionwise_cross_join
from accrue.operators.training import TrainingSet
from accrue.operators.tree_tasks import (
    BIN_BITS,
    LEAF,
    TreeParams,
    Trees,
    grow_subtree,
    sample_in_bag_rows,
    find_histogram_split,
)
from accrue.runtime import (
    TASK_ROWS,
    Scratch,
    Materializer,
    keep,
    register_pickle_by_value,
)

# Maximum nodes per broadcast, at 40 bytes each.
BROADCAST_NODES = 2**22
# Maximum rows shuffled to subtrees per batch of trees, unless a single tree needs more.
TURN_ROWS = 10**8
# Maximum rows per bundle, excluding its last subtree. A row counts once per subtree that has it.
BUNDLE_ROWS = 2**22
# One feature's part of a packed histogram takes about as many bytes as this many rows.
_HISTOGRAM_ROWS = 40
_TREES_PER_GROUP = 6

# Node states in the top levels: finished, open (to be grown as a subtree), or waiting for a
# histogram that is either counted from the rows or derived by subtraction.
_FINISHED, _OPEN, _COUNTED, _SUBTRACTED = range(4)

# ``total`` is the sum of the labels. A ``_COUNTED`` node holds its parent's histogram in ``cells``.
_NODE_SCHEMA = (
    "tree long, node long, feature long, bin long, gain double, rows long, total double"
)
_TOP_NODE_SCHEMA = f"{_NODE_SCHEMA}, state long, cells binary"
_HISTOGRAM_SCHEMA = "tree long, node long, cells binary"
_PACKED_BLOCK_SCHEMA = "bundle int, keys binary, bins binary, labels binary"
# ``step`` is the delta-encoded cell index.
_CELL_DTYPE = np.dtype([("step", "<u4"), ("rows", "<f8"), ("total", "<f8")])


def grow_trees(
    training: TrainingSet,
    count: int,
    rules: TreeParams,
    task_rows: int = TASK_ROWS,
    store: Materializer = keep,
) -> Iterator[DataFrame]:
    """Yield a DataFrame of complete trees for each batch, to be computed one at a time.

    Each has one row per node: ``tree``, ``node``, ``feature``, ``threshold``, ``value``, ``gain``.
    A sample goes right if its feature exceeds the threshold. Leaves have the feature ``LEAF``.
    ``store`` materializes the finished top levels of each batch.
    """
    row_limits = _subtree_row_limits(training, rules, task_rows)
    shuffle_rows_per_tree = min(
        training.size, _histogram_cost_in_rows(training, rules.max_depth)
    )
    batch_size = max(1, TURN_ROWS // max(shuffle_rows_per_tree, 1))
    if needs_two_phases := training.size > task_rows:
        # Upper bound, per level, on the nodes too large for a subtree, including their siblings.
        max_splits = [
            min(2**depth, 2 * (training.size // limit))
            for depth, limit in enumerate(row_limits)
        ]
        batch_size = max(
            1, min(batch_size, BROADCAST_NODES // (1 + 2 * sum(max_splits)))
        )
    for start in range(0, count, batch_size):
        tree_ids = range(count)[start : start + batch_size]
        if needs_two_phases:
            nodes = _grow_in_two_phases(training, tree_ids, rules, row_limits, store)
        else:
            nodes = _grow_whole_trees(training, tree_ids, rules)
        yield _with_thresholds_and_values(nodes, training, rules)


def broadcast_trees(nodes: DataFrame) -> Broadcast:
    """Broadcast a node table. Callers must keep it within ``BROADCAST_NODES`` rows."""
    table = nodes.select("tree", "node", "feature", "threshold", "value").toArrow()
    return nodes.sparkSession.sparkContext.broadcast(tuple(Trees.of(table)))


def _with_thresholds_and_values(
    nodes: DataFrame, training: TrainingSet, rules: TreeParams
) -> DataFrame:
    cuts = get(
        array_literal(list(training.cuts), "array<double>"), col("feature").cast("int")
    )
    soft_thresholded = signum("total") * greatest(F.abs("total") - rules.l1, lit(0.0))
    return nodes.select(
        col("tree").cast("int"),
        col("node").cast("int"),
        col("feature").cast("int"),
        get(cuts, col("bin").cast("int")).alias("threshold"),
        (soft_thresholded / (col("rows") + rules.l2)).alias("value"),
        "gain",
    )


def _grow_whole_trees(
    training: TrainingSet, tree_ids: range, rules: TreeParams
) -> DataFrame:
    num_cores = training.spark.sparkContext.defaultParallelism
    num_groups = min(num_cores, math.ceil(len(tree_ids) / _TREES_PER_GROUP))

    def grow_group(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys, bins, labels = _unpack_rows(pa.Table.from_batches(batches))
        for tree in tree_ids[key[0].as_py() :: num_groups]:
            if len(in_bag := sample_in_bag_rows(keys, tree, rules)):
                yield _build_record_batch(
                    tree,
                    grow_subtree(tree, 1, bins[in_bag], labels[in_bag], rules),
                    _NODE_SCHEMA,
                )

    return (
        training.parcels.withColumn(
            "group", explode(sequence(lit(0), lit(num_groups - 1)))
        )
        .repartitionById(num_groups, "group")
        .groupBy("group")
        .applyInArrow(grow_group, _NODE_SCHEMA)
    )


def _grow_in_two_phases(
    training: TrainingSet,
    tree_ids: range,
    rules: TreeParams,
    row_limits: list[int],
    store: Materializer,
) -> DataFrame:
    with Scratch(training.spark) as scratch:
        top_nodes_df = store(
            _grow_top_levels(training, tree_ids, rules, row_limits, scratch).drop(
                "cells"
            )
        )
    finished_df = top_nodes_df.filter(col("state") == _FINISHED).drop("state")
    if top_nodes_df.filter(col("state") == _OPEN).isEmpty():
        return finished_df
    return finished_df.unionByName(_grow_branches(training, top_nodes_df, rules))


def _histogram_cost_in_rows(training: TrainingSet, levels: int) -> int:
    """Estimate the size, in rows, of the histograms needed to split a node ``levels`` deep."""
    # Every block emits a histogram, which is also stored and shuffled again as a parent histogram.
    return (
        (training.block_count + 2)
        * len(training.features)
        * _HISTOGRAM_ROWS
        * 2 ** (levels - 1)
    )


def _subtree_row_limits(
    training: TrainingSet, rules: TreeParams, task_rows: int
) -> list[int]:
    """Return, for each depth, the maximum row count of a node that is grown as a subtree."""
    remaining_levels = range(rules.max_depth, 0, -1)
    return [
        min(task_rows, _histogram_cost_in_rows(training, levels))
        for levels in remaining_levels
    ]


def _grow_top_levels(
    training: TrainingSet,
    tree_ids: range,
    rules: TreeParams,
    row_limits: list[int],
    scratch: Scratch,
) -> DataFrame:
    """Split nodes using histograms until every open node is within the row limit for its depth."""
    num_features = len(training.features)
    label_unit = training.label_unit

    def split_siblings(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tree, node = (part.as_py() for part in key)
        node_hist, parent_hist = histograms = np.zeros((2, 2, num_features << BIN_BITS))
        for batch in batches:
            for is_parent, cells in zip(
                batch["is_parents"].to_pylist(), batch["cells"]
            ):
                indices, values = _unpack_histogram(cells.as_buffer(), label_unit)
                histograms[int(is_parent)][:, indices] += values
        new_nodes = (
            _split_node(tree, node, node_hist, rules, row_limits, label_unit)
            if node_hist.any()
            else []
        )
        if node > 1:
            new_nodes += _split_node(
                tree, node ^ 1, parent_hist - node_hist, rules, row_limits, label_unit
            )
        if new_nodes:
            yield _build_record_batch(
                tree, list(map(list, zip(*new_nodes))), _TOP_NODE_SCHEMA
            )

    spark, state = training.spark, col("state")
    roots = [(tree, *_make_leaf(1, training.size, 0, _COUNTED)) for tree in tree_ids]
    top_nodes_df = spark.createDataFrame(roots, _TOP_NODE_SCHEMA)
    while not (pending_df := top_nodes_df.filter(state == _COUNTED)).isEmpty():
        routing_trees = _broadcast_routing_trees(top_nodes_df, state == _COUNTED)
        new_nodes_df = (
            _compute_histograms(training, routing_trees, rules)
            .withColumn("is_parents", lit(False))
            .union(pending_df.select("tree", "node", "cells", lit(True)))
            .groupBy("tree", "node")
            .applyInArrow(split_siblings, _TOP_NODE_SCHEMA)
        )
        top_nodes_df = scratch.store(
            top_nodes_df.filter(state.isin(_FINISHED, _OPEN)).union(new_nodes_df)
        )
        routing_trees.destroy()
    return top_nodes_df


def _split_node(
    tree: int,
    node: int,
    histogram: np.ndarray,
    rules: TreeParams,
    row_limits: list[int],
    label_unit: float,
) -> list[tuple]:
    """Return the finished node, plus its children if the best split has sufficient gain."""
    num_rows, label_sum = histogram[:, : 1 << BIN_BITS].sum(axis=1)
    feature, split_bin, gain = find_histogram_split(tree, node, histogram, rules)
    if feature == LEAF:
        return [_make_leaf(node, num_rows, label_sum, _FINISHED)]
    left = histogram[:, feature << BIN_BITS :][:, : split_bin + 1].sum(axis=1)
    children = (2 * node, *left), (
        2 * node + 1,
        num_rows - left[0],
        label_sum - left[1],
    )
    smaller, larger = sorted(children, key=lambda child: child[1])
    parent = (node, feature, split_bin, gain, int(num_rows), label_sum, _FINISHED, b"")
    is_last_level = node.bit_length() == rules.max_depth
    if is_last_level or larger[1] <= row_limits[node.bit_length()]:
        return [
            parent,
            *(_make_leaf(*c, _FINISHED if is_last_level else _OPEN) for c in children),
        ]
    cells = _pack_histogram(histogram, label_unit)
    return [
        parent,
        _make_leaf(*smaller, _COUNTED, cells),
        _make_leaf(*larger, _SUBTRACTED),
    ]


def _make_leaf(
    node: int, num_rows: float, label_sum: float, state: int, cells: bytes = b""
) -> tuple:
    return node, LEAF, 0, 0.0, int(num_rows), float(label_sum), state, cells


def _grow_branches(
    training: TrainingSet, crowns: DataFrame, rules: TreeParams
) -> DataFrame:
    """Grow the subtree rooted at each open leaf of ``crowns``, in bundles that fit in one task."""
    open_rows = when(col("state") == _OPEN, col("rows"))
    (total_open_rows,) = crowns.agg(F.sum(open_rows)).first()
    num_bundles = math.ceil(total_open_rows / BUNDLE_ROWS)
    # Every tree groups rows by label, so subtrees with similar mean labels share the most rows.
    by_mean_label = Window.orderBy(try_divide("total", "rows"), "tree", "node")
    bundle = floor(
        (F.sum(open_rows).over(by_mean_label) - open_rows)
        * num_bundles
        / total_open_rows
    )
    routing_trees = _broadcast_routing_trees(crowns, coalesce(bundle, lit(-1)))

    def pack_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = Trees(*routing_trees.value)
        masked_trees = trees._replace(value=trees.value >= 0)
        for block in _iter_blocks(batches):
            _, bins, _ = arrays = _unpack_rows(block)
            columns, in_bundle = np.ascontiguousarray(bins.T), np.zeros(
                (num_bundles, len(bins)), bool
            )
            for span in trees.spans():
                bundle_by_node = dict(zip(trees.node[span].tolist(), trees.value[span]))
                for node, row_indices in masked_trees.members(span, columns):
                    in_bundle[bundle_by_node[node], row_indices] = True
            for bundle_id in np.flatnonzero(in_bundle.any(axis=1)):
                packed = [
                    [array.compress(in_bundle[bundle_id], axis=0).tobytes()]
                    for array in arrays
                ]
                yield _build_record_batch(
                    np.int32(bundle_id), packed, _PACKED_BLOCK_SCHEMA
                )

    def grow_bundle(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        trees = Trees(*routing_trees.value)
        masked_trees = trees._replace(value=trees.value == key[0].as_py())
        arrays = _unpack_rows(pa.Table.from_batches(batches))
        for tree, *subtree_args in _iter_leaf_samples(
            masked_trees, trees.spans(), *arrays, rules
        ):
            yield _build_record_batch(
                tree, grow_subtree(tree, *subtree_args, rules), _NODE_SCHEMA
            )

    return (
        training.blocks.mapInArrow(pack_bundles, _PACKED_BLOCK_SCHEMA)
        .repartitionById(num_bundles, "bundle")
        .groupBy("bundle")
        .applyInArrow(grow_bundle, _NODE_SCHEMA)
    )


def _broadcast_routing_trees(crowns: DataFrame, leaf_value: Column) -> Broadcast:
    """Broadcast the top levels as trees that route rows by bin to leaves holding ``leaf_value``."""
    return broadcast_trees(
        crowns.withColumns({"threshold": col("bin"), "value": leaf_value})
    )


def _compute_histograms(
    training: TrainingSet, routing_trees: Broadcast, rules: TreeParams
) -> DataFrame:
    """Compute per-block histograms for every leaf whose value is true, in one pass."""
    spark = training.spark
    label_unit = training.label_unit
    # A few large blocks aggregate best, so spare cores parallelise over trees instead of rows.
    num_groups = max(1, spark.sparkContext.defaultParallelism // training.block_count)

    def build_histogram(bins: np.ndarray, labels: np.ndarray) -> bytes:
        histogram = np.empty((2, bins.shape[1], 1 << BIN_BITS))
        for feature in range(bins.shape[1]):
            column = bins[:, feature].astype(np.intp)
            histogram[:, feature] = [
                np.bincount(column, weights, 1 << BIN_BITS)
                for weights in (None, labels)
            ]
        return _pack_histogram(histogram.reshape(2, -1), label_unit)

    def aggregate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = Trees(*routing_trees.value)
        for block in _iter_blocks(batches):
            spans = trees.spans()[block["group"][0].as_py() :: num_groups]
            samples = _iter_leaf_samples(trees, spans, *_unpack_rows(block), rules)
            for tree, tree_samples in groupby(samples, key=lambda sample: sample[0]):
                histograms = [
                    (node, build_histogram(bins, labels))
                    for _, node, bins, labels in tree_samples
                ]
                yield _build_record_batch(
                    tree, list(map(list, zip(*histograms))), _HISTOGRAM_SCHEMA
                )

    groups_df = spark.range(0, num_groups, 1, num_groups).toDF("group")
    return partitionwise_cross_join(training.blocks, groups_df).mapInArrow(
        aggregate_blocks, _HISTOGRAM_SCHEMA
    )


def _iter_leaf_samples(
    trees: Trees,
    spans: list[slice],
    keys: np.ndarray,
    bins: np.ndarray,
    labels: np.ndarray,
    rules: TreeParams,
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield the tree, node and in-bag bins and labels of each leaf whose value is true."""
    columns = np.ascontiguousarray(bins.T)
    for span in spans:
        tree = int(trees.tree[span.start])
        for node, row_indices in trees.members(span, columns):
            if len(
                in_bag := row_indices[
                    sample_in_bag_rows(keys[row_indices], tree, rules)
                ]
            ):
                yield tree, node, bins.take(in_bag, axis=0), labels[in_bag]


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def _pack_histogram(histogram: np.ndarray, label_unit: float) -> bytes:
    """Serialize the non-empty histogram cells, byte-shuffled so that they compress well."""
    indices = np.flatnonzero(histogram[0])
    cells = np.empty(len(indices), _CELL_DTYPE)
    cells["step"] = np.diff(indices, prepend=0)
    cells["rows"], cells["total"] = histogram[:, indices] + _cell_offsets(label_unit)
    return cells.view(np.uint8).reshape(-1, _CELL_DTYPE.itemsize).T.tobytes()


def _unpack_histogram(
    packed: pa.Buffer, label_unit: float
) -> tuple[np.ndarray, np.ndarray]:
    cells = (
        np.frombuffer(packed, np.uint8)
        .reshape(_CELL_DTYPE.itemsize, -1)
        .T.flatten()
        .view(_CELL_DTYPE)
    )
    return np.cumsum(cells["step"]), np.stack(
        [cells["rows"], cells["total"]]
    ) - _cell_offsets(label_unit)


def _cell_offsets(label_unit: float) -> np.ndarray:
    """Return offsets that give counts and label sums similar high bytes across cells.

    Adding them causes no rounding, provided the sums are multiples of ``label_unit``.
    """
    return np.array([[2.0**52], [2.0**51 * label_unit]])


def _unpack_arrays(binary_column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    arrays = [np.frombuffer(blob.as_buffer(), kind) for blob in binary_column]
    return arrays[0] if len(arrays) == 1 else np.concatenate(arrays)


def _unpack_rows(packed: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys = _unpack_arrays(packed["keys"], np.int64)
    labels = _unpack_arrays(packed["labels"], np.float64)
    return (
        keys,
        _unpack_arrays(packed["bins"], np.uint8).reshape(len(labels), -1),
        labels,
    )


def _build_record_batch(key: int, columns: list, schema: str) -> pa.RecordBatch:
    names = [field.split()[0] for field in schema.split(",")]
    return pa.record_batch([np.full(len(columns[0]), key), *columns], names=names)


register_pickle_by_value(__name__)
