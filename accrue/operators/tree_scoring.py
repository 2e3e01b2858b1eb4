"""Score rows with a tree ensemble, using a broadcast for small forests and tiling for large ones.

A *tile* pairs a chunk of trees with a block of rows. Both are bounded in size, materialized once
and read by the tasks that pair them. A forest of any size can therefore score any number of rows
without being collected to the driver, with disk usage proportional to nodes plus rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, when

from accrue.operators.reshaping import partitionwise_cross_join
from accrue.operators.tree_tasks import LEAF, Trees, as_matrix
from accrue.runtime import Scratch, Materializer, keep, register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_ROWS = 2**16
# ``number`` holds the value for a leaf and the threshold for a split.
_NODE_DTYPE = np.dtype(
    [("tree", "<i4"), ("node", "<i4"), ("feature", "<i4"), ("number", "<f8")]
)
# Summing multiples of a unit is exact in float64 while the total stays well below 2**53 units.
_EXACT_BITS = 50


def leaf_sum(broadcast_trees: Broadcast, inputs: Column) -> Column:
    """Sum the leaf values that ``inputs`` reach in the broadcast trees. Null inputs yield null."""

    @arrow_udf("double")
    def leaf_sum_udf(batch: pa.Array) -> pa.Array:
        is_valid = batch.is_valid().to_numpy(zero_copy_only=False)
        sums = np.zeros(len(batch))
        if is_valid.any():
            sums[is_valid] = _sum_leaf_values(
                Trees(*broadcast_trees.value), as_matrix(batch.drop_null())
            )
        return pa.array(sums, mask=~is_valid)

    return leaf_sum_udf(inputs)


def compute_tiled_leaf_sums(
    nodes: DataFrame,
    chunk_starts: Sequence[int],
    df: DataFrame,
    store: Materializer = keep,
) -> DataFrame:
    """Compute and materialize the ``leaf_sum`` over all trees for each ``row`` and its ``inputs``.

    ``chunk_starts`` lists the first tree of each chunk, in ascending order.
    """
    spark = df.sparkSession
    num_blocks = math.ceil(df.count() / BLOCK_ROWS) or 1
    # Split the forest across tasks only if there are too few row blocks to use all cores.
    tree_partitions = max(1, spark.sparkContext.defaultParallelism // num_blocks)
    (sum_bound,) = nodes.agg(F.max(F.abs("value")) * (F.max("tree") + 1)).first()
    # Quantize each chunk's sum into coarse and fine units so the total is order-independent.
    coarse_unit = math.ldexp(1.0, math.frexp(sum_bound)[1] - _EXACT_BITS)
    fine_unit = math.ldexp(coarse_unit, len(chunk_starts).bit_length() - _EXACT_BITS)

    def score_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums_by_block = {}
        for batch in batches:
            for chunk, row_ids, inputs in zip(
                batch["nodes"], batch["rows"], batch["inputs"]
            ):
                row_ids = np.frombuffer(row_ids.as_buffer(), np.int64)
                matrix = np.frombuffer(inputs.as_buffer()).reshape(len(row_ids), -1)
                chunk_sums = _sum_leaf_values(_unpack_trees(chunk.as_buffer()), matrix)
                if row_ids[0] not in sums_by_block:
                    sums_by_block[row_ids[0]] = row_ids.copy(), np.zeros(
                        (2, len(row_ids))
                    )
                _, sums = sums_by_block[row_ids[0]]
                coarse = np.round(chunk_sums / coarse_unit) * coarse_unit
                sums += coarse, np.round((chunk_sums - coarse) / fine_unit) * fine_unit
        for row_ids, sums in sums_by_block.values():
            yield pa.record_batch([row_ids, *sums], ["row", "coarse", "fine"])

    with Scratch(spark) as scratch:
        # Write one packed row per file so that no writer or reader buffers several at once.
        tree_chunks = scratch.store(
            _pack_tree_chunks(nodes, chunk_starts), maxRecordsPerFile=1
        )
        row_blocks = scratch.store(
            _pack_row_blocks(df, num_blocks), maxRecordsPerFile=1
        )
        return store(
            partitionwise_cross_join(tree_chunks.coalesce(tree_partitions), row_blocks)
            .mapInArrow(score_tiles, "row long, coarse double, fine double")
            .groupBy("row")
            .agg((F.sum("coarse") + F.sum("fine")).alias("leaf_sum"))
        )


def _pack_tree_chunks(nodes: DataFrame, chunk_starts: Sequence[int]) -> DataFrame:
    """Serialize each chunk of trees into one row, with its ``nodes`` sorted by tree and node."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            columns = [
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            ]
            packed = np.rec.fromarrays(columns, _NODE_DTYPE)
            chunk_ids = (
                np.searchsorted(chunk_starts, packed["tree"], "right").astype(np.int32)
                - 1
            )
            unique_ids = np.unique(chunk_ids)
            fragments = [
                packed[chunk_ids == chunk_id].tobytes() for chunk_id in unique_ids
            ]
            yield pa.record_batch({"portion": unique_ids, "nodes": fragments})

    def merge_fragments(fragments: pa.Table) -> pa.Table:
        packed = np.frombuffer(
            b"".join(part.as_buffer() for part in fragments["nodes"]), _NODE_DTYPE
        )
        order = np.argsort(packed["tree"].astype(np.int64) << 32 | packed["node"])
        return pa.table({"nodes": [packed.take(order).tobytes()]})

    value_or_threshold = when(col("feature") == LEAF, col("value")).otherwise(
        col("threshold")
    )
    return (
        nodes.select("tree", "node", "feature", value_or_threshold.alias("number"))
        .mapInArrow(pack_batches, "portion int, nodes binary")
        .groupBy("portion")
        .applyInArrow(merge_fragments, "nodes binary")
    )


def _pack_row_blocks(df: DataFrame, num_blocks: int) -> DataFrame:
    """Serialize each block into one row of row IDs (``rows``) and a feature matrix (``inputs``)."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = [
            (
                batch["row"].to_numpy().tobytes(),
                as_matrix(batch["inputs"]).astype(float).tobytes(),
            )
            for batch in filter(len, batches)
        ]
        if buffers:
            yield pa.record_batch(
                [[b"".join(parts)] for parts in zip(*buffers)], ["rows", "inputs"]
            )

    return df.repartition(num_blocks, "row").mapInArrow(
        pack_partition, "rows binary, inputs binary"
    )


def _unpack_trees(chunk: pa.Buffer) -> Trees:
    nodes = np.frombuffer(chunk, _NODE_DTYPE)
    value_or_threshold = nodes["number"].copy()
    return Trees.in_order(
        nodes["tree"],
        nodes["node"],
        nodes["feature"],
        value_or_threshold,
        value_or_threshold,
    )


def _sum_leaf_values(trees: Trees, inputs: np.ndarray) -> np.ndarray:
    return sum(trees.value[trees.leaves(span, inputs)] for span in trees.spans())
