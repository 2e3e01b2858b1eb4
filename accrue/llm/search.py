"""Exact top-k vector search with coarse-to-fine pruning based on segment statistics.

When two vectors are split into the same segments, their squared distance is at least the sum, over
segments, of the segment length times the squared differences of their means and of their standard
deviations (Hwang, Han and Ahn, 2012). Finer segments give tighter bounds but cost more, so each
resolution only checks the pairs not pruned by the previous one, and only the remaining pairs are
scored. Given the norms, a lower bound on the distance is an upper bound on the inner product.

Queries and candidates are hash-partitioned into blocks. Each pair of blocks (a tile) is searched
separately and the results are merged. Nothing is broadcast, so both inputs can be of any size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from accrue.llm.arrays import sizes_to_offsets, offsets_to_parent_indices, concat_ranges
from accrue.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_PAIR_BATCH_SIZE = 1 << 20
_COMPONENT_BATCH_SIZE = 1 << 16
# Tolerance for floating-point rounding in the bounds, as a fraction of the squared norms.
_BOUND_TOLERANCE = 1e-10
# Squared norms below these limits guarantee that scores do not overflow their type.
_MAX_SQUARED_NORM = {"long": 2.0**61, "double": 1e307}


@dataclass(frozen=True)
class SearchConfig:
    """Settings for a top-``k`` search by highest ``inner_product`` or lowest ``squared_distance``.

    ``segments`` lists the pruning resolutions. These and the block sizes affect only performance.
    """

    k: int = 20
    metric: Literal["inner_product", "squared_distance"] = "inner_product"
    segments: Sequence[int] = (1, 4, 16)
    query_block: int = 4096
    candidate_block: int = 8192

    def __post_init__(self) -> None:
        if self.k < 1 or self.metric not in ("inner_product", "squared_distance"):
            raise ValueError(
                "k must be positive, and the metric inner_product or squared_distance"
            )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    config: SearchConfig = SearchConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    exclude_self: bool = True,
) -> DataFrame:
    """Return the top-k matches as ``query_id``, 1-based ``rank``, integer candidate id and ``score``.

    Ties are broken by the smaller id. With ``exclude_self``, a query never matches its own id.
    Scores are exact integers if both inputs have integer vectors. Rows are dropped if the id or
    vector is null, or if a component is null, non-finite or large enough to overflow a score.
    Shorter vectors are zero-padded. Rows with the same id are deduplicated by keeping the maximum
    vector. Other columns are ignored, and the result is empty if either input is empty.
    """
    input_dfs = (queries, candidates)
    element_types = [df.schema[vector_column].dataType.elementType for df in input_dfs]
    score_type = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )
    queries, candidates = (
        _select_valid_vectors(df, id_column, vector_column, score_type)
        for df in input_dfs
    )
    n_query_blocks = math.ceil(queries.count() / config.query_block) or 1
    n_candidate_blocks = math.ceil(candidates.count() / config.candidate_block) or 1

    def assign_tiles(
        df: DataFrame, hash_axis: str, n_blocks: int, replica_axis: str, n_replicas: int
    ) -> DataFrame:
        return (
            df.groupBy("id")
            .agg(F.max("vector").alias("vector"))
            .withColumn(hash_axis, pmod(xxhash64("id"), lit(n_blocks)))
            .withColumn(replica_axis, explode(sequence(lit(0), lit(n_replicas - 1))))
            .withColumn("is_query", lit(hash_axis == "row"))
        )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(tile.sort_by("id"), config, exclude_self)

    score_order = desc("score") if config.metric == "inner_product" else asc("score")
    rank = row_number().over(Window.partitionBy("query_id").orderBy(score_order, "id"))
    return (
        assign_tiles(queries, "row", n_query_blocks, "column", n_candidate_blocks)
        .unionByName(
            assign_tiles(
                candidates, "column", n_candidate_blocks, "row", n_query_blocks
            )
        )
        .groupBy("row", "column")
        .applyInArrow(search_tile, f"query_id long, id long, score {score_type}")
        .select("query_id", rank.alias("rank"), col("id").alias(id_column), "score")
        .filter(col("rank") <= config.k)
    )


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if that does not fit in an int64."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def segment_statistics(vectors: np.ndarray, n_segments: int) -> np.ndarray:
    """Return segment means and standard deviations, scaled to lower-bound vector distances."""
    segments = np.array_split(vectors, min(n_segments, vectors.shape[1]), axis=1)
    return np.column_stack(
        [
            f(segment, axis=1) * math.sqrt(segment.shape[1])
            for segment in segments
            for f in (np.mean, np.std)
        ]
    )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, element_type: str
) -> DataFrame:
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return df.select(
        col(id_column).cast("long").alias("id"),
        col(vector_column).cast(f"array<{element_type}>").alias("vector"),
    ).filter(col("id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM[element_type]))


def _search_tile(tile: pa.Table, config: SearchConfig, exclude_self: bool) -> pa.Table:
    """Find each query's top k in one tile, scanning candidates by id so ties keep the smaller id.

    Both metrics maximise a similarity: twice the inner product minus each vector's norm penalty,
    which is its squared norm for ``squared_distance`` and zero for ``inner_product``.
    """
    ids = tile["id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    vectors = _to_matrix(tile)
    query_rows = np.flatnonzero(is_query)
    candidate_rows = np.flatnonzero(~is_query)
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    norm_penalty = squared_norms * (config.metric == "squared_distance")
    relaxed_penalty = norm_penalty - _BOUND_TOLERANCE * squared_norms
    coarse_stats, *finer_stats = [
        segment_statistics(vectors, n_segments) for n_segments in config.segments
    ]

    sentinel = -np.inf if vectors.dtype.kind == "f" else -np.iinfo(np.int64).max
    top_similarities = np.full((len(query_rows), config.k), sentinel, vectors.dtype)
    top_rows = np.full(top_similarities.shape, -1)
    max_batch_size = max(1, _PAIR_BATCH_SIZE // max(1, len(query_rows)))
    n_scanned = 0
    while n_scanned < len(candidate_rows):
        batch_rows = candidate_rows[
            n_scanned : n_scanned + min(max(n_scanned, config.k), max_batch_size)
        ]
        n_scanned += len(batch_rows)
        thresholds = (top_similarities[:, -1] + relaxed_penalty[query_rows])[
            :, None
        ] + relaxed_penalty[batch_rows]
        pair_mask = (
            2 * coarse_stats[query_rows] @ coarse_stats[batch_rows].T > thresholds
        )
        if exclude_self:
            pair_mask &= ids[query_rows][:, None] != ids[batch_rows]
        for stats in finer_stats:
            pair_mask &= (
                2
                * _masked_inner_products(
                    stats[query_rows], stats[batch_rows], pair_mask
                )
                > thresholds
            )
        similarities = 2 * _masked_inner_products(
            vectors[query_rows], vectors[batch_rows], pair_mask
        )
        similarities -= norm_penalty[query_rows][:, None] + norm_penalty[batch_rows]
        _update_top_k(
            top_similarities,
            top_rows,
            np.where(pair_mask, similarities, sentinel),
            batch_rows,
        )

    query_idx, rank_idx = np.nonzero(top_rows >= 0)
    match_similarities = top_similarities[query_idx, rank_idx]
    halved = (
        match_similarities / 2 if vectors.dtype.kind == "f" else match_similarities // 2
    )
    score = (
        halved
        if config.metric == "inner_product"
        else np.maximum(-match_similarities, 0)
    )
    return pa.table(
        {
            "query_id": ids[query_rows[query_idx]],
            "id": ids[top_rows[top_rows >= 0]],
            "score": score,
        }
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    components = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), components.dtype)
    matrix[
        offsets_to_parent_indices(sizes_to_offsets(lengths)), concat_ranges(0, lengths)
    ] = components
    return matrix


def _masked_inner_products(
    left: np.ndarray, right: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Compute inner products for the pairs in ``mask``. For dense masks, a full matmul is cheaper."""
    if 8 * np.count_nonzero(mask) > mask.size:
        return left @ right.T
    products = np.zeros(mask.shape, left.dtype)
    rows, columns = np.nonzero(mask)
    batch_size = max(1, _COMPONENT_BATCH_SIZE // left.shape[1])
    for start in range(0, len(rows), batch_size):
        row_idx = rows[start : start + batch_size]
        column_idx = columns[start : start + batch_size]
        products[row_idx, column_idx] = np.einsum(
            "ij,ij->i", left[row_idx], right[column_idx]
        )
    return products


def _update_top_k(
    top_similarities: np.ndarray,
    top_rows: np.ndarray,
    similarities: np.ndarray,
    batch_rows: np.ndarray,
) -> None:
    """Merge candidates that beat a query's k-th best match into its sorted top-k list, in place."""
    query_idx, candidate_idx = np.nonzero(similarities > top_similarities[:, -1:])
    updated_queries, counts = np.unique(query_idx, return_counts=True)
    k = top_similarities.shape[1]
    merged_similarities = np.concatenate(
        [
            top_similarities[updated_queries].ravel(),
            similarities[query_idx, candidate_idx],
        ]
    )
    merged_rows = np.concatenate(
        [top_rows[updated_queries].ravel(), batch_rows[candidate_idx]]
    )
    order = np.lexsort(
        (
            -merged_similarities,
            np.concatenate([np.repeat(updated_queries, k), query_idx]),
        )
    )
    top_idx = order[sizes_to_offsets(counts + k)[:-1, None] + np.arange(k)]
    top_similarities[updated_queries], top_rows[updated_queries] = (
        merged_similarities[top_idx],
        merged_rows[top_idx],
    )
