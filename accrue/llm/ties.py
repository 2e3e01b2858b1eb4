"""Rank rows with a distributed sort and keep those with duplicate keys."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col

from accrue.llm.arrays import numbers, run_offsets
from accrue.llm.scratch import Scratch
from accrue.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_PARTITION_ROWS = 1 << 36


def rank_ties(
    df: DataFrame, keys: Sequence[str], kept: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Return the ``kept`` columns and a ``rank`` for rows that share ``keys`` with another row.

    Ranks increase with the keys, which must be numeric and non-null. Range partitioning also uses
    the other columns to split a hot key across partitions, and partitions are streamed, so key skew
    does not produce oversized tasks.
    """
    sorted_df = df.repartitionByRange(
        *keys, *df.drop(*keys).columns
    ).sortWithinPartitions(*keys)
    schema = (
        f"{df.select(*kept).schema.toDDL()}, rank long, tied boolean, border_key string"
    )
    ranked_df = scratch.store(
        sorted_df.mapInArrow(partial(_rank_partition, keys, kept), schema)
    )

    # Checking each partition's first and last row is enough to find keys that span partitions.
    # This limits both the collect and the broadcast to two rows per shuffle partition.
    ranks_by_key = defaultdict(set)
    for key, rank in (
        ranked_df.filter("border_key is not null")
        .select("border_key", "rank")
        .collect()
    ):
        ranks_by_key[key].add(rank)
    rank_mapping = {
        rank: min(ranks)
        for ranks in ranks_by_key.values()
        if len(ranks) > 1
        for rank in ranks
    }
    if not rank_mapping:
        return ranked_df.filter("tied").select(*kept, "rank")
    rank_mapping_df = df.sparkSession.createDataFrame(
        pa.table(
            {"rank": list(rank_mapping), "first_rank": list(rank_mapping.values())}
        )
    )
    return (
        ranked_df.join(broadcast(rank_mapping_df), "rank", "left")
        .filter(col("tied") | col("first_rank").isNotNull())
        .select(*kept, coalesce("first_rank", "rank").alias("rank"))
    )


def _rank_partition(
    keys: Sequence[str], kept: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rank = TaskContext.get().partitionId() * _MAX_PARTITION_ROWS
    run_continues, is_first_batch = False, True
    for batch, next_batch in pairwise(chain(filter(len, batches), [None])):
        run_lengths = np.diff(run_offsets(*numbers(batch, *keys)))
        ranks = np.repeat(
            rank + (not run_continues) + np.arange(len(run_lengths)), run_lengths
        )
        is_tied = np.repeat(run_lengths > 1, run_lengths)
        is_tied[0] |= run_continues
        run_continues = next_batch is not None and all(
            batch[k][-1] == next_batch[k][0] for k in keys
        )
        is_tied[-1] |= run_continues
        is_boundary = np.zeros(len(batch), bool)
        is_boundary[0] = is_first_batch
        is_boundary[-1] |= next_batch is None
        first_last_keys = pa.array(
            [str([batch[key][i].as_py() for key in keys]) for i in (0, -1)]
        )
        border_key = first_last_keys.take(
            pa.array(np.sign(np.arange(len(batch))), mask=~is_boundary)
        )
        rank_columns = {"rank": ranks, "tied": is_tied, "border_key": border_key}
        yield pa.record_batch(
            {name: batch[name] for name in kept} | rank_columns
        ).filter(is_tied | is_boundary)
        rank, is_first_batch = ranks[-1], False
