"""Split data into training and test sets, and prepare a training set for reuse across fits."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    ceil,
    col,
    collect_list,
    count,
    floor,
    greatest,
    lit,
    log2,
    posexplode,
    shiftrightunsigned,
    signum,
    sort_array,
    sqrt,
    xxhash64,
)

from accrue.functions.literals import array_literal
from accrue.functions.statistics import total
from accrue.operators.encoding import (
    FEATURES,
    MAX_ENCODED_LEVEL,
    FeatureEncoding,
    to_numeric,
    is_text,
)
from accrue.operators.selection import REVENUE_COLUMN
from accrue.operators.tree_tasks import BIN_BITS, as_matrix, pack_rows
from accrue.runtime import keep, run_concurrently
from accrue.sources.schemas import PUBLISHER_DAY_KEY

DEFAULT_SEED = 42
TRAINING_FRACTION = 0.8
MAX_BINS = 2**BIN_BITS
CELLS_PER_DOUBLING = 64
DOUBLE_BITS = 53
# Maximum number of packed rows that a task aggregates at a time.
BLOCK_ROWS = 2**19


def uniform_draw(keys: Sequence[str], seed: int) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed and the row's keys.

    Unlike ``rand``, it is deterministic across task retries and repartitioning.
    """
    key_hash = xxhash64(lit(seed), *keys)
    return shiftrightunsigned(key_hash, 64 - DOUBLE_BITS) / float(2**DOUBLE_BITS)


def train_test_split(
    df: DataFrame,
    keys: Sequence[str] = tuple(PUBLISHER_DAY_KEY),
    fraction: float = TRAINING_FRACTION,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Return disjoint training and test sets, with added ``rand`` and ``split`` columns."""
    with_rand_df = df.withColumn("rand", uniform_draw(keys, seed))
    is_training = col("rand") <= fraction
    return (
        with_rand_df.filter(is_training).withColumn("split", lit("train")),
        with_rand_df.filter(~is_training).withColumn("split", lit("test")),
    )


@dataclass(frozen=True)
class TrainingSet:
    """Encoded rows (``row_key``, ``label``, ``inputs``, ``bins``) and metadata for model fitting.

    ``cuts`` holds each feature's ascending bin boundaries. Labels rounded to multiples of
    ``label_unit`` sum exactly, so their sums do not depend on row order.

    Each representation of ``encoded`` is materialized on first access and shared by all fits.
    Forests use only the packed representations, which omit ``inputs``.
    """

    encoded: DataFrame
    encoding: FeatureEncoding
    label: str
    cuts: tuple[list[float], ...]
    size: int
    mean_label: float | None
    label_unit: float
    _stored: dict = field(default_factory=dict, init=False, repr=False, compare=False)
    _storing: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    @classmethod
    def of(
        cls,
        df: DataFrame,
        label: str = REVENUE_COLUMN,
        features: Sequence[str] = FEATURES,
        keys: Sequence[str] = tuple(PUBLISHER_DAY_KEY),
        stand_ins: DataFrame | None = None,
    ) -> TrainingSet:
        """Build a training set from the rows with a non-null label.

        ``df`` is scanned several times, so it should be materialized. Features may be numeric, date
        or string columns. ``keys`` identify each row for deterministic sampling.
        """
        if not features or label in features:
            raise ValueError(
                "there must be features, and the label must not be among them"
            )
        df, target = df.filter(col(label).isNotNull()), col(label).cast("double")
        numeric_cols = [
            to_numeric(df, name).alias(name)
            for name in features
            if not is_text(df, name)
        ]
        encoding, numeric_cuts, (size, mean_label, abs_label_sum) = run_concurrently(
            df.sparkSession,
            lambda: replace(
                FeatureEncoding.fit(df, label, features, keys), stand_ins=stand_ins
            ),
            lambda: (
                _compute_bin_boundaries(df.select(*numeric_cols))
                if numeric_cols
                else {}
            ),
            lambda: df.agg(count("*"), avg(target), total(F.abs(target))).first(),
        )
        categorical_cuts = list(
            map(float, range(-MAX_ENCODED_LEVEL, MAX_ENCODED_LEVEL))
        )
        cuts = tuple(
            categorical_cuts if is_text(df, name) else numeric_cuts.get(name, [])
            for name in features
        )
        encoded_df = encoding.with_lookups(df, keys).select(
            xxhash64(*keys).alias("row_key"),
            target.alias("label"),
            encoding.numbers().alias("inputs"),
        )
        _, exponent = math.frexp(abs_label_sum * len(features))
        return cls(
            encoded=encoded_df.withColumn("bins", _assign_bins(col("inputs"), cuts)),
            encoding=encoding,
            label=label,
            cuts=cuts,
            size=size,
            mean_label=mean_label,
            label_unit=math.ldexp(1.0, exponent + 1 - DOUBLE_BITS),
        )

    @property
    def features(self) -> tuple[str, ...]:
        return self.encoding.features

    @property
    def spark(self) -> SparkSession:
        return self.encoded.sparkSession

    @property
    def rows(self) -> DataFrame:
        """The encoded rows with all their columns."""
        return self._stored_once("rows", lambda: self.encoded)

    @property
    def binned(self) -> DataFrame:
        """The input for tree training: ``row_key``, ``label`` and a one-byte bin per feature."""
        return self.encoded.select("row_key", "label", "bins.*")

    @property
    def block_count(self) -> int:
        return max(1, math.ceil(self.size / BLOCK_ROWS))

    @property
    def blocks(self) -> DataFrame:
        """The ``packed`` rows, repartitioned into equally sized blocks."""
        num_blocks = self.block_count
        return self._stored_once("blocks", lambda: self.packed(num_blocks)).coalesce(
            num_blocks
        )

    @property
    def parcels(self) -> DataFrame:
        """The rows ``packed`` within their existing partitions, which avoids a shuffle."""
        return self._stored_once("parcels", self.packed)

    def packed(self, num_partitions: int | None = None) -> DataFrame:
        """Pack batches of ``binned`` rows into binary ``keys``, ``bins`` and ``labels`` columns."""
        binned_df = (
            self.binned.repartition(num_partitions) if num_partitions else self.binned
        )
        label_unit = self.label_unit
        block_rows = BLOCK_ROWS
        schema = "keys binary, bins binary, labels binary"
        return binned_df.mapInArrow(
            lambda batches: pack_rows(batches, label_unit, block_rows), schema
        )

    def _stored_once(
        self, cache_key: str, build_df: Callable[[], DataFrame]
    ) -> DataFrame:
        with self._storing:
            if cache_key not in self._stored:
                self._stored[cache_key] = keep(build_df())
            return self._stored[cache_key]


def _assign_bins(inputs: Column, cuts: Sequence[list[float]]) -> Column:
    """Return a struct with the bin index of each input, to be read as unsigned bytes."""
    field_names = [f"bin_{i}" for i in range(len(cuts))]

    @arrow_udf(", ".join(f"{name} byte" for name in field_names))
    def bucketize(batch: pa.Array) -> pa.Array:
        bin_indices = map(np.searchsorted, cuts, as_matrix(batch).T)
        return pa.StructArray.from_arrays(
            [column.astype(np.int8) for column in bin_indices], field_names
        )

    return bucketize(inputs)


def _compute_bin_boundaries(numeric_df: DataFrame) -> dict[str, list[float]]:
    """Compute fewer than ``MAX_BINS`` bin boundaries for each column with non-null values.

    Values are first counted in log-scale buckets about 1% wide, whose number is bounded by the
    range of a double. Unlike a quantile sketch, these counts do not depend on partitioning. Each
    bucket is weighted by the square root of its count, which reserves bins for the long tail where
    most of the revenue is.
    """
    # Subtract a positive minimum so values far from 0, such as dates, still get separate buckets.
    origins = numeric_df.agg(
        *[greatest(F.min(name), lit(0)) for name in numeric_df.columns]
    ).first()
    offset = col("value") - array_literal(list(origins), "double")[col("column")]
    bucket_window = Window.partitionBy("column").orderBy("top")
    preceding_weight = F.sum("weight").over(bucket_window) - col("weight")
    total_weight = F.sum("weight").over(Window.partitionBy("column"))
    upper_bounds_df = (
        numeric_df.select(
            posexplode(array(*numeric_df.columns)).alias("column", "value")
        )
        .dropna()
        .groupBy(
            "column", signum(offset), floor(log2(F.abs(offset)) * CELLS_PER_DOUBLING)
        )
        .agg(F.max("value").alias("top"), ceil(sqrt(count("*"))).alias("weight"))
        .withColumn("bin", floor(preceding_weight * MAX_BINS / total_weight))
        .groupBy("column", "bin")
        .agg(F.max("top").alias("top"))
        .groupBy("column")
        .agg(sort_array(collect_list("top")))
    )
    return {
        numeric_df.columns[i]: bounds[:-1] for i, bounds in upper_bounds_df.collect()
    }
