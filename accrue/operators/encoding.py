"""Encode dates, categorical values and nullable metrics as numeric features for regression."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    greatest,
    least,
    lit,
    log,
    nullif,
    pmod,
    rint,
    signum,
    unix_date,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from accrue.functions.statistics import total
from accrue.operators.selection import AUDIENCE_COLUMNS, REVENUE_COLUMN
from accrue.runtime import materialize, run_concurrently
from accrue.sources.schemas import PUBLISHER, PUBLISHER_DAY_KEY
from accrue.sources.warehouse import Warehouse

NUMERIC_FEATURES = (*AUDIENCE_COLUMNS, "tvv")
FEATURES = ("date", PUBLISHER, *NUMERIC_FEATURES)

# Effects are quantized to levels of at most this magnitude, spaced about 1% apart near level 0.
MAX_ENCODED_LEVEL = 127
_NUM_FOLDS = 5
# Smoothing: each effect is shrunk as if its category had this many extra rows with zero effect.
_PRIOR_ROWS = 5
# Logarithms are rounded to multiples of this step so that sums do not depend on row order.
_QUANTIZATION_STEP = 2.0**-8


@dataclass(frozen=True)
class FeatureEncoding:
    """A fitted numeric encoding for features whose ``kinds`` are number, date or text.

    Text features are target-encoded as a *level*: the quantized mean residual of the label after
    regressing on the numeric features. Categories with similar effects share a bin regardless of
    cardinality, and unseen categories get the neutral level 0. Plain mean encoding would let a
    forest infer a publisher's size from its name instead of its views, and so mispredict every new
    publisher.

    Null numeric values are imputed with the training mean, unless ``stand_ins`` has a column for
    the feature. That lookup table is keyed by its first column, and unmatched keys are imputed
    with 0. Both ``levels`` and ``stand_ins`` grow with the data, so they are applied with joins.
    """

    kinds: dict[str, str]
    means: dict[str, float]
    levels: DataFrame | None = None
    stand_ins: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        label: str = REVENUE_COLUMN,
        features: Sequence[str] = FEATURES,
        keys: Sequence[str] = tuple(PUBLISHER_DAY_KEY),
    ) -> FeatureEncoding:
        """Fit the encoding on training rows uniquely identified by ``keys``."""
        kinds = {name: _feature_kind(df.schema[name]) for name in features}
        non_text_exprs = {
            name: to_numeric(df, name) for name in features if kinds[name] != "text"
        }
        numeric_cols = [label, *(name for name in features if kinds[name] == "number")]
        means, scales = df.agg(
            array(*[coalesce(avg(expr), lit(0.0)) for expr in non_text_exprs.values()]),
            array(
                *[
                    F.min(nullif(F.abs(to_numeric(df, name)), lit(0)))
                    for name in numeric_cols
                ]
            ),
        ).first()
        encoding = cls(kinds, dict(zip(non_text_exprs, means)))
        if not encoding._texts:
            return encoding
        values = [col(label), *map(encoding.number, numeric_cols[1:])]
        logs = [
            _signed_log(value, scale or 1) / _QUANTIZATION_STEP
            for value, scale in zip(values, scales)
        ]
        residual = rint(logs[0] - _linear_fit(df, logs[0], logs[1:]))
        return replace(
            encoding,
            levels=materialize(
                _fit_target_encoding(df, encoding._texts, residual, keys)
            ),
        )

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(self.kinds)

    @property
    def lookup_columns(self) -> list[str]:
        """Names of the columns added by ``with_lookups``."""
        return [_looked_up(name) for name in (*self._texts, *self._with_stand_in)]

    def with_lookups(
        self, df: DataFrame, keys: Sequence[str] | None = None
    ) -> DataFrame:
        """Join the lookup columns required by ``number``.

        Pass ``keys`` for training rows to get out-of-fold levels, which prevents a row's own label
        from leaking into its features.
        """
        for name in self._texts:
            levels_df = self.levels.filter(col("feature") == name)
            level = col("level" if keys is None else "fold_levels").alias(
                _looked_up(name)
            )
            df = df.join(
                levels_df.select(col("value").alias(name), level), name, "left"
            )
            if keys is not None:
                df = df.withColumn(
                    _looked_up(name), col(_looked_up(name))[_fold_id(keys)]
                )
        if self._with_stand_in:
            join_key = self.stand_ins.columns[0]
            fill_values = [
                col(name).alias(_looked_up(name)) for name in self._with_stand_in
            ]
            df = df.join(
                self.stand_ins.select(join_key, *fill_values), join_key, "left"
            )
        return df

    def number(self, feature: str) -> Column:
        """Return the encoded feature as a non-null double. Apply ``with_lookups`` first."""
        lookup_value = coalesce(_looked_up(feature), lit(0.0))
        if self.kinds[feature] == "text":
            return lookup_value
        fallback = (
            lookup_value if feature in self._with_stand_in else lit(self.means[feature])
        )
        return coalesce(_cast_to_double(feature, self.kinds[feature]), fallback)

    def numbers(self) -> Column:
        """Return all encoded features as an array column."""
        return array(*map(self.number, self.kinds))

    def save(self, warehouse: Warehouse, name: str) -> None:
        """Save the encoding under ``name``, replacing any existing one."""
        tables = [
            table
            for table in ("levels", "stand_ins")
            if getattr(self, table) is not None
        ]
        run_concurrently(
            warehouse.spark,
            *[
                lambda t=t: warehouse.replace(f"{name}/{t}", getattr(self, t))
                for t in tables
            ],
        )
        warehouse.note(
            name, {"kinds": self.kinds, "means": self.means, "tables": tables}
        )

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> FeatureEncoding:
        _, metadata = warehouse.read_with_properties(name)
        tables = {
            table: warehouse.read(f"{name}/{table}") for table in metadata["tables"]
        }
        return cls(metadata["kinds"], metadata["means"], **tables)

    @property
    def _texts(self) -> list[str]:
        return [name for name, kind in self.kinds.items() if kind == "text"]

    @property
    def _with_stand_in(self) -> list[str]:
        imputation_cols = [] if self.stand_ins is None else self.stand_ins.columns[1:]
        return [name for name in imputation_cols if name in self.kinds]


def to_numeric(df: DataFrame, name: str) -> Column:
    """Cast a non-text column to double, converting dates to days since the Unix epoch."""
    return _cast_to_double(name, _feature_kind(df.schema[name]))


def is_text(df: DataFrame, name: str) -> bool:
    return _feature_kind(df.schema[name]) == "text"


def _cast_to_double(name: str, kind: str) -> Column:
    value = unix_date(col(name).cast("date")) if kind == "date" else col(name)
    return value.cast("double")


def _feature_kind(field: StructField) -> str:
    if isinstance(field.dataType, (NumericType, BooleanType)):
        return "number"
    if isinstance(field.dataType, (DateType, TimestampNTZType, TimestampType)):
        return "date"
    if isinstance(field.dataType, StringType):
        return "text"
    raise TypeError(
        f"{field.name} is {field.dataType.simpleString()}, which cannot be a feature"
    )


def _looked_up(feature: str) -> str:
    return f"_{feature}_looked_up"


def _fold_id(keys: Sequence[str]) -> Column:
    return pmod(F.hash(*keys), lit(_NUM_FOLDS))


def _signed_log(value: Column, min_magnitude: float) -> Column:
    """Apply a log transform that supports 0 and negatives and maps ``min_magnitude`` to 1."""
    return signum(value) * greatest(
        log(F.abs(value)) - math.log(min_magnitude) + 1, lit(0.0)
    )


def _linear_fit(df: DataFrame, target: Column, predictors: list[Column]) -> Column:
    """Return the least-squares estimate of ``target``, computing the Gram matrix in one pass."""
    terms = [lit(1 / _QUANTIZATION_STEP), *predictors, target]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    rounded_df = df.select(
        *[rint(term).alias(f"t{idx}") for idx, term in enumerate(terms)]
    )
    sums = rounded_df.selectExpr(
        *[f"coalesce(sum(t{i} * t{j}), 0)" for i, j in pairs]
    ).first()
    gram_matrix = np.zeros((len(terms), len(terms)))
    for (i, j), value in zip(pairs, sums):
        gram_matrix[i, j] = gram_matrix[j, i] = value
    weights = (
        np.linalg.lstsq(gram_matrix[:-1, :-1], gram_matrix[:-1, -1])[0]
        .round(9)
        .tolist()
    )
    return sum((term * weight for term, weight in zip(terms, weights)), lit(0.0))


def _fit_target_encoding(
    df: DataFrame, text_cols: list[str], residual: Column, keys: Sequence[str]
) -> DataFrame:
    def compute_level(condition: Column) -> Column:
        effect = total(when(condition, col("residual"))) / (
            count_if(condition) + _PRIOR_ROWS
        )
        quantized = rint(20 * asinh(5 * effect * _QUANTIZATION_STEP))
        return least(
            greatest(quantized, lit(-MAX_ENCODED_LEVEL)), lit(MAX_ENCODED_LEVEL)
        ).cast("byte")

    feature_map = create_map(
        *[expr for name in text_cols for expr in (lit(name), col(name))]
    )
    return (
        df.select(
            residual.alias("residual"),
            _fold_id(keys).alias("fold"),
            explode(feature_map).alias("feature", "value"),
        )
        .groupBy("feature", "value")
        .agg(
            compute_level(lit(True)).alias("level"),
            array(
                *[compute_level(col("fold") != fold) for fold in range(_NUM_FOLDS)]
            ).alias("fold_levels"),
        )
    )
