"""Random forest regression. A model consists of a node table and a feature encoding."""

from __future__ import annotations

import uuid
from dataclasses import asdict, dataclass, field
from functools import cached_property

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    length,
    lit,
    monotonically_increasing_id,
    row_number,
    try_divide,
    when,
)

from accrue.functions.statistics import total
from accrue.operators.encoding import FeatureEncoding
from accrue.operators.reshaping import aggregate_by_case, union_all
from accrue.operators.selection import REVENUE_COLUMN
from accrue.operators.training import DEFAULT_SEED, TrainingSet
from accrue.operators.tree_growth import BROADCAST_NODES, broadcast_trees, grow_trees
from accrue.operators.tree_scoring import leaf_sum, compute_tiled_leaf_sums
from accrue.operators.tree_tasks import LEAF, TreeParams
from accrue.runtime import TASK_ROWS, Scratch, Materializer, keep
from accrue.sources.warehouse import Warehouse

PREDICTION_COLUMN = f"predicted_{REVENUE_COLUMN}"
# Maximum depth at which a tree is guaranteed to fit in a single broadcast.
MAX_DEPTH = BROADCAST_NODES.bit_length() - 2
# Several forests may be in use at once, so each gets a fraction of the broadcast size limit.
_MAX_SHIPPED_NODES = BROADCAST_NODES // 4


@dataclass(frozen=True, kw_only=True)
class ForestSettings:
    """Random forest hyperparameters.

    A leaf predicts its label sum, soft-thresholded by ``l1_reg``, divided by its row count plus
    ``l2_reg``. A split must reduce the loss (half the squared error, plus penalties) by more than
    ``min_split_loss``. ``subsample`` is the fraction of rows sampled per tree, and
    ``feature_share`` is the fraction of features sampled per node.
    """

    l1_reg: float = 0.0
    l2_reg: float = 0.0
    max_tree_depth: int = 10
    num_parallel_tree: int = 50
    subsample: float = 0.9
    min_split_loss: float = 0.0
    feature_share: float = 0.8
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not 1 <= self.max_tree_depth <= MAX_DEPTH:
            raise ValueError(f"max_tree_depth must be from 1 to {MAX_DEPTH}")
        if self.num_parallel_tree < 1:
            raise ValueError("num_parallel_tree must be positive")
        if not (0 < self.subsample <= 1 and 0 < self.feature_share <= 1):
            raise ValueError(
                "subsample and feature_share must be above 0 and at most 1"
            )
        if min(self.l1_reg, self.l2_reg, self.min_split_loss) < 0:
            raise ValueError("penalties must not be negative")


# The two configurations shortlisted for final evaluation. The report uses the first.
CANDIDATE_SETTINGS = {
    "model_1": ForestSettings(max_tree_depth=10, l1_reg=1.0),
    "model_2": ForestSettings(max_tree_depth=15, l1_reg=0.0),
}
PRODUCTION_MODEL_NAME = "model_1"
PRODUCTION_SETTINGS = CANDIDATE_SETTINGS[PRODUCTION_MODEL_NAME]


@dataclass(eq=False)
class Forest:
    """A fitted random forest. Predicts 0 if the training set was empty."""

    nodes: DataFrame
    encoding: FeatureEncoding
    label: str
    settings: ForestSettings
    broadcast_nodes: int = _MAX_SHIPPED_NODES
    _turns: tuple[DataFrame, ...] = field(default=(), init=False, repr=False)
    _shipped: Broadcast | None = field(default=None, init=False, repr=False)

    @classmethod
    def fit(
        cls,
        training: TrainingSet,
        settings: ForestSettings = PRODUCTION_SETTINGS,
        task_rows: int = TASK_ROWS,
        store: Materializer = keep,
    ) -> Forest:
        """Train eagerly and materialize the trees with ``store`` (default: shared scratch space)."""
        tree_params = _growth_rules(training, settings)
        tree_count = settings.num_parallel_tree
        with Scratch(training.spark) as scratch:
            nodes_df = store(
                *grow_trees(training, tree_count, tree_params, task_rows, scratch.store)
            )
        return cls(nodes_df, training.encoding, training.label, settings)

    @classmethod
    def plan(
        cls,
        training: TrainingSet,
        settings: ForestSettings = PRODUCTION_SETTINGS,
        task_rows: int = TASK_ROWS,
    ) -> Forest:
        """Return a forest whose trees are completed lazily, so ``save`` writes them only once."""
        tree_params = _growth_rules(training, settings)
        batches = tuple(
            grow_trees(training, settings.num_parallel_tree, tree_params, task_rows)
        )
        forest = cls(union_all(batches), training.encoding, training.label, settings)
        forest._turns = batches
        return forest

    @classmethod
    def fit_and_predict(
        cls,
        training: TrainingSet,
        settings: ForestSettings,
        df: DataFrame,
        inputs: Column,
        scratch: Scratch,
    ) -> DataFrame:
        """Store the result of ``fit`` and ``predict_from`` in ``scratch``, discarding the forest.

        Each batch of trees is deleted as soon as it has scored the rows, along with the previous
        batch's partial sums.
        """
        spark = df.sparkSession
        tree_params = _growth_rules(training, settings)
        tree_count = 0
        df = df.withColumn(PREDICTION_COLUMN, lit(0.0))
        running_sum = col(PREDICTION_COLUMN)
        with Scratch(spark) as batch_scratch, Scratch(spark) as prev_scratch, Scratch(
            spark
        ) as next_scratch:
            for nodes_df in grow_trees(
                training,
                settings.num_parallel_tree,
                tree_params,
                store=batch_scratch.store,
            ):
                batch_forest = cls(
                    batch_scratch.store(nodes_df),
                    training.encoding,
                    training.label,
                    settings,
                )
                scored_df = batch_forest._with_leaf_sum(
                    df, inputs, "_leaf_sum", batch_scratch.store
                )
                accumulated_df = scored_df.withColumn(
                    PREDICTION_COLUMN, running_sum + col("_leaf_sum")
                )
                df = next_scratch.store(accumulated_df.drop("_leaf_sum"))
                tree_count += batch_forest._tree_count
                batch_forest.release()
                batch_scratch.clear()
                prev_scratch.clear()
                prev_scratch, next_scratch = next_scratch, prev_scratch
            return scratch.store(
                df.withColumn(PREDICTION_COLUMN, running_sum / max(tree_count, 1))
            )

    @property
    def features(self) -> tuple[str, ...]:
        return self.encoding.features

    def predict(
        self, df: DataFrame, output_col: str | None = None, only: Column | None = None
    ) -> DataFrame:
        """Add ``predicted_<label>`` to every row. Features are resolved by name and may be null.

        Rows that do not match the ``only`` condition skip scoring and get a null prediction.
        """
        output_col = output_col or f"predicted_{self.label}"
        inputs = (
            self.encoding.numbers()
            if only is None
            else when(only, self.encoding.numbers())
        )
        scored_df = self.predict_from(
            self.encoding.with_lookups(df), inputs, output_col
        )
        return scored_df.select(*df.drop(output_col).columns, output_col)

    def predict_from(
        self, df: DataFrame, inputs: Column, output_col: str = PREDICTION_COLUMN
    ) -> DataFrame:
        """Add the prediction for ``inputs``, an array of the encoded features.

        A forest larger than ``broadcast_nodes`` is never collected to the driver. Instead, the rows
        are materialized once and only their inputs are joined to the trees, one chunk per task.
        """
        scored_df = self._with_leaf_sum(df, inputs, output_col, keep)
        return scored_df.withColumn(
            output_col, col(output_col) / max(self._tree_count, 1)
        )

    def release(self) -> None:
        """Destroy the forest's broadcast. Call only after its predictions have been computed."""
        if self._shipped is not None:
            self._shipped.destroy()
            self._shipped = None

    def feature_importance(self) -> DataFrame:
        """Return each feature's split count, gain share and rank (``position``) by split count."""

        def build_importance_aggs(feature_idx: int) -> list[Column]:
            is_used = col("feature") == feature_idx
            gain_share = try_divide(total(when(is_used, col("gain"))), F.sum("gain"))
            return [
                count_if(is_used).alias("importance_weight"),
                coalesce(gain_share, lit(1 / len(self.features))).alias("gain_share"),
            ]

        feature_aggs = {
            feature: build_importance_aggs(idx)
            for idx, feature in enumerate(self.features)
        }
        rank = row_number().over(Window.orderBy(desc("importance_weight"), "feature"))
        return aggregate_by_case(self.nodes, "feature", feature_aggs).withColumn(
            "position", rank
        )

    def shape(self) -> dict[str, float]:
        """Return the mean number of leaves per tree and the mean leaf depth."""
        depth = length(F.bin("node")) - 1
        leaf_stats_df = self.nodes.filter(col("feature") == LEAF).agg(
            (count("*") / self.settings.num_parallel_tree).alias("leaves_per_tree"),
            coalesce(avg(depth), lit(0.0)).alias("mean_leaf_depth"),
        )
        return leaf_stats_df.first().asDict()

    def save(
        self, warehouse: Warehouse, name: str, properties: dict | None = None
    ) -> None:
        """Save the forest and any ``properties`` under ``name``, replacing any existing forest.

        The encoding is written first, under a unique name, so that a reader never sees the trees of
        one forest with the encoding of another.
        """
        encoding_name = f"{name}/encodings/{uuid.uuid4().hex}"
        self.encoding.save(warehouse, encoding_name)
        metadata = {
            "encoding": encoding_name,
            "label": self.label,
            "settings": asdict(self.settings),
        }
        warehouse.replace_in_turns(
            name, self._turns or [self.nodes], metadata | (properties or {})
        )

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> Forest:
        """Load a saved forest, which can predict without its training data."""
        nodes_df, metadata = warehouse.read_with_properties(name)
        encoding = FeatureEncoding.load(warehouse, metadata["encoding"])
        return cls(
            nodes_df,
            encoding,
            metadata["label"],
            ForestSettings(**metadata["settings"]),
        )

    def _with_leaf_sum(
        self, df: DataFrame, inputs: Column, output_col: str, store: Materializer
    ) -> DataFrame:
        _, chunk_starts = self._portions
        if len(chunk_starts) <= 1:
            self._shipped = self._shipped or broadcast_trees(self.nodes)
            return df.withColumn(output_col, leaf_sum(self._shipped, inputs))
        temp_cols = {"_row": monotonically_increasing_id(), "_inputs": inputs}
        indexed_df = store(df.withColumns(temp_cols))
        inputs_df = indexed_df.select(*temp_cols).dropna().toDF("row", "inputs")
        sums_df = compute_tiled_leaf_sums(
            self.nodes, chunk_starts, inputs_df, store
        ).toDF("_row", output_col)
        return (
            indexed_df.drop(output_col).join(sums_df, "_row", "left").drop(*temp_cols)
        )

    @property
    def _tree_count(self) -> int:
        return self._portions[0]

    @cached_property
    def _portions(self) -> tuple[int, list[int]]:
        """The tree count and the first tree ID of each chunk of up to ``broadcast_nodes`` nodes."""
        tree_sizes = sorted(self.nodes.groupBy("tree").count().collect())
        chunk_starts, remaining_capacity = [], 0
        for tree_id, node_count in tree_sizes:
            if node_count > remaining_capacity:
                chunk_starts.append(tree_id)
                remaining_capacity = self.broadcast_nodes
            remaining_capacity -= node_count
        return len(tree_sizes), chunk_starts


def _growth_rules(training: TrainingSet, settings: ForestSettings) -> TreeParams:
    return TreeParams(
        seed=settings.seed,
        max_depth=settings.max_tree_depth,
        subsample=settings.subsample,
        features_per_node=max(1, int(settings.feature_share * len(training.features))),
        l1=settings.l1_reg,
        l2=settings.l2_reg,
        min_gain=settings.min_split_loss,
    )
