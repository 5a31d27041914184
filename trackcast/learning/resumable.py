"""Resumable gradient boosting. Fits one tree at a time, since MLlib's boosting cannot resume."""

import hashlib
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    lit,
    posexplode_outer,
    xxhash64,
)

from trackcast.learning.interface import Model
from trackcast.learning.large_boosting import (
    Residuals,
    Tree,
    is_large_fit,
    staged_predictions,
)
from trackcast.learning.mllib import (
    COLUMN_PARAMS,
    FEATURES,
    OUTPUT,
    TARGET,
    TrainingSet,
    training_set,
    with_predictions,
)
from trackcast.operators.splits import SEED
from trackcast.operators.vectors import feature_array
from trackcast.sources.models import load_versions, save_model
from trackcast.workspace import delete_intermediates, materialize

# Materialize the residuals at this interval to truncate their lineage.
_ROUNDS_PER_CHECKPOINT = 5


@dataclass(frozen=True)
class ResumableBoostingModel(Model):
    """An ensemble that predicts the mean training label plus ``rate`` times the sum of its trees."""

    features: list[str]
    base: float | None
    rate: float
    trees: list[Tree | DecisionTreeRegressionModel]

    def predict(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        scored_df = self._with_sums(df, [len(self.trees)])
        return scored_df.withColumn(out, col(OUTPUT)[0] * self.rate + self.base).drop(
            OUTPUT
        )

    def error_curve(self, df: DataFrame, label: str, every: int = 1) -> DataFrame:
        """Return ``mse`` and ``n_rows`` on ``df`` for the first ``n_trees``: 0, ``every``, ..."""
        error = col("_sum") * self.rate + self.base - col(label)
        # With a non-outer explode, Spark would score each row again to check for an empty array.
        return (
            self._with_sums(df, range(0, len(self.trees) + 1, every))
            .select(label, posexplode_outer(OUTPUT).alias("_step", "_sum"))
            .groupBy((col("_step") * every).alias("n_trees"))
            .agg(F.count("*").alias("n_rows"), avg(error * error).alias("mse"))
        )

    def _with_sums(self, df: DataFrame, stages: Sequence[int]) -> DataFrame:
        """Add the array ``OUTPUT`` with the sum of the first n trees, for each n in ``stages``."""
        if self.trees and isinstance(self.trees[0], Tree):
            return df.withColumn(
                OUTPUT, staged_predictions(self.trees, stages, self.features)
            )
        sums = [
            aggregate(F.slice(OUTPUT, 1, n), lit(0.0), lambda acc, x: acc + x)
            for n in stages
        ]
        scored_df = with_predictions(df, self.features, self.trees, OUTPUT)
        return scored_df.withColumn(OUTPUT, array(*sums))


@dataclass(frozen=True)
class ResumableBoosting:
    """Gradient boosting from the mean label, with learning rate ``rate`` and no subsampling."""

    trees: int
    depth: int
    rate: float
    seed: int = SEED

    def fit(
        self,
        train: DataFrame,
        features: Sequence[str],
        label: str,
        id_col: str = "row_id",
        save_to: str | None = None,
        save_every: int = 20,
    ) -> ResumableBoostingModel:
        """Fit the model, resuming from and writing checkpoints to ``save_to`` if it is given.

        New trees are saved every ``save_every`` rounds. Only a fit with the same data and settings
        is resumed. Neither interruptions nor the checkpoint interval affect the model.
        """
        spark, checkpoints = train.sparkSession, []
        if save_to:
            save_to = f"{save_to}/{self._fingerprint(train, features, label, id_col)}"
            checkpoints = load_versions(spark, ResumableBoostingModel, save_to)
        trees = [tree for checkpoint in checkpoints for tree in checkpoint.trees]
        n_saved = len(trees)

        with training_set(train, features, label, id_col) as data:
            base = checkpoints[0].base if checkpoints else data.label.mean
            # A resumed fit keeps the tree implementation that it started with.
            use_blocks = (
                isinstance(trees[0], Tree) if trees else is_large_fit(data, self.trees)
            )
            grow_trees = self._grow_from_blocks if use_blocks else self._grow_by_mllib
            with closing(grow_trees(data, base, list(trees))) as new_trees:
                while data.n_rows and len(trees) < self.trees:
                    trees.append(next(new_trees))
                    if save_to and len(trees) in (n_saved + save_every, self.trees):
                        checkpoint = ResumableBoostingModel(
                            list(features), base, self.rate, trees[n_saved:]
                        )
                        save_model(spark, checkpoint, save_to)
                        n_saved = len(trees)
        return ResumableBoostingModel(list(features), base, self.rate, trees)

    def _grow_from_blocks(
        self, data: TrainingSet, base: float, fitted_trees: list[Tree]
    ) -> Iterator[Tree]:
        residual_df = data.rows.withColumn(TARGET, col(TARGET) - base)
        with closing(Residuals(data, residual_df, data.bins, self.seed)) as residuals:
            residuals.subtract(fitted_trees, self.rate)
            while True:
                yield (tree := residuals.fit_tree(self.depth).tree)
                residuals.subtract([tree], self.rate)

    def _grow_by_mllib(
        self,
        data: TrainingSet,
        base: float,
        fitted_trees: list[DecisionTreeRegressionModel],
    ) -> Iterator[DecisionTreeRegressionModel]:
        checkpoint_df = data.vectors().select(
            FEATURES, (col(TARGET) - base).alias(TARGET)
        )
        residual_df = reduce(self._less_tree, fitted_trees, checkpoint_df)
        regressor = DecisionTreeRegressor(
            maxDepth=self.depth, maxBins=data.bins, **COLUMN_PARAMS
        )
        try:
            for n_trees in count(len(fitted_trees)):
                if n_trees % _ROUNDS_PER_CHECKPOINT == 0:
                    residual_df = materialize(residual_df)
                    delete_intermediates(checkpoint_df)
                    checkpoint_df = residual_df
                yield (tree := regressor.setSeed(self.seed).fit(residual_df))
                residual_df = self._less_tree(residual_df, tree)
        finally:
            delete_intermediates(checkpoint_df)

    def _less_tree(self, df: DataFrame, tree: DecisionTreeRegressionModel) -> DataFrame:
        residual = col(TARGET) - self.rate * col(OUTPUT)
        return tree.transform(df).select(FEATURES, residual.alias(TARGET))

    def _fingerprint(
        self, train: DataFrame, features: Sequence[str], label: str, id_col: str
    ) -> str:
        row_hash = xxhash64(id_col, label, feature_array(features)).cast(
            "decimal(38, 0)"
        )
        fit_key = (
            self,
            list(features),
            tuple(train.agg(F.count("*"), F.sum(row_hash)).first()),
        )
        return hashlib.sha256(repr(fit_key).encode()).hexdigest()[:16]
