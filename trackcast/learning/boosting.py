"""Gradient-boosted trees with squared error loss, trained sequentially on the full dataset."""

from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, var_pop

from trackcast.functions.hashing import hash_fraction
from trackcast.learning.interface import TreeModel
from trackcast.learning.large_boosting import (
    Residuals,
    Tree,
    is_large_fit,
    ensemble_prediction,
)
from trackcast.learning.mllib import (
    COLUMN_PARAMS,
    FEATURES,
    HELD_BACK,
    MAX_BINS,
    OUTPUT,
    TARGET,
    training_set,
    with_predictions,
)
from trackcast.operators.columns import drop_incomplete
from trackcast.operators.splits import SEED
from trackcast.operators.vectors import feature_vector

# Early stopping applies above this row count and holds out this fraction for validation.
_EARLY_STOPPING_ROWS = 10_000
_VALIDATION_FRACTION = 0.1


@dataclass(frozen=True)
class WeightedTrees:
    """Trees and weights from a large fit, with per-feature ``gains`` recorded during training."""

    trees: list[Tree]
    weights: list[float]
    gains: list[float]


@dataclass(frozen=True)
class BoostedModel(TreeModel):
    """A base prediction (the mean label) plus a booster. Both are None without training rows."""

    features: list[str]
    base: float | None
    booster: WeightedTrees | GBTRegressionModel | None

    def predict(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        if isinstance(self.booster, WeightedTrees):
            total = ensemble_prediction(
                self.booster.trees, self.booster.weights, self.features
            )
            return df.withColumn(out, total + self.base)
        scored = with_predictions(
            df, self.features, [self.booster] if self.booster else [], OUTPUT
        )
        return scored.withColumn(out, get(OUTPUT, 0) + self.base).drop(OUTPUT)

    def gains(self, train: DataFrame, label: str) -> dict[str, float]:
        """Attribute each round's loss reduction to features in proportion to their split gains.

        MLlib's importances would credit each tree with its full gain, ignoring the learning rate.
        """
        if isinstance(self.booster, WeightedTrees):
            return dict(zip(self.features, self.booster.gains))
        totals = np.zeros(len(self.features))
        if self.booster:
            labelled_df = drop_incomplete(train, [label]).withColumns(
                {
                    FEATURES: feature_vector(self.features),
                    TARGET: col(label) - self.base,
                }
            )
            losses = self.booster.evaluateEachIteration(labelled_df, "squared")
            reductions = -np.diff(
                losses, prepend=labelled_df.agg(var_pop(TARGET)).first()[0]
            )
            for reduction, tree in zip(reductions.clip(min=0), self.booster.trees):
                totals += reduction * tree.featureImportances.toArray()
        return dict(zip(self.features, totals.tolist()))


@dataclass(frozen=True)
class BoostedTrees:
    """Fits one tree to the label, then further trees to the residuals with learning rate ``rate``.

    Each tree samples a ``subsample`` fraction of rows. ``bins`` is inferred from features if unset.
    """

    trees: int
    depth: int
    rate: float
    subsample: float = 1.0
    max_leaves: int | None = None
    min_leaf_rows: int = 1
    bins: int | None = None
    early_stopping: bool = False
    seed: int = SEED

    def fit(
        self,
        train: DataFrame,
        features: Sequence[str],
        label: str,
        id_col: str = "row_id",
    ) -> BoostedModel:
        with training_set(train, features, label, id_col) as data:
            bins = self.bins or data.bins
            base = data.label.mean
            regressor = self._regressor(bins)
            df = data.vectors().withColumn(TARGET, col(TARGET) - base)
            if early_stop := self.early_stopping and data.n_rows > _EARLY_STOPPING_ROWS:
                is_validation = (
                    hash_fraction(f"stop{self.seed}", "_row") < _VALIDATION_FRACTION
                )
                df = df.withColumn(HELD_BACK, is_validation)
                regressor.setParams(validationIndicatorCol=HELD_BACK, validationTol=0.0)
            if is_large_fit(data, self.trees):
                with closing(Residuals(data, df, bins, self.seed)) as residuals:
                    return BoostedModel(
                        list(features), base, self._boost(residuals, early_stop)
                    )
            return BoostedModel(
                list(features), base, regressor.fit(df) if data.n_rows else None
            )

    @property
    def _levels(self) -> int:
        """Effective maximum depth. Trees grow level-wise, so ``max_leaves`` also caps the depth."""
        depth_limit = (
            self.max_leaves.bit_length() - 1 if self.max_leaves else self.depth
        )
        return min(self.depth, depth_limit)

    def _boost(self, residuals: Residuals, early_stop: bool) -> WeightedTrees:
        """Run the boosting loop. Each round's first scan also evaluates the previous round."""
        weights = [1.0] + [self.rate] * (self.trees - 1)
        rounds = [residuals.fit_tree(self._levels, self.min_leaf_rows, self.subsample)]
        for step, weight in enumerate(weights, 1):
            residuals.subtract([rounds[-1].tree], weight)
            depth = self._levels if step < self.trees else 0
            predicted_top = residuals.likely_top(weight, self.min_leaf_rows)
            next_round = residuals.fit_tree(
                depth, self.min_leaf_rows, self.subsample, predicted_top
            )
            if (
                early_stop
                and step > 1
                and next_round.held_back_error > rounds[-1].held_back_error
            ):
                break
            rounds.append(next_round)
        reductions = -np.diff([r.error for r in rounds]).clip(max=0)
        accepted = rounds[:-1]
        gains = sum(
            delta * r.gains / (r.gains.sum() or 1)
            for delta, r in zip(reductions, accepted)
        )
        return WeightedTrees(
            [r.tree for r in accepted], weights[: len(accepted)], gains.tolist()
        )

    def _regressor(self, bins: int) -> GBTRegressor:
        """Build the regressor. The rate is halved since MLlib's gradient is twice the residual."""
        return GBTRegressor(
            maxIter=self.trees,
            maxDepth=self._levels,
            stepSize=self.rate / 2,
            subsamplingRate=self.subsample,
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=bins,
            seed=self.seed,
            **COLUMN_PARAMS,
        )


@dataclass(frozen=True)
class LeafLimitedBoosting(BoostedTrees):
    """Boosting with shallow trees, limited to as many full levels as ``max_leaves`` allows."""

    max_leaves: int | None = 31
    min_leaf_rows: int = 20


@dataclass(frozen=True)
class HistogramBoosting(LeafLimitedBoosting):
    """Shallow trees on fine-grained bins. Above 10,000 rows, 10% is held out for early stopping."""

    bins: int | None = MAX_BINS
    early_stopping: bool = True
