"""Forests of independent regression trees.

MLlib holds the entire forest in memory, at about 150 bytes per node. A tree has fewer than
``2 ** (depth + 1)`` nodes, and fewer than two per row. Forests that could exceed ``_MOST_NODES``
are trained and stored as a table instead (see ``large_forest``), to the same depth and on all rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from threading import Lock

import numpy as np
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, least, lit

from trackcast.functions.sql_text import number
from trackcast.learning.interface import TreeModel
from trackcast.learning.large_forest import StoredTrees, grow_forest
from trackcast.learning.mllib import (
    COLUMN_PARAMS,
    MAX_BINS,
    OUTPUT,
    FeatureStats,
    TrainingSet,
    training_set,
    weighted_sum,
    with_predictions,
)
from trackcast.operators.scaling import QuantileMap
from trackcast.operators.splits import SEED
from trackcast.workspace import parallel_map

# A forest is fitted as several sub-forests in parallel, which is enough to saturate a cluster.
# Fitting multiple forests concurrently would only multiply memory use. Data preparation runs
# outside the lock because it leaves many cores idle.
_TREES_PER_PART = 9
_forest_fit_lock = Lock()

_MOST_NODES = 4_000_000


@dataclass(frozen=True)
class ForestModel(TreeModel):
    """A fitted forest, as MLlib ``parts`` or a ``stored`` table, and its training label range."""

    features: list[str]
    parts: list[RandomForestRegressionModel]
    lowest: float | None
    highest: float | None
    stored: StoredTrees | None = None

    def predict(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        """Add the mean prediction across all trees, or null if the training set was empty."""
        if self.stored:
            scored = self.stored.with_mean(df, self.features, OUTPUT)
            mean = col(OUTPUT)
        else:
            scored = with_predictions(df, self.features, self.parts, OUTPUT)
            null_prediction = lit(None).cast("double")
            mean = (
                weighted_sum(OUTPUT, self._shares()) if self.parts else null_prediction
            )
        clamped = least(greatest(mean, lit(self.lowest)), lit(self.highest))
        return scored.withColumn(out, clamped).drop(OUTPUT)

    def gains(self, train: DataFrame, label: str) -> dict[str, float]:
        """Return the feature importances recorded during training, averaged across trees."""
        totals = self.stored.shares() if self.stored else np.zeros(len(self.features))
        for weight, part in zip(self._shares(), self.parts):
            totals += weight * part.featureImportances.toArray()
        return dict(zip(self.features, totals.tolist()))

    def _shares(self) -> list[float]:
        sizes = [part.getNumTrees for part in self.parts]
        return [size / sum(sizes) for size in sizes]


@dataclass(frozen=True)
class RandomForest:
    """Fits each tree on its own bootstrap sample, considering all features at every split."""

    trees: int
    depth: int
    seed: int = SEED

    def fit(
        self,
        train: DataFrame,
        features: Sequence[str],
        label: str,
        id_col: str = "row_id",
    ) -> ForestModel:
        parts, stored = [], None
        with training_set(train, features, label, id_col) as data:
            if 2 * self.trees * min(2**self.depth, data.n_rows) > _MOST_NODES:
                cuts, resample_seed = self._cuts_and_resample_seed(data)
                with _forest_fit_lock:
                    stored = grow_forest(data, cuts, self.depth, resample_seed)
            elif data.n_rows:
                with _forest_fit_lock:
                    parts = self._fit_parts(data)
        return ForestModel(
            list(features), parts, data.label.lowest, data.label.highest, stored
        )

    def _cuts_and_resample_seed(self, data: TrainingSet) -> tuple[list, int | None]:
        return [_quantile_cuts(data)] * self.trees, self.seed

    def _fit_parts(self, data: TrainingSet) -> list[RandomForestRegressionModel]:
        def fit_subforest(start: int) -> RandomForestRegressionModel:
            n_trees = min(_TREES_PER_PART, self.trees - start)
            return self._regressor(start, numTrees=n_trees, maxBins=data.bins).fit(
                data.vectors()
            )

        return parallel_map(
            data.rows.sparkSession, fit_subforest, range(0, self.trees, _TREES_PER_PART)
        )

    def _regressor(self, part: int, **params) -> RandomForestRegressor:
        return RandomForestRegressor(
            maxDepth=self.depth,
            featureSubsetStrategy="all",
            cacheNodeIds=True,
            seed=int(np.random.default_rng([self.seed, part]).integers(2**31)),
            **COLUMN_PARAMS,
            **params,
        )


@dataclass(frozen=True)
class RandomizedForest(RandomForest):
    """Fits each tree on all rows, with candidate split thresholds randomized per tree."""

    def _cuts_and_resample_seed(self, data: TrainingSet) -> tuple[list, int | None]:
        rngs = [np.random.default_rng([self.seed, tree]) for tree in range(self.trees)]
        cuts = [
            [_random_grid_thresholds(stats, rng) for stats in data.features]
            for rng in rngs
        ]
        return cuts, None

    def _fit_parts(self, data: TrainingSet) -> list[RandomForestRegressionModel]:
        def fit_tree(tree: int) -> RandomForestRegressionModel:
            inputs = _snap_to_random_grid(
                data.features, np.random.default_rng([self.seed, tree])
            )
            regressor = self._regressor(
                tree, numTrees=1, bootstrap=False, maxBins=MAX_BINS
            )
            return regressor.fit(data.vectors(inputs))

        return parallel_map(data.rows.sparkSession, fit_tree, range(self.trees))


def _snap_to_random_grid(
    features: Sequence[FeatureStats], rng: np.random.Generator
) -> Column:
    """Snap each input to the nearest cell midpoint on a grid with random width and offset.

    MLlib places thresholds halfway between values, which puts them on the grid lines, so the
    fitted tree can score raw inputs without snapping.
    """
    midpoint_exprs = []
    for index, stats in enumerate(features):
        origin, width = map(number, _random_grid(stats, rng))
        midpoint_exprs.append(
            f"{origin} + {width} * rint((_inputs[{index}] - {origin}) / {width})"
        )
    return expr(f"array({', '.join(midpoint_exprs)})")


def _random_grid(stats: FeatureStats, rng: np.random.Generator) -> tuple[float, float]:
    """Draw a random grid origin (a cell midpoint) and cell width.

    The width is about a third of a standard deviation, or about 1 for integer-coded features.
    """
    base_width = stats.deviation / 3 if stats.deviation and not stats.codes else 1.0
    width = rng.uniform(0.5, 1.5) * base_width
    return rng.random() * width, width


def _random_grid_thresholds(
    stats: FeatureStats, rng: np.random.Generator
) -> np.ndarray:
    """Return random grid thresholds within a feature's range, for at most ``MAX_BINS`` bins.

    That many bins cover more than twenty standard deviations on either side of the mean.
    """
    origin, width = _random_grid(stats, rng)
    if stats.lowest == stats.highest:
        return np.empty(0)
    first, last = (
        np.rint((bound - origin) / width) for bound in (stats.lowest, stats.highest)
    )
    thresholds = origin + width * (np.arange(first, last) + 0.5)
    if stats.codes:
        thresholds = np.unique(np.floor(thresholds)) + 0.5
    return np.sort(
        thresholds[np.argsort(np.abs(thresholds - stats.mean))[: MAX_BINS - 1]]
    )


def _quantile_cuts(data: TrainingSet) -> list[np.ndarray]:
    """Return split thresholds: midpoints for integer-coded features, exact quantiles otherwise."""
    inputs = {
        f"input{index}": col("_inputs")[index] for index in range(len(data.features))
    }
    n_quantiles = min(data.bins + 1, MAX_BINS)
    quantile_map = QuantileMap.fit(
        data.rows.withColumns(inputs), list(inputs), n_quantiles
    )

    def get_thresholds(stats: FeatureStats, quantiles: np.ndarray) -> np.ndarray:
        if stats.lowest == stats.highest:
            return np.empty(0)
        if stats.codes:
            return stats.lowest + np.arange(stats.codes - 1) + 0.5
        return np.unique(quantiles[quantiles < stats.highest])

    return list(map(get_thresholds, data.features, quantile_map.landmarks))
