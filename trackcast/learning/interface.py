"""Protocols for learners and fitted models."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame


class Model(Protocol):
    def predict(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        """Add a prediction column, scoring each row independently."""


class TreeModel(Model, Protocol):
    def gains(self, train: DataFrame, label: str) -> dict[str, float]:
        """Return the reduction in training squared error from each feature's splits."""


class Learner(Protocol):
    def fit(
        self,
        train: DataFrame,
        features: Sequence[str],
        label: str,
        id_col: str = "row_id",
    ) -> Model:
        """Fit a model on the labelled rows. Missing features are treated as high values."""
