"""Principal component analysis (PCA) on standardized columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from trackcast.operators.scaling import Scaler


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA model, with signs chosen so each component's largest loading is positive."""

    scaler: Scaler
    loadings: list[list[float]]
    variance_shares: list[float | None]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        cols: Sequence[str],
        k: int = 2,
        scaler: Scaler | None = None,
    ) -> "PrincipalComponents":
        """Fit by eigendecomposition of the covariance matrix. ``cols`` must have no missing values.

        Pass a ``scaler`` fitted on the same rows and columns to save a scan.
        """
        scaler = scaler or Scaler.fit(df, cols)
        pairs = combinations_with_replacement(map(col, cols), 2)
        mean_products = (
            scaler.transform(df).agg(*[avg(x * y) for x, y in pairs]).first()
        )
        covariance = np.zeros((len(cols), len(cols)))
        covariance[np.triu_indices(len(cols))] = [
            product or 0.0 for product in mean_products
        ]

        eigenvalues, eigenvectors = np.linalg.eigh(covariance, UPLO="U")
        components = eigenvectors.T[::-1][:k]
        # Round so loadings that differ only by floating-point error tie; the first sets the sign.
        largest_loadings = components[
            np.arange(k), np.abs(components).round(12).argmax(axis=1)
        ]
        total = float(eigenvalues.sum())
        variance_ratios = [
            variance / total if total else None
            for variance in eigenvalues[::-1][:k].tolist()
        ]
        return cls(
            scaler,
            (components * np.sign(largest_loadings)[:, None]).tolist(),
            variance_ratios,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add each row's projection onto the components as ``pc1``, ``pc2``, etc."""
        z_scores = self.scaler.scaled()
        projections = [
            sum(z * weight for z, weight in zip(z_scores, component))
            for component in self.loadings
        ]
        return df.withColumns(
            {f"pc{i}": projection for i, projection in enumerate(projections, 1)}
        )


def pca_project(
    df: DataFrame, cols: Sequence[str], k: int = 2, scaler: Scaler | None = None
) -> DataFrame:
    """Fit PCA and add each row's projection onto the top ``k`` principal components."""
    return PrincipalComponents.fit(df, cols, k, scaler).transform(df)
