"""Brute-force reference implementations used to verify the library's results."""

import csv
import hashlib
import io
import re
from bisect import bisect_left, bisect_right
from statistics import NormalDist

import numpy as np
import pandas as pd

from trackcast.plans.songs import NAME_COLUMNS
from trackcast.sources.schemas import TRACKS


def id_hash(salt: str, row_id: int) -> int:
    return int(hashlib.md5(f"{salt}:{row_id}".encode()).hexdigest()[:8], 16)


def split_buckets(songs: pd.DataFrame) -> pd.Series:
    return songs.index.to_series().map(
        lambda row_id: id_hash("split42", row_id) % 10_000
    )


def normal_scores(
    values: pd.Series, train_values: pd.Series, n_quantiles: int = 1000
) -> pd.Series:
    sorted_values = sorted(train_values.dropna())
    steps = min(n_quantiles, len(sorted_values)) - 1
    quantiles = []
    for step in range(steps + 1):
        index, remainder = divmod(step * (len(sorted_values) - 1), steps)
        delta = sorted_values[index + 1] - sorted_values[index] if remainder else 0
        quantiles.append(sorted_values[index] + delta * (remainder / steps))

    def score(value: float) -> float:
        left = bisect_left(quantiles, value)
        right = bisect_right(quantiles, value)
        if value <= quantiles[0]:
            position = 0
        elif value >= quantiles[-1]:
            position = steps
        elif left < right:
            position = (left + right - 1) / 2
        else:
            lower = quantiles[left - 1]
            upper = quantiles[left]
            position = left - 1 + (value - lower) / (upper - lower)
        return NormalDist().inv_cdf(min(max(position / steps, 1e-7), 1 - 1e-7))

    return values.map(score, na_action="ignore")


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(
        np.asarray(points)[:, None] - np.asarray(other_points)[None], axis=2
    )


def best_kmeans_cost(points: np.ndarray, k: int) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centroids = [rng.choice(points)]
        while len(centroids) < k:
            sq_distances = pairwise_distances(points, centroids).min(axis=1) ** 2
            centroids.append(rng.choice(points, p=sq_distances / sq_distances.sum()))
        for _ in range(60):
            labels = pairwise_distances(points, centroids).argmin(axis=1)
            centroids = [
                points[labels == cluster].mean(axis=0) for cluster in set(labels)
            ]
        costs.append((pairwise_distances(points, centroids).min(axis=1) ** 2).sum())
    return min(costs)


def assert_near_optimal_centres(
    points: np.ndarray, centroids: np.ndarray, slack: float = 1.05
) -> np.ndarray:
    """Assert that the centroids converged near an optimum, and return each point's cluster."""
    distances = pairwise_distances(points, centroids)
    labels = distances.argmin(axis=1)
    for cluster, centroid in enumerate(centroids):
        assert np.linalg.norm(points[labels == cluster].mean(axis=0) - centroid) < 0.03
    assert (distances.min(axis=1) ** 2).sum() <= slack * best_kmeans_cost(
        points, len(centroids)
    )
    return labels


def exact_tree_predictions(
    features: np.ndarray, target: np.ndarray, depth: int
) -> np.ndarray:
    """Return the training predictions of a regression tree fitted by exhaustive split search."""

    def split_error(left_mask: np.ndarray) -> float:
        return sum(
            side.var() * len(side) for side in (target[left_mask], target[~left_mask])
        )

    splits = [
        values <= threshold
        for values in features
        for threshold in np.unique(values)[:-1]
    ]
    predictions = np.full(len(target), target.mean())
    if depth and splits:
        left_mask = min(splits, key=split_error)
        for mask in (left_mask, ~left_mask):
            predictions[mask] = exact_tree_predictions(
                features[:, mask], target[mask], depth - 1
            )
    return predictions


def parse_csv_records(text: str | None) -> list[tuple[str, dict]]:
    """Parse text with the ``csv`` module and return each record's status and typed values."""
    reader = csv.reader(io.StringIO((text or "").removeprefix("\ufeff"), newline=""))
    header, *records = [row for row in reader if row] or [[]]
    return [_parse_csv_record(header, fields) for fields in records]


def _parse_csv_record(header: list[str], fields: list[str]) -> tuple[str, dict]:
    if len(fields) != len(header):
        return "wrong_width", {}
    parsers = {
        "string": (r"(?s).*", str),
        "int": (r"[+-]?\d+", int),
        "bigint": (r"[+-]?\d+", int),
        "double": (r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", float),
        "boolean": (r"(?i)true|false", lambda text: text.lower() == "true"),
    }
    raw = dict(zip(header, fields))
    song = dict.fromkeys(TRACKS.names)
    for field in TRACKS:
        text, (pattern, parse) = (
            raw.get(field.name, ""),
            parsers[field.dataType.simpleString()],
        )
        if text not in ("", "NA", "N/A", "NaN", "None", "null", "NULL"):
            if not re.fullmatch(pattern, text):
                return "bad_value", {}
            song[field.name] = parse(text)
    return ("incomplete" if None in map(song.get, NAME_COLUMNS) else "loaded"), song
