"""Gradient boosting for large fits, on rows that are binned once and cached as columnar blocks.

MLlib visits one object per row at every level of every tree. Here each partition builds residual
histograms by feature and bin, and only for the smaller of two sibling nodes: the other's histogram
is derived by subtraction from the parent's. Only aggregates leave the executors. Rounds run
sequentially and every split is evaluated on all rows, using MLlib's candidate thresholds. The trees
therefore match MLlib's, except when splits tie or rows are subsampled.

A round's first scan can speculatively build histograms for the tree's likely top splits. Each
correctly predicted level then needs no scan. Speculation never affects which split is chosen.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import arrow_udf, col, lit, spark_partition_id

from trackcast.functions.arrays import from_matrix, pack_complex, to_matrix
from trackcast.learning.mllib import HELD_BACK, TARGET, TrainingSet, split_candidates
from trackcast.operators.vectors import feature_array
from trackcast.workspace import IterativeRDD, sum_of_partitions

# MLlib is fast enough up to this value of rounds * rows.
_MOST_ROW_ROUNDS = 2_000_000

_BLOCK_ROWS = 65_536
# Maximum number of partial sums merged by a single task or the driver.
_MAX_PARTIAL_SUMS = 64
# Splits whose gains are within this relative tolerance are tied, and the first is chosen.
_TIE_TOLERANCE = 1e-10
# Up to this many bytes per row, a level compares whole columns, which is faster than a gather.
_MOST_COMPARED_BYTES = 16
# Features with few bins share a joint histogram, up to this many cells across all nodes.
_MOST_JOINT_CELLS = 4096
# Above this fraction of a block, filtering to the active rows costs more than adding zeros.
_MOST_PICKED_SHARE = 0.7
# Up to this many total leaves, applying pending trees in each scan is cheaper than recaching.
_MOST_PENDING_LEAVES = 48
# Speculation is rarely correct beyond this many nodes at the top of a tree.
_MAX_SPECULATIVE_NODES = 4

# Scans use plain tuples, because a class would be serialized with every job and cached block.
# A tree holds the fields of a ``Tree``. A block holds its ID, bins, residuals and holdout mask.
_TreeArrays = tuple[np.ndarray, np.ndarray, np.ndarray]
_Block = tuple[tuple[int, int], np.ndarray, np.ndarray, np.ndarray]
# The top levels of a tree: each split's feature, and the highest bin that goes left.
_TopLevels = tuple[np.ndarray, np.ndarray]
# Features that are aggregated in one pass, mapped to their bin counts.
_FeatureBundle = dict[int, int]


def is_large_fit(data: TrainingSet, rounds: int) -> bool:
    return rounds * data.n_rows > _MOST_ROW_ROUNDS


@dataclass(frozen=True)
class Tree:
    """A perfect binary tree in array form, rooted at node 1, with leaf predictions in ``values``.

    Node i sends a row to node 2i, or to 2i + 1 if the row's feature is above the threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def outputs(self, columns: np.ndarray) -> np.ndarray:
        """Return the leaf prediction for each row."""
        return _predict_tree((self.features, self.thresholds, self.values), columns)


def staged_predictions(
    trees: list[Tree], stages: Sequence[int], features: Sequence[str]
) -> Column:
    """Return an array column with the sum of the first n trees, for n in ascending ``stages``."""

    @arrow_udf("array<double>")
    def predict_stages(inputs: pa.Array) -> pa.Array:
        columns = to_matrix(inputs, len(features)).T.copy()
        predictions = (tree.outputs(columns) for tree in trees)
        sums = enumerate(accumulate(predictions, initial=np.zeros(len(inputs))))
        return from_matrix(
            np.column_stack([total for stage, total in sums if stage in stages])
        )

    return predict_stages(feature_array(features))


def ensemble_prediction(
    trees: list[Tree], weights: Sequence[float], features: Sequence[str]
) -> Column:
    """Return a column with the weighted sum of all trees' predictions."""

    @arrow_udf("double")
    def predict(inputs: pa.Array) -> pa.Array:
        columns = to_matrix(inputs, len(features)).T.copy()
        return pa.array(
            sum(weight * tree.outputs(columns) for tree, weight in zip(trees, weights))
        )

    return predict(feature_array(features))


@dataclass(frozen=True)
class BoostingRound:
    """A ``tree``, its ``gains`` by feature, and the squared errors per row before it is added."""

    tree: Tree
    gains: np.ndarray
    error: float
    held_back_error: float


class Residuals:
    """Boosting residuals for the ``TARGET`` of ``df``, cached on the executors until closed.

    ``df`` holds the rows of ``data``. ``HELD_BACK`` rows are scored but excluded from training.
    """

    def __init__(self, data: TrainingSet, df: DataFrame, bins: int, seed: int):
        if HELD_BACK not in df.columns:
            df = df.withColumn(HELD_BACK, lit(False))
        cuts = split_candidates(
            df.filter(~col(HELD_BACK)), len(data.features), bins, seed
        )
        self._sizes = [len(edges) + 1 for edges in cuts]
        n_bins = max(self._sizes)
        self._cuts = np.array(
            [np.r_[edges, [np.inf] * (n_bins - len(edges))] for edges in cuts]
        )
        self._bin_type = np.min_scalar_type(n_bins)
        self._n_rows = data.n_rows
        self._seed = seed
        self._rounds = 0
        # Smaller gains are floating-point noise, as in a node whose residuals are all equal.
        self._least_gain = (
            1e-16 * (data.label.highest - data.label.lowest) ** 2 or math.inf
        )
        self._blocks = IterativeRDD(
            df.sparkSession, _build_binned_blocks(df, self._cuts, self._bin_type)
        )
        self._pending: list[_TreeArrays] = []
        # Speculation state: the latest top levels for each root split, the histograms that the
        # latest tree was fitted to, and approximate histograms of its predictions.
        self._tops: dict[tuple[int, int], _TopLevels] = {}
        self._latest_sums = self._latest_outputs = None

    def close(self) -> None:
        self._blocks.close()

    def subtract(self, trees: Sequence[Tree], weight: float) -> None:
        """Subtract each tree's predictions, scaled by ``weight``, from the residuals in order."""
        binned = [
            (tree.features, self._bins_of(tree), weight * tree.values) for tree in trees
        ]
        self._pending = [*self._pending, *binned]
        if sum(len(values) for *_, values in self._pending) > _MOST_PENDING_LEAVES:
            self._blocks.change(partial(_update_residuals, self._pending))
            self._pending = []
        self._rounds += len(trees)

    def likely_top(self, weight: float, min_leaf_rows: int) -> _TopLevels:
        """Predict the next tree's top splits, once the latest tree is subtracted at ``weight``."""
        sums = self._latest_sums - 1j * weight * self._latest_outputs
        (feature,), (cut,), *_ = _find_best_splits(
            sums, sums[:, 0].sum(axis=-1), min_leaf_rows
        )
        root_split = np.array([0, feature]), np.array([0, cut], self._bin_type)
        return self._tops.get((feature, cut), root_split)

    def fit_tree(
        self,
        depth: int,
        min_leaf_rows: int = 1,
        subsample: float = 1.0,
        top_hint: _TopLevels | None = None,
    ) -> BoostingRound:
        """Fit a tree to the residuals, using a ``subsample`` fraction of the rows."""
        n_features, n_bins = self._cuts.shape
        features = np.zeros(1, int)
        bins = np.zeros(1, self._bin_type)
        gains = np.zeros(n_features)
        top_hint = top_hint or (features, bins)
        errors, speculative_sums = self._scan(
            *top_hint, np.arange(len(top_hint[0])), subsample
        )
        frontier = np.array([0])
        sums = speculative_sums.sum(axis=0, keepdims=True)
        totals = sums[:, 0].sum(axis=-1)
        self._latest_sums, self._latest_outputs = sums, _means(totals) * sums[0].real
        for level in range(1, depth + 1):
            feature, cut, gain, left = _find_best_splits(
                sums, totals[frontier], min_leaf_rows
            )
            is_split = gain > self._least_gain
            offset = len(features)
            parents = frontier[is_split]
            feature = feature[is_split]
            gains += np.bincount(feature, gain[is_split], n_features)
            features = np.r_[features, np.zeros(offset, int)]
            bins = np.r_[bins, np.full(offset, n_bins - 1, self._bin_type)]
            features[offset + parents], bins[offset + parents] = feature, cut[is_split]
            left_totals, means = totals.copy(), _means(totals)
            left_totals[parents] = left[is_split]
            totals = np.column_stack([left_totals, totals - left_totals]).ravel()
            deltas = _means(totals) - means.repeat(2)
            if len(features) <= _MAX_SPECULATIVE_NODES:
                self._tops[features[1], bins[1]] = features, bins
            if level == depth or not is_split.any():
                # A leaf's histogram is known only for its parent's split feature.
                leaves = 2 * parents[:, None] + (
                    np.arange(n_bins) > cut[is_split, None]
                )
                np.add.at(
                    self._latest_outputs,
                    feature,
                    deltas[leaves] * sums[is_split, feature].real,
                )
                break
            smaller = 2 * parents + (
                totals.real[2 * parents + 1] < totals.real[2 * parents]
            )
            if _has_prefix(top_hint, (features, bins)):
                child_sums = speculative_sums.reshape(
                    len(features), -1, n_features, n_bins
                )[smaller].sum(axis=1)
            else:
                _, child_sums = self._scan(features, bins, smaller, subsample)
            frontier = np.r_[smaller, smaller ^ 1]
            sums = np.vstack([child_sums, sums[is_split] - child_sums])
            self._latest_outputs += np.einsum("n,nfb->fb", deltas[frontier], sums.real)
        tree = Tree(features, self._cuts[features, bins], _means(totals))
        return BoostingRound(tree, gains, *(errors / self._n_rows).tolist())

    def _bins_of(self, tree: Tree) -> np.ndarray:
        below = self._cuts[tree.features] < tree.thresholds[:, None]
        return below.sum(axis=1).astype(self._bin_type)

    def _scan(
        self,
        features: np.ndarray,
        bins: np.ndarray,
        nodes: np.ndarray,
        subsample: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the squared errors, and (count, sum) histograms by node, feature and bin.

        The total and holdout errors are computed only if ``nodes`` covers the whole level.
        """
        n_features, n_bins = self._cuts.shape
        node_slots = np.full(len(features), -1)
        node_slots[nodes] = np.arange(len(nodes))
        top = (features, bins, node_slots)
        seed = (self._seed % 2**64, self._rounds)
        sizes = self._sizes
        apply_pending = partial(_update_residuals, self._pending)

        def aggregate(blocks: Iterable[_Block]) -> np.ndarray:
            return _build_partition_histograms(
                top, sizes, subsample, seed, map(apply_pending, blocks)
            )

        result = self._blocks.read(
            partial(sum_of_partitions, aggregate, at_once=_MAX_PARTIAL_SUMS)
        )
        return result[:2].real, result[2:].reshape(
            n_features, len(nodes), n_bins
        ).swapaxes(0, 1)


def _means(totals: np.ndarray) -> np.ndarray:
    return totals.imag / np.maximum(totals.real, 1)


def _has_prefix(top: _TopLevels, prefix: _TopLevels) -> bool:
    return all(
        np.array_equal(full[: len(head)], head) for full, head in zip(top, prefix)
    )


def _build_binned_blocks(df: DataFrame, cuts: np.ndarray, bin_type: np.dtype) -> RDD:
    """Bin rows into blocks determined only by the row layout. An RDD avoids planning each scan."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = []
        for batch in batches:
            columns = to_matrix(batch["_inputs"], len(cuts)).T
            bins = np.array(list(map(np.searchsorted, cuts, columns)), bin_type)
            chunks.append((bins, np.array(batch[TARGET]), np.array(batch[HELD_BACK])))
        merged = [np.hstack(arrays) for arrays in zip(*chunks)]
        for offset in range(0, len(merged[1]) if merged else 0, _BLOCK_ROWS):
            buffers = [
                [array[..., offset : offset + _BLOCK_ROWS].tobytes()]
                for array in merged
            ]
            block = dict(zip(["bins", "labels", "held_back"], buffers))
            yield pa.record_batch(
                {"part": batch["part"][:1], "first": [offset], **block}
            )

    def unpack(row: Row) -> _Block:
        bins = np.frombuffer(row.bins, bin_type).reshape(len(cuts), -1)
        is_holdout = np.frombuffer(row.held_back, bool)
        return (row.part, row.first), bins, np.frombuffer(row.labels), is_holdout

    schema = "part int, first long, bins binary, labels binary, held_back binary"
    input_df = df.select(
        spark_partition_id().alias("part"), "_inputs", TARGET, HELD_BACK
    )
    return input_df.mapInArrow(pack, schema).rdd.map(unpack)


def _predict_tree(tree: _TreeArrays, columns: np.ndarray) -> np.ndarray:
    features, thresholds, values = tree
    depth = len(features).bit_length() - 1
    node_ids = np.ones(columns.shape[1], np.uint8)
    columnar_depth = min(depth, (_MOST_COMPARED_BYTES // columns.itemsize).bit_length())
    for level in range(columnar_depth):
        go_right = np.zeros(len(node_ids), bool)
        for node in range(1 << level, 2 << level):
            go_right |= (node_ids == node) & (
                columns[features[node]] > thresholds[node]
            )
        node_ids += node_ids + go_right
    if columnar_depth < depth:
        flat = columns.ravel()
        offsets = features * len(node_ids)
        rows = np.arange(len(node_ids))
        node_ids = node_ids.astype(np.int64)
        for _ in range(columnar_depth, depth):
            node_ids += node_ids + (
                flat.take(offsets.take(node_ids) + rows) > thresholds.take(node_ids)
            )
    return values.take(node_ids - len(features))


def _update_residuals(trees: Sequence[_TreeArrays], block: _Block) -> _Block:
    block_id, bins, residuals, is_holdout = block
    for tree in trees:
        residuals = residuals - _predict_tree(tree, bins)
    return block_id, bins, residuals, is_holdout


def _build_partition_histograms(
    top: _TreeArrays,
    sizes: Sequence[int],
    subsample: float,
    seed: tuple,
    blocks: Iterable[_Block],
) -> np.ndarray:
    """Return one partition's squared errors and histograms as a flat array.

    ``top`` maps each row to its node's histogram index, or -1 to skip it. ``sizes`` holds each
    feature's bin count.
    """
    n_nodes = top[2].max() + 1
    bundles = _bundle_features(sizes, _MOST_JOINT_CELLS // n_nodes)
    n_cells = max(math.prod(bundle.values()) for bundle in bundles)
    errors = np.zeros(2)
    joint_sums = np.zeros((len(bundles), n_nodes, n_cells), complex)
    for block_id, bins, residuals, is_holdout in blocks:
        if n_nodes == len(top[2]):
            squared_errors = residuals**2
            errors += squared_errors.sum(), squared_errors[is_holdout].sum()
        nodes = _predict_tree(top, bins)
        active = (nodes >= 0) & ~is_holdout
        if subsample < 1:
            active &= (
                np.random.default_rng([*seed, *block_id]).random(len(active))
                < subsample
            )
        rows = (
            slice(None)
            if active.mean() > _MOST_PICKED_SHARE
            else np.flatnonzero(active)
        )
        offsets = nodes[rows] * n_cells
        weights = active[rows]
        row_stats = pack_complex(weights, weights * residuals[rows])
        for bundle, totals in zip(bundles, joint_sums):
            np.add.at(
                totals.ravel(),
                offsets + _encode_joint_bins(bundle, bins)[rows],
                row_stats,
            )
    return np.concatenate(
        [errors, _unbundle_histograms(bundles, joint_sums, sizes).ravel()]
    )


def _bundle_features(sizes: Sequence[int], max_cells: int) -> list[_FeatureBundle]:
    """Group features into bundles of at most ``max_cells`` joint bins, or of a single feature."""
    bundles = []
    for size, feature in sorted(zip(sizes, range(len(sizes)))):
        if not bundles or size * math.prod(bundles[-1].values()) > max_cells:
            bundles.append({})
        bundles[-1][feature] = size
    return bundles


def _encode_joint_bins(bundle: _FeatureBundle, bins: np.ndarray) -> np.ndarray:
    """Encode each row's bins for the bundled features as one mixed-radix index."""
    first, *others = bundle
    joint_bins = bins[first]
    for feature in others:
        joint_bins = joint_bins * np.uint16(bundle[feature]) + bins[feature]
    return joint_bins


def _unbundle_histograms(
    bundles: Sequence[_FeatureBundle], joint_sums: np.ndarray, sizes: Sequence[int]
) -> np.ndarray:
    """Marginalize (bundle, node, joint bin) histograms into (feature, node, bin) histograms."""
    sums = np.zeros((len(sizes), joint_sums.shape[1], max(sizes)), complex)
    for bundle, totals in zip(bundles, joint_sums):
        *leading, last = bundle
        totals = totals[:, : math.prod(bundle.values())]
        for feature in leading:
            by_bin = totals.reshape(len(totals), sizes[feature], -1)
            sums[feature, :, : sizes[feature]], totals = by_bin.sum(axis=2), by_bin.sum(
                axis=1
            )
        sums[last, :, : sizes[last]] = totals
    return sums


def _find_best_splits(
    sums: np.ndarray, totals: np.ndarray, min_leaf_rows: int
) -> tuple[np.ndarray, ...]:
    """Return each node's best split: feature, highest left bin, gain, and left (count, sum)."""
    nodes = np.arange(len(totals))
    size = totals.real[:, None]
    total = totals.imag[:, None]
    cumulative = sums.cumsum(axis=-1).reshape(len(nodes), -1)
    n_left = cumulative.real
    n_right = size - cumulative.real
    centered_sum = cumulative.imag - n_left * (total / np.maximum(size, 1))
    gains = centered_sum * centered_sum * size / np.maximum(n_left * n_right, 1)
    gains *= np.minimum(n_left, n_right) >= min_leaf_rows
    best = (gains >= (1 - _TIE_TOLERANCE) * gains.max(axis=1, keepdims=True)).argmax(
        axis=1
    )
    return *np.divmod(best, sums.shape[-1]), gains[nodes, best], cumulative[nodes, best]
