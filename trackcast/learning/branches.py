"""Per-task routines for large forests: split finding and tree traversal.

A cell is a histogram key, with a node index in the high bits and a feature bin in the low bits.
"""

from itertools import pairwise

import numpy as np

from trackcast.functions.arrays import pack_complex, sum_by_index

_BIN_BITS = 8
BINS = 1 << _BIN_BITS

# A split node routes a row to ``child``, or to ``child + 1`` if its ``feature`` exceeds ``value``.
# A leaf has ``child == 0`` and predicts ``value``.
NODE = np.dtype([("feature", np.int16), ("child", np.int32), ("value", np.float64)])

# A later feature must beat the best gain by this factor, so rounding error cannot break a tie.
_MIN_GAIN_RATIO = 1 + 1e-9

# Traversal batch size, and the number of levels to descend before dropping rows already at a leaf.
_ROWS_AT_ONCE, _LEVELS_AT_ONCE = 8192, 5


def find_leaf_indices(nodes: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return each row's leaf index. Leaves self-loop until their rows are dropped from a batch."""
    is_split = nodes["child"] > 0
    n_rows = columns.shape[1]
    child = np.where(is_split, nodes["child"], np.arange(len(nodes)))
    value = np.where(is_split, nodes["value"], np.inf)
    feature = nodes["feature"].astype(np.int64)
    leaves = np.empty(n_rows, np.int64)
    for batch_start in range(0, n_rows, _ROWS_AT_ONCE):
        batch = columns[:, batch_start : batch_start + _ROWS_AT_ONCE].T.ravel()
        rows = np.arange(len(batch) // len(columns))
        node = np.zeros_like(rows)
        while len(rows):
            offsets = rows * len(columns)
            for _ in range(_LEVELS_AT_ONCE):
                node = child.take(node) + (
                    batch.take(offsets + feature.take(node)) > value.take(node)
                )
            leaves[batch_start + rows] = node
            active = np.flatnonzero(is_split.take(node))
            rows, node = rows.take(active), node.take(active)
    return leaves


def best_cuts(
    cells: np.ndarray, amounts: np.ndarray, bin_bits: int = _BIN_BITS
) -> tuple[np.ndarray, ...]:
    """Return the squared error reduction, bin and left-child weight of each node's best split.

    ``amounts`` packs weights (real) and weighted residuals (imaginary). The residuals must sum to 0
    within each node, and no node may be empty.
    """
    cells, prefix_sums = _cumulative_sums(cells, amounts)
    node_ids = cells >> bin_bits
    weights = prefix_sums.real
    residuals = prefix_sums.imag
    ends = _run_ends(node_ids)
    starts = np.r_[0, ends[:-1] + 1]
    weight_offsets = np.r_[0, weights[ends[:-1]]]
    left = weights - weight_offsets[node_ids]
    right = weights[ends][node_ids] - weights
    right[ends] = np.inf
    scores = residuals * residuals / (left * right)
    max_scores = np.maximum.reduceat(scores, starts)
    best = np.flatnonzero(scores == max_scores[node_ids])
    best = best[best.searchsorted(starts)]
    return (
        max_scores * (weights[ends] - weight_offsets),
        cells[best] % (1 << bin_bits),
        left[best],
    )


def grow_subtree(
    bins: np.ndarray,
    weights: np.ndarray,
    labels: np.ndarray,
    max_depth: int,
    min_gain: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Grow a subtree and return its nodes in level order, along with the total gain per feature.

    Each node's rows stay contiguous and in order, so its cells remain in the CPU cache.
    """
    sizes = np.array([len(labels)])
    levels = []
    gains = np.zeros(len(bins))
    # With fewer cells per node, more levels can be aggregated without sorting.
    bin_bits = [int(column.max()).bit_length() for column in bins]
    row_bins = np.ascontiguousarray(bins.T)
    while len(labels):
        node_ids = np.arange(len(sizes)).repeat(sizes)
        totals = sum_by_index(
            node_ids, pack_complex(weights, weights * labels), len(sizes)
        )
        levels.append(level := np.zeros(len(sizes), NODE))
        level["value"] = means = totals.imag / totals.real
        if len(levels) > max_depth:
            break
        amounts = pack_complex(weights, weights * (labels - means.repeat(sizes)))
        cell_offsets = {bits: node_ids << bits for bits in set(bin_bits)}
        best_gain = np.full(len(means), min_gain)
        for feature, (column, bits) in enumerate(zip(row_bins.T, bin_bits)):
            gain, cut, _ = best_cuts(cell_offsets[bits] + column, amounts, bits)
            improved = np.flatnonzero(gain > best_gain * _MIN_GAIN_RATIO)
            (
                best_gain[improved],
                level["feature"][improved],
                level["value"][improved],
            ) = (gain[improved], feature, cut[improved])
        split = best_gain > min_gain
        left_offsets = 2 * (split.cumsum() - 1)
        level["child"][split] = sum(map(len, levels)) + left_offsets[split]
        gains += np.bincount(level["feature"][split], best_gain[split], len(bins))
        feature_bins = row_bins.take(
            np.arange(0, row_bins.size, len(bins)) + level["feature"].repeat(sizes)
        )
        rows, sizes = _partition_rows_by_child(
            sizes, split, feature_bins > level["value"].repeat(sizes)
        )
        row_bins, weights, labels = (
            arr.take(rows, axis=0) for arr in (row_bins, weights, labels)
        )
    return np.concatenate(levels), gains


def _partition_rows_by_child(
    sizes: np.ndarray, split: np.ndarray, goes_right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the ``split`` nodes grouped by child, and each child's size."""
    right_sizes = np.add.reduceat(goes_right, sizes.cumsum() - sizes, dtype=int)[split]
    child_sizes = np.column_stack([sizes[split] - right_sizes, right_sizes]).ravel()
    right_slots = np.tile([False, True], len(right_sizes)).repeat(child_sizes)
    rows = np.empty(len(right_slots), int)
    active = split.repeat(sizes)
    rows[~right_slots], rows[right_slots] = np.flatnonzero(
        active & ~goes_right
    ), np.flatnonzero(active & goes_right)
    return rows, child_sizes


def _cumulative_sums(
    cells: np.ndarray, amounts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct cells and the inclusive prefix sum of ``amounts`` at each."""
    if (max_cell := cells.max()) < 3 * len(cells):
        totals = sum_by_index(cells, amounts, max_cell + 1)
        non_empty = np.flatnonzero(totals.real > 0)
        return non_empty, totals.take(non_empty).cumsum()
    order = _stable_order(cells, int(max_cell).bit_length())
    cells = cells.take(order)
    ends = _run_ends(cells)
    return cells.take(ends), amounts.take(order).cumsum().take(ends)


def _stable_order(keys: np.ndarray, bits: int) -> np.ndarray:
    """Return a stable argsort, processing 16 bits per pass so that NumPy uses radix sort.

    If the high bits are already sorted, sort only within each run of equal high bits.
    """
    low = keys.astype(np.uint16)
    if bits > 16:
        high = keys >> 16
        ends = _run_ends(high)
        if (np.diff(high[ends]) > 0).all():
            runs = pairwise([0, *(ends + 1).tolist()])
            return np.concatenate(
                [low[a:b].argsort(kind="stable") + a for a, b in runs]
            )
    order = low.argsort(kind="stable")
    for shift in range(16, bits, 16):
        digits = (keys >> shift).astype(np.uint16 if bits - shift > 8 else np.uint8)
        order = order.take(digits.take(order).argsort(kind="stable"))
    return order


def _run_ends(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[values[1:] != values[:-1], True])
