"""Distributed random forests, too large for one process and stored as a table of trees.

1. While a node has too many rows for one task, every partition builds label histograms by feature
   and bin. These are merged by node to find its best split. One scan covers a level of all trees.
2. Each tree's rows are then shuffled by the node that they reach, and that node's subtree is grown
   within one task. The subtrees are grouped by tree and stored.
3. To predict, each block of rows is scored against each batch of trees in one task.

Every split is evaluated on all of its node's rows, and no two trees share a node.
"""

import math
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from trackcast.functions.arrays import pack_complex, to_matrix, sum_by_index
from trackcast.functions.hashing import hash_bucket
from trackcast.learning.branches import (
    BINS,
    NODE,
    best_cuts,
    grow_subtree,
    find_leaf_indices,
)
from trackcast.learning.mllib import TARGET, TrainingSet
from trackcast.operators.columns import union_all
from trackcast.operators.vectors import MISSING_SENTINEL, feature_array
from trackcast.workspace import cached, materialize, write_scratch

# Task sizing. These affect only speed and memory.
_BRANCH_ROWS = 200_000
_BRANCHES_PER_TASK = 16
_BLOCK_VALUES = 16_000_000
_HANDFUL_TREES = 5
_SCANS_PER_CORE = 3

# The probability that a bootstrap sample contains a row at most 0, 1, 2, ... times.
_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(k)) for k in range(16)])


@dataclass(frozen=True)
class StoredTrees:
    """A ``table`` with each ``tree``'s ``nodes``, and the ``gains`` of its splits by feature."""

    table: DataFrame
    n_trees: int

    def shares(self) -> np.ndarray:
        """Return feature importances: gains normalized per tree, then averaged over the trees."""
        gains = np.array(
            [
                values
                for _, values in sorted(self.table.select("tree", "gains").collect())
            ]
        )
        totals = gains.sum(axis=1, keepdims=True)
        return (gains / np.where(totals > 0, totals, 1)).mean(axis=0)

    def with_mean(self, df: DataFrame, features: Sequence[str], out: str) -> DataFrame:
        """Materialize ``df`` and add the mean prediction, summing the trees in a fixed order."""
        n_features, n_trees = len(features), self.n_trees
        indexed_df = materialize(df.withColumn("_place", monotonically_increasing_id()))
        n_blocks = indexed_df.count() * n_features // _BLOCK_VALUES + 1
        n_tree_batches = math.ceil(n_trees / _HANDFUL_TREES)

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                inputs = to_matrix(batch["inputs"], n_features).T.tobytes()
                yield pa.record_batch(
                    {"first": batch["_place"][:1], "inputs": [inputs]}
                )

        def score(chunks: pa.Table, trees: pa.Table) -> pa.Table:
            inputs = [
                flat.reshape(n_features, -1)
                for flat in _decode_arrays(chunks["inputs"], np.float32)
            ]
            columns = np.hstack([np.empty((n_features, 0), np.float32), *inputs])
            totals = np.zeros(columns.shape[1])
            for nodes in _decode_arrays(trees.sort_by("tree")["nodes"], NODE):
                totals += nodes["value"][find_leaf_indices(nodes, columns)]
            chunk_totals = np.split(
                totals, np.cumsum([chunk.shape[1] for chunk in inputs], dtype=int)
            )[:-1]
            packed = pa.array(
                [values.tobytes() for values in chunk_totals], pa.binary()
            )
            return chunks.select(["first", "handful"]).append_column("totals", packed)

        def average(partials: pa.Table) -> pa.Table:
            means = (
                sum(_decode_arrays(partials.sort_by("handful")["totals"], float))
                / n_trees
            )
            row_ids = partials["first"][0].as_py() + np.arange(len(means))
            return pa.table({"_place": row_ids, out: means})

        def group_by_tile(
            source_df: DataFrame, block: Column, tree_batch: Column
        ) -> GroupedData:
            keyed_df = source_df.withColumn("block", block).withColumn(
                "handful", tree_batch
            )
            return _repartition_and_group(
                keyed_df, 2 * n_blocks * n_tree_batches, "block", "handful"
            )

        inputs = indexed_df.select(
            "_place", feature_array(features).cast("array<float>").alias("inputs")
        )
        chunks = inputs.mapInArrow(pack, "first long, inputs binary")
        means = (
            group_by_tile(
                chunks,
                hash_bucket(n_blocks, "block", "first"),
                _explode_range(n_tree_batches),
            )
            .cogroup(
                group_by_tile(
                    self.table, _explode_range(n_blocks), col("tree") % n_tree_batches
                )
            )
            .applyInArrow(score, "first long, handful int, totals binary")
            .groupBy("first")
            .applyInArrow(average, f"_place long, {out} double")
        )
        return indexed_df.join(means.hint("merge"), "_place").drop("_place")


@dataclass(frozen=True)
class _ForestConfig:
    """Candidate ``cuts`` by tree and feature, and their union ``all_cuts``, used to bin the blocks.

    Without a ``resample_seed``, bootstrapping is disabled and every tree uses every row once.
    """

    cuts: Sequence[Sequence[np.ndarray]]
    all_cuts: Sequence[np.ndarray]
    resample_seed: int | None
    least_gain: float

    def rows_at(
        self, tree: int, top: np.ndarray, nodes: Collection[int], block: dict
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the bins, weights and labels of the rows at each of the ``nodes`` of ``top``."""
        labels = np.frombuffer(block["labels"])
        weights = np.ones(len(labels), np.uint8)
        if self.resample_seed is not None:
            rng = np.random.default_rng([self.resample_seed, tree, block["part"]])
            weights = _bootstrap_counts(rng.random(len(labels)))
        global_bins = np.frombuffer(block["bins"], self.bin_type).reshape(
            -1, len(labels)
        )
        tree_bin_lookup = [
            np.append(tree_cuts.searchsorted(global_cuts), len(tree_cuts)).astype(
                np.uint8
            )
            for tree_cuts, global_cuts in zip(self.cuts[tree], self.all_cuts)
        ]

        def get_tree_bins(feature: int, rows: np.ndarray) -> np.ndarray:
            if len(self.cuts[tree][feature]) == len(self.all_cuts[feature]):
                return global_bins[feature].take(rows).astype(np.uint8, copy=False)
            return tree_bin_lookup[feature].take(global_bins[feature].take(rows))

        node_rows = {0: np.flatnonzero(weights > 0)}
        for node in _ancestor_splits(top, nodes):
            (feature, child, cut), rows = top[node].item(), node_rows.pop(node)
            go_right = get_tree_bins(feature, rows) > int(cut)
            node_rows[child], node_rows[child + 1] = rows.compress(
                ~go_right
            ), rows.compress(go_right)
        for rows in map(node_rows.get, nodes):
            bins = np.array(
                [get_tree_bins(feature, rows) for feature in range(len(global_bins))]
            )
            yield bins, weights.take(rows), labels.take(rows)

    @property
    def bin_type(self) -> np.dtype:
        return np.min_scalar_type(max(map(len, self.all_cuts)))


@dataclass
class _TopTree:
    """The upper ``nodes`` of one tree, and the remaining depth for each of its ``branches``."""

    gains: np.ndarray
    nodes: np.ndarray = field(default_factory=lambda: np.zeros(1, NODE))
    branches: dict[int, int] = field(default_factory=dict)


def grow_forest(
    data: TrainingSet,
    cuts: Sequence[Sequence[np.ndarray]],
    depth: int,
    resample_seed: int | None,
) -> StoredTrees:
    """Grow one tree per entry of ``cuts``, each with up to 254 sorted thresholds per feature."""
    cuts = [[np.r_[edges, MISSING_SENTINEL / 2] for edges in tree] for tree in cuts]
    all_cuts = [np.unique(np.concatenate(feature_cuts)) for feature_cuts in zip(*cuts)]
    # Smaller gains are floating-point noise, as in a node whose labels are all equal.
    min_gain = 1e-16 * (data.label.highest - data.label.lowest) ** 2 or math.inf
    recipe = _ForestConfig(cuts, all_cuts, resample_seed, min_gain)
    with cached(_build_binned_blocks(data, recipe)) as binned:
        # count() populates the cache. Otherwise, each reader would launch its own job to do so.
        blocks = _assign_trees(binned, binned.count(), len(cuts))
        tops = _grow_top_trees(blocks, recipe, data.n_rows, depth)
        trees = _assemble_trees(
            _grow_branches(blocks, recipe, tops), recipe, tops, data.label.mean
        )
        return StoredTrees(write_scratch(trees), len(cuts))


def _build_binned_blocks(data: TrainingSet, recipe: _ForestConfig) -> DataFrame:
    """Pack each partition into one row of binned features and mean-centered labels."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, labels = [], []
        for batch in batches:
            columns = to_matrix(batch["_inputs"], len(recipe.all_cuts)).T
            bin_indices = map(np.searchsorted, recipe.all_cuts, columns)
            bins.append(np.array(list(bin_indices), recipe.bin_type))
            labels.append(batch["label"].to_numpy().tobytes())
        if bins:
            block = {"bins": [np.hstack(bins).tobytes()], "labels": [b"".join(labels)]}
            yield pa.record_batch({"part": batch["part"][:1], **block})

    label = (col(TARGET) - data.label.mean).alias("label")
    input_df = data.rows.select(spark_partition_id().alias("part"), "_inputs", label)
    return input_df.mapInArrow(pack, "part int, bins binary, labels binary")


def _assign_trees(blocks: DataFrame, n_blocks: int, n_trees: int) -> DataFrame:
    """Add each task's assigned ``trees``, replicating blocks if needed to use all cores."""
    n_tasks = _SCANS_PER_CORE * blocks.sparkSession.sparkContext.defaultParallelism
    step = min(math.ceil(n_tasks / n_blocks), n_trees)
    groups = [
        sequence(lit(start), lit(n_trees - 1), lit(step)) for start in range(step)
    ]
    return union_all([blocks.withColumn("trees", tree_ids) for tree_ids in groups])


def _grow_top_trees(
    blocks: DataFrame, recipe: _ForestConfig, n_rows: int, depth: int
) -> list[_TopTree]:
    tops = [_TopTree(np.zeros(len(recipe.all_cuts))) for _ in recipe.cuts]
    frontier = [(tree, 0, n_rows) for tree in range(len(tops))]
    for remaining_depth in range(depth, -1, -1):
        large_nodes = {}
        for tree, node, size in frontier:
            if size > _BRANCH_ROWS:
                large_nodes.setdefault(tree, []).append(node)
            else:
                tops[tree].branches[node] = remaining_depth
        if not large_nodes:
            break
        frontier = []
        for split in sorted(
            _find_best_splits(blocks, recipe, tops, large_nodes).collect()
        ):
            top = tops[split.tree]
            child = len(tops[split.tree].nodes)
            if remaining_depth and split.gain > recipe.least_gain:
                top.nodes = np.concatenate([top.nodes, np.zeros(2, NODE)])
                top.nodes[split.node] = split.feature, child, split.cut
                top.gains[split.feature] += split.gain
                frontier += [
                    (split.tree, child, split.left),
                    (split.tree, child + 1, split.right),
                ]
            else:
                top.nodes["value"][split.node] = split.mean
    return tops


def _find_best_splits(
    blocks: DataFrame,
    recipe: _ForestConfig,
    tops: Sequence[_TopTree],
    large_nodes: dict[int, list[int]],
) -> DataFrame:
    """Merge histograms across blocks to find the mean and best split of each large node."""

    def aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_records(batches):
            for tree in large_nodes.keys() & block["trees"]:
                node_rows = recipe.rows_at(
                    tree, tops[tree].nodes, large_nodes[tree], block
                )
                histograms = [_build_histograms(*rows).tobytes() for rows in node_rows]
                yield _make_node_batch(
                    tree, large_nodes[tree], block["part"], sums=histograms
                )

    def select_split(partials: pa.Table) -> pa.Table:
        totals = sum(_decode_arrays(partials.sort_by("part")["sums"], complex))
        weights, sums = np.array([totals.real, totals.imag])
        size = weights[:BINS].sum()
        cells = np.flatnonzero(weights)
        mean = sums[:BINS].sum() / size
        gains, cuts, left_sizes = best_cuts(
            cells, pack_complex(weights, sums - mean * weights)[cells]
        )
        best = gains.argmax()
        split = {"feature": best, "cut": cuts[best], "gain": gains[best], "mean": mean}
        sizes = {"left": left_sizes[best], "right": size - left_sizes[best]}
        return pa.Table.from_pylist([_get_group_key(partials) | split | sizes])

    partials = blocks.mapInArrow(
        aggregate, "tree long, node long, part long, sums binary"
    )
    schema = (
        "feature long, cut long, gain double, mean double, left double, right double"
    )
    return partials.groupBy("tree", "node").applyInArrow(
        select_split, f"tree long, node long, {schema}"
    )


def _grow_branches(
    blocks: DataFrame, recipe: _ForestConfig, tops: Sequence[_TopTree]
) -> DataFrame:
    n_features = len(recipe.all_cuts)

    def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_records(batches):
            for tree in block["trees"]:
                top = tops[tree]
                node_rows = zip(
                    top.branches, recipe.rows_at(tree, top.nodes, top.branches, block)
                )
                if nonempty := {
                    node: rows for node, rows in node_rows if len(rows[-1])
                }:
                    packed = [
                        [array.tobytes() for array in arrays]
                        for arrays in zip(*nonempty.values())
                    ]
                    payload = dict(zip(["bins", "weights", "labels"], packed))
                    yield _make_node_batch(
                        tree, list(nonempty), block["part"], **payload
                    )

    def grow_branch(chunks: pa.Table) -> pa.Table:
        key, chunks = _get_group_key(chunks), chunks.sort_by("part")
        nodes, gains = grow_subtree(
            np.hstack(
                [
                    flat.reshape(n_features, -1)
                    for flat in _decode_arrays(chunks["bins"], np.uint8)
                ]
            ),
            np.concatenate(_decode_arrays(chunks["weights"], np.uint8), dtype=float),
            np.concatenate(_decode_arrays(chunks["labels"], float)),
            tops[key["tree"]].branches[key["node"]],
            recipe.least_gain,
        )
        return pa.Table.from_pylist(
            [key | {"nodes": nodes.tobytes(), "gains": gains.tobytes()}]
        )

    schema = (
        "tree long, node long, part long, bins binary, weights binary, labels binary"
    )
    n_tasks = sum(len(top.branches) for top in tops) // _BRANCHES_PER_TASK
    n_tasks = max(n_tasks, 4 * blocks.sparkSession.sparkContext.defaultParallelism)
    by_node = _repartition_and_group(
        blocks.mapInArrow(route_rows, schema), n_tasks, "tree", "node"
    )
    return by_node.applyInArrow(
        grow_branch, "tree long, node long, nodes binary, gains binary"
    )


def _assemble_trees(
    branches: DataFrame,
    recipe: _ForestConfig,
    tops: Sequence[_TopTree],
    label_mean: float,
) -> DataFrame:
    """Assemble full trees, converting bins to thresholds and adding ``label_mean`` to leaves."""

    def merge_branches(group: pa.Table) -> pa.Table:
        tree = group["tree"][0].as_py()
        subtrees = group.drop_null().sort_by("node")
        parts = [tops[tree].nodes.copy()]
        n_nodes = len(tops[tree].nodes)
        for node, branch in zip(
            subtrees["node"].to_pylist(),
            map(np.copy, _decode_arrays(subtrees["nodes"], NODE)),
        ):
            branch["child"][branch["child"] > 0] += n_nodes - 1
            parts[0][node] = branch[0]
            parts.append(branch[1:])
            n_nodes += len(branch) - 1
        nodes = np.concatenate(parts)
        splits = np.flatnonzero(nodes["child"])
        offsets = np.cumsum([0, *map(len, recipe.cuts[tree])])
        cut_indices = offsets[nodes["feature"][splits]] + nodes["value"][splits].astype(
            int
        )
        nodes["value"] += label_mean
        nodes["value"][splits] = np.concatenate(recipe.cuts[tree])[cut_indices]
        gains = sum(_decode_arrays(subtrees["gains"], float), tops[tree].gains)
        return pa.table(
            {"tree": np.int32([tree]), "nodes": [nodes.tobytes()], "gains": [gains]}
        )

    # Add a placeholder row per tree: a tree whose leaves all exceed _BRANCH_ROWS has no branches.
    tree_ids = branches.sparkSession.range(len(tops), numPartitions=1).toDF("tree")
    by_tree = _repartition_and_group(
        branches.unionByName(tree_ids, True), len(tops), "tree"
    )
    return by_tree.applyInArrow(
        merge_branches, "tree int, nodes binary, gains array<double>"
    )


def _bootstrap_counts(draws: np.ndarray) -> np.ndarray:
    """Convert uniform draws to Poisson(1) counts, using binary search only for rare high counts."""
    counts = sum((draws > limit).view(np.uint8) for limit in _POISSON_CDF[:4])
    tail = np.flatnonzero(counts == 4)
    counts[tail] = _POISSON_CDF.searchsorted(draws[tail])
    return counts


def _ancestor_splits(top: np.ndarray, nodes: Collection[int]) -> list[int]:
    """Return the ancestors of ``nodes``, parents first."""
    on_path = set(nodes)
    for node, child in reversed(list(enumerate(top["child"].tolist()))):
        if child and not on_path.isdisjoint((child, child + 1)):
            on_path.add(node)
    return sorted(on_path.difference(nodes))


def _build_histograms(
    bins: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    row_stats = pack_complex(weights, weights * labels)
    return np.array([sum_by_index(column, row_stats, BINS) for column in bins])


def _repartition_and_group(df: DataFrame, n_partitions: int, *keys: str) -> GroupedData:
    """Group with a fixed partition count, so AQE cannot coalesce small but CPU-heavy partitions."""
    return df.repartition(n_partitions, *keys).groupBy(*keys)


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _make_node_batch(
    tree: int, nodes: list[int], part: int, **payload: list[bytes]
) -> pa.RecordBatch:
    keys = {"tree": [tree] * len(nodes), "node": nodes, "part": [part] * len(nodes)}
    return pa.record_batch(keys | payload)


def _get_group_key(group: pa.Table) -> dict[str, int]:
    return {name: group[name][0].as_py() for name in ("tree", "node")}


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (record for batch in batches for record in batch.to_pylist())


def _decode_arrays(values: pa.ChunkedArray, dtype: np.dtype | type) -> list[np.ndarray]:
    return [np.frombuffer(value.as_buffer(), dtype) for value in values]
