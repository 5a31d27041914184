import math
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, desc

from tests.support import to_indexed_pandas, collect_sorted_rows, read_valid_songs
from trackcast.operators.splits import exact_holdout_split, exact_three_way_split
from trackcast.plans.features import partitions
from trackcast.sources.schemas import TRACKS
from trackcast.sources.store import VersionedFolder


@pytest.mark.parametrize("n", [0, 1, 2, 5, 10, 15, 1001, 200_000])
def test_split_sizes_are_exact(spark, n):
    df = spark.range(n).select((col("id") * 13 - 40).alias("row_id"))
    holdout_sizes = Counter(
        dict(exact_holdout_split(df, "row_id", 0.2).groupBy("split").count().collect())
    )
    assert (holdout_sizes["test"], holdout_sizes.total()) == (math.ceil(n / 5), n)

    count_rows = (
        exact_three_way_split(df, "row_id").groupBy("split", "fold").count().collect()
    )
    sizes = Counter({(split, fold): size for split, fold, size in count_rows})
    n_held_out = math.ceil(3 * n / 10)
    assert (sizes["test", None], sizes["val", None]) == (
        math.ceil(n_held_out / 2),
        n_held_out // 2,
    )
    fold_sizes = [sizes["train", fold] for fold in range(3)]
    assert sum(fold_sizes) == n - n_held_out and max(fold_sizes) - min(fold_sizes) <= 1


def test_split_depends_only_on_ids_and_seed(spark):
    df = spark.range(500).select(col("id").cast("string").alias("name"))
    reordered_df = df.repartition(3).sortWithinPartitions(desc("name"))
    assignments = collect_sorted_rows(exact_three_way_split(df, "name"))
    assert (
        collect_sorted_rows(exact_three_way_split(reordered_df, "name")) == assignments
    )
    assert collect_sorted_rows(exact_three_way_split(df, "name", seed=1)) != assignments


def test_holdout_split_rejects_out_of_range_fraction(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_holdout_split(spark.range(5), "id", 20)


@pytest.mark.parametrize(
    "job, shares",
    [
        (partitions.holdout_split, {"train": 0.8, "test": 0.2}),
        (partitions.three_way_split, {"train": 0.7, "val": 0.15, "test": 0.15}),
    ],
)
def test_splits_are_fully_written_and_uniform_across_id_ranges(
    spark, medium_data, tmp_path, job, shares
):
    assignments = to_indexed_pandas(job(spark, medium_data, str(tmp_path)))["split"]
    assert assignments.index.equals(read_valid_songs(medium_data).index)
    for name, fraction in shares.items():
        rolling_fraction = (assignments == name).rolling(2000).mean().dropna()
        assert (rolling_fraction - fraction).abs().max() < 0.05
        partition_dir = Path(
            VersionedFolder(spark, f"{tmp_path}/sets").latest(), f"split={name}"
        )
        stored_df = spark.read.parquet(str(partition_dir))
        assert stored_df.count() == (assignments == name).sum()
        assert set(TRACKS.names) <= set(stored_df.columns)
