import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, repeat

from tests.support import physical_plan, collect_sorted_rows
from trackcast.operators.joins import (
    SALT_COL,
    lookup,
    estimate_size_bytes,
    salt_hot_keys,
)


def skewed_join_key(row_id):
    """Return a skewed join key: a third of rows share a hot key, and many are null or unmatched."""
    return ("hot", "hot", None, "unknown", f"k{row_id}", "")[row_id % 6]


LOOKUP_VALUES = {"hot": 1.0, "": 2.0, "k4": 3.0, "unused": 4.0}
EXPECTED = [
    (row_id, skewed_join_key(row_id), LOOKUP_VALUES.get(skewed_join_key(row_id), -1.0))
    for row_id in range(1200)
]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(
        [row[:2] for row in EXPECTED], "row_id long, key string"
    )


@pytest.fixture(scope="module")
def mapping(spark):
    return spark.createDataFrame(
        [*LOOKUP_VALUES.items(), (None, 9.0)], "key string, value double"
    )


def test_small_lookup_uses_broadcast_join_without_shuffle(rows, mapping):
    joined_df = lookup(rows, mapping, "key", "found", default=-1.0)
    assert collect_sorted_rows(joined_df) == EXPECTED
    assert "BroadcastHashJoin" in physical_plan(joined_df)
    assert "hashpartitioning" not in physical_plan(joined_df)


def test_large_lookup_uses_salted_sort_merge_join(rows, mapping, as_if_large):
    joined_df = lookup(rows, mapping, "key", "found", default=-1.0)
    assert collect_sorted_rows(joined_df) == EXPECTED
    assert "SortMergeJoin" in physical_plan(joined_df)


def test_salting_limits_group_size_and_replicates_only_hot_keys(rows, mapping):
    salted_df, replicated_df = salt_hot_keys(rows, mapping, "key", "row_id", limit=50)
    assert (
        salted_df.groupBy("key", SALT_COL).count().agg(F.max("count")).first()[0] < 80
    )
    replica_counts = dict(replicated_df.groupBy("key").count().collect())
    assert (replica_counts["hot"], replica_counts["k4"], replica_counts["unused"]) == (
        8,
        1,
        1,
    )


def test_size_estimate_accounts_for_string_length(spark):
    strings_df = spark.range(10).select(repeat(lit("x"), 1000).alias("text"))
    assert estimate_size_bytes(strings_df) > 10_000
