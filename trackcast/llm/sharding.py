"""Assign documents to shards with Maglev consistent hashing (Eisenbud et al., NSDI 2016).

The lookup table has a prime number of slots. Each shard has its own permutation of the slots, and
shards take turns claiming their next free one. This balances shards to within one slot, and few
slots are reassigned when a shard is added or removed. Each document is hashed to a slot and joined
to the broadcast table, using only built-in functions and no shuffle.
"""

import hashlib
import heapq
import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    octet_length,
    posexplode,
    split,
)

from trackcast.functions.hashing import hash_bucket
from trackcast.llm.frames import attach, sanitize_text

# Caps the size of the broadcast lookup table, which is independent of the corpus size.
MAX_SLOTS = 2_000_000


def fill_lookup_table(shards: int | Mapping[int, float], slots: int) -> list[int]:
    """Return the shard id for each slot. ``shards`` is a shard count or an id-to-weight mapping.

    Shards claim slots in proportion to their weight. With 100 slots per shard, the allocation is
    accurate to within 1%.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or min(weights.values()) <= 0:
        raise ValueError("There must be a shard, and every weight must be positive.")
    if not len(weights) <= slots <= MAX_SLOTS or not _is_prime(slots):
        raise ValueError(
            f"slots must be a prime from the number of shards to {MAX_SLOTS:,}."
        )

    table = [None] * slots
    heap = [
        (1 / weights[shard], shard, 1, *_offset_and_stride(shard, slots))
        for shard in weights
    ]
    heapq.heapify(heap)
    for _ in range(slots):
        _, shard, turn, slot, stride = heap[0]
        while table[slot] is not None:
            slot = (slot + stride) % slots
        table[slot] = shard
        heapq.heapreplace(
            heap, ((turn + 1) / weights[shard], shard, turn + 1, slot, stride)
        )
    return table


def assign_shards(
    docs: DataFrame,
    shards: int | Mapping[int, float],
    slots: int = 65_537,
    id_col: str = "doc_id",
) -> DataFrame:
    """Add or replace the ``shard`` column, which depends only on each row's id.

    Rows with the same id, including null, go to the same shard. No other column is read, and empty
    input returns no rows.
    """
    shard_ids = split(lit(",".join(map(str, fill_lookup_table(shards, slots)))), ",")
    lookup_table = docs.sparkSession.range(1, numPartitions=1).select(
        posexplode(shard_ids.cast("array<int>")).alias("slot", "shard")
    )
    slot = hash_bucket(slots, "slot", col(id_col).cast("string"))
    return attach(docs, broadcast(lookup_table), {"slot": slot})


def write_shards(sharded: DataFrame, path: str, text_col: str = "text") -> DataFrame:
    """Write a new Parquet dataset partitioned by ``shard`` and return per-shard statistics.

    Large shards are written by multiple tasks. Statistics are computed from the written files.
    """
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    written = sharded.sparkSession.read.schema(sharded.schema).parquet(path)
    return written.groupBy("shard").agg(
        count("*").alias("n_docs"),
        F.sum(octet_length(sanitize_text(text_col))).alias("n_bytes"),
    )


def _offset_and_stride(shard: int, slots: int) -> tuple[int, int]:
    """Return a shard's first slot and stride. ``slots`` is prime, so any stride visits all slots."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    return (
        int.from_bytes(digest[:8]) % slots,
        int.from_bytes(digest[8:16]) % (slots - 1) + 1,
    )


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )
