"""Balanced, stable shard assignment using Maglev consistent hashing.

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards claim
their next free slot in round-robin order (Eisenbud et al., "Maglev", 2016). Slot counts therefore
differ by at most one, and adding or removing a shard moves few rows between the other shards.
"""

import hashlib
import json
import math
from collections.abc import Iterable, Iterator
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_TABLE_SIZE = 65_537
# Limits the size of the broadcast table, which has one row of two integers per slot.
MAX_TABLE_SIZE = 2_000_003


def build_slot_table(
    shards: int | Iterable[int], table_size: int = DEFAULT_TABLE_SIZE
) -> list[int]:
    """Build the slot-to-shard lookup table. ``shards`` is a count, or shard ids in any order.

    Use at least 100 slots per shard to keep shards balanced to within 1%.
    """
    shard_ids = sorted(set(range(shards) if isinstance(shards, int) else shards))
    if not 1 <= len(shard_ids) <= table_size <= MAX_TABLE_SIZE:
        raise ValueError(f"expected 1 <= shards <= table_size <= {MAX_TABLE_SIZE}")
    if table_size < 2 or any(
        table_size % n == 0 for n in range(2, math.isqrt(table_size) + 1)
    ):
        raise ValueError(f"table_size must be prime, not {table_size}")
    slot_to_shard: dict[int, int] = {}
    round_robin = cycle(
        [(shard_id, _slot_permutation(shard_id, table_size)) for shard_id in shard_ids]
    )
    for shard_id, permutation in islice(round_robin, table_size):
        slot_to_shard[
            next(slot for slot in permutation if slot not in slot_to_shard)
        ] = shard_id
    return [slot_to_shard[slot] for slot in range(table_size)]


def assign_shards(
    df: DataFrame,
    shards: int | Iterable[int],
    key: Column | str = "doc_id",
    table_size: int = DEFAULT_TABLE_SIZE,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, broadcasting the lookup table to avoid a shuffle.

    Assignment depends only on the key, so texts may be null, empty or of any length. Equal keys,
    including nulls, map to the same shard, so choose a nearly unique key. All rows are preserved,
    including duplicates. Existing ``slot`` and ``shard`` columns are overwritten.
    """
    slot_to_shard = F.from_json(
        F.lit(json.dumps(build_slot_table(shards, table_size))), "array<int>"
    )
    lookup_df = df.sparkSession.range(1).select(
        F.posexplode(slot_to_shard).alias("slot", "shard")
    )
    slot = F.pmod(F.xxhash64(key), F.lit(table_size)).cast("int")
    hashed_df = df.withColumn("slot", slot).drop("shard")
    sharded_df = hashed_df.join(
        F.broadcast(lookup_df), hashed_df["slot"] == lookup_df["slot"]
    )
    return sharded_df.drop(lookup_df["slot"])


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new Parquet directory, partitioned by shard.

    Large shards are split across multiple tasks and files.
    """
    sharded_df.drop("slot").hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(path)


def _slot_permutation(shard_id: int, table_size: int) -> Iterator[int]:
    """Return a permutation of all slots, seeded only by the shard id.

    The table size is prime, so any stride visits every slot.
    """
    digest = hashlib.sha256(str(shard_id).encode()).digest()
    offset = int.from_bytes(digest[:8]) % table_size
    stride = int.from_bytes(digest[8:16]) % (table_size - 1) + 1
    return ((offset + i * stride) % table_size for i in range(table_size))
