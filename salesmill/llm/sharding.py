"""Assign rows to shards using Maglev consistent hashing (Eisenbud et al., 2016).

Each shard's name determines a permutation of the lookup table's slots. In round-robin order, shards claim the first
free slot in their permutation. Slot counts differ by at most one, and adding or removing a shard reassigns few of the
other shards' slots.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import cycle, islice

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmill.functions.literals import typed_literal

TABLE_SIZE = 65_537


class ShardTable:
    """Lookup table mapping ``size`` slots to shards. ``size`` must be prime, ideally at least 100 times the shard count."""

    def __init__(self, shards: Iterable[str], size: int = TABLE_SIZE) -> None:
        self.shards = sorted(set(shards))
        if size < 2 or any(
            size % divisor == 0 for divisor in range(2, math.isqrt(size) + 1)
        ):
            raise ValueError(
                f"The table's size must be a prime, so that every stride visits every slot; got {size}."
            )
        if not 1 <= len(self.shards) <= size:
            raise ValueError(
                f"A table of {size} slots cannot serve {len(self.shards)} shards."
            )
        self.owners = [-1] * size
        preferences = [_slot_permutation(name, size) for name in self.shards]
        for shard in islice(cycle(range(len(self.shards))), size):
            self.owners[
                next(slot for slot in preferences[shard] if self.owners[slot] < 0)
            ] = shard

    @classmethod
    def numbered(cls, num_shards: int, size: int = TABLE_SIZE) -> ShardTable:
        """Create a table with shards named ``shard-00000``, ``shard-00001`` and so on."""
        return cls((f"shard-{index:05}" for index in range(num_shards)), size)

    def assign(self, rows: DataFrame, key: str = "doc_id") -> DataFrame:
        """Add a ``slot`` column from the hash of ``key`` and the corresponding ``shard`` column, without a shuffle.

        Every row is assigned by its key alone: rows with equal keys share a shard, as do rows with null keys. Empty
        input gives empty output. Existing ``slot`` and ``shard`` columns are replaced, so rows can be resharded.
        """
        owners = rows.sparkSession.range(1).select(
            F.posexplode(typed_literal(self.owners, "array<int>"))
        )
        shard_names = typed_literal(self.shards, "array<string>")
        lookup = owners.select(
            F.col("pos").alias("slot"), shard_names[F.col("col")].alias("shard")
        )
        slot = F.pmod(F.xxhash64(key), F.lit(len(self.owners))).cast("int")
        rows_with_slot = rows.withColumn("slot", slot).drop("shard")
        return rows_with_slot.join(
            F.broadcast(lookup), rows_with_slot["slot"] == lookup["slot"]
        ).drop(lookup["slot"])

    def write(self, rows: DataFrame, path: str, key: str = "doc_id") -> DataFrame:
        """Write the rows as Parquet partitioned by shard to the new directory ``path``, and read them back.

        Large shards are split across several tasks, even when a single key accounts for most of their rows.
        """
        sharded_rows = self.assign(rows, key)
        sharded_rows.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
        return rows.sparkSession.read.schema(sharded_rows.schema).parquet(path)

    def moved_share(self, other: ShardTable) -> float:
        """Return the fraction of slots, and thus rows, that ``other`` assigns to a different shard. Table sizes must match."""
        owner_pairs = zip(self.owners, other.owners, strict=True)
        return sum(
            self.shards[owner] != other.shards[other_owner]
            for owner, other_owner in owner_pairs
        ) / len(self.owners)


def _slot_permutation(shard_name: str, size: int) -> Iterator[int]:
    offset = xxhash.xxh64_intdigest(shard_name.encode(), seed=1) % size
    stride = xxhash.xxh64_intdigest(shard_name.encode(), seed=2) % (size - 1) + 1
    return ((offset + i * stride) % size for i in range(size))
