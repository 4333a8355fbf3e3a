"""Place rows on shards through a lookup table that shards fill by turns."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime far above the number of shards keeps their shares within about one per cent.
TABLE_SIZE = 65_537


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard number of every slot.

    Each shard prefers the slots in an order of its own, a walk with a fixed
    step from a first slot, both hashed from its name. Shards take turns; each
    claims its next free slot. When a shard comes or goes, few other slots change.
    """
    if not shards or len(set(shards)) != len(shards) or len(shards) > size:
        raise ValueError("shards must be distinct names, at least one and at most one for each slot")
    if size < 2 or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be prime")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    at = [int.from_bytes(d[:8]) % size for d in digests]
    step = [int.from_bytes(d[8:16]) % (size - 1) + 1 for d in digests]
    table, free = [-1] * size, size
    while free:
        for shard in range(len(shards)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % size
            table[at[shard]] = shard
            free -= 1
            if not free:
                break
    return table


def place_on_shards(spark: SparkSession, rows: DataFrame, key: str, shards: list[str],
                    spread: list[Column] | None = None, size: int = TABLE_SIZE) -> DataFrame:
    """Add ``slot`` and ``shard`` (a name) to every row; equal keys share a shard.

    The table has a fixed number of rows and is broadcast. Rows without a key
    are dealt out by the ``spread`` columns, or all together if none are given.
    Input columns named ``slot`` or ``shard`` are replaced.
    """
    names = F.split(F.lit("\n".join(shards)), "\n")
    numbers = F.split(F.lit(",".join(map(str, lookup_table(shards, size)))), ",")
    table = spark.range(1).select(F.posexplode(numbers).alias("slot", "number"))
    table = table.select(F.col("slot").cast("long").alias("slot"), F.element_at(names, F.col("number").cast("int") + 1).alias("shard"))
    missing = F.xxhash64(*spread) if spread else F.lit(0).cast("long")
    slot = F.pmod(F.when(F.col(key).isNull(), missing).otherwise(F.xxhash64(key)), F.lit(size).cast("long"))
    kept = [c for c in rows.columns if c not in ("slot", "shard")]
    return rows.select(*kept, slot.alias("slot")).join(F.broadcast(table), "slot").select(*kept, "slot", "shard")
