"""Sharding by a permutation-filled lookup table.

Each shard orders the slots of a prime-sized table by its own permutation, and
the shards take turns claiming their next free slot. The finished table is a
bounded list (one entry for each slot) that is broadcast; placing a row is one
hash and one lookup, with no shuffle of the rows. When a shard is added or
removed, few rows move between the others.

Rows with a missing key are placed by a hash of the whole row, so they spread
over all shards. Repeated rows land on the same shard. An input column named
``slot`` or ``shard`` is replaced.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.sources.tables import read_table

#: Slots of the table; prime, and a few hundred times the usual number of shards.
TABLE_SIZE = 65537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def _number(text: str) -> int:
    return int.from_bytes(hashlib.sha256(text.encode()).digest()[:8], "big")


def fill_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The slots' owners, as indexes into ``shards``. The owners depend on the
    shards' names, not on the order of the list."""
    if not _is_prime(size):
        raise ValueError(f"the table size must be prime, not {size}")
    if not shards or len(set(shards)) != len(shards) or len(shards) > size:
        raise ValueError("shards must be distinct names, at least one and at most one for each slot")
    turns = sorted(range(len(shards)), key=lambda i: shards[i])
    next_slot = [_number(f"start {name}") % size for name in shards]
    stride = [_number(f"stride {name}") % (size - 1) + 1 for name in shards]
    owners, free = [-1] * size, size
    while free:
        for i in turns[:free]:
            while owners[next_slot[i]] >= 0:
                next_slot[i] = (next_slot[i] + stride[i]) % size
            owners[next_slot[i]] = i
            free -= 1
    return owners


def place(df: DataFrame, keys: list[str], shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """Add ``slot`` (the key's place in the table) and ``shard`` (its owner's name)."""
    rows = df.drop("slot", "shard")
    owners = ",".join(map(str, fill_table(shards, size)))
    names = F.array(*[F.lit(name) for name in shards])
    table = df.sparkSession.range(size, numPartitions=1).select(
        F.col("id").alias("slot"), F.get(names, F.get(F.split(F.lit(owners), ","), F.col("id").cast("int")).cast("int")).alias("shard")
    )
    missing = F.lit(False)
    for key in keys:
        missing = missing | F.col(f"`{key}`").isNull()
    # maps have no hash of their own
    whole = [F.to_json(F.struct(f"`{f.name}`")) if "map<" in f.dataType.simpleString() else F.col(f"`{f.name}`") for f in rows.schema]
    hashed = F.when(missing, F.xxhash64(*whole)).otherwise(
        F.xxhash64(*[F.col(f"`{key}`") for key in keys])
    )
    # the table has exactly `size` short rows
    return rows.withColumn("slot", F.pmod(hashed, F.lit(size))).join(F.broadcast(table), "slot").select(
        *[F.col(f"`{c}`") for c in rows.columns], "slot", "shard"
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 256) -> DataFrame:
    """Every document, whole, with its shard by its id."""
    names = [f"shard-{i:05d}" for i in range(shards)]
    return place(read_table(spark, folder, "documents"), ["doc_id"], names)
