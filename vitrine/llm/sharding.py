"""Shards by jump consistent hashing.

A key's shard depends on the key and the shard count alone, with no table of
ring positions. The key starts in shard 0 and jumps ahead by pseudo-random
steps drawn from the key and the shard it stands in; its shard is the last one
below the count. Appending a shard therefore changes only the keys whose next
jump lands on it: about one in ``shards + 1``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.storage import numbered

# A key makes about ln(shards) jumps. More than this many have a chance far below 1e-30 at any
# realistic count, and such a key would simply stay where it is, before and after a shard is added.
MAX_JUMPS = 128


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards - 1``, of a key of any hashable type. A null key has a shard too."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def jump(state: Column, _: Column) -> Column:
        at = state["next"]
        # Uniform in (0, 1], from the upper 31 bits.
        draw = (F.shiftrightunsigned(F.xxhash64(key, at), 33) + 1) / F.lit(float(1 << 31))
        ahead = F.floor((at + 1) / draw).cast("long")
        return F.when(at < shards, F.struct(at.alias("shard"), ahead.alias("next"))).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, MAX_JUMPS))), start, jump,
                       lambda state: state["shard"].cast("int"))


def sharded(df: DataFrame, key: str, shards: int, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Every row of ``df`` with its shard and its place in it, gap-free from 0.

    Rows with equal keys, null included, share a shard; repeated rows take places of their own. Columns named like
    the two added ones are replaced.
    """
    return numbered(df.withColumn(shard, jump_shard(F.col(key), shards)), shard, slot)
