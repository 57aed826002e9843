"""Placement of documents on shards through a permutation-filled lookup table.

Each shard ranks the slots of a prime-sized table in its own pseudo-random
order. The shards take turns, each claiming its best free slot, until the table
is full. All shards hold nearly equal shares, and when one is added or lost few
other slots change hands. A document's hash picks a slot, so placing it takes
constant time.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> np.ndarray:
    """The index in ``shards`` that owns each slot. ``slots`` must be a prime above their number."""
    if not shards or len(set(shards)) != len(shards) or len(shards) >= slots:
        raise ValueError("shards must be distinct, at least one and fewer than the slots")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError(f"{slots} is not a prime number")
    first = [xxhash.xxh64_intdigest(name, seed=1) % slots for name in shards]
    step = [xxhash.xxh64_intdigest(name, seed=2) % (slots - 1) + 1 for name in shards]
    owner = [-1] * slots
    turn, left = 0, slots
    while left:
        at = first[turn]
        while owner[at] >= 0:
            at = (at + step[turn]) % slots
        owner[at] = turn
        first[turn] = (at + step[turn]) % slots
        turn, left = (turn + 1) % len(shards), left - 1
    return np.array(owner, dtype=np.int32)


def place_on_shards(docs: DataFrame, shards: Sequence[str], key_cols: Sequence[str] = ("doc_id",),
                    slots: int = SLOTS) -> DataFrame:
    """All rows and columns of ``docs`` plus ``slot`` and ``shard``, in place of columns of these names.

    The table has one row per slot, a fixed number whatever the data, and is
    broadcast. Rows with equal keys share a shard; null keys hash like any
    value. To spread a key that is null or repeated often, add columns to
    ``key_cols``. Texts, also null, empty and very long ones, pass unread, and an
    empty table gives an empty one.
    """
    owners = lookup_table(shards, slots)
    table = docs.sparkSession.createDataFrame(
        [(i, shards[o]) for i, o in enumerate(owners.tolist())], "_slot int, _shard string")
    slot = F.pmod(F.xxhash64(*key_cols), F.lit(slots)).cast("int")
    others = [c for c in docs.columns if c not in ("slot", "shard")]
    return docs.withColumn("_slot", slot).join(F.broadcast(table), "_slot").select(
        *others, F.col("_slot").alias("slot"), F.col("_shard").alias("shard"))
