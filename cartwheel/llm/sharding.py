"""Placement of documents on shards by a lookup table that changes little.

The table has a prime number of slots.  Every shard has its own order of preference,
a permutation of all slots, and the shards take turns in claiming their most preferred
free slot until none is left.  So each gets the same number of slots, give or take one,
and when a shard comes or goes, nearly all other slots keep their owner.

A document's hash picks the slot.  The table is small whatever the size of the corpus,
and goes to all tasks as a broadcast; nothing is shuffled.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A prime, large enough for an even share of up to some hundred shards.
SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For every slot, the index of the shard that owns it.  ``slots`` must be a prime,
    so that each shard's steps reach all slots."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards must have different names, and there must be one at least")
    if len(shards) > slots or any(slots % n == 0 for n in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be a prime, and not below that of shards")
    place = [xxhash.xxh64_intdigest(s, seed=1) % slots for s in shards]
    step = [xxhash.xxh64_intdigest(s, seed=2) % (slots - 1) + 1 for s in shards]
    owner, left = [-1] * slots, slots
    while True:
        for n in range(len(shards)):
            while owner[place[n]] >= 0:
                place[n] = (place[n] + step[n]) % slots
            owner[place[n]] = n
            left -= 1
            if not left:
                return owner


def assign_shards(docs: DataFrame, shards: list[str], keys: list[str], slots: int = SLOTS) -> DataFrame:
    """``docs`` with the columns ``slot`` and ``shard`` added.  Columns of ``docs`` that have
    one of these names, in whatever case, are kept as ``input_`` and their name.

    Rows that agree in all ``keys`` get the same shard.  Nulls are keys like any other,
    so add a column that tells such rows apart if there may be many.
    """
    names = [(slot, shards[n]) for slot, n in enumerate(lookup_table(shards, slots))]
    table = docs.sparkSession.createDataFrame(names, "slot int, shard string")
    slot = F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")
    names = []
    for name in docs.columns:
        while name.lower() in ("slot", "shard", *(n.lower() for n in names)):
            name = f"input_{name}"
        names.append(name)
    return docs.select("*", slot.alias("slot of the row")).toDF(*names, "slot").join(F.broadcast(table), "slot").select(
        *[F.col(f"`{n}`") for n in names], "slot", "shard"
    )
