"""Placement of documents on shards through a permutation-filled lookup table.

Every shard has its own preference order of the slots of a prime-sized table.
Shards take turns, each claiming the first slot on its list that is still free,
until the table is full: slots are then shared evenly, and when a shard joins
or leaves, few slots change hands.  A document is placed by hashing its key to
a slot, which costs the same for any number of shards.
"""

from __future__ import annotations

import hashlib
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots of the lookup table, a prime well above a hundred times the usual number of shards.
TABLE_SIZE = 65_537


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The number of the shard that owns each slot."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > size:
        raise ValueError("shards must be distinct, at least one and no more than slots")
    if size < 2 or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError("size must be a prime")
    preferences = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        first = int.from_bytes(digest[:8], "big") % size
        step = int.from_bytes(digest[8:16], "big") % (size - 1) + 1
        # A prime size makes every step visit each slot once.
        preferences.append(slot % size for slot in count(first, step))
    owner = [-1] * size
    for turn in range(size):
        shard = turn % len(shards)
        slot = next(s for s in preferences[shard] if owner[s] < 0)
        owner[slot] = shard
    return owner


def place(docs: DataFrame, shards: list[str], key: str, spare: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """Add `slot` and `shard` to `docs` by the hash of column `key`.

    Equal keys meet on one shard, whatever else the rows hold.  Rows without a
    key are spread by their `spare` columns instead.  The lookup table has
    `size` rows, however large `docs` is, and is broadcast.  Columns of `docs`
    named slot or shard are replaced; an empty table stays empty.
    """
    owners = docs.sparkSession.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(lookup_table(shards, size))], "slot long, shard string"
    )
    hashed = F.when(F.col(key).isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(*spare))
    slotted = docs.drop("shard").withColumn("slot", F.pmod(hashed, F.lit(size)))
    return slotted.join(F.broadcast(owners), "slot")
