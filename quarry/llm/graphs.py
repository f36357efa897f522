"""Connected components of an edge table, and membership filters of a fixed size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import discard, materialize

#: Bits of a membership filter; as a broadcast it takes an eighth of that in bytes at most.
FILTER_BITS = 1 << 26
_BLOCK = 1 << 16


def components(edges: DataFrame) -> DataFrame:
    """Rows ``node``, ``component`` for edges ``a``, ``b``: the smallest node reachable from each node.

    Alternates between linking larger and smaller neighbours to the smallest
    one, so the number of passes follows the logarithm of the longest path.
    Each pass is written to the checkpoint folder.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = materialize(links, name="links")
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = materialize(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), name="least")
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = materialize(large.distinct(), name="links")
        down = materialize(large.groupBy("a").agg(F.min("b").alias("least")), name="least")
        small = large.join(down, "a").select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")
        )
        replaced, links = links, materialize(small.select("e.a", "e.b").where("a <> b").distinct(), name="links")
        discard(replaced, least, large, down)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if state == before:
            break
        before = state
    leaves = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


class KeyFilter:
    """Tells which 64-bit keys may be in a table; it never misses one that is."""

    def __init__(self, keys: DataFrame):
        """``keys`` has one column of long values. At most FILTER_BITS bits reach the driver."""

        def pack(batches):
            import pyarrow as pa

            bits: dict[int, np.ndarray] = {}
            for batch in batches:
                at = batch.column(0).to_numpy(zero_copy_only=False)
                for block in np.unique(at // _BLOCK):
                    own = bits.setdefault(int(block), np.zeros(_BLOCK, dtype=bool))
                    own[at[at // _BLOCK == block] % _BLOCK] = True
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(bits), pa.int32()), pa.array([np.packbits(b).tobytes() for b in bits.values()], pa.binary())],
                ["block", "bits"],
            )

        at = F.pmod(F.col(keys.columns[0]), F.lit(FILTER_BITS))
        places = keys.select(at.alias("at")).distinct().repartition((F.col("at") / _BLOCK).cast("long"))
        self._bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
        for row in places.mapInArrow(pack, "block int, bits binary").toLocalIterator():
            start = row["block"] * _BLOCK // 8
            self._bits[start : start + _BLOCK // 8] |= np.frombuffer(row["bits"], dtype=np.uint8)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = keys.astype(np.int64) % FILTER_BITS
        return (self._bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
