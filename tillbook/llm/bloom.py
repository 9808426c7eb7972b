"""A blocked Bloom filter of fixed size, built by Spark and probed in Arrow batches.

All bits of a key lie in one 64-bit block.  The size is set by a parameter, not
by the data, so the filter can be broadcast; an overfull filter lets more keys
through but never rejects a member.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKS = 1 << 20
BITS = 6


def _positions(key: Column) -> Column:
    """The block's mask of a key: BITS bits chosen by six bits of the hash each."""
    mask = F.lit(0).cast("long")
    for k in range(BITS):
        bit = F.shiftrightunsigned(key, 24 + 6 * k).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return mask


def build(keys: DataFrame, blocks: int = BLOCKS) -> np.ndarray:
    """The filter of the 64-bit hashes in the only column of ``keys``.

    ``blocks`` is a power of two; the driver gets at most that many masks.
    """
    key = F.col(keys.columns[0])
    masks = (keys.where(key.isNotNull())
             .groupBy(key.bitwiseAND(F.lit(blocks - 1)).alias("block"))
             .agg(F.bit_or(_positions(key)).alias("mask")).toArrow())
    out = np.zeros(blocks, np.uint64)
    out[masks.column(0).to_numpy()] = masks.column(1).to_numpy().view(np.uint64)
    return out


def might_hold(bloom: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the 64-bit ``keys`` may be members."""
    keys = keys.view(np.uint64)
    mask = np.zeros(len(keys), np.uint64)
    for k in range(BITS):
        mask |= np.uint64(1) << ((keys >> np.uint64(24 + 6 * k)) & np.uint64(63))
    return bloom[keys & np.uint64(len(bloom) - 1)] & mask == mask
