"""Sets of 64-bit keys as bit maps of a fixed size.

A map lets through every key it was made from and few others, so tasks can drop
most rows before a join without holding the keys themselves.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

BITS = 1 << 24


def broadcast_keys(keys: DataFrame, column: str) -> Broadcast:
    """A bit map (2 MB) of the values of a long column. At most ``BITS`` places are collected."""
    # The low bits of a key are its remainder, whatever its sign.
    places = keys.select(F.col(column).bitwiseAND(BITS - 1).cast("int").alias("p")).distinct()
    bits = np.zeros(BITS, np.uint8)
    bits[places.where("p is not null").toArrow()["p"].to_numpy()] = 1
    return keys.sparkSession.sparkContext.broadcast(np.packbits(bits).tobytes())


def unpack(keys: Broadcast) -> np.ndarray:
    return np.unpackbits(np.frombuffer(keys.value, np.uint8)).view(bool)


def allowed(unpacked: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys may be in the map."""
    return unpacked[(keys.view(np.uint64) & np.uint64(BITS - 1)).astype(np.int64)]
