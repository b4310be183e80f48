"""A table's keys as bits that every task can test, to pick out texts without moving them.

The number of bits is bounded. With more keys than that allows, more other keys pass by
mistake, so what passes must be checked or be harmless; no marked key is ever missed.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BITS = 1 << 26
BITS_PER_KEY = 16


def share_marks(keys: DataFrame) -> Broadcast:
    """Send the marks of all keys (one long column of well mixed hashes) to the tasks. keys is read twice."""
    keys = keys.toDF("key")
    bits = min(MOST_BITS, max(64, 1 << (keys.count() * BITS_PER_KEY).bit_length()))
    place = F.col("key").bitwiseAND(F.lit(bits - 1))
    bit = F.expr("shiftleft(1L, cast(key & 63 as int))")
    found = keys.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    words = np.zeros(bits // 64, np.int64)
    words[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return keys.sparkSession.sparkContext.broadcast(words)


def is_marked(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the 64-bit keys are marked; a few others may pass."""
    keys = keys.view(np.int64)
    return (words[(keys & (len(words) * 64 - 1)) >> 6] >> (keys & 63)) & 1 == 1
