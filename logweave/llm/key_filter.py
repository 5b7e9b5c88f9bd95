"""A bit table of fixed size that says which keys cannot be in a set."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 27


def key_filter(keys: DataFrame, column: str) -> Broadcast:
    """Bit table, sent to all executors, of the 64-bit hashes in ``column``.

    It takes 16 MB however many keys there are.  A key of the set is always found; another
    one is found by mistake where its low bits are taken, which only costs the caller some
    work on a row that a later join or count drops.
    """
    place = F.col(column).bitwiseAND((1 << BITS) - 1) + 1
    parts = (
        keys.select(F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("bit"))
        .groupBy("part")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
    )
    table = np.zeros(1 << (BITS - 3), dtype=np.uint8)
    for part, bits in parts.toLocalIterator():
        table[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, dtype=np.uint8)
    return keys.sparkSession.sparkContext.broadcast(table)


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit ``hashes`` may be in the set."""
    place = hashes & np.uint64((1 << BITS) - 1)
    return (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def may_have_key(keys: DataFrame, column: str) -> Callable[[Column], Column]:
    """Function of a column of 64-bit hashes: whether each may be among those in ``column`` of ``keys``."""
    table = key_filter(keys, column)

    @F.pandas_udf("boolean")
    def found(hashes: pd.Series) -> pd.Series:
        return pd.Series(may_hold(table.value, hashes.to_numpy().view(np.uint64)))

    return found
