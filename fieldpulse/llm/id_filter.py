"""Which of many 64-bit hashes may be in a table, told by a bitmap of fixed size.

Tasks use it to leave out most rows before a join shuffles them. It never misses an id of
the table. Of others it lets some pass, more the longer the table, so a join must follow.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27  # 16 MB
_PER_BUCKET = 1 << 15  # bits in one value of Spark's bitmap functions


def bitmap_of(ids: DataFrame) -> np.ndarray:
    """The bitmap of a table with one column of hashes."""
    bit = F.col(ids.columns[0]).bitwiseAND(F.lit(BITS - 1)) + 1  # Spark's positions start at 1
    buckets = ids.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    table = np.zeros((BITS // _PER_BUCKET, _PER_BUCKET // 8), np.uint8)
    for row in buckets.collect():
        table[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def may_hold(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether each of ``ids`` may be in the table."""
    bit = ids.astype(np.int64) & (BITS - 1)
    return (table[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
