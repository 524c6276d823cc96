"""Tell rows that can't have any of many keys from those that may, without a shuffle.

A join brings whole rows together, texts included, even if few of them have a partner. A filter of bounded size finds
nearly all rows without one where they are; only the others need to go through the join, which decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_BITS = 16  # of the filter for each key: about one row in 16 to 32 is let through without having a key
LEAST_BITS, MOST_BITS = 1 << 15, 1 << 28  # 32 MB at most; with more keys than it can tell apart, more rows are let through
PIECE_BYTES = 4096  # of the bitmaps that Spark builds


def may_be_among(value: Column, keys: DataFrame) -> Column:
    """False only where ``value`` is none of ``keys``, a table with one column."""
    name, kind = keys.columns[0], keys.schema[0].dataType
    bits = min(MOST_BITS, max(LEAST_BITS, 1 << (KEY_BITS * keys.count()).bit_length()))

    def place(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(bits))

    spot = place(F.col(name)) + 1  # Spark's first bitmap begins at 1
    pieces = keys.groupBy(F.bitmap_bucket_number(spot).alias("piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(spot)).alias("bits"))
    marks = np.zeros((bits // 8 // PIECE_BYTES, PIECE_BYTES), np.uint8)
    for row in pieces.toLocalIterator():
        marks[row.piece - 1] = np.frombuffer(row.bits, np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(marks.ravel())

    @F.arrow_udf("boolean")
    def marked(places: pa.Array) -> pa.Array:
        at = places.to_numpy()
        return pa.array((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return marked(place(value.cast(kind)))
