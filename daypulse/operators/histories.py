"""Attribute what happens to a key to the latest opening before it: actions to sessions, orders to start-ups.

One device or user may have a third of all rows, so a key's history is never brought together. It is cut into
hours. Within an hour, a window finds the latest opening before each row. What comes before an hour's first
opening belongs to the last opening of an earlier hour; to find it, one short row per key and hour is enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daypulse.functions import timeparts as tp
from daypulse.session import stable


def by_latest_opening(rows: DataFrame, key: str, ms: str, opening: str, *measures: Column) -> DataFrame:
    """Sum up rows by key, hour and the largest ``opening`` of the key at or before the row's time ``ms``.

    ``opening`` is null for rows that open nothing, and for rows before the key's first opening in the result; its order must
    follow time. Returns ``key, slice`` (hours since 1970), ``opening`` and the measures. One opening has a row for each
    hour in which something belongs to it.
    """
    hours = rows.withColumn("slice", F.floor(F.col(ms) / tp.MS_PER_HOUR))
    so_far = Window.partitionBy(key, "slice").orderBy(ms).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    parts = stable(hours.withColumn(opening, F.max(opening).over(so_far)).groupBy(key, "slice", opening).agg(*measures))

    before = Window.partitionBy(key).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    last = parts.groupBy(key, "slice").agg(F.max(opening).alias("last"))
    earlier = last.select(key, "slice", F.max("last").over(before).alias(opening))
    unopened = parts.where(F.col(opening).isNull()).drop(opening).join(earlier, [key, "slice"])
    return parts.where(F.col(opening).isNotNull()).unionByName(unopened)
