"""Metric aggregates over device-days and orders.

All counts of distinct devices go through an explicit distinct on the
grouping key plus the device, then a count: a two-level hash aggregate whose
partial (map-side) step collapses repeated and hot devices before any
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_count(df: DataFrame, keys: list[str], counted: str, alias: str) -> DataFrame:
    """Number of distinct non-null ``counted`` values per ``keys``."""
    return (
        df.where(F.col(counted).isNotNull())
        .select(*keys, counted)
        .distinct()
        .groupBy(*keys)
        .agg(F.count("*").alias(alias))
    )


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int, rank: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group by ``order``.

    Spark plans ``row_number() <= n`` with a partial window-group limit
    before the exchange, so each task forwards at most ``n`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def top_n(df: DataFrame, order: list[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with their rank (a global top-k).

    ``orderBy().limit()`` is planned as a take-ordered step: each task keeps
    its own best ``n`` and only those reach one final task.
    """
    ranked = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return ranked.withColumn(rank, F.row_number().over(w))


def hour_map(df: DataFrame, group: list[str], hour: str, value: str, alias: str = "hours") -> DataFrame:
    """Fold ``(group..., hour, value)`` rows into one ``hour -> value`` map per group.

    A day has at most 24 hours, so each collected list is bounded.
    """
    entries = F.array_sort(F.collect_list(F.struct(F.col(hour), F.col(value))))
    return df.groupBy(*group).agg(F.map_from_entries(entries).alias(alias))
