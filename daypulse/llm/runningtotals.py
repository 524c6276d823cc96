"""Running totals over large groups, in two steps.

A window over one large group would run in a single task. Here rows are cut
into ranges first; each range is summed, the few range sums give every range
its offset, and only then are rows added up within their own range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(rows: DataFrame, group: list[str], span: str, order: list[Column], size: str) -> DataFrame:
    """Add ``bytes_before`` and ``rows_before`` of each row within its group.

    ``span`` numbers the ranges of a group in order; ``order`` sorts the rows of a range.
    """
    sums = rows.groupBy(*group, span).agg(F.sum(size).alias("_bytes"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy(*group).orderBy(span).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        *[F.col(c).alias(f"_{c}") for c in group], F.col(span).alias("_span"),
        F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_bytes"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows"),
    )
    within = Window.partitionBy(*group, span).orderBy(*order)
    added = rows.withColumns({
        "_own_rows": F.row_number().over(within) - 1,
        "_own_bytes": F.sum(size).over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col(size),
    })
    same = F.col(span) == F.col("_span")
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    joined = added.join(offsets, same)
    return joined.select(
        *[joined[c] for c in rows.columns],
        (F.col("_bytes") + F.col("_own_bytes")).alias("bytes_before"), (F.col("_rows") + F.col("_own_rows")).alias("rows_before"),
    )
