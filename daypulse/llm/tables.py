"""Scans of the text tables, and a shared place for intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daypulse.session import stable
from daypulse.sources.tables import table_path

__all__ = ["read", "stable"]


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table of the folder; Spark reads only the columns a job names."""
    return spark.read.parquet(table_path(tables_dir, name))
