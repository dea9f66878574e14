"""Access to the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilewise.session import ensure_workers


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``root/name.parquet``."""
    ensure_workers(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
