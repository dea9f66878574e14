"""Envelopes and extents of datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def envelopes(objects: DataFrame) -> DataFrame:
    """Minimum bounding box of every object."""
    return objects.select("line_id", "algo", "case_id", "xmin", "ymin", "xmax", "ymax")


def dataset_extent(objects: DataFrame, by: Sequence[str] = ("algo", "case_id")) -> DataFrame:
    """Envelope and object count per dataset (partial aggregation before the shuffle)."""
    return objects.groupBy(*by).agg(
        F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"),
        F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax"),
        F.count(F.lit(1)).alias("n_objects"))


def combined_extent(objects: DataFrame, left_algo: str, right_algo: str) -> DataFrame:
    """Envelope, summed count and spans of two datasets per case.

    Only cases where both datasets have objects get a row.
    """
    algos = list(dict.fromkeys([left_algo, right_algo]))
    ext = dataset_extent(objects.where(F.col("algo").isin(algos)))
    out = ext.groupBy("case_id").agg(
        F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"),
        F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax"),
        F.sum("n_objects").alias("n_objects"), F.count(F.lit(1)).alias("_n_sets"))
    return (out.where(F.col("_n_sets") == len(algos))
            .select("case_id", "xmin", "ymin", "xmax", "ymax",
                    F.col("n_objects").cast("long").alias("n_objects"),
                    (F.col("xmax") - F.col("xmin")).alias("span_x"),
                    (F.col("ymax") - F.col("ymin")).alias("span_y")))


def two_sided_extent(left: DataFrame, right: DataFrame) -> DataFrame:
    """Combined extent per case of two object sets given as DataFrames."""
    both = (left.select("case_id", "xmin", "ymin", "xmax", "ymax", F.lit(0).alias("_s"))
            .unionByName(right.select("case_id", "xmin", "ymin", "xmax", "ymax", F.lit(1).alias("_s"))))
    out = both.groupBy("case_id").agg(
        F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"),
        F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax"),
        F.count(F.lit(1)).alias("n_objects"),
        F.max(F.when(F.col("_s") == 0, 1).otherwise(0)).alias("_l"),
        F.max(F.when(F.col("_s") == 1, 1).otherwise(0)).alias("_r"))
    return (out.where((F.col("_l") == 1) & (F.col("_r") == 1))
            .select("case_id", "xmin", "ymin", "xmax", "ymax", "n_objects",
                    (F.col("xmax") - F.col("xmin")).alias("span_x"),
                    (F.col("ymax") - F.col("ymin")).alias("span_y")))
