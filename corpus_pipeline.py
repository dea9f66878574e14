"""A corpus pipeline: from raw documents to a training mix.

Each stage takes (spark, docs, root), where ``docs`` is what the stage before
it kept and ``root`` the folder with the labels and the benchmark, and returns
a DataFrame.  ``run`` applies all stages to the documents table; between stages
the rows are written as Parquet under the checkpoint folder and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilewise.llm import decontaminate, mixing, quality, repeats, simhash, tables
from tilewise.session import discard, materialize


def reject_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, tables.read(spark, root, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 50 words and more that occur more than once out of the texts."""
    return repeats.without_repeats(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    return decontaminate.without_benchmark(docs, tables.read(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that every source meets its target."""
    return mixing.apply_mix(docs)


STAGES = [
    ("quality classifier", reject_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in order, over the whole documents table."""
    docs = tables.read(spark, root, "documents")
    for _, stage in STAGES:
        result = materialize(stage(spark, docs, root), "stage")
        discard(docs)
        docs = result
    return docs
